"""Word shingles of texts as 64-bit hashes, computed over whole UTF-8 buffers in numpy."""

from __future__ import annotations

import numpy as np

_PRIME = 1099511628211
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xff51afd7ed558ccd)
    hashes = (hashes ^ (hashes >> np.uint64(33))) * np.uint64(0xc4ceb9fe1a85ec53)
    return hashes ^ (hashes >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash with A-Z read as a-z."""
    data = _LOWER[np.frombuffer(b" " + text + b" ", dtype=np.uint8)]
    blank = _IS_BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return starts, np.zeros(0, dtype=np.uint64)
    # Polynomial hash per word by Horner's rule over all words at once; most words are short.
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    begins, lengths = starts[order], lengths[order]
    hashes = np.full(len(starts), 7, dtype=np.uint64)
    alive = len(starts)
    if lengths[0] > 200:  # an unusually long word: hash it alone, the rest together
        longest = int(np.searchsorted(-lengths, -200, side="left"))
        for i in range(longest):
            word = data[begins[i]:begins[i] + lengths[i]]
            hashes[i] = np.sum(mix(word.astype(np.uint64) + np.uint64(1)) * _powers(_PRIME, len(word)))
    else:
        longest = 0
    for at in range(int(lengths[longest]) if longest < len(lengths) else 0):
        alive = int(np.searchsorted(-lengths, -at, side="left"))
        hashes[longest:alive] = hashes[longest:alive] * np.uint64(_PRIME) + data[begins[longest:alive] + at] + np.uint64(1)
    out = np.empty_like(hashes)
    out[order] = hashes
    return starts - 1, mix(out)


def _rolled(words: np.ndarray, width: int) -> np.ndarray:
    size = len(words) - width + 1
    hashes = np.full(size, width, dtype=np.uint64)
    for k in range(width):
        hashes = hashes * np.uint64(_PRIME) + words[k:k + size]
    return mix(hashes)


def shingle_sets(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of ``width`` words of each text, one text after the other, and their counts.

    A text with fewer words is one shingle, one without words has none. The texts are
    hashed together, since most are short.
    """
    starts, words = word_hashes(b" ".join(texts))
    begins = np.cumsum([0] + [len(text) + 1 for text in texts])
    edges = np.searchsorted(starts, begins)
    rolled = _rolled(words, width) if len(words) >= width else words[:0]
    sets = []
    for first, end in zip(edges[:-1], edges[1:], strict=True):
        if end - first >= width:
            found = np.sort(rolled[first:end - width + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        else:
            sets.append(_rolled(words[first:end], end - first) if end > first else words[:0])
    return np.concatenate(sets), np.array([len(found) for found in sets])


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct shingles of one text."""
    return shingle_sets([text], width)[0]
