"""Shingles of texts hashed together equal those of each text alone, and count as word tuples do."""

import re

import numpy as np

from starforge.llm.shingles import shingle_set, shingle_sets

TEXTS = [b"", b"a b c d e f", b" \n ", b"one two", b"A B  c d\tE f", b"x " * 50, b"w" * 300 + b" b c d e", b"f", b"\xc3\xa9 b c d", b""]


def test_texts_together_equal_texts_alone():
    shingles, counts = shingle_sets(TEXTS, 4)
    sets = np.split(shingles, np.cumsum(counts)[:-1])
    for text, found in zip(TEXTS, sets, strict=True):
        words = re.findall(rb"[^\x20\x09-\x0D]+", text.lower())
        expected = {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
        assert len(found) == len(expected)
        assert np.array_equal(found, shingle_set(text, 4))
    assert np.array_equal(sets[1], sets[4])
    assert not np.intersect1d(sets[1], sets[3]).size
