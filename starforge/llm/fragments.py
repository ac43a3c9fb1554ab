"""Text columns cut into byte fragments, with equal fragments numbered alike, many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 24
GATHERED = 1 << 18


def text_slices(batches: Iterator[pa.RecordBatch], most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold about ``most_bytes`` each; a longer text is cut from the others."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most_bytes
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column in one array, and where each text starts, with the end last. NULL texts are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def number_fragments(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """A number for each fragment between neighbouring bounds, and the distinct fragments by number."""
    fragments = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(bounds, dtype=np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = fragments.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def gather_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with the given starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]) if len(ends) else 0, dtype=values.dtype)
    # The places of all values take eight bytes each, so they are made for some runs at a time.
    steps = np.unique(np.append(np.searchsorted(ends, np.arange(0, len(out), GATHERED)), len(ends)))
    for first, last in zip(steps[:-1], steps[1:]):
        begin, end = ends[first] - sizes[first], ends[last - 1]
        shift = starts[first:last] - ends[first:last] + sizes[first:last]
        out[begin:end] = values[np.repeat(shift, sizes[first:last]) + np.arange(begin, end)]
    return out
