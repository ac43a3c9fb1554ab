"""Exact removal of long repeated strings by bucket refinement over suffixes.

A byte is repeated when a string of 200 bytes around it also starts somewhere else.
Sorting all suffixes would answer that, but only buckets with several suffixes matter:

1. Every window of 200 bytes is filed under its least 48-byte gram. Equal windows
   choose the same gram, and neighbouring windows mostly share one, so a text
   gives one part per run of windows instead of one per byte. These are the initial
   buckets; a bucket with one member is done.
2. A bucket is refined by an identifier of all that its parts cover. Parts with equal
   identifiers are repeated in full.
3. Where a bucket still holds different parts, one of each kind is cut into blocks of 16
   windows, filed under the string that all windows of the block share, and refined in the
   same way; what is still mixed then is cut into single windows.

Identifiers are 64-bit hashes of content, so a bucket at a later offset is known
without looking up ranks elsewhere, and each refinement shuffles small rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.scratch import Scratch
from starforge.llm.shingles import mix
from starforge.llm.text import text_or_empty
from starforge.sources.catalog import checkpoint_root

LENGTH = 200
GRAM = 48
BLOCK = 16
_BASE = 0x9e3779b97f4a7c15
_INVERSE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = 28
_TABLE: dict[int, np.ndarray] = {}
_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers; the table grows to the longest text seen."""
    if len(_TABLE.get(base, ())) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _TABLE[base] = np.cumprod(table, out=table)
    return _TABLE[base][:n]


class Identifiers:
    """Identifiers of all substrings of one text, from one running sum."""

    def __init__(self, text: bytes):
        self.size = len(text)
        self.sums = np.zeros(self.size + 1, dtype=np.uint64)
        codes = _CODES[np.frombuffer(text, dtype=np.uint8)]
        np.cumsum(codes * _powers(_BASE, self.size), out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, self.size + 1)[starts])


def window_runs(text: bytes) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same least gram: (bucket, context, first, last, place).

    Windows are named by their start; ``place`` is where the gram starts.
    """
    if len(text) < LENGTH:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int32, np.int32, np.int32))
    ids = Identifiers(text)
    starts = np.arange(len(text) - GRAM + 1)
    grams = ids.between(starts, starts + GRAM)
    # The place in the low bits makes the leftmost of equal grams the least.
    keys = (grams >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | starts.astype(np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while span * 2 <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    rest = width - span
    keys = np.minimum(keys[:len(keys) - rest], keys[rest:])
    places = (keys & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    firsts = np.concatenate(([0], np.flatnonzero(places[1:] != places[:-1]) + 1))
    lasts = np.concatenate((firsts[1:] - 1, [len(places) - 1]))
    context = ids.between(firsts, lasts + LENGTH) + mix((lasts - firsts).astype(np.uint64))
    place = places[firsts]
    return (grams[place].view(np.int64), context.view(np.int64), firsts.astype(np.int32), lasts.astype(np.int32),
            place.astype(np.int32))


def blocks(pieces: list[bytes], start: np.ndarray, first: np.ndarray, last: np.ndarray, place: np.ndarray,
           size: int) -> tuple[np.ndarray, ...]:
    """Cut runs of windows into blocks: (run, bucket, context, first, last), where ``run`` counts from 0.

    A piece holds its text's bytes from ``start`` to the end of the run. Blocks end at fixed distances
    from the gram, so equal windows of two texts fall into blocks that share the same string, wherever
    the runs start.
    """
    ids = Identifiers(b"".join(pieces))
    shift = np.cumsum([0, *map(len, pieces[:-1])]) - start
    counts = last - first + 1
    run = np.repeat(np.arange(len(pieces)), counts)
    window = np.arange(len(run)) + (first - np.cumsum(counts) + counts)[run]
    block = (place[run] - window) // size
    ends = np.flatnonzero((block[1:] != block[:-1]) | (run[1:] != run[:-1]))
    begins, ends = np.concatenate(([0], ends + 1)), np.concatenate((ends, [len(run) - 1]))
    run, block, firsts, lasts = run[begins], block[begins], window[begins], window[ends]
    # A whole block ends here; the string from here on is part of each of its windows.
    nearest, shift = place[run] - block * size, shift[run]
    bucket = ids.between(shift + nearest, shift + nearest - size + 1 + LENGTH) + mix(block.astype(np.uint64))
    clipped = (nearest - firsts) * size + nearest - lasts
    context = ids.between(shift + firsts, shift + lasts + LENGTH) + mix(clipped.astype(np.uint64))
    return run, bucket.view(np.int64), context.view(np.int64), firsts.astype(np.int32), lasts.astype(np.int32)


def _columns(batches: Iterator[pa.RecordBatch], names: list[str], work) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to each row; it returns the row's id and arrays. Batches stay small."""
    held, size = [], 0
    for batch in batches:
        for row in range(len(batch)):
            row_id, arrays = work(batch, row)
            held.append([np.full(len(arrays[0]), row_id), *arrays])
            size += len(arrays[0])
            if size > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)
                held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], names=names)


_PARTS = ["row_id", "bucket", "context", "first", "last", "place"]
_PARTS_SCHEMA = "row_id long, bucket long, context long, first int, last int, place int"


def _runs(texts: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _columns(batches, _PARTS, lambda batch, i: (
            batch.column("row_id")[i].as_py(), window_runs(batch.column("text")[i].as_py())))
    return texts.mapInArrow(cut, _PARTS_SCHEMA)


def _blocks(pieces: DataFrame, size: int) -> DataFrame:
    """Cut the windows from ``first`` to ``last`` of each piece; its text starts at byte ``start``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                row_id, start, first, last, place = (
                    part.column(c).to_numpy().astype(np.int64) for c in ("row_id", "start", "first", "last", "place"))
                run, *found = blocks(part.column("piece").to_pylist(), start, first, last, place, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (row_id[run], *found, place[run].astype(np.int32))], names=_PARTS)
    return pieces.mapInArrow(cut, _PARTS_SCHEMA)


def _packed(texts: DataFrame) -> DataFrame:
    """The texts compressed, for moving them between executors."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress(text.as_py(), 1) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("row_id"), pa.array(packed, pa.binary())], names=["row_id", "packed"])
    return texts.mapInArrow(pack, "row_id long, packed binary")


def _pieces(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """(row_id, start, last, place, piece): the bytes that each part covers."""
    listed = parts.groupBy("row_id").agg(F.collect_list(F.struct("first", "last", "place")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_id, packed, runs in zip(*(batch.column(c) for c in ("row_id", "packed", "runs")), strict=True):
                text, runs = zlib.decompress(packed.as_py()), runs.values
                first, last = runs.field("first"), runs.field("last")
                piece = [text[a:b + LENGTH] for a, b in zip(first.to_pylist(), last.to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row_id.as_py()] * len(runs), pa.int64()), first, last, runs.field("place"), pa.array(piece, pa.binary())],
                    names=["row_id", "start", "last", "place", "piece"])
    return _packed(texts).join(listed, "row_id").select("row_id", "packed", "runs").mapInArrow(
        cut, "row_id long, start int, last int, place int, piece binary")


def _refine(parts: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Split buckets by context: the parts that are repeated in full, and one of each kind in mixed buckets."""
    kinds = scratch.store(parts.groupBy("bucket", "context").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row_id", "first", "last", "place")).alias("part")))
    repeated = parts.join(kinds.where("times > 1").select("bucket", "context"), ["bucket", "context"], "left_semi")
    mixed = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("bucket")
    return repeated.select("row_id", "first", "last"), kinds.join(mixed, "bucket", "left_semi").select("part.*")


def repeated_windows(texts: DataFrame) -> DataFrame:
    """(row_id, first, last): runs of windows that occur more than once in the texts (row_id, text)."""
    scratch, result = Scratch(texts.sparkSession, "repeated_text"), Scratch(texts.sparkSession, "repeated_spans")
    runs = scratch.store(_runs(texts))
    shared = runs.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("bucket")
    members = scratch.store(runs.join(shared, "bucket", "left_semi").select(*_PARTS))
    whole, mixed = _refine(members, scratch)

    pieces = scratch.store(_pieces(texts, mixed))
    cut = scratch.store(_blocks(pieces.withColumn("first", F.col("start")), BLOCK))
    in_blocks, mixed = _refine(cut, scratch)

    # The pieces of a text have different grams, so the place of its gram tells a block's piece.
    block = mixed.select("row_id", "place", "first", "last")
    parts = pieces.drop("last").join(block, ["row_id", "place"])
    windows = scratch.store(_blocks(parts, 1).select("row_id", "bucket", "first", "last"))
    twice = windows.groupBy("bucket").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("bucket")
    single = windows.join(twice, "bucket", "left_semi").select("row_id", "first", "last")

    spans = result.store(whole.unionByName(in_blocks).unionByName(single))
    scratch.remove()
    return spans


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and kept_text (the bytes that stay).

    Takes (doc_id, text) with integer ids; other columns are ignored. Every byte is removed that lies in
    a 200-byte string which also starts elsewhere, in the same text or another; strings
    are judged on the input, so no copy is spared. NULL texts count as empty; texts
    shorter than 200 bytes stay whole. Every row is compared, with or without an id, and repeated
    rows are copies of each other. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    # Stored, so that every later step sees the same row numbers.
    rows = Scratch(documents.sparkSession, "repeated_rows").store(documents.select(
        F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long"),
        text_or_empty("text").cast("binary").alias("text")))
    texts = rows.select("row_id", "text")
    spans = repeated_windows(texts).groupBy("row_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    spans = rows.select("row_id", "doc_id").join(spans, "row_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, packed, runs in zip(*(batch.column(c) for c in ("doc_id", "packed", "runs")), strict=True):
                text = zlib.decompress(packed.as_py())
                data = np.frombuffer(text, dtype=np.uint8)
                change = np.zeros(len(text) + 1, dtype=np.int64)
                found = runs.values
                if found is not None and len(found):
                    np.add.at(change, found.field("first").to_numpy(), 1)
                    np.add.at(change, found.field("last").to_numpy() + LENGTH, -1)
                gone = np.cumsum(change[:-1]) > 0
                n_spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                rows.append((doc_id.as_py(), len(text), int(gone.sum()), n_spans, data[~gone].tobytes()))
            if rows:
                ids, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *map(pa.array, columns)], names=[
                    "doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"])

    return _packed(texts).join(spans, "row_id").select("doc_id", "packed", "runs").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_text binary")
