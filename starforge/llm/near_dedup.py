"""Near-duplicate detection: MinHash bands find candidates, a sequential Bayesian test thins them out.

Documents are compared by their sets of word shingles. Equal sets are one class from
the start. Signatures of the classes are cut into bands; classes that agree on a whole
band are candidates. Their signatures are then compared batch by batch, and after each
batch the posterior probability that they are similar enough is bounded: pairs below
the chosen miss probability are dropped. Survivors are verified on their full sets.

A band's bucket may hold very many classes, so its pairs are never all listed. First each
member is linked to the leaders of its bucket, different ones in each band. What is
linked by then needs no further comparison; only members of one bucket that are in different groups
are still compared. Small buckets are joined with themselves. A large one, such as many texts that are
all a little too different, is dealt into blocks: each two blocks meet in a task of their own with
their full sets, compare there, and leave one link for each two groups they join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.components import connected_components
from starforge.llm.scratch import Scratch
from starforge.llm.shingles import mix, shingle_set, shingle_sets
from starforge.llm.text import text_or_empty
from starforge.sources.catalog import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
BANDS = 30
BAND_ROWS = 5
MISS_PROBABILITY = 1e-6
LEADERS = 2
TOGETHER = 200_000
# Buckets with more members are compared in blocks of at most so many members and, on average, shingles.
MOST_JOINED = 32
BLOCK_MEMBERS = 400
BLOCK_SHINGLES = 400_000
COUNTED_SHINGLES = 4096

_SEEDS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64) * np.uint64(0x9e3779b97f4a7c15)) | np.uint64(1)


def least_hashes(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The least of each of 150 hash orders over sets of shingles that follow each other; none is empty."""
    begins = np.cumsum(counts) - counts
    out = np.empty((len(counts), len(_SEEDS)), dtype=np.uint32)
    for i, seed in enumerate(_SEEDS):
        out[:, i] = np.minimum.reduceat(shingles * seed, begins) >> np.uint64(32)
    return out


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about TOGETHER bytes."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py())
        size += len(held[-1])
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def least_matches(batch: int, compared: int) -> np.ndarray:
    """After each batch of signature rows, the matches below which a pair is too unlikely to be similar.

    With a uniform prior, m matches in n rows leave a Beta posterior for the similarity;
    its mass above the threshold is summed numerically.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(batch, compared + 1, batch):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        mass = np.exp(log - log.max(axis=1, keepdims=True))
        above = mass[:, grid >= SIMILARITY_PERCENT / 100].sum(axis=1) / mass.sum(axis=1)
        bounds.append(int(np.argmax(above >= MISS_PROBABILITY)))
    return np.array(bounds)


_BOUNDS = least_matches(BAND_ROWS * 6, BANDS * BAND_ROWS)


def likely_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sequential test of rows of signatures: each batch of rows prunes the pairs it makes too unlikely."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int32)
    step = left.shape[1] // len(_BOUNDS)
    for k, bound in enumerate(_BOUNDS):
        part = slice(k * step, (k + 1) * step)
        matches[alive] += (left[alive, part] == right[alive, part]).sum(axis=1)
        alive = alive[matches[alive] >= bound]
    keep = np.zeros(len(left), dtype=bool)
    keep[alive] = True
    return keep


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, number, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A shingle that one set holds alone counts only there.
    common = holders > 1
    place = np.cumsum(common) - 1
    kept = common[number]
    owner, place = owner[kept], place[number[kept]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    counts = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(np.count_nonzero(common)), COUNTED_SHINGLES):
        held = np.zeros((len(sets), COUNTED_SHINGLES), dtype=np.float32)
        part = slice(*np.searchsorted(place, [first, first + COUNTED_SHINGLES]))
        held[owner[part], place[part] - first] = 1
        counts += held @ held.T
    return counts


def links_between_groups(cell: pa.Table) -> pa.Table:
    """One link (a, b) for each two groups that similar members of two blocks of a bucket join."""
    signature, bands = (_rows(cell[c].combine_chunks()) for c in ("signature", "bands"))
    component, block, ids = (cell[c].to_numpy() for c in ("component", "block", "doc_id"))
    band = int(np.argmax(bands[0] == cell["bucket"][0].as_py()))
    left, right = [], []
    for i in range(len(ids) - 1):
        rest = slice(i + 1, None)
        # Two members of one block meet where that block meets itself, and any two in the first bucket they share.
        new = (component[rest] != component[i]) & ((cell["low"][0] == cell["high"][0]) | (block[rest] != block[i]))
        new &= ~(bands[rest, :band] == bands[i, :band]).any(axis=1)
        others = i + 1 + np.flatnonzero(new)
        others = others[likely_similar(np.broadcast_to(signature[i], (len(others), signature.shape[1])), signature[others])]
        left.append(np.full(len(others), i)), right.append(others)
    left, right = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (left, right))
    used, place = np.unique(np.concatenate((left, right)), return_inverse=True)
    if not len(used):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    sets = [np.frombuffer(cell["set"][int(i)].as_py(), np.uint64) for i in used]
    sizes = np.array(list(map(len, sets)))
    a, b = place[:len(left)], place[len(left):]
    both = shared_counts(sets)[a, b].astype(np.int64)
    similar = 100 * both >= SIMILARITY_PERCENT * (sizes[a] + sizes[b] - both)
    left, right = left[similar], right[similar]
    groups = np.sort(np.stack((component[left], component[right]), axis=1), axis=1)
    one = np.unique(groups, axis=0, return_index=True)[1]
    return pa.table({"a": ids[left[one]], "b": ids[right[one]]})


def _compare_blocks(members: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Links between the groups in large buckets, found block by block."""
    blocks = F.greatest(F.ceil(F.col("members") / BLOCK_MEMBERS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    sets = _with_sets(candidates.select("doc_id", "signature", "bands", "text").join(
        members.select("doc_id").distinct(), "doc_id"), width)
    cells = (members.withColumn("blocks", blocks).join(sets, "doc_id")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return (cells.select("bucket", "low", "high", "block", "doc_id", "component", "signature", "bands", "set")
            .groupBy("bucket", "low", "high").applyInArrow(links_between_groups, "a long, b long"))


def _with_sets(texts: DataFrame, width: int) -> DataFrame:
    """The rows with their set of shingles in place of the last column, the text."""
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingle_set(t.as_py(), width).tobytes() for t in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sets], names=[*batch.schema.names[:-1], "set"])

    return texts.mapInArrow(shingle, texts.drop("text").schema.add("set", "binary"))


def _signatures(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, signature, bands): the signature in 16 bits a row, bands in 64."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _groups(batch.column("text")):
                shingles, sizes = shingle_sets(texts, width)
                full = np.flatnonzero(sizes)
                sets, rows, bands = ([None] * len(texts) for _ in range(3))
                if len(full):
                    begins = (np.cumsum(sizes) - sizes)[full]
                    both = np.stack([np.bitwise_xor.reduceat(mix(shingles), begins), np.add.reduceat(shingles, begins)], axis=1)
                    minima = least_hashes(shingles, sizes[full])
                    keys = np.arange(BANDS, dtype=np.uint64)
                    for k in range(BAND_ROWS):
                        keys = mix(keys) + minima[:, k::BAND_ROWS]
                    for i, pair, row, band in zip(full, both, minima.astype(np.uint16).view(np.int16), mix(keys).view(np.int64),
                                                  strict=True):
                        sets[i], rows[i], bands[i] = pair.tobytes(), row, band
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
                     pa.array(rows, pa.list_(pa.int16())), pa.array(bands, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "set_hash", "signature", "bands"])
                at += len(texts)

    return documents.select(F.col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash binary, signature array<short>, bands array<long>")


def _verify(pairs: DataFrame, candidates: DataFrame, width: int, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keep = likely_similar(_rows(batch.column("sa")), _rows(batch.column("sb")))
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("ta"), batch.column("tb"), strict=True):
                left, right = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= SIMILARITY_PERCENT * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    signed = candidates.select("doc_id", "signature")
    survivors = scratch.store(pairs.join(signed.toDF("a", "sa"), "a").join(signed.toDF("b", "sb"), "b")
                              .select("a", "b", "sa", "sb").mapInArrow(prune, "a long, b long"))
    needed = survivors.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _with_sets(candidates.select("doc_id", "text").join(needed, "doc_id"), width)
    return (survivors.join(sets.toDF("a", "ta"), "a").join(sets.toDF("b", "tb"), "b")
            .select("a", "b", "ta", "tb").mapInArrow(compare, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the least id of its group) and kept.

    Takes (doc_id, text) with integer ids; other columns are ignored. Groups are the
    connected components of links between documents whose sets of shingles have a
    Jaccard similarity of at least 80 %. Texts shorter than a shingle are one shingle;
    NULL, empty and blank texts have none and stay alone. Repeated rows are copies of
    each other and share their verdict. An empty table gives an empty result.
    """
    checkpoint_root(documents.sparkSession)
    scratch, result = (Scratch(documents.sparkSession, name) for name in ("near_duplicates", "duplicate_groups"))
    signed = scratch.store(_signatures(documents, shingle_words))
    # Equal sets are one class, led by its least id; their signatures are equal too.
    classes = scratch.store(signed.where("set_hash IS NOT NULL").groupBy("set_hash", "n_shingles").agg(
        F.min("doc_id").alias("class_id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    leaders = classes.withColumnRenamed("class_id", "doc_id").drop("set_hash")

    rows = leaders.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("bucket")
    members = scratch.store(rows.join(shared, "bucket"))
    # Only members of shared buckets are ever compared; they are few, and are kept with their texts.
    texts = documents.select(F.col("doc_id").cast("long"), text_or_empty("text").cast("binary").alias("text"))
    candidates = scratch.store(leaders.join(members.select("doc_id").distinct(), "doc_id").join(texts, "doc_id")
                               .dropDuplicates(["doc_id"]).select("doc_id", "signature", "bands", "text"))

    # The leaders of a bucket are picked by hashes, so that a group's buckets have different ones.
    chosen = members.groupBy("bucket").agg(F.array(*[
        F.min_by("doc_id", F.xxhash64("doc_id", "bucket", F.lit(k))) for k in range(LEADERS)]).alias("leaders"))
    led = members.join(chosen, "bucket").select("doc_id", F.explode("leaders").alias("leader")).where("doc_id != leader")
    joined = connected_components(_verify(
        led.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct(),
        candidates, shingle_words, scratch))
    members = scratch.store(members.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component")))

    sizes = members.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("shingles"))
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("n", "component"))["component"].alias("largest"), F.count(F.lit(1)).alias("parts"),
        F.sum("n").alias("members"), F.sum("shingles").alias("shingles")).where("parts > 1")
    unsettled = scratch.store(members.join(largest, "bucket"))
    in_blocks = _compare_blocks(unsettled.where(F.col("members") > MOST_JOINED), candidates, shingle_words)
    open_members = unsettled.where(F.col("members") <= MOST_JOINED).join(
        candidates.select("doc_id", "bands", "signature"), "doc_id")
    outside = open_members.where("component != largest").select(
        F.col("bucket").alias("other_bucket"), F.col("doc_id").alias("other"), F.col("component").alias("other_component"),
        F.col("bands").alias("other_bands"), F.col("signature").alias("other_signature"))
    # A pair meets in many buckets and is taken in the first it shares.
    first_shared = F.get(F.array_intersect("bands", "other_bands"), F.lit(0)) == F.col("bucket")
    # Groups that stay apart are large where many texts are a little too different; the whole
    # signature's bound keeps their pairs from being written at all.
    matches = F.size(F.filter(F.zip_with("signature", "other_signature", lambda a, b: a == b), lambda same: same))
    met = open_members.join(outside, (F.col("bucket") == F.col("other_bucket"))
                            & (F.col("component") != F.col("other_component")) & first_shared
                            & (matches >= int(_BOUNDS[-1])))
    found = _verify(met.select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct(),
                    candidates, shingle_words, scratch)
    grouped = connected_components(joined.toDF("a", "b").unionByName(in_blocks).unionByName(found))

    of_class = classes.join(grouped, F.col("class_id") == F.col("node"), "left").select(
        F.col("set_hash").alias("hash"), F.col("n_shingles").alias("n"), F.coalesce("component", "class_id").alias("component_id"))
    groups = result.store(
        signed.select("doc_id", "n_shingles", "set_hash")
        .join(of_class, (F.col("set_hash") == F.col("hash")) & (F.col("n_shingles") == F.col("n")), "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id")))
    scratch.remove()
    return groups
