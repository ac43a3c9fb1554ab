"""A quality classifier with learned subword embeddings.

A text is cut into words, pairs of neighbouring words and character n-grams (over
UTF-8 bytes, word edges included). Each unit hashes to a learned vector; all pairs
of a word with itself share one, so that repetition is learned as such. A document
is the mean of its vectors, and a softmax layer turns that mean into class probabilities. Vectors
and layer are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled documents.

For scoring, the product of vectors and layer is one number per hash bucket. So
the model is a table of fixed size, and scoring a text of any length is a sum
over that table, taken in pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import text_or_empty

BUCKETS = 1 << 18
NGRAM_SIZES = (3, 4, 5)
DIMENSIONS = 8
EPOCHS = 4
LEARNING_RATE = 0.5
# A unit's share of a text is small, and so is its gradient; vectors learn this much faster than the layer.
VECTOR_SPEED = 100
# The most labelled documents to learn from; more add little to a model of this size.
SAMPLE_DOCUMENTS = 6000
THRESHOLD = 0.7
# Bytes of text that are hashed at a time, small enough for the processor's cache.
PIECE_BYTES = 1 << 18

_PRIME = np.uint32(16777619)
_WORD_PRIME = 1099511628211
_IS_BLANK = np.zeros(256, dtype=bool)
_IS_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWERS = _powers(_WORD_PRIME, PIECE_BYTES + 2)
_INVERSES = _powers(pow(_WORD_PRIME, -1, 1 << 64), PIECE_BYTES + 2)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    """Buckets from 1; bucket 0 stands for no unit."""
    mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(2246822519)
    return (mixed >> np.uint32(14)).astype(np.int32) % (BUCKETS - 1) + 1


def unit_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """Arrays over byte positions with the bucket of the unit that starts there, 0 for none.

    ``data`` begins and ends with a blank. The first arrays hold words and word pairs, then one per n-gram size.
    """
    blank = _IS_BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data * _POWERS[:len(data)], out=sums[1:])
    whole = (sums[ends] - sums[starts]) * _INVERSES[starts]
    words = np.zeros(len(data), dtype=np.int32)
    words[starts] = _bucket(((whole >> np.uint64(32)) ^ whole).astype(np.uint32))
    yield words
    pair = whole[:-1] * np.uint64(31) + whole[1:]
    pair[whole[:-1] == whole[1:]] = 1
    pairs = np.zeros(len(data), dtype=np.int32)
    pairs[starts[:-1]] = _bucket(((pair >> np.uint64(32)) ^ pair).astype(np.uint32))
    yield pairs

    letters = np.where(blank, 32, data).astype(np.uint32)
    hashes, inner = letters, np.zeros(len(data), dtype=bool)
    for n in range(2, max(NGRAM_SIZES) + 1):
        size = len(data) - n + 1
        if size <= 0:
            return
        hashes = hashes[:size] * _PRIME + letters[n - 1:]
        if n > 2:
            inner = inner[:size] | blank[n - 2:n - 2 + size]
        else:
            inner = inner[:size]
        if n in NGRAM_SIZES:
            yield np.where(inner, 0, _bucket(hashes + np.uint32(n)))


def _pieces(text: bytes) -> Iterator[bytes]:
    """The text in pieces of bounded size, cut at blanks where there are any."""
    at, most = 0, PIECE_BYTES - 2
    while len(text) - at > most:
        cut = max(text.rfind(b" ", at, at + most), text.rfind(b"\n", at, at + most))
        cut = cut if cut > at else at + most
        yield text[at:cut]
        at = cut
    yield text[at:]


@dataclass(frozen=True)
class QualityModel:
    """``table`` adds up to a document's log odds of being good, with ``bias``."""

    table: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of the good class per text; a text without words gets the bias alone."""
        total, units = np.zeros(len(texts)), np.zeros(len(texts))
        owners: list[int] = []
        held: list[bytes] = []
        size = 1

        def add() -> None:
            data = np.frombuffer(b" " + b" ".join(held) + b" ", dtype=np.uint8)
            starts = np.concatenate(([0], np.cumsum([len(p) + 1 for p in held])[:-1]))
            for buckets in unit_buckets(data):
                at = np.minimum(starts, len(buckets) - 1)
                np.add.at(total, owners, np.add.reduceat(self.table[buckets], at))
                np.add.at(units, owners, np.add.reduceat((buckets > 0).astype(np.int64), at))

        for i, text in enumerate(texts):
            for piece in _pieces(text):
                if held and size + len(piece) + 1 > PIECE_BYTES:
                    add()
                    owners, held, size = [], [], 1
                owners.append(i)
                held.append(piece)
                size += len(piece) + 1
        if held:
            add()
        return 1 / (1 + np.exp(-np.clip(total / np.maximum(units, 1) + self.bias, -30, 30)))


def text_units(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text's units and the share of each: at most one entry per bucket, however long the text."""
    units = [b[b > 0] for p in _pieces(text) for b in unit_buckets(np.frombuffer(b" " + p + b" ", np.uint8))]
    buckets, counts = np.unique(np.concatenate(units), return_counts=True)
    return buckets, (counts / max(counts.sum(), 1)).astype(np.float32)


def train(texts: list[bytes], labels: list[int], seed: int = 7) -> QualityModel:
    return learn([text_units(text) for text in texts], labels, seed)


def learn(documents: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer. Without examples of both classes the model is the smoothed share of good ones."""
    good = sum(labels)
    if good in (0, len(labels)):
        return QualityModel(np.zeros(BUCKETS), float(np.log((good + 1) / (len(labels) - good + 1))))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps, step = EPOCHS * len(documents), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(documents)):
            buckets, shares = documents[i]
            rate = LEARNING_RATE * (1 - step / steps)
            mean = shares @ vectors[buckets]
            odds = np.exp(np.clip(mean @ layer + bias, -30, 30))
            error = odds / odds.sum()
            error[labels[i]] -= 1
            vectors[buckets] -= rate * VECTOR_SPEED * np.outer(shares, layer @ error)
            layer -= rate * np.outer(mean, error)
            bias -= rate * error
            step += 1
    table = vectors @ (layer[:, 1] - layer[:, 0])
    table[0] = 0
    return QualityModel(table, float(bias[1] - bias[0]))


def fit_quality_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from at most ``sample`` of the labelled documents, chosen by a hash of their ids.

    ``labels`` has (doc_id, quality), 1 for good; rows with a NULL are ignored. Only
    ids, texts and labels are read. The texts are cut into units where they lie; one task learns from these, and
    only the finished model comes to the driver.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .where("doc_id IS NOT NULL AND quality IN (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
              .limit(sample))
    # The sample's size is bounded by its parameter, so it may be broadcast.
    rows = (documents.select("doc_id", text_or_empty("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", F.xxhash64("text").alias("text_hash"), "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [text_units(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([u[0] for u in units], pa.list_(pa.int32())),
                 pa.array([u[1] for u in units], pa.list_(pa.float32()))],
                names=["doc_id", "quality", "text_hash", "buckets", "shares"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # In a fixed order, so that the same documents give the same model.
        found = [(tuple(c[i].as_py() for c in batch.columns[:3]), batch.column("buckets")[i].values.to_numpy(),
                  batch.column("shares")[i].values.to_numpy()) for batch in batches for i in range(len(batch))]
        found.sort(key=lambda row: row[0])
        model = learn([row[1:] for row in found], [row[0][1] for row in found])
        yield pa.RecordBatch.from_arrays([pa.array([model.table.astype(np.float64).tobytes()], pa.binary()), pa.array([model.bias])],
                                         names=["weights", "bias"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    units = rows.mapInArrow(cut, f"doc_id {id_type}, quality int, text_hash long, buckets array<int>, shares array<float>")
    model = units.repartition(1).mapInArrow(fit, "weights binary, bias double").first()
    return QualityModel(np.frombuffer(model.weights), model.bias) if model else learn([], [])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: (doc_id, text_hash, score), from the whole text alone.

    Other columns are ignored. NULL and empty texts get the model's bias. Repeated
    rows get equal scores; an empty table gives an empty result.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(scores, pa.float64())],
                names=["doc_id", "text_hash", "score"])

    return (documents.select("doc_id", F.xxhash64(text_or_empty("text")).alias("text_hash"),
                             text_or_empty("text").cast("binary").alias("text"))
            .mapInArrow(score, f"doc_id {id_type}, text_hash long, score double"))


def keep_quality(documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` whose text scores at least ``threshold``, with all their columns unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(shared.value.scores(texts) >= threshold))

    return documents.mapInArrow(keep, documents.schema)
