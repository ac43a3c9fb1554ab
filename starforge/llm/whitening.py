"""Whitening of embeddings on their leading components, by Chebyshev-filtered subspace iteration.

The covariance matrix V is never formed. A pass over the vectors gives VQ for a narrow block Q: each
task centres its vectors X and returns XᵀXQ. A few Lanczos steps find where the unwanted eigenvalues
lie; a Chebyshev polynomial in V, which stays small there and grows steeply outside, is applied to the
block by its recurrence, one pass per degree. QR makes the block orthonormal and Rayleigh-Ritz turns it
to eigenvectors. This repeats until the residuals of all wanted pairs certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.scratch import Scratch

COMPONENTS = 16
GUARDS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
DEGREE = 10
LANCZOS_STEPS = 10
MOST_ROUNDS = 12
# Residual of a certified pair, relative to the largest eigenvalue: a few roundings of a double.
TOLERANCE = 1e-14
# Partial sums that the driver adds up itself.
MOST_PARTIALS = 64
ROWS_AT_ONCE = 4096


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


@dataclass(frozen=True)
class Centre:
    """The mean of whole-numbered vectors as a whole part and an exact remainder."""

    count: int
    sums: tuple[int, ...]

    @property
    def whole(self) -> np.ndarray:
        return np.array([s // self.count for s in self.sums], dtype=np.int64)

    @property
    def rest(self) -> np.ndarray:
        return np.array([s % self.count for s in self.sums], dtype=np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.count

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The sum over dimensions of (count * x - sums)^2, exactly."""
        apart = x - self.whole
        largest = self.count * (int(np.abs(apart).max(initial=0)) + 1)
        if largest ** 2 * x.shape[1] < 2 ** 63:
            squares = ((self.count * apart - self.rest) ** 2).sum(axis=1).tolist()
        else:
            squares = ((self.count * apart.astype(object) - self.rest.astype(object)) ** 2).sum(axis=1)
        return pa.array(map(Decimal, squares), pa.decimal128(38, 0))


class Vectors:
    """A stored table of distinct vectors ``x``, summed over in distributed passes."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        self.partitions = rows.rdd.getNumPartitions()

    def total(self, work: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
        """The sum of ``work`` over blocks of vectors, flat. Many partial sums are first added up by Spark."""
        def over(name: str, term: Callable[[np.ndarray], np.ndarray]):
            def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = None
                for batch in batches:
                    for start in range(0, len(batch), ROWS_AT_ONCE):
                        part = term(_matrix(batch.column(name).slice(start, ROWS_AT_ONCE)))
                        total = part if total is None else total + part
                if total is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["part"])
            return add

        parts = self.rows.mapInArrow(over("x", work), f"part array<{kind}>")
        left = self.partitions
        while left > MOST_PARTIALS:
            left = -(-left // MOST_PARTIALS)
            parts = parts.repartition(left).mapInArrow(over("part", lambda p: p.sum(axis=0)), f"part array<{kind}>")
        return np.sum([row.part for row in parts.collect()], axis=0)

    def centre(self) -> Centre:
        sums = self.total(lambda x: np.append(x.sum(axis=0), len(x)), "long")
        return Centre(int(sums[-1]), tuple(int(s) for s in sums[:-1]))


@dataclass(frozen=True)
class Whitening:
    """Leading eigenvectors (columns) with their eigenvalues, and how well they whiten the fitted vectors."""

    centre: Centre
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centre.centred(x) @ (self.vectors / np.sqrt(self.values))


def _unwanted_floor(apply: Callable[[np.ndarray], np.ndarray], start: np.ndarray) -> float:
    """A lower bound for nearly all of the spectrum, from a few Lanczos steps with full orthogonalization."""
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(LANCZOS_STEPS, len(start))):
        step = apply(basis[-1][:, None])[:, 0]
        diagonal.append(basis[-1] @ step)
        for _ in range(2):
            step = step - np.array(basis).T @ (np.array(basis) @ step)
        beside.append(np.linalg.norm(step))
        if beside[-1] <= 1e-12 * abs(diagonal[0]):
            break
        basis.append(step / beside[-1])
    inner = np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1)
    values, vectors = np.linalg.eigh(inner)
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def _filtered(apply: Callable[[np.ndarray], np.ndarray], block: np.ndarray, low: float, high: float,
              top: float) -> np.ndarray:
    """The block after a Chebyshev polynomial that is small from ``low`` to ``high`` and 1 at ``top``."""
    half, middle = (high - low) / 2, (high + low) / 2
    scale = first = half / (top - middle)
    before, block = block, (apply(block) - middle * block) * (first / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, block = block, (2 * following / half) * (apply(block) - middle * block) - scale * following * before
        scale = following
    return block


def leading_eigenpairs(apply: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their vectors, of a symmetric matrix known by its products.

    Where the filter can't tell wanted from unwanted eigenvalues, because they are nearly equal, the
    block grows to all dimensions, on which Rayleigh-Ritz alone is exact.
    """
    random = np.random.default_rng(0)
    width = min(dims, wanted + GUARDS)
    block = np.linalg.qr(random.standard_normal((dims, width)))[0] if width < dims else np.eye(dims)
    low = _unwanted_floor(apply, random.standard_normal(dims)) if width < dims else 0.0
    last = np.inf
    for round_number in range(MOST_ROUNDS + 1):
        image = apply(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        # Once rounding alone is left, a further round gains nothing.
        exact = residual <= TOLERANCE * values[0] or (residual <= 100 * TOLERANCE * values[0] and residual > last / 2)
        if width == dims or exact:
            return values[:wanted], block[:, :wanted]
        last = residual
        if round_number == MOST_ROUNDS - 1 or not low < values[-1] < values[0]:
            width, block = dims, np.eye(dims)
        else:
            block = np.linalg.qr(_filtered(apply, block, low, values[-1], values[0]))[0]
    raise AssertionError("the last round spans all dimensions")


def fit_whitening(vectors: Vectors, components: int = COMPONENTS) -> Whitening:
    centre = vectors.centre()
    n, dims = centre.count, len(centre.sums)

    def apply(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            x = centre.centred(x)
            return x.T @ (x @ block)

        return vectors.total(product).reshape(block.shape) / n

    trace = float(vectors.total(lambda x: np.array([(centre.centred(x) ** 2).sum()]))[0]) / n
    none = Whitening(centre, np.zeros(0), np.zeros((dims, 0)), trace, 0.0)
    if trace == 0:
        return none
    values, basis = leading_eigenpairs(apply, dims, min(components, dims))
    varied = values > values[0] * dims * 1e-13
    fit = Whitening(centre, values[varied], basis[:, varied], trace, 0.0)

    def spread(x: np.ndarray) -> np.ndarray:
        x = fit.project(x)
        return np.vstack((x.T @ x, x.sum(axis=0)))

    sums = vectors.total(spread).reshape(-1, len(fit.values)) / n
    error = np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(len(fit.values))).max()
    return Whitening(centre, fit.values, fit.vectors, trace, float(error))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector: vec_id, component, n, deviation, whitened, explained, identity_error.

    Takes ``vec_id`` of any type and ``embedding``, an array of numbers; other columns are ignored, so their
    names can't clash. Entries are first rounded down to 64ths. The components are fitted to the distinct vectors, so
    copies have no weight, and are numbered from 1 by falling variance. ``n`` is the number of these vectors,
    ``deviation`` n^2 times the squared distance from their mean, exactly; ``explained`` is the component's share of
    the variance and ``identity_error`` how far the whitened vectors' covariance is from the identity.

    Rows whose vector is NULL, empty or holds NULL, NaN or infinite entries are left out, and so are
    vectors of another length than most. Repeated rows get their result each. Components
    without variance can't be whitened and are left out: a table with a single distinct vector, or none, gives an
    empty result. Entries may be up to 2^40 in size.
    """
    scratch = Scratch(embeddings.sparkSession, "whitening")
    finite = F.forall("embedding", lambda e: e.isNotNull() & (F.abs(e.cast("double")) < float("inf")))
    points = scratch.store(embeddings.where(finite & (F.size("embedding") > 0)).select(
        "vec_id", F.transform("embedding", lambda e: F.floor(e.cast("double") * STEPS_PER_UNIT) + OFFSET).alias("x")))
    id_type = embeddings.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    length = points.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    if length is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    points = points.where(F.size("x") == length.dims)
    fit = fit_whitening(Vectors(scratch.store(points.select("x").distinct())), components)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = len(fit.values)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                x = _matrix(part.column("x"))
                row = pa.array(np.repeat(np.arange(len(x)), kept))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(row), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                     pa.repeat(fit.centre.count, len(row)), fit.centre.deviations(x).take(row),
                     pa.array(fit.project(x).ravel()), pa.array(np.tile(fit.values / fit.trace, len(x))),
                     pa.repeat(fit.identity_error, len(row))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return points.mapInArrow(project, schema)
