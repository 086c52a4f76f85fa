"""Embedding whitening by Chebyshev-filtered subspace iteration.

Entries are put on an integer grid, so sums and deviations are exact.  The leading
eigenvectors of the covariance V are then found without ever forming V: a pass over
the vectors gives VQ = XᵀXQ / n for a block Q of directions, with X centred.  Every
cycle projects V on the block (QR and Rayleigh-Ritz) and measures what is left,
``Vq - eq``.  While that is too large for a wanted direction, a Chebyshev polynomial of
V is applied to the block by its recurrence, one pass for each degree; it damps the
part of the spectrum below the block and lifts the part above.

The driver holds a block of dimensions x directions and nothing that grows with the
number of vectors.  Each task sends one such block per pass, and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.llm import common

COMPONENTS = 32
# Directions beyond the wanted ones: they let the wanted ones converge where eigenvalues lie close together.
GUARDS = 32
GRID, OFFSET = 64, 1_000_000
DEGREE = 12
# A direction is certified when V maps it to its multiple up to this share of the largest eigenvalue.
TOLERANCE = 1e-12
MAX_CYCLES = 500

WHITENED = "n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def on_grid(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``_x``, the entries as whole numbers; rows without a fully finite vector go."""
    number = F.transform(vector, lambda c: c.cast("double"))
    finite = F.forall(number, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    x = F.transform(number, lambda c: F.floor(c * GRID) + OFFSET)
    return vectors.where(F.col(vector).isNotNull() & finite).withColumn("_x", x)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sums(rows: DataFrame, dims: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sums = _matrix(batch.column(0)).sum(axis=0)
                columns = [pa.array(np.arange(dims)), pa.array(np.full(dims, batch.num_rows)), pa.array(sums)]
                yield pa.RecordBatch.from_arrays(columns, names=["at", "n", "s"])

    parts = rows.select("_x").mapInArrow(add, "at long, n long, s long")
    found = parts.groupBy("at").agg(F.sum("n").alias("n"), F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).orderBy("at").collect()
    return found[0]["n"], [int(r["s"]) for r in found]


def _centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """x minus the mean; the whole part is taken off in integers, so no digits are lost."""
    whole = [s // n for s in sums]
    rest = [float(Fraction(s - n * w, n)) for s, w in zip(sums, whole)]
    return (x - np.array(whole, np.int64)).astype(np.float64) - np.array(rest)


def covariance_product(rows: DataFrame, n: int, sums: list[int]) -> Callable[[np.ndarray], np.ndarray]:
    """A function that gives VQ for a block Q by one pass over the vectors."""

    def product(block: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                if batch.num_rows:
                    x = _centred(_matrix(batch.column(0)), n, sums)
                    total += x.T @ (x @ block)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "v"])

        parts = rows.select("_x").mapInArrow(multiply, "at long, v double")
        found = parts.groupBy("at").agg(F.sum("v").alias("v")).toPandas().sort_values("at")
        return found["v"].to_numpy().reshape(block.shape) / n

    return product


def leading_eigenvectors(
    product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, guards: int = GUARDS, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the covariance by a block.  Raises ``ArithmeticError`` if
    the wanted directions cannot be certified.
    """
    wanted = min(wanted, dims)
    width = min(dims, wanted + guards)
    block = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, width)))[0]
    for _ in range(MAX_CYCLES):
        image = product(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        left = np.linalg.norm(image - block * values, axis=0)[:wanted]
        if left.max() <= TOLERANCE * max(values[0], 0.0):
            return values[:wanted], block[:, :wanted]
        # All eigenvalues below the block's smallest lie between 0 and it: map that range to [-1, 1].
        middle = max(values[-1], TOLERANCE * values[0]) / 2
        before, now = block, (image - middle * block) / middle
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (product(now) - middle * now) / middle - before
            scale = np.abs(now).max()
            before, now = before / scale, now / scale
        block = np.linalg.qr(now)[0]
    raise ArithmeticError(f"eigenvectors not certified after {MAX_CYCLES} cycles")


def _squares(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Exact squared length of n times the deviation from the mean, in whole numbers."""
    largest = max(abs(n * int(x.max()) - min(sums)), abs(n * int(x.min()) - max(sums)), 1)
    if largest * largest * x.shape[1] < 1 << 63:
        return pa.array(((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
    from decimal import Decimal

    exact = [Decimal(sum((n * v - s) ** 2 for v, s in zip(row, sums))) for row in x.tolist()]
    return pa.array([d if d.adjusted() < 38 else None for d in exact], pa.decimal128(38, 0))


def _whiten_alike(rows: DataFrame, dims: int, id_column: str, components: int, guards: int) -> DataFrame:
    """Whiten vectors of one length."""
    n, sums = _sums(rows, dims)
    product = covariance_product(rows, n, sums)
    values, vectors = leading_eigenvectors(product, dims, components, guards)
    spread = values > max(values[0], 0.0) * dims * np.finfo(float).eps
    values, vectors = values[spread], vectors[:, spread]
    scaled = vectors / np.sqrt(values)
    identity_error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max()) if len(values) else None
    kept_type = rows.schema[id_column].dataType

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                white = _centred(x, n, sums) @ scaled
                borders = pa.array(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1])
                lists = pa.ListArray.from_arrays(borders, pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), _squares(x, n, sums), lists], names=["id", "deviation", "whitened"])

    out = rows.select(F.col(id_column).alias("id"), "_x").mapInArrow(
        project, f"id {kept_type.simpleString()}, deviation decimal(38,0), whitened array<double>"
    )
    if len(values):
        # The trace is the mean squared deviation over all vectors.
        total = float(Fraction(_total_square(rows, n, sums), n))
        shares = F.array(*[F.lit(float(v / total)) for v in values])
    else:
        shares = F.array().cast("array<double>")
    return out.select(
        F.col("id").alias(id_column),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        shares.alias("explained"),
        F.lit(identity_error).cast("double").alias("identity_error"),
    )


def _total_square(rows: DataFrame, n: int, sums: list[int]) -> Fraction:
    """Sum of all squared deviations from the mean."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = float(sum((_centred(_matrix(b.column(0)), n, sums) ** 2).sum() for b in batches if b.num_rows))
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["v"])

    return Fraction(rows.select("_x").mapInArrow(add, "v double").agg(F.sum("v")).first()[0])


def whiten(
    vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, guards: int = GUARDS
) -> DataFrame:
    """Every usable vector on the leading directions of all vectors, scaled to variance one.

    Per row: the id, ``n`` (vectors of the fit), ``deviation`` (squared length of n times
    the distance from the mean, exact), ``whitened`` and ``explained`` (an entry for each
    component, largest variance first) and ``identity_error``, the largest entry by which
    the covariance of ``whitened`` misses the identity.

    Rows whose vector is null or holds null or non-finite entries are left out.  Vectors
    of different lengths are fitted apart.  Repeated rows and null ids count like any
    other.  Directions without variance have no component, so equal vectors have none at
    all.  A deviation of over 38 digits is null.  No vectors give no rows.
    """
    common.prepare(vectors)
    rows = common.stored(on_grid(vectors.select(id_column, vector), vector).select(id_column, "_x"), "grid-vectors")
    sizes = [r[0] for r in rows.groupBy(F.size("_x")).count().orderBy("count").collect()]
    parts = [_whiten_alike(rows.where(F.size("_x") == d), d, id_column, components, guards) for d in sizes if d]
    if not parts:
        return rows.sparkSession.createDataFrame([], f"{id_column} {rows.schema[id_column].dataType.simpleString()}, {WHITENED}")
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
