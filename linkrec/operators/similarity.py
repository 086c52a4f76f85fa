"""Exact nearest neighbours by cosine among the vectors of a factor table.

Vectors are filed under the nearest of some centres.  All members of a block lie within
an angle of its centre, so no member can be closer to a vector than that vector's angle
to the centre less the block's angle.  A first pass inside the own block tells how close
the k-th neighbour is at least; a vector then visits only blocks that may hold a closer
one.  The result is that of comparing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.operators.scoring import best_of, exact_scores, factor_matrix
from linkrec.session import ship_package, written

# Vectors compared in one task on either side.
BLOCK = 4096
CHUNK = 512
# Centres are sent to every task, so their number has an end; blocks above BLOCK are split instead.
MAX_CENTRES = 16_384
# Bounds are taken a little wider than rounding could make them.
SLACK = 1e-7


def _units(matrix: np.ndarray) -> np.ndarray:
    largest = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All cosines; equal vectors give exactly 1, and equal pairs of vectors equal values."""
    # Summed in the order of the dot products.
    of_a, of_b = (sum(m[:, j] * m[:, j] for j in range(m.shape[1])) for m in (a, b))
    return exact_scores(a, b) / np.sqrt(of_a[:, None] * of_b[None, :])


def _closest(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The k vectors of one block most alike to each vector of another, itself left out."""
    ids, others = left["id"].to_numpy(), right["id"].to_numpy()
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(ids) and len(others):
        a, b = factor_matrix(left), factor_matrix(right)
        for start in range(0, len(ids), CHUNK):
            cosines = _cosines(a[start : start + CHUNK], b)
            cosines[ids[start : start + CHUNK, None] == others[None, :]] = -np.inf
            row, item = best_of(cosines, others, k)
            found.append((ids[start + row], others[item], cosines[row, item]))
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["id", "other", "similarity"])


def most_similar(factors: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """The k most similar other rows for each row of ``id, features``: ``id, position, other, similarity``.

    Similarity is the cosine in double precision, highest first, equal ones by the smaller
    id.  Vectors of zeros (or without entries) have no neighbours and are nobody's.  Ids are
    whole numbers, each used once.
    """
    spark = factors.sparkSession
    ship_package(spark)
    rows = factors.select(F.col("id").cast("long").alias("id"), F.transform("features", lambda x: x.cast("double")).alias("features"))
    # Cosines do not change with length, and this keeps squares of tiny or huge entries in range; powers of two lose no digits.
    largest = F.array_max(F.transform("features", F.abs))
    power = F.pow(F.lit(2.0), F.floor(F.log2(largest)).cast("double"))
    rows = rows.where(largest > 0).withColumn("features", F.transform("features", lambda x: x / power))
    wanted = min(MAX_CENTRES, max(1, -(-rows.count() // block)))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(wanted).toArrow()
    empty = "id long, position int, other long, similarity double"
    if not len(sample):
        return spark.createDataFrame([], empty)
    centres = spark.sparkContext.broadcast(_units(factor_matrix(sample)))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cosines = _units(factor_matrix(pa.Table.from_batches([batch]))) @ centres.value.T
                nearest = cosines.argmax(axis=1)
                angle = np.arccos(np.clip(cosines[np.arange(len(nearest)), nearest], -1, 1))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(angle)], names=["id", "features", "centre", "angle"])

    filed = written(rows.mapInArrow(file, "id long, features array<double>, centre long, angle double"), "filed-vectors")
    sizes = filed.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / block).alias("splits"))
    placed = filed.join(F.broadcast(sizes), "centre").select("id", "features", "centre", "angle", F.pmod(F.xxhash64("id"), F.col("splits")).alias("split"))
    placed = written(placed, "placed-vectors")
    # One row for each block of about ``block`` vectors.
    blocks = placed.groupBy("centre", "split").agg(F.max("angle").alias("angle")).orderBy("centre", "split").toPandas()
    reach = spark.sparkContext.broadcast(tuple(blocks[c].to_numpy() for c in ("centre", "split", "angle")))

    place = ["centre", "split"]
    inside = placed.groupBy(*place).applyInArrow(lambda a: _closest(a, a, k), "id long, other long, similarity double")
    # The k-th similarity so far; without k neighbours there is no floor yet.
    floors = inside.groupBy("id").agg(F.when(F.count(F.lit(1)) >= k, F.min("similarity")).alias("floor"))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, split, angle = reach.value
        for batch in batches:
            if batch.num_rows:
                to_centre = np.arccos(np.clip(_units(factor_matrix(pa.Table.from_batches([batch]))) @ centres.value.T, -1, 1))
                best = np.cos(np.clip(to_centre[:, centre] - angle - SLACK, 0, np.pi)) + SLACK
                row, at = np.nonzero(best >= batch.column("floor").to_numpy(zero_copy_only=False)[:, None])
                for start in range(0, len(row), BLOCK):
                    r, b = row[start : start + BLOCK], at[start : start + BLOCK]
                    columns = [batch.column("id").take(pa.array(r)), batch.column("features").take(pa.array(r)), pa.array(centre[b]), pa.array(split[b])]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "features", *place])

    asking = placed.join(floors, "id", "left").select("id", "features", F.coalesce("floor", F.lit(-2.0)).alias("floor"))
    visits = asking.mapInArrow(visit, "id long, features array<double>, centre long, split long")
    # Visitors of one block are dealt into groups too, and the block goes to each group that has any.
    groups = max(1, -(-placed.count() // (2 * block)))
    visits = written(visits.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))), "visits")
    met = [*place, "group"]
    wanted_by = visits.select(*(F.col(c).alias(c) for c in met)).distinct()
    hosts = placed.select("id", "features", *place).join(wanted_by, place)
    found = visits.groupBy(*met).cogroup(hosts.groupBy(*met)).applyInArrow(lambda a, b: _closest(a, b, k), "id long, other long, similarity double")
    w = Window.partitionBy("id").orderBy(F.col("similarity").desc(), F.col("other"))
    ranked = found.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return ranked.select("id", F.col("position").cast("int").alias("position"), "other", "similarity")
