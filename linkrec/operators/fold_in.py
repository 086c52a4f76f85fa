"""Factor vectors for users or posts that a saved model lacks, without retraining.

Alternating least squares fits a user while posts stay fixed (and a post while users
stay fixed) by one small linear system: (YᵀY + reg·n·I) x = Yᵀr, with the fixed vectors
Y and the n ratings r.  That rule gives newcomers a vector from their ratings alone.

Newcomers with few ratings are solved many to a task.  The ratings of a busy one are
dealt into parts; each part sums its share of YᵀY and Yᵀr, Spark adds the shares up, and
only the finished system, whose size is that of the model's rank, is solved in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.session import ship_package, written

# Ratings that one task holds at a time.
PART_RATINGS = 65_536


def _solve(gram: np.ndarray, right: np.ndarray, n: int, reg: float) -> np.ndarray:
    return np.linalg.solve(gram + reg * n * np.eye(len(right)), right)


def deal_ratings(ratings: DataFrame, factors: DataFrame, part_ratings: int) -> tuple[DataFrame, DataFrame]:
    """Ratings with the vector of what they rate, dealt into parts that one task can hold; and each rater's parts.

    A rater with more than ``part_ratings`` ratings is their parts' ``_owner`` and is split
    by what they rated.  All others are dealt whole into parts without an owner.
    """
    fixed = factors.select(F.col("id").cast("long").alias("other"), "features")
    rows = ratings.select(F.col("id").cast("long").alias("id"), F.col("other").cast("long").alias("other"), F.col("rating").cast("double").alias("rating"))
    rows = written(rows.join(fixed.select("other"), "other", "left_semi"), "known-ratings")
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    blocks = max(1, -(-rows.count() // part_ratings))
    busy, parts = F.col("n") > part_ratings, F.ceil(F.col("n") / part_ratings)
    owner = F.when(busy, F.col("id")).alias("_owner")
    block = F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long"))
    dealt = rows.join(counts, "id").join(fixed, "other").select(
        "id", "other", "n", "rating", "features", owner, F.when(busy, F.pmod(F.xxhash64("other"), parts)).otherwise(block).alias("_part")
    )
    every = F.when(busy, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(block))
    return dealt, counts.select("id", "n", owner, F.explode(every).alias("_part"))


def added_up(shares: DataFrame) -> DataFrame:
    """The entry-wise sum of the arrays ``values`` of each ``id, n_ratings``."""
    entries = shares.select("id", "n_ratings", F.posexplode("values").alias("at", "value"))
    sums = entries.groupBy("id", "n_ratings", "at").agg(F.sum("value").alias("value"))
    return sums.groupBy("id", "n_ratings").agg(F.sort_array(F.collect_list(F.struct("at", "value")))["value"].alias("values"))


def fold_in(ratings: DataFrame, factors: DataFrame, reg: float, part_ratings: int = PART_RATINGS) -> DataFrame:
    """One vector for each rater: ``id, n_ratings, features ARRAY<DOUBLE>``.

    ``ratings`` has ``id`` (who is to get a vector), ``other`` (an id of ``factors``) and
    ``rating``, each pair once.  Ratings whose ``other`` has no factor row do not count; an id
    left without ratings gets no row.
    """
    ship_package(ratings.sparkSession)
    dealt, _ = deal_ratings(ratings, factors, part_ratings)

    def sums(group: pa.Table) -> pa.Table:
        """A finished vector for each id, or for a busy one its share of the system."""
        features = group["features"].combine_chunks()
        y = features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), -1)
        r, ids, n = (group[c].to_numpy() for c in ("rating", "id", "n"))
        order = np.argsort(ids, kind="stable")
        borders = np.append(np.flatnonzero(np.append(True, np.diff(ids[order]) != 0)), len(ids))
        whole = group["_owner"][0].as_py() is None
        found = []
        for a, b in zip(borders, borders[1:]):
            at = order[a:b]
            gram, right = y[at].T @ y[at], y[at].T @ r[at]
            values = _solve(gram, right, b - a, reg) if whole else np.append(gram.ravel(), right)
            found.append((int(ids[at[0]]), int(n[at[0]]), values.tolist()))
        key, size, values = zip(*found)
        columns = [pa.array(key, pa.int64()), pa.array(size, pa.int64()), pa.array([whole] * len(key)), pa.array(values, pa.list_(pa.float64()))]
        return pa.table(columns, names=["id", "n_ratings", "whole", "values"])

    solved = written(
        dealt.groupBy("_owner", "_part").applyInArrow(sums, "id long, n_ratings long, whole boolean, values array<double>"), "folded-in"
    )
    systems = added_up(solved.where(~F.col("whole")))

    def finish(n: pa.Array, values: pa.Array) -> pa.Array:
        solutions = []
        for size, system in zip(n.to_pylist(), values):
            system = system.values.to_numpy()
            rank = int(np.sqrt(len(system)))  # rank² entries of the matrix and rank of the right side
            solutions.append(_solve(system[: rank * rank].reshape(rank, rank), system[rank * rank :], size, reg).tolist())
        return pa.array(solutions, pa.list_(pa.float64()))

    finished = systems.select("id", "n_ratings", F.arrow_udf(finish, "array<double>")("n_ratings", "values").alias("features"))
    return solved.where("whole").select("id", "n_ratings", F.col("values").alias("features")).unionByName(finished)
