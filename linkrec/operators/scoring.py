"""Scoring with factor tables: predictions, residuals, error and top-k lists.

A factor model is two tables ``id, features ARRAY<FLOAT>``: one row per user
id and one per post id.  Scores are dot products computed in double from
the stored floats, so results do not depend on how a model was fitted or
saved.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrec.session import ship_package

# Rows of the user and item blocks that meet in one task of the full top-k.
USER_BLOCK = 8192
ITEM_BLOCK = 8192
# Users scored per matrix product inside a task, bounding task memory.
USER_CHUNK = 512
# Users and items that meet in one task to measure a model's error, and ratings scored at once there.
ERROR_BLOCK = 65_536
RATING_CHUNK = 16_384
# Sets of items whose maxima show which scores can be among a user's best.
ITEM_SETS = 256


def dot(a: Column, b: Column) -> Column:
    """Dot product of two float arrays, in double, summed left to right."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, v: acc + v)


def predict_pairs(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Score ``(user_id, post_id)`` pairs; pairs without both factor rows drop out."""
    u = user_factors.select(F.col("id").alias("__u"), F.col("features").alias("__uf"))
    i = item_factors.select(F.col("id").alias("__i"), F.col("features").alias("__if"))
    scored = pairs.join(u, pairs.user_id == u.__u).join(i, pairs.post_id == i.__i)
    return scored.withColumn("prediction", dot(F.col("__uf"), F.col("__if"))).drop("__u", "__uf", "__i", "__if")


def residuals(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Actual rating, prediction and their difference for each scorable rating."""
    scored = predict_pairs(ratings, user_factors, item_factors)
    return scored.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("post_id").cast("long").alias("post_id"),
        "rating",
        "prediction",
        (F.col("rating") - F.col("prediction")).alias("error"),
    )


def mean_squared_error(residual_rows: DataFrame, error_col: str = "error") -> DataFrame:
    """One row: ``n_scored`` and ``mse`` (NULL when nothing was scored)."""
    return residual_rows.agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(F.col(error_col) * F.col(error_col)).alias("mse"),
    )


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(blocks)).cast("int")


def _blocks(table: DataFrame, size: int) -> int:
    return max(1, -(-table.count() // size))


def _squared_errors(users: pa.Table, items: pa.Table) -> pa.Table:
    """How many ratings of a block of users on a block of items can be scored, and their summed squared error."""
    n, total = 0, 0.0
    if len(users) and len(items):
        user_matrix, item_matrix, ids = factor_matrix(users), factor_matrix(items), items["id"].to_numpy()
        posts, ratings = users["posts"].combine_chunks(), users["ratings"].combine_chunks()
        row = np.repeat(np.arange(len(users)), np.diff(posts.offsets.to_numpy()))
        posts, ratings = posts.flatten().to_numpy(), ratings.flatten().to_numpy()
        order = np.argsort(ids)
        at = order[np.minimum(np.searchsorted(ids, posts, sorter=order), len(ids) - 1)]
        known = np.flatnonzero(ids[at] == posts)
        for start in range(0, len(known), RATING_CHUNK):
            some = known[start : start + RATING_CHUNK]
            error = ratings[some] - np.einsum("ij,ij->i", user_matrix[row[some]], item_matrix[at[some]])
            n, total = n + len(some), total + float(error @ error)
    return pa.table({"n": pa.array([n], pa.int64()), "total": pa.array([total], pa.float64())})


def error_in_blocks(ratings: DataFrame, user_factors: DataFrame, item_factors: DataFrame, block: int = ERROR_BLOCK) -> DataFrame:
    """``mean_squared_error`` of the residuals of many ratings, without a copy of both vectors for each rating.

    Users and items are dealt into blocks.  A user's vector goes, with the ratings, once to
    each block of items that the user rated.
    """
    ship_package(ratings.sparkSession)
    of_users, of_items = _blocks(user_factors, block), _blocks(item_factors, block)
    rated = ratings.select(
        F.col("user_id").cast("long").alias("id"), F.col("post_id").cast("long").alias("post"), F.col("rating").cast("double").alias("rating")
    ).where("id is not null and post is not null and rating is not null")
    lists = rated.groupBy("id", _block("post", of_items).alias("__items")).agg(F.collect_list(F.struct("post", "rating")).alias("own"))
    lists = lists.select("id", "__items", F.col("own.post").alias("posts"), F.col("own.rating").alias("ratings"))
    users = lists.join(user_factors.select(F.col("id").cast("long").alias("id"), "features"), "id").withColumn("__users", _block("id", of_users))
    every = F.explode(F.sequence(F.lit(0), F.lit(of_users - 1))).alias("__users")
    items = item_factors.select(F.col("id").cast("long").alias("id"), "features", _block("id", of_items).alias("__items"), every)
    sums = users.groupBy("__users", "__items").cogroup(items.groupBy("__users", "__items")).applyInArrow(_squared_errors, "n long, total double")
    n = F.coalesce(F.sum("n"), F.lit(0))
    return sums.agg(n.alias("n_scored"), F.when(n > 0, F.sum("total") / n).alias("mse"))


def exact_scores(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """``users @ items.T`` accumulated dimension by dimension, left to right.

    This is the same sequence of double operations as ``dot``, so equal
    vectors give equal scores and results match the native expression bit
    for bit, which keeps ties exact.
    """
    acc = np.zeros((users.shape[0], items.shape[0]), dtype=np.float64)
    for j in range(users.shape[1]):
        acc += users[:, j : j + 1] * items[:, j][None, :]
    return acc


def factor_matrix(table) -> np.ndarray:
    values = table["features"].combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def best_of(scores: np.ndarray, item_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the k highest scores of each row, equal ones by the smaller id; -inf never counts."""
    keep = min(k, scores.shape[1])
    cut = np.partition(scores, -keep, axis=1)[:, -keep]
    row, item = np.nonzero((scores >= cut[:, None]) & (scores > -np.inf))
    order = np.lexsort((item_ids[item], -scores[row, item], row))
    row, item = row[order], item[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < keep
    return row[best], item[best]


def _scaled(vectors: np.ndarray, length) -> np.ndarray:
    return (vectors / np.where(length > 0, length, 1.0)).astype(np.float32)


def _best_scores(users: np.ndarray, items: np.ndarray, scaled_items: np.ndarray, item_ids: np.ndarray, k: int, hide=None):
    """``best_of`` the exact scores, which are computed only where a matrix product comes close to the k-th best.

    The product is taken in single precision, of vectors scaled to a length of at most one,
    so it strays from the (scaled) exact score by rounding alone, and an item further
    below the k-th than that cannot be among the best.  The k-th highest of the maxima of k
    or more sets of items is no higher than the k-th best, and quicker to find.
    """
    rough = _scaled(users, np.linalg.norm(users, axis=1, keepdims=True)) @ scaled_items.T
    if hide is not None:
        hide(rough)
    keep = min(k, len(items))
    sets = max(keep, ITEM_SETS)
    even = len(items) // sets * sets
    maxima = rough[:, :even].reshape(len(rough), -1, sets).max(axis=1) if even else rough
    cut = np.partition(maxima, -keep, axis=1)[:, -keep]
    rounding = 4 * (users.shape[1] + 2) * np.finfo(np.float32).eps
    near = np.flatnonzero(rough >= (cut - rounding)[:, None])
    row, item = np.divmod(near[rough.ravel()[near] > -np.inf], len(items))
    scores = np.zeros(len(row))
    for products in (users[row] * items[item]).T:  # left to right, as in exact_scores
        scores += products
    order = np.lexsort((item_ids[item], -scores, row))
    row, item, scores = row[order], item[order], scores[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < keep
    return row[best], item[best], scores[best]


def _hide_known(scores: np.ndarray, known, item_ids: np.ndarray) -> None:
    """Take the posts that a user knows out of the choice; ``known`` has a list of ids, or null, per row."""
    sizes = np.diff(known.offsets.to_numpy())
    rows, posts = np.repeat(np.arange(len(known)), sizes), known.flatten().to_numpy()
    order = np.argsort(item_ids)
    at = np.minimum(np.searchsorted(item_ids, posts, sorter=order), len(order) - 1)
    here = item_ids[order[at]] == posts
    scores[rows[here], order[at[here]]] = -np.inf


def _best_in_block(users, items, k: int):
    """The k best items of one block for each user of one block, equal scores by the smaller post id."""
    names = ["user_id", "post_id", "score"]
    user_ids, item_ids = users["id"].to_numpy(), items["id"].to_numpy()
    found = []
    if len(user_ids) and len(item_ids):
        user_matrix, item_matrix = factor_matrix(users), factor_matrix(items)
        scaled_items = _scaled(item_matrix, np.linalg.norm(item_matrix, axis=1).max())
        known = users["known"].combine_chunks() if "known" in users.column_names else None
        for start in range(0, len(user_ids), USER_CHUNK):
            hide = None
            if known is not None:
                own = pa.concat_arrays([known[start : start + USER_CHUNK]])
                hide = partial(_hide_known, known=own, item_ids=item_ids)
            row, item, scores = _best_scores(user_matrix[start : start + USER_CHUNK], item_matrix, scaled_items, item_ids, k, hide)
            found.append((user_ids[start + row], item_ids[item], scores))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    return pa.table([pa.array(c) for c in columns], names=names)


def recommend_all(
    user_factors: DataFrame,
    item_factors: DataFrame,
    k: int = 10,
    user_block: int = USER_BLOCK,
    item_block: int = ITEM_BLOCK,
    known: DataFrame | None = None,
) -> DataFrame:
    """The k best items for every user id: ``user_id, position, post_id, score``.

    Every item is scored for every user, as the list must rank the whole
    catalogue.  Users and items are dealt into blocks of about ``user_block`` and
    ``item_block`` rows; each pair of blocks meets in one task, which multiplies
    them and passes on k items per user.  A last top k per user merges those.
    Equal scores are ordered by the smaller post id.  Nothing but the two row
    counts reaches the driver.

    Pairs (user_id, post_id) in ``known`` are left out of the lists.  Each block of
    users gets only the known posts of the item block that it meets.
    """
    ship_package(user_factors.sparkSession)
    counts = [_blocks(user_factors, user_block), _blocks(item_factors, item_block)]

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
        row = table.select(F.col("id").cast("long").alias("id"), "features", _block("id", own_blocks).alias(own))
        return row.withColumn(other, every)

    users = dealt(user_factors, "__users", counts[0], "__items", counts[1])
    items = dealt(item_factors, "__items", counts[1], "__users", counts[0])
    if known is not None:
        pairs = known.select(F.col("user_id").cast("long").alias("id"), F.col("post_id").cast("long").alias("post_id"))
        lists = pairs.groupBy("id", _block("post_id", counts[1]).alias("__items")).agg(F.collect_set("post_id").alias("known"))
        users = users.join(lists, ["id", "__items"], "left").withColumn("known", F.coalesce("known", F.array().cast("array<long>")))
    pairs = users.groupBy("__users", "__items").cogroup(items.groupBy("__users", "__items")).applyInArrow(
        lambda u, i: _best_in_block(u, i, k), "user_id long, post_id long, score double"
    )
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("post_id").asc())
    ranked = pairs.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
    return ranked.select(
        F.col("user_id").cast("int").alias("user_id"), F.col("position").cast("int"), "post_id", "score"
    )


def recommend_one(user_vector: list[float], item_factors: DataFrame, k: int = 10) -> DataFrame:
    """The k best items for one factor vector, scored natively; ties by smaller post id."""
    vec = F.array(*[F.lit(float(x)).cast("float") for x in user_vector])
    scored = item_factors.select(F.col("id").cast("long").alias("post_id"), dot(vec, F.col("features")).alias("score"))
    top = scored.orderBy(F.col("score").desc(), F.col("post_id").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("post_id").asc())
    return top.withColumn("position", F.row_number().over(w).cast("int"))
