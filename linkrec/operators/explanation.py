"""Which of a user's own ratings speaks most for a post that is recommended to them?

A user's vector solves (YᵀY + reg·n·I) x = Yᵀr, so the score of a post with vector p is a
sum over the user's n ratings: rating i adds rᵢ·(pᵀ(YᵀY + reg·n·I)⁻¹yᵢ).  The largest of
these amounts names the reason.

Ratings are dealt into parts as for fitting newcomers.  A task solves the systems of the
users it holds whole; a busy user's matrix is summed over parts first and then sent to each
part with the few posts in question, so no task ever holds all of a busy user's ratings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.operators.fold_in import PART_RATINGS, added_up, deal_ratings
from linkrec.operators.scoring import exact_scores, factor_matrix
from linkrec.session import written

_FOUND = "id long, position int, other long, rating double, contribution double"


def _gram(group: pa.Table) -> pa.Table:
    """One part's share of its owner's YᵀY."""
    y = factor_matrix(group)
    columns = [group["id"][:1], group["n"][:1], pa.array([(y.T @ y).ravel().tolist()])]
    return pa.table(columns, names=["id", "n_ratings", "values"])


def _strongest(rated: pa.Table, wanted: pa.Table, reg: float) -> pa.Table:
    """For each wanted item the rating of this part that adds most to its score, equal ones by the smaller id."""
    found = []
    if rated.num_rows and wanted.num_rows:
        y, raters, others, ratings = factor_matrix(rated), *(rated[c].to_numpy() for c in ("id", "other", "rating"))
        order = np.lexsort((others, raters))
        for row in wanted.to_pylist():
            at = order[slice(*np.searchsorted(raters, [row["id"], row["id"] + 1], sorter=order))]
            if not len(at):
                continue
            rank = y.shape[1]
            gram = y[at].T @ y[at] if row["values"] is None else np.reshape(row["values"], (rank, rank))
            items = np.array([w["features"] for w in row["wanted"]], np.float64)
            ways = np.linalg.solve(gram + reg * row["n"] * np.eye(rank), items.T).T
            # Summed in a fixed order, so ratings of equal vectors add equal amounts.
            amounts = exact_scores(ways, y[at]) * ratings[at]
            for item, own in zip(row["wanted"], amounts):
                own[others[at] == item["item"]] = -np.inf
                best = int(own.argmax())
                if own[best] > -np.inf:
                    found.append((row["id"], item["position"], int(others[at[best]]), float(ratings[at[best]]), float(own[best])))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.float64(), pa.float64()]
    columns = zip(*found) if found else [[]] * len(kinds)
    names = ["id", "position", "other", "rating", "contribution"]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=names)


def strongest_ratings(
    ratings: DataFrame, lists: DataFrame, factors: DataFrame, reg: float, part_ratings: int = PART_RATINGS
) -> DataFrame:
    """The rating behind each listed item: ``id, position, other, rating, contribution``.

    ``ratings`` has ``id, other, rating``, each pair once; ``lists`` has ``id, position, item``, a few
    rows for each user.  A rating of the listed item itself is no reason for it.  Items whose
    user has no other rating of something in ``factors`` get no row.
    """
    dealt, places = deal_ratings(ratings, factors, part_ratings)
    dealt = written(dealt, "dealt-ratings")
    shares = dealt.where("_owner IS NOT NULL").groupBy("_owner", "_part").applyInArrow(_gram, "id long, n_ratings long, values array<double>")
    vectors = factors.select(F.col("id").cast("long").alias("item"), "features")
    listed = lists.select(F.col("id").cast("long").alias("id"), F.col("position").cast("int").alias("position"), F.col("item").cast("long").alias("item"))
    wanted = listed.join(vectors, "item").groupBy("id").agg(F.collect_list(F.struct("position", "item", "features")).alias("wanted"))
    wanted = wanted.join(places, "id").join(added_up(shares).drop("n_ratings"), "id", "left")
    keys = ["_owner", "_part"]
    found = dealt.groupBy(*keys).cogroup(wanted.groupBy(*keys)).applyInArrow(lambda r, w: _strongest(r, w, reg), _FOUND)
    first = F.max(F.struct("contribution", (-F.col("other")).alias("_order"), "other", "rating")).alias("_best")
    best = found.groupBy("id", "position").agg(first)
    return best.select("id", "position", "_best.other", "_best.rating", "_best.contribution")
