"""One current row per key out of an append log of writes.

Every stored table is a log of writes; the current table keeps, per key,
the write with the greatest ``fetch_seq``.  Writes with the same
``fetch_seq`` are ordered by their payload columns in a fixed order (NULL
lowest, strings by binary order), so the result depends only on the set of
rows: replaying a batch or reading batches in another order changes
nothing.

The reduction is one ``groupBy(key).agg(max(struct(...)))``: Spark combines
map-side before the shuffle, so a hot key with millions of re-writes costs
one row per map task on the wire, never one task holding all its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrec import schemas

_KINDS = {
    "posts": (schemas.POST_KEY, schemas.POST_TIE_ORDER, schemas.POST_COLUMNS),
    "comments": (schemas.COMMENT_KEY, schemas.COMMENT_TIE_ORDER, schemas.COMMENT_COLUMNS),
    "votes": (schemas.VOTE_KEY, schemas.VOTE_TIE_ORDER, schemas.VOTE_COLUMNS),
}


def _layout(kind: str) -> tuple[tuple[str, ...], tuple[str, ...], list[str]]:
    key, ties, columns = _KINDS[kind]
    payload = [name for name, _ in columns if name not in key]
    rest = [c for c in payload if c not in ties]
    return key, tuple(ties) + tuple(rest), [name for name, _ in columns]


def reduce_log(log: DataFrame, kind: str) -> DataFrame:
    """The winning write per key, with its ``fetch_seq``, in log column order."""
    key, order, columns = _layout(kind)
    winner = F.max(F.struct(F.col("fetch_seq"), *[F.col(c) for c in order])).alias("w")
    reduced = log.groupBy(*key).agg(winner)
    return reduced.select(*key, *[F.col(f"w.{c}").alias(c) for c in order], F.col("w.fetch_seq").alias("fetch_seq")).select(
        *columns, "fetch_seq"
    )


def key_of(kind: str) -> tuple[str, ...]:
    return _KINDS[kind][0]


def write_of(kind: str) -> Column:
    """A write without its key, compared in the order that decides which write wins."""
    return F.struct("fetch_seq", *_layout(kind)[1])


def merged_with_history(stored: DataFrame, writes: DataFrame, kind: str, history: bool) -> DataFrame:
    """Current rows after a merge; with ``history`` also whether the row changed and, if so, the write before it.

    Both inputs carry ``fetch_seq``.  A row is a change if it is new, or if any column
    but ``fetch_seq`` differs.  The write after the merge is the row itself: see ``write_of``.
    """
    if not history:
        return upsert(stored, writes, kind)
    key, order, columns = _layout(kind)
    both = stored.withColumn("_old", F.lit(True)).unionByName(writes.withColumn("_old", F.lit(False)))
    write = write_of(kind)
    pairs = both.groupBy(*key).agg(F.max(write).alias("after"), F.max(F.when(F.col("_old"), write)).alias("before"))
    payload = [F.struct(*[F.col(f"{side}.{c}") for c in order]) for side in ("before", "after")]
    changed = F.col("before").isNull() | ~payload[0].eqNullSafe(payload[1])
    values = [F.col(c) if c in key else F.col(f"after.{c}").alias(c) for c in columns]
    return pairs.select(*values, F.col("after.fetch_seq").alias("fetch_seq"), F.when(changed, F.col("before")).alias("before"), changed.alias("is_change"))


def change_schema(kind: str) -> T.StructType:
    """Columns of a store's list of changes: label, key, and the write before and after."""
    key, order, _ = _layout(kind)
    fields = {f.name: f for f in schemas.LOG_SCHEMAS[kind]}
    write = T.StructType([fields[c] for c in ("fetch_seq", *order)])
    return T.StructType(
        [T.StructField("label", T.StringType()), *[fields[c] for c in key], T.StructField("before", write), T.StructField("after", write)]
    )


def net_changes(changes: DataFrame, kind: str, ignore: tuple[str, ...] = ()) -> DataFrame:
    """What all merges of one label did to each key together: label, key, ``is_new``, before and after.

    Rows that end as they began, apart from ``fetch_seq`` and the columns in ``ignore``,
    are left out.  A change that is listed twice counts once.
    """
    key, order, _ = _layout(kind)
    # Later writes are greater, so the first state is the smallest and the last one the greatest.
    ends = changes.groupBy("label", *key).agg(
        F.bool_or(F.col("before").isNull()).alias("is_new"), F.min("before").alias("before"), F.max("after").alias("after")
    )

    def shown(side: str) -> Column:
        columns = [c for c in order if c not in ignore]
        return F.struct(*[normalize_tag_array(F.col(f"{side}.{c}")).alias(c) if c == "tags" else F.col(f"{side}.{c}") for c in columns])

    return ends.where(F.col("is_new") | ~shown("before").eqNullSafe(shown("after")))


def readable(rows: DataFrame, kind: str) -> DataFrame:
    """Reduced rows as users read them: the tags of posts in order and once each."""
    return rows.withColumn("tags", normalize_tag_array(F.col("tags"))) if kind == "posts" else rows


def normalize_tag_array(tags: Column) -> Column:
    """Drop empty and NULL labels and repeats, then sort by binary order."""
    return F.array_sort(F.array_distinct(F.filter(tags, lambda t: t.isNotNull() & (t != ""))))


def current_posts(log: DataFrame) -> DataFrame:
    """One row per post, tags normalised; ``fetch_seq`` is kept for later merges."""
    return readable(reduce_log(log, "posts"), "posts")


def current_comments(log: DataFrame) -> DataFrame:
    return reduce_log(log, "comments")


def current_votes(log: DataFrame) -> DataFrame:
    return reduce_log(log, "votes")


def scan_posts(log: DataFrame) -> DataFrame:
    """Current posts without the write order."""
    return current_posts(log).drop("fetch_seq")


def scan_comments(log: DataFrame) -> DataFrame:
    return current_comments(log).drop("fetch_seq")


def scan_votes(log: DataFrame) -> DataFrame:
    return current_votes(log).drop("fetch_seq")


def upsert(current: DataFrame, incoming: DataFrame, kind: str) -> DataFrame:
    """Merge a batch of writes into a current table (both carry ``fetch_seq``).

    An incoming row replaces every non-key column of its key when it wins
    the write order; keys absent from the batch stay and nothing is deleted.
    """
    columns = _layout(kind)[2] + ["fetch_seq"]
    return reduce_log(current.select(*columns).unionByName(incoming.select(*columns)), kind)


def upsert_posts(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Posts merged by ``post_id``; tags stay as written (they take part in
    the tie order) and are normalised by the scan."""
    return upsert(current, incoming, "posts")


def upsert_comments(current: DataFrame, incoming: DataFrame) -> DataFrame:
    return upsert(current, incoming, "comments")


def upsert_votes(current: DataFrame, incoming: DataFrame) -> DataFrame:
    return upsert(current, incoming, "votes")
