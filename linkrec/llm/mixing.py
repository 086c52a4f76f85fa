"""Mixing sources to target weights, in DataFrame operations only.

Targets come from capped water-filling.  Every source gets its weight's share of
the total; a source that would have to be repeated more than ``max_epochs``
times is clamped there, and what it gives up is shared among the others by
weight, until no source is above its limit.

A target is reached with whole repetitions of every document and one more of
some, drawn in a seeded random order.  Large documents are drawn before small
ones, and each draw evens out what the earlier ones took too much or too little,
so a source comes within about half a small document of its target.  For small
documents running sums are taken over 4,096 strips of the random order and then
inside each strip, so no task sees a whole source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.llm import common

MAX_EPOCHS = 3
# A document is large if it has more than one part in so many of its source.
LARGE = 200


def _source_key():
    """The source as a key that joins a null source with itself."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def rotating_weights(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """A weight per source: the given ones in turn, sources in code-point order, null last.

    The ranking runs over one row per source, not over documents.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    return docs.select("source").distinct().select("source", turn.alias("weight"))


def water_fill(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to rows of source, weight and source_size.

    Sources without a positive weight or without any size get a target of zero.
    """
    limit = F.col("source_size") * float(max_epochs)
    rows = common.stored(sources.select("source", "weight", "source_size"), "sources")
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # units per weight; it only rises, so a source once clamped stays clamped
    while True:
        clamped = (F.col("weight") * level >= limit) | (F.coalesce("weight", F.lit(0.0)) <= 0)
        held, free = rows.agg(
            F.sum(F.when(clamped & (F.col("weight") > 0), limit)),
            F.sum(F.when(~clamped, F.col("weight"))),
        ).first()
        if not free:
            break
        risen = (total - (held or 0.0)) / free
        if risen <= level * (1 + 1e-12):
            break
        level = risen
    target = F.when(F.col("weight") > 0, F.least(F.col("weight") * level, limit)).otherwise(0.0)
    return rows.withColumn("target", F.coalesce(target, F.lit(0.0)))


def repetitions(
    docs: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source; ``weights`` has source and weight, and
    the weights of all sources share the corpus' total size.  A size is the
    number of words; a null text has none.  A null source is a source of its
    own.  Columns: doc_id, source, size, source_size, target, repeats.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(f"[^{common.SPACE_CLASS}]+")), F.lit(0)).cast("long")
    order = F.xxhash64(F.lit(seed), "doc_id")
    sized = common.stored(
        docs.select("doc_id", "source", words.alias("size"), order.alias("_order"), _source_key().alias("_key")), "sizes"
    )
    sizes = sized.groupBy("_key").agg(F.sum("size").alias("source_size"))
    shares = sizes.join(weights.select(_source_key().alias("_key"), "weight"), "_key", "left")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (
        water_fill(shares.withColumnRenamed("_key", "source"), max_epochs)
        .withColumnRenamed("source", "_key")
        .withColumn("_whole", F.floor(epochs + 1e-12))
        .withColumn("_extra", (epochs - F.col("_whole")) * F.col("source_size"))
        .drop("weight")
    )
    rows = sized.join(targets, "_key").withColumn("_strip", F.shiftright("_order", 52))
    is_large = F.col("size") * LARGE > F.col("source_size")

    # A source has fewer than LARGE large documents, so they fit in one row of it.
    document = F.struct((-F.floor(F.log2("size"))).alias("rank"), "_order", "doc_id", "source", "size")
    fields = ["_key", "source_size", "target", "_whole", "_extra"]
    lists = rows.where(is_large).groupBy(*fields).agg(F.array_sort(F.collect_list(document)).alias("documents"))
    share = F.col("_extra") / F.col("source_size")

    def draw(state, row):
        due = state["due"] + row["size"] * share
        more = state["taken"] + row["size"] / 2 < due
        taken = state["taken"] + F.when(more, row["size"]).otherwise(0)
        return F.struct(taken.alias("taken"), due.alias("due"), F.concat(state["more"], F.array(more)).alias("more"))

    nothing = F.struct(
        F.lit(0).cast("long").alias("taken"), F.lit(0.0).alias("due"), F.array().cast("array<boolean>").alias("more")
    )
    state = F.aggregate("documents", nothing, draw)
    lists = lists.withColumn("_state", state)
    drawn = lists.select("_key", F.col("_state.taken").alias("_drawn"))
    each = F.explode(F.arrays_zip("documents", F.col("_state.more").alias("more"))).alias("row")
    large = lists.select(*fields, each).select(*fields, "row.documents.*", F.col("row.more").alias("_more"))

    # The small ones then make up what is missing.
    small = rows.where(~is_large)
    strips = small.groupBy("_key", "_strip").agg(F.sum("size").alias("_strip_size"))
    before = F.sum("_strip_size").over(Window.partitionBy("_key").orderBy("_strip")) - F.col("_strip_size")
    strips = strips.select("_key", "_strip", before.alias("_before")).join(drawn, "_key", "left")
    inside = Window.partitionBy("_key", "_strip").orderBy("_order", "doc_id", "size")
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    missing = F.col("_extra") - F.coalesce("_drawn", F.lit(0))
    small = (
        small.withColumn("_upto", upto)
        .join(strips, ["_key", "_strip"])
        .withColumn("_more", (F.col("size") > 0) & (F.col("_before") + F.col("_upto") - F.col("size") / 2 < missing))
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    repeats = (F.col("_whole") + F.col("_more").cast("long")).alias("repeats")
    return large.select(*columns, repeats).unionByName(small.select(*columns, repeats))


def mix(docs: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """The documents of the mix: every column of ``docs``, one row for each time a document is taken.

    Rows that share a ``doc_id`` are taken equally often.
    """
    taken = repetitions(docs, weights, max_epochs, seed).where("repeats > 0")
    times = taken.groupBy(F.col("doc_id").alias("_taken")).agg(F.max("repeats").cast("int").alias("_repeats"))
    again = docs.join(times, F.col("doc_id").eqNullSafe(F.col("_taken")))
    return again.withColumn("_time", F.explode(F.sequence(F.lit(1), "_repeats"))).select(*docs.columns)
