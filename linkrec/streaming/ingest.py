"""Streaming update rounds: landed pages or stored writes into the keyed tables.

Every stream here is a Structured Streaming query over files with a fixed
schema, run with ``trigger(availableNow=True)`` so it ends when its input is
drained, and merged into the tables through ``foreachBatch``.  The checkpoint makes
a restart skip committed input, and a batch that comes again after a failure changes
nothing.  Merges go by write order, so batch sizes and batch order do not change the
final tables.

An update round has two steps.  While the stream runs, listing pages become
posts and all other pages wait, each written once.  When it is drained, the
waiting pages are matched with the requests of all posts now stored.  So it does
not matter which pages arrive together.  Pages that answer no request stay where
they are for the next round; of those that did, only url and fetch_seq are noted.
"""

from __future__ import annotations

import hashlib
import os
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linkrec import schemas
from linkrec.functions.columns import truncated_hour
from linkrec.operators import extract, requests, tables
from linkrec.session import few_pages_at_a_time, written
from linkrec.sources import files
from linkrec.sources.store import KeyedTable, Store


def stream_source(spark: SparkSession, schema: StructType, path: str, max_files: int | None = None) -> DataFrame:
    """A file stream with a fixed schema over a folder of Parquet files, or one file."""
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # A single file is streamed through a glob that matches only that file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, name: str) -> StreamingQuery:
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return query


def run_to_end(stream: DataFrame, handler, checkpoint: str, name: str) -> None:
    """Run a drain-and-stop query to completion (or raise its failure)."""
    _run(stream, handler, checkpoint, name).awaitTermination()


def batch_name(batch: DataFrame, name: str, epoch: int) -> str:
    """A name for a micro-batch that no other stream shares and that a replay repeats."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{name}-{stream}-{epoch:09d}"


# -- stored writes into current tables ----------------------------------------------


def log_upsert_handler(table: KeyedTable, name: str, compact_every: int = 0):
    """foreachBatch body: merge the batch's writes; optionally compact now and then."""

    def handle(batch: DataFrame, epoch: int) -> None:
        table.merge(batch, batch_name(batch, name, epoch))
        if compact_every and epoch > 0 and epoch % compact_every == 0:
            table.compact()

    return handle


def stream_log_upsert(
    spark: SparkSession,
    log_path: str,
    kind: str,
    table: KeyedTable,
    checkpoint: str,
    max_files: int | None = None,
    compact_every: int = 0,
) -> DataFrame:
    """Keep ``table`` current from a stream of stored writes; returns its scan when drained."""
    table.ensure()
    stream = stream_source(spark, schemas.LOG_SCHEMAS[kind], log_path, max_files)
    run_to_end(stream, log_upsert_handler(table, f"log-{kind}", compact_every), checkpoint, f"log_upsert_{kind}")
    return table.scan()


# -- hourly distinct votes ----------------------------------------------------------

HOURLY_SCHEMA = "hour timestamp_ntz, post_id bigint, username string, is_up boolean"


def hourly_vote_counts(spark: SparkSession, log_path: str, state_path: str, checkpoint: str, max_files=None) -> DataFrame:
    """Distinct votes and up votes per hour of vote time, over a stream of vote writes.

    Each micro-batch writes its distinct ``(hour, post, user, direction)``
    keys as its own folder; the final counts are a grouped aggregate over
    those keys, so late rows are never dropped and replays count once.
    """
    stream = stream_source(spark, schemas.VOTE_LOG, log_path, max_files)

    def handle(batch: DataFrame, epoch: int) -> None:
        keys = batch.filter(F.col("voted_at").isNotNull()).select(
            truncated_hour(F.col("voted_at")).alias("hour"), "post_id", "username", "is_up"
        ).distinct()
        keys.write.mode("overwrite").parquet(os.path.join(state_path, f"batch={batch_name(batch, 'votes', epoch)}"))

    spark.createDataFrame([], HOURLY_SCHEMA).write.mode("ignore").parquet(os.path.join(state_path, "batch=init"))
    run_to_end(stream, handle, checkpoint, "hourly_vote_counts")
    keys = spark.read.schema(HOURLY_SCHEMA).parquet(os.path.join(state_path, "batch=*")).select(
        "hour", "post_id", "username", "is_up"
    )
    per_key = keys.groupBy("hour", "post_id", "username").agg(F.max(F.col("is_up").cast("int")).alias("up"))
    return per_key.groupBy("hour").agg(
        F.count(F.lit(1)).alias("votes"), F.coalesce(F.sum("up"), F.lit(0)).cast("long").alias("up_votes")
    )


# -- landed pages into the store ----------------------------------------------------


@dataclass
class RoundOptions:
    """What one update round does with each micro-batch of landed pages."""

    posts: bool = True
    comments: bool = True
    votes: bool = True
    on_error: str = "quarantine"
    site: requests.SiteProfile = requests.DEFAULT_SITE
    selectors: extract.Selectors = extract.SELECTORS


def _pages(store: Store) -> DataFrame:
    """All pages that ever had to wait, with the ``folder`` they lie in."""
    root = os.path.join(store.waiting_path, "pages")
    names = files.written_folders(store.spark, root)
    if not names:
        return store.spark.createDataFrame([], schemas.RESPONSES).withColumn("folder", F.lit(""))
    paths = [os.path.join(root, n) for n in names]
    return store.spark.read.schema(f"{_ddl(schemas.RESPONSES)}, folder string").option("basePath", root).parquet(*paths)


def _ddl(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema)


def _matched(store: Store) -> DataFrame:
    """``url, fetch_seq`` of the waiting pages that a finished round has used."""
    root = os.path.join(store.waiting_path, "matched")
    names = files.written_folders(store.spark, root)
    schema = "url string, fetch_seq bigint"
    if not names:
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).parquet(*[os.path.join(root, n) for n in names])


def held(store: Store) -> DataFrame:
    """Landed pages that answered no request so far, kept for the next round."""
    return _pages(store).join(_matched(store), ["url", "fetch_seq"], "left_anti").select(*schemas.RESPONSES.fieldNames())


@contextmanager
def _staged(store: Store, batch_id: str, kind: str, pages: DataFrame, options: RoundOptions):
    """Parse the pages once: write the typed items, and split rows and rejects from that copy."""
    path = os.path.join(store.root, "_staging", batch_id, kind)
    typed = extract.typed_items(pages, kind, options.selectors)
    with few_pages_at_a_time(typed.sparkSession):
        typed.write.mode("overwrite").parquet(path, compression="zstd")
    yield extract.split_typed(store.spark.read.schema(typed.schema).parquet(path), kind, options.on_error)
    files.remove_own(store.spark, path)


def _load(store: Store, batch_id: str, kind: str, pages: DataFrame, options: RoundOptions, label: str) -> None:
    """Merge what the pages hold into one table, and set aside what cannot be read."""
    with _staged(store, batch_id, kind, pages, options) as (rows, rejected):
        store.table(kind).merge(rows, batch_id, label)
        rejected.write.mode("overwrite").parquet(os.path.join(store.rejects_path, f"batch={batch_id}-{kind}"))


def round_handler(store: Store, options: RoundOptions, name: str):
    """foreachBatch body of an update round: merge listed posts, let all other pages wait."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch_id = batch_name(batch, name, epoch)
        landed = batch.select(*schemas.RESPONSES.fieldNames())
        listings = requests.listing_requests(store.spark, options.site)
        if options.posts:
            _load(store, batch_id, "posts", requests.attach_responses(landed, listings), options, name)
        others = requests.unmatched_responses(landed, listings)
        waiting = os.path.join(store.waiting_path, "pages", f"folder={batch_id}")
        others.write.mode("overwrite").parquet(waiting, compression="zstd")

    return handle


def finish_round(store: Store, options: RoundOptions, name: str) -> None:
    """Match all waiting pages with the stored posts, and merge their comments and votes.

    A finish that was stopped is simply run again: it finds the same pages and
    replaces what it wrote.
    """
    if not (options.comments or options.votes):
        return
    spark = store.spark
    waiting = _pages(store).join(_matched(store), ["url", "fetch_seq"], "left_anti")
    reqs = requests.all_requests(spark, store.posts.scan(), options.site).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Addresses first: bodies are read only from folders where a page is matched.
        found = waiting.select("url", "fetch_seq", "folder").join(reqs.select("url").distinct(), "url", "left_semi").distinct()
        found = written(found, "matched-pages")
        folders = sorted(r[0] for r in found.select("folder").distinct().collect())
        if not folders:
            return
        seen = len(files.written_folders(spark, os.path.join(store.waiting_path, "matched")))
        batch_id = f"{name}-{seen:06d}-{hashlib.sha256(','.join(folders).encode()).hexdigest()[:16]}"
        pages = requests.attach_responses(waiting.where(F.col("folder").isin(folders)), reqs)
        for kind, wanted in (("comments", options.comments), ("votes", options.votes)):
            if wanted:
                _load(store, batch_id, kind, pages, options, name)
        matched = found.select("url", "fetch_seq").distinct()
        matched.write.mode("overwrite").parquet(os.path.join(store.waiting_path, "matched", batch_id))
    finally:
        reqs.unpersist()


def run_round(
    store: Store,
    responses_path: str,
    checkpoint: str,
    options: RoundOptions = RoundOptions(),
    name: str = "round",
    max_files: int | None = None,
) -> None:
    """Drain the landed pages into the store, creating missing tables first."""
    store.ensure()
    stream = stream_source(store.spark, schemas.RESPONSES, responses_path, max_files)
    run_to_end(stream, round_handler(store, options, name), checkpoint, name)
    finish_round(store, options, name)


def run_round_in_parts(
    store: Store, parts: list[DataFrame], root: str, options: RoundOptions = RoundOptions(), name: str = "round"
) -> None:
    """One update round whose pages land part by part, each streamed in before the next arrives."""
    store.ensure()
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    for part in parts:
        part.select(*schemas.RESPONSES.fieldNames()).coalesce(1).write.mode("append").parquet(landing)
        stream = stream_source(store.spark, schemas.RESPONSES, landing)
        run_to_end(stream, round_handler(store, options, name), checkpoint, name)
    finish_round(store, options, name)


def follow_changes(store: Store, kind: str, output: str, checkpoint: str) -> DataFrame:
    """Take in the changes listed since the last call with this checkpoint; all changes read so far.

    The reader may stop anywhere: a batch that comes again replaces its own folder.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output, batch_name(batch, "changes", epoch)))

    schema = tables.change_schema(kind)
    source = store.spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(store.table(kind).changes)
    run_to_end(source, handle, checkpoint, f"follow_{kind}")
    return store.spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(output)


def rejects(store: Store) -> DataFrame:
    if not files.exists(store.spark, store.rejects_path):
        return store.spark.createDataFrame([], schemas.REJECTS)
    found = store.spark.read.schema(schemas.REJECTS).parquet(os.path.join(store.rejects_path, "batch=*"))
    return found.select(*schemas.REJECTS.fieldNames())
