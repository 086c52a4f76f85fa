"""Jobs over the stored logs: current tables, merges, compaction and reports.

Each job takes the session and the folder holding the tables and returns a
DataFrame; jobs that write do so under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.operators import reports, tables
from linkrec.session import new_work_path, written
from linkrec.sources.read import read_table, table_path
from linkrec.sources.store import KeyedTable, Store, check_schema

_LOGS = {"posts": "post_log", "comments": "comment_log", "votes": "vote_log"}


def _log(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, _LOGS[kind])


def _votes(spark, data_dir):
    return tables.scan_votes(_log(spark, data_dir, "votes"))


def _posts(spark, data_dir):
    return tables.scan_posts(_log(spark, data_dir, "posts"))


def _comments(spark, data_dir):
    return tables.scan_comments(_log(spark, data_dir, "comments"))


# -- typed scans ------------------------------------------------------------------


def scan_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per post, tags normalised."""
    return _posts(spark, data_dir)


def scan_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per (post, comment)."""
    return _comments(spark, data_dir)


def scan_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current vote per (post, user)."""
    return _votes(spark, data_dir)


# -- merges and compaction --------------------------------------------------------


def median_fetch_seq(log: DataFrame) -> int:
    """An approximate median write order; any split point gives the same merge."""
    value = log.agg(F.percentile_approx("fetch_seq", 0.5, 10000)).first()[0]
    return int(value) if value is not None else 0


def merge_batch(spark: SparkSession, log: DataFrame, kind: str, split: int | None = None) -> KeyedTable:
    """Store the writes before ``split`` as the current table, then merge the later ones into it."""
    split = median_fetch_seq(log) if split is None else split
    table = KeyedTable(spark, new_work_path(spark, f"upsert-{kind}"), kind)
    table.merge(log.filter(F.col("fetch_seq") < split), "current")
    table.merge(log.filter(F.col("fetch_seq") >= split), "incoming")
    return table


def upsert_posts(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    """Posts merged by post_id from an earlier state and a later batch of writes."""
    return merge_batch(spark, _log(spark, data_dir, "posts"), "posts", split).scan()


def upsert_comments(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    return merge_batch(spark, _log(spark, data_dir, "comments"), "comments", split).scan()


def upsert_votes(spark: SparkSession, data_dir: str, split: int | None = None) -> DataFrame:
    return merge_batch(spark, _log(spark, data_dir, "votes"), "votes", split).scan()


def compact_vote_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote log rewritten as one row per key with the winning fetch_seq."""
    return written(tables.reduce_log(_log(spark, data_dir, "votes"), "votes"), "compact-votes")


def compact_post_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post log rewritten as one row per post; tags kept as written."""
    return written(tables.reduce_log(_log(spark, data_dir, "posts"), "posts"), "compact-posts")


def ensure_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three stored tables when missing and describe their columns.

    The logs to be loaded into them must have the same columns; their files are asked.
    """
    store = Store(spark, new_work_path(spark, "store"))
    for kind, log in _LOGS.items():
        path = table_path(data_dir, log)
        check_schema(spark.read.parquet(path).schema, kind, path)
    store.ensure()
    return store.describe()


# -- reports ----------------------------------------------------------------------


def post_vote_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.post_vote_tally(_votes(spark, data_dir))


def user_vote_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_vote_activity(_votes(spark, data_dir))


def comment_thread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.comment_thread_stats(_comments(spark, data_dir))


def comment_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.comment_author_activity(_comments(spark, data_dir))


def feed_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feed_promotions(_log(spark, data_dir, "posts"))


def points_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.points_trajectory(_log(spark, data_dir, "posts"))


def tag_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_post_counts(_posts(spark, data_dir))


def author_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.author_post_counts(_posts(spark, data_dir))


def comment_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.comment_count_drift(_posts(spark, data_dir), _comments(spark, data_dir))


def vote_flip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir, "votes")
    return reports.vote_flip_audit(log, tables.scan_votes(log))


def top_posts_by_points(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return reports.top_posts_by_points(_posts(spark, data_dir), k)


def approx_distinct_voters_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_voters_per_post(_log(spark, data_dir, "votes"))


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_points_quantiles(_posts(spark, data_dir))


def duplicate_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_fetch_report(read_table(spark, data_dir, "responses"))


def unknown_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    log = _log(spark, data_dir, "votes")
    return reports.unknown_voters(log, tables.scan_votes(log), read_table(spark, data_dir, "model_users"))
