"""Update rounds and stream jobs over the given tables.

Each job builds a fresh store under the session's shared folder, loads the
stored logs into it as their first batch, streams the new input through
it, and returns the resulting table.
"""

from __future__ import annotations

import os
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.operators import requests, tables
from linkrec.plans import recommender as rec
from linkrec.session import few_pages_at_a_time, new_work_path, written
from linkrec.sources.read import read_table, table_path
from linkrec.sources.store import Store, key_counts
from linkrec.streaming import ingest

_LOGS = {"posts": "post_log", "comments": "comment_log", "votes": "vote_log"}


def seeded_store(spark: SparkSession, data_dir: str, kinds, name: str, list_changes: bool = False) -> Store:
    store = Store(spark, new_work_path(spark, name), list_changes)
    store.ensure()
    for kind in kinds:
        store.seed(kind, read_table(spark, data_dir, _LOGS[kind]))
    return store


def _merge_pages(store: Store, data_dir: str, pages: str, options: ingest.RoundOptions, name: str) -> None:
    ingest.run_round(store, table_path(data_dir, pages), os.path.join(store.root, "_checkpoints", name), options, name)


def _round(spark, data_dir, name: str, seed, options: ingest.RoundOptions, pages: str = "responses") -> Store:
    store = seeded_store(spark, data_dir, seed, name)
    _merge_pages(store, data_dir, pages, options, name)
    return store


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _round(spark, data_dir, "ingest_posts", ["posts"], ingest.RoundOptions(comments=False, votes=False))
    return store.posts.scan()


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _round(spark, data_dir, "ingest_comments", ["posts", "comments"], ingest.RoundOptions(posts=False, votes=False))
    return store.comments.scan()


def ingest_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _round(spark, data_dir, "ingest_votes", ["posts", "votes"], ingest.RoundOptions(posts=False, comments=False))
    return store.votes.scan()


def refresh(spark: SparkSession, data_dir: str) -> Store:
    """One full update round over all landed pages."""
    return _round(spark, data_dir, "refresh", ["posts", "comments", "votes"], ingest.RoundOptions())


def refresh_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key counts of the three tables after one update round."""
    return key_counts(refresh(spark, data_dir))


def retrain_after_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store, then train and save a rank-90 model on the refreshed votes."""
    store = refresh(spark, data_dir)
    _, _, summary = rec.train_from_votes(store.votes.scan(), new_work_path(spark, "recommender"))
    return summary.select("n_users", "n_ratings", "rank", "iterations", "mse")


def recommend_after_refresh(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Refresh the store, train on the refreshed votes, and publish the best posts with title and link for every voter."""
    store = refresh(spark, data_dir)
    model, users, _ = rec.train_from_votes(store.votes.scan(), new_work_path(spark, "recommender"))
    top = rec.recommend_for_users(model.userFactors, model.itemFactors, users, k)
    published = top.join(store.posts.scan().select("post_id", "title", "url"), "post_id", "left")
    published = written(published.select("username", "position", "post_id", "title", "url", "score"), "recommendations")
    rec.release(model)
    return published


def recommend_new_posts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """After a later update round, the best posts that the saved model lacks, for every voter it knows."""
    store = _round(spark, data_dir, "new-posts", ["posts", "votes"], ingest.RoundOptions(comments=False), "round_pages")
    user_factors, item_factors, users = (read_table(spark, data_dir, t) for t in ("user_factors", "item_factors", "model_users"))
    return rec.recommend_new_posts(store.votes.scan(), users, user_factors, item_factors, k)


def plan_next_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post pages and voter lists that still have to be fetched once the landed listings are merged."""
    posts = ingest_posts(spark, data_dir)
    wanted = requests.comment_requests(posts).unionByName(requests.voter_requests(posts))
    return requests.open_requests(wanted, read_table(spark, data_dir, "responses"))


# -- several rounds, and rounds in several orders -------------------------------------

_TOTALS = {"posts": "sum(points)", "comments": "sum(plus_points)", "votes": "count_if(is_up)"}


def arrival_orders(pages: DataFrame) -> dict[str, list[DataFrame]]:
    """Landed pages in parts, in four orders: together, oldest first, newest first, and listings after all others."""
    listings = requests.listing_requests(pages.sparkSession).select("url")
    borders = pages.select("fetch_seq").distinct().agg(F.percentile_approx("fetch_seq", [0.25, 0.5, 0.75], 10000)).first()[0] or []
    age = sum((F.col("fetch_seq") > border).cast("int") for border in borders) if borders else F.lit(0)
    by_age = [pages.where(age == part) for part in range(4)]
    others = pages.join(listings, "url", "left_anti")
    mixed = [others.where(F.pmod(F.xxhash64("url"), F.lit(3)) == part) for part in range(3)]
    return {
        "one_batch": [pages],
        "oldest_first": by_age,
        "newest_first": by_age[::-1],
        "listings_last": [*mixed, pages.join(listings, "url", "left_semi")],
    }


def round_stores(spark: SparkSession, data_dir: str, pages: DataFrame) -> dict[str, Store]:
    """A store for each arrival order, after one update round over the same pages.

    The stored logs are reduced once, and every order starts from its own copy of the
    result.  A round has many short steps that leave cores idle, so the rounds run side by side.
    """
    orders = arrival_orders(pages)
    first, *others = orders
    stores = {first: seeded_store(spark, data_dir, _LOGS, first)}
    for order in others:
        stores[order] = Store(spark, new_work_path(spark, order))
        stores[order].copy_from(stores[first])

    @inheritable_thread_target(spark)
    def run(order: str) -> None:
        ingest.run_round_in_parts(stores[order], orders[order], os.path.join(stores[order].root, "_stream"), name=order)

    # Set for all rounds together: one that ends must not take the small batches from the others.
    with few_pages_at_a_time(spark), ThreadPool(len(orders)) as pool:
        pool.map(run, orders, chunksize=1)
    return stores


def stream_round_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key counts and totals of the tables after one round whose pages arrive in four orders; all must agree."""
    rows = []
    for order, store in round_stores(spark, data_dir, read_table(spark, data_dir, "round_pages")).items():
        for kind, total in _TOTALS.items():
            found = store.table(kind).rows().agg(F.count(F.lit(1)), F.coalesce(F.expr(total), F.lit(0))).first()
            rows.append((order, kind, *found))
    return spark.createDataFrame(rows, "arrival_order string, table_name string, key_count bigint, total bigint")


def run_update_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two update rounds in a row: what each added and changed, and how many pages still wait."""
    store = seeded_store(spark, data_dir, _LOGS, "rounds", list_changes=True)
    rows = []
    for number, pages in enumerate(("responses", "round_pages"), start=1):
        _merge_pages(store, data_dir, pages, ingest.RoundOptions(), f"round-{number}")
        waiting = ingest.held(store).select("url", "fetch_seq").distinct().count()
        for kind in _LOGS:
            listed = store.changes(kind).where(F.col("label") == f"round-{number}")
            new = F.col("is_new").cast("int")
            inserted, changed = tables.net_changes(listed, kind, ignore=("raw_content",)).agg(
                F.coalesce(F.sum(new), F.lit(0)), F.coalesce(F.sum(1 - new), F.lit(0))
            ).first()
            rows.append((number, kind, store.table(kind).rows().count(), inserted, changed, waiting))
    return spark.createDataFrame(
        rows, "round int, table_name string, key_count bigint, inserted bigint, changed bigint, waiting bigint"
    )


def stream_post_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow the stored posts over two rounds and a compaction, with a reader that stops in between."""
    store = seeded_store(spark, data_dir, ["posts"], "post-changes", list_changes=True)
    output, checkpoint = os.path.join(store.root, "_followed"), os.path.join(store.root, "_checkpoints", "reader")
    options = ingest.RoundOptions(comments=False, votes=False)
    for number, pages in enumerate(("responses", "round_pages"), start=1):
        _merge_pages(store, data_dir, pages, options, f"round-{number}")
        seen = ingest.follow_changes(store, "posts", output, checkpoint)
        store.posts.compact(f"compact-{number}")
    return post_changes(seen)


def post_changes(seen: DataFrame) -> DataFrame:
    """Listed changes of posts as one row per round and post."""
    values = [F.col(f"after.{c}").alias(f"new_{c}") for c in ("points", "is_on_main")]
    values += [F.when(~F.col("is_new"), F.col(f"before.{c}")).alias(f"old_{c}") for c in ("points", "is_on_main")]
    return tables.net_changes(seen, "posts").select(
        F.substring_index("label", "-", -1).cast("int").alias("round"),
        "post_id",
        F.when(F.col("is_new"), "new").otherwise("changed").alias("change"),
        *values,
    ).select("round", "post_id", "change", "old_points", "new_points", "old_is_on_main", "new_is_on_main")


def _stream_log(spark, data_dir, kind: str) -> DataFrame:
    store = Store(spark, new_work_path(spark, f"stream-{kind}"))
    return ingest.stream_log_upsert(
        spark,
        table_path(data_dir, _LOGS[kind]),
        kind,
        store.table(kind),
        os.path.join(store.root, "_checkpoint"),
    )


def stream_vote_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_log(spark, data_dir, "votes")


def stream_post_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_log(spark, data_dir, "posts")


def stream_comment_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stream_log(spark, data_dir, "comments")


def hourly_vote_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_path(spark, "hourly")
    return ingest.hourly_vote_counts(
        spark, table_path(data_dir, "vote_log"), os.path.join(root, "keys"), os.path.join(root, "_checkpoint")
    )
