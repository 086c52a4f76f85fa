"""Reports over the current (reduced) tables and over the raw write logs.

All are grouped aggregates with map-side combining; none gathers a group's
rows into one task, so a post holding a large share of all votes costs no
more than its number of map tasks in shuffle rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.operators import tables


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def post_vote_tally(votes: DataFrame) -> DataFrame:
    """Per post: current up votes, down votes and voters."""
    return votes.groupBy("post_id").agg(
        _count_if(F.col("is_up")).alias("up_votes"),
        _count_if(~F.col("is_up")).alias("down_votes"),
        F.count(F.lit(1)).alias("voters"),
    )


def user_vote_activity(votes: DataFrame) -> DataFrame:
    """Per voter: current votes by direction, and first and last vote time."""
    return votes.groupBy("username").agg(
        F.count(F.lit(1)).alias("votes"),
        _count_if(F.col("is_up")).alias("up_votes"),
        _count_if(~F.col("is_up")).alias("down_votes"),
        F.min("voted_at").alias("first_voted_at"),
        F.max("voted_at").alias("last_voted_at"),
    )


def comment_thread_stats(comments: DataFrame) -> DataFrame:
    """Per post: comments, threads, replies, distinct commenters and deleted comments.

    Distinct commenters are counted after a (post, name) pre-aggregation, so
    the distinct count never holds a hot post's names in one buffer.
    """
    per_name = comments.groupBy("post_id", "username").agg(
        F.count(F.lit(1)).alias("n"),
        _count_if(F.col("parent_id").isNull()).alias("t"),
        _count_if(F.col("content") == "").alias("d"),
    )
    return per_name.groupBy("post_id").agg(
        F.sum("n").alias("comments"),
        F.sum("t").alias("threads"),
        (F.sum("n") - F.sum("t")).alias("replies"),
        F.count(F.lit(1)).alias("commenters"),
        F.sum("d").alias("deleted"),
    )


def comment_author_activity(comments: DataFrame) -> DataFrame:
    """Per commenter: comments, threads, replies and the points they earned."""
    return comments.groupBy("username").agg(
        F.count(F.lit(1)).alias("comments"),
        _count_if(F.col("parent_id").isNull()).alias("threads"),
        _count_if(F.col("parent_id").isNotNull()).alias("replies"),
        F.coalesce(F.sum(F.col("plus_points").cast("long")), F.lit(0)).cast("long").alias("plus_total"),
        F.coalesce(F.sum(F.col("minus_points").cast("long")), F.lit(0)).cast("long").alias("minus_total"),
    )


def tag_post_counts(posts: DataFrame) -> DataFrame:
    """Per tag (tags are already normalised): posts carrying it and those on the front page."""
    return (
        posts.select(F.explode("tags").alias("tag"), "is_on_main")
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("posts"), _count_if(F.col("is_on_main")).alias("main_posts"))
    )


def author_post_counts(posts: DataFrame) -> DataFrame:
    """Per author: current posts, front-page posts and total points."""
    return posts.groupBy("author").agg(
        F.count(F.lit(1)).alias("posts"),
        _count_if(F.col("is_on_main")).alias("main_posts"),
        F.coalesce(F.sum(F.col("points").cast("long")), F.lit(0)).cast("long").alias("total_points"),
    )


def comment_count_drift(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Listing comment count against stored comments, per stored post."""
    stored = comments.groupBy("post_id").agg(F.count(F.lit(1)).alias("stored_count"))
    joined = posts.select("post_id", F.col("comment_count").alias("page_count")).join(stored, "post_id", "left")
    return joined.select(
        "post_id",
        "page_count",
        F.coalesce("stored_count", F.lit(0)).cast("long").alias("stored_count"),
        (F.col("page_count").cast("long") - F.coalesce("stored_count", F.lit(0))).alias("drift"),
    )


def top_posts_by_points(posts: DataFrame, k: int = 10) -> DataFrame:
    """The k current posts with most points; ties by smaller post id."""
    top = posts.orderBy(F.col("points").desc_nulls_last(), F.col("post_id").asc()).limit(k)
    w = Window.orderBy(F.col("points").desc_nulls_last(), F.col("post_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "post_id", "title", "points", "is_on_main"
    )


def feed_promotions(post_log: DataFrame) -> DataFrame:
    """For posts that reached the front page: first write, first front-page write, points then."""
    per_post = post_log.groupBy("post_id").agg(
        F.min("fetch_seq").alias("first_seq"),
        F.min(F.when(F.col("is_on_main"), F.col("fetch_seq"))).alias("promoted_seq"),
    )
    promoted = per_post.filter(F.col("promoted_seq").isNotNull())
    at_promotion = (
        post_log.filter(F.col("is_on_main"))
        .join(promoted.select("post_id", "promoted_seq"), "post_id")
        .filter(F.col("fetch_seq") == F.col("promoted_seq"))
        .groupBy("post_id")
        .agg(F.max("points").alias("points_at_promotion"))
    )
    return promoted.join(at_promotion, "post_id", "left")


def points_trajectory(post_log: DataFrame) -> DataFrame:
    """Per post: number of writes, first, last and highest points."""
    first = F.max_by(F.col("points"), F.struct(-F.col("fetch_seq"), F.col("points")))
    stats = post_log.groupBy("post_id").agg(
        F.count_distinct("fetch_seq").alias("writes"),
        first.alias("first_points"),
        F.max("points").alias("max_points"),
    )
    last = tables.scan_posts(post_log).select("post_id", F.col("points").alias("last_points"))
    return stats.join(last, "post_id").select("post_id", "writes", "first_points", "last_points", "max_points")


def vote_flip_audit(vote_log: DataFrame, votes: DataFrame) -> DataFrame:
    """Votes written in both directions: distinct writes per direction, and the final one."""
    writes = vote_log.select("post_id", "username", "is_up", "fetch_seq").distinct()
    per_key = writes.groupBy("post_id", "username").agg(
        _count_if(F.col("is_up")).alias("up_writes"),
        _count_if(~F.col("is_up")).alias("down_writes"),
    )
    flipped = per_key.filter((F.col("up_writes") > 0) & (F.col("down_writes") > 0))
    return flipped.join(votes.select("post_id", "username", F.col("is_up").alias("final_is_up")), ["post_id", "username"])


def approx_distinct_voters_per_post(vote_log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimate of distinct voter names per post (fixed memory per post)."""
    return vote_log.groupBy("post_id").agg(
        F.greatest(F.approx_count_distinct("username", rsd), F.lit(1)).cast("long").alias("approx_voters")
    )


def approx_points_quantiles(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per feed: number of posts and approximate median and 90th percentile of points."""
    return posts.groupBy("is_on_main").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("points", 0.5, accuracy).alias("p50"),
        F.percentile_approx("points", 0.9, accuracy).alias("p90"),
    )


def duplicate_fetch_report(responses: DataFrame) -> DataFrame:
    """Per URL: rows, distinct fetches, replayed rows, first and last fetch."""
    whole = responses.groupBy("url", "body", "fetch_seq", "fetched_at").agg(F.count(F.lit(1)).alias("copies"))
    per_seq = whole.groupBy("url", "fetch_seq").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return per_seq.groupBy("url").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("fetches"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("replays"),
        F.min("fetch_seq").alias("first_seq"),
        F.max("fetch_seq").alias("last_seq"),
    )


def unknown_voters(vote_log: DataFrame, votes: DataFrame, users: DataFrame) -> DataFrame:
    """Voter names the dictionary lacks, with their number of current votes."""
    names = vote_log.select("username").distinct().join(users.select("username"), "username", "left_anti")
    counts = votes.groupBy("username").agg(F.count(F.lit(1)).alias("votes"))
    return names.join(counts, "username", "left").select("username", F.coalesce("votes", F.lit(0)).cast("long").alias("votes"))
