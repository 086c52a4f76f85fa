"""Jobs over the landed pages: requests, pairing, extraction and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.operators import extract, requests, tables
from linkrec.session import written, written_from_pages
from linkrec.sources.read import read_table


def _posts(spark, data_dir):
    return tables.scan_posts(read_table(spark, data_dir, "post_log"))


def _requests(spark, data_dir):
    return requests.all_requests(spark, _posts(spark, data_dir))


def _pages(spark, data_dir) -> DataFrame:
    """Landed pages paired with the requests built from the stored posts."""
    return requests.attach_responses(read_table(spark, data_dir, "responses"), _requests(spark, data_dir))


def _listing_pages(spark, data_dir) -> DataFrame:
    return requests.attach_responses(read_table(spark, data_dir, "responses"), requests.listing_requests(spark))


def comment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.comment_requests(_posts(spark, data_dir))


def voter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.voter_requests(read_table(spark, data_dir, "post_log"))


def attach_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages(spark, data_dir)


def unmatched_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that answer no request; they are written whole, for a later round."""
    responses = read_table(spark, data_dir, "responses")
    waiting = written(requests.unmatched_responses(responses, _requests(spark, data_dir)), "waiting-pages")
    return waiting.select("url", "fetch_seq", "fetched_at")


def _extracted(kind: str, pages: DataFrame) -> DataFrame:
    """Typed rows of one kind, from one pass over the pages; what cannot be read is written to a rejects table."""
    items = written_from_pages(extract.typed_items(pages, kind, extract.SELECTORS), f"items-{kind}")
    rows, rejected = extract.split_typed(items, kind, "quarantine")
    written(rejected, f"rejects-{kind}")
    return rows


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extracted("posts", _listing_pages(spark, data_dir))


def drop_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_from_pages(extract.drop_adverts(_listing_pages(spark, data_dir)), "points")


def normalize_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_from_pages(extract.normalize_tags(_listing_pages(spark, data_dir)), "tags")


def merge_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of the front feed and of the upcoming feed, every copy kept."""
    rows = written_from_pages(extract.extract_posts(_listing_pages(spark, data_dir), "quarantine")[0], "listed-posts")
    main = rows.filter(F.col("is_on_main"))
    upcoming = rows.filter(~F.col("is_on_main"))
    return main.unionByName(upcoming)


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extracted("comments", _pages(spark, data_dir))


def flatten_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_from_pages(extract.flatten_threads(_pages(spark, data_dir)), "threads")


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_from_pages(extract.clean_comments(_pages(spark, data_dir)), "clean-comments")


def extract_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extracted("votes", _pages(spark, data_dir))


def quarantine_malformed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items that no extractor can read, written as a table of their own."""
    return written_from_pages(extract.quarantine(_pages(spark, data_dir)), "rejects")


def empty_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pages that yield neither rows nor rejects, with their body length.

    Every listing item with an id that is not an advert, every comment
    occurrence and every voter entry becomes either a row or a reject, so a
    page is productive exactly when its extractor finds one of those.
    """
    # Several bodies may share url and fetch_seq, so each page goes by its url and a digest of its body.
    pages = _pages(spark, data_dir).withColumn("page_url", F.col("url"))
    pages = pages.withColumn("url", F.concat_ws(" ", "url", F.sha2(F.coalesce("body", F.lit("")), 256)))
    listing = (
        extract.listing_items(pages)
        .filter((F.col("id_raw") != "") & ~(F.col("score_raw").isNotNull() & (F.col("score_raw") == "+")))
        .select(F.lit("listing").alias("kind"), "url", "fetch_seq")
    )
    comments = extract.comment_occurrences(pages).select(F.lit("comments").alias("kind"), "url", "fetch_seq")
    voters = extract.voter_matches(pages).select(F.lit("voters").alias("kind"), "url", "fetch_seq")
    productive = written_from_pages(listing.unionByName(comments).unionByName(voters).distinct(), "productive-pages")
    empty = pages.join(productive, ["kind", "url", "fetch_seq"], "left_anti")
    return empty.select("kind", F.col("page_url").alias("url"), "fetch_seq", F.length("body").cast("int").alias("body_length"))


def new_posts_in_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts listed in the landed pages that the stored log has never seen."""
    rows = written_from_pages(extract.extract_posts(_listing_pages(spark, data_dir), "quarantine")[0], "listed-posts")
    known = read_table(spark, data_dir, "post_log").select("post_id")
    fresh = rows.join(known, "post_id", "left_anti")
    return fresh.groupBy("post_id").agg(
        F.min("fetch_seq").alias("first_seq"),
        F.count(F.lit(1)).alias("listings"),
        F.max(F.col("is_on_main").cast("int")).cast("boolean").alias("on_main"),
    )
