"""Pages to fetch, and pairing of landed pages with the request they answer.

A request row is ``kind, url, post_id, is_on_main, is_up``: ``listing``
pages carry the feed, ``comments`` pages the post, ``voters`` pages the
post and the vote direction.  Columns that do not apply are NULL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec.functions import normalize_url


@dataclass(frozen=True)
class SiteProfile:
    """URL layout of the site; the defaults describe the link-sharing site."""

    base_url: str = "http://links.example"
    main_listing: str = "/strona/%d/"
    upcoming_listing: str = "/wschodzace/strona/%d/"
    up_voters: str = "/ajax2/links/Upvoters/%d/"
    down_voters: str = "/ajax2/links/downvoters/%d/"
    main_pages: int = 20
    upcoming_pages: int = 100


DEFAULT_SITE = SiteProfile()


def _null(type_name: str):
    return F.lit(None).cast(type_name)


def listing_requests(spark: SparkSession, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """One request per page of each feed, pages 1 to the limit inclusive."""

    def feed(template: str, pages: int, on_main: bool) -> DataFrame:
        return spark.range(1, pages + 1).select(
            F.lit("listing").alias("kind"),
            F.format_string(site.base_url + template, F.col("id")).alias("url"),
            _null("long").alias("post_id"),
            F.lit(on_main).alias("is_on_main"),
            _null("boolean").alias("is_up"),
        )

    return feed(site.main_listing, site.main_pages, True).unionByName(
        feed(site.upcoming_listing, site.upcoming_pages, False)
    )


def comment_requests(posts: DataFrame) -> DataFrame:
    """One post-page request per post, at its normalised URL."""
    return posts.select(
        F.lit("comments").alias("kind"),
        normalize_url(F.col("url")).alias("url"),
        F.col("post_id").cast("long").alias("post_id"),
        _null("boolean").alias("is_on_main"),
        _null("boolean").alias("is_up"),
    )


def voter_requests(post_ids: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Two voter-list requests per distinct post: up-voters and down-voters."""
    ids = post_ids.select(F.col("post_id").cast("long").alias("post_id")).distinct()
    both = F.array(
        F.struct(F.format_string(site.base_url + site.up_voters, F.col("post_id")).alias("url"), F.lit(True).alias("is_up")),
        F.struct(F.format_string(site.base_url + site.down_voters, F.col("post_id")).alias("url"), F.lit(False).alias("is_up")),
    )
    return ids.select("post_id", F.inline(both)).select(
        F.lit("voters").alias("kind"), "url", "post_id", _null("boolean").alias("is_on_main"), "is_up"
    )


def all_requests(spark: SparkSession, posts: DataFrame, site: SiteProfile = DEFAULT_SITE) -> DataFrame:
    """Listing, post-page and voter-list requests for a table of current posts."""
    return (
        listing_requests(spark, site)
        .unionByName(comment_requests(posts))
        .unionByName(voter_requests(posts, site))
    )


def attach_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Pair every landed row with each request of exactly the same URL.

    Replays and NULL bodies are kept; responses that answer no request are
    left out here and found by ``unmatched_responses``.
    """
    return responses.join(requests, "url").select(
        "kind", "url", "post_id", "is_on_main", "is_up", "body", "fetch_seq", "fetched_at"
    )


def unmatched_responses(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Landed rows whose URL equals no request URL; kept for a later round."""
    return responses.join(requests.select("url"), "url", "left_anti")


def open_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Requests that no landed page with any content answers, with their past attempts.

    ``attempts`` counts distinct ``fetch_seq``, so a page that landed twice is one attempt.
    """
    tried = responses.groupBy("url").agg(
        F.countDistinct("fetch_seq").alias("attempts"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.bool_or(F.coalesce(F.length("body") > 0, F.lit(False))).alias("answered"),
    )
    waiting = requests.join(tried, "url", "left").where(~F.coalesce("answered", F.lit(False)))
    return waiting.select("kind", "url", "post_id", "is_up", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_fetched_at")
