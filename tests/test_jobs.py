"""Laws that jobs with open or derived results keep, on small tables."""

import os
from functools import partial

import pytest
from pyspark.sql import functions as F

from linkrec.operators import tables as tb
from linkrec.plans import models, pages, rounds, tables
from linkrec.sources.read import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_rank_searches_list_every_trial(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    for search in (models.search_rank, models.implicit_rank_search):
        trials = search(spark, small, ranks=(2, 3, 4), iterations=2, blocks=2).orderBy("trial").collect()
        assert [(t.trial, t["rank"]) for t in trials] == [(1, 2), (2, 3), (3, 4)]
        assert all(t.mse >= 0 and t.elapsed_ms >= 0 for t in trials)


def test_fits_cover_all_voters_and_posts(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    votes = tables.scan_votes(spark, small)
    n_users, n_posts = votes.select("username").distinct().count(), votes.select("post_id").distinct().count()
    for fit in (partial(models.train_explicit, rank=3, iterations=2), partial(models.train_implicit, rank=3, iterations=2)):
        sides = {r.side: r["count"] for r in fit(spark, small).groupBy("side").count().collect()}
        assert sides == {"user": n_users, "item": n_posts}
    row = models.train_from_votes(spark, small).first()
    assert (row["rank"], row.iterations, row.n_users, row.n_ratings) == (90, 15, n_users, votes.count())
    held = models.holdout_mse(spark, small, rank=3).first()
    assert held.n_train + held.n_validation == votes.count() and held.n_scored <= held.n_validation and held.mse > 0


def test_page_reports_agree_with_the_extracted_rows(spark, data_dir):
    posts = pages.extract_posts(spark, data_dir).cache()
    assert sorted(pages.merge_feeds(spark, data_dir).collect(), key=str) == sorted(posts.collect(), key=str)
    known = {r.post_id for r in read_table(spark, data_dir, "post_log").select("post_id").distinct().collect()}
    fresh = {r.post_id: r.listings for r in pages.new_posts_in_round(spark, data_dir).collect()}
    assert fresh == {r.post_id: r["count"] for r in posts.groupBy("post_id").count().collect() if r.post_id not in known}
    kept = pages.drop_adverts(spark, data_dir).count()
    assert kept >= posts.count()
    for tags in (r.tags for r in pages.normalize_tags(spark, data_dir).collect()):
        assert tags == sorted(set(tags), key=str.encode) and "" not in tags
    assert pages.clean_comments(spark, data_dir).count() > 0


def test_ingested_tables_equal_a_plain_reduction(spark, data_dir):
    for kind, ingest, extract in (
        ("posts", rounds.ingest_posts, pages.extract_posts),
        ("comments", rounds.ingest_comments, pages.extract_comments),
        ("votes", rounds.ingest_votes, pages.extract_votes),
    ):
        log = read_table(spark, data_dir, {"posts": "post_log", "comments": "comment_log", "votes": "vote_log"}[kind])
        want = tb.readable(tb.upsert(log, extract(spark, data_dir), kind), kind).drop("fetch_seq")
        assert sorted(ingest(spark, data_dir).collect(), key=str) == sorted(want.collect(), key=str), kind


def test_empty_pages_and_estimates(spark, data_dir):
    found = pages.empty_fetches(spark, data_dir)
    landed = read_table(spark, data_dir, "responses").where("body is null or body = ''")
    matched = landed.join(pages.attach_responses(spark, data_dir).select("url").distinct(), "url", "left_semi")
    assert found.where("coalesce(body_length, 0) = 0").select("url", "fetch_seq").distinct().count() == matched.select("url", "fetch_seq").distinct().count()
    exact = read_table(spark, data_dir, "vote_log").groupBy("post_id").agg(F.countDistinct("username").alias("n"))
    estimate = tables.approx_distinct_voters_per_post(spark, data_dir)
    column = next(c for c in estimate.columns if c != "post_id")
    off = estimate.join(exact, "post_id").select(F.abs(F.col(column) - F.col("n")) / F.col("n")).collect()
    assert off and max(r[0] for r in off) < 0.2
    assert tables.approx_points_quantiles(spark, data_dir).count() == tables.scan_posts(spark, data_dir).select("is_on_main").distinct().count()
    coverage = models.recommendation_coverage(spark, data_dir).first()
    assert 0 < coverage.distinct_posts <= coverage.catalogue and coverage.coverage == coverage.distinct_posts / coverage.catalogue
    assert len(tables.ensure_tables(spark, data_dir).collect()) == 27
