"""Update rounds against plain comparisons of the tables before and after them."""

import os
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrec import schemas
from linkrec.operators import requests, tables
from linkrec.plans import recommender as rec
from linkrec.plans import rounds
from linkrec.sources.read import read_table
from linkrec.sources.store import KeyedTable
from linkrec.streaming import ingest

KEYS = {"posts": schemas.POST_KEY, "comments": schemas.COMMENT_KEY, "votes": schemas.VOTE_KEY}


def _by_key(table, kind, ignore=()):
    rows = [r.asDict() for r in table.scan().collect()]
    return {tuple(r[c] for c in KEYS[kind]): {c: v for c, v in r.items() if c not in ignore} for r in rows}


@pytest.fixture(scope="module")
def two_rounds(spark, data_root):
    """Every table before, between and after two rounds, from a store that lists no changes."""
    data_dir = os.path.join(data_root, "sf0.001")
    store = rounds.seeded_store(spark, data_dir, KEYS, "plain")
    states = [{kind: _by_key(store.table(kind), kind, ("raw_content",)) for kind in KEYS}]
    waiting = []
    for pages in ("responses", "round_pages"):
        rounds._merge_pages(store, data_dir, pages, ingest.RoundOptions(), pages)
        states.append({kind: _by_key(store.table(kind), kind, ("raw_content",)) for kind in KEYS})
        waiting.append(ingest.held(store).select("url", "fetch_seq").distinct().count())
    return data_dir, states, waiting


def test_reported_changes_equal_the_tables_differences(spark, two_rounds):
    data_dir, states, waiting = two_rounds
    got = {(r.round, r.table_name): r for r in rounds.run_update_rounds(spark, data_dir).collect()}
    for number in (1, 2):
        for kind in KEYS:
            before, after, row = states[number - 1][kind], states[number][kind], got[number, kind]
            assert row.inserted == len(after.keys() - before.keys()) and row.key_count == len(after)
            assert row.changed == sum(after[k] != v for k, v in before.items())
            assert row.waiting == waiting[number - 1]


def test_followed_changes_of_posts_are_complete_and_come_once(spark, two_rounds):
    data_dir, states, _ = two_rounds
    want = []
    for number in (1, 2):
        before, after = states[number - 1]["posts"], states[number]["posts"]
        for key, row in after.items():
            old = before.get(key)
            if old != row:
                values = (old and old["points"], row["points"], old and old["is_on_main"], row["is_on_main"])
                want.append((number, *key, "changed" if old else "new", *values))
    got = [tuple(r) for r in rounds.stream_post_changes(spark, data_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(want) > 10


def test_arrival_order_does_not_change_any_row(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    stores = rounds.round_stores(spark, data_dir, read_table(spark, data_dir, "round_pages"))
    found = [{kind: sorted(store.table(kind).rows().collect(), key=str) for kind in KEYS} for store in stores.values()]
    assert len(found) == 4 and found[0]["votes"]
    assert all(other == found[0] for other in found[1:])


def test_orders_run_side_by_side_from_the_same_rows(spark, data_root, monkeypatch):
    data_dir = os.path.join(data_root, "sf0.001")
    together = threading.Barrier(4)
    monkeypatch.setattr(ingest, "run_round_in_parts", lambda *args, **options: together.wait(timeout=120))
    stores = rounds.round_stores(spark, data_dir, read_table(spark, data_dir, "round_pages"))
    start = rounds.seeded_store(spark, data_dir, KEYS, "start")
    for kind in KEYS:
        want = sorted(start.table(kind).rows().collect(), key=str)
        assert want and all(sorted(store.table(kind).rows().collect(), key=str) == want for store in stores.values())
    with pytest.raises(ValueError, match="already has rows"):
        start.copy_from(stores["one_batch"])


def test_a_stopped_merge_is_finished_from_its_copy(spark, workdir, monkeypatch):
    table = KeyedTable(spark, os.path.join(workdir, "votes"), "votes", changes=os.path.join(workdir, "changes"))
    first = [(p, "ann", True, None, 1) for p in (1, 2, 5_000_000)]
    table.merge(spark.createDataFrame(first, schemas.VOTE_LOG), "first", "a")
    untouched = [f for f in table.rows().inputFiles() if "post_range=4" in f]
    second = spark.createDataFrame([(1, "ann", False, None, 2), (1, "bob", True, None, 2), (2, "ann", True, None, 2)], schemas.VOTE_LOG)
    with monkeypatch.context() as broken:
        broken.setattr(KeyedTable, "_replace_ranges", lambda self, rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(second, "second", "b")
    for _ in range(2):  # once more than needed: a replay changes nothing
        table.merge(second, "second", "b")
        assert sorted((r.post_id, r.username, r.is_up) for r in table.rows().collect()) == [
            (1, "ann", False), (1, "bob", True), (2, "ann", True), (5_000_000, "ann", True)
        ]
    assert untouched and [f for f in table.rows().inputFiles() if "post_range=4" in f] == untouched
    listed = spark.read.schema(tables.change_schema("votes")).option("recursiveFileLookup", "true").parquet(table.changes)
    assert sorted((r.label, r.post_id, r.username, r.is_new) for r in tables.net_changes(listed, "votes").collect()) == [
        ("a", 1, "ann", True), ("a", 2, "ann", True), ("a", 5_000_000, "ann", True), ("b", 1, "ann", False), ("b", 1, "bob", True)
    ]


def test_open_requests_count_attempts(spark):
    posts = spark.createDataFrame([(1, "/a"), (2, "/b"), (3, "/c")], "post_id long, url string")
    landed = [("/a/", None, 1), ("/a/", "", 2), ("/a/", "", 2), ("/b/", None, 3), ("/b/", "x", 1), ("/C/", "x", 1)]
    responses = spark.createDataFrame([(u, b, s, None) for u, b, s in landed], schemas.RESPONSES)
    got = requests.open_requests(requests.comment_requests(posts), responses).collect()
    assert sorted((r.post_id, r.url, r.attempts) for r in got) == [(1, "/a/", 2), (3, "/c/", 0)]


def test_new_posts_solve_the_training_rule(spark):
    r = np.random.default_rng(3)
    vectors = {u: r.normal(size=4).astype(np.float32) for u in range(15)}
    users = spark.createDataFrame([(f"u{u}", u) for u in vectors], "username string, user_id long")
    factors = spark.createDataFrame([(u, [float(x) for x in v]) for u, v in vectors.items()], "id long, features array<float>")
    votes = [(p, f"u{u}", bool(r.integers(2)), None) for p in range(6) for u in range(17) if r.random() < 0.6]
    got = rec.recommend_new_posts(
        spark.createDataFrame(votes, schemas.VOTES), users, factors, factors.where("id = 5"), k=3
    ).collect()
    solved = {}
    for post in range(5):  # post 5 is in the model
        own = [(vectors[int(u[1:])].astype(float), 1.0 if up else -3.0) for p, u, up, _ in votes if p == post and int(u[1:]) in vectors]
        x, ratings = np.array([v for v, _ in own]), np.array([v for _, v in own])
        solved[post] = np.linalg.solve(x.T @ x + 0.01 * len(own) * np.eye(4), x.T @ ratings)
    for name, vector in vectors.items():
        want = sorted((-round(float(y @ vector), 9), post) for post, y in solved.items())[:3]
        rows = sorted((g for g in got if g.username == f"u{name}"), key=lambda g: g.position)
        assert [(-round(g.score, 9), g.post_id) for g in rows] == want


def test_every_voter_gets_published_recommendations(spark, data_root):
    published = rounds.recommend_after_refresh(spark, os.path.join(data_root, "sf0.001"))
    per_user = published.groupBy("username").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("post_id").alias("posts")).collect()
    assert per_user and all(r.n == r.posts <= 10 for r in per_user)
    assert published.where("position = 1 and title is null and url is not null").count() == 0
