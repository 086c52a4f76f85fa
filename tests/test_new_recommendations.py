"""Recommendations for newcomers, similar posts, back-tests and the search's winner, against plain numpy."""

import os

import numpy as np
import pytest

from linkrec.operators import similarity
from linkrec.operators.tables import scan_votes
from linkrec.plans import models
from linkrec.plans import recommender as rec
from linkrec.sources.read import read_table

FACTORS = "id long, features array<float>"
VOTES = "post_id long, username string, is_up boolean, voted_at timestamp_ntz"


def _factors(r, ids, rank=6):
    return [(int(i), [float(np.float32(v)) for v in r.normal(size=rank)]) for i in ids]


@pytest.mark.parametrize("part_ratings", [65_536, 25])
def test_new_voters_solve_the_training_rule(spark, part_ratings):
    r = np.random.default_rng(5)
    items = _factors(r, range(100, 160))
    items[7] = (107, items[3][1])  # equal vectors tie
    votes = [(p, f"v{v}", bool(r.integers(2)), None) for v in range(12) for p in range(95, 160) if r.random() < (0.9 if v == 0 else 0.2)]
    votes += [(1, "stranger", True, None), (101, "known", True, None), (101, "Known", False, None)]
    frame = spark.createDataFrame(votes, VOTES)
    users = spark.createDataFrame([("known", 0)], "username string, user_id long")
    got = rec.recommend_for_new_voters(frame, users, spark.createDataFrame(items, FACTORS), part_ratings=part_ratings).collect()
    assert {x.username for x in got} == {f"v{v}" for v in range(12)} | {"Known"}
    vectors = {i: np.array(f) for i, f in items}
    for name in {x.username for x in got}:
        own = [(vectors[p], 1.0 if up else -3.0) for p, u, up, _ in votes if u == name and p in vectors]
        y, ratings = np.array([v for v, _ in own]), np.array([x for _, x in own])
        x = np.linalg.solve(y.T @ y + 0.01 * len(own) * np.eye(6), y.T @ ratings)
        want = sorted(((-round(float(x @ v), 9), i) for i, v in vectors.items()))[:10]
        rows = sorted((g for g in got if g.username == name), key=lambda g: g.position)
        assert [(-round(g.score, 9), g.post_id) for g in rows] == want
        assert {g.n_ratings for g in rows} == {len(own)}


def _brute_similar(items, k):
    rows = {i: np.array(f, float) for i, f in items if np.any(f)}
    found = []
    for i, a in rows.items():
        near = sorted((-round(float(a @ b) / float(np.sqrt((a @ a) * (b @ b))), 9), j) for j, b in rows.items() if j != i)[:k]
        found += [(i, n + 1, j, -s) for n, (s, j) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("block", [4096, 12])
def test_similar_posts_equal_brute_force(spark, block):
    r = np.random.default_rng(8)
    centres = r.normal(size=(9, 5))
    items = [(i, [float(np.float32(v)) for v in centres[i % 9] + 0.1 * r.normal(size=5)]) for i in range(150)]
    items += [(200 + i, items[4][1]) for i in range(30)]  # a group of equal vectors, larger than a block
    items += [(300, [0.0] * 5), (301, [4 * v for v in items[9][1]])]
    got = similarity.most_similar(spark.createDataFrame(items, FACTORS), 4, block=block).collect()
    assert sorted((x.id, x.position, x.other, round(x.similarity, 9)) for x in got) == _brute_similar(items, 4)
    assert {x.similarity for x in got if x.id == 200} == {1.0}


def test_few_or_empty_vectors_have_fewer_neighbours(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [-2.0, 0.0]), (3, [0.0, 0.0])], FACTORS)
    assert sorted(tuple(x) for x in similarity.most_similar(few).collect()) == [(1, 1, 2, -1.0), (2, 1, 1, -1.0)]
    assert similarity.most_similar(few.where("id = 3")).count() == 0


def test_backtest_leaves_out_known_posts(spark):
    r = np.random.default_rng(2)
    early, late = "2016-05-01 00:00:00", "2016-06-01 00:00:00"
    rows = [(p, f"u{u}", bool(r.random() < 0.8), r.choice([early, late, None])) for u in range(20) for p in range(30) if r.random() < 0.6]
    votes = spark.createDataFrame(rows, VOTES.replace("timestamp_ntz", "string")).selectExpr(
        "post_id", "username", "is_up", "cast(voted_at as timestamp_ntz) voted_at"
    )
    got = rec.backtest(votes, late, k=40, rank=4, iterations=3).first()
    train = [x for x in rows if x[3] != late]
    posts, later = {x[0] for x in train}, {(x[1], x[0]) for x in rows if x[3] == late and x[2]}
    judged = {x[1] for x in train} & {u for u, _ in later}
    known = {(x[1], x[0]) for x in train}
    # With k above the catalogue, exactly the unknown posts are recommended.
    given = {(u, p) for u in judged for p in posts if (u, p) not in known}
    assert (got.n_train, got.n_later, got.n_users) == (len(train), len(rows) - len(train), len(judged))
    assert (got.n_recommended, got.hits, got.precision) == (len(given), len(given & later), len(given & later) / len(given))
    nothing = rec.backtest(votes.where("voted_at is not null"), "2010-01-01 00:00:00").first()
    assert nothing.n_recommended == 0 and nothing.precision is None


def test_the_best_rank_is_saved_and_reads_back(spark, data_root, workdir):
    votes = scan_votes(read_table(spark, os.path.join(data_root, "sf0.001"), "vote_log"))
    path = os.path.join(workdir, "best")
    trials = rec.save_best_rank(votes, path, ranks=(2, 5), iterations=4, blocks=3)
    winner = min(trials, key=lambda t: (t.mse, t.trial))
    model, users = rec.load_recommender(spark, path)
    assert model.rank == winner.rank
    ratings = rec.votes_to_ratings(votes, users)
    assert rec.training_error(model, ratings).first()["mse"] == pytest.approx(winner.mse, abs=1e-6)
    assert [r["rank"] for r in spark.read.parquet(os.path.join(path, "trials")).orderBy("trial").collect()] == [2, 5]
    factors = models.saved_factors(spark, path)
    assert factors.where("side = 'user' and username is null or side = 'item' and username is not null").count() == 0
    with pytest.raises(FileExistsError):
        rec.save_best_rank(votes, path)
    assert rec.save_best_rank(votes.limit(0), os.path.join(workdir, "none"), ranks=(2,)) == []


def test_a_validation_table_chooses_the_rank(spark, data_root, workdir):
    votes = scan_votes(read_table(spark, os.path.join(data_root, "sf0.001"), "vote_log")).cache()
    held = votes.where("post_id % 5 = 0")
    trials = rec.save_best_rank(votes, os.path.join(workdir, "best"), validation=held, ranks=(2, 4), iterations=3)
    users = rec.index_users(votes)
    model, _ = rec.load_recommender(spark, os.path.join(workdir, "best"))
    assert rec.training_error(model, rec.votes_to_ratings(held, users)).first()["mse"] == pytest.approx(min(t.mse for t in trials), abs=1e-6)
