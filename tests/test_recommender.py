import os
import threading
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkrec.operators import scoring
from linkrec.operators.ratings import votes_to_ratings
from linkrec.operators.tables import scan_votes
from linkrec.operators.users import UnknownUsersError, encode_users, index_users
from linkrec.plans import recommender as rec
from linkrec.sources.read import read_table

FACTORS = "id bigint, features array<float>"


def _stand_in(spark):
    users = spark.createDataFrame([(0, [1.0, 2.0])], FACTORS)
    items = spark.createDataFrame([(10, [1.0, 0.0]), (11, [0.0, -1.0]), (12, [1.0, 1.0])], FACTORS)
    return users, items


def test_scoring_on_fixed_factors(spark):
    users, items = _stand_in(spark)
    ratings = spark.createDataFrame([(0, 10, 1.0), (0, 11, -3.0), (7, 10, 1.0)], "user_id int, post_id int, rating double")
    res = {(r.user_id, r.post_id): r.prediction for r in scoring.residuals(ratings, users, items).collect()}
    assert res == {(0, 10): 1.0, (0, 11): -2.0}
    assert scoring.mean_squared_error(scoring.residuals(ratings, users, items)).first()["mse"] == 0.5
    top = [(r.position, r.post_id, r.score) for r in scoring.recommend_all(users, items, 10).orderBy("position").collect()]
    assert top == [(1, 12, 3.0), (2, 10, 1.0), (3, 11, -2.0)]
    one = [(r.position, r.post_id) for r in scoring.recommend_one([1.0, 2.0], items, 2).orderBy("position").collect()]
    assert one == [(1, 12), (2, 10)]


def test_top_k_ties_agree_for_any_blocks(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(40, 4)).round(1)
    item_rows = [(i, [float(x) for x in vecs[i % 13]]) for i in range(40)]  # repeated vectors tie
    user_rows = [(u, [float(x) for x in rng.normal(size=4).round(1)]) for u in range(25)]
    users, items = spark.createDataFrame(user_rows, FACTORS), spark.createDataFrame(item_rows, FACTORS)
    one_block = sorted(scoring.recommend_all(users, items, 5).collect())
    many = sorted(scoring.recommend_all(users, items, 5, user_block=7, item_block=9).collect())
    assert one_block == many
    for u, uv in user_rows:
        scores = sorted(((-float(np.dot(uv, iv)), i) for i, iv in item_rows))[:5]
        got = [r.post_id for r in sorted((r for r in one_block if r.user_id == u), key=lambda r: r.position)]
        assert got == [i for _, i in scores]


def test_best_of_a_large_block_without_all_exact_scores():
    rng = np.random.default_rng(5)
    user_matrix, item_matrix = (rng.normal(size=(n, 90)).astype(np.float32).astype(np.float64) for n in (256, 8192))
    item_matrix[4000:4100] = item_matrix[7]  # repeated vectors tie
    ids = rng.permutation(8192)
    start = time.process_time()
    scores = scoring.exact_scores(user_matrix, item_matrix)
    row, item = scoring.best_of(scores, ids, 10)
    plain = time.process_time() - start
    users, items = (
        pa.table({"id": pa.array(i), "features": pa.array(m.tolist(), pa.list_(pa.float64()))})
        for i, m in ((np.arange(256), user_matrix), (ids, item_matrix))
    )
    scoring._best_in_block(users.slice(0, 1), items, 10)
    start = time.process_time()
    found = scoring._best_in_block(users, items, 10)
    assert time.process_time() - start < plain / 2
    assert found["post_id"].to_pylist() == ids[item].tolist() and found["score"].to_pylist() == scores[row, item].tolist()


@pytest.mark.parametrize("size", [1e-150, 1e-30, 1.0, 1e30, 1e150])
def test_best_of_a_block_whatever_the_size_of_its_vectors(size):
    rng = np.random.default_rng(6)
    user_matrix, item_matrix = rng.normal(size=(40, 7)) * size, rng.normal(size=(900, 7))
    item_matrix[100:130] = item_matrix[7] + rng.normal(size=(30, 7)) * 1e-12  # told apart in double precision only
    user_matrix[3] = item_matrix[5] = 0
    user_matrix[4] = item_matrix[7] * 9 * size
    scores = scoring.exact_scores(user_matrix, item_matrix)
    row, item = scoring.best_of(scores, np.arange(900), 10)
    users, items = (
        pa.table({"id": pa.array(np.arange(len(m))), "features": pa.array(m.tolist(), pa.list_(pa.float64()))}) for m in (user_matrix, item_matrix)
    )
    found = scoring._best_in_block(users, items, 10)
    assert found["user_id"].to_pylist() == row.tolist() and found["post_id"].to_pylist() == item.tolist()
    assert found["score"].to_pylist() == scores[row, item].tolist()


def test_all_scores_of_a_block_are_rough_ones(monkeypatch):
    seen = []
    monkeypatch.setattr(scoring, "_hide_known", lambda scores, known, item_ids: seen.append(scores.dtype))
    vectors = pa.table({"id": pa.array([1, 2]), "features": pa.array([[1.0, 2.0], [3.0, 4.0]]), "known": pa.array([[], []], pa.list_(pa.int64()))})
    found = scoring._best_in_block(vectors, vectors, 1)
    assert seen == [np.float32] and found["score"].to_pylist() == [11.0, 25.0]


def test_error_in_blocks_is_that_of_the_residuals(spark):
    rng = np.random.default_rng(4)
    users, items = (spark.createDataFrame([(i, rng.normal(size=5).tolist()) for i in range(n)], FACTORS) for n in (30, 20))
    pairs = [(u, p, float(rng.choice([1, -3]))) for u in range(33) for p in range(22) if rng.random() < 0.4]  # some ids are unknown
    ratings = spark.createDataFrame(pairs, "user_id int, post_id int, rating double")
    want = scoring.mean_squared_error(scoring.residuals(ratings, users, items)).first()
    for block in (7, 100):
        got = scoring.error_in_blocks(ratings, users, items, block).first()
        assert got["n_scored"] == want["n_scored"] and got["mse"] == pytest.approx(want["mse"], rel=1e-12)
    assert tuple(scoring.error_in_blocks(ratings.where("user_id > 30"), users, items).first()) == (0, None)


def test_unknown_names_fail(spark):
    votes = spark.createDataFrame([(1, "ann", True, None)], "post_id bigint, username string, is_up boolean, voted_at timestamp_ntz")
    users = spark.createDataFrame([("Ann", 0)], "username string, user_id int")
    with pytest.raises(UnknownUsersError, match="ann"):
        encode_users(votes, users)
    u, i = _stand_in(spark)
    with pytest.raises(KeyError):
        rec.recommend(u, i, spark.createDataFrame([("bob", 0)], "username string, user_id long"), "ann")


@pytest.mark.parametrize(
    "mses,full,early",
    [([0.9, 0.5, 0.2], 30, 30), ([0.5, 0.6, 0.2], 30, 10), ([0.5, 0.5, 0.5], 10, 10), ([], None, None)],
)
def test_best_trial(spark, mses, full, early):
    trials = spark.createDataFrame(
        [(t + 1, 10 * (t + 1), m) for t, m in enumerate(mses)], "trial int, rank int, mse double"
    )
    for flag, want in ((False, full), (True, early)):
        got = rec.best_trial(trials, flag).collect()
        assert (got[0]["rank"] if got else None) == want


def test_a_fit_uses_every_core(spark, monkeypatch):
    asked = []

    class Fitted:
        def fit(self, ratings):
            return None

    monkeypatch.setattr(rec, "_als", lambda rank, iterations, implicit, blocks: asked.append(blocks) or Fitted())
    for cores in (2, 12):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        rec.train_explicit(spark.range(1))
    rec.train_implicit(spark.range(1), blocks=3)
    assert asked == [rec.MIN_BLOCKS, 12, 3]


def test_fits_of_a_rank_search_run_side_by_side(spark, monkeypatch):
    ratings = spark.createDataFrame([(u, p, 1.0) for u in range(6) for p in range(5)], "user_id int, post_id int, rating double")
    fit, met = rec.fit, threading.Barrier(2)

    def fit_in_company(*args):
        met.wait(timeout=60)  # breaks unless another fit starts meanwhile
        return fit(*args)

    monkeypatch.setattr(rec, "fit", fit_in_company)
    trials, best = rec.search_rank(ratings, iterations=1, ranks=(2, 3), blocks=2)
    assert [(t.trial, t.rank) for t in trials] == [(1, 2), (2, 3)]
    assert best.mse == min(t.mse for t in trials)
    rec.release(best.model)


def test_early_stop_fits_no_further_rank(spark, monkeypatch):
    ratings = spark.createDataFrame([(0, 0, 1.0)], "user_id int, post_id int, rating double")
    errors = {2: 0.5, 3: 0.4, 4: 0.4, 5: 0.1}
    fitted = []
    monkeypatch.setattr(rec, "fit", lambda ratings, rank, *options: fitted.append(rank) or rank)
    monkeypatch.setattr(rec, "training_error", lambda rank, judged: spark.createDataFrame([(errors[rank],)], "mse double"))
    monkeypatch.setattr(rec, "release", lambda model: None)
    trials, best = rec.search_rank(ratings, ranks=(2, 3, 4, 5), early_stop=True)
    assert fitted == [2, 3, 4] and len(trials) == 3 and best.rank == 3
    trials, best = rec.search_rank(ratings, ranks=(2, 3, 4, 5))
    assert [t.rank for t in trials] == [2, 3, 4, 5] and best.rank == 5


@pytest.mark.parametrize("blocks", [3, 8])
def test_explicit_fit_solves_normal_equations(spark, data_root, blocks):
    votes = scan_votes(read_table(spark, os.path.join(data_root, "sf0.001"), "vote_log"))
    ratings = votes_to_ratings(votes, index_users(votes)).cache()
    model = rec.train_explicit(ratings, rank=6, iterations=10, blocks=blocks)
    items = {r.id: np.array(r.features, dtype=np.float64) for r in model.itemFactors.collect()}
    users = {r.id: np.array(r.features, dtype=np.float64) for r in model.userFactors.collect()}
    by_user = {}
    for r in ratings.collect():
        by_user.setdefault(r.user_id, []).append((r.post_id, r.rating))
    worst = 0.0
    for uid, rows in list(by_user.items())[:50]:
        Y = np.array([items[p] for p, _ in rows])
        r = np.array([v for _, v in rows])
        lhs = (Y.T @ Y + rec.REG_PARAM * len(rows) * np.eye(Y.shape[1])) @ users[uid]
        rhs = Y.T @ r
        worst = max(worst, float(np.max(np.abs(lhs - rhs)) / (np.max(np.abs(rhs)) + 1e-9)))
    assert worst < 1e-4


def test_save_and_load_give_same_recommendations(spark, tmp_path):
    users, items = _stand_in(spark)
    names = spark.createDataFrame([("ann", 0)], "username string, user_id int")
    path = str(tmp_path / "model")
    rec.save_recommender(users, items, names, path)
    with pytest.raises(FileExistsError):
        rec.save_recommender(users, items, names, path)
    model, loaded = rec.load_recommender(spark, path)
    before = rec.recommend(users, items, names, "ann").collect()
    after = rec.recommend(model.userFactors, model.itemFactors, loaded, "ann").collect()
    assert before == after
    assert model.rank == 2 and model.transform(spark.createDataFrame([(0, 12)], "user_id int, post_id int")).first()["prediction"] == pytest.approx(3.0)
