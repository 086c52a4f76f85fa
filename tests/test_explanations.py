"""Reasons for recommendations against plain numpy, and the laws of front-page forecasts."""

import os

import numpy as np
import pytest

from linkrec.operators import front_page
from linkrec.plans import models
from linkrec.plans import recommender as rec
from linkrec.schemas import POST_LOG

FACTORS = "id long, features array<float>"


@pytest.mark.parametrize("part_ratings", [65_536, 20])
def test_reasons_equal_a_plain_solution(spark, part_ratings):
    r = np.random.default_rng(3)

    def factors(ids):
        return {i: [float(np.float32(v)) for v in r.normal(size=5)] for i in ids}

    items, people = factors(range(50, 110)), factors(range(8))
    items[61] = items[60]  # votes on equal vectors tie
    votes = [(p, f"u{u}", bool(r.integers(2)), None) for u in range(6) for p in range(45, 110) if r.random() < (0.95 if u == 0 else 0.2)]
    votes += [(70, "U7", True, None)]  # another spelling is another user: u7 has no vote
    frame = spark.createDataFrame(votes, "post_id long, username string, is_up boolean, voted_at timestamp_ntz")
    users = spark.createDataFrame([(f"u{u}", u) for u in range(8)], "username string, user_id long")
    sides = [spark.createDataFrame(list(side.items()), FACTORS) for side in (people, items)]
    got = rec.explain_recommendations(frame, users, *sides, k=4, part_ratings=part_ratings).collect()
    assert len(got) == 8 * 4 and {x.username for x in got if x.because_post_id is None} == {"u6", "u7"}
    for row in got:
        own = [(p, up) for p, name, up, _ in votes if name == row.username and p in items]
        if not own:
            assert row.is_up is None and row.contribution is None
            continue
        y = np.array([items[p] for p, _ in own])
        way = np.linalg.solve(y.T @ y + 0.01 * len(own) * np.eye(5), np.array(items[row.post_id]))
        amounts = [(-round((1 if up else -3) * float(way @ items[p]), 9), p, up) for p, up in own if p != row.post_id]
        assert (-round(row.contribution, 9), row.because_post_id, row.is_up) == min(amounts)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_recommendation_has_one_row(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = models.explain_recommendations(spark, data_dir).select("username", "position", "post_id")
    assert sorted(got.collect()) == sorted(models.recommend_top_k(spark, data_dir).select("username", "position", "post_id").collect())


def _post(post_id, seq, on_main, tags, day="2016-04-01", points=5):
    import datetime

    when = datetime.datetime.fromisoformat(day) if day else None
    return (post_id, "t", None, f"a{post_id % 7}", tags, "u", points, 0, when, on_main, seq)


def _forecast(spark, rows):
    found = front_page.predict(spark.createDataFrame(rows, POST_LOG), "2016-05-01 00:00:00").collect()
    return {x.post_id: (x.reached, x.probability) for x in found}


def test_forecasts_follow_a_telling_tag_and_only_first_writes(spark):
    rows = []
    for i in range(200):
        hot = i % 3 == 0
        rows.append(_post(i, i, False, ["hot", "x"] if hot else ["x"], None if i % 10 == 0 else "2016-04-01"))
        if hot:
            rows.append(_post(i, 1000 + i, True, ["x"]))
    rows += [_post(i, i, False, ["hot"] if i % 2 else ["x", None], "2016-05-01") for i in range(300, 340)]
    rows += [_post(400, 400, True, ["hot"], "2016-06-01")]  # on the front page from the start
    before = _forecast(spark, rows)
    assert set(before) == set(range(300, 340)) and not any(reached for reached, _ in before.values())
    assert min(p for i, (_, p) in before.items() if i % 2) > max(p for i, (_, p) in before.items() if i % 2 == 0)
    after = _forecast(spark, rows + [_post(i, 2000, True, ["hot"], "2016-05-02", 900) for i in range(300, 340)])
    assert all(reached for reached, _ in after.values())
    assert {i: p for i, (_, p) in after.items()} == pytest.approx({i: p for i, (_, p) in before.items()}, abs=1e-9)


def test_forecasts_need_both_outcomes(spark):
    rows = [_post(1, 1, False, []), _post(2, 2, False, ["x"], "2016-07-01")]
    assert _forecast(spark, rows) == {2: (False, None)} and _forecast(spark, []) == {}
