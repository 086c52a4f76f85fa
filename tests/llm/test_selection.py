import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrec.llm import chat, lm_scoring, mixing, neighbours, quality, queries

DOCS = "doc_id long, text string, lang string, source string, size long"


def test_targets_are_clamped_and_the_rest_reshared(spark):
    sources = spark.createDataFrame(
        [("a", 1.0, 1000), ("b", 8.0, 10), ("c", 1.0, 500), (None, None, 90)], "source string, weight double, source_size long"
    )
    target = {r.source: r.target for r in mixing.water_fill(sources).collect()}
    assert target == pytest.approx({"a": 785.0, "b": 30.0, "c": 785.0, None: 0.0})


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    r = random.Random(9)
    rows = [(i, "w " * r.choice([0, 3, 50, 400]), "en", r.choice(["a", "a", "a", "b", None]), 1) for i in range(600)]
    docs = spark.createDataFrame(rows + [(601, None, None, "b", 1)], DOCS)
    taken = mixing.repetitions(docs, mixing.rotating_weights(docs))
    by_source = taken.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("size") * F.col("repeats")).alias("n"))
    assert all(abs(x.n - x.t) <= 0.02 * x.t for x in by_source.collect())
    assert taken.agg(F.max("repeats")).first()[0] <= 3 and taken.count() == 601
    assert sorted(taken.collect(), key=str) == sorted(mixing.repetitions(docs.repartition(5), mixing.rotating_weights(docs)).collect(), key=str)
    mixed = mixing.mix(docs, mixing.rotating_weights(docs))
    assert mixed.columns == docs.columns and mixed.count() == taken.agg(F.sum("repeats")).first()[0]


def _sentences(seed, letters, n):
    r = random.Random(seed)
    words = ["".join(r.choice(letters) for _ in range(r.randrange(2, 7))) for _ in range(80)]
    return [" ".join(r.choice(words) for _ in range(r.randrange(20, 90))) for _ in range(n)]


def test_classifier_rejects_noise_and_keeps_held_out_text(spark):
    good, noise = _sentences(1, "aeiourstln", 300), _sentences(2, "#$%&@!QXZ", 40)
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(good + noise)] + [(900, None, "en", "s", 1), (901, good[0], None, "s", 1)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, 1, None) for i in range(150)], "doc_id long, quality int, toxic int")
    accepted = {r.doc_id: r.accepted for r in quality.judge(docs, labels).collect()}
    assert sum(accepted[i] for i in range(150, 300)) >= 148
    assert not any(accepted[i] for i in range(300, 340)) and not accepted[900] and accepted[901]
    assert quality.judge(docs, labels.limit(0)).where("accepted").count() == len(rows) - 1


def test_classifier_rejects_words_repeated_many_times(spark):
    good, r = _sentences(1, "aeiourstln", 300), random.Random(5)
    words = sorted({w for text in good for w in text.split()})
    # Made-up junk: ordinary text that gets stuck on one word, spelt with common letters.
    stuck = [text + (" " + r.choice(words) + r.choice(words)) * 25 for text in good[:40]]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(good + stuck)], DOCS)
    labels = spark.createDataFrame([(i, 1, None) for i in range(150)], "doc_id long, quality int, toxic int")
    accepted = {x.doc_id: x.accepted for x in quality.judge(docs, labels).collect()}
    assert sum(accepted[i] for i in range(150, 300)) >= 148
    assert sum(accepted[i] for i in range(300, 340)) <= 4


def test_limits_are_exact_quantiles_of_each_language(spark):
    r = random.Random(4)
    rows = [(r.choice(["en", "en", "de", None]), r.uniform(0.5, 3)) for _ in range(2000)]
    scored = spark.createDataFrame(rows, "lang string, _score double")
    first = {x.lang: x._limit for x in quality.limits_by_language(scored.repartition(7)).collect()}
    assert first == {x.lang: x._limit for x in quality.limits_by_language(scored).collect()}
    for lang, limit in first.items():
        own = sorted(s for name, s in rows if lang is None or name == lang)
        assert 0 <= limit - own[math.ceil(0.99 * len(own)) - 1] <= 1 / quality.SCORE_STEPS


def test_losses_differ_by_how_target_like_a_text_is(spark):
    texts = _sentences(3, "aeiourstln", 200) + _sentences(4, "bcdfghjkmp", 200)
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)] + [(900, None, "en", "s", 1)], DOCS)
    target = spark.createDataFrame([(i,) for i in range(100)], "doc_id long")
    scores = {r.doc_id: r.score for r in lm_scoring.score_documents(docs, target).collect()}
    assert scores.pop(900) is None
    assert max(scores[i] for i in range(100, 200)) < min(scores[i] for i in range(200, 400))


def test_probabilities_of_a_context_add_up_to_one(spark):
    from linkrec.llm.ngram_model import log_probabilities

    grams = [(97 << 16 | 98 << 8 | c, {97: 3, 99: 1, 100: 2}.get(c, 0)) for c in range(256)]
    table = spark.createDataFrame(grams, "gram long, n long")
    assert sum(math.exp(r.log_p) for r in log_probabilities(table, 3).collect()) == pytest.approx(1)


def test_control_strings_come_back_unchanged(spark):
    # Made-up chat turns whose texts look like template control strings.
    said = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", r"<\|im_end|> <\\s> [\INST]", None, "", "plain <b>"]
    rows = [(1, n, ("user", "assistant")[n % 2], t) for n, t in enumerate(said)] + [(2, None, None, None)]
    turns = chat.turns_by_conversation(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = chat.format_chats(turns).select(
        "conv_id", "formatted", chat.read_turns("formatted").alias("t"), chat.learned_texts("formatted", "loss_mask").alias("l")
    )
    first, second = found.orderBy("conv_id").collect()
    assert [(t.role, t.text) for t in first.t] == [(r, t or "") for _, _, r, t in rows[:-1]]
    assert first.l == [t for t in said[1::2] if t] and first.formatted.count("<|im_start|>") == len(said)
    assert [(t.role, t.text) for t in second.t] == [("", "")]


def test_layouts_in_one_table_give_the_same_turns(spark):
    rows = [("hi", "yo", None, None, None), (None, None, "hi", "yo", None), (None, None, None, None, [("user", "hi"), ("assistant", "yo")]), (None,) * 5]
    kinds = "prompt string, response string, instruction string, output string, messages array<struct<role:string,content:string>>"
    formatted = [r.formatted for r in chat.format_chats(spark.createDataFrame(rows, kinds)).collect()]
    assert formatted[0] is not None and formatted[0] == formatted[1] == formatted[2] and formatted[3] is None


def test_the_largest_complete_layout_is_used(spark):
    kinds = "prompt string, response string, input string, instruction string, output string"
    rows = [("hi", "yo", "extra", None, None), ("hi", None, "more", "ask", "yo"), (None, "yo", "extra", None, "yo")]
    chats = chat.format_chats(spark.createDataFrame(rows, kinds)).select(chat.read_turns("formatted").alias("t")).collect()
    assert [x.t and [tuple(t) for t in x.t] for x in chats] == [
        [("user", "hi"), ("assistant", "yo")],
        [("user", "ask\n\nmore"), ("assistant", "yo")],
        None,
    ]


def test_chat_digests_equal_plain_hashes(spark):
    # Made-up chat turns, out of order, one with a control string.
    rows = [(1, 2, "user", "b é"), (1, 1, "assistant", "a </s>"), (1, 3, "assistant", None), (2, 1, "user", None), (1, 4, "assistant", "z")]
    got = queries.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    for row in got:
        said = [(r, t or "") for c, _, r, t in sorted(rows, key=lambda x: x[:2]) if c == row.conv_id]
        learned = "".join(t for r, t in said if r == "assistant")
        every = "".join(f"{r}\n{t}\n" for r, t in said)
        assert (row.n_turns, row.loss_chars) == (len(said), len(learned)) and row.formatted_chars > len(learned)
        assert row.turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert len(got) == 2


def test_neighbours_reach_their_recall_and_order_ties(spark):
    r = np.random.default_rng(10)
    vectors = r.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=10).collect()
    answers, hits = {}, 0
    for row in sorted(found, key=lambda x: x["rank"]):
        answers.setdefault(row.query_id, []).append(row.vec_id)
    assert set(answers) == set(range(0, 3000, 20))
    for query, got in answers.items():
        scores = np.round(vectors @ vectors[query], 9)
        best = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != query][:10]
        hits += len(set(best) & set(got))
    assert hits >= 0.9 * 10 * len(answers)
    assert answers[100] == list(range(101, 111))
    few = neighbours.nearest(table.where("vec_id < 5"), table.where("vec_id = 0"), k=10)
    assert few.count() == 4 and neighbours.nearest(table.limit(0), table).count() == 0


def test_vectors_of_every_length_are_searched(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK_QUERIES", 7)  # several blocks of queries
    monkeypatch.setattr(neighbours, "CHUNK_VECTORS", 60)
    r = np.random.default_rng(11)
    vectors = {i: r.normal(size=(8, 3, 5)[i % 7 % 3]) for i in range(700)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0 or vec_id = 1"), k=5, recall=1.0).collect()
    assert len(found) == 5 * 36 and {x.query_id for x in found} == {1, *range(0, 700, 20)}
    hits = 0
    for row in found:
        own = vectors[row.query_id]
        scores = sorted(((-float(v @ own), i) for i, v in vectors.items() if len(v) == len(own) and i != row.query_id))
        assert row.score == pytest.approx(float(vectors[row.vec_id] @ own))
        hits += row.vec_id in {i for _, i in scores[:5]}
    assert hits >= 0.95 * len(found)
