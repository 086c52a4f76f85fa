"""The whole chain on a small made-up corpus: what each stage must drop and keep."""

import os
import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string"


def _corpus():
    r = random.Random(21)
    words = ["".join(r.choice("aeiourstln") for _ in range(r.randrange(2, 8))) for _ in range(400)]
    clean = [" ".join(r.choice(words) for _ in range(r.randrange(80, 200))) for _ in range(120)]
    clean[5] = " ".join(r.choice(words) for _ in range(1500))
    near = [*clean[5].split()[:-1], "changed"]
    noise = ["".join(r.choice("#$%&@!QXZ ") for _ in range(500)) for _ in range(10)]  # made-up junk
    texts = clean + [clean[3]] * 4 + [" ".join(near)] + noise + [None, ""]
    return [(i, t, "en", "ab"[i % 2]) for i, t in enumerate(texts)]


def test_stages_drop_junk_and_copies_and_keep_clean_text(spark, workdir):
    rows = _corpus()
    docs = spark.createDataFrame(rows, COLUMNS)
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(120)], "doc_id long, quality int, toxic int")
    labels.write.parquet(os.path.join(workdir, "labels.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        kept[name] = {r.doc_id for r in docs.select("doc_id").distinct().collect()}
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    good, exact, near, _ = kept.values()
    assert not good & set(range(125, 137)) and len(good & set(range(120))) >= 117
    assert len(exact & {3, 120, 121, 122, 123}) == 1 and good - exact < {3, 120, 121, 122, 123}
    assert len(near & {5, 124}) == 1 and exact - near < {5, 124}

    packed = corpus_pipeline.run(spark, workdir).collect()
    assert {r.doc_id for r in packed} <= near
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024


def test_empty_tables_pass_through(spark, workdir):
    spark.createDataFrame([], COLUMNS).write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(os.path.join(workdir, "labels.parquet"))
    assert corpus_pipeline.run(spark, workdir).count() == 0
