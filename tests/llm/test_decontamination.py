import random
import re

from pyspark.sql import functions as F

from linkrec.llm import decontamination as dec

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(texts, items, window=10):
    """Per text: words, positions inside items, and items found."""
    windows = {}
    for item, text in items:
        words = _words(text)
        size = min(len(words), window)
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item) if item is not None else "")
    found = []
    for text in texts:
        words, hit, names = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names |= windows[tuple(words[i : i + size])]
        found.append((len(words), sorted(hit), sorted(names)))
    return found


def _case():
    r = random.Random(4)
    vocabulary = ["".join(r.choice("abcżó1") for _ in range(r.randrange(1, 5))) for _ in range(60)]
    item_texts = [" ".join(r.choice(vocabulary) for _ in range(n)) for n in (40, 25, 10, 11, 9, 3, 300)]
    items = list(enumerate(item_texts)) + [(7, item_texts[0].upper()), (None, item_texts[2]), (8, None), (9, " .,! ")]
    texts = [None, "", "...", item_texts[4].title(), "x " + item_texts[5] + "\n" + item_texts[5]]
    for _ in range(60):
        words = [r.choice(vocabulary) for _ in range(r.randrange(0, 80))]
        source = r.choice(item_texts).split(" ")
        at = r.randrange(len(source))
        words[len(words) // 2 : len(words) // 2] = source[at : at + r.randrange(5, 30)]
        texts.append(r.choice([" ", ", ", " - "]).join(words))
    return texts, items


def _frames(spark, texts, items):
    docs = spark.createDataFrame([(i % 7 or None, i, t) for i, t in enumerate(texts)], "doc_id long, found long, text string")
    return docs.withColumnRenamed("found", "row"), spark.createDataFrame(items, "item_id long, text string")


def _marked(rows):
    got = {}
    for row in rows:
        hit = [i for s in row.found.spans for i in range(s.first, s.end)]
        got[row.row] = (row.found.n_words, hit, row.found["items"])
    return [got[i] for i in range(len(got))]


def test_passages_equal_brute_force_in_one_share_or_many(spark):
    texts, items = _case()
    docs, benchmark = _frames(spark, texts, items)
    want = _brute_force(texts, items)
    assert sum(bool(hit) for _, hit, _ in want) > 15
    assert _marked(dec.mark_test_passages(docs, benchmark).collect()) == want
    assert _marked(dec.mark_test_passages(docs, benchmark, share_bytes=900).collect()) == want
    counted = dec.mark_test_passages(docs, benchmark).select("row", dec.n_hit().alias("n")).collect()
    assert {r.row: r.n for r in counted} == {i: len(hit) for i, (_, hit, _) in enumerate(want)}


def test_long_texts_are_scanned_in_overlapping_runs(spark, monkeypatch):
    monkeypatch.setattr(dec, "RUN_BYTES", 64)
    monkeypatch.setattr(dec, "SEGMENT_WINDOWS", 7)
    texts, items = _case()
    texts.append("long " * 30 + "w" * 500 + " " + items[0][1] + " " + "v" * 300)
    docs, benchmark = _frames(spark, texts, items)
    assert _marked(dec.mark_test_passages(docs, benchmark).collect()) == _brute_force(texts, items)


def test_nothing_is_found_without_items(spark):
    docs, benchmark = _frames(spark, ["one two", None], [(1, "  ")])
    found = dec.mark_test_passages(docs, benchmark).orderBy("row").collect()
    assert [(r.found.n_words, r.found.spans, r.found["items"]) for r in found] == [(2, [], []), (0, [], [])]
    assert dec.mark_test_passages(docs.limit(0), benchmark).count() == 0


def test_passages_are_cut_and_documents_dropped(spark):
    item = "How many legs do seven spiders have in all, my friend?"
    texts = [f"Before: {item.upper()} After.", "Clean text stays.", None]
    docs, benchmark = _frames(spark, texts, [(1, item)])
    cut = {r.row: r.text for r in dec.remove_test_passages(docs, benchmark).collect()}
    assert cut == {0: "Before: ? After.", 1: texts[1], 2: None}
    kept = dec.remove_test_passages(docs, benchmark, whole_documents=True)
    assert kept.columns == docs.columns and sorted(r.row for r in kept.collect()) == [1, 2]
