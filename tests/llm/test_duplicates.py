import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linkrec.llm import exact_dedup, quality, repeated_text, simhash

WORDS = "river stone cloud paper green table under window seven letter copper garden".split()
DOCS = "doc_id long, text string, owner string, word string"


def _text(random_, n):
    return " ".join(random_.choice(WORDS) + str(random_.randrange(40)) for _ in range(n))


def _corpus():
    """Copies, near copies, shared passages, empty and null texts; clashing extra columns are added later."""
    r = random.Random(5)
    base = [_text(r, n) for n in (3, 60, 120, 400, 900)]
    passage = _text(r, 60)
    texts = [None, "", " \n", *base, *base[1:3], base[1].replace(" ", "\n"), base[3] + " x", base[3].upper()]
    texts += [f"{_text(r, 30)} {passage} {_text(r, 25)}" for _ in range(6)]
    texts += ["ab" * 300, "é" * 250, base[4] + base[4]]
    return list(enumerate(texts))


def test_exact_groups_match_brute_force(spark):
    rows = _corpus()
    docs = spark.createDataFrame([(i, t, "o", "w") for i, t in rows], DOCS).repartition(3)
    groups = defaultdict(list)
    normal = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in rows}
    for i, t in rows:
        groups[normal[i]].append((-len(t or ""), i))
    for r in exact_dedup.duplicate_groups(docs, trie_bytes=2000).collect():
        own = normal[r.doc_id]
        keep = min(groups[own])[1]
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[own]), keep == r.doc_id)
        assert r.text_sha256 == hashlib.sha256(own.encode()).hexdigest()
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_a_trie_that_spills_gives_the_same_owners():
    r = random.Random(6)
    texts = ["".join(r.choice("ab") for _ in range(r.randrange(12))).encode() for _ in range(3000)]
    tries = [exact_dedup.OwnerTrie(limit) for limit in (1 << 30, 4000)]
    for trie in tries:
        for i, text in enumerate(texts):
            trie.add(text, (-len(text), i, 1))
    large, small = (dict(trie.owners()) for trie in tries)
    assert large == small and set(large) == set(texts)
    assert all(large[t] == (-len(t), texts.index(t), texts.count(t)) for t in set(texts))


def test_fingerprints_near_each_other_always_share_an_anchor():
    r = np.random.default_rng(7)
    tables = simhash.golay_tables(2)
    for _ in range(200):
        word = int(r.integers(0, 2**63)) * 2 + 1
        other = word
        for bit in r.choice(64, r.integers(0, 5), replace=False):
            other ^= 1 << int(bit)
        rows, anchors = simhash.anchors_of(np.array([word, other], np.uint64), tables)
        first, second = anchors[rows == 0], anchors[rows == 1]
        assert set(first) & set(second) and len(set(first)) == len(first)


def _plain_fingerprint(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64(" ".join(words[i : i + n]).encode(), seed=42).intdigest() for i in range(max(1, len(words) - n + 1))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_equal_a_plain_count_of_bits(spark):
    texts = [t for _, t in _corpus()] + ["É Ä one TWO", "one", "a\x1cb c\x0bd\xa0e f", "x y z w", "tie tie tie tie tie"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.word & (2**64 - 1) for r in simhash.fingerprints(docs).collect()}
    assert found == {i: _plain_fingerprint(t) for i, t in enumerate(texts)}


def test_near_groups_match_brute_force(spark):
    rows = _corpus()
    r = random.Random(8)
    for i in range(40):  # a dense group: one text with a word changed here and there
        words = rows[7][1].split()
        for _ in range(r.randrange(4)):
            words[r.randrange(len(words))] = "changed"
        rows.append((100 + i, " ".join(words)))
    words = {i: _plain_fingerprint(t) for i, t in rows}
    component = {i: i for i, _ in rows}
    for _ in rows:
        for a in component:
            near = [component[b] for b in component if (words[a] ^ words[b]).bit_count() <= 4]
            component[a] = min(near)
    docs = spark.createDataFrame([(i, t, "o", "w") for i, t in rows], DOCS).repartition(3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: (f"{words[i]:016x}", component[i]) for i, _ in rows}
    assert simhash.drop_near_duplicates(docs).count() == len(set(component.values()))


@pytest.mark.parametrize("at_once", [4 << 20, 1000])
def test_repeated_strings_match_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(repeated_text, "COMPARED_BYTES", at_once)
    monkeypatch.setattr(repeated_text, "CONTEXT_BYTES", at_once)
    rows = _corpus()
    raw = {i: (t or "").encode() for i, t in rows}
    seen = defaultdict(int)
    for text in raw.values():
        for at in range(len(text) - 199):
            seen[text[at : at + 200]] += 1
    docs = spark.createDataFrame([(i, t, "o", "w") for i, t in rows], DOCS).repartition(3)
    for r in repeated_text.remove_spans(repeated_text.repeated_spans(docs)).collect():
        text = raw[r.doc_id]
        covered = np.zeros(len(text) + 2, int)
        for at in range(len(text) - 199):
            if seen[text[at : at + 200]] > 1:
                covered[at + 1 : at + 201] = 1
        kept = bytes(c for c, hit in zip(text, covered[1:]) if not hit)
        assert (bytes(r.kept), r.n_removed, r.n_spans) == (kept, covered.sum(), (np.diff(covered) == 1).sum()), r.doc_id


def test_different_texts_with_null_or_repeated_ids_all_stay(spark):
    r = random.Random(12)
    texts = [" ".join("".join(r.choice("abcdefgh") for _ in range(5)) for _ in range(60)) for _ in range(6)]
    ids = [None, None, None, 7, 7, 8]
    rows = list(zip(ids, texts)) + [(None, texts[0]), (7, texts[3]), (9, texts[5])]
    docs = spark.createDataFrame(rows + [(None, texts[1].replace(" ", "  "))], "doc_id long, text string")
    labels = spark.createDataFrame([(8, 1, None)], "doc_id long, quality int, toxic int")
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        left = [(x.doc_id, " ".join(x.text.split())) for x in drop(docs).collect()]
        assert sorted(left, key=str) == sorted(zip(ids, texts), key=str)
    longest = {x.text for x in exact_dedup.drop_exact_duplicates(docs).collect()}
    assert texts[1].replace(" ", "  ") in longest
    judged = docs.withColumn("lang", F.lit("en"))
    accepted = quality.judge(judged, labels).where("accepted").count()
    assert quality.accepted_documents(judged, labels.limit(0)).count() == docs.count()
    assert quality.accepted_documents(judged, labels).count() == accepted


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.duplicate_groups(docs).count() == 0
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert repeated_text.remove_spans(repeated_text.repeated_spans(docs)).count() == 0
