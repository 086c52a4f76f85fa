import random
import re
from collections import Counter, defaultdict

import pytest

from linkrec.llm import phrases

DOCS = "doc_id long, text string, lang string, phrase string"


def _pieces(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", text)]


def _brute_force(docs, longest, least, percent=50, top=2000):
    counts = defaultdict(Counter)
    for text, lang in docs:
        for words in _pieces(text):
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    rows = []
    for lang, f in counts.items():
        n = sum(c for gram, c in f.items() if len(gram) == 1)
        candidates = {gram: c for gram, c in f.items() if len(gram) > 1 and c >= least}
        covered = set()
        for gram, c in candidates.items():
            for k in range(2, len(gram)):
                for i in range(len(gram) - k + 1):
                    if 100 * c >= percent * f[gram[i : i + k]]:
                        covered.add(gram[i : i + k])
        scored = []
        for gram, a in candidates.items():
            if gram not in covered:
                cut = min((1_000_000 * a * a // (f[gram[:k]] * f[gram[k:]]), k, f[gram[:k]], f[gram[k:]]) for k in range(1, len(gram)))
                scored.append((-cut[0], -a, " ".join(gram).encode(), cut[2], cut[3]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(rows)


def _docs(seed=2):
    r = random.Random(seed)
    words = ["ab", "Ba", "c", "żó", "d'", "(e)", "f-f", "g"]
    fixed = "the made up licence line of this test goes on and on and on until it ends"
    docs = []
    for i in range(150):
        text = "".join(r.choice(words) + r.choice([" ", " ", " ", "\t ", ", ", ".\n", "\x0b"]) for _ in range(r.randrange(60)))
        docs.append((text + (f". {fixed}! " if i % 4 == 0 else ""), r.choice(["en", "pl", None])))
    return docs + [(None, "en"), ("", None), ("ab ab ab ab ab ab ab ab ab ab ab ab ab ab", "en"), ("...", "xx")]


@pytest.mark.parametrize("longest,least,top", [(3, 10, 2000), (3, 3, 20), (4, 4, 2000), (2, 5, 2000)])
@pytest.mark.parametrize("busy", [0.001, 2])
def test_collocations_equal_brute_force(spark, monkeypatch, busy, longest, least, top):
    monkeypatch.setattr(phrases, "BUSY_SHARE", busy)
    docs = _docs()
    frame = spark.createDataFrame([(None, text, lang, "x") for text, lang in docs], DOCS)
    got = sorted(tuple(r) for r in phrases.collocations(frame, longest=longest, least_count=least, top=top).collect())
    want = _brute_force(docs, longest, least, top=top)
    assert got == want and len(got) > 20


def test_fixed_phrases_become_one_path(spark):
    frame = spark.createDataFrame([(1, text, lang, "x") for text, lang in _docs()], DOCS)
    edges, nodes, _ = phrases.phrase_counts(*phrases.graph(frame, least_count=5))
    paths = phrases.compact_paths(edges, nodes).collect()
    whole = [r.path for r in paths if "licence" in r.path]
    assert whole and all(path == "the made up licence line of this test goes on and on" or path.startswith("the made up licence") for path in whole)
    assert len(whole) == len({r.lang for r in paths if "licence" in r.path})


def test_no_words_give_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([(1, " ,. ", "en", "x")], DOCS)).count() == 0
    assert phrases.collocations(spark.createDataFrame([], DOCS)).count() == 0
