import os
import random
import zlib

import numpy as np
import pytest

from linkrec.llm import packing, token_file
from linkrec.llm.tokens import TextEncoder

TEXTS = [
    "The cat sat.", None, "", " ", "  two  spaces\n\n and  tabs\t x ", "\n leading", "trailing ", "don't  stop 's",
    "naïve café über 12345 ... !!", "word " * 3000, "<|endoftext|> is text", "a b   c", "Łódź 漢字 🙂 ok",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def whole(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_pieces_give_the_ids_of_whole_texts(tokenizer_file, whole):
    letters = random.Random(1)
    texts = TEXTS + ["a\0b c\0 d", " ", "a   b", "a \n  b  "] + ["".join(letters.choice(" \n\t'aB1.é ") for _ in range(60)) for _ in range(400)]
    encoder = TextEncoder(tokenizer_file)
    assert encoder.by_word
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole(text), repr(text)


def test_all_characters_are_cut_as_the_tokenizer_does(tokenizer_file, whole):
    encoder = TextEncoder(tokenizer_file)
    characters = [chr(c) for c in range(0x11000) if not 0xD800 <= c < 0xE000]
    for at in range(0, len(characters), 64):
        part = characters[at : at + 64]
        for text in ("".join(f"a{c}1{c}!{c} {c}x {c}{c}" for c in part), *(("a" + part[0] + "1", "'" + part[0] + "s"))):
            assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole(text), repr(text[:40])
        for c in part[:: 1 if at < 0x600 else 16]:
            text = f"a{c}1{c}!{c} {c}x"
            assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == whole(text), repr(text)


def test_added_tokens_keep_their_own_id(tokenizer_file, whole):
    text = "one<|endoftext|> two"
    assert 50256 in whole(text)
    assert np.frombuffer(TextEncoder(tokenizer_file).encode([text])[0], "<u4").tolist() == whole(text)


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 70_000, 2**32 - 1], list(range(0, 60_000, 7)), [1] * 5000])
def test_levels_give_back_any_token(ids):
    levels = token_file.TokenLevels(token_file.encode_levels(ids))
    places = list(range(len(ids)))
    random.Random(2).shuffle(places)
    assert levels.take(places).tolist() == [ids[p] for p in places]
    for start, end in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids), len(ids))):
        assert levels.between(start, end).tolist() == ids[start:end]


def test_file_keeps_order_starts_and_checksums(spark, workdir, tokenizer_file, whole):
    rows = [(len(TEXTS) - i, t, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    token_file.write_token_file(docs, tokenizer_file, f"{workdir}/ids")
    found = {r["doc_id"]: r for r in token_file.read_documents(spark, f"{workdir}/ids").collect()}
    start = 0
    for doc_id, text, _ in sorted(rows):
        ids = np.array(whole(text), "<u4")
        assert tuple(found[doc_id])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table_gives_an_empty_file(spark, workdir, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_file.write_token_file(docs, tokenizer_file, f"{workdir}/none")
    assert token_file.read_documents(spark, f"{workdir}/none").count() == 0
    assert packing.pack_documents(docs, tokenizer_file).count() == 0


def test_packing_is_gapless_and_tight(spark):
    sizes = [random.Random(3).choice([1, 1, 5, 40, 333, 700, 1024]) for _ in range(3000)] + [None, 0]
    items = spark.createDataFrame(list(enumerate(sizes)), "id long, length long").repartition(5)
    rows = packing.pack(items).collect()
    assert sorted(r["id"] for r in rows) == list(range(len(sizes)))
    sequences = {}
    for r in rows:
        assert r["length"] == sizes[r["id"]]
        if r["length"]:
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        else:
            assert r["sequence_id"] is None
    for places in sequences.values():
        places.sort()
        ends = [0] + [a + n for a, n in places]
        assert [a for a, _ in places] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= -(-sum(s or 0 for s in sizes) // 1024) * 1.02 + 1


def test_packing_again_replaces_the_places(spark):
    items = spark.createDataFrame([(1, 600, -1, "x"), (2, 500, -1, None)], "id long, length long, sequence_id long, offset string")
    again = packing.pack(packing.pack(items))
    assert again.columns == ["id", "length", "sequence_id", "offset"]
    assert sorted((r["id"], r["offset"]) for r in again.collect()) == [(1, 0), (2, 0)]


def test_sweeps_choose_the_smallest_gap_that_fits():
    plan = packing.sweep_plan({7: 1, 6: 1, 3: 1, 4: 1}, 10)
    placed = {length: (sequence, offset) for length, _, sequence, _, offset in plan}
    assert placed == {7: (0, 0), 6: (1, 0), 4: (1, 6), 3: (0, 7)}


def test_long_documents_are_cut_with_the_short_piece_first(spark, tokenizer_file, whole):
    docs = spark.createDataFrame([(1, "word " * 3000), (2, None)], "doc_id long, text string")
    pieces = {(r["doc_id"], r["piece"]): r["length"] for r in packing.pack_documents(docs, tokenizer_file).collect()}
    n = len(whole("word " * 3000))
    assert pieces.pop((2, 0)) == 1
    assert [pieces[1, i] for i in range(len(pieces))] == [(n - 1) % 1024 + 1] + [1024] * ((n - 1) // 1024)
