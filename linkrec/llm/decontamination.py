"""Benchmark decontamination: find passages of test items in documents and cut them out.

Items and documents are normalised alike: A-Z become lower case, and letters, digits
and all characters outside ASCII make up the words.  Every run of ten words of an
item is a window; an item of fewer words is one window as a whole.  The hashes of
all windows are broadcast with the items' words.  Each document is scanned once,
where it lies: the hashes of its own windows are looked up, and each hit is compared
word for word, so equal hashes alone never count.

What is broadcast is bounded by ``SHARE_BYTES`` of item text.  A larger benchmark is
dealt into shares, and the documents are scanned once for each share.
"""

from __future__ import annotations

import pickle
import string

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrec.llm import common

WINDOW_WORDS = 10
# Item text that is broadcast at once.  With its windows it takes about fifteen times as much memory.
SHARE_BYTES = 8 << 20
# Longer items are cut into segments of so many windows before they are dealt into shares.
SEGMENT_WINDOWS = 10_000
# Normalised text that is hashed at once: about 40 bytes of memory for each.
RUN_BYTES = 1 << 20

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
FOUND = "struct<n_words:int,spans:array<struct<first:int,end:int>>,items:array<string>>"

_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_NORMAL = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower()
)


def _normal(text: bytes | None) -> bytes:
    """The words of a UTF-8 text with one space between them."""
    return b" ".join(text.translate(_NORMAL).split()) if text else b""


class _Run:
    """Normalised text with the borders of its words and hashes of any run of words."""

    def __init__(self, text: bytes):
        self.text = text
        codes = np.frombuffer(text, np.uint8)
        gaps = np.flatnonzero(codes == 0x20)
        self.starts, self.ends = np.append(0, gaps + 1), np.append(gaps, len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * np.cumprod(np.full(len(codes), _BASE, np.uint64)), out=self._sums[1:])
        self._scale = np.cumprod(np.full(len(codes) + 1, _INVERSE, np.uint64))

    def hashes(self, words: int) -> np.ndarray:
        """One hash per run of ``words`` words, wherever it stands."""
        starts, ends = self.starts[: len(self.starts) - words + 1], self.ends[words - 1 :]
        return (self._sums[ends] - self._sums[starts]) * self._scale[starts]


class _Windows:
    """All windows of one length, sorted by hash; equal windows share one entry."""

    def __init__(self, words: int, run: _Run, first: np.ndarray, segment: np.ndarray):
        hashes = run.hashes(words)[first]
        order = np.argsort(hashes, kind="stable")
        hashes, first, self.segments = hashes[order], first[order], segment[order]
        begin, end = run.starts[first], run.ends[first + words - 1]
        new = np.append(True, hashes[1:] != hashes[:-1])
        for i in np.flatnonzero(~new):
            new[i] = run.text[begin[i] : end[i]] != run.text[begin[i - 1] : end[i - 1]]
        entries = np.flatnonzero(new)
        self.words, self.hashes, self.begin, self.end = words, hashes[entries], begin[entries], end[entries]
        self.borders = np.append(entries, len(hashes))
        # A coarse table turns most windows of a document away before the sorted search.
        bits = int(len(entries)).bit_length() + 4
        self.shift = np.uint64(64 - bits)
        self.coarse = np.zeros(1 << bits, bool)
        self.coarse[self.hashes >> self.shift] = True


class _Index:
    """The windows of some segments of items, by length, and the items of each segment."""

    def __init__(self, segments: list[tuple[str, str]], window: int):
        items: dict[bytes, set[str]] = {}
        for item, text in segments:
            items.setdefault(text.encode(), set()).add(item)
        self.items = [sorted(names) for names in items.values()]
        run = _Run(b" ".join(items))
        self.text = run.text
        sizes = np.array([text.count(b" ") + 1 for text in items], np.int64)
        lengths = np.minimum(sizes, window)
        firsts = np.cumsum(sizes) - sizes
        self.lengths = []
        for words in np.unique(lengths):
            chosen = np.flatnonzero(lengths == words)
            counts = sizes[chosen] - words + 1
            offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            self.lengths.append(_Windows(int(words), run, np.repeat(firsts[chosen], counts) + offsets, np.repeat(chosen, counts)))

    def hits(self, texts: list[bytes]):
        """Yield (number of the text, first word, words, segments) for every window of an item in the texts."""
        run = _Run(b" ".join(texts))
        owner = np.repeat(np.arange(len(texts)), [text.count(b" ") + 1 for text in texts])
        firsts = np.searchsorted(owner, np.arange(len(texts)))
        for known in self.lengths:
            if len(owner) < known.words:
                continue
            hashes = run.hashes(known.words)
            whole = owner[: len(hashes)] == owner[known.words - 1 :]
            at = np.flatnonzero(whole & known.coarse[hashes >> known.shift])
            lo, hi = (np.searchsorted(known.hashes, hashes[at], side) for side in ("left", "right"))
            for i, a, b in zip(at[hi > lo], lo[hi > lo], hi[hi > lo]):
                here = run.text[run.starts[i] : run.ends[i + known.words - 1]]
                for entry in range(a, b):
                    if here == self.text[known.begin[entry] : known.end[entry]]:
                        segments = known.segments[known.borders[entry] : known.borders[entry + 1]]
                        yield owner[i], i - firsts[owner[i]], known.words, segments


def _runs(text: bytes, overlap: int):
    """Cut normalised text into runs of about ``RUN_BYTES`` that repeat ``overlap`` words; yield (first word, run)."""
    start, first, size = 0, 0, RUN_BYTES
    while True:
        end = text.find(b" ", start + size)
        yield first, text[start : end if end >= 0 else len(text)]
        if end < 0:
            return
        cut = end
        for _ in range(overlap):
            cut = text.rfind(b" ", start, cut) if cut >= 0 else cut
        if cut < 0:  # a few huge words: try again with a longer run
            size *= 2
        else:
            first += text.count(b" ", start, cut) + 1
            start, size = cut + 1, RUN_BYTES


def _groups(texts: list[bytes], overlap: int):
    """Yield lists of (text number, first word, run) that together hold about ``RUN_BYTES``."""
    group, size = [], 0
    for number, text in enumerate(texts):
        if not text:
            continue
        for first, run in _runs(text, overlap):
            if group and size + len(run) > RUN_BYTES:
                yield group
                group, size = [], 0
            group.append((number, first, run))
            size += len(run)
    if group:
        yield group


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that touch or overlap become one."""
    joined: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((first, end))
    return joined


def _scanner(sent, window: int):
    """A function of texts and of what other shares found in them, for one broadcast index."""
    opened: list[_Index] = []  # each task opens the index once
    kind = pa.struct(
        [
            ("n_words", pa.int32()),
            ("spans", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))),
            ("items", pa.list_(pa.string())),
        ]
    )

    def scan(text: pa.Array, earlier: pa.Array) -> pa.Array:
        if not opened:
            opened.append(pickle.loads(sent.value))
        known = opened[0]
        texts = [_normal(t) for t in text.cast(pa.binary()).to_pylist()]
        found: dict[int, tuple[set, set]] = {}
        for group in _groups(texts, window - 1):
            for number, first, words, segments in known.hits([run for _, _, run in group]):
                document, offset, _ = group[number]
                spans, seen = found.setdefault(document, (set(), set()))
                spans.add((int(offset + first), int(offset + first + words)))
                seen.update(segments.tolist())
        rows = []
        for number, (words, before) in enumerate(zip(texts, earlier.to_pylist())):
            spans, seen = found.get(number, ((), ()))
            items = {name for segment in seen for name in known.items[segment]}
            spans = list(spans)
            if before:
                items.update(before["items"])
                spans += [(s["first"], s["end"]) for s in before["spans"]]
            marked = [{"first": a, "end": b} for a, b in _joined(spans)]
            rows.append({"n_words": words.count(b" ") + 1 if words else 0, "spans": marked, "items": sorted(items)})
        return pa.array(rows, kind)

    return F.arrow_udf(scan, FOUND)


def _segments(benchmark: DataFrame, window: int) -> DataFrame:
    """Rows (item, text): the items' normalised words, long items cut so that no window is lost."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words")
    ).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window, F.lit(0)) + 1, F.lit(SEGMENT_WINDOWS))
    return words.select("item", "words", F.explode(starts).alias("start")).select(
        "item", F.array_join(F.slice("words", F.col("start"), F.lit(SEGMENT_WINDOWS + window - 1)), " ").alias("text")
    )


def mark_test_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, into: str = "found", share_bytes: int = SHARE_BYTES
) -> DataFrame:
    """``docs`` with a struct column: number of words, spans of words that stand in test items, and those items.

    ``docs`` needs ``text``, ``benchmark`` needs ``item_id`` and ``text``; a column named
    ``into`` is replaced, all others stay.  A span counts words from 0 and leaves its end
    out.  Rows are judged one by one, so ids may be null or repeated.  A null or empty
    text has no words; a null item id reads as an empty name.  Very long texts are hashed
    in runs.  Without items, or without words in them, nothing is found.
    """
    common.prepare(docs)
    segments = common.stored(_segments(benchmark, window), "test-items")
    total = segments.agg(F.sum(F.octet_length("text") + F.octet_length("item"))).first()[0] or 0
    shares = max(1, -(-total // share_bytes))
    marked = docs.withColumn(into, F.lit(None).cast(FOUND))
    for share in range(shares):
        if share:  # one index at a time in a worker's memory
            marked = common.stored(marked, "test-passages")
        part = segments.where(F.pmod(F.xxhash64("item", "text"), F.lit(shares)) == share)
        index = cloudpickle.dumps(_Index([tuple(row) for row in part.collect()], window))
        sent = docs.sparkSession.sparkContext.broadcast(index)
        marked = marked.withColumn(into, _scanner(sent, window)(F.col("text"), F.col(into)))
    return marked


def n_hit(found: str = "found") -> Column:
    """How many words of a document stand in test items."""
    return F.aggregate(F.col(found)["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])


def remove_test_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, **options) -> DataFrame:
    """``docs`` without the passages that stand in test items, or without the documents that hold any.

    A passage goes from the first to the last letter of its words; what stands around
    it stays as it is.  Options are those of ``mark_test_passages``.
    """
    into = "_found"
    marked = mark_test_passages(docs, benchmark, into=into, **options)
    if whole_documents:
        return marked.where(F.size(F.col(into)["spans"]) == 0).drop(into)

    def cut(text: pa.Array, found: pa.Array) -> pa.Array:
        import re

        kept = []
        for whole, spans in zip(text.to_pylist(), (f["spans"] for f in found.to_pylist())):
            if spans:
                borders = {s["first"]: 0 for s in spans} | {s["end"] - 1: 0 for s in spans}
                for number, word in enumerate(re.finditer(WORD, whole)):
                    if number in borders:
                        borders[number] = word.span()
                ends = [0, *(borders[s["end"] - 1][1] for s in spans)]
                starts = [*(borders[s["first"]][0] for s in spans), len(whole)]
                whole = "".join(whole[a:b] for a, b in zip(ends, starts))
            kept.append(whole)
        return pa.array(kept, pa.string())

    return marked.withColumn("text", F.arrow_udf(cut, "string")(F.col("text"), F.col(into))).drop(into)
