"""Phrase collocations from a weighted de Bruijn graph of word runs.

Texts are cut into pieces at punctuation and line ends.  Each word opens one run: the
longest that fits, up to ``longest`` words or the end of its piece.  Full runs are the
edges of a de Bruijn graph, whose nodes are the runs one word shorter; edges overlap at
their nodes.  Only full runs and the short ones at piece ends are counted from text.
The count of any shorter phrase follows: it is the flow out of its node, the sum over
all edges that begin with it, plus its own occurrences at piece ends.

A node whose whole flow comes in by one edge and leaves by one edge lies inside a fixed
longer phrase.  Such unary nodes are compacted, so a licence line or a quotation is one
path.  Paths say which shorter phrases are parts of longer ones.

Only counting runs touches the whole corpus; equal runs are added up before they are
shuffled.  All later steps work on phrases that occur often enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrec.llm import common

LONGEST = 3
LEAST_COUNT = 10
# A phrase goes if a longer one has at least this percentage of its count.
COVERED_PERCENT = 50
TOP = 2000
PIECE_ENDS = b".,;:!?\x0A\x0B\x0C\x0D"
# Text whose runs are counted at once: about 60 bytes of memory for each.
SLICE_BYTES = 1 << 20
# Parts of each language that are ranked by themselves before the last ranking.
RANK_PARTS = 64

# A node with more than this share of all runs is spread over so many parts.
BUSY_SHARE = 0.001
BUSY_PARTS = 64
SAMPLE_DOCUMENTS = 2000

_COUNT = "decimal(38,0)"
# A-Z as lower case, a line feed for every sign that ends a piece, a space for a tab.
_PLAIN = bytes(0x0A if b in PIECE_ENDS else 0x20 if b == 0x09 else b for b in bytes(range(256)).lower())


def _words(phrase: str | Column) -> Column:
    """How many words a phrase has; words are joined by single spaces."""
    column = F.col(phrase) if isinstance(phrase, str) else phrase
    return F.size(F.split(column, " "))


def _head(phrase: str, words: int) -> Column:
    return F.substring_index(phrase, " ", words)


def _read_runs(text: bytes, owners: np.ndarray, longest: int) -> tuple[np.ndarray, pa.Array]:
    """The runs of some texts, and the owner of each.

    In ``text`` words are parted by spaces, and every piece ends in a line feed.
    ``owners`` has a number for each piece.
    """
    codes = np.frombuffer(text, np.uint8)
    ends_piece = codes == 0x0A
    letters = ~(ends_piece | (codes == 0x20))
    border = np.diff(letters.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(border == 1), np.flatnonzero(border == -1)
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(codes[letters]))
    piece = np.cumsum(ends_piece)[starts]
    columns = [words]
    for k in range(1, min(longest, len(words))):
        after = pa.concat_arrays([words[k:], pa.nulls(k, pa.string())])
        same = np.append(piece[k:] == piece[:-k], np.zeros(k, bool))
        columns.append(pc.if_else(pa.array(same), after, pa.scalar(None, pa.string())))
    runs = pc.binary_join_element_wise(*columns, " ", null_handling="skip") if len(words) else words
    return owners[piece], runs


def read_runs(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Rows (lang, phrase, n): the runs that open with each word and go on as far as they can.

    Equal runs are added up for each slice of text only, so a run comes in many rows.
    """
    common.prepare(docs)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, bytes]]]:
        """Texts as (language, text with one sign for all piece ends), about ``SLICE_BYTES`` at a time."""
        held, size = [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                text = text.translate(_PLAIN) + b"\n"
                at = 0
                while at < len(text):
                    # Long texts are cut where a piece ends.
                    end = text.find(b"\n", at + SLICE_BYTES - 1) + 1 or len(text)
                    held.append((lang, text[at:end]))
                    size, at = size + end - at, end
                    if size >= SLICE_BYTES:
                        yield held
                        held, size = [], 0
        if held:
            yield held

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in slices(batches):
            langs = sorted({lang for lang, _ in held})
            pieces = np.array([text.count(b"\n") for _, text in held])
            owners = np.repeat(np.array([langs.index(lang) for lang, _ in held], np.int32), pieces)
            owner, runs = _read_runs(b"".join(text for _, text in held), owners, longest)
            counted = pa.table({"lang": owner, "phrase": runs}).group_by(["lang", "phrase"]).aggregate([([], "count_all")])
            # Sorted phrases take less room in the shuffle.
            counted = counted.sort_by([("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
            names = pa.array(langs, pa.string()).take(counted["lang"].combine_chunks())
            columns = {"lang": names, "phrase": counted["phrase"], "n": counted["count_all"]}
            yield from pa.table(columns).to_batches(max_chunksize=100_000)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, "lang string, phrase string, n long")


def _busy_nodes(docs: DataFrame, longest: int) -> list[str]:
    """Nodes that hold a large share of the runs in a sample, each after its language: at most ``1 / BUSY_SHARE``.

    They only decide how rows are spread over tasks, so the sample cannot change a result.
    """
    sample = docs.sample(min(1.0, SAMPLE_DOCUMENTS / max(docs.count(), 1)), seed=0)
    node = F.concat_ws(" ", "lang", _head("phrase", longest - 1)).alias("node")
    nodes = common.stored(read_runs(sample, longest).groupBy(node).agg(F.sum("n").alias("n")), "busy-nodes")
    total = nodes.agg(F.sum("n")).first()[0] or 0
    return [r["node"] for r in nodes.where(F.col("n") > total * BUSY_SHARE).collect()]


def graph(docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """The edges that occur often enough, and the flow of all nodes: two tables (lang, phrase, n).

    All edges that leave a node meet in one task, so the corpus is shuffled once; busy
    nodes are spread over several.  A node whose flow is known to stay below
    ``least_count`` is cut to one word fewer, which is all that its count is still needed for.
    """
    node = _head("phrase", longest - 1)
    busy = F.concat_ws(" ", "lang", node).isin(_busy_nodes(docs, longest))
    spread = F.when(busy, F.pmod(F.xxhash64("phrase"), F.lit(BUSY_PARTS)) + 1).otherwise(0)
    place = ["lang", "node", "part"]
    # Dealt by the two expressions themselves, so their values are not shuffled with the runs.
    runs = read_runs(docs, longest).repartition("lang", node, spread)
    runs = runs.select("lang", node.alias("node"), spread.alias("part"), "phrase", "n")
    counted = runs.groupBy(*place, "phrase").agg(F.sum("n").alias("n"))
    flow, is_edge = F.lit(None).cast("string"), (F.col("n") >= least_count) & (_words("phrase") == longest)
    each = F.explode(F.when(is_edge, F.array(flow, "phrase")).otherwise(F.array(flow))).alias("edge")
    nodes = counted.select(*place, "n", each).groupBy(*place, "edge").agg(F.sum("n").alias("n"))
    rare = (F.col("part") == 0) & (F.col("n") < least_count)
    name = F.when(rare, _head("node", max(1, longest - 2))).otherwise(F.col("node"))
    rows = nodes.select("lang", F.coalesce("edge", name).alias("phrase"), F.col("edge").isNotNull().alias("is_edge"), "n")
    rows = rows.groupBy("lang", "phrase", "is_edge").agg(F.sum("n").alias("n"))
    rows = common.stored(rows, "phrase-graph")
    return rows.where("is_edge").drop("is_edge"), rows.where("not is_edge").drop("is_edge")


def phrase_counts(edges: DataFrame, flow: DataFrame, longest: int = LONGEST) -> list[DataFrame]:
    """Counts of phrases of ``longest`` words, of one word fewer, and so on down to single words.

    The flow of each table, with the shorter runs from piece ends, gives the next.
    """
    levels = [edges, flow]
    for words in range(longest - 2, 0, -1):
        shorter = levels[-1].groupBy("lang", _head("phrase", words).alias("phrase")).agg(F.sum("n").alias("n"))
        levels.append(common.stored(shorter, f"phrases-{words}"))
    return [level.where(_words("phrase") == longest - k) for k, level in enumerate(levels)]


def compact_paths(edges: DataFrame, nodes: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Merge edges that meet at unary nodes: rows (lang, path, n), an edge by itself being the shortest path.

    ``edges`` and ``nodes`` are (lang, phrase, n).  Every occurrence of a unary node has
    the same words around it, so a path never outgrows the longest piece of text and
    cannot close to a ring.  Each edge looks for the first edge of its path by doubling
    its reach, so the rounds grow with the logarithm of the longest path.
    """
    flow = nodes.select("lang", F.col("phrase").alias("node"), "n")
    incoming = edges.select("lang", "n", F.substring_index("phrase", " ", 1 - longest).alias("node"), F.col("phrase").alias("first"))
    # The flow equals the edge's count: every occurrence of the node comes by this edge.
    whole = incoming.join(flow, ["lang", "node", "n"])
    outgoing = edges.select("lang", "n", _head("phrase", longest - 1).alias("node"), "phrase")
    links = common.stored(outgoing.join(whole, ["lang", "node", "n"]).select("lang", "phrase", "first", F.lit(1).alias("steps")), "path-links")
    while True:
        further = links.select("lang", F.col("phrase").alias("first"), F.col("first").alias("_first"), F.col("steps").alias("_steps"))
        reached = links.join(further, ["lang", "first"], "left").select(
            "lang",
            "phrase",
            F.coalesce("_first", "first").alias("first"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
            F.col("_first").isNotNull().alias("moved"),
        )
        reached = common.stored(reached, "path-links")
        links = reached.drop("moved")
        if reached.where("moved").isEmpty():
            break
    last_word = F.struct("steps", F.substring_index("phrase", " ", -1).alias("word"))
    tails = links.groupBy("lang", F.col("first").alias("phrase")).agg(F.sort_array(F.collect_list(last_word))["word"].alias("tail"))
    heads = edges.join(links.select("lang", "phrase"), ["lang", "phrase"], "left_anti")
    path = F.concat_ws(" ", "phrase", F.coalesce("tail", F.array().cast("array<string>")))
    return heads.join(tails, ["lang", "phrase"], "left").select("lang", path.alias("path"), "n")


def _parts(phrases: DataFrame, column: str, longest: int) -> DataFrame:
    """(lang, phrase, longer): all shorter phrases of two or more words inside each phrase or path, with its count."""
    words = phrases.select("lang", "n", F.split(column, " ").alias("words"))

    def runs_of(k: int) -> Column:
        starts = F.when(F.size("words") > k, F.sequence(F.lit(1), F.size("words") - (k - 1)))
        runs = F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.lit(k)), " "))
        return F.coalesce(runs, F.array().cast("array<string>"))

    parts = [runs_of(k) for k in range(2, longest)]
    every = F.explode(F.concat(*parts)) if parts else F.explode(F.array().cast("array<string>"))
    return words.select("lang", every.alias("phrase"), F.col("n").alias("longer"))


def collocations(
    docs: DataFrame,
    longest: int = LONGEST,
    least_count: int = LEAST_COUNT,
    covered_percent: int = COVERED_PERCENT,
    top: int = TOP,
) -> DataFrame:
    """The ``top`` phrases of each language by how closely their words belong together.

    Columns: lang, rank (from 1), phrase, ``a`` (its count), ``l`` and ``r`` (counts of its
    two parts at the weakest cut), ``n`` (words of the language) and ``score``, the whole
    part of 1000000 a² / (l r).  Phrases have two to ``longest`` words and occur
    ``least_count`` times or more.  One that stands inside a longer such phrase with
    ``covered_percent`` of its count or more is left out.

    ``docs`` needs ``text`` and ``lang``; other columns and repeated ids do not matter, and
    repeated rows count again.  A null text is empty, a null language is ``und``.  Equal
    scores go by count, then by the phrase's bytes.  All arithmetic is exact up to counts of
    10¹⁶.  A very long text is read piece by piece; texts without words give no rows.
    """
    if longest < 2:
        raise ValueError("a phrase has at least two words")
    levels = phrase_counts(*graph(docs, longest, least_count), longest)
    totals = levels[-1].groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = levels[0]
    for level in levels[1:]:
        frequent = frequent.unionByName(level)
    frequent = common.stored(frequent.where(F.col("n") >= least_count), "frequent-phrases")
    edges, nodes = frequent.where(_words("phrase") == longest), frequent.where(_words("phrase") == longest - 1)

    covering = _parts(compact_paths(edges, nodes, longest), "path", longest)
    between = frequent.where((_words("phrase") > 2) & (_words("phrase") < longest))
    covering = covering.unionByName(_parts(between, "phrase", longest))
    covering = covering.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))

    candidates = frequent.where(_words("phrase") > 1).join(covering, ["lang", "phrase"], "left")
    covered = F.coalesce(F.col("longer") * 100 >= F.col("n") * covered_percent, F.lit(False))
    cuts = candidates.where(~covered).select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), _words("phrase") - 1)).alias("k"))
    sides = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))")
    )
    known = {side: frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0])) for side in ("left", "right")}
    sides = sides.join(known["left"], ["lang", "left"]).join(known["right"], ["lang", "right"])
    square, product = (F.col(x).cast("decimal(19,0)") * F.col(y).cast("decimal(19,0)") for x, y in (("a", "a"), ("l", "r")))
    sides = sides.withColumn("square", (square * 1_000_000).cast(_COUNT)).withColumn("product", product.cast(_COUNT))
    weakest = F.min(F.struct(F.expr("square div product").alias("score"), "k", "l", "r")).alias("cut")
    scored = sides.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.*")

    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))).orderBy(*best)
    leading = scored.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= top)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
