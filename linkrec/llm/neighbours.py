"""Approximate nearest neighbours by inner product, with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one
leaf.  A query walks the tree best bin first: a priority queue holds the nodes
seen so far, the most promising one is opened next, and leaves come out in the
order in which they should be visited.  How many are visited is calibrated:
some queries are answered by brute force over all vectors, and visits widen until
the wanted share of those answers is found.

Leaves that stand side by side in the tree are searched together, so a query gives
one short list for each such bin and not for each leaf.  Vectors of a large leaf
are dealt into chunks of limited size, so a leaf with very many (or equal) vectors
is searched by many tasks.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.llm import common

SAMPLE_VECTORS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 250
CALIBRATION_QUERIES = 200
WANTED_RECALL = 0.97
CHUNK_VECTORS = 4096
CHUNK_QUERIES = 4096


class Tree:
    """Centres of all nodes, and for each node its children; a node without children is a leaf."""

    def __init__(self, sample, seed: int = 0):
        import numpy as np

        random = np.random.default_rng(seed)
        self.centres, self.children = [sample.mean(axis=0)], [[]]
        waiting = [(0, sample)]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) <= LEAF_SAMPLE:
                continue
            centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(12):
                nearest = self._nearest(rows, centres)
                held = [rows[nearest == b] for b in range(len(centres))]
                centres = np.array([h.mean(axis=0) if len(h) else c for h, c in zip(held, centres)])
            nearest = self._nearest(rows, centres)
            parts = [(c, rows[nearest == b]) for b, c in enumerate(centres) if (nearest == b).any()]
            if len(parts) < 2:  # equal vectors cannot be told apart
                continue
            for centre, part in parts:
                self.children[node].append(len(self.centres))
                waiting.append((len(self.centres), part))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)

    @staticmethod
    def _nearest(rows, centres):
        return (rows @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)

    def leaves(self, vectors):
        """The leaf of each vector: the nearest child at every level."""
        import numpy as np

        at = np.zeros(len(vectors), np.int32)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            at[rows] = node
            if self.children[node] and len(rows):
                nearest = self._nearest(vectors[rows], self.centres[self.children[node]])
                waiting += [(child, rows[nearest == b]) for b, child in enumerate(self.children[node])]
        return at

    def visits(self, queries) -> Iterator[Iterator[int]]:
        """For each query its leaves, the best first."""
        for scores in queries @ self.centres.T:
            yield self._walk(scores.tolist())

    def _walk(self, scores: list[float]) -> Iterator[int]:
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-scores[child], child))


def bins_of(sizes: dict[int, int], most: int = CHUNK_VECTORS) -> tuple[dict[int, int], list[int]]:
    """(bin of each leaf, chunks of each bin): neighbouring leaves share a bin of at most ``most`` vectors.

    A larger leaf has a bin of its own, cut into chunks.
    """
    bins, held = {}, []
    for leaf in sorted(sizes):
        if not held or held[-1] + sizes[leaf] > most:
            held.append(0)
        bins[leaf] = len(held) - 1
        held[-1] += sizes[leaf]
    return bins, [math.ceil(n / most) for n in held]


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(finite & F.exists(vector, lambda x: x != 0))


def matrix(column):
    """An Arrow list column as a matrix of doubles."""
    import numpy as np

    column = column.combine_chunks() if hasattr(column, "combine_chunks") else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best(queries, query_ids, vectors, ids, k: int) -> tuple:
    """(query ids, ids, scores) of the k largest inner products of each query, other ids only.

    A fast product picks candidates; their scores are then summed in the order of
    the components, so equal vectors score the same to the last bit and ties go to
    the smaller id.
    """
    import numpy as np

    found = []
    for at in range(0, len(queries), 256):
        block, names = queries[at : at + 256], query_ids[at : at + 256]
        rough = block @ vectors.T
        rough[names[:, None] == ids] = -np.inf
        kth = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(block), -np.finfo(float).max)
        slack = 1e-9 * (1 + np.abs(kth)) if len(ids) > k else 0.0
        q, v = np.nonzero(rough >= np.maximum(kth - slack, -np.finfo(float).max)[:, None])
        exact = np.zeros(len(q))
        for d in range(vectors.shape[1]):
            exact += block[q, d] * vectors[v, d]
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        first = np.searchsorted(q, np.arange(len(block)))
        top = np.arange(len(q)) - first[q] < k
        found.append((names[q[top]], ids[v[top]], exact[top]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    by_query = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = WANTED_RECALL, vector: str = "embedding"
) -> DataFrame:
    """Each query's k nearest vectors: query_id, rank (from 1), vec_id, score.

    Both tables have ``vec_id`` and a vector column; a row never finds its own id.
    Vectors that are null, zero or not finite take no part.  With fewer
    candidates than k, all are returned.  Only vectors of one length have an inner
    product, so each length is searched by itself, with a tree of its own.
    """
    spark = common.prepare(vectors)

    def searchable(table: DataFrame) -> tuple[DataFrame, set[int]]:
        rows = usable(table.where("vec_id IS NOT NULL"), vector).select("vec_id", F.col(vector).cast("array<double>").alias("v"))
        return rows, {r["d"] for r in rows.select(F.size("v").alias("d")).distinct().collect()}

    (rows, held), (asked, wanted) = searchable(vectors), searchable(queries)
    found = [_nearest(rows.where(F.size("v") == d), asked.where(F.size("v") == d), k, recall) for d in sorted(held & wanted)]
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, found)


def _nearest(rows: DataFrame, asked: DataFrame, k: int, recall: float) -> DataFrame:
    """``nearest`` for tables (vec_id, v) whose vectors all have one length."""
    import numpy as np

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    tree = Tree(matrix(sample["v"]))

    def filed(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            leaves = tree.leaves(matrix(batch.column("v")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], ["vec_id", "v", "leaf"])

    index = common.stored(rows.mapInArrow(filed, "vec_id long, v array<double>, leaf int"), "leaves")
    sizes = {r["leaf"]: r["count"] for r in index.groupBy("leaf").count().collect()}  # one row per leaf

    first = asked.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(CALIBRATION_QUERIES).toArrow()
    trial, trial_ids = matrix(first["v"]), first["vec_id"].to_numpy()
    pair = "query_id long, vec_id long, score double"

    def tried(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            columns = best(trial, trial_ids, matrix(batch.column("v")), ids, k)
            leaves = dict(zip(ids.tolist(), batch.column("leaf").to_pylist()))
            columns = [*columns, np.array([leaves[i] for i in columns[1].tolist()], np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score", "leaf"])

    needed = 1
    if len(trial_ids):
        truth: dict[int, list[int]] = {}
        for r in _ranked(index.mapInArrow(tried, pair + ", leaf int"), k).select("query_id", "leaf").collect():
            truth.setdefault(r["query_id"], []).append(r["leaf"])
        places = []
        for query, leaves in zip(trial_ids.tolist(), tree.visits(trial)):
            turn = {leaf: n for n, leaf in enumerate((x for x in leaves if x in sizes), 1)}
            places += [turn[leaf] for leaf in truth.get(query, [])]
        if places:
            needed = sorted(places)[min(len(places) - 1, math.ceil(recall * len(places)))]

    bins, chunks = bins_of(sizes)

    def opened(leaves: Iterable[int]) -> set[int]:
        """The bins that a query searches: enough leaves for the wanted recall and for k candidates."""
        found, visited, seen = set(), 0, 0
        for leaf in leaves:
            if leaf in sizes:
                if visited >= needed and seen > k:
                    break
                visited, seen = visited + 1, seen + sizes[leaf]
                found.add(bins[leaf])
        return found

    # A bin's vectors are copied once for each block of the queries that search it, as the trial queries foretell.
    popular, n_asked = Counter(b for leaves in tree.visits(trial) for b in opened(leaves)), asked.count()
    blocks = [math.ceil(max(1, n_asked * (popular[b] + 1) / (len(trial) + 1) / CHUNK_QUERIES)) for b in range(len(chunks))]

    def visiting(batches: Iterator) -> Iterator:
        """A query once for each chunk of every bin that it searches."""
        import pyarrow as pa

        for batch in batches:
            places, parts = [], []
            mixed = batch.column("vec_id").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
            for row, leaves in enumerate(tree.visits(matrix(batch.column("v")))):
                for b in opened(leaves):
                    places += [row] * chunks[b]
                    parts += [(b, chunk, int(mixed[row]) % blocks[b]) for chunk in range(chunks[b])]
            for at in range(0, len(places), 10_000):
                part = batch.take(pa.array(places[at : at + 10_000], pa.int64()))
                more = [pa.array(x, pa.int32()) for x in zip(*parts[at : at + 10_000])]
                yield pa.RecordBatch.from_arrays([*part.columns, *more], ["vec_id", "v", *keys])

    keys = ["bin", "chunk", "block"]
    visits = asked.mapInArrow(visiting, "vec_id long, v array<double>, bin int, chunk int, block int")
    of_leaf = F.create_map(*[x for leaf, b in bins.items() for x in (F.lit(leaf), F.struct(*map(F.lit, (b, chunks[b], blocks[b]))))])
    chunk = F.pmod(F.xxhash64("vec_id", F.lit(2)), F.col("_of.col2")).cast("int")
    members = index.withColumn("_of", F.element_at(of_leaf, F.col("leaf")))
    every = F.explode(F.sequence(F.lit(0), F.col("_of.col3") - 1))
    members = members.select("vec_id", "v", F.col("_of.col1").alias("bin"), chunk.alias("chunk"), every.alias("block"))

    def searched(questions, held):
        import pyarrow as pa

        names = ["query_id", "vec_id", "score"]
        if not len(questions) or not len(held):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        ids = [t["vec_id"].to_numpy() for t in (questions, held)]
        return pa.table([pa.array(c) for c in best(matrix(questions["v"]), ids[0], matrix(held["v"]), ids[1], k)], names=names)

    pairs = visits.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(searched, pair)
    return _ranked(pairs, k).select("query_id", "rank", "vec_id", "score")
