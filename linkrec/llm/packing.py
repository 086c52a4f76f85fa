"""Best-fit packing of token pieces into sequences of a fixed length.

Pieces are taken from the longest to the shortest length, one synchronous step
per length.  In a step the open sequences stand sorted by gap; a sweep gives
each piece its successor, the smallest gap that still holds it.  Pieces that
compete for the same gaps are told apart by their rank among pieces of that
length, the gaps are updated, and the next step begins.

There are at most ``capacity`` different lengths and gaps, so a sweep needs
only how many pieces and sequences have each size.  That plan is bounded by
the capacity and not by the corpus; ranking all pieces and giving them their
places is done by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrec.llm import common
from linkrec.llm.tokens import encoded_batches

CAPACITY = 1024


def sweep_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, first sequence, per sequence, offset).

    An entry holds from its first rank up to the next entry's of that length;
    its pieces fill consecutive sequences, ``per sequence`` to each.
    """
    plan: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: runs of sequences (first, how many)
    opened = 0
    for length in sorted((n for n in counts if n > 0), reverse=True):
        rank, total = 0, counts[length]

        def fill(first: int, many: int, gap: int) -> int:
            """Fill a run of sequences that all have this gap; returns how many stay untouched."""
            nonlocal rank
            each = gap // length
            whole = min(many, (total - rank) // each)
            for sequences, pieces in ((whole, each), (1 if whole < many else 0, total - rank - whole * each)):
                pieces = min(pieces, each)
                if sequences and pieces > 0:
                    plan.append((length, rank, first, pieces, capacity - gap))
                    rank += sequences * pieces
                    if left := gap - pieces * length:
                        gaps.setdefault(left, []).append((first, sequences))
                    first, many = first + sequences, many - sequences
            return many

        for gap in sorted(g for g in gaps if g >= length):
            runs = gaps.pop(gap)
            while runs and rank < total:
                first, many = runs.pop()
                if untouched := fill(first, many, gap):
                    runs.append((first + many - untouched, untouched))
            if runs:
                gaps.setdefault(gap, []).extend(runs)
            if rank == total:
                break
        if rank < total:
            needed = -(-(total - rank) // (capacity // length))
            fill(opened, needed, capacity)
            opened += needed
    return plan


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    ``length`` names a column with 1 to ``capacity`` units; the sequences are
    gapless from offset 0.  Rows with a null, zero or negative length take no
    room and get nulls; a row longer than the capacity is an error.  Repeated
    rows are packed one by one, and an empty table gives an empty result.
    Columns that already have the names of the two new ones are replaced.
    """
    spark = common.prepare(pieces)
    pieces = pieces.drop("sequence_id", "offset")
    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("_part", T.IntegerType()), T.StructField("_nth", T.LongType())]
    )

    def ranked(batches: Iterator) -> Iterator:
        """Number the pieces of each length within this task."""
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            sizes = batch.column(length).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64).clip(min=0)
            if len(sizes) and sizes.max() > capacity:
                raise ValueError(f"a piece of {sizes.max()} units does not fit a sequence of {capacity}")
            order = np.argsort(sizes, kind="stable")
            kinds, first, many = np.unique(sizes[order], return_index=True, return_counts=True)
            nth = np.empty(len(sizes), np.int64)
            nth[order] = np.arange(len(sizes)) - np.repeat(first - seen[kinds], many)
            seen[kinds] += many
            columns = [*batch.columns, pa.array(np.full(len(sizes), part, np.int32)), pa.array(nth)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "_part", "_nth"])

    names = pieces.columns
    rows = common.stored(pieces.mapInArrow(ranked, schema), "pieces")
    size = F.col(length).cast("long")
    counts = rows.where(size > 0).groupBy("_part", size.alias("_size")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_size").orderBy("_part")) - F.col("_n")
    bases = counts.select("_part", "_size", before.alias("_before"))
    totals = {r["_size"]: r["n"] for r in counts.groupBy("_size").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(sorted(sweep_plan(totals, capacity)))  # bounded by the capacity

    def placed(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        steps = np.array(plan.value, np.int64).reshape(-1, 5)
        width = np.int64(1) << 48
        keys = steps[:, 0] * width + steps[:, 1]
        for batch in batches:
            sizes = batch.column(length).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            rank = (
                batch.column("_nth").to_numpy(zero_copy_only=False)
                + batch.column("_before").fill_null(0).to_numpy(zero_copy_only=False)
            )
            none = sizes <= 0
            if len(steps):
                at = steps[(np.searchsorted(keys, sizes * width + rank, side="right") - 1).clip(min=0)]
                nth = rank - at[:, 1]
                sequence, offset = at[:, 2] + nth // at[:, 3], at[:, 4] + nth % at[:, 3] * sizes
            else:
                sequence = offset = np.zeros(len(sizes), np.int64)
            columns = [batch.column(n) for n in names]
            columns += [pa.array(sequence, mask=none), pa.array(offset, mask=none)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = T.StructType(
        [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    joined = rows.withColumn("_size", size).join(bases, ["_part", "_size"], "left")
    return joined.select(*names, "_nth", "_before").mapInArrow(placed, schema)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's ids into pieces of at most ``capacity``.

    The end id belongs to the document.  All pieces but the first are full, so
    only one piece per document needs a partner.  Columns: doc_id, piece, start
    (the document's ids before it), length and the checksum of its ids.  A null
    text has the end id alone; other columns are not read.
    """
    common.prepare(docs)

    def cut(batches: Iterator) -> Iterator:
        import pyarrow as pa

        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            for doc_ids, texts in encoded_batches(batch, tokenizer_path):
                rows = []
                for doc_id, ids in zip(doc_ids, texts):
                    n = len(ids) // 4
                    first = (n - 1) % capacity + 1
                    borders = [0, *range(first, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(borders, borders[1:])):
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
                columns = zip(*rows) if rows else [[] for _ in names]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens, a row per piece."""
    # Written first, so that ranking has no Python worker of its own beside each one that encodes.
    return pack(common.stored(token_pieces(docs, tokenizer_path, capacity), "token-pieces"), "length", capacity)
