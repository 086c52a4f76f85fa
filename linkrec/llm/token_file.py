"""Token ids stored as directly addressable codes, one Parquet row per segment.

Every id is cut into chunks of ``CHUNK_BITS`` bits.  Level 0 holds the lowest
chunk of all ids in order, level 1 the next chunk of those ids that need one,
and so on.  Each level has a continuation bitmap that says which of its ids go
on in the next level, and a rank directory with the number of set bits before
every block of ``RANK_BLOCK`` bits.  The position of an id's next chunk is
the rank of its bit, so any id is read with one look-up per level and nothing
around it is decoded.

A segment row holds whole documents; Spark's committer makes the files safe
against lost tasks, and a reader prunes segments by ``first_token``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.llm import common
from linkrec.llm.tokens import encoded_batches

CHUNK_BITS = 8
RANK_BLOCK = 512
SEGMENT_TOKENS = 1 << 20

_LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
SEGMENT_SCHEMA = (
    "write_part int, part_start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    f"levels array<{_LEVEL}>"
)


def encode_levels(ids) -> list[dict]:
    """The chunk levels of an array of unsigned ids."""
    import numpy as np

    levels, rest = [], np.asarray(ids, dtype=np.uint32)
    while True:
        higher = rest >> CHUNK_BITS
        more = higher != 0
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.int64) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(blocks)])[:-1] if len(more) else np.zeros(0)
        levels.append(
            {
                "chunks": (rest & ((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes(),
                "more": np.packbits(more, bitorder="little").tobytes(),
                "ranks": ranks.astype("<u4").tobytes(),
            }
        )
        if not more.any():
            return levels
        rest = higher[more]


class TokenLevels:
    """Random access to the ids of one segment."""

    def __init__(self, levels: list[dict]):
        import numpy as np

        self.levels = []
        for level in levels:
            bits = np.frombuffer(level["more"], np.uint8)
            padded = np.zeros(-(-len(bits) // (RANK_BLOCK // 8)) * (RANK_BLOCK // 8) + 8, np.uint8)
            padded[: len(bits)] = bits
            self.levels.append((np.frombuffer(level["chunks"], np.uint8), padded, np.frombuffer(level["ranks"], "<u4")))

    def _rank(self, depth: int, where):
        """How many ids before ``where`` go on in the next level: the directory's count and a few words."""
        import numpy as np

        _, more, ranks = self.levels[depth]
        where = np.asarray(where, np.int64)
        words = more[: len(more) // 8 * 8].view("<u8")
        block = where // RANK_BLOCK
        count = ranks[np.minimum(block, len(ranks) - 1)].astype(np.int64) if len(ranks) else np.zeros(where.shape, np.int64)
        block = np.minimum(block, max(len(ranks) - 1, 0))
        for step in range(RANK_BLOCK // 64 + 1):
            word = block * (RANK_BLOCK // 64) + step
            bits = np.clip(where - word * 64, 0, 64).astype(np.uint64)
            mask = np.where(bits == 64, ~np.uint64(0), (np.uint64(1) << (bits & np.uint64(63))) - np.uint64(1))
            count = count + np.bitwise_count(words[np.minimum(word, len(words) - 1)] & mask)
        return count

    def take(self, positions):
        """The ids at ``positions``, in that order; nothing else is decoded."""
        import numpy as np

        where = np.asarray(positions, dtype=np.int64)
        out = np.zeros(len(where), np.uint32)
        rows = np.arange(len(where))
        for depth, (chunks, more, _) in enumerate(self.levels):
            out[rows] |= chunks[where].astype(np.uint32) << np.uint32(CHUNK_BITS * depth)
            going_on = (more[where >> 3] >> (where & 7).astype(np.uint8)) & 1 == 1
            rows, where = rows[going_on], self._rank(depth, where[going_on])
            if not len(rows):
                break
        return out

    def between(self, start: int, end: int):
        """The ids from ``start`` up to ``end``: only the ends of the run are looked up in each level."""
        import numpy as np

        out, rows = np.zeros(end - start, np.uint32), slice(None)
        for depth, (chunks, more, _) in enumerate(self.levels):
            if start == end:
                break
            out[rows] |= chunks[start:end].astype(np.uint32) << np.uint32(CHUNK_BITS * depth)
            bits = np.unpackbits(more[start >> 3 : (end + 7) >> 3], bitorder="little")[start & 7 :][: end - start]
            going_on = np.flatnonzero(bits)
            rows = going_on if depth == 0 else rows[going_on]
            start, end = (int(x) for x in self._rank(depth, [start, end]))
        return out


def write_token_file(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encode all documents and write their ids to ``path`` in ascending ``doc_id`` order.

    A null text has only the end id; rows that repeat a ``doc_id`` are each
    written; an empty table gives an empty file.  Other columns are not read.
    """
    common.prepare(docs)

    def segments(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        part, start = TaskContext.get().partitionId(), 0
        names = ["write_part", "part_start", "n_tokens", "doc_ids", "doc_ends", "levels"]
        level = pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(level)]

        def segment(doc_ids, texts):
            ids = np.frombuffer(b"".join(texts), "<u4")
            ends = np.cumsum([len(t) // 4 for t in texts])
            values = [part, start, len(ids), doc_ids, ends, encode_levels(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names), len(ids)

        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for more_ids, more_texts in encoded_batches(batch, tokenizer_path):
                doc_ids += more_ids
                texts += more_texts
                size += sum(map(len, more_texts)) // 4
                if size >= SEGMENT_TOKENS:
                    row, n = segment(doc_ids, texts)
                    yield row
                    start += n
                    doc_ids, texts, size = [], [], 0
        if doc_ids:
            yield segment(doc_ids, texts)[0]

    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(segments, SEGMENT_SCHEMA)
        .write.option("compression", "zstd")
        .parquet(path)
    )


def read_segments(spark, path: str) -> DataFrame:
    """The segments of a token file with ``first_token``, the number of ids before each.

    Only one total per write task is summed across tasks; places inside a task's
    output were counted while it wrote.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    totals = segments.groupBy("write_part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("write_part")) - F.col("part_tokens")
    starts = totals.select("write_part", before.alias("part_first"))
    starts = F.broadcast(starts)  # one row for each task that wrote the file
    return segments.join(starts, "write_part").withColumn("first_token", F.col("part_first") + F.col("part_start"))


def read_documents(spark, path: str) -> DataFrame:
    """Every document of a token file: doc_id, start, n_tokens and its ids' checksum.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                ids = TokenLevels(row["levels"]).between(0, row["n_tokens"])
                raw, ends = memoryview(ids.astype("<u4").tobytes()), np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first_token"]),
                        pa.array(ends - starts),
                        pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    segments = read_segments(spark, path)
    common.prepare(segments)
    return segments.select("first_token", "n_tokens", "doc_ids", "doc_ends", "levels").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
