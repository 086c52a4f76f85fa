"""Near duplicates by SimHash, found with the codewords of a covering code as anchors.

A fingerprint is 64 bits.  Two blocks of 23 of them are read as words of the
binary Golay code: every 23-bit word lies within 3 bits of exactly one codeword,
so all pairs of codewords form 2^24 anchors that cover the space.  Fingerprints
at most t bits apart have a midpoint within t/2 bits of both.  So each one is
sent to every anchor that is nearest to some word within t/2 bits of it, all of
them within the covering radius plus that distance, and two linked fingerprints
always meet at the midpoint's anchor.  There, all 64 bits are compared.

The code is linear, so the anchors of a word are its own codeword plus a short
list that depends only on which bits it differs in.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkrec.llm import common
from linkrec.llm.components import smallest_in_component

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# The binary Golay code: 23-bit words, of which the upper 12 bits are free, and its generator polynomial.
GOLAY_BITS = 23
GOLAY_FREE = 12
GOLAY_GENERATOR = 0b110001110101
# Buckets up to this size compare neighbours at every distance at once; larger ones grow trees.
SMALL_BUCKET = 16


def golay_tables(reach: int) -> tuple:
    """(remainder tables, nearest error by remainder, anchors by error and number of flipped bits).

    ``anchors[j]`` is (starts, values): for each remainder, the codewords that
    become nearest after flipping j bits and no fewer.
    """
    import itertools

    import numpy as np

    check = GOLAY_BITS - GOLAY_FREE

    def remainder(word: int) -> int:
        for bit in range(GOLAY_BITS - 1, check - 1, -1):
            if word >> bit & 1:
                word ^= GOLAY_GENERATOR << (bit - check)
        return word

    of_bit = np.array([remainder(1 << b) for b in range(GOLAY_BITS)], np.int32)
    low, high = np.zeros(1 << 12, np.int32), np.zeros(1 << 11, np.int32)
    for table, first in ((low, 0), (high, 12)):
        for b in range(len(table).bit_length() - 1):
            table[1 << b : 2 << b] = table[: 1 << b] ^ of_bit[first + b]
    error = np.zeros(1 << check, np.int32)
    for weight in (1, 2, 3):
        for bits in itertools.combinations(range(GOLAY_BITS), weight):
            word = sum(1 << b for b in bits)
            error[low[word & 0xFFF] ^ high[word >> 12]] = word
    seen = [{0} for _ in error]
    anchors = []
    for flips in range(1, reach + 1):
        masks = np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(GOLAY_BITS), flips)], np.int32)
        words = error[:, None] ^ masks
        near = (words ^ error[low[words & 0xFFF] ^ high[words >> 12]]) >> check
        lists = []
        for known, row in zip(seen, near):
            fresh = sorted(set(row.tolist()) - known)
            known.update(fresh)
            lists.append(fresh)
        starts = np.concatenate([[0], np.cumsum([len(x) for x in lists])])
        anchors.append((starts, np.array([c for x in lists for c in x], np.int64)))
    return low, high, error, anchors


def anchors_of(words, tables: tuple) -> tuple:
    """(row numbers, anchors) for an array of unsigned 64-bit fingerprints; a row's anchors are distinct."""
    import numpy as np

    low, high, error, lists = tables
    reach = len(lists)
    own, rest = [], []
    for shift in (0, GOLAY_BITS):
        block = ((words >> np.uint64(shift)) & np.uint64((1 << GOLAY_BITS) - 1)).astype(np.int32)
        left = low[block & 0xFFF] ^ high[block >> 12]
        own.append((block ^ error[left]).astype(np.int64) >> (GOLAY_BITS - GOLAY_FREE))
        rest.append(left)

    def spread(rows, values, side: int, flips: int) -> tuple:
        """Every row once for each codeword reached in one block by so many flips."""
        starts, codes = lists[flips - 1]
        first = starts[rest[side][rows]]
        many = starts[rest[side][rows] + 1] - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(many)[:-1]]), many) + np.arange(many.sum())
        return np.repeat(rows, many), np.repeat(values, many) ^ (codes[at] << (GOLAY_FREE * side))

    rows = np.arange(len(words))
    start = own[0] | own[1] << GOLAY_FREE
    found = []
    for first in range(reach + 1):
        here = (rows, start) if first == 0 else spread(rows, start, 0, first)
        found.append(here)
        found += [spread(*here, 1, second) for second in range(1, reach + 1 - first)]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def links_in_buckets(anchors, words, max_bits: int) -> tuple:
    """Links (a, b) between fingerprints at most ``max_bits`` apart that share an anchor.

    Small buckets give all their links.  In a large bucket trees are grown: a
    fingerprint is compared only with those that no tree has reached yet, so a
    dense group gives a link for each member and not for each pair.
    """
    import numpy as np

    order = np.argsort(anchors, kind="stable")
    anchors, words = anchors[order], words[order]
    starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]])) if len(anchors) else np.zeros(0, int)
    sizes = np.diff(np.concatenate([starts, [len(anchors)]]))
    small = np.repeat(sizes, sizes) <= SMALL_BUCKET
    left, right = [words[:0]], [words[:0]]
    keys, values = anchors[small], words[small]
    for step in range(1, SMALL_BUCKET):
        same = np.flatnonzero(keys[step:] == keys[:-step])
        if not len(same):
            break
        near = same[np.bitwise_count(values[same] ^ values[same + step]) <= max_bits]
        left.append(values[near])
        right.append(values[near + step])
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        free, reached = words[start : start + size], []
        while len(free):
            if not reached:
                reached, free = [free[0]], free[1:]
            word = reached.pop()
            near = np.bitwise_count(free ^ word) <= max_bits
            if near.any():
                new = free[near]
                left.append(np.full(len(new), word))
                right.append(new)
                reached += list(new)
                free = free[~near]
    pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; see ``fingerprints``."""
    import numpy as np
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(begins.tolist(), last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document its 64-bit SimHash, as a signed long in column ``word``, in place of its text.

    Only A-Z are lower-cased.  A text with fewer words than a shingle is one
    shingle; one without words, or null, has fingerprint zero.
    """
    common.prepare(docs)
    names = [name for name in docs.columns if name != "text"]

    def batches_of(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            found = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
            words = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], words], [*names, "word"])

    return docs.mapInArrow(batches_of, T.StructType([*docs.select(names).schema, T.StructField("word", T.LongType())]))


def near_links(words: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (u, v) between distinct fingerprints of column ``word`` that differ in 1 to ``max_bits`` bits.

    Enough links are given to connect all fingerprints that any chain of such
    differences connects.
    """
    common.prepare(words)

    def replicated(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        tables = common.worker_state().setdefault(("anchors", max_bits), None) or golay_tables((max_bits + 1) // 2)
        common.worker_state()[("anchors", max_bits)] = tables
        for batch in batches:
            found = batch.column("word").to_numpy(zero_copy_only=False)
            for at in range(0, len(found), 4096):
                rows, anchors = anchors_of(found[at : at + 4096].view(np.uint64), tables)
                columns = [pa.array(anchors.astype(np.int32)), pa.array(found[at : at + 4096][rows])]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "word"])

    def compared(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa

        parts = [(b.column("anchor").to_numpy(), b.column("word").to_numpy()) for b in batches]
        if parts:
            anchors, found = (np.concatenate(p) for p in zip(*parts))
            u, v = links_in_buckets(anchors, found.view(np.uint64), max_bits)
            for at in range(0, len(u), 100_000):
                columns = [pa.array(x[at : at + 100_000].view(np.int64)) for x in (u, v)]
                yield pa.RecordBatch.from_arrays(columns, ["u", "v"])

    distinct = words.select("word").distinct()
    return (
        distinct.mapInArrow(replicated, "anchor int, word long")
        .repartition("anchor")
        .mapInArrow(compared, "u long, v long")
        .distinct()
    )


def components(rows: DataFrame, least: Column, max_bits: int) -> DataFrame:
    """Per distinct fingerprint: ``word``, its ``component``, and the aggregate ``least`` of its rows as ``_least``."""
    groups = common.stored(smallest_in_component(near_links(rows, max_bits)), "groups")
    # Copies share a fingerprint, so the smallest id is first taken for each of those.
    joined = rows.groupBy("word").agg(least.alias("_least")).join(groups, F.col("word") == F.col("node"), "left")
    return joined.select("word", "_least", F.coalesce("component", "word").alias("component"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per document: doc_id, its fingerprint in hex and ``component_id``.

    Fingerprints link when they differ in at most ``max_bits`` bits, also over
    several steps; the component is named after its smallest ``doc_id``.  Rows
    that repeat a ``doc_id`` are each returned; a null one names a component only
    if nothing else is in it.
    """
    rows = common.stored(fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints")
    joined = components(rows, F.min("doc_id"), max_bits)
    names = joined.groupBy(F.col("component").alias("_name")).agg(F.min("_least").alias("component_id"))
    named = joined.join(names, F.col("component") == F.col("_name")).select(F.col("word").alias("_word"), "component_id")
    return rows.join(named, F.col("word") == F.col("_word")).select(
        "doc_id", F.lower(F.lpad(F.hex("word"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, all columns kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select("doc_id", "text", digest.alias("text_sha256"))
    rows = common.stored(fingerprints(texts, shingle_words), "fingerprints")
    # A null id comes last; among rows that share an id, the digest decides.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_sha256"))
    owners = components(rows, first, max_bits).groupBy("component").agg(F.min("_least").alias("_least"))
    return common.keep_documents(docs, [F.col("doc_id"), digest], owners.select("_least.doc_id", "_least.text_sha256"))
