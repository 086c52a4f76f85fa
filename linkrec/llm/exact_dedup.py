"""Exact duplicates found with radix tries that own the distinct texts.

Texts are compared without white space.  Each scan task first merges its own
rows in a trie, so however many copies a text has, a task passes on one string
for it.  The strings then meet in partitions chosen by length and content hash,
where a second trie compares them byte by byte.  A terminal node stores the
owner of its text: the row with the longest original text, the smallest id
among equals.  A trie that outgrows its memory moves its largest subtrees to
scratch files and finishes them one by one.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrec.llm import common

TRIE_BYTES = 64 << 20
DROPPED_BYTES = b" \t\n\x0b\x0c\r"


def merged(a: tuple | None, b: tuple) -> tuple:
    """The better of two owners (-code points, doc_id, rows), with the rows of both."""
    return b if a is None else (*min(a[:2], b[:2]), a[2] + b[2])


class OwnerTrie:
    """A compressed radix trie from byte strings to owners.

    A node is a list: edge label, children by first byte, owner, spill file.
    """

    def __init__(self, limit: int = TRIE_BYTES):
        self.limit, self.held, self.root = limit, 0, [b"", {}, None, None]

    def add(self, text: bytes, owner: tuple) -> None:
        node, at = self.root, 0
        while True:
            if node[3] is not None:
                pickle.dump((text[at:], owner), node[3])
                return
            if at == len(text):
                node[2] = merged(node[2], owner)
                return
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, owner, None]
                self.held += len(text) - at + 200
                break
            label = child[0]
            if text.startswith(label, at):
                node, at = child, at + len(label)
                continue
            # The text leaves the edge inside its label: find where, by halving, and fork there.
            low, high = 1, len(label) - 1
            while low < high:
                middle = (low + high + 1) // 2
                if text.startswith(label[:middle], at):
                    low = middle
                else:
                    high = middle - 1
            fork = [label[:low], {label[low]: child}, None, None]
            child[0] = label[low:]
            node[1][text[at]] = fork
            self.held += 200
            node, at = fork, at + low
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        """Move subtrees to scratch files, the largest first, until half the memory is free."""
        node = self.root
        while len(node[1]) == 1 and node[2] is None:
            node = next(iter(node[1].values()))
        sizes = {}
        for first, child in node[1].items():
            if child[3] is None:
                sizes[first] = sum(len(text) + 200 for text, _ in _owners(child))
        for first in sorted(sizes, key=sizes.get, reverse=True):
            if self.held <= self.limit // 2:
                return
            child = node[1][first]
            file = tempfile.TemporaryFile()
            for text, owner in _owners(child):
                pickle.dump((text[len(child[0]) :], owner), file)
            child[1], child[2], child[3] = {}, None, file
            self.held -= min(self.held, sizes[first])

    def owners(self) -> Iterator[tuple[bytes, tuple]]:
        """Every distinct text with its owner."""
        yield from _owners(self.root, self.limit)


def _records(file) -> Iterator[tuple[bytes, tuple]]:
    """What a scratch file holds, from its start."""
    file.seek(0)
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def _owners(top: list, limit: int | None = None) -> Iterator[tuple[bytes, tuple]]:
    """Texts and owners below a node.

    With a ``limit``, subtrees on file are merged in tries of that size; without
    one, their records come as they are.
    """
    stack = [(top, b"")]
    while stack:
        node, before = stack.pop()
        text = before + node[0]
        if node[2] is not None:
            yield text, node[2]
        if node[3] is not None:
            rest = _records(node[3])
            if limit is not None:
                trie = OwnerTrie(limit)
                for tail, owner in rest:
                    trie.add(tail, owner)
                node[3].close()
                rest = trie.owners()
            for tail, owner in rest:
                yield text + tail, owner
        stack += [(child, text) for child in node[1].values()]


def _normal(text: str | None) -> bytes:
    return (text or "").encode().translate(None, DROPPED_BYTES)


def distinct_texts(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: SHA-256 and bytes as compared, its owner's code points and id, and how many copies."""
    common.prepare(docs)
    last = 1 << 63

    def rows(found: Iterator, with_text: bool) -> Iterator:
        import pyarrow as pa

        names = ["text_sha256", "n_bytes", "points", "owner", "copies"] + ["text"] * with_text
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()][: len(names)]
        batch, size = [], 0
        for text, (points, owner, copies) in found:
            digest = hashlib.sha256(text).hexdigest()
            batch.append((digest, len(text), -points, None if owner == last else owner, copies, text)[: len(names)])
            size += len(text)
            if size > 8 << 20 or len(batch) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*batch), kinds)], names)
                batch, size = [], 0
        if batch:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*batch), kinds)], names)

    def merge_task(batches: Iterator) -> Iterator:
        """One row per distinct text of this task; a full trie is passed on and begun anew."""
        trie = OwnerTrie(1 << 62)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                trie.add(_normal(text), (-len(text or ""), last if doc_id is None else doc_id, 1))
                if trie.held > trie_bytes:
                    yield from rows(trie.owners(), True)
                    trie = OwnerTrie(1 << 62)
        yield from rows(trie.owners(), True)

    def merge_all(batches: Iterator) -> Iterator:
        trie = OwnerTrie(trie_bytes)
        for batch in batches:
            columns = [batch.column(n).to_pylist() for n in ("text", "points", "owner", "copies")]
            for text, points, owner, copies in zip(*columns):
                trie.add(text, (-points, last if owner is None else owner, copies))
        yield from rows(trie.owners(), False)

    distinct = "text_sha256 string, n_bytes long, points long, owner long, copies long"
    return (
        docs.select("doc_id", "text")
        .mapInArrow(merge_task, distinct + ", text binary")
        .repartition("n_bytes", "text_sha256")
        .mapInArrow(merge_all, distinct)
    )


def duplicate_groups(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and the SHA-256 of its compared text.

    A null text counts as empty, and empty texts are copies of each other.
    ``kept`` is true for the owner's row.  Rows that repeat a ``doc_id`` with the
    same text count as copies too; all of them carry the same answer.  A null
    ``doc_id`` sorts after every other.  Only doc_id and text are read.
    """

    def digests(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            found = [hashlib.sha256(_normal(t)).hexdigest() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "sha"])

    owners = distinct_texts(docs, trie_bytes)
    members = docs.select("doc_id", "text").mapInArrow(digests, "doc_id long, sha string")
    return members.join(owners, members["sha"] == owners["text_sha256"]).select(
        "doc_id",
        F.col("owner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("owner")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns kept: one row for each distinct text."""
    text = F.coalesce("text", F.lit(""))
    digest = F.sha2(F.translate(text, DROPPED_BYTES.decode(), ""), 256)
    owners = distinct_texts(docs).select("owner", "text_sha256", "points")
    return common.keep_documents(docs, [F.col("doc_id"), digest, F.char_length(text)], owners)
