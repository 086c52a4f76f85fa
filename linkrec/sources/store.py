"""The keyed tables of posts, comments and votes, merged in place.

Each is a partitioned Parquet table in Spark's catalog that holds every key once, with
the ``fetch_seq`` of its winning write.  Rows are filed by ranges of post ids.  Ids grow
with time and an update round brings mostly recent posts, so a merge reads and rewrites
only the few ranges that it touches.  Spark splits a range that outgrows a task, such as
that of a very hot post.

A merge is written aside first and then takes the place of the old ranges.  A merge that
was stopped is run again under the same id before any other, as a restarted stream does;
it then starts from the copy that was written aside.  The first merge into an empty table
takes no place of old rows, so it needs no copy.

A store can also list changes: a folder that only grows, with one row for each key that
a merge added or altered.  Rewriting a table does not touch it, so a stream can follow it.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from linkrec import schemas
from linkrec.operators import tables
from linkrec.sources import files

TABLE_KINDS = ("posts", "comments", "votes")
# Post ids that share one partition of a table.  Part of the stored layout.
POSTS_PER_RANGE = 1 << 20
RANGE = "post_range"


def _range(post_id: str = "post_id") -> Column:
    return F.floor(F.col(post_id) / POSTS_PER_RANGE).cast("int")


def check_schema(found: StructType, kind: str, where: str) -> None:
    """Fail unless ``found`` has the columns and types of a stored table, in its order."""
    wanted = schemas.LOG_SCHEMAS[kind]
    if found.simpleString() != wanted.simpleString():
        raise ValueError(f"{where} does not hold {kind}: {found.simpleString()} instead of {wanted.simpleString()}")


class KeyedTable:
    """One stored table: ``posts``, ``comments`` or ``votes``.

    ``name`` is its name in the catalog; by default one is made from the folder.
    """

    def __init__(self, spark: SparkSession, root: str, kind: str, name: str | None = None, changes: str | None = None):
        if kind not in schemas.LOG_SCHEMAS:
            raise ValueError(f"unknown table kind {kind!r}")
        self.spark, self.root, self.kind = spark, root, kind
        self.schema = schemas.LOG_SCHEMAS[kind]
        self.name = name or f"{kind}_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
        self.changes = changes

    def ensure(self) -> bool:
        """Create the table, empty and typed, when it is missing; True if created.

        An existing one is left as it is; if its files have other columns, that is an error.
        A new session that finds the folder only enters the table in its catalog.
        """
        known, found = self.spark.catalog.tableExists(self.name), files.exists(self.spark, self.root)
        if self._has_rows():
            check_schema(self.spark.read.parquet(self.root).drop(RANGE).schema, self.kind, self.root)
        if not known:
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in self.schema)
            location = self.root.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {self.name} ({columns}, {RANGE} INT) USING parquet "
                f"OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') PARTITIONED BY ({RANGE}) LOCATION '{location}'"
            )
            if found:
                self.spark.catalog.recoverPartitions(self.name)
        return not (known or found)

    def rows(self) -> DataFrame:
        """Every key once, with the ``fetch_seq`` of its winning write."""
        return self.spark.table(self.name).select(*self.schema.fieldNames())

    def scan(self) -> DataFrame:
        """One current row per key, as users read it."""
        return tables.readable(self.rows(), self.kind).drop("fetch_seq")

    def merge(self, writes: DataFrame, merge_id: str, label: str = "") -> None:
        """Merge a batch of writes (with ``fetch_seq``) in place; merging it again changes nothing.

        If the store lists changes, ``label`` is entered with each of this merge's.
        """
        self.ensure()
        aside = os.path.join(f"{self.root}_merging", merge_id)
        fresh = not files.is_written(self.spark, aside)
        if fresh and not self.changes and not self._has_rows():
            # If this stops half-way, running it again merges the same writes with the ranges that are there.
            return self._replace_ranges(self._filed(tables.reduce_log(writes.select(*self.schema.fieldNames()), self.kind)))
        if fresh:
            writes = writes.select(*self.schema.fieldNames())
            # At most one number for each million post ids.
            touched = [r[0] for r in writes.select(_range().alias("r")).distinct().collect()]
            stored = self.spark.table(self.name).where(F.col(RANGE).isin(touched) | F.lit(None in touched) & F.col(RANGE).isNull())
            merged = tables.merged_with_history(stored.select(*self.schema.fieldNames()), writes, self.kind, bool(self.changes))
            self._write_aside(merged, aside)
        copy = self._read_aside(aside)
        if self.changes:
            listed = os.path.join(self.changes, merge_id)
            if not files.is_written(self.spark, listed):
                columns = [F.lit(label).alias("label"), *tables.key_of(self.kind), "before", tables.write_of(self.kind).alias("after")]
                copy.where("is_change").select(*columns).write.mode("overwrite").parquet(listed, compression="zstd")
        self._replace_ranges(copy)
        if fresh:
            files.remove_own(self.spark, aside)

    def copy_from(self, other: KeyedTable) -> None:
        """Fill this table, which must be empty, with the rows of another one; they keep their ranges, so none is shuffled."""
        self.ensure()
        if self._has_rows():
            raise ValueError(f"{self.root} already has rows")
        self._replace_ranges(self.spark.table(other.name).sortWithinPartitions(RANGE, "post_id"))

    def compact(self, merge_id: str = "compact") -> None:
        """Rewrite the whole table into few files; its rows and the list of changes stay the same."""
        aside = os.path.join(f"{self.root}_merging", merge_id)
        fresh = not files.is_written(self.spark, aside)
        if fresh:
            self._write_aside(self.rows(), aside)
        self._replace_ranges(self._read_aside(aside))
        if fresh:
            files.remove_own(self.spark, aside)

    def _has_rows(self) -> bool:
        return files.exists(self.spark, self.root) and files.written_partitions(self.spark, self.root)

    def _filed(self, rows: DataFrame) -> DataFrame:
        # Rebalancing brings a range together in few files and splits one that is too large for a task.
        return rows.withColumn(RANGE, _range()).hint("rebalance", RANGE).sortWithinPartitions(RANGE, "post_id")

    def _write_aside(self, rows: DataFrame, path: str) -> None:
        self._filed(rows).write.mode("overwrite").partitionBy(RANGE).parquet(path, compression="zstd")

    def _read_aside(self, path: str) -> DataFrame:
        schema = StructType([*self.schema, tables.change_schema(self.kind)["before"], StructField("is_change", BooleanType())])
        return self.spark.read.schema(schema.add(RANGE, IntegerType())).parquet(path)

    def _replace_ranges(self, rows: DataFrame) -> None:
        """Put complete ranges in the place of the stored ones; all others stay."""
        rows.select(*self.schema.fieldNames(), F.col(RANGE).cast("int")).write.insertInto(self.name, overwrite=True)


class Store:
    """The three keyed tables under one root folder, plus rejects and waiting pages."""

    def __init__(self, spark: SparkSession, root: str, list_changes: bool = False):
        self.spark, self.root = spark, root
        self.changes_path = os.path.join(root, "changes") if list_changes else None
        self.posts, self.comments, self.votes = (
            KeyedTable(spark, os.path.join(root, kind), kind, changes=self.changes_path and os.path.join(self.changes_path, kind))
            for kind in TABLE_KINDS
        )

    def table(self, kind: str) -> KeyedTable:
        return {"posts": self.posts, "comments": self.comments, "votes": self.votes}[kind]

    def ensure(self) -> list[str]:
        """Create missing tables; returns the kinds that were created."""
        return [kind for kind in TABLE_KINDS if self.table(kind).ensure()]

    def seed(self, kind: str, log: DataFrame, merge_id: str = "seed") -> None:
        """Load existing writes, for example an earlier export; they are not listed as changes."""
        table = self.table(kind)
        KeyedTable(self.spark, table.root, kind, table.name).merge(log, merge_id)

    def copy_from(self, other: Store) -> None:
        """Start this empty store with the current rows of another one; they are not listed as changes."""
        for kind in TABLE_KINDS:
            self.table(kind).copy_from(other.table(kind))

    def changes(self, kind: str) -> DataFrame:
        """What all merges since the start did to each key: label, key, before and after."""
        return self.spark.read.schema(tables.change_schema(kind)).option("recursiveFileLookup", "true").parquet(self.table(kind).changes)

    @property
    def rejects_path(self) -> str:
        return os.path.join(self.root, "rejects")

    @property
    def waiting_path(self) -> str:
        return os.path.join(self.root, "waiting")

    def describe(self) -> DataFrame:
        """One row per column of the three tables: table_name, position, column_name, data_type."""
        rows = []
        for kind in TABLE_KINDS:
            fields = self.table(kind).rows().schema.fields
            rows += [(kind, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
        return self.spark.createDataFrame(
            rows, "table_name string, position int, column_name string, data_type string"
        )


def key_counts(store: Store) -> DataFrame:
    """Keys per table, one row each, zero included.  Every key is stored once, so this reads no columns."""
    parts = [
        store.table(kind).rows().agg(F.count(F.lit(1)).alias("key_count")).select(F.lit(kind).alias("table_name"), "key_count")
        for kind in TABLE_KINDS
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
