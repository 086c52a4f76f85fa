"""The user dictionary: voter names to dense integer ids and back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrec.session import new_work_path, shared_dir

# Names are compared byte for byte: binary collation, no trimming or case folding.


def distinct_users(votes: DataFrame) -> DataFrame:
    """Every distinct voter name; authors and commenters who never voted are not included."""
    return votes.select("username").distinct()


def index_users(votes: DataFrame, partitions: int | None = None) -> DataFrame:
    """Number the distinct names 0..n-1 in binary name order, materialised once.

    A global ``row_number`` would pull every name into one task, so names are
    range-partitioned instead: each partition is numbered locally and shifted
    by the number of names in the partitions before it (a table of one row
    per partition, broadcast).  The range-partitioned names are checkpointed
    to shared storage first, so the count and the numbering see the same
    partitions, and every later use of the result sees the same ids.
    """
    spark = votes.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = (
        distinct_users(votes)
        .repartitionByRange(n, F.col("username"))
        .withColumn("part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    sizes = names.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).fillna(0, subset=["offset"])
    local = names.withColumn("local", F.row_number().over(Window.partitionBy("part").orderBy("username")) - 1)
    indexed = local.join(F.broadcast(offsets), "part").select(
        "username", (F.col("offset") + F.col("local")).cast("int").alias("user_id")
    )
    return indexed.checkpoint(eager=True)


class UnknownUsersError(ValueError):
    """Raised when names are missing from the dictionary."""


def encode_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Attach ``user_id`` by exact name; fail if any name is unknown.

    The full list of unknown names is written as a table, whose path and first
    names stand in the error.
    """
    dictionary = users.select("username", F.col("user_id").cast("int").alias("user_id"))
    missing = df.select("username").distinct().join(dictionary, "username", "left_anti")
    if not missing.isEmpty():
        path = new_work_path(df.sparkSession, "unknown-users")
        missing.write.parquet(path)
        listed = df.sparkSession.read.parquet(path)
        first = [r.username for r in listed.orderBy("username").limit(5).collect()]
        raise UnknownUsersError(f"{listed.count()} unknown user name(s), all listed in {path}; the first: {first}")
    return df.join(dictionary, "username")


def decode_users(df: DataFrame, users: DataFrame, id_col: str = "id") -> DataFrame:
    """Add ``username`` for each id; ids the dictionary lacks get NULL."""
    dictionary = users.select(F.col("user_id").cast("int").alias("__uid"), "username")
    return (
        df.join(dictionary, F.col(id_col).cast("int") == F.col("__uid"), "left")
        .drop("__uid")
    )
