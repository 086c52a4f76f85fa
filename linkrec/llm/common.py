"""What the corpus operators share: intermediate tables, keyed filters and worker state."""

from __future__ import annotations

import sys
import types

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrec import session

# One character between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CLASS = r"\x20\x09-\x0D"
END_OF_TEXT = 2


def prepare(df: DataFrame) -> SparkSession:
    """The frame's session, set up to send this package's task code with each task."""
    session.ship_package(df.sparkSession)
    return df.sparkSession


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and read it back.

    Later steps then start from committed files, so a lost executor costs one
    read and never a recomputation with other partition numbers.
    """
    spark = df.sparkSession
    path = session.new_work_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_documents(docs: DataFrame, values: list[Column], kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each row of ``kept`` that equals its ``values``, all columns kept.

    An id alone does not tell documents apart, as it may be null or repeated, so
    ``values`` should also have a digest of the text.  Nulls equal each other.
    """

    def key(columns: list[Column]) -> Column:
        return F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("")) for c in columns]).alias("_key")

    wanted = kept.select(key([F.col(name) for name in kept.columns]))
    # One key for the join and for repeated rows, so the documents are shuffled once.
    return docs.select("*", key(values)).join(wanted, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def worker_state() -> dict:
    """A dictionary that lives as long as the Python worker process.

    Task code arrives by value with every task, so its own module globals start
    empty each time; tokenizers and caches are kept here instead.
    """
    name = "linkrec_worker_state"
    if name not in sys.modules:
        sys.modules[name] = types.ModuleType(name)
    return sys.modules[name].__dict__
