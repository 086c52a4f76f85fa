"""Session helpers: the shared folder for checkpoints and written state."""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Landed pages that Spark hands to a Python worker at a time.
PAGES_PER_BATCH = 128

# The temporary folder of each local-mode application that names no shared folder.
_local_folders: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present; a machine-local temporary
    folder would lose state with its executor.  Only a local-mode session
    with no setting (a test or a laptop run) gets a fresh temporary folder,
    the same one for every call of that application.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder that every executor can reach"
            )
        application = spark.sparkContext.applicationId
        if application not in _local_folders:
            _local_folders[application] = tempfile.mkdtemp(prefix="linkrec-")
        value = _local_folders[application]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd"))
    return value


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Several later steps then start from committed files: nothing is computed twice,
    and a lost executor costs one read.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def few_pages_at_a_time(spark: SparkSession):
    """Jobs that run inside hand few rows at a time to their Python workers.

    Spark's own limit suits narrow rows.  With whole pages it lets a worker hold two
    batches of 64 MB, which every core of an executor has to have room for.
    """
    before = spark.conf.get(BATCH_CONF, None)
    spark.conf.set(BATCH_CONF, PAGES_PER_BATCH)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(BATCH_CONF)
        else:
            spark.conf.set(BATCH_CONF, before)


def written_from_pages(df: DataFrame, name: str) -> DataFrame:
    """``written`` for what is read out of landed pages: each page is parsed once, in small batches."""
    with few_pages_at_a_time(df.sparkSession):
        return written(df, name)


def ship_package(spark: SparkSession) -> None:
    """Make this package's task code available in executor Python workers.

    Python work that runs in tasks (page parsing, batched scoring) refers to
    functions of this package; they are serialised by value with the task,
    so executors need no copy of the package installed.
    """
    import pyspark.cloudpickle as cloudpickle

    import linkrec

    cloudpickle.register_pickle_by_value(linkrec)
