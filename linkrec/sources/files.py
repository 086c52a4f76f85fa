"""Folders on shared storage, through Spark's own file system layer."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has finished writing this folder."""
    return exists(spark, f"{path}/_SUCCESS")


def written_folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly below ``root`` that are completely written."""
    fs, hadoop_path = _open(spark, root)
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
    return sorted(n for n in names if is_written(spark, f"{root}/{n}"))


def written_partitions(spark: SparkSession, root: str) -> bool:
    """Whether a partitioned table has any partition yet."""
    fs, hadoop_path = _open(spark, root)
    return any("=" in status.getPath().getName() for status in fs.listStatus(hadoop_path))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has just written itself."""
    fs, hadoop_path = _open(spark, path)
    fs.delete(hadoop_path, True)
