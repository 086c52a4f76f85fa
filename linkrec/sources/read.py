"""Typed scans of the input tables.

Each known table is read with its fixed schema, so Parquet column pruning
and filter pushdown reach the files and a drifted file fails at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkrec import schemas

TABLE_SCHEMAS = {
    "responses": schemas.RESPONSES,
    "round_pages": schemas.RESPONSES,
    "post_log": schemas.POST_LOG,
    "comment_log": schemas.COMMENT_LOG,
    "vote_log": schemas.VOTE_LOG,
    "model_users": schemas.MODEL_USERS,
    "user_factors": schemas.FACTORS,
    "item_factors": schemas.FACTORS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``name`` from ``data_dir`` with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
