"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "responses", "post_log", "comment_log", "vote_log", "model_users", "user_factors", "item_factors",
)


def duckdb_result(data_dir: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(statement).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, data_dir: str, statement: str) -> tuple[bool, str]:
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, statement)
    if list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} != {list(want.columns)}"
    a, b = rows(got), rows(want)
    if len(a) != len(b):
        return False, f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: {x} != {y}"
    return True, f"{len(a)} rows equal"
