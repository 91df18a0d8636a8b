"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["text_lines", "corpus_files", "stop_lines", "count_lines", "result_lines", "job_runs", "post_changes"]


def duckdb_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    sub = pdf[columns]
    return Counter(tuple(_norm(x) for x in row) for row in sub.itertuples(index=False, name=None))


def spark_rows(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)


def diff(spark_df, sql: str, folder: str, limit: int = 5) -> str | None:
    """None when equal as multisets, else a short description of the difference."""
    got = spark_rows(spark_df)
    con = duckdb_for(folder)
    exp = con.execute(sql).df()
    cols = list(spark_df.columns)
    if list(exp.columns) != cols:
        return f"columns differ: spark {cols} vs sql {list(exp.columns)}"
    a, b = rows_of(got, cols), rows_of(exp, cols)
    if a == b:
        return None
    only_spark = list((a - b).items())[:limit]
    only_sql = list((b - a).items())[:limit]
    return (
        f"rows spark={sum(a.values())} sql={sum(b.values())}; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )
