"""Row-set comparison of a Spark result with a DuckDB result, for tests and checks."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

MATCH_TABLES = (
    "games", "players", "player_time", "teamfights", "teamfights_players", "objectives",
    "heroes", "hero_attributes", "hero_pages",
)


def duckdb_over(data_dir: str, tables: Sequence[str] = MATCH_TABLES) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with each table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x) for x in seq)
    if type(v) is dt.date:
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").value if v.tzinfo else v.tz_localize("UTC").value
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    rows = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x) for x in r))


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    cols = df.columns
    pdf = pd.DataFrame([list(r) for r in rows], columns=cols)
    for c in cols:
        pdf[c] = pdf[c].map(lambda v: pd.Timestamp(v).tz_localize("UTC")
                            if hasattr(v, "year") and getattr(v, "tzinfo", None) is None and hasattr(v, "hour")
                            else v)
    return cols, rows_of(pdf, cols)


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> str | None:
    """None when both give the same rows (as multisets), else a short description."""
    cols, got = spark_rows(df)
    exp_df = con.execute(sql).df()
    if list(exp_df.columns) != cols:
        return f"columns differ: spark {cols} vs sql {list(exp_df.columns)}"
    exp = rows_of(exp_df, cols)
    if got == exp:
        return None
    missing = [r for r in exp if r not in set(got)][:3]
    extra = [r for r in got if r not in set(exp)][:3]
    return f"{len(got)} vs {len(exp)} rows; missing {missing}; extra {extra}"
