"""Builders of small typed tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from matchlens.sources.schemas import SCHEMAS

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of table ``name``; columns absent from a row are null."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def tick(match_id: int, times: int, **values) -> dict:
    """One player_time row: keyword names like gold_t_0=100."""
    return {"match_id": match_id, "times": times, **values}


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> None:
    """Write each table as ``<folder>/<name>.parquet`` (a Parquet folder)."""
    for name, rows in tables.items():
        table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
