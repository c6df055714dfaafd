"""CSV scan and sink for match tables delivered or exported as text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.schemas import SCHEMAS


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export of table ``name``, binding columns by header name.

    Columns are read as text and cast to the declared types by name, so a file
    whose columns come in another order still loads correctly; a missing
    column fails.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [f.name for f in SCHEMAS[name].fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing} in {path}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files under a new folder ``path``."""
    df.write.mode("errorifexists").option("header", True).csv(path)
