"""Readers for the raw match tables.

``read_table`` loads one table by name with its declared schema; ``MatchTables``
bundles the readers for one data folder and hands out the distinct rows each
operator expects. Rows with equal keys are copies, so repeats are dropped with a distinct
over the key and whatever columns the job needs: the scan reads no others, Spark
combines copies map-side before the shuffle, and hashing all these columns
spreads the rows of a very busy match over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.schemas import SCHEMAS, SLOTS


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name, failing on a mismatch."""
    schema = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (Parquet) with its declared schema."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop identical repeated rows."""
    return df.dropDuplicates()


class MatchTables:
    """The match tables of one data folder, raw and without repeated rows."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def distinct(self, name: str, *columns: str) -> DataFrame:
        """The table without repeated rows; ``columns``, if given, must include its key."""
        rows = self.raw(name)
        return distinct_rows(rows.select(*columns) if columns else rows)

    @property
    def games(self) -> DataFrame:
        return self.raw("games")

    @property
    def players(self) -> DataFrame:
        return self.distinct("players")

    @property
    def picks(self) -> DataFrame:
        """Who played which hero in each slot of a match."""
        return self.distinct("players", "match_id", "player_slot", "account_id", "hero_id")

    @property
    def gold_ticks(self) -> DataFrame:
        """The gold of all ten slots at each tick."""
        return self.distinct("player_time", "match_id", "times", *[f"gold_t_{slot}" for slot in SLOTS])

    @property
    def player_time(self) -> DataFrame:
        return self.distinct("player_time")

    @property
    def teamfights(self) -> DataFrame:
        return self.distinct("teamfights")

    @property
    def fight_deaths(self) -> DataFrame:
        """How often each player died in each fight."""
        return self.distinct("teamfights_players", "match_id", "row_seq", "player_slot", "deaths")

    @property
    def objectives(self) -> DataFrame:
        return self.distinct("objectives")

    @property
    def heroes(self) -> DataFrame:
        return self.raw("heroes")

    @property
    def hero_attributes(self) -> DataFrame:
        return self.raw("hero_attributes")

    @property
    def hero_pages(self) -> DataFrame:
        return self.distinct("hero_pages")
