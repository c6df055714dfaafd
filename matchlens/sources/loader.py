"""Validating loader: declared schemas, repeat removal, quarantine and counts.

Each raw table is read with its declared schema (a missing column or another
type fails the job), identical repeated rows are dropped, every remaining row
is checked against the feed's rules, and the rows are written either to the
clean table or, with the first rule they break, to the quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.schemas import NOT_NULL, SCHEMAS, SLOTS
from matchlens.sources.tables import read_table

# Highest raw hero id a feed may carry (0 means no hero picked).
MAX_RAW_HERO_ID = 113
# Objective events name players by their 0..9 position.
EVENT_SLOTS = (0, 9)

REPORT_SCHEMA = (
    "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, "
    "duplicates_dropped bigint"
)


def table_rules(name: str) -> list[tuple[str, Column]]:
    """(rule name, condition that breaks it) for table ``name``, in checking order."""
    rules: list[tuple[str, Column]] = []
    cols = {f.name for f in SCHEMAS[name].fields}
    for c in NOT_NULL[name]:
        rules.append((f"{c} is null", F.col(c).isNull()))
    if "player_slot" in cols:
        rules.append(("player_slot outside 0..4 and 128..132",
                      ~F.col("player_slot").isin(list(SLOTS))))
    if "hero_id" in cols:
        rules.append((f"hero_id outside 0..{MAX_RAW_HERO_ID}",
                      ~F.col("hero_id").between(0, MAX_RAW_HERO_ID)))
    if name == "player_time":
        rules.append(("times negative", F.col("times") < 0))
    if name == "objectives":
        lo, hi = EVENT_SLOTS
        for c in ("slot", "player1", "player2"):
            rules.append((f"{c} outside {lo}..{hi}", ~F.col(c).between(lo, hi)))
    if name == "teamfights":
        rules.append(("end before start", F.col("end") < F.col("start")))
    return rules


def broken_rule(name: str) -> Column:
    """The first rule a row breaks, or null. Null comparisons count as not broken."""
    expr = None
    for label, cond in table_rules(name):
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def load_table(spark: SparkSession, data_dir: str, name: str, out_dir: str) -> dict:
    """Validate one table and write ``<out_dir>/clean/<name>`` and ``quarantine/<name>``.

    Counts come from the Parquet footers of the input and of the written tables,
    so no extra pass over the rows is needed.
    """
    raw = read_table(spark, data_dir, name)
    flagged = raw.dropDuplicates().withColumn("broken_rule", broken_rule(name))
    flagged = flagged.persist(StorageLevel.MEMORY_AND_DISK)
    clean_path, bad_path = f"{out_dir}/clean/{name}", f"{out_dir}/quarantine/{name}"
    try:
        (flagged.where(F.col("broken_rule").isNull()).drop("broken_rule")
         .write.mode("errorifexists").parquet(clean_path))
        flagged.where(F.col("broken_rule").isNotNull()).write.mode("errorifexists").parquet(bad_path)
    finally:
        flagged.unpersist()
    read = raw.count()
    written = spark.read.parquet(clean_path).count()
    bad = spark.read.parquet(bad_path).count()
    return {
        "table_name": name, "rows_read": read, "rows_written": written,
        "rows_quarantined": bad, "duplicates_dropped": read - written - bad,
    }


def load_match_tables(spark: SparkSession, data_dir: str, out_dir: str,
                      tables: Sequence[str] = tuple(SCHEMAS)) -> DataFrame:
    """Validate and write every table; one report row per table."""
    rows = [load_table(spark, data_dir, name, out_dir) for name in tables]
    return spark.createDataFrame(
        [tuple(r[k] for k in ("table_name", "rows_read", "rows_written", "rows_quarantined",
                               "duplicates_dropped")) for r in rows],
        REPORT_SCHEMA,
    )
