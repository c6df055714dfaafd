"""Match records: latest version per match, labels and label balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_records(games: DataFrame) -> DataFrame:
    """One row per match: the record with the greatest ``ingested_at``.

    ``max_by`` is an ordinary aggregate, so Spark combines it map-side before the
    shuffle: repeats and corrections of a busy match never gather in one task.
    Records of one match with equal ``ingested_at`` are identical copies.
    """
    cols = games.columns
    return (
        games.groupBy("match_id")
        .agg(F.max_by(F.struct(*cols), F.col("ingested_at")).alias("r"))
        .select(*[F.col(f"r.{c}").alias(c) for c in cols])
    )


def match_spine(games: DataFrame) -> DataFrame:
    """The distinct match ids of the match table: one row per match."""
    return games.select("match_id").distinct()


def labels(latest: DataFrame) -> DataFrame:
    """Training target from the latest records: 1 for a Radiant win, 0 otherwise.

    Matches whose latest record has no outcome are left out.
    """
    return latest.where(F.col("radiant_win").isNotNull()).select(
        "match_id", F.col("radiant_win").cast("int").alias("label")
    )


def latest_labels(games: DataFrame) -> DataFrame:
    """Labels straight from the raw records: the outcome of each match's latest record.

    Same result as ``labels(latest_records(games))`` but aggregates only the
    outcome and arrival time, which keeps a fixed-width hash aggregate instead
    of sorting whole records.
    """
    outcome = F.max_by(F.col("radiant_win"), F.col("ingested_at"))
    return (
        games.groupBy("match_id")
        .agg(outcome.alias("radiant_win"))
        .where(F.col("radiant_win").isNotNull())
        .select("match_id", F.col("radiant_win").cast("int").alias("label"))
    )


def label_balance(labelled: DataFrame) -> DataFrame:
    """Matches and share per outcome value among labelled matches."""
    counts = labelled.groupBy((F.col("label") == 1).alias("radiant_win")).agg(
        F.count(F.lit(1)).alias("matches")
    )
    # The window runs over the two aggregated rows only.
    total = F.sum("matches").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        "radiant_win", "matches", (F.col("matches") / total).cast("double").alias("share")
    )


def win_rates(df: DataFrame, by: str, label: str = "label") -> DataFrame:
    """Matches, Radiant wins and Radiant win rate per value of ``by``."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col(label)).cast("bigint").alias("radiant_wins"),
    ).withColumn("radiant_win_rate", F.col("radiant_wins") / F.col("matches"))
