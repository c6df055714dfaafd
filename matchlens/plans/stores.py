"""Jobs that write tables below the session's shared work folder.

Stores keyed by a horizon are partitioned by it and written with dynamic
partition overwrite, so rebuilding one horizon replaces only its partition.
Each job's folder includes a digest of the source folder, so runs over
different inputs never mix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import games, pages, players, roles, timeline
from matchlens.plans import reports
from matchlens.session import fresh_dir, job_dir
from matchlens.sources import csv, loader
from matchlens.sources.schemas import timeline_columns
from matchlens.sources.tables import MatchTables


def store_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return job_dir(spark, "tables", name, digest)


def write_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace only the partitions present in ``df`` under ``path``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


MATCH_BUCKETS = 64


def _match_bucket() -> F.Column:
    return F.pmod(F.xxhash64(F.col("match_id")), F.lit(MATCH_BUCKETS)).cast("int")


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None while it has no files. Any other fault is raised, lest a merge replace unread rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_latest_records(spark: SparkSession, path: str, records: DataFrame) -> None:
    """Merge match records into the match table at ``path``, keeping each match's latest.

    The table is partitioned by a hash bucket of ``match_id``. Only buckets that
    receive records are read, merged (latest ``ingested_at`` wins, whichever
    side it comes from), checkpointed and rewritten; other buckets stay as they are.
    """
    incoming = games.latest_records(records).withColumn("bucket", _match_bucket())
    current = _existing(spark, path)
    if current is None:
        merged = incoming
    else:
        touched = incoming.select("bucket").distinct()
        old = current.join(touched, "bucket", "left_semi").select(*incoming.columns)
        cols = [c for c in incoming.columns if c != "bucket"]
        merged = games.latest_records(old.drop("bucket").unionByName(incoming.drop("bucket"))) \
            .select(*cols).withColumn("bucket", _match_bucket()).checkpoint()
    write_partitions(merged, path, "bucket")


def games_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the match records into a match table keyed by match_id and return the table."""
    path = fresh_dir(spark, "match_table")
    merge_latest_records(spark, path, MatchTables(spark, data_dir).games)
    return spark.read.parquet(path).drop("bucket")


def validate_player_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline quality report per match; rows of matches with falling counters are set aside.

    The report and the set-aside rows are written below the work folder; the
    report is returned.
    """
    root = fresh_dir(spark, "timeline_checks")
    raw = MatchTables(spark, data_dir).raw("player_time")
    timeline.validate_player_time(raw).write.parquet(f"{root}/report")
    report = spark.read.parquet(f"{root}/report")
    timeline.rows_with_counter_drops(raw, report).write.parquet(f"{root}/review")
    return report


def roles_by_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role list per hero link; links without a parsed page are written to a report table."""
    root = fresh_dir(spark, "hero_roles")
    t = MatchTables(spark, data_dir)
    hp = t.hero_pages
    links, parsed = pages.page_links(hp), pages.page_roles(hp)
    pages.pending_links(links, parsed).write.parquet(f"{root}/pending_links")
    pages.roles_by_hero(links, parsed, t.heroes).write.parquet(f"{root}/roles")
    return spark.read.parquet(f"{root}/roles")


def load_match_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the nine raw tables into clean and quarantine tables; counts per table."""
    return loader.load_match_tables(spark, data_dir, fresh_dir(spark, "loads"))


def horizon_slice_export(spark: SparkSession, data_dir: str, horizon: int = 600) -> DataFrame:
    """Store the distinct ticks at or before ``horizon``; report ticks and last time per match."""
    path = store_dir(spark, "horizon_slice", data_dir)
    t = MatchTables(spark, data_dir)
    sliced = timeline.horizon_slice(t.raw("player_time"), horizon).withColumn(
        "horizon", F.lit(horizon)
    )
    write_partitions(sliced, path, "horizon")
    stored = spark.read.parquet(path).where(F.col("horizon") == horizon)
    return stored.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("ticks"), F.max("times").alias("last_time")
    )


def sink_csv(spark: SparkSession, data_dir: str, horizon: int = 600) -> DataFrame:
    """Export the distinct ticks at or before ``horizon`` as headed CSV and read them back."""
    path = fresh_dir(spark, "csv", "horizon_slice")
    t = MatchTables(spark, data_dir)
    csv.write_csv_table(timeline.horizon_slice(t.raw("player_time"), horizon), path)
    return csv.read_csv_table(spark, path, "player_time")


def match_features_by_horizon(t: MatchTables, horizons: Sequence[int]) -> DataFrame:
    """Picks plus peaks for every match at every horizon (null peaks without ticks)."""
    spine = games.match_spine(t.games)
    picks = players.hero_selection(spine, t.raw("players"))
    peaks = timeline.wide_peaks_by_horizon(t.raw("player_time"), horizons)
    hs = F.array(*[F.lit(int(h)) for h in sorted(set(horizons))])
    grid = picks.select("*", F.explode(hs).alias("horizon"))
    return grid.join(peaks, ["match_id", "horizon"], "left").select(
        "horizon", "match_id", "radiant_picks", "dire_picks", *timeline_columns()
    )


def match_feature_store(spark: SparkSession, data_dir: str,
                        horizons: Sequence[int] = timeline.DEFAULT_HORIZONS) -> DataFrame:
    """Store picks-plus-peaks rows per match and horizon; report counts per horizon."""
    path = store_dir(spark, "match_features", data_dir)
    t = MatchTables(spark, data_dir)
    write_partitions(match_features_by_horizon(t, horizons), path, "horizon")
    stored = spark.read.parquet(path).where(F.col("horizon").isin([int(h) for h in horizons]))
    any_peak = F.greatest(*[F.col(c).isNotNull() for c in timeline_columns()])
    return stored.groupBy("horizon").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(any_peak, 1)).alias("matches_with_ticks"),
    )


def role_lead_block(t: MatchTables) -> DataFrame:
    return roles.role_lead_features(reports.spine(t), reports.role_gold_rows(t))


def role_lead_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-match role and gold lead feature block and return it."""
    path = fresh_dir(spark, "role_lead_features")
    role_lead_block(MatchTables(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)
