"""Per-match feature table refreshed incrementally.

The table holds one row per match (label and the role / gold lead block) and
is partitioned by a hash bucket of ``match_id``. A refresh finds the matches
touched by new rows, recomputes only those from the full inputs, and rewrites
only the buckets that contain them: the merged rows of those buckets are
checkpointed first (cutting the lineage back to the table being replaced),
then written with dynamic partition overwrite. Buckets without changes are
never read or written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import games, roles, timeline

BUCKETS = 64
COLUMNS = ["match_id", "label", "max_gold_comparison", "radiant_lead", "dire_lead", "mr", "md"]


@dataclass
class MatchInputs:
    """Raw rows feeding the feature table (players and player_time may hold repeats)."""

    games: DataFrame
    players: DataFrame
    player_time: DataFrame
    hero_attributes: DataFrame

    def restricted(self, ids: DataFrame) -> "MatchInputs":
        """The rows of the given matches only (a semi-join on match_id)."""
        keep = ids.select("match_id")
        return MatchInputs(
            self.games.join(keep, "match_id", "left_semi"),
            self.players.join(keep, "match_id", "left_semi"),
            self.player_time.join(keep, "match_id", "left_semi"),
            self.hero_attributes,
        )


def match_features(inputs: MatchInputs) -> DataFrame:
    """Label (null when the latest record has no outcome) and lead block per match."""
    spine = games.match_spine(inputs.games)
    outcome = inputs.games.groupBy("match_id").agg(
        F.max_by("radiant_win", "ingested_at").cast("int").alias("label")
    )
    pl = inputs.players.dropDuplicates()
    pgl = timeline.player_gold_long(timeline.peak_stats(inputs.player_time))
    rg = roles.role_gold(roles.player_roles(pl, inputs.hero_attributes), pgl)
    block = roles.role_lead_features(spine, rg)
    return block.join(outcome, "match_id", "left").select(*COLUMNS)


def _bucket(col: str = "match_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def touched_matches(new_rows: MatchInputs) -> DataFrame:
    """Distinct match ids appearing in any new row."""
    return (
        new_rows.games.select("match_id")
        .union(new_rows.players.select("match_id"))
        .union(new_rows.player_time.select("match_id"))
        .distinct()
    )


@dataclass
class FeatureTable:
    path: str

    def _write(self, df: DataFrame) -> None:
        (df.withColumn("bucket", _bucket()).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path))

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path).select(*COLUMNS)

    def build(self, inputs: MatchInputs) -> None:
        """Full build from all inputs."""
        self._write(match_features(inputs))

    def refresh(self, spark: SparkSession, inputs: MatchInputs, new_rows: MatchInputs) -> int:
        """Recompute matches touched by ``new_rows`` (``inputs`` holds all rows, old and new).

        Returns the number of recomputed matches; with no new rows nothing is written.
        """
        touched = touched_matches(new_rows).checkpoint()
        n = touched.count()
        if n == 0:
            return 0
        fresh = match_features(inputs.restricted(touched))
        buckets = touched.select(_bucket().alias("bucket")).distinct()
        kept = (
            spark.read.parquet(self.path)
            .join(buckets, "bucket", "left_semi")
            .join(touched, "match_id", "left_anti")
            .select(*COLUMNS)
        )
        merged = kept.unionByName(fresh).checkpoint()
        self._write(merged)
        return n
