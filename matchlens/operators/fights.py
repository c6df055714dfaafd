"""Team fight operators: early fight counts, their player rows and deaths per side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.names import is_radiant

DEFAULT_HORIZON = 600
# Player rows per fight in teamfights_players.
ROWS_PER_FIGHT = 10


def early_fights(teamfights: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per match with any, the fights that ended strictly before ``horizon`` with a start.

    Expects distinct fight rows. Note the strict bound, unlike the tick slice.
    """
    return (
        teamfights.where((F.col("end") < horizon) & F.col("start").isNotNull())
        .groupBy("match_id")
        .agg(F.count(F.lit(1)).alias("fights"))
    )


def fight_counts(spine: DataFrame, teamfights: DataFrame,
                 horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Early fights for every match of the spine, 0 where there are none."""
    return spine.join(early_fights(teamfights, horizon), "match_id", "left").select(
        "match_id", F.coalesce("fights", F.lit(0)).cast("bigint").alias("fights")
    )


def early_fight_rows(teamfights_players: DataFrame, counts: DataFrame) -> DataFrame:
    """The first 10 x n player rows (by ``row_seq``) of each match with n early fights.

    ``row_seq`` is the row's position within its match, so the prefix is a plain
    filter after a many-to-one join: no ordering, and a very busy match is split
    by adaptive skew-join handling rather than sorted in one task.
    """
    n = counts.where(F.col("fights") > 0).select("match_id", "fights")
    return (
        teamfights_players.join(n, "match_id", "inner")
        .where(F.col("row_seq") < F.col("fights") * ROWS_PER_FIGHT)
        .select("match_id", "row_seq", "player_slot", "deaths")
    )


def fight_deaths(spine: DataFrame, rows: DataFrame) -> DataFrame:
    """Deaths per side over the early fight rows, 0 for matches without any."""
    sums = rows.groupBy("match_id").agg(
        F.sum(F.when(is_radiant("player_slot"), F.col("deaths"))).alias("r"),
        F.sum(F.when(~is_radiant("player_slot"), F.col("deaths"))).alias("d"),
    )
    return spine.join(sums, "match_id", "left").select(
        "match_id",
        F.coalesce("r", F.lit(0)).cast("bigint").alias("radiant_net_death_count"),
        F.coalesce("d", F.lit(0)).cast("bigint").alias("dire_net_death_count"),
    )


def matches_without_fights(spine: DataFrame, teamfights: DataFrame) -> DataFrame:
    """Matches of the spine with no fight rows at all."""
    return spine.join(teamfights.select("match_id"), "match_id", "left_anti")
