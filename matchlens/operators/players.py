"""Player rows: cleaning, sides, roster checks, account activity and hero picks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.names import NUM_HEROES, corrected_hero_id, is_radiant
from matchlens.sources.schemas import PLAYER_STATS


def players_clean(players: DataFrame) -> DataFrame:
    """Fill missing end-of-match statistics with zero ("did not happen")."""
    return players.fillna(0, subset=list(PLAYER_STATS))


def assign_team(players: DataFrame) -> DataFrame:
    """Tag each player with ``radiant_player`` (slot below 50)."""
    return players.select(
        "match_id", "player_slot", "account_id", "hero_id",
        is_radiant("player_slot").alias("radiant_player"),
    )


def remap_hero_ids(players_raw: DataFrame, heroes: DataFrame) -> DataFrame:
    """Every raw hero id seen in players or heroes with its corrected id and name."""
    raw_ids = (
        players_raw.select(F.col("hero_id").alias("raw_hero_id"))
        .union(heroes.select(F.col("hero_id").alias("raw_hero_id")))
        .where(F.col("raw_hero_id").isNotNull())
        .distinct()
    )
    names = heroes.select(F.col("hero_id").alias("raw_hero_id"), "localized_name")
    return raw_ids.join(names, "raw_hero_id", "left").select(
        "raw_hero_id", corrected_hero_id("raw_hero_id").alias("hero_id"), "localized_name"
    )


def validate_players(players_raw: DataFrame, heroes: DataFrame) -> DataFrame:
    """Roster quality per match: side sizes, repeats, unknown heroes, double picks."""
    per_slot = players_raw.groupBy("match_id", "player_slot").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("hero_id").alias("hero_id"),
        F.first("account_id").alias("account_id"),
    )
    known = heroes.select("hero_id", F.lit(True).alias("known"))
    slots = per_slot.join(known, "hero_id", "left")
    pick = F.struct(is_radiant("player_slot").alias("radiant"), F.col("hero_id").alias("hero"))
    per_match = slots.groupBy("match_id").agg(
        F.count(F.when(is_radiant("player_slot"), 1)).cast("int").alias("radiant_players"),
        F.count(F.when(~is_radiant("player_slot"), 1)).cast("int").alias("dire_players"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        F.count(F.when(F.col("known").isNull(), 1)).cast("int").alias("unknown_heroes"),
        F.collect_list(F.when(F.col("hero_id") != 0, pick)).alias("picks"),
        F.count(F.when(F.col("account_id") == 0, 1)).cast("int").alias("anonymous"),
    )
    # Side-and-hero pairs held by more than one slot; at most one entry per slot.
    doubled = F.size(
        F.array_distinct(
            F.filter("picks", lambda p: F.size(F.filter("picks", lambda q: q == p)) > 1)
        )
    )
    return per_match.select(
        "match_id", "radiant_players", "dire_players", "repeated_rows", "unknown_heroes",
        doubled.cast("int").alias("repeated_picks"), "anonymous",
    )


def games_per_player(players_raw: DataFrame, limit: int = 100) -> DataFrame:
    """Distinct matches per known account (account 0 is anonymous)."""
    return (
        players_raw.where(F.col("account_id") != 0)
        .groupBy("account_id")
        .agg(F.countDistinct("match_id").alias("matches"))
        .withColumn("over_100", F.col("matches") > limit)
    )


def pick_sets(players: DataFrame, num_heroes: int = NUM_HEROES) -> DataFrame:
    """Per match, the sets of corrected hero ids picked by each side.

    Ids outside 1..num_heroes (such as 0) are ignored. ``collect_set`` is
    idempotent, so repeated player rows need no separate removal.
    """
    cid = corrected_hero_id("hero_id")
    valid = cid.between(1, num_heroes)
    return players.groupBy("match_id").agg(
        F.collect_set(F.when(valid & is_radiant("player_slot"), cid)).alias("radiant_set"),
        F.collect_set(F.when(valid & ~is_radiant("player_slot"), cid)).alias("dire_set"),
    )


def multi_hot(ids: str | F.Column, num_heroes: int = NUM_HEROES) -> F.Column:
    """0/1 array of length num_heroes: position i (from 1) is 1 when i is in ``ids``."""
    ids = F.coalesce(F.col(ids) if isinstance(ids, str) else ids, F.array().cast("array<int>"))
    return F.transform(
        F.sequence(F.lit(1), F.lit(num_heroes)), lambda i: F.array_contains(ids, i).cast("int")
    )


def hero_selection(spine: DataFrame, players: DataFrame,
                   num_heroes: int = NUM_HEROES) -> DataFrame:
    """Multi-hot picks per match: ``radiant_picks`` and ``dire_picks`` of num_heroes flags."""
    sets = pick_sets(players, num_heroes)
    return spine.join(sets, "match_id", "left").select(
        "match_id",
        multi_hot("radiant_set", num_heroes).alias("radiant_picks"),
        multi_hot("dire_set", num_heroes).alias("dire_picks"),
    )
