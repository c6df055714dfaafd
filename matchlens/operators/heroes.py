"""Hero dimension and hero-level statistics over labelled matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.names import clean_name, is_radiant, name_slug


def hero_names(heroes: DataFrame) -> DataFrame:
    """Pick column names per side and the page slug of every hero."""
    base = clean_name("localized_name")
    return heroes.select(
        "hero_id",
        F.concat(base, F.lit("_radiant")).alias("radiant_column"),
        F.concat(base, F.lit("_dire")).alias("dire_column"),
        name_slug("localized_name").alias("slug"),
    )


def hero_index(heroes: DataFrame) -> DataFrame:
    """Each hero's slug and its 0-based rank in hero id order.

    The window has no partition, which is fine only because ``heroes`` is a
    fixed dimension of about a hundred rows.
    """
    rank = F.row_number().over(Window.orderBy("hero_id")) - 1
    return heroes.select(
        name_slug("localized_name").alias("slug"), rank.cast("int").alias("hero_index"), "hero_id"
    )


def side_heroes(labelled: DataFrame, players: DataFrame) -> DataFrame:
    """Per labelled match and side, the distinct raw hero ids above 0 and whether it won."""
    radiant = is_radiant("player_slot")
    return (
        players.where(F.col("hero_id") > 0)
        .join(labelled, "match_id", "inner")
        .groupBy("match_id", radiant.alias("radiant"))
        .agg(F.sort_array(F.collect_set("hero_id")).alias("heroes"), F.first("label").alias("label"))
        .withColumn("won", (F.col("label") == F.col("radiant").cast("int")).cast("int"))
    )


def hero_win_rates(labelled: DataFrame, players: DataFrame, heroes: DataFrame) -> DataFrame:
    """Matches, wins and win rate per raw hero id and side over labelled matches."""
    sides = side_heroes(labelled, players)
    rows = sides.select(
        F.explode("heroes").alias("hero_id"),
        F.when(F.col("radiant"), "radiant").otherwise("dire").alias("side"),
        "won",
    )
    stats = rows.groupBy("hero_id", "side").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("won").cast("bigint").alias("wins")
    )
    return stats.join(heroes.select("hero_id", "localized_name"), "hero_id", "left").select(
        "hero_id", "side", "localized_name", "matches", "wins",
        (F.col("wins") / F.col("matches")).alias("win_rate"),
    )


def hero_pair_synergy(labelled: DataFrame, players: DataFrame) -> DataFrame:
    """Per unordered pair of heroes on one side: occurrences, wins and win rate.

    Pairs are formed inside one side of one match, so the pairs per row are
    bounded by the side size; the aggregation over pairs combines map-side.
    """
    sides = side_heroes(labelled, players)
    pairs = F.flatten(
        F.transform(
            "heroes",
            lambda a, i: F.transform(
                F.slice("heroes", i + 2, F.greatest(F.size("heroes") - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("hero_a"), b.alias("hero_b")),
            ),
        )
    )
    rows = sides.select(F.inline(pairs), "won")
    return rows.groupBy("hero_a", "hero_b").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("won").cast("bigint").alias("wins")
    ).withColumn("win_rate", F.col("wins") / F.col("matches"))


def hero_matchups(labelled: DataFrame, players: DataFrame) -> DataFrame:
    """Per ordered (hero, enemy hero): occurrences, wins of the hero's side, win rate."""
    sides = side_heroes(labelled, players)
    per_match = sides.groupBy("match_id").agg(
        F.max(F.when(F.col("radiant"), F.col("heroes"))).alias("rad"),
        F.max(F.when(~F.col("radiant"), F.col("heroes"))).alias("dire"),
        F.first("label").alias("label"),
    ).where(F.col("rad").isNotNull() & F.col("dire").isNotNull())

    def versus(mine: str, theirs: str, won: F.Column) -> F.Column:
        return F.flatten(F.transform(
            mine,
            lambda h: F.transform(
                theirs,
                lambda e: F.struct(h.alias("hero_id"), e.alias("enemy_hero_id"), won.alias("won")),
            ),
        ))

    pairs = F.concat(
        versus("rad", "dire", F.col("label")), versus("dire", "rad", 1 - F.col("label"))
    )
    rows = per_match.select(F.inline(pairs))
    return rows.groupBy("hero_id", "enemy_hero_id").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("won").cast("bigint").alias("wins")
    ).withColumn("win_rate", F.col("wins") / F.col("matches"))
