"""Role operators: curated weights, primary roles, side compositions and gold leads."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.names import is_radiant
from matchlens.sources.schemas import ROLES

CARRY = "carry"
# Added to the Carry count so the Support-to-Carry ratio never divides by zero.
RATIO_OFFSET = 0.01
# Players sharing one primary role on a side from which the side counts as stacked.
STACK_LIMIT = 3


def role_weights_long(attributes: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """One row per hero and role with the curated weight, zeros included."""
    cells = F.array(*[F.struct(F.lit(r).alias("role"), F.col(r).alias("weight")) for r in roles])
    return attributes.select("hero_id", F.inline(cells))


def primary_role(attributes: DataFrame, roles: Sequence[str] = ROLES) -> DataFrame:
    """Each hero's heaviest role; a tie goes to the earliest role column."""
    top = F.greatest(*[F.col(r) for r in roles])
    choice = F.when(F.col(roles[0]) == top, F.lit(roles[0]))
    for r in roles[1:]:
        choice = choice.when(F.col(r) == top, F.lit(r))
    return attributes.select("hero_id", choice.alias("primary_role"))


def player_roles(players: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every player's side and the primary role of its raw hero id (null if not curated)."""
    prim = primary_role(attributes).withColumnRenamed("primary_role", "role")
    return players.join(prim, "hero_id", "left").select(
        "match_id", "hero_id", "player_slot",
        is_radiant("player_slot").alias("radiant_player"), "role",
    )


def team_composition_weighted(spine: DataFrame, players: DataFrame, attributes: DataFrame,
                              roles: Sequence[str] = ROLES) -> DataFrame:
    """Per match and side, the sum of curated role weights over its heroes; 0 by default."""
    joined = players.join(attributes, "hero_id", "left")
    sums = []
    for side, cond in (("radiant", is_radiant("player_slot")), ("dire", ~is_radiant("player_slot"))):
        for r in roles:
            sums.append(F.sum(F.when(cond, F.coalesce(F.col(r), F.lit(0.0)))).alias(f"{r}_{side}"))
    per_match = joined.groupBy("match_id").agg(*sums)
    names = [f"{r}_{s}" for s in ("radiant", "dire") for r in roles]
    return spine.join(per_match, "match_id", "left").select(
        "match_id", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names]
    )


def binary_composition_arrays(spine: DataFrame, players: DataFrame, matrix: DataFrame,
                              vocab: Sequence[str]) -> DataFrame:
    """Per match, arrays of Radiant and Dire counts of heroes having each kept role.

    Position i of ``radiant_counts`` / ``dire_counts`` belongs to ``vocab[i]``.
    """
    hero_roles = matrix.where(F.col("has_role") == 1).groupBy("hero_id").agg(
        F.collect_list("role").alias("roles")
    )
    joined = players.join(hero_roles, "hero_id", "left")
    per_match = joined.groupBy("match_id").agg(
        F.flatten(F.collect_list(F.when(is_radiant("player_slot"), F.col("roles")))).alias("rad"),
        F.flatten(F.collect_list(F.when(~is_radiant("player_slot"), F.col("roles")))).alias("dire"),
    )
    empty = F.array().cast("array<string>")

    def counts(arr: str) -> Column:
        a = F.coalesce(F.col(arr), empty)
        return F.array(*[F.size(F.filter(a, lambda x: x == F.lit(r))).cast("bigint") for r in vocab]) \
            if vocab else F.array().cast("array<bigint>")

    return spine.join(per_match, "match_id", "left").select(
        "match_id", counts("rad").alias("radiant_counts"), counts("dire").alias("dire_counts")
    )


def team_composition_binary(spine: DataFrame, players: DataFrame, matrix: DataFrame,
                            vocab: Sequence[str]) -> DataFrame:
    """Per match and kept role, how many Radiant and Dire players' heroes have the role."""
    arrays = binary_composition_arrays(spine, players, matrix, vocab)
    roles_col = F.array(*[F.lit(r) for r in vocab]) if vocab else F.array().cast("array<string>")
    return arrays.select(
        "match_id",
        F.inline(F.arrays_zip(
            roles_col.alias("role"), F.col("radiant_counts").alias("radiant_count"),
            F.col("dire_counts").alias("dire_count"),
        )),
    )


def support_carry_ratio(binary: DataFrame, spine: DataFrame,
                        support: str = "Support", carry: str = "Carry") -> DataFrame:
    """Per side, Support count / (Carry count + 0.01) on the binary role mix."""
    per_match = binary.groupBy("match_id").agg(
        *[
            F.sum(F.when(F.col("role") == role, F.col(f"{side}_count"))).alias(f"{key}_{side}")
            for role, key in ((support, "s"), (carry, "k"))
            for side in ("radiant", "dire")
        ]
    )
    zero = F.lit(0).cast("bigint")

    def ratio(side: str) -> Column:
        s = F.coalesce(F.col(f"s_{side}"), zero).cast("double")
        k = F.coalesce(F.col(f"k_{side}"), zero).cast("double")
        return s / (k + F.lit(RATIO_OFFSET))

    return spine.join(per_match, "match_id", "left").select(
        "match_id",
        ratio("radiant").alias("support_carry_ratio_radiant"),
        ratio("dire").alias("support_carry_ratio_dire"),
    )


def carry_support_product(weighted: DataFrame) -> DataFrame:
    """Per side, Carry weight sum times Hard Support weight sum."""
    return weighted.select(
        "match_id",
        (F.col("carry_radiant") * F.col("hard_support_radiant")).alias("carry_support_product_radiant"),
        (F.col("carry_dire") * F.col("hard_support_dire")).alias("carry_support_product_dire"),
    )


def composition_columns(roles: Sequence[str] = ROLES) -> list[str]:
    return [f"{r}_{s}" for s in ("radiant", "dire") for r in roles]


def pairwise_interactions(weighted: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per match and pair of distinct columns (a before b): ``a-x-b`` = a * b."""
    cols = list(columns or composition_columns())
    cells = F.array(*[
        F.struct(
            F.lit(f"{a}-x-{b}").alias("name"), F.lit(a).alias("left_column"),
            F.lit(b).alias("right_column"), (F.col(a) * F.col(b)).alias("product"),
        )
        for a, b in combinations(cols, 2)
    ])
    return weighted.select("match_id", F.inline(cells))


def role_stacking(spine: DataFrame, roles_of_players: DataFrame,
                  limit: int = STACK_LIMIT) -> DataFrame:
    """Flag sides where ``limit`` or more players share one primary role."""
    per_match = roles_of_players.where(F.col("role").isNotNull()).groupBy("match_id").agg(
        F.collect_list(F.when(F.col("radiant_player"), F.col("role"))).alias("rad"),
        F.collect_list(F.when(~F.col("radiant_player"), F.col("role"))).alias("dire"),
    )

    def stacked(arr: str) -> Column:
        a = F.coalesce(F.col(arr), F.array().cast("array<string>"))
        return F.exists(F.array_distinct(a), lambda r: F.size(F.filter(a, lambda x: x == r)) >= limit)

    return spine.join(per_match, "match_id", "left").select(
        "match_id",
        stacked("rad").cast("int").alias("too_many_of_one_radiant"),
        stacked("dire").cast("int").alias("too_many_of_one_dire"),
    )


def with_match_mean_gap(df: DataFrame) -> DataFrame:
    """Add ``max_gold_diff_from_match_mean``: peak gold minus the match's mean peak.

    The window is per match over at most one row per player slot.
    """
    mean = F.avg("max_gold").over(Window.partitionBy("match_id"))
    return df.withColumn("max_gold_diff_from_match_mean", F.col("max_gold") - mean)


def gold_vs_match_mean(players: DataFrame, gold_long: DataFrame) -> DataFrame:
    """Players joined to their peak gold, with the gap to the match mean."""
    joined = players.join(gold_long, ["match_id", "player_slot"], "inner").select(
        "match_id", "player_slot", "hero_id",
        is_radiant("player_slot").alias("radiant_player"), "max_gold",
    )
    return with_match_mean_gap(joined)


def role_gold(roles_of_players: DataFrame, gold_long: DataFrame) -> DataFrame:
    """Player roles joined to peak gold, with the gap to the match mean."""
    joined = roles_of_players.join(gold_long, ["match_id", "player_slot"], "inner").select(
        "match_id", "player_slot", "hero_id", "radiant_player", "role", "max_gold"
    )
    return with_match_mean_gap(joined)


def side_maxima(rg: DataFrame) -> DataFrame:
    """Per match: highest peak per side and highest Carry peak per side."""
    rad = F.col("radiant_player")
    carry = F.col("role") == CARRY
    return rg.groupBy("match_id").agg(
        F.max(F.when(rad, F.col("max_gold"))).alias("rad_max"),
        F.max(F.when(~rad, F.col("max_gold"))).alias("dire_max"),
        F.max(F.when(rad & carry, F.col("max_gold"))).alias("rad_carry"),
        F.max(F.when(~rad & carry, F.col("max_gold"))).alias("dire_carry"),
    )


def _comparison() -> Column:
    return F.when(
        F.col("rad_max").isNotNull() & F.col("dire_max").isNotNull(),
        (F.col("rad_max") > F.col("dire_max")).cast("int"),
    )


def _carry_status() -> Column:
    return (
        F.when(F.col("rad_carry").isNull() | F.col("dire_carry").isNull(), F.lit(-1))
        .when(F.col("rad_carry") > F.col("dire_carry"), F.lit(1))
        .otherwise(F.lit(0))
    )


def carry_lead(rg: DataFrame) -> DataFrame:
    """Carry status (-1 no Carry on a side, 1 Radiant's best Carry ahead, else 0) and flags."""
    status = _carry_status()
    return side_maxima(rg).select(
        "match_id", status.alias("carry_status"),
        (status == 1).cast("int").alias("radiant_lead"),
        (status == 0).cast("int").alias("dire_lead"),
    )


def gold_lead(rg: DataFrame) -> DataFrame:
    """1 when Radiant's richest player is strictly richer than Dire's, null if a side is absent."""
    return side_maxima(rg).select("match_id", _comparison().alias("max_gold_comparison"))


def lead_interactions(gold: DataFrame, carry: DataFrame) -> DataFrame:
    """mr and md (richest-player flag times each Carry lead flag), and the Dire-consistent md_dire.

    ``md`` pairs Radiant holding the richest player with Dire's Carry leading, kept
    in that form for continuity of the feature block; ``md_dire`` pairs Dire
    holding the richest player with Dire's Carry leading.
    """
    j = gold.join(carry, "match_id", "inner")
    c = F.col("max_gold_comparison")
    return j.select(
        "match_id",
        (c * F.col("radiant_lead")).cast("int").alias("mr"),
        (c * F.col("dire_lead")).cast("int").alias("md"),
        ((1 - c) * F.col("dire_lead")).cast("int").alias("md_dire"),
    )


def role_lead_features(spine: DataFrame, rg: DataFrame) -> DataFrame:
    """Per match of the spine: richest-player flag, Carry lead flags and their products."""
    status = _carry_status()
    comp = _comparison()
    maxima = side_maxima(rg)
    feats = spine.join(maxima, "match_id", "left").select(
        "match_id", comp.alias("max_gold_comparison"),
        (status == 1).cast("int").alias("radiant_lead"),
        (status == 0).cast("int").alias("dire_lead"),
    )
    c = F.col("max_gold_comparison")
    return feats.select(
        "*", (c * F.col("radiant_lead")).cast("int").alias("mr"),
        (c * F.col("dire_lead")).cast("int").alias("md"),
    )
