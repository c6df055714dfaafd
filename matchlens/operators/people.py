"""Known players across matches: their record before each match, and how often two of them meet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.names import is_radiant

TOTALS = ("games", "wins", "gold")


def player_form(player_rows: DataFrame, results: DataFrame) -> DataFrame:
    """Each known player's earlier games, wins and gold per minute as they stood before each match.

    ``player_rows`` has match_id, player_slot, account_id and gold_per_min without
    repeats; ``results`` has one row per match with start_time and radiant_win.
    Only labelled matches that start strictly earlier count.

    Results are first added up per account and start time. Running totals are then
    taken within each account's days, and over its days, so that the matches of a
    very active account are never ordered in one task.
    """
    rows = player_rows.where(F.col("account_id") != 0).join(results, "match_id").withColumn(
        "day", F.floor(F.unix_seconds("start_time") / 86400))
    known = F.col("radiant_win").isNotNull()
    won = (F.col("radiant_win") == is_radiant()).cast("long")
    moments = rows.groupBy("account_id", "day", "start_time").agg(
        F.count(F.when(known, 1)).alias("games"), F.coalesce(F.sum(won), F.lit(0)).alias("wins"),
        F.coalesce(F.sum(F.when(known, F.coalesce("gold_per_min", F.lit(0)).cast("long"))), F.lit(0)).alias("gold"))
    days = moments.groupBy("account_id", "day").agg(*(F.sum(c).alias(c) for c in TOTALS))

    def before(order: str, *within: str):
        window = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(window), F.lit(0)) for c in TOTALS]

    days = days.select("account_id", "day", *(c.alias(f"{n}_days") for c, n in zip(before("day", "account_id"), TOTALS)))
    moments = moments.select("account_id", "day", "start_time", *(
        c.alias(n) for c, n in zip(before("start_time", "account_id", "day"), TOTALS)))
    form = moments.join(days, ["account_id", "day"]).select(
        "account_id", "start_time", *((F.col(n) + F.col(f"{n}_days")).alias(n) for n in TOTALS))
    share = lambda name: F.when(F.col("games") > 0, F.col(name) / F.col("games"))
    return rows.join(form, ["account_id", "start_time"]).select(
        "match_id", "player_slot", "account_id", F.col("games").alias("earlier_games"), F.col("wins").alias("earlier_wins"),
        share("wins").alias("win_rate"), share("gold").alias("avg_gold_per_min"))


def shared_matches(player_rows: DataFrame) -> DataFrame:
    """Matches that every two known accounts both played in, and those with both on one side.

    Pairs are formed inside each match, from its accounts and their sides (1
    Radiant, 2 Dire, 3 both), so no account's matches are ever joined with each
    other. A match has ten slots, which bounds its pairs.
    """
    side = F.when(is_radiant(), 1).otherwise(2)
    accounts = player_rows.where(F.col("account_id") != 0).groupBy("match_id", "account_id").agg(F.bit_or(side).alias("sides"))
    people = accounts.groupBy("match_id").agg(F.sort_array(F.collect_list(F.struct("account_id", "sides"))).alias("people"))
    pairs = people.where(F.size("people") > 1).select(F.explode(F.flatten(F.transform("people", lambda a, i: F.transform(
        F.slice("people", i + 2, F.size("people")), lambda b: F.struct(
            a["account_id"].alias("account_a"), b["account_id"].alias("account_b"),
            (a["sides"].bitwiseAND(b["sides"]) > 0).cast("long").alias("together")))))).alias("pair")).select("pair.*")
    return pairs.groupBy("account_a", "account_b").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("together").alias("same_side"))
