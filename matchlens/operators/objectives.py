"""Objective events: first blood within the horizon and its per-match flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.functions.names import RADIANT_EVENT_SLOT_LIMIT

FIRST_BLOOD = "CHAT_MESSAGE_FIRSTBLOOD"
FIRST_BLOOD_HORIZON = 600


def first_blood_events(objectives: DataFrame, horizon: int = FIRST_BLOOD_HORIZON) -> DataFrame:
    """First-blood events (exact subtype) at or before ``horizon`` with an acting slot."""
    return objectives.where(
        (F.col("subtype") == FIRST_BLOOD) & (F.col("time") <= horizon) & F.col("slot").isNotNull()
    ).select("match_id", "time", "slot")


def earliest_first_blood(events: DataFrame) -> DataFrame:
    """Per match the earliest first blood (ties: smaller slot) and whether Radiant drew it.

    ``min`` of a (time, slot) struct is an ordinary aggregate combined map-side,
    and it is unaffected by repeated events.
    """
    return (
        events.groupBy("match_id")
        .agg(F.min(F.struct("time", "slot")).alias("fb"))
        .select(
            "match_id",
            F.col("fb.time").alias("time"),
            F.col("fb.slot").alias("slot"),
            (F.col("fb.slot") < RADIANT_EVENT_SLOT_LIMIT).cast("int").alias("radiant_firstblood"),
        )
    )


def first_blood(objectives: DataFrame, horizon: int = FIRST_BLOOD_HORIZON) -> DataFrame:
    return earliest_first_blood(first_blood_events(objectives, horizon))


def first_blood_flags(spine: DataFrame, first: DataFrame) -> DataFrame:
    """Radiant / Dire first-blood flags for every match; both 0 without one."""
    joined = spine.join(first.select("match_id", "radiant_firstblood"), "match_id", "left")
    return joined.select(
        "match_id",
        F.coalesce(F.col("radiant_firstblood") == 1, F.lit(False)).cast("int")
        .alias("radiant_first_blood"),
        F.coalesce(F.col("radiant_firstblood") == 0, F.lit(False)).cast("int")
        .alias("dire_first_blood"),
    )


def first_blood_side(flags: DataFrame) -> DataFrame:
    """'radiant', 'dire' or 'none' per match from the two flags."""
    return flags.select(
        "match_id",
        F.when(F.col("radiant_first_blood") == 1, "radiant")
        .when(F.col("dire_first_blood") == 1, "dire")
        .otherwise("none")
        .alias("first_blood_side"),
    )
