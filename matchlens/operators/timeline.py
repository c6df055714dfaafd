"""Per-minute timeline operators: slicing, reshaping, peaks, deltas and checks.

``player_time`` is wide: one row per match and tick with gold, last hits and
experience for each of the ten slots. Operators stay wide while they aggregate
(one shuffle on ``match_id`` with map-side combining) and melt to long rows only
at the end, through a narrow generator.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.sources.schemas import DIRE_SLOTS, METRICS, RADIANT_SLOTS, SLOTS, timeline_columns

DEFAULT_HORIZON = 600
DEFAULT_HORIZONS = tuple(range(60, 601, 60))
# Gold a player earns per minute without doing anything.
IDLE_GOLD = 100
# Span of game time handled by one task when a whole timeline is scanned in order.
TIME_BLOCK_SECONDS = 3600


def horizon_slice(player_time: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Distinct ticks at or before ``horizon`` (inclusive), all columns unchanged."""
    return player_time.where(F.col("times") <= horizon).dropDuplicates()


def _slot_struct(slot: int, names: Sequence[str] = ("gold", "lh", "xp")) -> Column:
    return F.struct(
        F.lit(slot).alias("player_slot"),
        *[F.col(f"{m}_t_{slot}").alias(n) for m, n in zip(METRICS, names)],
    )


def select_metric(player_time: DataFrame, metric: str = "gold") -> DataFrame:
    """Keep one metric family (gold, lh or xp): match_id, times and its ten slot columns."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}")
    return player_time.select("match_id", "times", *[f"{metric}_t_{s}" for s in SLOTS])


def timeline_long(player_time: DataFrame) -> DataFrame:
    """One row per match, tick and slot that has any value: gold, lh and xp.

    The slot number is the column-name suffix. Expects distinct rows.
    """
    cells = F.filter(
        F.array(*[_slot_struct(s) for s in SLOTS]),
        lambda c: c["gold"].isNotNull() | c["lh"].isNotNull() | c["xp"].isNotNull(),
    )
    return player_time.select("match_id", "times", F.inline(cells))


def peak_stats(player_time: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """Per match, the maximum of each timeline column over ticks at or before ``horizon``.

    Maxima ignore repeated rows, so no separate removal (and no extra shuffle)
    is needed; the filter reaches the Parquet scan.
    """
    cols = timeline_columns()
    return (
        player_time.where(F.col("times") <= horizon)
        .groupBy("match_id")
        .agg(*[F.max(c).alias(c) for c in cols])
    )


def peaks_by_horizon(player_time: DataFrame,
                     horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Peak gold, lh and xp per match, horizon and slot for every horizon in one pass.

    Each tick is sent to every horizon at or after it (a narrow expansion of at
    most ``len(horizons)``), then one aggregation on (match_id, horizon) with
    map-side combining takes the maxima. Slots with no value at a horizon give
    no row.
    """
    per_horizon = wide_peaks_by_horizon(player_time, horizons)
    cells = F.filter(
        F.array(*[_slot_struct(s, ("max_gold", "max_lh", "max_xp")) for s in SLOTS]),
        lambda c: c["max_gold"].isNotNull() | c["max_lh"].isNotNull() | c["max_xp"].isNotNull(),
    )
    return per_horizon.select("match_id", "horizon", F.inline(cells))


def wide_peaks_by_horizon(player_time: DataFrame,
                          horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Per match and horizon, the 30 peak columns over ticks at or before the horizon.

    Only (match, horizon) pairs with at least one tick appear.
    """
    hs = sorted(set(int(h) for h in horizons))
    cols = timeline_columns()
    reached = F.filter(F.array(*[F.lit(h) for h in hs]), lambda h: F.col("times") <= h)
    return (
        player_time.where(F.col("times") <= hs[-1])
        .select("match_id", F.explode(reached).alias("horizon"), *cols)
        .groupBy("match_id", "horizon")
        .agg(*[F.max(c).alias(c) for c in cols])
    )


def player_gold_long(peaks: DataFrame) -> DataFrame:
    """Melt the ten peak-gold columns to (match_id, player_slot, max_gold), non-null only."""
    cells = F.filter(
        F.array(*[
            F.struct(F.lit(s).alias("player_slot"), F.col(f"gold_t_{s}").alias("max_gold"))
            for s in SLOTS
        ]),
        lambda c: c["max_gold"].isNotNull(),
    )
    return peaks.select("match_id", F.inline(cells))


def sorted_preview(df: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ascending key order (a top-n sort, not a full sort)."""
    return df.orderBy(*[F.col(k).asc() for k in keys]).limit(n)


def _side_sum(slots: Sequence[int]) -> Column:
    vals = [F.col(f"gold_t_{s}").cast("bigint") for s in slots]
    any_value = F.greatest(*[v.isNotNull() for v in vals])
    total = sum((F.coalesce(v, F.lit(0).cast("bigint")) for v in vals[1:]),
                F.coalesce(vals[0], F.lit(0).cast("bigint")))
    return F.when(any_value, total)


def gold_lead_curve(player_time: DataFrame) -> DataFrame:
    """Team gold per side and Radiant's lead at every tick (expects distinct rows)."""
    return player_time.select(
        "match_id", "times",
        _side_sum(RADIANT_SLOTS).alias("radiant_gold"),
        _side_sum(DIRE_SLOTS).alias("dire_gold"),
    ).withColumn("gold_lead", F.col("radiant_gold") - F.col("dire_gold"))


def with_previous_tick(df: DataFrame, cols: Sequence[str], key: str = "match_id",
                       time: str = "times", block_seconds: int = TIME_BLOCK_SECONDS,
                       prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<c>``: the value of ``c`` at the key's previous tick (greatest smaller time).

    Ordering a whole timeline in one window would put a very long match (such
    as a practice lobby) into a single task. Instead the timeline is cut into
    blocks of ``block_seconds``: a window inside each (key, block) gives the
    previous value for all but the block's first tick, and the first tick takes
    the last tick of the nearest earlier non-empty block, found on the much
    smaller table of block tails. Expects one row per (key, time).
    """
    blk = F.floor(F.col(time) / F.lit(block_seconds)).cast("long")
    staged = df.withColumn("_blk", blk)
    w = Window.partitionBy(key, "_blk").orderBy(time)
    within = staged.select(
        "*",
        *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols],
        (F.row_number().over(w) == 1).alias("_first"),
        F.lead(time).over(w).isNull().alias("_last"),
    )
    # Each block's last tick, read from the same windowed rows (no extra aggregate).
    tails = within.where(F.col("_last")).select(
        key, "_blk", F.struct(*[F.col(c) for c in cols]).alias("_tail")
    )
    tw = Window.partitionBy(key).orderBy("_blk")
    carried = tails.select(key, "_blk", F.lag("_tail").over(tw).alias("_carry"))
    joined = within.join(carried, [key, "_blk"], "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"_in_{c}"))
            .alias(f"{prefix}{c}")
            for c in cols
        ],
    )


def gold_deltas(player_time: DataFrame) -> DataFrame:
    """Per match, slot and tick with gold: the change since the match's previous tick.

    Expects distinct rows. Every tick counts (no horizon); deltas never cross matches.
    """
    gold = [f"gold_t_{s}" for s in SLOTS]
    staged = with_previous_tick(player_time.select("match_id", "times", *gold), gold)
    cells = F.filter(
        F.array(*[
            F.struct(
                F.lit(s).alias("player_slot"),
                F.col(f"gold_t_{s}").alias("gold"),
                (F.col(f"gold_t_{s}") - F.col(f"prev_gold_t_{s}")).alias("gold_delta"),
            )
            for s in SLOTS
        ]),
        lambda c: c["gold"].isNotNull(),
    )
    return staged.select("match_id", "times", F.inline(cells)).select(
        "match_id", "player_slot", "times", "gold", "gold_delta"
    )


def gold_growth(player_time: DataFrame, horizon: int = DEFAULT_HORIZON,
                idle_gold: int = IDLE_GOLD) -> DataFrame:
    """Mean and sample deviation of (gold delta - idle gold) per slot up to ``horizon``.

    A tick is kept only when slot 0's delta is present and not negative; the
    filter removes the tick for all ten slots. Expects distinct rows. At most
    one row per (match, second) survives the horizon filter, so the per-match
    window is bounded.
    """
    gold = [f"gold_t_{s}" for s in SLOTS]
    w = Window.partitionBy("match_id").orderBy("times")
    ticks = player_time.where(F.col("times") <= horizon).select(
        "match_id", *[(F.col(g) - F.lag(g).over(w)).alias(g) for g in gold]
    )
    kept = ticks.where(F.col("gold_t_0").isNotNull() & (F.col("gold_t_0") >= 0))
    extra = [(F.col(g) - F.lit(idle_gold)).cast("double") for g in gold]
    return kept.groupBy("match_id").agg(
        *[F.avg(e).alias(f"{g}_mean") for g, e in zip(gold, extra)],
        *[F.stddev_samp(e).alias(f"{g}_std") for g, e in zip(gold, extra)],
    )


def validate_player_time(player_time_raw: DataFrame,
                         block_seconds: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """Timeline quality per match: ticks, repeats, empty slots, falling counters, odd ticks."""
    cols = timeline_columns()
    # Distinct rows with their number of copies, from one whole-row aggregate.
    rows = player_time_raw.groupBy("match_id", "times", *cols).agg(F.count(F.lit(1)).alias("_copies"))
    counters = [f"{m}_t_{s}" for s in SLOTS for m in ("lh", "xp")]
    staged = with_previous_tick(rows, counters, block_seconds=block_seconds)

    def drops(metric: str) -> Column:
        flags = [
            F.when(F.col(f"{metric}_t_{s}") < F.col(f"prev_{metric}_t_{s}"), 1).otherwise(0)
            for s in SLOTS
        ]
        return sum(flags[1:], flags[0])

    slot_filled = [
        F.max(F.when(
            F.col(f"gold_t_{s}").isNotNull() | F.col(f"lh_t_{s}").isNotNull()
            | F.col(f"xp_t_{s}").isNotNull(), 1
        ).otherwise(0)).alias(f"_filled_{s}")
        for s in SLOTS
    ]
    per_match = staged.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_rows"),
        *slot_filled,
        F.sum(drops("lh")).cast("bigint").alias("lh_drops"),
        F.sum(drops("xp")).cast("bigint").alias("xp_drops"),
        F.count(F.when(F.col("times") % 60 != 0, 1)).alias("_off_grid_all"),
        F.max("times").alias("last_time"),
    )
    empty = sum((1 - F.col(f"_filled_{s}") for s in SLOTS[1:]), 1 - F.col(f"_filled_{SLOTS[0]}"))
    last_off_grid = F.when(F.col("last_time") % 60 != 0, 1).otherwise(0)
    return per_match.select(
        "match_id", "ticks", "repeated_rows", empty.cast("int").alias("empty_slots"),
        "lh_drops", "xp_drops",
        (F.col("_off_grid_all") - last_off_grid).cast("bigint").alias("off_grid_ticks"),
        "last_time",
    )


def rows_with_counter_drops(player_time_raw: DataFrame, report: DataFrame) -> DataFrame:
    """Timeline rows of matches whose report shows a falling counter, set aside for review."""
    flagged = report.where((F.col("lh_drops") > 0) | (F.col("xp_drops") > 0)).select("match_id")
    return player_time_raw.join(flagged, "match_id", "left_semi")
