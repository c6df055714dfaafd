"""Property tests: order and partitioning independence, horizon laws, fold balance."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchlens.operators import timeline
from matchlens.plans import models
from matchlens.sources.schemas import SLOTS
from tests.helpers import table, tick

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

timelines = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 40).map(lambda m: m * 60 + (0 if m % 7 else 13)),
              st.one_of(st.none(), st.integers(0, 3000)), st.one_of(st.none(), st.integers(0, 3000))),
    min_size=1, max_size=40,
)


def _frame(spark, data, repeat_first=True):
    seen, rows = set(), []
    for m, t, g0, g1 in data:
        if (m, t) in seen:
            continue  # one row per (match, tick), as the feed promises
        seen.add((m, t))
        rows.append(tick(m, t, gold_t_0=g0, gold_t_1=g1, lh_t_0=g0, xp_t_1=g1))
    if repeat_first:
        rows.append(rows[0])
    return table(spark, "player_time", rows), rows


@SETTINGS
@given(timelines)
def test_previous_tick_split_into_blocks_equals_plain_lag(spark, data):
    df, rows = _frame(spark, data, repeat_first=False)
    # Blocks of two minutes force most previous ticks to come from earlier blocks.
    got = timeline.with_previous_tick(df, ["gold_t_0", "gold_t_1"], block_seconds=120)
    got = {(r["match_id"], r["times"]): (r["prev_gold_t_0"], r["prev_gold_t_1"]) for r in got.collect()}
    pdf = pd.DataFrame(rows).sort_values(["match_id", "times"])
    for m, grp in pdf.groupby("match_id"):
        prev = (None, None)
        for _, r in grp.iterrows():
            exp = tuple(None if pd.isna(v) else int(v) for v in prev)
            assert got[(m, r["times"])] == exp
            prev = (r.get("gold_t_0"), r.get("gold_t_1"))


@SETTINGS
@given(timelines)
def test_peaks_ignore_rows_after_horizon_and_repeats(spark, data):
    df, rows = _frame(spark, data)
    base = {r["match_id"]: tuple(r) for r in timeline.peak_stats(df, 600).collect()}
    changed = [dict(r, gold_t_0=99999) if r["times"] > 600 else r for r in rows]
    again = {r["match_id"]: tuple(r) for r in
             timeline.peak_stats(table(spark, "player_time", changed).repartition(3), 600).collect()}
    assert base == again


@SETTINGS
@given(timelines)
def test_peaks_by_horizon_grow_and_end_at_peak_stats(spark, data):
    df, _ = _frame(spark, data)
    by_h = timeline.peaks_by_horizon(df).where(F.col("player_slot") == 0).collect()
    final = {r["match_id"]: r["gold_t_0"] for r in timeline.peak_stats(df).collect()}
    series = {}
    for r in sorted(by_h, key=lambda r: (r["match_id"], r["horizon"])):
        prev = series.get(r["match_id"])
        if prev is not None and r["max_gold"] is not None and prev is not None:
            assert r["max_gold"] >= prev
        series[r["match_id"]] = r["max_gold"] if r["max_gold"] is not None else prev
        if r["horizon"] == 600:
            assert r["max_gold"] == final.get(r["match_id"])


def test_gold_deltas_never_cross_matches(spark):
    df = table(spark, "player_time", [tick(1, 0, gold_t_0=10), tick(2, 60, gold_t_0=50),
                                      tick(2, 120, gold_t_0=40)])
    got = sorted(tuple(r) for r in timeline.gold_deltas(df).collect())
    assert got == [(1, 0, 0, 10, None), (2, 0, 60, 50, None), (2, 0, 120, 40, -10)]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(20, 400), st.integers(2, 10), st.integers(0, 5))
def test_stratified_folds_are_balanced_and_stable(spark, n, k, seed):
    lab = spark.createDataFrame([(i * 7 + 3, int(i % 3 == 0)) for i in range(n)],
                                "match_id long, label int")
    folds = models.stratified_folds(lab, k, seed, buckets=4)
    sizes = folds.join(lab, "match_id").groupBy("label", "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r["label"] == label]
        total = sum(1 for i in range(n) if int(i % 3 == 0) == label)
        full = counts + [0] * (min(k, total) - len(counts))
        assert max(full) - min(full) <= 1
    again = models.stratified_folds(lab.repartition(5).orderBy(F.rand(1)), k, seed, buckets=4)
    assert sorted(map(tuple, folds.collect())) == sorted(map(tuple, again.collect()))


def test_split_depends_only_on_id_and_seed(spark):
    lab = spark.createDataFrame([(i, i % 2) for i in range(20000)], "match_id long, label int")
    a = models.train_test_split(lab, 7)
    share = a.where(F.col("part") == "test").count() / 20000
    assert 0.19 <= share <= 0.21
    b = models.train_test_split(lab.where(F.col("match_id") < 5000).repartition(3), 7)
    joined = a.join(b, "match_id").where(a["part"] != b["part"])
    assert joined.count() == 0


def test_timeline_long_count_law(spark):
    df = table(spark, "player_time", [tick(1, 0, gold_t_0=1, lh_t_129=2), tick(1, 60)])
    long = timeline.timeline_long(df)
    assert sorted((r["times"], r["player_slot"]) for r in long.collect()) == [(0, 0), (0, 129)]
    assert set(SLOTS) >= {r["player_slot"] for r in long.collect()}


def test_pick_flags_never_exceed_side_size(spark, data_dir):
    from matchlens.plans import reports
    from matchlens.sources.tables import MatchTables

    sel = reports.hero_selection(spark, data_dir)
    sizes = MatchTables(spark, data_dir).players.groupBy("match_id").agg(
        F.count(F.when(F.col("player_slot") < 50, 1)).alias("r"),
        F.count(F.when(F.col("player_slot") >= 50, 1)).alias("d"),
    )
    total = lambda c: F.aggregate(c, F.lit(0), lambda a, x: a + x)
    bad = sel.join(sizes, "match_id", "left").where(
        (total(F.col("radiant_picks")) > F.coalesce(F.col("r"), F.lit(0)))
        | (total(F.col("dire_picks")) > F.coalesce(F.col("d"), F.lit(0)))
    )
    assert bad.count() == 0
    assert sel.select(F.size("radiant_picks").alias("n")).distinct().collect()[0]["n"] == 112
