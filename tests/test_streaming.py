"""Streaming jobs: late and repeated rows, restarts from saved progress."""

import datetime as dt

from pyspark.sql import functions as F

from matchlens.operators import games, objectives, timeline
from matchlens.plans.reports import labelled_matches
from matchlens.sources.tables import MatchTables
from matchlens.streaming import jobs, live
from tests.conftest import data_root
from tests.helpers import T0, table, tick, write_tables


def _drop(spark, folder, name, rows, part):
    table(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}/part{part}")


def _as_set(df):
    return sorted(tuple(r) for r in df.collect())


def test_peak_stream_survives_restart_and_late_ticks(spark, scratch):
    src = f"{scratch}/src"
    paths = jobs.StreamPaths(f"{scratch}/ck", f"{scratch}/out")
    first = [tick(1, 0, gold_t_0=10), tick(1, 60, gold_t_0=500), tick(2, 0, xp_t_132=7)]
    _drop(spark, src, "player_time", first, 0)
    jobs.streaming_peak_stats(spark, f"{src}/player_time/*", paths, file_name=None)
    # A late early tick, a repeat and a tick past the horizon arrive after the restart.
    later = [tick(1, 30, gold_t_0=900), tick(1, 60, gold_t_0=500), tick(1, 660, gold_t_0=5000),
             tick(3, 600, lh_t_1=4)]
    _drop(spark, src, "player_time", later, 1)
    got = jobs.streaming_peak_stats(spark, f"{src}/player_time/*", paths, file_name=None)
    expected = timeline.peak_stats(table(spark, "player_time", first + later))
    assert _as_set(got) == _as_set(expected)
    # Running again with nothing new leaves the table unchanged.
    again = jobs.streaming_peak_stats(spark, f"{src}/player_time/*", paths, file_name=None)
    assert _as_set(again) == _as_set(expected)


def test_first_blood_stream_takes_a_late_earlier_event(spark, scratch):
    src = f"{scratch}/src"
    paths = jobs.StreamPaths(f"{scratch}/ck", f"{scratch}/out")
    fb = "CHAT_MESSAGE_FIRSTBLOOD"
    first = [{"match_id": 1, "time": 300, "subtype": fb, "slot": 7}]
    _drop(spark, src, "objectives", first, 0)
    jobs.streaming_first_blood(spark, f"{src}/objectives/*", paths, file_name=None)
    later = [{"match_id": 1, "time": 120, "subtype": fb, "slot": 2},
             {"match_id": 1, "time": 120, "subtype": fb, "slot": 2},
             {"match_id": 2, "time": 700, "subtype": fb, "slot": 1}]
    _drop(spark, src, "objectives", later, 1)
    got = jobs.streaming_first_blood(spark, f"{src}/objectives/*", paths, file_name=None)
    assert _as_set(got) == [(1, 120, 2, 1)]
    assert _as_set(got) == _as_set(objectives.first_blood(table(spark, "objectives", first + later)))


def test_games_stream_ignores_older_records_arriving_late(spark, scratch):
    src = f"{scratch}/src"
    paths = jobs.StreamPaths(f"{scratch}/ck", f"{scratch}/out")
    newer = [{"match_id": 1, "radiant_win": False, "ingested_at": T0 + dt.timedelta(days=4),
              "start_time": T0, "game_mode": 1, "cluster": 1}]
    _drop(spark, src, "games", newer, 0)
    jobs.streaming_games_upsert(spark, f"{src}/games/*", paths, file_name=None)
    older = [{"match_id": 1, "radiant_win": True, "ingested_at": T0, "start_time": T0,
              "game_mode": 1, "cluster": 1}] * 2
    _drop(spark, src, "games", older, 1)
    got = jobs.streaming_games_upsert(spark, f"{src}/games/*", paths, file_name=None)
    assert [r["radiant_win"] for r in got.collect()] == [False]
    batch = games.latest_records(table(spark, "games", newer + older))
    assert _as_set(got) == _as_set(batch)
    assert got.where(F.col("match_id") == 1).count() == 1


def test_live_probabilities_of_a_stream_equal_those_of_its_table(spark, data_dir, scratch):
    t = MatchTables(spark, data_dir)
    model = live.fit_live_model(t.raw("player_time"), labelled_matches(t))
    src = f"{scratch}/src"
    _drop(spark, src, "player_time", [tick(1, 900, gold_t_0=100), tick(1, 60)], 0)
    _drop(spark, src, "player_time", [tick(1, 90_000, gold_t_128=30), tick(2, 0), tick(2, 0)], 1)
    query = (live.live_probabilities(jobs.read_stream(spark, f"{src}/player_time/*", "player_time"), model)
             .writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = lambda df: sorted(map(tuple, df.collect()))
    got = rows(spark.read.parquet(f"{scratch}/out"))
    assert got == rows(live.live_probabilities(spark.read.parquet(f"{src}/player_time/*"), model))
    assert len(got) == 5 and all(0.0 <= p <= 1.0 for *_, p in got)


def test_live_probabilities_beat_the_base_rate_on_unseen_matches(spark):
    """In every period, the log loss on matches kept out of the fit is below that of a constant guess."""
    t = MatchTables(spark, str(data_root() / "sf0.1"))
    unseen = F.crc32(F.col("match_id").cast("string").cast("binary")) % 3 == 0
    ticks, labelled = t.raw("player_time"), labelled_matches(t)
    model = live.fit_live_model(ticks, labelled.where(~unseen))
    rate = labelled.where(~unseen).agg(F.avg(F.col("label").cast("double"))).first()[0]
    loss = lambda p: -F.log(F.when(F.col("label").cast("int") == 1, p).otherwise(1 - p))
    period = F.least(F.floor(F.col("times") / live.PERIOD_SECONDS), F.lit(live.PERIODS - 1)).alias("period")
    per_match = live.live_probabilities(ticks.where(unseen), model).join(labelled, "match_id").groupBy(
        "match_id", period).agg(F.avg(loss(F.col("probability"))).alias("model"), F.avg(loss(F.lit(rate))).alias("base"))
    periods = per_match.groupBy("period").agg(F.avg("model").alias("model"), F.avg("base").alias("base")).orderBy("period").collect()
    print(periods)
    assert len(periods) == live.PERIODS and all(r["model"] < r["base"] for r in periods)


def _in_parts(spark, folder, name, rows):
    """Write a table as a folder of several files."""
    table(spark, name, rows).repartition(2).write.parquet(f"{folder}/{name}.parquet")


def test_live_probabilities_of_a_table_in_several_files(spark, scratch):
    games_rows = [{"match_id": m, "radiant_win": m % 2 == 0, "ingested_at": T0} for m in range(8)]
    ticks = [tick(m, 60, gold_t_0=100 * (m % 2), gold_t_128=50) for m in range(8)]
    write_tables(spark, scratch, {"games": games_rows})
    _in_parts(spark, scratch, "player_time", ticks)
    got = live.live_win_probability(spark, scratch, out_dir=f"{scratch}/out")
    assert sorted(r["match_id"] for r in got.collect()) == list(range(8))


def test_first_blood_stream_reads_a_table_in_several_files(spark, scratch):
    rows = [{"match_id": m, "time": 100 + m, "subtype": "CHAT_MESSAGE_FIRSTBLOOD", "slot": m} for m in range(8)]
    _in_parts(spark, scratch, "objectives", rows)
    got = jobs.streaming_first_blood(spark, scratch)
    assert _as_set(got) == _as_set(objectives.first_blood(table(spark, "objectives", rows)))


def test_games_stream_reads_a_table_in_several_files(spark, scratch):
    rows = [{"match_id": m % 5, "radiant_win": m < 5, "ingested_at": T0 + dt.timedelta(days=m), "start_time": T0,
             "game_mode": 1, "cluster": 1} for m in range(8)]
    _in_parts(spark, scratch, "games", rows)
    assert _as_set(jobs.streaming_games_upsert(spark, scratch)) == _as_set(games.latest_records(table(spark, "games", rows)))


def test_peak_stream_reads_a_table_in_several_files(spark, scratch):
    rows = [tick(m % 5, 60 * m, gold_t_0=m) for m in range(8)]
    _in_parts(spark, scratch, "player_time", rows)
    got = jobs.streaming_peak_stats(spark, scratch)
    assert _as_set(got) == _as_set(timeline.peak_stats(table(spark, "player_time", rows)))
