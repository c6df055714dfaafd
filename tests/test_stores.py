"""Written tables: the match-table merge keeps the latest record whatever the arrival order."""

import datetime as dt

from matchlens.operators import games
from matchlens.plans import stores
from tests.helpers import T0, table


def _records(spark, rows):
    base = {"start_time": T0, "game_mode": 1, "cluster": 1}
    return table(spark, "games", [dict(base, **r) for r in rows])


def test_merge_keeps_latest_record_across_loads(spark, scratch):
    day = dt.timedelta(days=1)
    newer = [{"match_id": 1, "radiant_win": False, "ingested_at": T0 + 2 * day},
             {"match_id": 2, "radiant_win": True, "ingested_at": T0}]
    older = [{"match_id": 1, "radiant_win": True, "ingested_at": T0},
             {"match_id": 1, "radiant_win": True, "ingested_at": T0},
             {"match_id": 3, "radiant_win": None, "ingested_at": T0 + day}]
    path = f"{scratch}/matches"
    stores.merge_latest_records(spark, path, _records(spark, newer))
    stores.merge_latest_records(spark, path, _records(spark, older))
    got = spark.read.parquet(path).drop("bucket")
    expected = games.latest_records(_records(spark, newer + older))
    cols = expected.columns
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() == 3


def test_rebuilding_a_horizon_replaces_only_its_rows(spark, odd_dir):
    import pytest
    from pyspark.sql import functions as F

    if odd_dir is None:
        pytest.skip("odd folder not present")
    first = {r["horizon"]: r["matches"] for r in stores.match_feature_store(spark, odd_dir, [60, 120]).collect()}
    again = {r["horizon"]: r["matches"] for r in stores.match_feature_store(spark, odd_dir, [60]).collect()}
    assert again[60] == first[60]
    stored = spark.read.parquet(stores.store_dir(spark, "match_features", odd_dir))
    counts = {r["horizon"]: r["count"] for r in stored.groupBy("horizon").count().collect()}
    assert counts[60] == first[60] and counts[120] == first[120]
    a = stores.horizon_slice_export(spark, odd_dir).agg(F.sum("ticks")).collect()[0][0]
    b = stores.horizon_slice_export(spark, odd_dir).agg(F.sum("ticks")).collect()[0][0]
    assert a == b
