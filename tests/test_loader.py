"""Validating loader, schema checks and CSV round trip."""

import pytest

from matchlens.sources import csv, loader
from matchlens.sources.tables import SchemaMismatch, conform
from tests.helpers import T0, table, tick, write_tables


def test_quarantine_rules_and_count_law(spark, scratch):
    src = f"{scratch}/src"
    write_tables(spark, src, {
        "players": [
            {"match_id": 1, "player_slot": 0, "hero_id": 3, "account_id": 0},
            {"match_id": 1, "player_slot": 0, "hero_id": 3, "account_id": 0},
            {"match_id": 1, "player_slot": 7, "hero_id": 3, "account_id": 0},
            {"match_id": 1, "player_slot": 1, "hero_id": 114, "account_id": 0},
            {"match_id": 1, "player_slot": 2, "hero_id": 5, "account_id": None},
        ],
        "player_time": [tick(1, 0), tick(1, -60)],
        "teamfights": [{"match_id": 1, "start": 100, "end": 90, "last_death": 95, "deaths": 1}],
        "objectives": [{"match_id": 1, "time": 5, "subtype": "x", "slot": 10},
                       {"match_id": 1, "time": 5, "subtype": "x", "slot": None}],
    })
    report = loader.load_match_tables(spark, src, f"{scratch}/out",
                                      ["players", "player_time", "teamfights", "objectives"])
    got = {r["table_name"]: tuple(r)[1:] for r in report.collect()}
    assert got["players"] == (5, 1, 3, 1)
    assert got["player_time"] == (2, 1, 1, 0)
    assert got["teamfights"] == (1, 0, 1, 0)
    assert got["objectives"] == (2, 1, 1, 0)
    for name, (read, written, bad, dup) in got.items():
        assert read == written + bad + dup
    rules = {r["broken_rule"] for r in spark.read.parquet(f"{scratch}/out/quarantine/players").collect()}
    assert rules == {"player_slot outside 0..4 and 128..132", "hero_id outside 0..113",
                     "account_id is null"}


def test_schema_mismatch_fails(spark):
    df = spark.createDataFrame([(1, "x")], "match_id long, times string")
    with pytest.raises(SchemaMismatch):
        conform(df, "player_time")


def test_csv_round_trip_binds_by_name(spark, scratch):
    games = table(spark, "games", [
        {"match_id": 1, "start_time": T0, "radiant_win": True, "game_mode": 2, "cluster": 3,
         "ingested_at": T0},
        {"match_id": 2, "start_time": T0, "radiant_win": None, "game_mode": 2, "cluster": 3,
         "ingested_at": T0},
    ])
    csv.write_csv_table(games.select(*reversed(games.columns)), f"{scratch}/games_csv")
    back = csv.read_csv_table(spark, f"{scratch}/games_csv", "games")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, games.collect()))
    assert back.schema == games.schema
