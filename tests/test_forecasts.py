"""Forecasts keep to what is known before a match; draft advice equals trying every exchange."""

import datetime as dt
import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from matchlens.functions.names import NUM_HEROES
from matchlens.operators import people
from matchlens.plans import forecasts
from tests.helpers import T0, write_tables


def season(matches=120, flip=()):
    """Made-up matches, one per hour with every fourth at the same time as the one before, and their players."""
    rng = np.random.default_rng(8)
    games, players = [], []
    for m in range(matches):
        accounts = rng.choice(np.arange(1, 41), 10, replace=False)
        won = bool(accounts[:5].sum() + rng.normal(0, 10) > accounts[5:].sum()) != (m in flip)
        games.append({"match_id": m, "start_time": T0 + dt.timedelta(hours=m - (m % 4 == 3)), "radiant_win": won,
                      "ingested_at": T0 + dt.timedelta(days=90)})
        heroes = rng.choice([h for h in range(1, 114) if h != 24], 10, replace=False)
        players += [{"match_id": m, "account_id": int(a) if a % 5 else 0, "hero_id": int(h), "player_slot": i if i < 5 else 123 + i,
                     "gold_per_min": 300 + int(a)} for i, (a, h) in enumerate(zip(accounts, heroes))]
    return {"games": games, "players": players}


def forecast(spark, folder, **changes):
    write_tables(spark, folder, season(**changes))
    return {r["match_id"]: (round(r["probability"], 9), r["prediction"]) for r in forecasts.pregame_forecast(spark, folder).collect()}


def test_later_results_never_change_a_forecast(spark, scratch):
    plain = forecast(spark, f"{scratch}/plain")
    assert sorted(plain) == list(range(96, 120))
    changed = forecast(spark, f"{scratch}/changed", flip=(110, 115))
    # Match 111 starts with 110, so neither sees the other's result.
    assert all(changed[m] == plain[m] for m in range(96, 112))
    assert any(changed[m] != plain[m] for m in range(112, 120))


def test_form_of_an_account_with_two_slots(spark):
    rows = [(1, 0, 7, 100), (1, 128, 7, None), (2, 1, 7, 300), (3, 0, 7, 1), (4, 0, 7, 1), (2, 0, 0, 9)]
    at = {1: 0, 2: 5, 3: 5, 4: 200_000}
    players = spark.createDataFrame(rows, "match_id long, player_slot int, account_id long, gold_per_min int")
    results = spark.createDataFrame([(m, T0 + dt.timedelta(seconds=s), None if m == 3 else True) for m, s in at.items()],
                                    "match_id long, start_time timestamp, radiant_win boolean")
    found = {(r["match_id"], r["player_slot"]): tuple(r)[3:] for r in people.player_form(players, results).collect()}
    nothing = (0, 0, None, None)
    assert found == {(1, 0): nothing, (1, 128): nothing, (2, 1): (2, 1, 0.5, 50.0), (3, 0): (2, 1, 0.5, 50.0),
                     (4, 0): (3, 2, 2 / 3, 400 / 3)}


def test_best_exchange_equals_trying_all(spark):
    rng = np.random.default_rng(9)
    weights, base = rng.normal(size=2 * NUM_HEROES).tolist(), 0.3
    drafts = {m: [sorted(int(h) for h in side) for side in np.split(rng.choice(np.arange(1, NUM_HEROES + 1), 10, replace=False), [m % 6])]
              for m in range(30)}
    rows = spark.createDataFrame([(m, *sides) for m, sides in drafts.items()], "match_id long, radiant array<int>, dire array<int>")

    def chance(radiant, dire):
        odds = base + sum(weights[h - 1] for h in radiant) + sum(weights[NUM_HEROES + h - 1] for h in dire)
        return 1 / (1 + math.exp(-odds))

    found = forecasts.best_exchanges(rows, weights, base).collect()
    assert len(found) == sum(bool(side) for sides in drafts.values() for side in sides)
    for row in found:
        radiant, dire = drafts[row["match_id"]]
        mine = radiant if row["side"] == "radiant" else dire
        value = (lambda heroes: chance(heroes, dire)) if row["side"] == "radiant" else (lambda heroes: 1 - chance(radiant, heroes))
        free = set(range(1, NUM_HEROES + 1)) - {*radiant, *dire}
        tried = {(out, new): value([h for h in mine if h != out] + [new]) for out, new in itertools.product(mine, free)}
        best = max(tried, key=tried.get)
        assert (row["hero_out"], row["hero_in"]) == best
        assert math.isclose(row["best_probability"], tried[best]) and math.isclose(row["probability"], value(mine))


def test_draft_advice_covers_every_side(spark, data_dir):
    rows = forecasts.draft_advice(spark, data_dir)
    totals = rows.groupBy("match_id").agg(F.sum("probability").alias("p"), F.count(F.lit(1)).alias("n")).where("n = 2")
    assert totals.where(F.abs(F.col("p") - 1) > 1e-9).count() == 0 < totals.count()
    assert rows.where("hero_in is null or hero_out is null or hero_in = hero_out").count() == 0
