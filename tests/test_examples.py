"""Worked examples at the boundaries of each operator, on small built tables."""

import math

import pytest

from matchlens.functions.names import clean_name, corrected_hero_id, name_slug, url_slug
from matchlens.operators import fights, games, heroes, objectives, pages, players, roles, timeline
from tests.helpers import T0, table, tick


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_remap_hero_ids_closes_the_gap(spark):
    df = spark.createDataFrame([(0,), (23,), (24,), (25,), (112,), (113,)], "hero_id int")
    got = [r[0] for r in df.select(corrected_hero_id("hero_id")).collect()]
    assert got == [0, 23, None, 24, 111, 112]


def test_assign_team_splits_at_slot_50(spark):
    ps = table(spark, "players", [
        {"match_id": 1, "player_slot": s, "account_id": 0, "hero_id": 1} for s in (0, 49, 50, 128)
    ])
    got = rows(players.assign_team(ps).select("player_slot", "radiant_player"), "player_slot")
    assert got == [(0, True), (49, True), (50, False), (128, False)]


def test_hero_selection_ignores_zero_and_keeps_repeats_at_one(spark):
    ps = table(spark, "players", [
        {"match_id": 1, "player_slot": 0, "hero_id": 1, "account_id": 0},
        {"match_id": 1, "player_slot": 1, "hero_id": 3, "account_id": 0},
        {"match_id": 1, "player_slot": 2, "hero_id": 3, "account_id": 0},
        {"match_id": 1, "player_slot": 128, "hero_id": 2, "account_id": 0},
        {"match_id": 1, "player_slot": 129, "hero_id": 0, "account_id": 0},
    ])
    spine = spark.createDataFrame([(1,), (2,)], "match_id long")
    got = {r["match_id"]: (r["radiant_picks"], r["dire_picks"])
           for r in players.hero_selection(spine, ps, num_heroes=3).collect()}
    assert got[1] == ([1, 0, 1], [0, 1, 0])
    assert got[2] == ([0, 0, 0], [0, 0, 0])


def test_horizon_is_inclusive_and_peak_is_not_last_value(spark):
    pt = table(spark, "player_time", [
        tick(1, 540, gold_t_0=900), tick(1, 600, gold_t_0=850), tick(1, 660, gold_t_0=2000),
    ])
    assert timeline.horizon_slice(pt).count() == 2
    assert timeline.peak_stats(pt).collect()[0]["gold_t_0"] == 900


def test_gold_growth_drops_ticks_where_slot_zero_loses_gold(spark):
    pt = table(spark, "player_time", [
        tick(1, 0, gold_t_0=0, gold_t_1=0), tick(1, 60, gold_t_0=150, gold_t_1=200),
        tick(1, 120, gold_t_0=100, gold_t_1=500), tick(1, 180, gold_t_0=400, gold_t_1=450),
    ])
    r = timeline.gold_growth(pt).collect()[0]
    assert r["gold_t_0_mean"] == pytest.approx(125.0)
    assert r["gold_t_0_std"] == pytest.approx(106.066017, abs=1e-6)
    assert r["gold_t_1_mean"] == pytest.approx(-25.0)
    assert r["gold_t_1_std"] == pytest.approx(176.776695, abs=1e-6)


def test_fight_counts_bound_is_strict(spark):
    tf = table(spark, "teamfights", [
        {"match_id": 1, "start": 250, "end": 300, "last_death": 290, "deaths": 1},
        {"match_id": 1, "start": 550, "end": 599, "last_death": 590, "deaths": 1},
        {"match_id": 1, "start": 580, "end": 600, "last_death": 590, "deaths": 1},
        {"match_id": 1, "start": None, "end": 100, "last_death": 90, "deaths": 1},
    ])
    spine = spark.createDataFrame([(1,), (2,)], "match_id long")
    assert rows(fights.fight_counts(spine, tf), "match_id") == [(1, 2), (2, 0)]


def test_fight_deaths_use_the_first_ten_rows_per_counted_fight(spark):
    tfp = table(spark, "teamfights_players", [
        {"match_id": 1, "row_seq": 10 * f + i, "player_slot": i if i < 5 else i + 123,
         "deaths": d}
        for f, per_side in enumerate(((2, 1), (4, 4)))
        for i, d in enumerate([per_side[0]] + [0] * 4 + [per_side[1]] + [0] * 4)
    ])
    counts = spark.createDataFrame([(1, 1)], "match_id long, fights long")
    spine = spark.createDataFrame([(1,), (2,)], "match_id long")
    got = rows(fights.fight_deaths(spine, fights.early_fight_rows(tfp, counts)), "match_id")
    assert got == [(1, 2, 1), (2, 0, 0)]


def test_first_blood_flags(spark):
    obj = table(spark, "objectives", [
        {"match_id": 1, "time": 600, "subtype": "CHAT_MESSAGE_FIRSTBLOOD", "slot": 4},
        {"match_id": 2, "time": 10, "subtype": "CHAT_MESSAGE_FIRSTBLOOD", "slot": 5},
        {"match_id": 3, "time": 601, "subtype": "CHAT_MESSAGE_FIRSTBLOOD", "slot": 0},
        # An older parser's spelling does not count.
        {"match_id": 4, "time": 5, "subtype": " chat_message_firstblood", "slot": 0},
        # Negative times count; ties on time go to the smaller slot.
        {"match_id": 5, "time": -3, "subtype": "CHAT_MESSAGE_FIRSTBLOOD", "slot": 7},
        {"match_id": 5, "time": -3, "subtype": "CHAT_MESSAGE_FIRSTBLOOD", "slot": 2},
    ])
    spine = spark.createDataFrame([(i,) for i in range(1, 6)], "match_id long")
    flags = rows(objectives.first_blood_flags(spine, objectives.first_blood(obj)), "match_id")
    assert flags == [(1, 1, 0), (2, 0, 1), (3, 0, 0), (4, 0, 0), (5, 1, 0)]


def test_role_paragraph_with_inner_tags(spark):
    hp = spark.createDataFrame(
        [("http://h/hero/A/", '<p id="heroBioRoles"><span>Melee</span> - Carry - Nuker</p>', T0)],
        "url string, html string, fetched_at timestamp",
    )
    by = pages.page_roles(hp).collect()[0]["roles"]
    assert by == ["Melee", "Carry", "Nuker"]
    rbh = spark.createDataFrame([("A", 1, by)], "slug string, hero_id int, roles array<string>")
    m = rows(pages.role_matrix(rbh, ["Carry", "Support"]), "role")
    assert m == [(1, "Carry", 1), (1, "Support", 0)]


def test_page_links_need_the_exact_class(spark):
    html = (
        '<a class="x heroPickerIconLink" href="http://h/hero/A/">'
        "<a href='http://h/hero/B/' class='heroPickerIconLink'>"
        '<a class="heroPickerIconLinkX" href="http://h/no/">'
        '<a class="heroPickerIconLink">'
    )
    hp = spark.createDataFrame([("http://h/", html, T0)], "url string, html string, fetched_at timestamp")
    links = sorted(r["link"] for r in pages.page_links(hp).collect())
    assert links == ["http://h/hero/A/", "http://h/hero/B/"]


def test_names_and_slugs(spark):
    df = spark.createDataFrame([("  Old  Man's Axe ",), ("http://x/hero/Abc/",), ("a/b",), ("x",)], "s string")
    r = df.select(clean_name("s").alias("c"), name_slug("s").alias("g"), url_slug("s").alias("u")).collect()
    assert (r[0]["c"], r[0]["g"]) == ("Old_Man's_Axe", "Old_Mans_Axe")
    assert [x["u"] for x in r[1:]] == ["Abc", "a", None]


def test_primary_role_tie_goes_to_first_column(spark):
    attrs = table(spark, "hero_attributes", [
        {"hero_id": 1, "carry": 0.5, "hard_support": 0.0, "farm_support": 0.0, "offlane": 0.0, "mid": 0.5},
        {"hero_id": 2, "carry": 0.1, "hard_support": 0.2, "farm_support": 0.2, "offlane": 0.0, "mid": 0.5},
    ])
    assert rows(roles.primary_role(attrs), "hero_id") == [(1, "carry"), (2, "mid")]


def test_support_carry_ratio_values(spark):
    binary = spark.createDataFrame(
        [(1, "Support", 2, 2), (1, "Carry", 0, 1)],
        "match_id long, role string, radiant_count long, dire_count long",
    )
    spine = spark.createDataFrame([(1,), (2,)], "match_id long")
    got = rows(roles.support_carry_ratio(binary, spine), "match_id")
    assert got[0][1] == pytest.approx(200.0) and got[0][2] == pytest.approx(1.980198, abs=1e-6)
    assert got[1][1:] == (0.0, 0.0)


def test_pairwise_interactions_without_squares(spark):
    df = spark.createDataFrame([(1, 2.0, 3.0, 5.0)], "match_id long, a double, b double, c double")
    got = rows(roles.pairwise_interactions(df, ["a", "b", "c"]).select("name", "product"), "name")
    assert got == [("a-x-b", 6.0), ("a-x-c", 10.0), ("b-x-c", 15.0)]


def test_role_stacking_does_not_merge_support_roles(spark):
    pr = spark.createDataFrame(
        [(1, True, "mid")] * 3 + [(1, False, "hard_support")] * 2 + [(1, False, "farm_support")] * 2
        + [(1, False, "carry"), (1, False, None)],
        "match_id long, radiant_player boolean, role string",
    )
    spine = spark.createDataFrame([(1,), (2,)], "match_id long")
    assert rows(roles.role_stacking(spine, pr), "match_id") == [(1, 1, 0), (2, 0, 0)]


def test_gold_vs_match_mean(spark):
    ps = table(spark, "players", [
        {"match_id": 1, "player_slot": s, "hero_id": 1, "account_id": 0} for s in (0, 1, 128)
    ])
    gl = spark.createDataFrame([(1, 0, 100), (1, 1, 200), (1, 128, 600)],
                               "match_id long, player_slot int, max_gold int")
    got = [r["max_gold_diff_from_match_mean"] for r in
           roles.gold_vs_match_mean(ps, gl).orderBy("player_slot").collect()]
    assert got == pytest.approx([-200.0, -100.0, 300.0])


def _role_gold(spark, data):
    return spark.createDataFrame(data, "match_id long, radiant_player boolean, role string, max_gold int")


def test_carry_and_gold_leads(spark):
    rg = _role_gold(spark, [
        (1, True, "carry", 900), (1, False, "carry", 800),
        (2, True, "carry", 800), (2, False, "carry", 800),
        (3, True, "carry", 900), (3, False, "mid", 950),
    ])
    assert rows(roles.carry_lead(rg), "match_id") == [(1, 1, 1, 0), (2, 0, 0, 1), (3, -1, 0, 0)]
    assert rows(roles.gold_lead(rg), "match_id") == [(1, 1), (2, 0), (3, 0)]


def test_lead_interactions_md_and_md_dire(spark):
    gold = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "match_id long, max_gold_comparison int")
    carry = spark.createDataFrame([(1, 0, 0, 1), (2, 0, 0, 1), (3, 1, 1, 0)],
                                  "match_id long, carry_status int, radiant_lead int, dire_lead int")
    got = rows(roles.lead_interactions(gold, carry), "match_id")
    assert got == [(1, 0, 1, 0), (2, 0, 0, 1), (3, None, None, None)]


def test_latest_record_wins_whatever_the_order(spark):
    g = table(spark, "games", [
        {"match_id": 1, "radiant_win": True, "ingested_at": T0, "positive_votes": 1},
        {"match_id": 1, "radiant_win": None, "ingested_at": T0.replace(day=3), "positive_votes": 3},
        {"match_id": 1, "radiant_win": False, "ingested_at": T0.replace(day=2), "positive_votes": 2},
        {"match_id": 2, "radiant_win": True, "ingested_at": T0},
        {"match_id": 2, "radiant_win": True, "ingested_at": T0},
    ])
    latest = games.latest_records(g)
    assert rows(latest.select("match_id", "positive_votes"), "match_id") == [(1, 3), (2, None)]
    # The latest record of match 1 has no outcome, so it has no label.
    assert rows(games.labels(latest), "match_id") == [(2, 1)]


def test_validate_players_counts(spark):
    ps = table(spark, "players", [
        {"match_id": 1, "player_slot": 0, "hero_id": 5, "account_id": 0},
        {"match_id": 1, "player_slot": 0, "hero_id": 5, "account_id": 0},
        {"match_id": 1, "player_slot": 1, "hero_id": 5, "account_id": 7},
        {"match_id": 1, "player_slot": 2, "hero_id": 0, "account_id": 8},
        {"match_id": 1, "player_slot": 128, "hero_id": 5, "account_id": 9},
    ])
    hs = table(spark, "heroes", [{"hero_id": 5, "name": "n", "localized_name": "N"}])
    got = rows(players.validate_players(ps, hs))
    assert got == [(1, 3, 1, 1, 1, 1, 1)]


def test_hero_pairs_and_matchups(spark):
    labelled = spark.createDataFrame([(1, 1)], "match_id long, label int")
    ps = table(spark, "players", [
        {"match_id": 1, "player_slot": 0, "hero_id": 3, "account_id": 0},
        {"match_id": 1, "player_slot": 1, "hero_id": 1, "account_id": 0},
        {"match_id": 1, "player_slot": 128, "hero_id": 2, "account_id": 0},
    ])
    syn = rows(heroes.hero_pair_synergy(labelled, ps).select("hero_a", "hero_b", "matches", "wins"))
    assert syn == [(1, 3, 1, 1)]
    mu = rows(heroes.hero_matchups(labelled, ps).select("hero_id", "enemy_hero_id", "wins"),
              "hero_id", "enemy_hero_id")
    assert mu == [(1, 2, 1), (2, 1, 0), (2, 3, 0), (3, 2, 1)]


def test_gold_lead_curve_nulls(spark):
    pt = table(spark, "player_time", [tick(1, 0, gold_t_0=5, gold_t_1=6), tick(1, 60, gold_t_128=4)])
    got = rows(timeline.gold_lead_curve(pt), "times")
    assert got == [(1, 0, 11, None, None), (1, 60, None, 4, None)]


def test_label_balance_shares_sum_to_one(spark):
    labelled = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "match_id long, label int")
    got = {r["radiant_win"]: (r["matches"], r["share"]) for r in games.label_balance(labelled).collect()}
    assert got[True][0] == 2 and math.isclose(got[True][1] + got[False][1], 1.0)


def test_timeline_checks_and_review_rows(spark):
    pt = table(spark, "player_time", [
        tick(1, 0, lh_t_0=5, xp_t_0=10), tick(1, 60, lh_t_0=4, xp_t_0=20),
        tick(1, 60, lh_t_0=4, xp_t_0=20), tick(1, 130, lh_t_0=6, xp_t_0=15),
        tick(2, 0, gold_t_1=1), tick(2, 45, gold_t_1=2), tick(2, 90, gold_t_1=3),
    ])
    report = {r["match_id"]: tuple(r)[1:] for r in timeline.validate_player_time(pt, block_seconds=60).collect()}
    # ticks, repeats, empty slots, lh drops, xp drops, off-grid ticks (last excluded), last time
    assert report[1] == (3, 1, 9, 1, 1, 0, 130)
    assert report[2] == (3, 0, 9, 0, 0, 1, 90)
    flagged = timeline.rows_with_counter_drops(pt, timeline.validate_player_time(pt))
    assert {r["match_id"] for r in flagged.collect()} == {1}
    assert flagged.count() == 4
