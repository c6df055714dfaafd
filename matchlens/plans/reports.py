"""Batch jobs over the match tables of one data folder.

Every function takes ``(spark, data_dir)``, reads the tables it needs with
their declared schemas and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators import fights, games, heroes, objectives, pages, players, roles, timeline
from matchlens.sources.tables import MatchTables, distinct_rows


def _t(spark: SparkSession, data_dir: str) -> MatchTables:
    return MatchTables(spark, data_dir)


def latest_games(t: MatchTables) -> DataFrame:
    return games.latest_records(t.games)


def labelled_matches(t: MatchTables) -> DataFrame:
    return games.latest_labels(t.games)


def spine(t: MatchTables) -> DataFrame:
    return games.match_spine(t.games)


# --- match records -------------------------------------------------------------

def games_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per match: corrections replace older versions, repeats vanish."""
    return latest_games(_t(spark, data_dir))


def match_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training target per match from its latest record."""
    return labelled_matches(_t(spark, data_dir))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of Radiant wins and losses among labelled matches."""
    return games.label_balance(labelled_matches(_t(spark, data_dir)))


# --- players -------------------------------------------------------------------

def players_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct player rows with missing statistics filled with zero."""
    return players.players_clean(_t(spark, data_dir).players)


def assign_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct player with its side."""
    return players.assign_team(_t(spark, data_dir).picks)


def remap_hero_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw hero ids mapped to the corrected 1..112 numbering."""
    t = _t(spark, data_dir)
    return players.remap_hero_ids(t.raw("players"), t.heroes)


def validate_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster quality report per match."""
    t = _t(spark, data_dir)
    return players.validate_players(t.raw("players"), t.heroes)


def games_per_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct matches per known account."""
    return players.games_per_player(_t(spark, data_dir).raw("players"))


def hero_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot hero picks per match and side."""
    t = _t(spark, data_dir)
    return players.hero_selection(spine(t), t.raw("players"))


# --- timeline --------------------------------------------------------------------

def horizon_slice(spark: SparkSession, data_dir: str, horizon: int = 600) -> DataFrame:
    """Distinct timeline rows at or before the horizon."""
    return timeline.horizon_slice(_t(spark, data_dir).raw("player_time"), horizon)


def select_metric(spark: SparkSession, data_dir: str, metric: str = "gold") -> DataFrame:
    """One metric family of the distinct timeline rows."""
    return distinct_rows(timeline.select_metric(_t(spark, data_dir).raw("player_time"), metric))


def timeline_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per match, slot and tick."""
    return timeline.timeline_long(_t(spark, data_dir).player_time)


def peak_stats(spark: SparkSession, data_dir: str, horizon: int = 600) -> DataFrame:
    """Peak gold, last hits and experience per slot up to the horizon, wide."""
    return timeline.peak_stats(_t(spark, data_dir).raw("player_time"), horizon)


def peaks_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peaks per match, slot and horizon 60..600 s in one pass."""
    return timeline.peaks_by_horizon(_t(spark, data_dir).raw("player_time"))


def player_gold_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak gold at ten minutes, one row per match and slot."""
    return timeline.player_gold_long(timeline.peak_stats(_t(spark, data_dir).raw("player_time")))


def sorted_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """First rows of the melted peak gold in (match_id, player_slot) order."""
    return timeline.sorted_preview(player_gold_long(spark, data_dir), ["match_id", "player_slot"], n)


def gold_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold change since the previous tick, per match, slot and tick."""
    return timeline.gold_deltas(_t(spark, data_dir).gold_ticks)


def gold_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and deviation of gold gain above idle income up to ten minutes."""
    t = _t(spark, data_dir)
    return timeline.gold_growth(timeline.horizon_slice(t.raw("player_time")))


def gold_lead_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team gold and Radiant lead at every tick."""
    return timeline.gold_lead_curve(_t(spark, data_dir).gold_ticks)


def validate_player_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timeline quality report per match."""
    return timeline.validate_player_time(_t(spark, data_dir).raw("player_time"))


def gold_vs_match_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak gold at ten minutes against the match mean, per player."""
    t = _t(spark, data_dir)
    pgl = timeline.player_gold_long(timeline.peak_stats(t.raw("player_time")))
    return roles.gold_vs_match_mean(t.picks, pgl)


# --- fights and objectives ---------------------------------------------------------

def fight_counts(spark: SparkSession, data_dir: str, horizon: int = 600) -> DataFrame:
    """Fights ended before the horizon per match, 0 without any."""
    t = _t(spark, data_dir)
    return fights.fight_counts(spine(t), t.teamfights, horizon)


def early_fight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player rows of each match's early fights."""
    t = _t(spark, data_dir)
    return fights.early_fight_rows(t.fight_deaths, fights.early_fights(t.teamfights))


def fight_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deaths per side in early fights."""
    t = _t(spark, data_dir)
    rows = fights.early_fight_rows(t.fight_deaths, fights.early_fights(t.teamfights))
    return fights.fight_deaths(spine(t), rows)


def matches_without_fights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches with no fight rows."""
    t = _t(spark, data_dir)
    return fights.matches_without_fights(spine(t), t.raw("teamfights"))


def first_blood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each match's first blood by ten minutes."""
    return objectives.first_blood(_t(spark, data_dir).raw("objectives"))


def first_blood_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radiant / Dire first-blood flags for every match."""
    t = _t(spark, data_dir)
    return objectives.first_blood_flags(spine(t), objectives.first_blood(t.raw("objectives")))


def first_blood_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radiant win rate by which side drew first blood by ten minutes."""
    t = _t(spark, data_dir)
    flags = objectives.first_blood_flags(spine(t), objectives.first_blood(t.raw("objectives")))
    side = objectives.first_blood_side(flags)
    return games.win_rates(labelled_matches(t).join(side, "match_id", "inner"), "first_blood_side")


# --- heroes and pages -----------------------------------------------------------------

def hero_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick column names and page slug per hero."""
    return heroes.hero_names(_t(spark, data_dir).heroes)


def hero_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug to 0-based hero position."""
    return heroes.hero_index(_t(spark, data_dir).heroes)


def hero_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick counts and win rates per hero and side."""
    t = _t(spark, data_dir)
    return heroes.hero_win_rates(labelled_matches(t), t.raw("players"), t.heroes)


def hero_pair_synergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rates of hero pairs on one side."""
    t = _t(spark, data_dir)
    return heroes.hero_pair_synergy(labelled_matches(t), t.raw("players"))


def hero_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head-to-head records of heroes against enemy heroes."""
    t = _t(spark, data_dir)
    return heroes.hero_matchups(labelled_matches(t), t.raw("players"))


def url_slug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slug of every stored page URL."""
    return pages.url_slugs(_t(spark, data_dir).raw("hero_pages"))


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hero links on stored pages."""
    return pages.page_links(_t(spark, data_dir).raw("hero_pages"))


def page_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role list of each stored hero page fetch."""
    return pages.page_roles(_t(spark, data_dir).hero_pages)


def pending_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hero links with no parsed page yet."""
    hp = _t(spark, data_dir).hero_pages
    return pages.pending_links(pages.page_links(hp), pages.page_roles(hp))


def hero_role_lists(t: MatchTables) -> DataFrame:
    hp = t.hero_pages
    return pages.roles_by_hero(pages.page_links(hp), pages.page_roles(hp), t.heroes)


def roles_by_hero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role list per hero link, keyed by slug and hero id."""
    return hero_role_lists(_t(spark, data_dir))


def role_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted kept role names with positions."""
    return pages.role_vocabulary(hero_role_lists(_t(spark, data_dir)))


def hero_role_matrix(t: MatchTables) -> tuple[DataFrame, list[str]]:
    by_hero = hero_role_lists(t)
    vocab = pages.vocabulary_list(pages.role_vocabulary(by_hero))
    return pages.role_matrix(by_hero, vocab), vocab


def role_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hero-by-role 0/1 rows over the kept vocabulary."""
    return hero_role_matrix(_t(spark, data_dir))[0]


# --- roles and leads --------------------------------------------------------------------

def role_weights_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated role weights, one row per hero and role."""
    return roles.role_weights_long(_t(spark, data_dir).hero_attributes)


def primary_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated hero's heaviest role."""
    return roles.primary_role(_t(spark, data_dir).hero_attributes)


def player_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player's side and primary role."""
    t = _t(spark, data_dir)
    return roles.player_roles(t.picks, t.hero_attributes)


def weighted_composition(t: MatchTables) -> DataFrame:
    return roles.team_composition_weighted(spine(t), t.picks, t.hero_attributes)


def team_composition_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of curated role weights per side."""
    return weighted_composition(_t(spark, data_dir))


def binary_composition(t: MatchTables) -> DataFrame:
    matrix, vocab = hero_role_matrix(t)
    return roles.team_composition_binary(spine(t), t.picks, matrix, vocab)


def team_composition_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of heroes with each kept role per side."""
    return binary_composition(_t(spark, data_dir))


def support_carry_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support count over Carry count plus 0.01, per side."""
    t = _t(spark, data_dir)
    return roles.support_carry_ratio(binary_composition(t), spine(t))


def carry_support_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry weight sum times Hard Support weight sum, per side."""
    return roles.carry_support_product(weighted_composition(_t(spark, data_dir)))


def pairwise_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairwise products of the ten weighted role-mix columns."""
    return roles.pairwise_interactions(weighted_composition(_t(spark, data_dir)))


def role_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sides with three or more players sharing a primary role."""
    t = _t(spark, data_dir)
    return roles.role_stacking(spine(t), roles.player_roles(t.picks, t.hero_attributes))


def role_gold_rows(t: MatchTables, horizon: int = 600) -> DataFrame:
    pgl = timeline.player_gold_long(timeline.peak_stats(t.raw("player_time"), horizon))
    return roles.role_gold(roles.player_roles(t.picks, t.hero_attributes), pgl)


def role_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary role and ten-minute peak gold per player."""
    return role_gold_rows(_t(spark, data_dir))


def carry_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which side's best Carry is richer at ten minutes."""
    return roles.carry_lead(role_gold_rows(_t(spark, data_dir)))


def gold_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether Radiant holds the richest player at ten minutes."""
    return roles.gold_lead(role_gold_rows(_t(spark, data_dir)))


def lead_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products of the richest-player flag with the Carry lead flags."""
    rg = role_gold_rows(_t(spark, data_dir))
    return roles.lead_interactions(roles.gold_lead(rg), roles.carry_lead(rg))


def carry_lead_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radiant win rate per Carry lead status."""
    t = _t(spark, data_dir)
    cl = roles.carry_lead(role_gold_rows(t))
    return games.win_rates(labelled_matches(t).join(cl, "match_id", "inner"), "carry_status")


def richest_player_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the side with the richest player at ten minutes wins.

    Labelled matches are grouped by ``max_gold_comparison`` (1 Radiant richest,
    0 not, null when a side has no peak) into match and Radiant-win counts.
    """
    t = _t(spark, data_dir)
    pgl = timeline.player_gold_long(timeline.peak_stats(t.raw("player_time")))
    joined = t.picks.select("match_id", "player_slot").join(pgl, ["match_id", "player_slot"])
    rad = F.col("player_slot") < 50
    maxima = joined.groupBy("match_id").agg(
        F.max(F.when(rad, F.col("max_gold"))).alias("rad_max"),
        F.max(F.when(~rad, F.col("max_gold"))).alias("dire_max"),
    )
    comp = F.when(
        F.col("rad_max").isNotNull() & F.col("dire_max").isNotNull(),
        (F.col("rad_max") > F.col("dire_max")).cast("int"),
    )
    per_match = labelled_matches(t).join(maxima, "match_id", "left").select(
        comp.alias("max_gold_comparison"), "label"
    )
    return per_match.groupBy("max_gold_comparison").agg(
        F.count(F.lit(1)).alias("matches"), F.sum("label").cast("bigint").alias("radiant_wins")
    )


def comeback_rate(spark: SparkSession, data_dir: str,
                  horizons: Sequence[int] = timeline.DEFAULT_HORIZONS) -> DataFrame:
    """How often the side behind in team gold still wins, at each horizon.

    Counts labelled matches with a tick at the horizon and a known lead. A level
    match has no side behind. Every horizon has a row, also without matches.
    """
    t = MatchTables(spark, data_dir)
    gold = timeline.select_metric(t.raw("player_time"), "gold").where(F.col("times").isin(list(horizons)))
    leads = (timeline.gold_lead_curve(gold.distinct()).where(F.col("gold_lead").isNotNull())
             .join(labelled_matches(t), "match_id"))
    behind_won = F.when(F.col("label") == 1, F.col("gold_lead") < 0).otherwise(F.col("gold_lead") > 0)
    counts = leads.groupBy(F.col("times").alias("horizon")).agg(
        F.count(F.lit(1)).alias("matches"), F.count(F.when(F.col("gold_lead") == 0, 1)).alias("level"),
        F.count(F.when(behind_won, 1)).alias("comebacks"))
    every = spark.createDataFrame([(int(h),) for h in horizons], "horizon int")
    filled = every.join(counts, "horizon", "left").na.fill(0, ["matches", "level", "comebacks"])
    decided = F.col("matches") - F.col("level")
    return filled.withColumn("comeback_rate", F.when(decided > 0, F.col("comebacks") / decided))


def peak_gold_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and spread of ten-minute peak gold per primary role and side.

    Spark's median is exact and adds up counts per gold value before the shuffle,
    so a role's players are never gathered.
    """
    side = F.when(F.col("radiant_player"), "radiant").otherwise("dire")
    return role_gold_rows(_t(spark, data_dir)).groupBy("role", side.alias("side")).agg(
        F.count(F.lit(1)).alias("players"), F.median("max_gold").alias("median_gold"),
        F.stddev_samp("max_gold").alias("stddev_gold"))


def hero_pick_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pick and win rate of every hero over labelled matches, by UTC date of the start."""
    t = _t(spark, data_dir)
    latest = F.max_by(F.struct("start_time", "radiant_win"), "ingested_at")
    matches = t.games.groupBy("match_id").agg(latest.alias("r")).where(F.col("r.radiant_win").isNotNull()).select(
        "match_id", "r.radiant_win", F.floor(F.unix_seconds("r.start_time") / 86400).cast("int").alias("number"))
    won = F.max((F.col("radiant_win") == (F.col("player_slot") < 50)).cast("long"))
    picks = t.raw("players").join(matches, "match_id").groupBy("number", "match_id", "hero_id").agg(won.alias("won")) \
        .groupBy("number", "hero_id").agg(F.count(F.lit(1)).alias("picks"), F.sum("won").alias("wins"))
    # The heroes are a small fixed table: each day gets a row for every one of them.
    ids = [r["hero_id"] for r in t.heroes.select("hero_id").collect()]
    days = matches.groupBy("number").agg(F.count(F.lit(1)).alias("matches")).withColumn("hero_id", F.explode(F.lit(ids)))
    filled = days.join(picks, ["number", "hero_id"], "left").na.fill(0, ["picks", "wins"])
    return filled.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("number")).alias("day"), "hero_id", "matches", "picks", "wins",
        (F.col("picks") / F.col("matches")).alias("pick_rate"),
        F.when(F.col("picks") > 0, F.col("wins") / F.col("picks")).alias("win_rate"))
