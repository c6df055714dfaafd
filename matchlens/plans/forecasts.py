"""Predictions and advice from what is known before a match starts: drafts and the players' records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.functions.names import NUM_HEROES, corrected_hero_id, is_radiant
from matchlens.operators import games, people, players
from matchlens.plans import features, models
from matchlens.plans.models import LOGISTIC_L2, ModelSpec
from matchlens.sources.tables import MatchTables

# Games at an even record that are added to each player's own, so that short records say little.
PRIOR_GAMES = 10
FORECAST_SHARE = 5
PLAYER_COLUMNS = ("match_id", "player_slot", "account_id", "gold_per_min")


def _results(t: MatchTables) -> DataFrame:
    return t.games.groupBy("match_id").agg(
        F.max_by(F.struct("start_time", "radiant_win"), "ingested_at").alias("r")).select("match_id", "r.*")


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known player's record as it stood before each match."""
    t = MatchTables(spark, data_dir)
    return people.player_form(t.distinct("players", *PLAYER_COLUMNS), _results(t))


def shared_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often every two known players met, and how often on one side."""
    return people.shared_matches(MatchTables(spark, data_dir).raw("players"))


def latest_share(results: DataFrame, share: int = FORECAST_SHARE) -> DataFrame:
    """Whether each match is among the last one in ``share``, by start_time and then match_id.

    Matches are ranked within their hour only; what comes before an hour is read
    from the small table of matches per hour.
    """
    staged = results.withColumn("hour", F.floor(F.unix_seconds("start_time") / 3600))
    hours = staged.groupBy("hour").agg(F.count(F.lit(1)).alias("size"))
    everything = Window.partitionBy(F.lit(0))
    hours = hours.select("hour", (F.sum("size").over(everything.orderBy("hour")) - F.col("size")).alias("before"),
                         F.sum("size").over(everything).alias("total"))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy("start_time", "match_id")) + F.col("before")
    return staged.join(hours, "hour").withColumn("late", rank > F.col("total") - F.floor(F.col("total") / share)) \
        .drop("hour", "before", "total")


def _side_records(form: DataFrame) -> DataFrame:
    """Per match: each side's mean win rate, shrunk towards even, its known players' mean gold and experience."""
    shrunk = (F.col("earlier_wins") + PRIOR_GAMES / 2) / (F.col("earlier_games") + PRIOR_GAMES) - 0.5
    columns = []
    for on_side in (is_radiant(), ~is_radiant()):
        mean = lambda value: F.coalesce(F.avg(F.when(on_side, value)), F.lit(0.0))
        columns += [mean(shrunk) * 10, mean(F.col("avg_gold_per_min")) / 100, mean(F.log1p("earlier_games"))]
    return form.groupBy("match_id").agg(*(c.alias(f"record_{i}") for i, c in enumerate(columns)))


def pregame_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radiant's chance in the latest fifth of the labelled matches, from picks and players' earlier records.

    The model learns from the matches before them. A player's record holds only
    matches that start before the one at hand, in training as in forecasts.
    """
    t = MatchTables(spark, data_dir)
    matches = latest_share(_results(t).where(F.col("radiant_win").isNotNull()))
    records = _side_records(player_form(spark, data_dir))
    keys = matches.select("match_id", F.col("radiant_win").cast("int").alias("label"), "late")
    picks = features.assemble(keys, features.Blocks(t), ["picks"])
    record = F.array(*(F.coalesce(F.col(f"record_{i}"), F.lit(0.0)) for i in range(len(records.columns) - 1)))
    matrix = picks.join(records, "match_id", "left").select(
        "match_id", "late", F.col("label").cast("double").alias("label"), F.concat("features", record).alias("features"))
    data, _ = models.cached(models.with_vectors(matrix))
    model = models.fit(ModelSpec(LOGISTIC_L2.family, {**LOGISTIC_L2.params, "C": 0.1}), data.where(~F.col("late")))
    return models.predictions(model, data.where("late")).select(
        "match_id", "probability", (F.col("probability") >= 0.5).cast("int").alias("prediction"))


def best_exchanges(drafts: DataFrame, weights: list[float], intercept: float) -> DataFrame:
    """Each side's chance as drafted and after its best exchange of one hero.

    ``drafts`` has match_id, radiant and dire (arrays of hero numbers from 1).
    ``weights`` holds Radiant's hero weights and then Dire's. The model adds up
    weights, so the best exchange gives up the side's weakest hero for the
    strongest one that neither side has; no exchange has to be tried.
    """
    radiant, dire = ([float(w) for w in part] for part in (weights[:NUM_HEROES], [-w for w in weights[NUM_HEROES:]]))
    total = lambda heroes, values: F.aggregate(heroes, F.lit(0.0), lambda sum_, h: sum_ + F.element_at(F.lit(values), h))
    scored = drafts.withColumn("odds", F.lit(intercept) + total("radiant", radiant) - total("dire", dire))

    def side(name: str, values: list[float], odds: Column) -> Column:
        worth = lambda h: F.element_at(F.lit(values), h)
        strongest = sorted(range(1, NUM_HEROES + 1), key=lambda h: -values[h - 1])
        weakest = F.array_min(F.transform(name, lambda h: F.struct(worth(h).alias("worth"), h.alias("hero"))))["hero"]
        new = F.element_at(F.array_except(F.lit(strongest), F.concat("radiant", "dire")), 1)
        chance = lambda value: 1 / (1 + F.exp(-value))
        return F.struct(F.lit(name).alias("side"), chance(odds).alias("probability"), weakest.alias("hero_out"),
                        new.alias("hero_in"), chance(odds - worth(weakest) + worth(new)).alias("best_probability"))

    sides = F.array(F.when(F.size("radiant") > 0, side("radiant", radiant, F.col("odds"))),
                    F.when(F.size("dire") > 0, side("dire", dire, -F.col("odds"))))
    return scored.select("match_id", F.explode(F.array_compact(sides)).alias("advice")).select("match_id", "advice.*")


def draft_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every side's chance from picks alone and the hero exchange that would have raised it most."""
    t = MatchTables(spark, data_dir)
    data, n = models.cached(models.with_vectors(features.feature_matrix(t, "picks")))
    model = models.fit(ModelSpec("logistic", {**LOGISTIC_L2.params, "tol": models.EXACT_TOL}), data, n)
    data.unpersist()
    drafts = games.match_spine(t.games).join(players.pick_sets(t.raw("players")), "match_id").select(
        "match_id", F.col("radiant_set").alias("radiant"), F.col("dire_set").alias("dire"))
    raw_id = F.create_map(*(F.lit(x) for h in t.heroes.select("hero_id", corrected_hero_id().alias("number")).collect()
                            for x in (h["number"], h["hero_id"])))
    return best_exchanges(drafts, list(model.coefficients), float(model.intercept)).select(
        "match_id", "side", "probability", raw_id[F.col("hero_out")].alias("hero_out"),
        raw_id[F.col("hero_in")].alias("hero_in"), "best_probability")
