"""Live Radiant win probability at every timeline tick.

A tick is judged by how far ahead one side is in gold, last hits and experience,
as a share of what both sides have. A lead early in a match says less than the
same lead later on, so every period has its own weights. They are fitted in batch
on the labelled matches that were still running in that period.

Scoring needs nothing but the tick itself: the stream keeps no state, a match of
any length is spread over all tasks, and late ticks are scored like any other.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.plans.reports import labelled_matches
from matchlens.session import fresh_dir
from matchlens.sources.schemas import DIRE_SLOTS, METRICS, RADIANT_SLOTS
from matchlens.sources.tables import MatchTables
from matchlens.streaming.jobs import read_stream

PERIOD_SECONDS = 300
# The last period has no end.
PERIODS = 8
# Pulls the weights of short-lived leads towards none.
PENALTY = 0.01


def _lead(metric: str) -> Column:
    """Radiant's lead from -1 to 1; 0 while neither side has anything. Missing values count as 0."""
    radiant, dire = (
        sum((F.coalesce(F.col(f"{metric}_t_{s}").cast("double"), F.lit(0.0)) for s in slots), F.lit(0.0))
        for slots in (RADIANT_SLOTS, DIRE_SLOTS)
    )
    return F.coalesce(F.try_divide(radiant - dire, radiant + dire), F.lit(0.0))


def tick_leads(ticks: DataFrame) -> DataFrame:
    """(match_id, times, period, gold, lh, xp): the leads at each tick."""
    period = F.floor(F.greatest(F.coalesce("times", F.lit(0)), F.lit(0)) / PERIOD_SECONDS)
    return ticks.select("match_id", "times", F.least(period, F.lit(PERIODS - 1)).cast("int").alias("period"),
                        *[_lead(m).alias(m) for m in METRICS])


def _with_vector(leads: DataFrame) -> DataFrame:
    """Add ``vec``: an offset and the leads, in the places of the row's period."""
    places = [F.when(F.col("period") == p, value).otherwise(0.0)
              for p in range(PERIODS) for value in (F.lit(1.0), *map(F.col, METRICS))]
    return leads.withColumn("vec", array_to_vector(F.array(*places)))


def fit_live_model(player_time: DataFrame, labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on each labelled match's mean leads in every period that it reached."""
    leads = tick_leads(player_time).groupBy("match_id", "period").agg(*[F.avg(m).alias(m) for m in METRICS])
    rows = leads.join(labelled.select("match_id", F.col("label").cast("double").alias("label")), "match_id")
    return LogisticRegression(featuresCol="vec", labelCol="label", regParam=PENALTY).fit(
        _with_vector(rows).select("label", "vec"))


def live_probabilities(ticks: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """(match_id, times, probability) for each timeline row of a stream or a table."""
    return model.transform(_with_vector(tick_leads(ticks))).select(
        "match_id", "times", vector_to_array("probability")[1].alias("probability"))


def live_win_probability(spark: SparkSession, data_dir: str, file_name: str | None = "player_time.parquet",
                         out_dir: str | None = None) -> DataFrame:
    """Fit the live model, stream the timeline and store a probability per tick."""
    t = MatchTables(spark, data_dir)
    model = fit_live_model(t.raw("player_time"), labelled_matches(t))
    ticks = read_stream(spark, data_dir, "player_time", file_name)
    root = out_dir or fresh_dir(spark, "streams", "live_win_probability")
    query = (
        live_probabilities(ticks, model).writeStream.outputMode("append")
        .format("parquet").option("path", f"{root}/table")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(f"{root}/table")
