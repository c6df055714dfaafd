"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import stored


def _towards_least(links: DataFrame) -> DataFrame:
    """Link every greater neighbour of a node, and the node, to the least of them all."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("least"))
    return both.join(least, "high").where(F.col("low") > F.col("high")).select(
        F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.select("high", F.col("least").alias("low"))).distinct()


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(id, component_id) of every linked id; the component is the least id reachable.

    ``links`` has columns a and b. Two rewiring steps alternate until every id
    is linked to its component's least id only. Links never outnumber the given
    ones, and each round is stored, so a lost executor repeats one round at most.
    """
    now = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    now, before = stored(spark, now, "links"), None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return now.select(F.col("high").alias("id"), F.col("low").alias("component_id")).unionByName(
                now.select(F.col("low").alias("id"), F.col("low").alias("component_id")).distinct())
        before = mark
        now = stored(spark, _smaller_to_least(_towards_least(now)), "links")
