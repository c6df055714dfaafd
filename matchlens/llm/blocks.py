"""Bounded blocks for comparing the members and queries of a list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import stored


def in_blocks(spark: SparkSession, rows: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """Deal the members and queries of each list to blocks so that each pair of them meets in one.

    ``rows`` has list, member (else a query) and node, and gains part and
    query_part; a block has at most about ``block`` members and as many queries.
    ``sizes`` has list, member and n, in one or several rows. Only lists beyond one block have a row in
    the joined table of divisions.
    """
    parts = lambda member: F.ceil(F.sum(F.when(F.col("member") == member, F.col("n")).otherwise(0)) / block)
    large = stored(spark, sizes.groupBy("list").agg(parts(True).alias("members"), parts(False).alias("queries"))
                   .where((F.col("members") > 1) | (F.col("queries") > 1)), "large_lists")
    own, other = (F.greatest(F.coalesce(F.when(F.col("member"), F.col(a)).otherwise(F.col(b)), F.lit(1)), F.lit(1))
                  for a, b in (("members", "queries"), ("queries", "members")))
    dealt = rows.join(large, "list", "left").withColumn("mine", F.pmod(F.xxhash64("node"), own)) \
        .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), other - 1)))
    return dealt.withColumn("part", F.when(F.col("member"), F.col("mine")).otherwise(F.col("met"))) \
        .withColumn("query_part", F.when(F.col("member"), F.col("met")).otherwise(F.col("mine"))) \
        .select(*rows.columns, "part", "query_part")
