"""Per-key result tables kept by streaming queries.

A streaming aggregation in update mode emits, for every micro-batch, the full
current value of each key it touched. ``append_batch`` stores those rows with
the batch id; ``current_table`` reads the latest row per key. A batch replayed
after a failure appends identical rows under the same id, so the current
table never counts anything twice and nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "_batch_id"
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def append_batch(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function appending each micro-batch's rows with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(int(batch_id))).write.mode("append").parquet(path)

    return write


def current_table(spark: SparkSession, path: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Latest row per key over all stored micro-batches."""
    log = spark.read.parquet(path)
    latest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH_COL))
    return log.groupBy(*key).agg(latest.alias("_r")).select(
        *[F.col(f"_r.{c}").alias(c) for c in columns]
    )


def use_disk_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint).

    Files grow as needed: with preallocation each state partition would take
    megabytes of local disk however little it holds.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if "RocksDB" not in (spark.conf.get(key, "") or ""):
        spark.conf.set(key, STATE_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
