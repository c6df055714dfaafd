"""Streaming versions of the per-match jobs.

Each job reads one raw table as a file stream, keeps per-match state in the
state store (with progress in a checkpoint folder, so a restarted query
resumes without loss or double counting), and stores its per-match output in
a changelog table (see ``changelog``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchlens.operators import objectives, timeline
from matchlens.plans.stores import merge_latest_records
from matchlens.session import fresh_dir
from matchlens.sources.schemas import SCHEMAS, timeline_columns
from matchlens.streaming import changelog

# Input of one micro-batch. Batches follow the amount of data, not the number of files it came in.
BYTES_PER_TRIGGER = 1 << 30


@dataclass
class StreamPaths:
    """Where a streaming job keeps its progress and its output table."""

    checkpoint: str
    table: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamPaths":
        root = fresh_dir(spark, "streams", name)
        return cls(f"{root}/checkpoint", f"{root}/table")


def read_stream(spark: SparkSession, source_dir: str, table: str,
                file_name: str | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``source_dir``.

    With ``file_name`` only the file or folder of that name is read, which lets a
    folder holding several tables serve as the source of one of them.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    # As a pattern the name may stand for a single file; a plain path must be a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{file_name}}}" if file_name else source_dir)


def run_update(stream: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Run an aggregating stream in update mode into the changelog table."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(changelog.append_batch(paths.table))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def peak_stats_stream(stream: DataFrame, horizon: int = timeline.DEFAULT_HORIZON) -> DataFrame:
    """Running peak columns per match over ticks at or before ``horizon``."""
    cols = timeline_columns()
    return (
        stream.where(F.col("times") <= horizon)
        .groupBy("match_id")
        .agg(*[F.max(c).alias(c) for c in cols])
    )


def first_blood_stream(stream: DataFrame) -> DataFrame:
    """Earliest first blood per match; a late earlier event replaces the answer."""
    return objectives.earliest_first_blood(objectives.first_blood_events(stream))


def _run(spark: SparkSession, stream: DataFrame, paths: StreamPaths, columns: list[str]) -> DataFrame:
    changelog.use_disk_state(spark)
    query = run_update(stream, paths)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return changelog.current_table(spark, paths.table, ["match_id"], columns)


PEAK_COLUMNS = ["match_id", *timeline_columns()]
FIRST_BLOOD_COLUMNS = ["match_id", "time", "slot", "radiant_firstblood"]
GAMES_COLUMNS = [f.name for f in SCHEMAS["games"].fields]


def streaming_peak_stats(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None,
                         file_name: str | None = "player_time.parquet") -> DataFrame:
    """Stream player_time into per-match peaks up to ten minutes; returns the current table."""
    paths = paths or StreamPaths.fresh(spark, "peak_stats")
    stream = peak_stats_stream(read_stream(spark, data_dir, "player_time", file_name))
    return _run(spark, stream, paths, PEAK_COLUMNS)


def streaming_first_blood(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None,
                          file_name: str | None = "objectives.parquet") -> DataFrame:
    """Stream objectives into each match's ten-minute first blood; returns the current table."""
    paths = paths or StreamPaths.fresh(spark, "first_blood")
    stream = first_blood_stream(read_stream(spark, data_dir, "objectives", file_name))
    return _run(spark, stream, paths, FIRST_BLOOD_COLUMNS)


def merge_batches(spark: SparkSession, path: str):
    """foreachBatch function merging each micro-batch into the match table at ``path``.

    Merging keeps the latest ingested record per match, so replaying a batch
    after a failure leaves the same table.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_records(spark, path, batch)

    return merge


def streaming_games_upsert(spark: SparkSession, data_dir: str, paths: StreamPaths | None = None,
                           file_name: str | None = "games.parquet") -> DataFrame:
    """Stream match records and merge each batch into a match table keyed by match_id.

    The table itself holds the state (latest record per match), so the stream
    keeps no per-match state of its own; progress is in the checkpoint folder.
    """
    paths = paths or StreamPaths.fresh(spark, "games")
    stream = read_stream(spark, data_dir, "games", file_name)
    query = (
        stream.writeStream.outputMode("append")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge_batches(spark, paths.table))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(paths.table).select(*GAMES_COLUMNS)
