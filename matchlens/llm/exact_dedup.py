"""Exact deduplication with disk-backed streaming state.

``DigestIndex`` keeps one state entry for every distinct text ever seen: the
text's digest, the greatest document id carrying it, the file that holds that
document, and the number of documents. The state lives in RocksDB, has no
expiry and is snapshotted to shared storage, so documents added later are
matched against all earlier ones and a restarted run goes on where it stopped.

A digest seen twice is a hit, not yet a duplicate: the full texts behind every
hit are compared, and texts that differ are grouped by content instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import body, documents, keep_documents, stored
from matchlens.session import fresh_dir
from matchlens.streaming.changelog import append_batch, use_disk_state

# Leading hex digits of a digest that name its slot. The set of slots with hits
# is broadcast; it never exceeds 16^5 (about a million) numbers.
SLOT_DIGITS = 5


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _slot(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, SLOT_DIGITS), 16, 10).cast("long")


class DigestIndex:
    """Streaming index of distinct texts below ``root`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 digest: Callable[[Column], Column] = sha256):
        self.spark = spark
        self.digest = digest
        self.root = root or fresh_dir(spark, "llm", "digest_index")

    def add(self, docs: DataFrame) -> None:
        """Digest ``docs`` (doc_id, text) and fold them into the state."""
        rows = docs.select("doc_id", self.digest(body()).alias("digest"),
                           F.input_file_name().alias("locator"))
        # A row repeated with the same id and text is one document.
        rows.groupBy("doc_id", "digest").agg(F.min("locator").alias("locator")) \
            .write.mode("append").parquet(f"{self.root}/digests")
        use_disk_state(self.spark)
        arriving = self.spark.readStream.schema(self.digests().schema).parquet(f"{self.root}/digests")
        state = arriving.groupBy("digest").agg(
            F.max(F.struct("doc_id", "locator")).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
        query = (state.writeStream.outputMode("update")
                 .option("checkpointLocation", f"{self.root}/state")
                 .foreachBatch(append_batch(f"{self.root}/groups"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def digests(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/digests")

    def groups(self) -> DataFrame:
        """Current state: digest, keeper (doc_id, locator), group_size.

        Both values only grow, so the greatest stored ones are the latest.
        """
        return self.spark.read.parquet(f"{self.root}/groups").groupBy("digest").agg(
            F.max("keeper").alias("keeper"), F.max("group_size").alias("group_size"))

    def collisions(self, docs: DataFrame, groups: DataFrame) -> DataFrame:
        """Digests in ``groups`` whose texts are not all the same, found by comparing the full texts of hits.

        Texts are compared while they are aggregated, before and after the
        shuffle, so a very large group of copies never meets in one task.
        """
        hits = groups.where(F.col("group_size") > 1)
        slots = hits.select(_slot(F.col("digest")).alias("slot")).distinct()
        texts = docs.select(self.digest(body()).alias("digest"), body().alias("text"))
        suspects = texts.withColumn("slot", _slot(F.col("digest"))).join(F.broadcast(slots), "slot", "left_semi")
        return (suspects.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                .where(F.col("low") != F.col("high")).select("digest"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """For every document the id that stays among equal texts (the greatest).

    Returns doc_id, keep_id, group_size, kept, digest, locator (the file of the
    kept document). Null texts equal empty ones. Rows repeated with the same id
    and text count once; an id with two different texts has a row for each. A
    null id stays only where no row of the group has one. No documents give no
    rows. Other columns of ``docs`` are ignored.
    """
    index = index or DigestIndex(spark)
    index.add(docs)
    # Stored before the join, so that Spark can split the rows of a very frequent text.
    groups = stored(spark, index.groups(), "digest_groups").select(
        "digest", F.col("keeper.doc_id").alias("keep_id"), F.col("keeper.locator").alias("locator"), "group_size")
    found = index.digests().select("doc_id", "digest").join(groups, "digest")
    clashes = stored(spark, index.collisions(docs, groups), "digest_collisions")
    if not clashes.isEmpty():
        texts = docs.select("doc_id", index.digest(body()).alias("digest"), body().alias("text")).distinct()
        texts = texts.join(clashes, "digest", "left_semi")
        by_text = texts.groupBy("digest", "text").agg(
            F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        apart = texts.join(by_text, ["digest", "text"]).select(
            "digest", "doc_id", "keep_id", F.lit(None).cast("string").alias("locator"), "group_size")
        found = found.join(clashes, "digest", "left_anti").unionByName(apart)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                        "digest", "locator")


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every text of ``documents``, with the text's SHA-256."""
    return exact_duplicates(spark, documents(spark, data_dir)).withColumnRenamed("digest", "text_sha256")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, with the columns of ``docs``."""
    return keep_documents(docs, exact_duplicates(spark, docs).where("kept"))
