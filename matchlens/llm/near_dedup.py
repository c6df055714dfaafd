"""Near-duplicate detection by MinHash with tensored banding.

Two small collections of band hashes are computed for each text. Every pair of
one band from the first and one from the second collection forms the key of a
hash table, so ``BANDS`` + ``BANDS`` bands serve ``BANDS`` x ``BANDS`` tables
and the number of minhashes falls to about a square root of what independent
tables need.

Texts with the same shingles are one node, and the nodes that share a table key
are candidates. Each is first compared with its table row's pivots only: the
node that shares most keys with others (the original of many edited copies,
say), and the most sharing one that is not yet linked to it. A second round
takes new pivots in every row that is still divided. By then nearly every row is
one group and is done. In the others, the nodes outside the largest group are
compared with all nodes of other groups, in blocks of bounded size, so no
candidate that could join two groups is left out, and large groups are never
compared within themselves. There, short outlines of the shingle sets rule out
nearly all pairs that are not similar enough. A link counts only when the full
shingle sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.blocks import in_blocks
from matchlens.llm.graph import components
from matchlens.llm.storage import documents, keep_documents, stored
from matchlens.llm.words import shingles

SHINGLE = 5
# Least Jaccard similarity in percent.
SIMILARITY = 80
# Minhashes per band, and bands per collection. At similarity 0.8 a pair shares
# a key with probability (1 - (1 - 0.8^3)^8)^2 = 0.99.
ROWS = 3
BANDS = 8
# Shingles hashed at once.
PIECE = 8192
REMEMBERED_SETS = 256
# Bits of a set's outline. Longer texts fill it, which only makes it rule out less.
OUTLINE = 4096
PIVOT_ROUNDS = 2
# Nodes of a divided row that meet in one task, on either side.
BLOCK = 4096
QUERIES_AT_ONCE = 16

_random = np.random.default_rng(20)
_SEEDS = _random.integers(1, 2**32, size=(2, 2 * BANDS * ROWS, 1), dtype=np.uint32)


def minhashes(shingle_hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set."""
    x = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(_SEEDS.shape[1], np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(x), PIECE):
        h = (x[start:start + PIECE] ^ _SEEDS[0]) * (_SEEDS[1] | np.uint32(1))
        np.minimum(least, h.min(axis=1), out=least)
    return least


def _bands(shingle_hashes: np.ndarray) -> list[int]:
    rows = minhashes(shingle_hashes).reshape(2 * BANDS, ROWS)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), seed=i) - (1 << 63) for i, row in enumerate(rows)]


def _outline(shingle_hashes: np.ndarray) -> bytes:
    """One bit for each remainder that occurs among the hashes."""
    bits = np.zeros(OUTLINE, dtype=bool)
    bits[(shingle_hashes % np.uint64(OUTLINE)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def _sketch(size: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, size) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "content": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                "bands": [_bands(s) if len(s) else None for s in sets],
                "outline": [_outline(s) if len(s) else None for s in sets]})

    return sketch


def _confirm(size: int, similarity: int):
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, np.ndarray] = {}

        def of(doc: int, text: bytes) -> np.ndarray:
            if doc not in known:
                if len(known) >= REMEMBERED_SETS:
                    known.clear()
                known[doc] = shingles(text, size)
            return known[doc]

        for batch in batches:
            keep = []
            for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                x, y = of(a, text_a), of(b, text_b)
                both = len(np.intersect1d(x, y, assume_unique=True)) \
                    if 100 * min(len(x), len(y)) >= similarity * max(len(x), len(y)) else 0
                keep.append(both > 0 and 100 * both >= similarity * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    text_of = lambda side: texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.join(text_of("a"), "a").join(text_of("b"), "b").select("a", "b", "text_a", "text_b") \
        .mapInPandas(_confirm(size, similarity), "a long, b long")


def _face(similarity: int):
    """applyInPandas function: pairs of a query and a member that may be similar enough, by their outlines.

    All rows share the band numbered ``place`` of the first collection. A pair counts where
    it shares the first such band, and only if it shares a band of the second collection too.
    """
    def face(block: pd.DataFrame) -> pd.DataFrame:
        place = int(block["place"].iloc[0])
        x, y = block[~block["member"]], block[block["member"]]
        if x.empty or y.empty:
            return pd.DataFrame({"a": [], "b": []}).astype("int64")
        (m, group_x, node_x), (n, group_y, node_y) = (
            [side[c].to_numpy() for c in ("n_shingles", "group", "node")] for side in (x, y))
        bands_x, bands_y = (np.stack(side["bands"].to_numpy()) for side in (x, y))
        bits_x, bits_y = (np.frombuffer(b"".join(side["outline"]), dtype=np.uint64).reshape(len(side), -1) for side in (x, y))
        found = []
        for start in range(0, len(x), QUERIES_AT_ONCE):
            some = slice(start, start + QUERIES_AT_ONCE)
            same = lambda band: bands_x[some, band, None] == bands_y[:, band]
            pairs = (group_x[some, None] != group_y) & (
                100 * np.minimum(m[some, None], n) >= similarity * np.maximum(m[some, None], n))
            for band in range(place):
                pairs &= ~same(band)
            i, j = np.nonzero(pairs & np.logical_or.reduce([same(band) for band in range(BANDS, 2 * BANDS)]))
            i += start
            # A bit that only one set has stands for at least one shingle that the other lacks.
            both = np.minimum(m[i] - np.bitwise_count(bits_x[i] & ~bits_y[j]).sum(axis=1, dtype=np.int64),
                              n[j] - np.bitwise_count(bits_y[j] & ~bits_x[i]).sum(axis=1, dtype=np.int64))
            near = 100 * both >= similarity * (m[i] + n[j] - both)
            found.append((node_x[i[near]], node_y[j[near]]))
        a, b = (np.concatenate(side) for side in zip(*found))
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    return face


def _facing(node: str, other: str, similarity: int) -> Column:
    """Whether two nodes are in different groups and near enough in size to be similar."""
    sizes = [F.col(f"{side}.n_shingles") for side in (node, other)]
    return (F.col(f"{node}.group") != F.col(f"{other}.group")) & (
        100 * F.least(*sizes) >= similarity * F.greatest(*sizes))


def _pairs(facing: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of the columns member and other."""
    return facing.select(F.least("member.node", "other.node").alias("a"),
                         F.greatest("member.node", "other.node").alias("b")).distinct()


def _pivot_pairs(rows: DataFrame, similarity: int) -> DataFrame:
    """Pairs of every node and the two pivots of its table row, where these are in other groups.

    ``rows`` has key and member: shared (how many nodes it meets over all tables), node, n_shingles and group.
    """
    first = rows.groupBy("key").agg(F.max("member").alias("first"))
    divided = rows.join(first, "key")
    second = divided.where(F.col("member.group") != F.col("first.group")).groupBy("key").agg(
        F.max("member").alias("second"))
    return _pairs(divided.join(second, "key").select("member", F.explode(F.array("first", "second")).alias("other"))
                  .where(_facing("member", "other", similarity)))


def _remaining_pairs(spark: SparkSession, nodes: DataFrame, grouped: DataFrame, similarity: int) -> DataFrame:
    """Pairs of nodes in different groups that share a table key and may be similar enough."""
    groups = nodes.select(F.col("doc_id").alias("node"), "bands").join(grouped.withColumnRenamed("id", "node"), "node", "left")
    filed = stored(spark, groups.select("node", F.coalesce("component_id", "node").alias("group"),
                                        F.posexplode(F.slice("bands", 1, BANDS)).alias("place", "band"))
                   .select("node", "group", "place", F.xxhash64("place", "band").alias("list")), "band_rows")
    sizes = filed.groupBy("list", "group").agg(F.count(F.lit(1)).alias("size"))
    main = stored(spark, sizes.groupBy("list").agg(
        F.max_by("group", F.struct("size", "group")).alias("main"), F.count(F.lit(1)).alias("groups"),
        F.sum("size").alias("members"), (F.sum("size") - F.max("size")).alias("queries"))
        .where(F.col("groups") > 1), "divided_rows")
    divided = filed.join(main.select("list", "main"), "list")
    rows = divided.withColumn("member", F.explode(F.when(F.col("group") == F.col("main"), F.array(F.lit(True)))
                                                  .otherwise(F.array(F.lit(True), F.lit(False))))).drop("main")
    sizes = main.select("list", F.explode(F.create_map(F.lit(True), "members", F.lit(False), "queries")).alias("member", "n"))
    return in_blocks(spark, rows, sizes, BLOCK) \
        .join(nodes.select(F.col("doc_id").alias("node"), "n_shingles", "bands", "outline"), "node") \
        .groupBy("list", "part", "query_part").applyInPandas(_face(similarity), "a long, b long").distinct()


def _table_keys(bands: Column) -> Column:
    """One key for each pair of a band from the first and one from the second collection."""
    first, second = F.slice(bands, 1, BANDS), F.slice(bands, BANDS + 1, BANDS)
    return F.flatten(F.transform(first, lambda x: F.transform(second, lambda y: F.xxhash64(x, y))))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE,
                    similarity: int = SIMILARITY) -> DataFrame:
    """Near-duplicate groups: doc_id, n_shingles, component_id (the least id of the group), kept.

    Null texts and texts without words have no shingles and are alone. Rows
    without an id are left out; rows repeated with the same id give one row
    each and count as one document. An empty table gives no rows.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    sketches = stored(spark, texts.mapInPandas(
        _sketch(shingle), "doc_id long, n_shingles long, content binary, bands array<long>, outline binary"), "shingle_sketches")
    sets = sketches.where(F.col("n_shingles") > 0)
    same = sets.groupBy("content").agg(F.min("doc_id").alias("node"))
    members = stored(spark, sets.select("doc_id", "content").join(same, "content").select("doc_id", "node"), "equal_sets")
    nodes = sets.join(members.where(F.col("doc_id") == F.col("node")).select("doc_id").distinct(), "doc_id", "left_semi")
    keys = nodes.select(F.explode(_table_keys(F.col("bands"))).alias("key"), F.col("doc_id").alias("node"), "n_shingles")
    rows = keys.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    rows = stored(spark, keys.join(rows, "key"), "table_rows")
    rows = rows.join(rows.groupBy("node").agg(F.sum("size").alias("shared")), "node").drop("size")

    grouped = spark.createDataFrame([], "id long, component_id long")
    links = tried = spark.createDataFrame([], "a long, b long")
    member = F.struct("shared", "node", "n_shingles", F.coalesce("component_id", "node").alias("group"))
    for _ in range(PIVOT_ROUNDS):
        now = rows.join(grouped.withColumnRenamed("id", "node"), "node", "left").select("key", member.alias("member"))
        pairs = stored(spark, _pivot_pairs(now, similarity).join(tried, ["a", "b"], "left_anti"), "candidate_pairs")
        found = stored(spark, _confirmed(pairs, texts, shingle, similarity), "near_links")
        tried = tried.unionByName(pairs)
        if found.isEmpty():
            break
        links = links.unionByName(found)
        grouped = components(spark, links)

    pairs = stored(spark, _remaining_pairs(spark, nodes, grouped, similarity).join(tried, ["a", "b"], "left_anti"),
                   "remaining_pairs")
    found = stored(spark, _confirmed(pairs, texts, shingle, similarity), "near_links")
    if not found.isEmpty():
        grouped = components(spark, links.unionByName(found))

    found = members.join(grouped.withColumnRenamed("id", "node"), "node", "left") \
        .groupBy("doc_id").agg(F.min(F.coalesce("component_id", "node")).alias("component_id"))
    return sketches.select("doc_id", "n_shingles").join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates(spark, documents(spark, data_dir), shingle=4)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, with the columns of ``docs``."""
    return keep_documents(docs, near_duplicates(spark, docs).where("kept"))
