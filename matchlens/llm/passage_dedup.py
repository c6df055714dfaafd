"""Removal of passages that occur in an earlier document.

A passage counts when at least ``WINDOW`` consecutive words are the same. Every
window of that many words which also starts in a document with a smaller id is
removed; windows are judged on the texts as given, so removals do not depend on
each other.

Sending every window of a corpus through a shuffle would take several times its
size. A window is therefore first known by its anchor, the least of the hashes
of its five-word stretches: equal windows have equal anchors, and neighbouring
windows mostly share one, which leaves about one row for five words. Only
windows whose anchor occurs in several documents are looked at themselves. Both
steps are aggregates and joins on hashes, which combine before the shuffle and
split where a passage is very frequent; no group of copies is ever gathered.
Whole copies of an earlier text are known by a digest and skip both steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import documents, stored
from matchlens.llm.words import MULTIPLIER, hashed

WINDOW = 13
STRETCH = 5


def _stretches(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive words, put together from stretches whose lengths are powers of two."""
    count = max(len(words) - size + 1, 0)
    mixed, done, part, length = np.full(count, size, dtype=np.uint64), 0, words, 1
    while count and done < size:
        if size & length:
            mixed = _joined(mixed, part[done:done + count])
            done += length
        if done < size:
            part, length = _joined(part[:-length], part[length:]), 2 * length
    return mixed


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * MULTIPLIER) ^ right
    mixed ^= mixed >> np.uint64(32)
    return mixed * MULTIPLIER


def _among(values: np.ndarray, some: np.ndarray) -> np.ndarray:
    """Which of the values are in ``some``, a non-empty array."""
    some, values = np.sort(some), values.view(np.int64)
    return some[np.minimum(np.searchsorted(some, values), len(some) - 1)] == values


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window: its least stretch hash."""
    least, width, wanted = _stretches(words, STRETCH), 1, window - STRETCH + 1
    while width < wanted:
        step = min(width, wanted - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    return least


def _word_hashes(text: bytes | None) -> np.ndarray:
    return hashed((text or b"").split())


def _listed(digests: Callable[[pd.Series], np.ndarray], name: str):
    """A function that gives a row (name, doc_id) for each digest of a document, but none for what it follows itself."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [values[np.diff(values, prepend=~values[:1]) != 0] for values in map(digests, batch.itertuples(index=False))]
            yield pd.DataFrame({name: np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64),
                                "doc_id": np.repeat(batch["doc_id"].to_numpy(np.int64), [len(f) for f in found])})

    return scan


def _in_several(listed: DataFrame, name: str) -> DataFrame:
    """The digests that occur in several documents, with the least id."""
    return listed.groupBy(name).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")) \
        .where(F.col("first") < F.col("last")).drop("last")


def _copies(named: DataFrame) -> DataFrame:
    """Ids whose text is also that of a smaller id. Ids with several texts are left to the comparison of windows."""
    texts = named.groupBy("doc_id").agg(F.min(F.md5("text")).alias("content"), F.max(F.md5("text")).alias("other")) \
        .where(F.col("content") == F.col("other"))
    first = texts.groupBy("content").agg(F.min("doc_id").alias("first"))
    return texts.join(first, "content").where(F.col("first") < F.col("doc_id")).select("doc_id")


def _remove(window: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, removed, texts = [], [], []
            for text, repeated, copy in zip(batch["text"], batch["repeated"], batch["copy"]):
                words = (text or b"").split()
                gone = np.zeros(len(words) + 1, np.int64)
                if len(words) < window:
                    pass
                elif copy:
                    gone += 1
                elif repeated is not None:
                    hit = _among(_stretches(hashed(words), window), repeated)
                    gone[:len(hit)] += hit
                    gone[window:] -= hit
                gone = np.cumsum(gone)[:-1] > 0
                sizes.append(len(words))
                removed.append(int(gone.sum()))
                texts.append(b" ".join(w for w, out in zip(words, gone.tolist()) if not out).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "n_removed": removed, "text": texts})

    return remove


def remove_known_passages(spark: SparkSession, docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every document without the passages of earlier ones: doc_id, n_words, n_removed and the remaining text.

    Words are what lies between ASCII white space, taken as they are; the
    remaining ones are joined by one space. Null and empty texts have no words.
    Rows with the same id are one document and take nothing from each other, and
    each gives a row. Rows without an id come neither before nor after others and
    stay whole. Other columns are not read.

    Windows are compared by 64-bit hashes, which agree by chance once in 10^19
    pairs.
    """
    # The id stays as read: Spark then sends the texts to their ids once, for the windows and for the removal.
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    named = texts.where(F.col("doc_id").isNotNull())

    def window_anchors(row) -> np.ndarray:
        return anchors(_word_hashes(row.text), window)

    def suspect_windows(row) -> np.ndarray:
        words = _word_hashes(row.text)
        return _stretches(words, window)[_among(anchors(words, window), row.anchors)]

    anchored = stored(spark, named.mapInPandas(_listed(window_anchors, "anchor"), "anchor long, doc_id long"), "window_anchors")
    copies = stored(spark, _copies(named), "copied_texts")
    shared = anchored.join(_in_several(anchored, "anchor"), "anchor").groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors")).join(copies, "doc_id", "left_anti")
    shared = stored(spark, shared, "shared_anchors")

    windows = named.join(shared, "doc_id").mapInPandas(_listed(suspect_windows, "digest"), "digest long, doc_id long")
    repeated = windows.join(_in_several(windows, "digest"), "digest").where(F.col("first") < F.col("doc_id")) \
        .groupBy("doc_id").agg(F.collect_list("digest").alias("repeated")).withColumn("copy", F.lit(False))
    repeated = repeated.unionByName(copies.select("doc_id", F.lit(None).cast("array<long>").alias("repeated"), F.lit(True).alias("copy")))
    schema = "doc_id long, n_words long, n_removed long, text string"
    whole = texts.where(F.col("doc_id").isNull()).select(
        "*", F.lit(None).cast("array<long>").alias("repeated"), F.lit(None).cast("boolean").alias("copy"))
    return named.join(repeated, "doc_id", "left").unionByName(whole).mapInPandas(_remove(window), schema)


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document occur in earlier ones, and a digest of the rest."""
    return remove_known_passages(spark, documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
