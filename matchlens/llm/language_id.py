"""Language identification with a bit-sliced Bloom filter of character n-grams.

The filter has one row of bits per slot and one bit per language in each row.
Reading an n-gram's slots and joining their rows with AND gives, in one step,
every language that has the n-gram. A text's n-grams are counted per language,
the counts are corrected for the filter's chance hits, and the language with
the greatest corrected share wins.

An n-gram belongs to a language when it is frequent there and not much more
frequent in another. Frequencies are learned from a bounded sample of labelled
texts, so the filter has the same small size for any corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import documents, id_class

GRAM = 4
# Labelled texts per language that the filter learns from (chosen by a hash of the id).
SAMPLE_PER_LANGUAGE = 20_000
SLOTS = 1 << 22
HASHES = 2
# An n-gram's least share of its language's n-grams; at most 1 / LEAST_RATE per language qualify.
LEAST_RATE = 2e-6
LEAST_SHARE_OF_TOP = 0.25
MOST_LANGUAGES = 64
# Characters handled at once; longer texts are read in pieces.
PIECE = 1 << 20
UNKNOWN = "und"
# Share of a text's n-grams that its language must explain for the text to be kept.
LEAST_EVIDENCE = 0.05
# Texts with fewer n-grams are too short to count as evidence against a language.
LEAST_GRAMS = 20


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def gram_hashes(text: str) -> Iterator[np.ndarray]:
    """32-bit hashes of the text's n-grams within words; a word's edge counts as a character."""
    for start in range(0, len(text), PIECE):
        piece = text[max(0, start - GRAM):start + PIECE].lower()
        codes = np.frombuffer(f" {piece} ".encode("utf-32-le", "replace"), dtype=np.uint32)
        codes = np.where(_letters()[codes], codes, np.uint32(0))
        n = len(codes) - GRAM + 1
        if n <= 0:
            continue
        inner = codes[1:n + 1] != 0
        for i in range(2, GRAM - 1):
            inner &= codes[i:n + i] != 0
        h = np.zeros(n, dtype=np.uint32)
        for i in range(GRAM):
            h = (h ^ codes[i:n + i]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        yield h[inner]


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    rows = []
    for i in range(HASHES):
        h = (grams + np.uint32(i * 0x7F4A7C15)) * np.uint32(0x85EBCA6B)
        rows.append((h ^ (h >> np.uint32(13))) % np.uint32(SLOTS))
    return rows


@dataclass
class LanguageFilter:
    """Languages in bit order, the filter rows, and each language's share of chance hits."""

    languages: list[str]
    rows: np.ndarray
    chance: np.ndarray

    def shares(self, text: str) -> tuple[np.ndarray, int]:
        """Corrected share of the text's n-grams found in each language, and their number."""
        hits, total = np.zeros(len(self.languages)), 0
        for grams in gram_hashes(text):
            found = np.bitwise_and.reduce([self.rows[slot] for slot in _slots(grams)])
            total += len(found)
            hits += [np.count_nonzero(found & self.rows.dtype.type(1 << bit)) for bit in range(len(hits))]
        return np.clip((hits / max(total, 1) - self.chance) / (1 - self.chance), 0, 1), total

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """Language, confidence from 0 to 1, and the share of n-grams the language explains (1 for very short texts)."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, 0.0
        shares, grams = self.shares(text)
        best = int(np.argmax(shares))
        score = (shares[best] + 1e-6) / (shares.sum() + 1e-6 * len(shares))
        return self.languages[best], float(score), float(shares[best]) if grams >= LEAST_GRAMS else 1.0


def _count_grams(bits: dict[str, int]):
    """mapInPandas function: how often each n-gram occurs in each language, batch by batch."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                grams = [part for text in texts for part in gram_hashes(text or "")]
                if grams:
                    gram, n = np.unique(np.concatenate(grams), return_counts=True)
                    yield pd.DataFrame({"gram": gram.astype(np.int64), "bit": bits[lang], "n": n})

    return count


def learn_languages(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageFilter:
    """Build the filter from (doc_id, text, lang) rows, about ``sample`` of each language.

    Rows without a language are ignored. At most 64 languages fit in a filter row.
    """
    labelled = labelled.where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    # The most frequent language comes first and wins ties.
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    languages = list(sizes)
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; a filter row has {MOST_LANGUAGES} bits")
    width = next(w for w in (np.uint8, np.uint16, np.uint32, np.uint64) if len(languages) <= np.dtype(w).itemsize * 8)
    rows = np.zeros(SLOTS, dtype=width)
    if not languages:
        return LanguageFilter(languages, rows, np.zeros(0))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, sample / size))).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    counts = labelled.where(draw < share).mapInPandas(
        _count_grams({lang: bit for bit, lang in enumerate(languages)}), "gram long, bit int, n long")
    totals = {r["bit"]: r["n"] for r in counts.groupBy("bit").agg(F.sum("n").alias("n")).collect()}
    total = F.element_at(F.create_map(*[F.lit(x) for bit, n in totals.items() for x in (bit, n)]), F.col("bit")) \
        if totals else F.lit(1)
    rates = counts.groupBy("gram", "bit").agg(F.sum("n").alias("n")).withColumn("rate", F.col("n") / total)
    per_gram = rates.groupBy("gram").agg(
        F.max("rate").alias("top"), F.collect_list(F.struct("bit", "rate")).alias("in_languages"))
    typical = F.filter("in_languages", lambda r: (r["rate"] >= LEAST_RATE) & (r["rate"] >= LEAST_SHARE_OF_TOP * F.col("top")))
    mask = F.aggregate(typical, F.lit(0).cast("long"), lambda acc, r: acc.bitwiseOR(
        F.get(F.array(*[F.lit(1 << bit if bit < 63 else -(1 << 63)).cast("long") for bit in range(len(languages))]), r["bit"])))
    learned = per_gram.where(F.col("top") >= LEAST_RATE).select("gram", mask.alias("mask")).toArrow().to_pandas()
    masks = learned["mask"].to_numpy(np.int64).view(np.uint64).astype(width)
    for slot in _slots(learned["gram"].to_numpy().astype(np.uint32)):
        np.bitwise_or.at(rows, slot, masks)
    load = np.array([np.count_nonzero(rows & width(1 << bit)) / SLOTS for bit in range(len(languages))])
    return LanguageFilter(languages, rows, load ** HASHES)


def predict_languages(spark: SparkSession, docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1) and lang_evidence added.

    Every row is judged by its own text alone, one output row per input row. A
    null text or one without letters gives ``und`` with score 0. Texts whose
    n-grams fit no language get the most frequent one with a low score.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, lang_score double, lang_evidence double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts],
                            columns=["lang_pred", "lang_score", "lang_evidence"])

    others = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_evidence")]
    return docs.select(*others, predict("text").alias("_language")).select(*others, "_language.*")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language per document, learned from two thirds of the labelled documents."""
    docs = documents(spark, data_dir)
    held_out = id_class(3) == 1
    model = learn_languages(docs.where(~held_out))
    return predict_languages(spark, docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def drop_unreadable(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents that are written in one of the languages labelled in ``docs``; all of them if none is labelled."""
    model = learn_languages(docs)
    if not model.languages:
        return docs
    judged = predict_languages(spark, docs, model)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_evidence") >= LEAST_EVIDENCE)).select(docs.columns)
