"""Toxicity scores from gradient-boosted trees over a few dense features.

The lexicon is learned: words, and first letters of words, that occur far more
often in texts marked toxic. A text is then described by how densely it uses the
words of that lexicon (also after undoing look-alike characters) and its first
letters, how often a lexicon word stands near a second-person pronoun, and by
its capitals, punctuation and disguised words.
Boosted trees rank the texts by these features, and an isotonic curve fitted on
rows the trees have not seen turns the ranking into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import body, documents, id_class, stored
from matchlens.sources.tables import table_path

# Labelled texts that the model learns from at most (about; chosen by a hash of the id).
SAMPLE = 30_000
# First letters by which other forms of a word are recognised.
STEM = 4
LEAST_TEXTS = 5
LEAST_LOG_ODDS = 3.0
TREES = 20
DEPTH = 4
# Words between a lexicon word and a pronoun that still count as near.
NEAR = 5
PRONOUNS = frozenset("you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre "
                     "usted ustedes ti tus vosotros os".split())
# Look-alike characters and the letters they stand for.
DISGUISES = str.maketrans("0134578@$!|+", "oieastbasiit")
REMEMBERED_WORDS = 250_000
FEATURES = ("lexicon_density", "lexicon_strength", "lexicon_greatest", "disguised_lexicon", "near_pronoun",
            "pronouns", "capitals", "capital_words", "exclamations", "punctuation", "disguised_words", "stem_density",
            "log_words")

_UPPER = np.zeros(256)
_UPPER[65:91] = 1
_LETTER = _UPPER.copy()
_LETTER[97:123] = 1
_LETTER[128:] = 1
_MARKS = np.zeros(256)
_MARKS[[i for i in range(33, 127) if not chr(i).isalnum()]] = 1


def plain_word(word: str) -> str:
    """``word`` in small letters, without the marks around it."""
    return word.strip(".,;:!?\"'()[]{}*#$%&-_").lower()


def stem(word: str) -> str:
    """Lexicon entry of the first letters of a plain word; its last mark sets it apart from whole words."""
    return f"{word[:STEM]}-"


class WordTraits(dict):
    """Per word: lexicon weight, and whether it is disguised, a hit once undisguised, a pronoun, in capitals, a stem hit."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[float, ...]:
        core = word.strip(".,;:!?\"'()[]{}*#$%&-_")
        weight = self.lexicon.get(core.lower(), 0.0)
        mixed = any(c.isalpha() for c in core) and not core.isalpha()
        plain = "".join(c for c in core.lower().translate(DISGUISES) if c.isalpha()) if mixed else ""
        traits = (weight, float(mixed), self.lexicon.get(plain, 0.0) if mixed and not weight else 0.0,
                  float(core.lower() in PRONOUNS), float(len(core) > 1 and core.isupper()),
                  float(stem(core.lower()) in self.lexicon))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = traits
        return traits


def describe(text: str | None, traits: WordTraits) -> np.ndarray:
    """The dense features of a text; an empty one is all zeros."""
    words = (text or "").split()
    if not words:
        return np.zeros(len(FEATURES))
    n = len(words)
    weight, mixed, undone, pronoun, capital, begins = np.array([traits[w] for w in words]).T
    strength = weight + undone
    hits, you = np.flatnonzero(strength), np.flatnonzero(pronoun)
    near = 0
    if len(hits) and len(you):
        near = int((np.searchsorted(you, hits + NEAR, "right") > np.searchsorted(you, hits - NEAR)).sum())
    letters = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8), minlength=256)
    return np.array([
        len(hits) / n, strength.sum() / n, strength.max(), np.count_nonzero(undone) / n, near / n, len(you) / n,
        letters @ _UPPER / max(letters @ _LETTER, 1), capital.sum() / n, letters[33] / n, letters @ _MARKS / letters.sum(),
        mixed.sum() / n, begins.sum() / n, np.log1p(n)])


def _entry_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for toxic, texts in batch.groupby("toxic")["text"]:
            seen = Counter()
            for text in texts:
                words = {w for w in map(plain_word, set((text or "").split())) if len(w) > 2}
                seen.update(words | {stem(w) for w in words})
            yield pd.DataFrame({"entry": list(seen), "toxic": int(toxic), "n": list(seen.values())})


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Words and stems typical of toxic texts with their log-odds, from rows of text and toxic."""
    totals = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    per = lambda label: F.sum(F.when(F.col("toxic") == label, F.col("n")).otherwise(0))
    entries = labelled.select("text", "toxic").mapInPandas(_entry_counts, "entry string, toxic int, n long") \
        .groupBy("entry").agg(per(1).alias("bad"), per(0).alias("good"))
    odds = F.log((F.col("bad") + 0.5) / (totals.get(1, 0) + 1)) - F.log((F.col("good") + 0.5) / (totals.get(0, 0) + 1))
    typical = entries.where(F.col("bad") >= LEAST_TEXTS).withColumn("weight", odds).where(F.col("weight") >= LEAST_LOG_ODDS)
    # The labelled texts are a sample of bounded size, and so is their lexicon.
    return {r["entry"]: r["weight"] for r in typical.collect()}


@dataclass
class ToxicityModel:
    """Lexicon, trees and calibration; without both classes to learn from only the share of toxic texts."""

    lexicon: dict[str, float]
    base_share: float
    trees: GBTClassificationModel | None = None
    curve: IsotonicRegressionModel | None = None


def _described(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        traits = WordTraits(shared.value)
        for texts in batches:
            yield pd.Series([describe(text, traits) for text in texts])

    return docs.withColumn("features", array_to_vector(features("text"))).drop("text")


def learn_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on about ``sample`` of the labelled documents; rows with a null label are ignored."""
    marked = labels.where(F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(marked.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    # The drawn labels number about ``sample``, whatever the size of the table.
    drawn = F.broadcast(marked.where(draw < share).dropDuplicates(["doc_id"]))
    rows = stored(spark, docs.select("doc_id", body().alias("text")).join(drawn, "doc_id"), "toxicity_sample")
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    base = counts.get(1, 0) / max(sum(counts.values()), 1)
    if len(counts) < 2:
        return ToxicityModel({}, base)
    to_fit = id_class(10) < 7
    lexicon = learn_lexicon(rows.where(to_fit))
    described = stored(spark, _described(rows, lexicon).withColumn("features", vector_to_array("features")), "toxicity_features")
    described = described.withColumn("features", array_to_vector("features"))
    trees = GBTClassifier(featuresCol="features", labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, seed=7) \
        .fit(described.where(to_fit).coalesce(4))
    unseen = trees.transform(described.where(~to_fit)).select(
        vector_to_array("probability")[1].alias("chance"), F.col("toxic").cast("double").alias("toxic"))
    curve = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="calibrated").fit(unseen) \
        if not unseen.isEmpty() else None
    return ToxicityModel(lexicon, base, trees, curve)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is likelier toxic) for every row of ``docs``.

    Null and empty texts are scored like any other, repeated rows each time.
    Within a step of the calibration curve the trees' own ranking is kept by a
    hundredth of their probability.
    """
    if model.trees is None:
        return docs.select("doc_id", F.lit(float(model.base_share)).alias("score"))
    ranked = model.trees.transform(_described(docs.select("doc_id", "text"), model.lexicon)) \
        .select("doc_id", vector_to_array("probability")[1].alias("chance"))
    if model.curve is None:
        return ranked.select("doc_id", F.col("chance").alias("score"))
    return model.curve.transform(ranked).select(
        "doc_id", (F.col("calibrated") * 0.99 + F.col("chance") * 0.01).alias("score"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = id_class(5) == 0
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out)
    scored = score_toxicity(docs, learn_toxicity(spark, docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
