"""Mixing sources to target weights by iterative proportional fitting.

The corpus is counted once into cells of source, language and topic. Each
dimension has target shares of tokens; raking rescales the cells dimension by
dimension until all targets hold at once. The weights are then scaled to
probabilities. The scarcest cells, which hold a small part of the wanted tokens,
are kept whole and do not lower the others; those make up for what is missing.
Every value has a target of its own.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.storage import body, documents, stored

DIMENSIONS = ("source", "lang", "topic")
NONE = "(none)"
# Target shares are the present ones to this power: below 1, small groups gain weight.
TEMPER = 0.85
ROUNDS = 500
TOLERANCE = 1e-9
# Part of the wanted tokens whose cells may be too small to supply them.
SCARCE = 0.02
# Rounds in which the other cells make up for the scarce ones.
BALANCING = 20
SEED = 17


def tokens(text: Column) -> Column:
    """Blank-separated words of a text; 0 for an empty one."""
    return F.when(F.length(text) == 0, 0).otherwise(
        F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long")


def text_form(text: Column) -> Column:
    """Coarse topic read from the form of a text: table, shouting, code or prose."""
    return (F.when(text.contains(" | "), "table")
            .when((F.upper(text) == text) & (F.lower(text) != text), "shouting")
            .when(text.rlike(r"[{};]\s*\n|</\w+>"), "code")
            .otherwise("prose"))


def _cell_columns(topic: Column | None) -> dict[str, Column]:
    topic = text_form(body()) if topic is None else topic
    value = lambda c: F.coalesce(c.cast("string"), F.lit(NONE))
    return {"source": value(F.col("source")), "lang": value(F.col("lang")), "topic": value(topic)}


def tempered(present: pd.Series, power: float = TEMPER) -> dict[str, float]:
    """Target shares between the present ones and equal ones."""
    raised = present[present > 0] ** power
    return (raised / raised.sum()).to_dict()


def rake(cells: pd.DataFrame, targets: Mapping[str, Mapping[str, float]]) -> np.ndarray:
    """Probability at which each cell is drawn so that the drawn tokens meet the targets of every dimension.

    Targets of values that have no tokens are shared out among the others; without
    any tokens all probabilities are 1.
    """
    size = cells["tokens"].to_numpy(float)
    total, weight = size.sum(), np.ones(len(cells))
    if not total:
        return weight
    codes, shares = {}, {}
    for d in DIMENSIONS:
        codes[d], values = pd.factorize(cells[d])
        wanted = np.array([targets[d].get(v, 0.0) for v in values]) * (np.bincount(codes[d], size) > 0)
        shares[d] = wanted / wanted.sum() if wanted.sum() else wanted
    for _ in range(ROUNDS):
        error = 0.0
        for d in DIMENSIONS:
            now = np.bincount(codes[d], size * weight)
            error = max(error, float(np.abs(now / total - shares[d]).max()))
            weight *= np.divide(shares[d] * total, now, out=np.ones_like(now), where=now > 0)[codes[d]]
        if error < TOLERANCE:
            break
    order = np.argsort(-weight)
    order = order[(size * weight)[order] > 0]
    if not len(order):
        return np.zeros(len(cells))
    held = np.cumsum((size * weight)[order])
    scale = weight[order[min(np.searchsorted(held, SCARCE * held[-1], "right"), len(order) - 1)]]
    scarce = weight[order[0]] > scale
    weight = np.minimum(weight / scale, 1)
    for _ in range(BALANCING if scarce else 0):
        for d in DIMENSIONS:
            whole = weight >= 1
            fixed = np.bincount(codes[d], size * whole)
            free = np.bincount(codes[d], size * weight * ~whole)
            missing = np.maximum(shares[d] * total / scale - fixed, 0)
            step = np.divide(missing, free, out=np.ones_like(free), where=(free > 0) & (missing > 0))
            weight = np.where(whole, 1, np.minimum(weight * step[codes[d]], 1))
    return weight


def calibrate(docs: DataFrame, targets: Mapping[str, Mapping[str, float]] | None = None,
              topic: Column | None = None, seed: int = SEED) -> DataFrame:
    """``docs`` with a struct ``mix``: source, lang, topic, tokens, probability, sampled.

    ``targets`` gives shares of tokens per dimension and value; by default the
    tempered present ones. Null values form a group of their own. Empty texts
    weigh nothing and get their cell's probability. Whether a document is
    sampled depends on its id alone, so repeated rows go or stay together and
    a rerun draws the same. An empty table stays empty.
    """
    cell = [*[c.alias(d) for d, c in _cell_columns(topic).items()], tokens(body()).alias("tokens")]
    cells = stored(docs.sparkSession, docs.select(*cell).groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mix_cells")
    sizes = cells.toArrow().to_pandas()
    targets = targets or {d: tempered(sizes.groupby(d)["tokens"].sum()) for d in DIMENSIONS}
    rates = docs.sparkSession.createDataFrame(sizes[[*DIMENSIONS]].assign(probability=rake(sizes, targets)),
                                              "source string, lang string, topic string, probability double")
    drawn = stored(docs.sparkSession, rates, "mix_rates").select(
        F.struct(*DIMENSIONS).alias("_cell"), F.col("probability").alias("_probability"))
    placed = docs.withColumn("mix", F.struct(*cell))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 30)) / (1 << 30)
    return placed.join(drawn, F.struct(*[F.col(f"mix.{d}").alias(d) for d in DIMENSIONS]) == F.col("_cell")) \
        .withColumn("mix", F.struct("mix.*", F.col("_probability").alias("probability"),
                                    (draw < F.col("_probability")).alias("sampled"))).drop("_cell", "_probability")


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its cell, tokens, calibrated probability and whether it was drawn."""
    return calibrate(documents(spark, data_dir)).select("doc_id", "mix.*")


def sample_mixture(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents drawn for the tempered mixture, with the columns of ``docs``."""
    return calibrate(docs).where("mix.sampled").select(docs.columns)
