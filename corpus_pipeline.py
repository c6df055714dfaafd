"""Corpus pipeline: from raw documents to packed training windows.

Each stage takes ``(spark, docs, data_dir)`` and returns a table that is stored
before the next stage reads it, so a stage that fails is repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.llm.exact_dedup import drop_exact_duplicates
from matchlens.llm.language_id import drop_unreadable
from matchlens.llm.mixing import sample_mixture
from matchlens.llm.near_dedup import drop_near_duplicates
from matchlens.llm.packing import pack_documents
from matchlens.llm.storage import documents, stored


def readable(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written in a known language."""
    return drop_unreadable(spark, docs)


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(spark, docs)


def dissimilar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that sources, languages and topics meet their target shares."""
    return sample_mixture(spark, docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the remaining documents in training windows."""
    return pack_documents(docs)


STAGES = [
    ("language", readable),
    ("exact_duplicates", distinct),
    ("near_duplicates", dissimilar),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
