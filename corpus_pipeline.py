"""From raw documents to packed training windows.

Toxic documents go, then exact copies, then near-duplicates; the rest is mixed to
the sources' target weights and packed into token windows.  Each stage's result is
written as Parquet to the shared checkpoint folder and read again by the next, so
a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vigil.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from vigil.llm.queries import MIX_MOST, MIX_SHARE, MIX_WEIGHTS, TOXIC_FROM, tokenizer_path
from vigil.session import materialize
from vigil.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that a classifier learnt from the ``labels`` table calls toxic."""
    model = toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, *model, TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.mix_documents(docs, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the mixed documents' tokens into windows of 1024."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
