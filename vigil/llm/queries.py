"""The operators over whole tables of a data folder, with production settings.

Each function takes ``(spark, data_dir)``; a table is ``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm import (
    bpe,
    context_model,
    embedding_dedup,
    exact_dedup,
    filter_audit,
    mixing,
    near_dedup,
    packing,
    sharding,
    substring_dedup,
    suffix_dedup,
    target_resampling,
    toxicity,
    word_model,
)
from vigil.session import materialize
from vigil.sources.tables import read_table

SHARDS = 40
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MOST = 2.0
TOXIC_FROM = 0.3


def id_fold(id_col: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names, by default the byte-level BPE."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def label_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 40 equal shards by its id, and say where it
    goes once there are 41."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"))
    return sharding.shard_records(docs, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives sources weight 3, 1 or 2 and
    holds half as many words again as the corpus."""
    sized = materialize(read_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    targets = mixing.source_targets(sized, MIX_WEIGHTS, MIX_SHARE, MIX_MOST)
    return mixing.count_copies(sized, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into windows of 1024."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(id_fold("doc_id", 4) != 2)
    scores = toxicity.score_toxicity(docs, *toxicity.fit_toxicity(docs, labels))
    return scores.select("doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def label_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of each stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return exact_dedup.label_copies(docs, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 20 words that appeared earlier."""
    kept = substring_dedup.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def drop_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without byte strings of 400 that also occur elsewhere."""
    kept = suffix_dedup.drop_repeated_strings(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def label_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, and each vector's number of links."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of every document by a context-tree model and by word frequencies, both
    learnt from six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training = docs.filter(id_fold("doc_id", 7) != 2)
    scores = context_model.score_texts(docs, context_model.train_model(training.select("text")))
    return (word_model.score_by_words(docs, training).join(scores, "doc_id")
            .select("doc_id", (id_fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", F.col("log10_probability").alias("score"), "bits_per_byte"))


def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language's documents, in each of their 120 orders."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return filter_audit.audit_orders(filter_audit.count_failures(docs, labels, "lang"))


def draw_benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the twentieth of the documents that resembles the benchmark texts most, with some chance."""
    docs, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return target_resampling.draw_like(docs, benchmark.select("text")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a lower-casing word vocabulary and decode it again; digests of both."""
    path = tokenizer_path("word_bpe_49k.json")
    coded = bpe.decode_ids(bpe.encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", F.shiftright(F.octet_length("ids"), 2).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
