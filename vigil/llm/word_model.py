"""Word frequencies of a corpus, and texts scored by them: the yardstick for language models.

A text's tokens are its lower-cased words and one end.  A token that stands ``c`` times in
the ``total`` training tokens, ``distinct`` of them, has probability
``(c + 1) / (total + distinct + 1)``.

The counts are used in blocks of at most ``block_words`` words.  Each block is sent to
all executors and adds its words' share in one pass over the texts, so memory stays
bounded and no word is left out.

Defined results: a null text has its end only; rows that repeat an id give one result; an
empty training table makes every token unknown.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.shingles import word_hashes
from vigil.session import materialize


def lower_words(texts: list[str | None]) -> list[np.ndarray]:
    return list(word_hashes([(t or "").encode().lower() for t in texts]))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (a 64-bit hash) and ``n``, from the first column of ``texts``."""
    def count(batches):
        for b in batches:
            words, n = np.unique(np.concatenate([np.zeros(0, "u8"), *lower_words(b.column(0).to_pylist())]),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view("i8")), pa.array(n.astype("i8"))], ["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_block(docs: DataFrame, counts: pa.Table) -> DataFrame:
    """``id``, ``n_words``, and of the words in ``counts``: how many (``known``), and the sum of log10(c + 1)."""
    order = np.argsort(counts["word"].to_numpy().view("u8"))
    shared = docs.sparkSession.sparkContext.broadcast(
        (counts["word"].to_numpy().view("u8")[order], np.log10(counts["n"].to_numpy()[order] + 1.0)))

    def score(batches):
        known, logs = shared.value
        for b in batches:
            texts = lower_words(b.column(1).to_pylist())
            words, place = np.unique(np.concatenate([np.zeros(0, "u8"), *texts]), return_inverse=True)
            at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
            found = known[at] == words if len(known) else np.zeros(len(words), bool)
            share = np.where(found, logs[at] if len(known) else 0.0, 0.0)
            ends = np.cumsum([0, *map(len, texts)])
            hits, sums = (np.append(0, np.cumsum(x[place])) for x in (found, share))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), *(pa.array(np.diff(x[ends]), k) for x, k in
                                ((np.arange(len(place) + 1), pa.int64()), (hits, pa.int64()), (sums, pa.float64())))],
                ["id", "n_words", "known", "logs"])

    scored = materialize(docs.mapInArrow(score, "id long, n_words long, known long, logs double").dropDuplicates(["id"]))
    shared.destroy()  # one block at a time is held in memory
    return scored


def score_by_words(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   block_words: int = 8_000_000) -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known`` (seen in ``training``), ``train_tokens`` and ``base_score``
    (log10 of the text's probability)."""
    counts = materialize(count_words(training.select(text_col)))
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = training.count()
    total, distinct = total + ends, distinct + (ends > 0)
    blocks = max(1, math.ceil(distinct / block_words))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), text_col)
    scored = [score_block(texts, counts.filter(F.pmod("word", F.lit(blocks)) == i).toArrow()) for i in range(blocks)]
    sums = reduce(DataFrame.unionByName, scored).groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.sum("known").alias("known"), F.sum("logs").alias("logs"))
    tokens = F.col("n_words") + 1
    return sums.select(F.col("id").alias(id_col), tokens.alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
                       F.lit(total).cast("long").alias("train_tokens"),
                       (F.col("logs") + math.log10(ends + 1) - tokens * math.log10(total + distinct + 1))
                       .alias("base_score"))
