"""Drawing documents that resemble a target text collection (importance resampling).

Texts become bags of hashed n-grams.  A bucket's gain is the logarithm of how much more
often it occurs in the target than in the corpus, and a document's weight is the sum of
its features' gains.  Adding Gumbel noise to the weights and taking the highest sums
draws documents without replacement in proportion to their importance.

Features are computed by Arrow kernels on whole batches: texts are lower-cased and split,
words are dictionary-encoded, and n-grams are sums of shifted dictionary indices.
Each distinct n-gram is hashed once: the checksum of joined strings follows from those
of its words, so the strings are never built.

The corpus is read twice, once to count buckets and once to weigh documents.  Only the
gains, one number per bucket, pass through the driver.

Defined results: a null text has no words and weight 0; repeated rows count and are drawn
one by one; equal scores go to the smaller id; empty tables give an empty result, and an
empty target gives every bucket its smoothed gain.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize

#: What separates words: ASCII characters other than digits and (lower-cased) letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LONGEST = 3


def zero_tables() -> np.ndarray:
    """``[k, i, v]``: what 2**k zero bytes make of a CRC-32 whose byte ``i`` is ``v``, others 0."""
    step = np.arange(256, dtype="u4")
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    table = np.stack([step, *(np.arange(256, dtype="u4") << np.uint32(8 * (i - 1)) for i in (1, 2, 3))])
    out = [table]
    for _ in range(31):
        out.append(apply_table(out[-1], out[-1]))
    return np.stack(out)


def apply_table(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24])


def join_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """CRC-32 of joined strings from those of their parts; ``length`` is the second part's, in bytes."""
    moved = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> k & 1)
        moved[at] = apply_table(zeros[k], moved[at])
    return moved ^ second


def encode(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(number of each code's distinct value, distinct values)``."""
    found = pc.dictionary_encode(pa.array(codes))
    return found.indices.to_numpy().astype("i8"), found.dictionary.to_numpy()


def feature_hashes(owner: np.ndarray, words: pa.Array, zeros: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n-grams of 1 to 3 words: ``(position of the last word, CRC-32 of the words joined by spaces)``.

    ``owner`` tells each word's text; n-grams stay within one.
    """
    found = pc.dictionary_encode(words)
    index, names = found.indices.to_numpy().astype("i8"), found.dictionary
    crc = np.array([zlib.crc32(w) for w in names.cast(pa.large_binary()).to_pylist()], "u4")
    length = pc.binary_length(names).to_numpy().astype("i8")
    spaced = join_crc(np.full(len(crc), zlib.crc32(b" "), "u4"), crc, length, zeros)
    at, gram, grams = np.arange(len(index)), index, crc
    yield at, crc[index]
    for back in range(1, _LONGEST):
        ending = np.zeros(len(index), "i8")
        ending[at] = gram
        at = at[1:][owner[at[1:]] == owner[at[1:] - back]]
        # a longer n-gram is the n-gram that ends one word earlier, and the word itself
        gram, distinct = encode(ending[at - 1] * len(crc) + index[at])
        word = distinct % max(1, len(crc))
        grams = join_crc(grams[distinct // max(1, len(crc))], spaced[word], length[word] + 1, zeros)
        yield at, grams[gram]


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``(text number, word)`` of every word in lower case."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    owner, words = pc.list_parent_indices(lists), pc.list_flatten(lists)
    kept = pc.not_equal(pc.binary_length(words), 0)
    return owner.filter(kept).to_numpy(), words.filter(kept)


def text_groups(texts: pa.Array, at_once: int) -> Iterator[tuple[int, pa.Array]]:
    """``(number of the first text, texts)``, of about ``at_once`` bytes each unless one text is longer."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + at_once, "right")))
        yield first, texts[first:last]
        first = last


def text_features(texts: pa.Array, buckets: int, zeros: np.ndarray,
                  at_once: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """``(first text, texts, words of each, text of each feature, bucket of each feature)`` for groups of texts.

    A text longer than ``at_once`` characters comes in several groups, and each n-gram in one of them.
    """
    for first, group in text_groups(texts.cast(pa.large_string()).fill_null(""), at_once):
        whole = group[0].as_py() if len(group) == 1 else ""
        carried: list[str] = []
        for piece in cut_text(whole, at_once) if len(whole) > at_once else [group]:
            owner, words = split_words(piece)
            if carried:
                owner = np.append(np.zeros(len(carried), owner.dtype), owner)
                words = pa.concat_arrays([pa.array(carried, words.type), words])
            new = [(at >= len(carried), at, crc) for at, crc in feature_hashes(owner, words, zeros)]
            at, crc = (np.concatenate([x[i][x[0]] for x in new]) for i in (1, 2))
            yield (first, len(group), np.bincount(owner[len(carried):], minlength=len(group)), owner[at],
                   (crc % np.uint32(buckets)).astype("i8"))
            carried = words[-(_LONGEST - 1):].to_pylist() if len(whole) > at_once else []


def cut_text(text: str, at_once: int) -> Iterator[pa.Array]:
    """A long text in pieces that end where a word does."""
    at = 0
    while at < len(text):
        end = min(len(text), at + at_once)
        while end < len(text) and (not text[end].isascii() or text[end].isalnum()):
            end += 1
        yield pa.array([text[at:end]], pa.large_string())
        at = end


def count_buckets(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the first column of ``texts`` fall into each bucket."""
    def count(batches):
        zeros, total = zero_tables(), np.zeros(buckets, "i8")
        for b in batches:
            for *_, found in text_features(b.column(0), buckets, zeros):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, "i8")
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of smoothed frequencies, rounded down."""
    buckets, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + buckets) / ((a + 1.0) * (t + buckets))))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], "i8")


def weigh_texts(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    def weigh(batches):
        zeros = zero_tables()
        for b in batches:
            words, features, weight = (np.zeros(len(b), "i8") for _ in range(3))
            for first, n, n_words, owner, found in text_features(b.column(1), len(gains), zeros):
                words[first:first + n] += n_words
                features[first:first + n] += np.bincount(owner, minlength=n)
                weight[first:first + n] += np.bincount(owner, gains[found], n).astype("i8")
            yield pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, (words, features, weight))],
                                             [id_col, "n_words", "n_features", "weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        weigh, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on ``key`` and ``seed`` alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def rank_highest(rows: DataFrame, score_col: str, id_col: str) -> DataFrame:
    """``rows`` with ``rank``, 1 for the highest score; equal scores rank by id.

    Tasks number ranges of scores, and the sizes of the ranges tell where each one starts.
    """
    order = [F.col(score_col).desc(), F.col(id_col)]
    numbered = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", 33).alias("__part")
    sizes = numbered.groupBy(part).count().orderBy("__part").toArrow()  # one row for each task
    starts = np.cumsum(sizes["count"].to_numpy()) - sizes["count"].to_numpy()
    table = rows.sparkSession.createDataFrame(pa.table({"__part": sizes["__part"], "__start": starts}))
    return (numbered.withColumn("__part", part).join(F.broadcast(table), "__part")
            .withColumn("rank", F.col("__start") + F.col("__place").bitwiseAND((1 << 33) - 1) + 1)
            .select(*rows.columns, "rank"))


def draw_like(docs: DataFrame, target: DataFrame, share: tuple[int, int] = (5, 100), least_words: int = 20,
              buckets: int = 10_000, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``n_words``, ``n_features``, ``weight``, ``score`` and, if it is drawn, ``rank``.

    ``target`` has the texts to resemble in its first column.  Of the documents with ``least_words`` or more,
    the fraction ``share`` is drawn, rounded down.
    """
    gains = bucket_gains(count_buckets(docs.select(text_col), buckets), count_buckets(target, buckets))
    scored = materialize(weigh_texts(docs, gains, id_col, text_col)
                         .withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed)))
    able = scored.filter(F.col("n_words") >= least_words)
    drawn = share[0] * able.count() // share[1]
    return (rank_highest(able, "score", id_col).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
            .unionByName(scored.filter(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))))
