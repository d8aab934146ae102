"""Near-duplicate documents: MinHash bands, then sequential Bayesian verification.

1. Each document becomes the set of its five-word shingles, a MinHash
   signature and one key per signature band.  Documents with equal sets are
   one node from here on.
2. Nodes that share a band key are candidates.  Each bucket is tied to its
   smallest node, and the connected nodes form a *family*: every candidate pair
   lies within one.  No pair is written anywhere.
3. Each family's texts meet in one group.  There the signatures of candidates
   are compared a batch at a time; a pair is dropped once the posterior
   probability that its similarity reaches the threshold falls below
   ``miss_probability``.  Survivors are verified on their full shingle sets.
   Pairs that are connected already need no check.
4. A family too heavy for one task is dealt out by bucket, and a heavy bucket in
   blocks, each pair of blocks to one group.  Links found in different groups
   are joined by connected components.

Defined results: texts are lower-cased (A-Z); with fewer than five words the whole
sequence is the only shingle; a text without words (or null) is linked with
nothing; ties and repeated rows end in one group under the smallest id; an id
with several texts stands for all of them; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.components import connected_components, small_side
from vigil.llm.shingles import scramble, sequence_hashes, word_hashes
from vigil.session import materialize

BANDS, ROWS = 32, 5
_RANDOM = np.random.default_rng(20_26)
_MASKS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype="u4")
_FACTORS = _RANDOM.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype="u4") | np.uint32(1)


def shingle_sets(texts: Iterable[str | None], words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    lower = [(t or "").encode().lower() for t in texts]
    return [np.unique(sequence_hashes(w, words)) for w in word_hashes(lower)]


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash signature of a set that is not empty."""
    top, least = (shingles >> np.uint64(32)).astype("u4"), None
    for at in range(0, len(top), 4096):  # long texts in parts, so memory stays small
        part = ((top[at:at + 4096] ^ _MASKS) * _FACTORS).min(axis=1)
        least = part if least is None else np.minimum(least, part)
    return least


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature (a row each)."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS).astype("u8")
    keys = np.broadcast_to(np.arange(BANDS, dtype="u8"), parts.shape[:2])
    for i in range(ROWS):
        keys = scramble(keys * np.uint64(31) + parts[:, :, i])
    return keys


def least_matches(threshold: float, miss_probability: float, step: int = ROWS * 8) -> list[tuple[int, int]]:
    """``(n, m)``: after ``n`` signature values a pair with fewer than ``m`` matches is dropped.

    With a uniform prior, the similarity reaches ``threshold`` after ``m`` matches of ``n``
    with the probability that a binomial(n + 1, threshold) variable is at most ``m``.
    """
    out = []
    for n in range(step, BANDS * ROWS + 1, step):
        total, m = 0.0, -1
        while total < miss_probability:
            m += 1
            total += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
        out.append((n, m))
    return out


def verify_family(ids: list[int], sets: list[np.ndarray], percent: int,
                  rules: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Links that connect whatever is connected by pairs with ``100 * common >= percent * union``
    among the candidates (nodes that share a band key)."""
    signatures = np.stack([signature(s) for s in sets])
    keys = band_keys(signatures)
    lengths = np.array([len(s) for s in sets])
    number = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(lengths)
    mark = np.zeros(number.max() + 1, bool)
    group, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        others = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        others = others[(keys[others] == keys[i]).any(axis=1)]
        matches, done = np.zeros(len(others), "i8"), 0
        for n, m in rules:
            matches += (signatures[others, done:n] == signatures[i, done:n]).sum(axis=1)
            others, matches, done = others[matches >= m], matches[matches >= m], n
        if not len(others):
            continue
        mark[number[ends[i] - lengths[i]:ends[i]]] = True
        spans = [number[ends[j] - lengths[j]:ends[j]] for j in others]
        common = np.add.reduceat(mark[np.concatenate(spans)].astype("i8"), np.cumsum([0, *map(len, spans[:-1])]))
        mark[number[ends[i] - lengths[i]:ends[i]]] = False
        for j in others[100 * common >= percent * (lengths[i] + lengths[others] - common)]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((ids[i], ids[j]))
    return links


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, a 128-bit hash of the shingle set and the band keys (null without words)."""
    def sketch(batches):
        for b in batches:
            sets = shingle_sets(b.column(1).to_pylist(), words)
            some = [i for i, s in enumerate(sets) if len(s)]
            found = band_keys(np.stack([signature(sets[i]) for i in some])).view("i8") if some else []
            keys, high, low = ([None] * len(sets) for _ in range(3))
            for i, k in zip(some, found, strict=True):
                keys[i] = k
                high[i] = int(sets[i].sum(dtype="u8").view("i8"))
                low[i] = int(scramble(sets[i]).sum(dtype="u8").view("i8"))
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(high, pa.int64()),
                 pa.array(low, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n_shingles", "high", "low", "keys"])

    return docs.mapInArrow(sketch, "id long, n_shingles long, high long, low long, keys array<long>")


def candidate_groups(nodes: DataFrame, group_shingles: int) -> DataFrame:
    """``id`` and ``part``: nodes of one part are to be compared.  Parts hold about
    ``group_shingles`` shingles at most, unless one text alone has more."""
    buckets = nodes.select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = (buckets.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n"),
                                         F.sum("n_shingles").alias("weight")).filter("n > 1"))
    stars = materialize(buckets.join(shared, "key").select("key", "id", "first", "weight"))
    family = materialize(connected_components(stars.select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
                         .select(F.col("vertex").alias("id"), F.col("component").alias("family"))
                         .join(nodes.select("id", "n_shingles"), "id"))
    heavy = family.groupBy("family").agg(F.sum("n_shingles").alias("total")).filter(F.col("total") > group_shingles)
    whole = family.join(heavy, "family", "left_anti").select("id", F.array(F.lit(0), F.col("family")).alias("part"))
    blocks = F.ceil(2 * F.col("weight") / group_shingles).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    split = (stars.join(family.join(heavy, "family", "left_semi").select("id"), "id", "left_semi")
             .withColumn("blocks", blocks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", F.array(F.lit(1), "key", F.least("own", "other"), F.greatest("own", "other"))
                     .alias("part")))
    return whole.unionByName(split)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 75, miss_probability: float = 1e-6,
                    group_shingles: int = 4_000_000) -> DataFrame:
    """``id_col``, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept`` of each row.

    Two documents are linked when their shingle sets share ``percent`` of their union or more.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = materialize(sketch_documents(texts, words))
    equal = (sketches.filter("n_shingles > 0").groupBy("high", "low")
             .agg(F.min(F.struct("id", "n_shingles", "keys")).alias("node")))
    nodes = materialize(equal.select("high", "low", "node.*"))
    parts = materialize(candidate_groups(nodes, group_shingles))
    rules = least_matches(percent / 100, miss_probability)

    def verify(table: pa.Table) -> pa.Table:
        ids = table["id"].to_pylist()
        links = verify_family(ids, shingle_sets(table["text"].to_pylist(), words), percent, rules)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    links = (texts.filter("text is not null").join(small_side(parts), "id").select("part", "id", "text")
             .groupBy("part").applyInArrow(verify, "a long, b long"))
    components = connected_components(links)
    named = (nodes.select("high", "low", F.col("id").alias("vertex")).join(components, "vertex", "left")
             .select("high", "low", F.coalesce("component", "vertex").alias("component")))
    component = F.coalesce("component", "id")
    return (sketches.drop("keys").join(named, ["high", "low"], "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, that of the smallest id."""
    dropped = materialize(near_duplicates(docs, id_col, **settings).filter("not kept").select(id_col).distinct())
    return docs.join(small_side(dropped), id_col, "left_anti").select(*docs.columns)
