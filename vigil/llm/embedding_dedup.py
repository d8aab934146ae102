"""Near-duplicate embeddings by NN-descent.

1. Equal vectors are collapsed into one that counts its copies.
2. Random hyperplanes deal the vectors into buckets, once for each of several tables;
   the best partners within a bucket seed each vector's neighbour list.
3. NN-descent: whoever shares a neighbour is compared, and the lists keep the best
   partners, until a round finds no new link.
4. Links (cosine of ``threshold`` or more) give connected components.  A list may be full of
   its own component, so steps 2 and 3 are repeated with new tables and partners from
   other components only, until no new link joins two components.
5. All links within a component are counted: members are compared in blocks, each pair of
   blocks in one task, and only counts leave the task.
6. An audit compares a sample of vectors with all others.  While less than ``recall`` of
   their links were found, the search goes on with more tables.

Defined results: cosines are computed in double precision; a vector that is null, zero,
of another length than most, or holds null or non-finite components links with nothing;
equal vectors are linked; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigil.llm.components import connected_components
from vigil.session import materialize

_BLOCK = 2_000
_PAIR = "a long, b long, cosine double"


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1."""
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    if not len(flat):
        return np.zeros((0, 1))
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype("f8").reshape(len(flat), -1)
    top = np.abs(rows).max(axis=1, keepdims=True)  # first, so that squares stay in range
    rows = rows / top
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def best_partners(ids: np.ndarray, rows: np.ndarray, own: np.ndarray,
                  most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(a, b, cosine)`` of each vector's ``most`` best partners outside its component ``own``."""
    most = min(most, len(ids) - 1)
    for at in range(0, len(ids) if most > 0 else 0, 512):
        cosine = rows[at:at + 512] @ rows.T
        cosine[own[at:at + 512, None] == own] = -2
        best = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
        cosine = np.take_along_axis(cosine, best, 1)
        outside = cosine > -1.5
        yield np.repeat(ids[at:at + 512], outside.sum(axis=1)), ids[best[outside]], cosine[outside]


def to_pairs(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    a, b, cosine = (np.concatenate(c) for c in zip(*found, strict=True)) if found else ([], [], [])
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "cosine": pa.array(cosine, pa.float64())})


def seed_pairs(vectors: DataFrame, n: int, size: int, tables: range, neighbours: int) -> DataFrame:
    """Best partners outside the own component within the buckets of the given tables.  A bucket
    holds some hundred vectors; a larger one is dealt into blocks, differently in each table."""
    bits = max(0, math.ceil(math.log2(max(n, 1) / 256)))
    planes = {t: np.random.default_rng([size, t]).standard_normal((size, bits)) for t in tables}

    def deal(batches):
        for b in batches:
            if len(b):
                rows = unit_rows(b.column(2))
                keys = np.stack([(rows @ p > 0) @ (1 << np.arange(bits)) for p in planes.values()], axis=1)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(keys.astype("i8").tolist(), pa.list_(pa.int64()))],
                                                 ["id", "component", "vector", "keys"])

    kind = vectors.schema["vector"].dataType.simpleString()
    dealt = (vectors.select("id", "component", "vector")
             .mapInArrow(deal, f"id long, component long, vector {kind}, keys array<long>")
             .select("id", "component", "vector", F.posexplode("keys").alias("at", "key")))
    sizes = dealt.groupBy("at", "key").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))

    def seed(table: pa.Table) -> pa.Table:
        return to_pairs(list(best_partners(table["id"].to_numpy(), unit_rows(table["vector"]),
                                           table["component"].to_numpy(), neighbours)))

    return (dealt.join(sizes, ["at", "key"])
            .withColumn("block", F.pmod(F.xxhash64("id", "at"), F.col("blocks")))
            .groupBy("at", "key", "block").applyInArrow(seed, _PAIR))


def keep_best(pairs: DataFrame, neighbours: int) -> DataFrame:
    """Neighbour lists: the best partners of each ``a``."""
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    return pairs.distinct().withColumn("rank", rank).filter(F.col("rank") <= neighbours).drop("rank")


def neighbours_of_neighbours(vectors: DataFrame, lists: DataFrame, neighbours: int) -> DataFrame:
    """Best partners outside the own component among the vectors that share a neighbour.  Of the
    many vectors that may list one neighbour, the closest take part."""
    ways = keep_best(lists.unionByName(lists.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine")),
                     2 * neighbours)
    gathered = (ways.select(F.col("a").alias("middle"), F.col("b").alias("id")).join(vectors, "id")
                .repartition("middle").sortWithinPartitions("middle"))

    def meet(batches):
        full = [b for b in batches if len(b)]
        if not full:
            return
        table = pa.Table.from_batches(full)
        middle, ids, own = (table[c].to_numpy() for c in ("middle", "id", "component"))
        rows = unit_rows(table["vector"])
        found, edges = [], [0, *(np.flatnonzero(np.diff(middle)) + 1).tolist(), len(middle)]
        for lo, hi in zip(edges, edges[1:]):
            found.extend(best_partners(ids[lo:hi], rows[lo:hi], own[lo:hi], 2))
        yield from to_pairs(found).to_batches()

    return gathered.select("middle", "id", "component", "vector").mapInArrow(meet, _PAIR)


def count_links(vectors: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``n`` and ``rows``: each vector's links within its component, counted in blocks, and
    the links with their copies."""
    sizes = components.groupBy("component").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    blocks = (components.join(sizes, "component")
              .withColumn("own", F.pmod(F.xxhash64("vertex"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("vertex").alias("id"), "component", "own", F.least("own", "other").alias("first"),
                      F.greatest("own", "other").alias("second")))

    def count(table: pa.Table) -> pa.Table:
        ids, rows, own = table["id"].to_numpy(), unit_rows(table["vector"]), table["own"].to_numpy()
        first, copies = own == table["first"][0].as_py(), table["copies"].to_numpy()
        linked = rows[first] @ (rows[first] if first.all() else rows[~first]).T >= threshold
        if first.all():
            np.fill_diagonal(linked, False)
            n, with_copies = linked.sum(axis=1), linked @ copies
        else:
            n, with_copies = np.zeros(len(ids), "i8"), np.zeros(len(ids), "i8")
            n[first], n[~first] = linked.sum(axis=1), linked.sum(axis=0)
            with_copies[first], with_copies[~first] = linked @ copies[~first], copies[first] @ linked
        return pa.table({"id": pa.array(ids), "n": pa.array(n, pa.int64()), "rows": pa.array(with_copies, pa.int64())})

    return (blocks.join(vectors, "id").select("component", "first", "second", "own", "id", "copies", "vector")
            .groupBy("component", "first", "second").applyInArrow(count, "id long, n long, rows long")
            .groupBy("id").agg(F.sum("n").alias("n"), F.sum("rows").alias("rows")))


def audit_links(vectors: DataFrame, sample: pa.Table, threshold: float) -> DataFrame:
    """``id`` and ``n``: true links of the vectors in ``sample``, which is small, among all others."""
    ids, rows = sample["id"].to_numpy(), unit_rows(sample["vector"])

    def count(batches):
        for b in batches:
            if len(b):
                linked = unit_rows(b.column(1)) @ rows.T >= threshold
                linked &= b.column(0).to_numpy()[:, None] != ids
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked.sum(axis=0).astype("i8"))], ["id", "n"])

    return vectors.select("id", "vector").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           threshold: float = 0.9, neighbours: int = 8, tables: int = 8, recall: float = 0.99,
                           audited: int = 500) -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` (smallest id reachable over links) and ``kept`` of each row."""
    spark = table.sparkSession
    every = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))) \
        & F.exists("vector", lambda x: x != 0)
    size = every.filter(sound).agg(F.mode(F.size("vector"))).first()[0] or 0
    members = materialize(every.filter(sound & (F.size("vector") == size)).dropDuplicates(["id"]))
    vectors = materialize(members.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")))
    firsts = materialize(members.join(vectors.select("vector", F.col("id").alias("first"), "copies"), "vector")
                         .select("id", "first", "copies"))
    n = vectors.count()
    sample = vectors.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(audited).toArrow()
    # Cosines within rounding of the threshold may fall on either side, so none of them is demanded.
    true = materialize(audit_links(vectors, sample, threshold + 1e-12).withColumnRenamed("n", "true"))

    links = spark.createDataFrame([], _PAIR)
    components = connected_components(links)
    done, reached = 0, 0.0
    while reached < recall:
        new = 1
        while new:
            labelled = (vectors.join(components.withColumnRenamed("vertex", "id"), "id", "left")
                        .withColumn("component", F.coalesce("component", "id")))
            lists = materialize(keep_best(seed_pairs(labelled, n, size, range(done, done + tables), neighbours), neighbours))
            before, new = 0, lists.filter(F.col("cosine") >= threshold).count()
            while new > before:
                better = neighbours_of_neighbours(labelled, lists, neighbours)
                lists = materialize(keep_best(lists.unionByName(better), neighbours))
                before, new = new, lists.filter(F.col("cosine") >= threshold).count()
            done += tables
            if new:
                links = links.unionByName(lists.filter(F.col("cosine") >= threshold))
                components = materialize(connected_components(links))
        counts = materialize(count_links(vectors, components, threshold))
        found, real = true.join(counts, "id", "left").agg(F.sum("n"), F.sum("true")).first()
        reached = (found or 0) / real if real else 1.0
    state = (firsts.join(counts.select(F.col("id").alias("first"), "rows"), "first", "left")
             .join(components.withColumnRenamed("vertex", "first"), "first", "left")
             .select("id", (F.coalesce("rows", F.lit(0)) + F.col("copies") - 1).alias("n"),
                     F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "id")
    return (every.select("id").join(state, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))
