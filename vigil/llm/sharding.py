"""Sharding by rendezvous hashing.

Every shard draws a score from the record's key; the highest score wins.  A
shard of twice the weight wins twice the records.  A score depends on nothing
but the key and the shard, so one more shard only takes the records it wins:
none moves between the old shards.

Defined results: equal keys share a shard; a null key is a key like others;
an empty table stays empty.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shard_score(key: Column, shard: Column, weight: Column) -> Column:
    """``-weight / ln(u)`` with ``u`` uniform in (0, 1) from the hash of key and shard."""
    u = (F.shiftrightunsigned(F.xxhash64(key, shard), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    return -weight / F.ln(u)


def winning_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) with the highest score for ``key``."""
    shards = F.array(*[F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights)])
    scored = F.transform(shards, lambda s: F.struct(shard_score(key, s["shard"], s["weight"]).alias("score"),
                                                    s["shard"].alias("shard")))
    return F.array_max(scored)["shard"]


def number_within(records: DataFrame, group: str, key: str, out: str = "slot",
                  rows_per_block: int = 1_000_000) -> DataFrame:
    """Number each group's records from 0 without gaps.

    A group is cut into blocks by key hash; a record's number is its place in the
    block plus the sizes of the blocks before, so no task sorts a whole group.
    """
    blocks = max(1, math.ceil(records.count() / rows_per_block))
    block = F.pmod(F.xxhash64(F.col(key), F.lit("block")), F.lit(blocks))
    blocked = records.withColumn("__block", block)
    before = Window.partitionBy("__g").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocked.groupBy(F.col(group).alias("__g"), F.col("__block").alias("__b")).agg(F.count("*").alias("__n"))
              .select("__g", "__b", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    place = F.row_number().over(Window.partitionBy(group, "__block").orderBy(key)) - 1
    return (blocked.withColumn("__place", place)
            .join(starts, F.col(group).eqNullSafe(F.col("__g")) & (F.col("__block") == F.col("__b")))
            .withColumn(out, F.col("__start") + F.col("__place"))
            .drop("__block", "__place", "__g", "__b", "__start"))


def shard_records(records: DataFrame, key: str, weights: Sequence[float], next_weight: float = 1.0) -> DataFrame:
    """``records`` with ``shard``, its ``slot`` there, and ``grown_shard``: the shard once
    one more, of weight ``next_weight``, is added."""
    placed = records.withColumns({"shard": winning_shard(F.col(key), weights),
                                  "grown_shard": winning_shard(F.col(key), [*weights, next_weight])})
    return number_within(placed, "shard", key)
