"""Mixing sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies: the
source's target over its size.  The expected copies are summed up along the
source, one random offset is added, and a document is emitted once for each
whole number its interval crosses.  Documents are lined up by size, so the
copies taken are spread evenly over short and long ones and the source's
total comes close to its target.

Sums are kept in whole units of 2**-24 copies, so no rounding can add or lose
a copy.  Sums run over blocks of a source (size class and id hash) and then
over the blocks, so a hot source is shared by many tasks.

Defined results: a null text has no words; a source without words takes
nothing; null is a source like others; repeated rows count one by one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT_BITS = 24


def word_count(text: Column) -> Column:
    """Words are runs of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` (words) of each source.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  A target stops at ``most`` times the source's size;
    what it leaves goes to the others by weight.  With sources in order of
    size over weight, the level that the others rise to is the highest of
    (words left) / (weight left) over the starting points of the list.
    """
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                             F.lit(len(weights))) + 1).cast("int"))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    onward = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumns({"weight": w, "limit": most * F.col("source_size")})
            .withColumn("left", share * F.sum("source_size").over(everything)
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("level", F.col("left") / F.sum("weight").over(onward))
            .select("source", "source_size",
                    F.least(F.col("weight") * F.max("level").over(everything), F.col("limit")).alias("target")))


def count_copies(sized: DataFrame, targets: DataFrame, id_col: str = "doc_id", seed: int = 0,
                 rows_per_block: int = 1_000_000) -> DataFrame:
    """``sized`` (with ``source`` and ``size``) plus ``source_size``, ``target`` and ``copies``."""
    blocks = max(1, math.ceil(sized.count() / rows_per_block))
    unit = 1 << UNIT_BITS
    t = targets.withColumnRenamed("source", "__source")
    rows = (sized.join(t, sized["source"].eqNullSafe(t["__source"])).drop("__source")
            .withColumns({
                "__step": F.coalesce(F.round(F.try_divide(F.col("target"), F.col("source_size")) * unit), F.lit(0))
                .cast("long"),
                "__class": -F.floor(8 * F.log2(F.col("size") + 1)),
                "__part": F.pmod(F.xxhash64(F.col(id_col), F.lit("part")), F.lit(blocks))}))
    before = Window.partitionBy("__s").orderBy("__c", "__p").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(F.col("source").alias("__s"), F.col("__class").alias("__c"), F.col("__part").alias("__p"))
              .agg(F.sum("__step").alias("__sum"))
              .select("__s", "__c", "__p", (F.coalesce(F.sum("__sum").over(before), F.lit(0))
                                            + F.pmod(F.xxhash64(F.lit(seed), F.col("__s")), F.lit(unit)))
                      .alias("__start")))
    upto = Window.partitionBy("source", "__class", "__part").orderBy(id_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.col("__start") + F.col("__upto")
    return (rows.withColumn("__upto", F.sum("__step").over(upto))
            .join(starts, F.col("source").eqNullSafe(F.col("__s")) & (F.col("__class") == F.col("__c"))
                  & (F.col("__part") == F.col("__p")))
            .withColumn("copies", F.shiftright(end, UNIT_BITS) - F.shiftright(end - F.col("__step"), UNIT_BITS))
            .select(*sized.columns, "source_size", "target", "copies"))


def mix_documents(docs: DataFrame, weights: Sequence[float], share: float, most: float, id_col: str = "doc_id",
                  text_col: str = "text", seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it."""
    sized = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_col).alias("id"), "source",
                        word_count(F.col(text_col)).alias("size"))
    targets = source_targets(sized.select("source", "size"), weights, share, most)
    counted = count_copies(sized, targets, "id", seed).filter("copies > 0")
    return counted.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
