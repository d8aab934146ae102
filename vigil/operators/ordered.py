"""Ordered scans over a log that stay parallel when one key is hot.

The replay needs running counts and "last event before this row" lookups
per route, per source and per alert key.  A plain window partitioned by the
key sends a hot key (one route or source can carry a large share of the log)
to one task.  These helpers split each key's log into ``bucket`` ranges of
the order column and scan in two levels:

1. a window per ``(key, bucket)``, which many tasks share;
2. a per-``(key, bucket)`` summary (one row per bucket that has events),
   scanned per key across buckets, which is small;

and combine the two.  The result equals the single window over the key.
Each scan reads its input three times, so its result is mostly written to the
checkpoint folder: later scans then start from a short plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import materialize


def bucket_of(order: Column, width: int) -> Column:
    """Bucket number of an order value: monotone, so buckets keep log order."""
    return F.floor(order / F.lit(int(width))).cast("bigint")


def _rejoin(df: DataFrame, summary: DataFrame, cols: list[str], out_cols: list[str]) -> DataFrame:
    renamed = summary.select(*[F.col(c).alias(f"__k_{c}") for c in cols], *out_cols)
    on = reduce(lambda a, b: a & b, [df[c].eqNullSafe(renamed[f"__k_{c}"]) for c in cols])
    joined = df.join(renamed, on, "left")
    return joined.drop(*[f"__k_{c}" for c in cols])


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                bucket: str, inclusive: bool = True) -> DataFrame:
    """``out`` = sum of ``value`` over the key's rows up to this one in ``order``
    (this row included when ``inclusive``)."""
    end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(*keys, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    local = df.withColumn("__local", F.coalesce(F.sum(value).over(local_w), F.lit(0)))
    totals = df.groupBy(*keys, bucket).agg(F.sum(value).alias("__total"))
    prefix_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("__offset", F.coalesce(F.sum("__total").over(prefix_w), F.lit(0))) \
        .drop("__total")
    joined = _rejoin(local, offsets, keys + [bucket], ["__offset"])
    return materialize(joined.withColumn(out, F.col("__local") + F.coalesce(F.col("__offset"), F.lit(0)))
                       .drop("__local", "__offset"))


def last_before(df: DataFrame, keys: list[str], order: list[str], value: str, out: str,
                bucket: str, descending: bool = False, written: bool = True) -> DataFrame:
    """``out`` = the last non-null ``value`` among the key's rows strictly
    before this one in ``order`` (strictly after it when ``descending``).

    A result that is read once, from an input that is cheap to read again, need not be ``written``."""
    order_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    bucket_col = F.col(bucket).desc() if descending else F.col(bucket).asc()
    local_w = Window.partitionBy(*keys, bucket).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("__local", F.last(value, ignorenulls=True).over(local_w))

    order_struct = F.struct(*[F.col(c) for c in order])
    pick = F.min_by if descending else F.max_by
    per_bucket = (df.filter(F.col(value).isNotNull())
                  .groupBy(*keys, bucket).agg(pick(F.col(value), order_struct).alias("__v"))
                  .withColumn("__side", F.lit(1)))
    wanted = (df.select(*keys, bucket).distinct()
              .withColumn("__v", F.lit(None).cast(df.schema[value].dataType))
              .withColumn("__side", F.lit(0)))
    scan_w = Window.partitionBy(*keys).orderBy(bucket_col, F.col("__side").asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carried = (wanted.unionByName(per_bucket)
               .withColumn("__carry", F.last("__v", ignorenulls=True).over(scan_w))
               .filter(F.col("__side") == 0)
               .select(*keys, bucket, "__carry"))
    joined = _rejoin(local, carried, keys + [bucket], ["__carry"])
    result = joined.withColumn(out, F.coalesce("__local", "__carry")).drop("__local", "__carry")
    return materialize(result) if written else result
