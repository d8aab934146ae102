"""A bounded filter of values that occur more than once in a corpus.

Looking for repeated windows of text, most windows are dismissed by a small
sample of their content: every window has an *anchor*, the smallest hash among
its shorter pieces, and equal windows have equal anchors.  Only windows whose
anchor occurs twice in the corpus are worth comparing.

The repeated anchors are kept as a bitmap of fixed size, so it can be sent to all
executors however large the corpus is.  Bits shared by chance only let through
windows that a later, exact comparison dismisses.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 28


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def repeated_filters(anchors: DataFrame, least: tuple[int, ...], bits: int = FILTER_BITS) -> list[np.ndarray]:
    """For each number in ``least``, a bitmap over the leading ``bits`` of all ``anchor`` values whose ``n`` add up to it."""
    slot = F.shiftrightunsigned("anchor", 64 - bits) + 1
    marks = [F.bitmap_construct_agg(F.when(F.col("n") >= m, F.bitmap_bit_position(slot))).alias(f"least_{m}") for m in least]
    rows = (anchors.groupBy("anchor").agg(F.sum("n").alias("n")).filter(F.col("n") >= min(least))
            .groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(*marks).toArrow())
    out = [np.zeros(max(1 << (bits - 3), 4096), "u1") for _ in least]
    for bucket, *bitmaps in zip(*(c.to_pylist() for c in rows.columns), strict=True):
        for filled, bitmap in zip(out, bitmaps, strict=True):
            filled[4096 * (bucket - 1):4096 * bucket] = np.frombuffer(bitmap, "u1")
    return out


def repeated_filter(anchors: DataFrame, bits: int = FILTER_BITS) -> np.ndarray:
    """Bitmap over the leading ``bits`` of all ``anchor`` values whose ``n`` add up to 2 or more."""
    return repeated_filters(anchors, (2,), bits)[0]


def in_filter(values: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Whether each 64-bit value's bit is set."""
    slot = values >> np.uint64(64 - (len(bitmap).bit_length() + 2))
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype("u1")) & 1 > 0
