"""Connected components of a link table, and joins against sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``vertex`` and ``component`` (its smallest vertex) for every end of ``links`` (``a``, ``b``).

    Each round hooks every vertex to the neighbour that comes first in a random order,
    and then follows only the links between the hooks.  The links left shrink by a
    constant factor, so the number of rounds is logarithmic; each round's hooks are
    written to the shared checkpoint folder.
    """
    order = F.struct(F.xxhash64("b"), F.col("b"))
    edges = materialize(links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct())
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        ends = both.unionByName(both.select("a", F.col("a").alias("b")))
        hooks = materialize(ends.groupBy("a").agg(F.min_by("b", order).alias("hook")))
        rounds.append(hooks)
        far = hooks.select(F.col("a").alias("b"), F.col("hook").alias("far"))
        edges = materialize(edges.join(hooks, "a").join(far, "b").filter("hook <> far")
                            .select(F.least("hook", "far").alias("a"), F.greatest("hook", "far").alias("b"))
                            .distinct())
    if not rounds:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    roots = rounds[0].select(F.col("a").alias("vertex"), F.col("hook").alias("root"))
    for hooks in rounds[1:]:
        roots = (roots.join(hooks.withColumnRenamed("a", "root"), "root", "left")
                 .select("vertex", F.coalesce("hook", "root").alias("root")))
    roots = materialize(roots)
    smallest = roots.groupBy("root").agg(F.min("vertex").alias("component"))
    return roots.join(smallest, "root").select("vertex", "component")


def small_side(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for a broadcast if it has at most ``most_rows`` (narrow) rows; as it is
    beyond that, so the join shuffles."""
    return F.broadcast(df) if df.count() <= most_rows else df
