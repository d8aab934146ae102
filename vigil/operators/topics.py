"""Stored incidents (forum topics) and what is derived from their alert rows
and custom fields: firing counts, datacenters, titles, bodies, tags, the
firing list and the category filter.

Counts and distinct datacenters are aggregated per incident before any join,
so a hot incident contributes one row after map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import FIRING_TAG, incident_body, incident_title

BASE_TITLE_FIELD = "prom_alert_topic_base_title"
BODY_FIELD = "prom_alert_topic_body"
PREVIOUS_FIELD = "prom_previous_topic"
ALERTS_SLUG = "alerts"


def field_value(topic_fields: DataFrame, name: str, alias: str) -> DataFrame:
    """The greatest value of one custom field per topic."""
    return (topic_fields.filter(F.col("name") == name).groupBy("topic_id")
            .agg(F.max("value").alias(alias)))


def trimmed_integer(value: Column) -> Column:
    """A field value read as an integer after trimming; null when unreadable."""
    return F.trim(value).try_cast("bigint")


def previous_topic(topic_fields: DataFrame) -> DataFrame:
    """``prom_previous_topic`` per topic: the greatest readable integer."""
    return (topic_fields.filter(F.col("name") == PREVIOUS_FIELD)
            .select("topic_id", trimmed_integer(F.col("value")).alias("prev"))
            .groupBy("topic_id").agg(F.max("prev").alias("prev")))


def firing_counts(topics: DataFrame, alerts: DataFrame) -> DataFrame:
    counts = (alerts.filter(F.col("status") == "firing").groupBy("topic_id")
              .agg(F.count("*").alias("firing_count")))
    return (topics.select("topic_id").join(counts, "topic_id", "left")
            .select("topic_id", F.coalesce("firing_count", F.lit(0)).cast("bigint").alias("firing_count")))


def datacenters(topics: DataFrame, alerts: DataFrame) -> DataFrame:
    pairs = alerts.filter(F.col("datacenter").isNotNull()).select("topic_id", "datacenter").distinct()
    sets = pairs.groupBy("topic_id").agg(F.array_sort(F.collect_list("datacenter")).alias("datacenters"))
    return (topics.select("topic_id").join(sets, "topic_id", "left")
            .select("topic_id", F.coalesce("datacenters", F.array().cast("array<string>")).alias("datacenters")))


def titles(topics: DataFrame, alerts: DataFrame, topic_fields: DataFrame) -> DataFrame:
    base = field_value(topic_fields, BASE_TITLE_FIELD, "base")
    return (firing_counts(topics, alerts).join(base, "topic_id", "left")
            .select("topic_id", incident_title(F.col("base"), F.col("firing_count")).alias("title")))


def bodies(topics: DataFrame, topic_fields: DataFrame, base_url: str) -> DataFrame:
    text = field_value(topic_fields, BODY_FIELD, "text")
    prev = previous_topic(topic_fields)
    live = topics.filter(F.col("deleted_at").isNull()).select(F.col("topic_id").alias("prev"),
                                                              F.col("created_at").alias("prev_created_at"))
    j = (topics.select("topic_id").join(text, "topic_id", "left").join(prev, "topic_id", "left")
         .join(live, "prev", "left"))
    return j.select("topic_id", incident_body(F.col("text"), F.col("prev"), F.col("prev_created_at"),
                                              base_url).alias("body"))


def _same_set(a: Column, b: Column) -> Column:
    return F.array_sort(F.array_distinct(a)) == F.array_sort(F.array_distinct(b))


def merged_tags(topics: DataFrame, alerts: DataFrame) -> DataFrame:
    dcs = datacenters(topics, alerts)
    fc = firing_counts(topics, alerts)
    stored = F.coalesce(F.col("tags"), F.array().cast("array<string>"))
    union = F.array_remove(F.array_union(stored, F.col("datacenters")), FIRING_TAG)
    tags = F.array_sort(F.array_distinct(F.when(F.col("firing_count") > 0, F.concat(union, F.array(F.lit(FIRING_TAG))))
                                         .otherwise(union)))
    return (topics.select("topic_id", "tags").join(dcs, "topic_id").join(fc, "topic_id")
            .select("topic_id", tags.alias("merged"), stored.alias("stored"))
            .select("topic_id", F.col("merged").alias("tags"), (~_same_set("merged", "stored")).alias("changed")))


def alert_categories(receivers: DataFrame) -> DataFrame:
    return receivers.filter(F.col("category_id").isNotNull()).select("category_id").distinct()


def firing_incidents(topics: DataFrame, alerts: DataFrame, receivers: DataFrame,
                     category_ids: list[int] | None = None) -> DataFrame:
    """Open, undeleted incidents in the given categories (by default every
    category with a receiver) with their firing row count; one row per incident."""
    if category_ids:
        cats = topics.sparkSession.createDataFrame([(int(c),) for c in category_ids], "category_id bigint")
    else:
        cats = alert_categories(receivers)
    counts = (alerts.filter(F.col("status") == "firing").groupBy("topic_id")
              .agg(F.count("*").alias("firing_count")))
    return (topics.filter(~F.col("closed") & F.col("deleted_at").isNull())
            .join(cats, "category_id", "left_semi")
            .join(counts, "topic_id")
            .select("topic_id", "category_id", F.col("firing_count").cast("bigint")))


def list_incidents(topics: DataFrame, alerts: DataFrame, receivers: DataFrame) -> DataFrame:
    """Each category's topic list when firing status is requested: alert
    categories keep only their firing incidents, others are unfiltered."""
    cats = alert_categories(receivers).withColumn("alert_category", F.lit(True))
    firing = (alerts.filter(F.col("status") == "firing").select("topic_id").distinct()
              .withColumn("has_firing", F.lit(True)))
    base = topics.filter(F.col("deleted_at").isNull()).select("category_id", "topic_id", "closed")
    j = base.join(cats, "category_id", "left").join(firing, "topic_id", "left")
    keep = F.col("alert_category").isNull() | (F.coalesce("has_firing", F.lit(False)) & ~F.col("closed"))
    return j.filter(keep).select("category_id", "topic_id")


def _double(nodes: DataFrame, rounds: int) -> DataFrame:
    """Pointer doubling over ``(v, nxt, w, mn)``: after ``k`` rounds ``nxt`` is
    the node ``2^k`` steps ahead (walks stop at nodes pointing to themselves),
    ``w`` the steps taken and ``mn`` the smallest node passed.  It ends early once
    every walk has stopped."""
    from vigil.session import materialize
    cur = nodes
    for _ in range(rounds):
        ahead = cur.select(F.col("v").alias("a_v"), F.col("nxt").alias("a_nxt"), F.col("w").alias("a_w"),
                           F.col("mn").alias("a_mn"))
        cur = materialize(cur.join(ahead, cur["nxt"] == ahead["a_v"])
                          .select("v", F.col("a_nxt").alias("nxt"), (F.col("w") + F.col("a_w")).alias("w"),
                                  F.least("mn", "a_mn").alias("mn"), (F.col("a_w") > 0).alias("moved")))
        if cur.filter("moved").isEmpty():
            break
    return cur


def incident_chains(topics: DataFrame, topic_fields: DataFrame) -> DataFrame:
    """Each incident's chain of predecessor links followed back to its first
    incident, with the depth; a walk that would revisit a topic stops there.

    The links form a graph where every topic has at most one predecessor.
    Pointer doubling gives, in a logarithmic number of joins, the end of
    every walk that reaches a first incident.  Walks that run into a cycle
    are resolved with the cycle's length and the walk's distance to it:
    the walk stops at the cycle node just before the one it entered by.
    """
    prev = (previous_topic(topic_fields).filter(F.col("prev").isNotNull())
            .join(topics.select(F.col("topic_id").alias("prev")), "prev", "left_semi"))
    nodes = topics.select(F.col("topic_id").alias("v")).join(
        prev.select(F.col("topic_id").alias("v"), "prev"), "v", "left")
    n = nodes.count()
    rounds = max(1, (max(n, 1)).bit_length() + 1)
    start = nodes.select("v", F.coalesce("prev", "v").alias("nxt"),
                         F.when(F.col("prev").isNotNull(), 1).otherwise(0).cast("bigint").alias("w"),
                         F.col("v").alias("mn"))
    walked = _double(start, rounds)
    has_prev = nodes.select(F.col("v").alias("end"), F.col("prev").isNotNull().alias("end_has_prev"))
    ends = walked.join(has_prev, walked["nxt"] == has_prev["end"])
    acyclic = ends.filter(~F.col("end_has_prev")).select(
        F.col("v").alias("topic_id"), F.col("nxt").alias("root_topic_id"), F.col("w").alias("depth"),
        F.lit(False).alias("cyclic"))

    # nodes on cycles: where walks that never end arrive after 2^rounds steps
    cycle = (ends.filter("end_has_prev").select(F.col("nxt").alias("v")).distinct()
             .withColumn("on_cycle", F.lit(True)))
    cyc_ids = walked.join(cycle, "v").select("v", F.col("mn").alias("cycle_id"))
    lengths = cyc_ids.groupBy("cycle_id").agg(F.count("*").alias("cycle_len"))
    # distance to the cycle: walk again with cycle nodes made absorbing
    flagged = nodes.join(cycle, "v", "left")
    to_cycle = flagged.select(
        "v", F.when(F.col("on_cycle").isNull() & F.col("prev").isNotNull(), F.col("prev"))
        .otherwise(F.col("v")).alias("nxt"),
        F.when(F.col("on_cycle").isNull() & F.col("prev").isNotNull(), 1).otherwise(0).cast("bigint").alias("w"),
        F.col("v").alias("mn"))
    tails = _double(to_cycle, rounds).select("v", F.col("nxt").alias("entry"), F.col("w").alias("tail"))
    # the cycle node whose predecessor is the entry node
    before_entry = (nodes.join(cycle, "v").select(F.col("v").alias("stop"), F.col("prev").alias("entry")))
    cyclic = (tails.join(cycle.select(F.col("v").alias("entry")), "entry")
              .join(before_entry, "entry")
              .join(cyc_ids.select(F.col("v").alias("entry"), "cycle_id"), "entry")
              .join(lengths, "cycle_id")
              .select(F.col("v").alias("topic_id"), F.col("stop").alias("root_topic_id"),
                      (F.col("tail") + F.col("cycle_len") - 1).cast("int").alias("depth"),
                      F.lit(True).alias("cyclic")))
    return acyclic.unionByName(cyclic)
