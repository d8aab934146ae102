"""Per-incident alert reports over stored alert rows.

A report groups an incident's alerts into sections by status (firing,
suppressed, stale, resolved; other statuses are left out), then into groups
by datacenter, a null datacenter forming its own group that sorts last.

``topic_id`` is skewed: one incident can hold a large share of all rows.
Every report is therefore computed on per-group aggregates (partial
aggregation before the shuffle, one row per group afterwards); windows run
over the aggregates, never over raw rows of one incident, and per-row
outputs join the small group table back on the group key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORTED_STATUSES = ["firing", "suppressed", "stale", "resolved"]
# Section headings shown for the reported statuses, in section order.
HEADINGS = {"firing": "Firing", "suppressed": "Silenced", "stale": "Stale", "resolved": "History"}
LARGE_SECTION = 30

GROUP = ["topic_id", "status", "datacenter"]


def status_rank(status: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in REPORTED_STATUSES]), status).cast("int")


def heading(status: Column) -> Column:
    out = None
    for s, h in HEADINGS.items():
        out = F.when(status == s, F.lit(h)) if out is None else out.when(status == s, F.lit(h))
    return out


def reported(alerts: DataFrame) -> DataFrame:
    return alerts.filter(F.col("status").isin(*REPORTED_STATUSES))


def group_summary(alerts: DataFrame) -> DataFrame:
    """Per (topic, status, datacenter): count, first source by id, status total,
    whether any description is worth a column, section rank and position."""
    groups = (reported(alerts).groupBy(*GROUP)
              .agg(F.count("*").alias("alert_count"),
                   F.min_by("external_url", "id").alias("first_external_url"),
                   F.coalesce(F.bool_or(F.col("description").isNotNull() & (F.col("description") != "")),
                              F.lit(False)).alias("show_description")))
    by_status = Window.partitionBy("topic_id", "status")
    by_topic = Window.partitionBy("topic_id").orderBy(F.col("status_rank"), F.col("datacenter").asc_nulls_last())
    return (groups.withColumn("status_total", F.sum("alert_count").over(by_status))
            .withColumn("status_rank", status_rank(F.col("status")))
            .withColumn("heading", heading(F.col("status")))
            .withColumn("group_position", F.row_number().over(by_topic).cast("int")))


def sections(alerts: DataFrame, threshold: int = LARGE_SECTION) -> DataFrame:
    """Per (topic, status): total and whether it is collapsed, that is, it or an
    earlier section of the topic has more than ``threshold`` alerts."""
    totals = (reported(alerts).groupBy("topic_id", "status").agg(F.count("*").alias("total"))
              .withColumn("status_rank", status_rank(F.col("status"))))
    upto = Window.partitionBy("topic_id").orderBy("status_rank").rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    return totals.withColumn("collapsed", F.max(F.col("total") > threshold).over(upto))


def ordered_rows(alerts: DataFrame) -> DataFrame:
    """Every reported row with its heading, section rank and group position."""
    groups = group_summary(alerts).select(
        *[F.col(c).alias(f"g_{c}") for c in GROUP], "heading", "status_rank", "group_position")
    rows = reported(alerts).select("id", *GROUP)
    on = ((rows["topic_id"] == groups["g_topic_id"]) & (rows["status"] == groups["g_status"])
          & rows["datacenter"].eqNullSafe(groups["g_datacenter"]))
    return rows.join(groups, on).select("id", "topic_id", "heading", "status_rank", "group_position")


def full_report(alerts: DataFrame, threshold: int = LARGE_SECTION) -> DataFrame:
    g = group_summary(alerts)
    s = sections(alerts, threshold).select("topic_id", "status", "collapsed")
    return (g.join(s, ["topic_id", "status"])
            .select(*GROUP, "heading", "group_position", "alert_count", "status_total", "first_external_url",
                    "show_description", "collapsed"))


ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
EXPORT_FIELDS = ["identifier", "status", "datacenter", "description", "starts_at", "ends_at", "external_url",
                 "generator_url", "link_url", "link_text", "last_suppressed_at"]


def export_alert_data(alerts: DataFrame) -> DataFrame:
    """One JSON array per incident, its alerts ordered by id, nulls kept.

    The array is built from a per-incident sorted list: the output row of an
    incident holds all of its alerts by definition.
    """
    def field(name: str) -> Column:
        c = F.col(name)
        if name in ("starts_at", "ends_at", "last_suppressed_at"):
            c = F.date_format(c, ISO_MILLIS)
        return c.alias(name)

    item = F.struct(F.col("id"), F.struct(*[field(n) for n in EXPORT_FIELDS]).alias("a"))
    grouped = alerts.groupBy("topic_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    data = F.transform(F.col("items"), lambda x: x["a"])
    return grouped.select("topic_id", F.size("items").cast("bigint").alias("alert_count"),
                          F.to_json(data, {"ignoreNullFields": "false"}).alias("alert_data"))
