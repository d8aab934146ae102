"""Jobs over the stored dump (alert rows, topics and their fields, receivers,
posts and forum dimensions): reports, display columns, links, maintenance,
and one merge step of a day's deliveries into the stored state.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; keyword
arguments carry the thresholds and reference times, with the defaults the
receiver uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions import links
from vigil.functions.text import DEFAULT_BASE_URL, digest_line, link_text, time_range
from vigil.operators import maintenance, merge, reports, topics
from vigil.plans.replay import AlertLog, ReplaySettings
from vigil.session import scratch_path
from vigil.sources.tables import Tables
from vigil.sources.versions import publish

DEFAULT_AS_OF = links.DEFAULT_AS_OF
SUPPRESSION_HORIZON_DAYS = 90


# ----- status groups and conflicts ------------------------------------
def alerts_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    from vigil.functions.statuses import status_group
    a = Tables(spark, data_dir).alert_rows
    return a.select("id", "topic_id", "status", status_group(F.col("status")).alias("status_group"))


def active_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert keys with more than one active stored row."""
    a = merge.stored_alerts(Tables(spark, data_dir).alert_rows).filter("active")
    return (a.groupBy(*merge.KEY).agg(F.count("*").alias("active_rows"), F.min("id").alias("min_id"),
                                      F.max("id").alias("max_id"))
            .filter(F.col("active_rows") > 1))


# ----- stored incidents -------------------------------------------------
def firing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return topics.firing_counts(t.topics, t.alert_rows)


def incident_datacenters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return topics.datacenters(t.topics, t.alert_rows)


def incident_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return topics.titles(t.topics, t.alert_rows, t.topic_fields)


def incident_bodies(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    t = Tables(spark, data_dir)
    return topics.bodies(t.topics, t.topic_fields, base_url)


def merge_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return topics.merged_tags(t.topics, t.alert_rows)


def alert_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.alert_categories(Tables(spark, data_dir).receivers)


def firing_incidents(spark: SparkSession, data_dir: str, category_ids: list[int] | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    return topics.firing_incidents(t.topics, t.alert_rows, t.receivers, category_ids)


def list_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return topics.list_incidents(t.topics, t.alert_rows, t.receivers)


def incident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return topics.incident_chains(t.topics, t.topic_fields)


# ----- reports ----------------------------------------------------------
def status_datacenter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    g = reports.group_summary(Tables(spark, data_dir).alert_rows)
    return g.select(*reports.GROUP, "alert_count", "first_external_url", "status_total")


def groups_with_description(spark: SparkSession, data_dir: str) -> DataFrame:
    g = reports.group_summary(Tables(spark, data_dir).alert_rows)
    return g.select(*reports.GROUP, "show_description")


def flag_large_groups(spark: SparkSession, data_dir: str, threshold: int = reports.LARGE_SECTION) -> DataFrame:
    s = reports.sections(Tables(spark, data_dir).alert_rows, threshold)
    return s.select("topic_id", "status", "total", "collapsed")


def order_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ordered_rows(Tables(spark, data_dir).alert_rows)


def incident_alert_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.full_report(Tables(spark, data_dir).alert_rows)


def export_alert_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each incident's alerts as one JSON array, also written as a folder of JSON records."""
    exported = reports.export_alert_data(Tables(spark, data_dir).alert_rows)
    path = out_dir or scratch_path(spark, "export")
    exported.write.json(path)
    return spark.read.schema(exported.schema).json(path)


# ----- display columns and links ----------------------------------------
def alert_digest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Tables(spark, data_dir).alert_rows
    return a.select("id", digest_line(F.col("identifier"), F.col("datacenter"), F.col("starts_at"),
                                      F.col("description")).alias("line"))


def alert_time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Tables(spark, data_dir).alert_rows
    return a.select("id", time_range(F.col("starts_at"), F.col("ends_at")).alias("range_text"))


def flag_recently_suppressed(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             horizon_days: int = SUPPRESSION_HORIZON_DAYS) -> DataFrame:
    a = Tables(spark, data_dir).alert_rows
    return a.select("id", *_suppression_columns(as_of, horizon_days))


def _suppression_columns(as_of: str, horizon_days: int):
    cutoff = F.to_timestamp(F.lit(as_of)) - F.expr(f"make_dt_interval({int(horizon_days)}, 0, 0, 0)")
    lsa = F.col("last_suppressed_at")
    return [F.coalesce(lsa >= cutoff, F.lit(False)).alias("recently_suppressed"),
            F.to_date(lsa).alias("suppressed_date")]


def _rewritten(spark: SparkSession, data_dir: str, column: str, pattern: str, build, as_of: str) -> DataFrame:
    a = Tables(spark, data_dir).alert_rows
    url = F.col(column)
    hit = a.filter(links.matches(url, pattern) & links.is_absolute_url(url))
    return hit.select("id", build(url, F.col("starts_at"), F.col("ends_at"), as_of).alias("url"))


def graph_window_links(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       pattern: str = links.GRAPH_PATTERN) -> DataFrame:
    return _rewritten(spark, data_dir, "generator_url", pattern, links.graph_window_url, as_of)


def grafana_links(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, pattern: str = "/d/") -> DataFrame:
    return _rewritten(spark, data_dir, "link_url", pattern, links.dashboard_url, as_of)


def kibana_links(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                 pattern: str = links.LOG_SEARCH_PATTERN) -> DataFrame:
    return _rewritten(spark, data_dir, "link_url", pattern, links.log_search_url, as_of)


def _link_columns(as_of: str, patterns: dict[str, str | None]):
    def one(col: str):
        return links.display_link(F.col(col), F.col("starts_at"), F.col("ends_at"), as_of, **patterns)
    return [one("generator_url").alias("generator_link"), one("link_url").alias("extra_link"),
            link_text(F.col("link_text")).alias("link_text")]


def enrich_links(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                 **patterns: str | None) -> DataFrame:
    """Display links of every stored alert; ``patterns`` are those of ``links.display_link``."""
    a = Tables(spark, data_dir).alert_rows
    return a.select("id", *_link_columns(as_of, patterns))


def alert_rows_view(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                    horizon_days: int = SUPPRESSION_HORIZON_DAYS, **patterns: str | None) -> DataFrame:
    """Every display column of a stored alert in one projection (no joins)."""
    a = Tables(spark, data_dir).alert_rows
    return a.select("id", "status", "datacenter", "description", *_link_columns(as_of, patterns),
                    time_range(F.col("starts_at"), F.col("ends_at")).alias("range_text"),
                    *_suppression_columns(as_of, horizon_days),
                    digest_line(F.col("identifier"), F.col("datacenter"), F.col("starts_at"),
                                F.col("description")).alias("line"))


# ----- maintenance ------------------------------------------------------
def repair_null_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Tables(spark, data_dir).alert_rows
    return maintenance.repair_null_identifiers(a).select("id", "topic_id", "external_url", "identifier")


def backfill_link_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    a = Tables(spark, data_dir).alert_rows
    return maintenance.backfill_link_columns(a).select("id", "generator_url", "link_url", "link_text",
                                                       "last_suppressed_at")


def migrate_legacy_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The alert dump in the current schema, written as a new version of table ``alerts``."""
    return publish(spark, {"alerts": maintenance.migrate_alerts(Tables(spark, data_dir).alert_rows)}, out_dir)["alerts"]


def import_legacy_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert rows from the topics' history fields.

    Writes a new version of table ``alerts``: the stored rows and the imported ones,
    which have no id yet.
    """
    t = Tables(spark, data_dir)
    imported = maintenance.import_legacy_history(t.topic_fields, t.topics)
    publish(spark, {"alerts": t.alert_rows.unionByName(imported, allowMissingColumns=True)}, out_dir)
    return imported


def receiver_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return maintenance.receiver_routes(Tables(spark, data_dir).receivers)


def register_receivers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether each registration is accepted, and why not.

    Writes the tables ``receivers`` (accepted ones, with an empty routing map) and ``rejected``.
    """
    t = Tables(spark, data_dir)
    checked = maintenance.register_receivers(t.receivers, t.categories, t.forum_groups)
    publish(spark, {
        "receivers": checked.filter("accepted").select(
            "receiver_id", "category_id", "assignee_group_id", "created_at", "created_by", F.lit("{}").alias("topic_map")),
        "rejected": checked.filter("not accepted").select("receiver_id", "reason")}, out_dir)
    return checked.select("receiver_id", "accepted", "reason")


def prune_receivers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Receivers removed with their category or group.

    Writes the tables ``receivers`` and ``routes`` without the removed ones.
    """
    t = Tables(spark, data_dir)
    removed = maintenance.prune_receivers(t.receivers, t.categories, t.forum_groups)
    left = t.receivers.join(removed, "receiver_id", "left_anti")
    publish(spark, {"receivers": left, "routes": maintenance.receiver_routes(left)}, out_dir)
    return removed


def prune_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Alert rows of destroyed topics.  Writes the remaining ones as a new version of table ``alerts``."""
    t = Tables(spark, data_dir)
    publish(spark, {"alerts": t.alert_rows.join(t.topics.select("topic_id"), "topic_id", "left_semi")}, out_dir)
    return maintenance.prune_alerts(t.alert_rows, t.topics)


def filter_link_notifications(spark: SparkSession, data_dir: str, slug: str = topics.ALERTS_SLUG) -> DataFrame:
    t = Tables(spark, data_dir)
    return maintenance.filter_link_notifications(t.posts, t.topics, t.categories, slug)


# ----- one merge step of a day's deliveries -----------------------------
BATCH_DAY = "2026-03-15"


def _day_log(spark: SparkSession, data_dir: str, day: str) -> AlertLog:
    t = Tables(spark, data_dir)
    start = F.to_timestamp(F.lit(day))
    end = start + F.expr("INTERVAL 1 DAY")
    d = t.deliveries.filter((F.col("received_at") >= start) & (F.col("received_at") < end))
    return AlertLog(d, t.closures, t.receivers, t.categories, settings=ReplaySettings())


def merge_batch(spark: SparkSession, data_dir: str, day: str = BATCH_DAY) -> DataFrame:
    """The day's webhook alerts routed by the stored routing maps, taken as
    one delivery: first row per alert key, open incidents only."""
    t = Tables(spark, data_dir)
    log = _day_log(spark, data_dir, day)
    rows = log.webhook_rows
    routed = merge.route_to_topics(rows, maintenance.receiver_routes(t.receivers), "group_alertname")
    first = merge.first_per_key(routed, merge.KEY)
    return merge.keep_open(first, t.topics)


def keep_open_incident_alerts(spark: SparkSession, data_dir: str, day: str = BATCH_DAY) -> DataFrame:
    return merge_batch(spark, data_dir, day).select("seq", "pos", "topic_id", "external_url", "identifier",
                                                    "status")


def upsert_firing(spark: SparkSession, data_dir: str, day: str = BATCH_DAY) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge.upsert_firing(merge_batch(spark, data_dir, day), merge.stored_alerts(t.alert_rows))


def resolve_and_suppress(spark: SparkSession, data_dir: str, day: str = BATCH_DAY) -> DataFrame:
    t = Tables(spark, data_dir)
    return merge.resolve_and_suppress(merge_batch(spark, data_dir, day), merge.stored_alerts(t.alert_rows))


def _listed_alerts(log: AlertLog, t: Tables) -> DataFrame:
    """Firing and suppressed alerts that snapshots list, in the open topics of their routes."""
    rows = log.snapshot_rows.filter(F.col("pos").isNotNull() & F.col("status").isin("firing", "suppressed"))
    routed = merge.route_to_topics(rows, maintenance.receiver_routes(t.receivers), "alertname")
    return merge.keep_open(routed, t.topics).select("seq", "topic_id", "identifier")


def mark_stale(spark: SparkSession, data_dir: str, day: str = BATCH_DAY, grace_seconds: float = 300.0) -> DataFrame:
    """Stored alerts that a snapshot of the day leaves out, one row per snapshot and alert."""
    t, log = Tables(spark, data_dir), _day_log(spark, data_dir, day)
    return merge.mark_stale(log.snapshot_headers, _listed_alerts(log, t), merge.stored_alerts(t.alert_rows), t.topics,
                            grace_seconds)


def changed_incidents(spark: SparkSession, data_dir: str, day: str = BATCH_DAY, grace_seconds: float = 300.0) -> DataFrame:
    """Incidents that the day's merge into the stored alerts changes."""
    t, log = Tables(spark, data_dir), _day_log(spark, data_dir, day)
    stale = merge.stale_topics(log.snapshot_headers, _listed_alerts(log, t), merge.stored_alerts(t.alert_rows), t.topics,
                               log.widths[1], grace_seconds)
    return merge.changed_incidents(upsert_firing(spark, data_dir, day), resolve_and_suppress(spark, data_dir, day), stale)
