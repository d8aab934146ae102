"""Maintenance jobs over the stored dump: schema upgrades, legacy history
import, receiver registration and pruning, and the link-notification filter.

Every job is a join or an aggregate; duplicate detection uses per-group
maxima joined back on the group key, so a hot incident is spread by the
shuffle (and split by adaptive skew handling) rather than sorted in one
window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.statuses import is_json, payload_time
from vigil.operators.topics import ALERTS_SLUG, trimmed_integer

HISTORY_FIELD = "prom_alert_history"
HISTORY_VERSION_FIELD = "prom_alert_history_version"
HISTORY_ITEM = (
    "struct<id:string,description:string,status:string,datacenter:string,starts_at:string,ends_at:string,"
    "external_url:string,graph_url:string,logs_url:string,grafana_url:string>"
)


def repair_null_identifiers(alerts: DataFrame) -> DataFrame:
    """Drops all but the newest null-identifier row per (topic, source), then
    writes ``''`` for the remaining null identifiers."""
    newest = (alerts.filter(F.col("identifier").isNull()).groupBy("topic_id", "external_url")
              .agg(F.max("id").alias("__keep")))
    j = alerts.join(newest, ["topic_id", "external_url"], "left")
    kept = j.filter(F.col("identifier").isNotNull() | (F.col("id") == F.col("__keep"))).drop("__keep")
    return kept.withColumn("identifier", F.coalesce("identifier", F.lit("")))


def backfill_link_columns(alerts: DataFrame) -> DataFrame:
    """New link columns filled from the old ones; the old ones dropped."""
    return (alerts.withColumn("link_url", F.coalesce("link_url", "grafana_url", "logs_url"))
            .withColumn("generator_url", F.coalesce("generator_url", "graph_url"))
            .drop("graph_url", "logs_url", "grafana_url"))


MIGRATED_COLUMNS = ["id", "topic_id", "external_url", "identifier", "status", "datacenter", "description",
                    "starts_at", "ends_at", "generator_url", "link_url", "link_text", "last_suppressed_at"]


def migrate_alerts(alerts: DataFrame) -> DataFrame:
    return backfill_link_columns(repair_null_identifiers(alerts)).select(*MIGRATED_COLUMNS)


def import_legacy_history(topic_fields: DataFrame, topics: DataFrame) -> DataFrame:
    """Flattens per-topic alert history JSON into alert rows.

    A topic qualifies when a history-version field reads as 2, or when it is
    open and undeleted.  ``alerts`` is null unless it is a JSON array, so objects,
    nulls and cut-off values give nothing.  Elements are parsed one by one, so one that
    is not an object gives a row without values and leaves the others whole.
    """
    versions = (topic_fields.filter((F.col("name") == HISTORY_VERSION_FIELD)
                                    & (trimmed_integer(F.col("value")) == 2))
                .select("topic_id").distinct().withColumn("v2", F.lit(True)))
    qualifying = (topics.select("topic_id", "closed", "deleted_at").join(versions, "topic_id", "left")
                  .filter(F.coalesce("v2", F.lit(False)) | (F.col("deleted_at").isNull() & ~F.col("closed")))
                  .select("topic_id"))
    hist = (topic_fields.filter((F.col("name") == HISTORY_FIELD) & is_json(F.col("value")))
            .select("topic_id", F.from_json("value", "alerts array<string>").alias("h"))
            .filter(F.col("h.alerts").isNotNull())
            .join(qualifying, "topic_id", "left_semi"))
    items = (hist.select("topic_id", F.explode("h.alerts").alias("text"))
             .select("topic_id", F.from_json("text", HISTORY_ITEM).alias("a")))
    return items.select(
        "topic_id", F.col("a.id").alias("identifier"), F.col("a.description").alias("description"),
        F.col("a.status").alias("status"), F.col("a.datacenter").alias("datacenter"),
        payload_time(F.col("a.starts_at")).alias("starts_at"),
        payload_time(F.col("a.ends_at")).alias("ends_at"),
        F.col("a.external_url").alias("external_url"), F.col("a.graph_url").alias("graph_url"),
        F.col("a.logs_url").alias("logs_url"), F.col("a.grafana_url").alias("grafana_url"))


def receiver_routes(receivers: DataFrame) -> DataFrame:
    """Each member of a receiver's routing map as a (route, incident) row.  Values keep
    their JSON type: the text ``"12"`` is no incident id."""
    m = F.from_json("topic_map", "map<string,variant>")
    rows = receivers.filter(is_json(F.col("topic_map"))).select("receiver_id", F.explode(m).alias("alertname", "value"))
    return (rows.filter(F.schema_of_variant("value") == "BIGINT")
            .select("receiver_id", "alertname", F.col("value").cast("bigint").alias("incident_id")))


def register_receivers(receivers: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Registration requests with ``accepted`` and the first failing check."""
    cats = categories.select("category_id", F.lit(True).alias("__cat"))
    grps = groups.select(F.col("group_id").alias("assignee_group_id"), F.lit(True).alias("__grp"))
    j = receivers.join(cats, "category_id", "left").join(grps, "assignee_group_id", "left")
    reason = (F.when(F.col("__cat").isNull(), F.lit("unknown_category"))
              .when(F.col("assignee_group_id").isNotNull() & F.col("__grp").isNull(), F.lit("unknown_group")))
    return j.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop("__cat", "__grp")


def prune_receivers(receivers: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Receivers whose category or assignee group was deleted, with the reason."""
    checked = register_receivers(receivers, categories, groups)
    reason = (F.when(F.col("reason") == "unknown_category", F.lit("category_deleted"))
              .when(F.col("reason") == "unknown_group", F.lit("group_deleted")))
    return checked.filter(~F.col("accepted")).select("receiver_id", reason.alias("reason"))


def prune_alerts(alerts: DataFrame, topics: DataFrame) -> DataFrame:
    """Alert rows whose incident no longer exists (a deleted_at topic still exists)."""
    return alerts.join(topics.select("topic_id"), "topic_id", "left_anti").select("id", "topic_id")


def filter_link_notifications(posts: DataFrame, topics: DataFrame, categories: DataFrame,
                              slug: str = ALERTS_SLUG) -> DataFrame:
    """Link notifications left after dropping those of first posts by the
    system user in the category with ``slug``."""
    alert_topics = (topics.select("topic_id", "category_id")
                    .join(categories.filter(F.col("slug") == slug).select("category_id"), "category_id", "left_semi")
                    .select("topic_id", F.lit(True).alias("__alerts")))
    p = posts.join(alert_topics, "topic_id", "left")
    drop = (F.col("post_number") == 1) & (F.col("user_id") == -1) & F.coalesce("__alerts", F.lit(False))
    return (p.filter(~drop).select("post_id", F.explode("linked_user_ids").alias("linked_user_id"))
            .filter(F.col("linked_user_id").isNotNull())
            .distinct())
