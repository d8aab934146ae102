"""Jobs over the landed delivery log: ingest, routing, replay and incidents.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; keyword
arguments carry the thresholds, with the defaults the receiver uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import ingest
from vigil.operators.ordered import bucket_of, running_sum
from vigil.plans.replay import AlertLog, ReplaySettings, current_routes
from vigil.session import materialize, scratch_path
from vigil.sources.tables import Tables
from vigil.sources.versions import publish

#: Log entries that one task scans together when copies of a body are counted.
AUDIT_BUCKET = 100_000

OBS_COLUMNS = ["external_url", "alertname", "identifier", "status", "datacenter", "description", "starts_at",
               "ends_at", "generator_url", "link_url", "link_text"]


def alert_log(spark: SparkSession, data_dir: str, **settings) -> AlertLog:
    t = Tables(spark, data_dir)
    return AlertLog(t.deliveries, t.closures, t.receivers, t.categories, t.forum_users, t.forum_groups,
                    ReplaySettings(**settings))


def ingest_webhooks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One validated row per alert of each accepted webhook.

    Writes the tables ``observations`` (these rows) and ``quarantine`` (rejected
    webhooks with the reason).
    """
    log = alert_log(spark, data_dir)
    rows = log.webhook_rows.select("seq", "pos", "receiver_id", "received_at", "envelope_status",
                                   "group_alertname", *OBS_COLUMNS)
    rejected = ingest.rejects(log.validated).filter(F.col("kind") == "webhook")
    return publish(spark, {"observations": rows, "quarantine": rejected}, out_dir)["observations"]


def ingest_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per listed alert of each accepted snapshot, plus a header row for an empty one.

    Writes the tables ``observations`` (these rows) and ``quarantine`` (rejected
    snapshots with the reason).
    """
    log = alert_log(spark, data_dir)
    rows = log.snapshot_rows.select("seq", "pos", "receiver_id", "received_at", *OBS_COLUMNS)
    rejected = ingest.rejects(log.validated).filter(F.col("kind") == "snapshot")
    return publish(spark, {"observations": rows, "quarantine": rejected}, out_dir)["observations"]


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected deliveries per UTC day, kind and first failing check."""
    log = alert_log(spark, data_dir)
    return (ingest.rejects(log.validated).groupBy(F.to_date("received_at").alias("day"), "kind", "reason")
            .agg(F.count("*").alias("deliveries")))


def normalize_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw alert of every parseable delivery, flattened."""
    t = Tables(spark, data_dir)
    parsed = ingest.parse_envelopes(ingest.distinct_deliveries(t.deliveries))
    return ingest.normalized_alerts(parsed).select("seq", "pos", "kind", *OBS_COLUMNS)


def normalize_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_alerts(spark, data_dir).select("seq", "pos", "status")


def admit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each delivery's receiver is known and its category still exists."""
    t = Tables(spark, data_dir)
    d = ingest.admit(ingest.distinct_deliveries(t.deliveries).select("seq", "receiver_id", "kind"),
                     t.receivers, t.categories)
    reason = ingest.admission_reason()
    return d.select("seq", "receiver_id", "kind", reason.isNull().alias("admitted"), reason.alias("reason"))


def dedupe_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """First alert per key in each accepted delivery, whatever its status."""
    log = alert_log(spark, data_dir)
    hooks = log.webhook_rows.select("seq", "pos", F.col("group_alertname").alias("route_alertname"),
                                    "external_url", "identifier", "status")
    snaps = log.snapshot_rows.filter(F.col("pos").isNotNull()).select(
        "seq", "pos", F.col("alertname").alias("route_alertname"), "external_url", "identifier", "status")
    rows = hooks.unionByName(snaps)
    first = (rows.groupBy("seq", "route_alertname", "external_url", "identifier")
             .agg(F.min_by(F.struct("pos", "status"), F.col("pos")).alias("k")))
    return first.select("seq", F.col("k.pos").alias("pos"), "route_alertname", "external_url", "identifier",
                        F.col("k.status").alias("status"))


def _webhook_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted webhooks, parsed in one pass: a single reader needs no written copy."""
    t = Tables(spark, data_dir)
    return ingest.webhook_headers(ingest.validate(t.deliveries, t.receivers, t.categories))


def base_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _webhook_headers(spark, data_dir).select("seq", "base_title")


def payload_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _webhook_headers(spark, data_dir).select("seq", "tags")


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries whose receiver, kind and body repeat an earlier delivery.

    Bodies are told apart by length and SHA-256, so only narrow rows are shuffled.  Copies
    are counted by the bucketed scan, since a receiver may send one body without end.
    """
    t = Tables(spark, data_dir)
    body = ["receiver_id", "kind", "size", "digest"]
    d = ingest.distinct_deliveries(t.deliveries).select(
        "seq", "receiver_id", "kind", F.length("payload").alias("size"), F.sha2("payload", 256).alias("digest"),
        F.lit(1).alias("one"), bucket_of(F.col("seq"), AUDIT_BUCKET).alias("bucket"))
    counted = running_sum(d, body, ["seq"], "one", "copies", "bucket").filter("copies > 1")
    first = d.groupBy(*body).agg(F.min("seq").alias("first_seq"))
    return counted.join(first, body).select("seq", "first_seq", F.col("copies").cast("bigint"))


def approx_distinct_alert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct (alertname, identifier) per source and UTC day (HyperLogLog++)."""
    log = alert_log(spark, data_dir)
    hooks = log.webhook_rows.select("external_url", "received_at", "alertname", "identifier")
    snaps = log.snapshot_rows.filter(F.col("pos").isNotNull()).select("external_url", "received_at", "alertname",
                                                                       "identifier")
    rows = hooks.unionByName(snaps)
    key = F.to_json(F.array(F.col("alertname"), F.col("identifier")))
    return (rows.groupBy("external_url", F.to_date("received_at").alias("day"))
            .agg(F.count("*").alias("rows"), F.approx_count_distinct(key, 0.01).cast("double").alias("estimate")))


# ----- routing ----------------------------------------------------------
def route_webhooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_log(spark, data_dir).decisions


def route_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_log(spark, data_dir).snapshot_routed.select("seq", "pos", "alertname", "incident_id")


def open_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per incident an accepted webhook opened.

    Writes the tables ``incidents`` (these rows) and ``routes``, each route repointed to
    its last incident.
    """
    opened = materialize(alert_log(spark, data_dir).incident_base.select(
        "incident_id", "receiver_id", "alertname", "category_id", "created_at", "base_title", "topic_body",
        "first_firing", "first_title", "first_tags", "previous_incident_id"))
    return publish(spark, {"incidents": opened, "routes": current_routes(opened)}, out_dir)["incidents"]


def link_previous_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_log(spark, data_dir).incident_base.select("incident_id", "previous_incident_id",
                                                           "previous_created_at")


def assign_incidents(spark: SparkSession, data_dir: str, enable_assign: bool = True) -> DataFrame:
    return alert_log(spark, data_dir, enable_assign=enable_assign).assignments()


def incident_assignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignee names that matched nobody, per receiver, with how many incidents they left unassigned."""
    t, lower = Tables(spark, data_dir), F.lower
    incidents = alert_log(spark, data_dir).incident_base.select(
        "incident_id", "receiver_id",
        F.when(F.col("topic_assignee").isNotNull(), "user").when(F.col("topic_group_assignee").isNotNull(), "group")
        .alias("assignee_type"),
        lower(F.coalesce("topic_assignee", "topic_group_assignee")).alias("name"))
    known = (t.forum_users.select(F.lit("user").alias("assignee_type"), lower("username").alias("name"))
             .unionByName(t.forum_groups.select(F.lit("group").alias("assignee_type"), lower("name").alias("name")))
             .distinct().withColumn("known", F.lit(True)))
    checked = (incidents.join(known, ["assignee_type", "name"], "left")
               .withColumn("unmatched", F.col("name").isNotNull() & F.col("known").isNull()))
    names = (checked.groupBy("receiver_id", "assignee_type", "name")
             .agg(F.count_if("unmatched").alias("incidents"), F.max("incident_id").alias("last_incident_id"),
                  F.count("*").alias("all")))
    receivers = names.groupBy("receiver_id").agg(F.sum("incidents").alias("receiver_unmatched"),
                                                 F.sum("all").alias("receiver_incidents"))
    return (names.filter("incidents > 0").join(receivers, "receiver_id")
            .select("receiver_id", "assignee_type", "name", "incidents", "last_incident_id", "receiver_unmatched",
                    "receiver_incidents"))


# ----- replay -----------------------------------------------------------
EPISODE_OUT = ["incident_id", "external_url", "identifier", "opened_seq", "opened_pos", "status", "datacenter",
               "description", "starts_at", "ends_at", "generator_url", "link_url", "link_text", "last_suppressed_at"]


def replay_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final episodes after replaying webhooks and closures only."""
    return alert_log(spark, data_dir, with_snapshots=False).episodes.select(*EPISODE_OUT)


def reconcile_alert_episodes(spark: SparkSession, data_dir: str, grace_seconds: float = 300.0) -> DataFrame:
    """Final episodes after replaying webhooks, snapshots and closures together."""
    return alert_log(spark, data_dir, grace_seconds=grace_seconds).episodes.select(*EPISODE_OUT)


def alert_transition_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_log(spark, data_dir).transitions.select(
        "seq", "pos", "received_at", "incident_id", "external_url", "identifier", "opened_seq", "change",
        "status_after")


def firing_incidents_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_log(spark, data_dir).firing_now()


def refresh_incident_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_log(spark, data_dir).refreshed


def revise_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return alert_log(spark, data_dir).revised


def throttle_bumps(spark: SparkSession, data_dir: str, bump_seconds: float = 300.0) -> DataFrame:
    return alert_log(spark, data_dir, bump_seconds=bump_seconds).bumps


def incident_change_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One change event per delivery and incident it affected, also written as table ``changes``."""
    return publish(spark, {"changes": alert_log(spark, data_dir).change_feed}, out_dir)["changes"]


def replay_incidents(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     enable_assign: bool = True) -> DataFrame:
    """The final state of every incident, written as table ``incidents`` beside ``routes``."""
    log = alert_log(spark, data_dir, enable_assign=enable_assign)
    final = materialize(log.final_incidents.join(log.assignments(), "incident_id").select(
        "incident_id", "receiver_id", "alertname", "category_id", "created_at", "closed", "closed_at", "base_title",
        "topic_body", "title", "body", "tags", "firing_count", "bumped_at", "previous_incident_id", "assignee_type",
        "assignee_id"))
    return publish(spark, {"incidents": final, "routes": current_routes(final)}, out_dir)["incidents"]


def closed_incidents_still_firing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed incidents that kept firing episodes when they were closed."""
    log = alert_log(spark, data_dir)
    firing = (log.episodes.filter(F.col("status") == "firing").groupBy("incident_id")
              .agg(F.count("*").alias("firing_count")))
    return (log.incident_base.filter(F.col("closed_at").isNotNull()).join(firing, "incident_id")
            .select("incident_id", "closed_at", "firing_count"))


def cross_receiver_stale_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots that staled episodes of another receiver's incident sharing their source."""
    log = alert_log(spark, data_dir)
    stale = log.transitions.filter(F.col("change") == "stale").groupBy("seq", "incident_id") \
        .agg(F.count("*").alias("staled"))
    snaps = log.snapshot_headers.select("seq", F.col("receiver_id").alias("snapshot_receiver_id"))
    incs = log.incident_base.select("incident_id", F.col("receiver_id").alias("incident_receiver_id"))
    return (stale.join(snaps, "seq").join(incs, "incident_id")
            .filter(F.col("snapshot_receiver_id") != F.col("incident_receiver_id"))
            .select("seq", "snapshot_receiver_id", "incident_id", "incident_receiver_id", "staled"))


def _resolved_seconds(episodes: DataFrame) -> DataFrame:
    secs = (F.unix_micros("ends_at") - F.unix_micros("starts_at")) / F.lit(1e6)
    return episodes.withColumn("seconds", F.when(F.col("status") == "resolved", secs))


def alert_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes opened, resolved and staled per route, and resolution time stats."""
    log = alert_log(spark, data_dir)
    e = _resolved_seconds(log.episodes).join(log.incident_base.select("incident_id", "receiver_id", "alertname"),
                                             "incident_id")
    return (e.groupBy("receiver_id", "alertname")
            .agg(F.count("*").alias("episodes"),
                 F.count_if(F.col("status") == "resolved").alias("resolved"),
                 F.count_if(F.col("status") == "stale").alias("stale"),
                 F.avg("seconds").alias("mean_seconds"), F.max("seconds").alias("max_seconds")))


def resolution_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p90 and p99 resolution time per alert name (Greenwald-Khanna sketch, 0.1% rank error)."""
    log = alert_log(spark, data_dir)
    e = (_resolved_seconds(log.episodes).filter(F.col("status") == "resolved")
         .join(log.incident_base.select("incident_id", "alertname"), "incident_id"))
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], 10000)
    return (e.groupBy("alertname").agg(F.count("*").alias("n"), q.alias("q"))
            .select("alertname", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def write_state_versions(spark: SparkSession, data_dir: str, first_day: str | None = None,
                         last_day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Write alerts, incidents and routes as of the end of each UTC day of the log, one
    version per day, and return each version's size: episodes, active episodes,
    incidents, open incidents, routes and the last applied seq.

    Versions that ``out_dir`` holds already stay as they are, so a day should be complete
    when it is written.  Without ``out_dir`` they go to a new folder beside the checkpoints.
    """
    from vigil.plans.state_versions import version_sizes, write_daily_versions
    log = alert_log(spark, data_dir)
    sizes = materialize(version_sizes(log, first_day, last_day))
    write_daily_versions(log, out_dir or scratch_path(spark, "versions"), sizes=sizes)
    return sizes
