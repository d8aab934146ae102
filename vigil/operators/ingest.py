"""Parse landed deliveries into validated alert observations.

A delivery is one POST body: a webhook (group envelope plus ``alerts``) or a
full-state snapshot (``externalURL`` plus ``data``).  Landed rows repeated
under one ``seq`` are identical copies and count once.  A delivery that cannot
be processed safely is rejected whole, with the first failing check as its
reason, so that a dropped alert is never mistaken for an omitted one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.statuses import is_json, normalized_status, payload_time, raw_state, status_of_state
from vigil.functions.text import base_title, payload_tags
from vigil.session import materialize
from vigil.sources.schemas import ENVELOPE_SCHEMA, LOOSE_ARRAYS, RAW_ALERT


def distinct_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per ``seq``; copies under one seq are identical, so any one is kept."""
    return deliveries.dropDuplicates(["seq"])


def without_copies(deliveries: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """``distinct_deliveries`` for whole bodies: only those of repeated ``seq`` are moved and compared.

    ``landed`` has the ``seq`` of every row, for deliveries that are costly to read once more."""
    seqs = deliveries if landed is None else landed
    repeated = materialize(seqs.groupBy("seq").count().filter("count > 1").select(F.col("seq").alias("repeated")))
    same = F.col("seq").eqNullSafe(F.col("repeated"))
    return (deliveries.join(repeated, same, "left_anti")
            .unionByName(distinct_deliveries(deliveries.join(repeated, same, "left_semi"))))


def parse_envelopes(deliveries: DataFrame) -> DataFrame:
    """Adds ``body`` (the parsed envelope without its alerts), ``json_ok`` and ``alerts_raw``.

    ``alerts_raw`` is ``alerts`` for webhooks and ``data`` for snapshots; it is
    null when the member is absent, null or not an array.  Bodies are read once, as the only
    element of an array, which also shows that nothing follows them.  Those that do not fit the
    schema this way are checked and parsed again with the elements as text, so an element that is
    not an object becomes an alert without values instead of voiding the array.
    """
    corrupt = {"columnNameOfCorruptRecord": "_corrupt_record"}
    wrapped = F.concat(F.lit('{"only":['), "payload", F.lit("]}"))
    parsed = deliveries.withColumn("read", F.from_json(
        wrapped, f"only array<struct<{ENVELOPE_SCHEMA}>>, _corrupt_record string", corrupt | {"allowSingleQuotes": "false"}))
    only = F.get("read.only", F.lit(0))
    fits = F.col("read._corrupt_record").isNull() & (F.size("read.only") == 1) & only.isNotNull()
    again = F.from_json("payload", f"{ENVELOPE_SCHEMA}, _corrupt_record string", corrupt)
    loose = F.from_json("payload", LOOSE_ARRAYS)

    def listed(name: str) -> Column:
        elements = F.transform(loose[name], lambda a: F.from_json(a, RAW_ALERT))
        return F.when(fits, only[name]).when(again["_corrupt_record"].isNull(), again[name]).otherwise(elements)

    return parsed.withColumns({
        "body": F.when(fits, only.dropFields("alerts", "data")).otherwise(again.dropFields("alerts", "data", "_corrupt_record")),
        "json_ok": F.when(fits, True).otherwise(is_json(F.col("payload"))),
        "alerts_raw": F.when(F.col("kind") == "snapshot", listed("data")).otherwise(listed("alerts"))}).drop("read")


def admit(deliveries: DataFrame, receivers: DataFrame, categories: DataFrame) -> DataFrame:
    """Adds ``receiver_known`` and ``category_known`` (J1).

    Receivers and categories are small dimensions with unique keys; the
    planner broadcasts them when their measured size allows.
    """
    recv = receivers.select("receiver_id", F.col("category_id").alias("_recv_category"),
                            F.lit(True).alias("receiver_known"))
    cats = categories.select(F.col("category_id").alias("_recv_category"), F.lit(True).alias("category_known"))
    return (deliveries.join(recv, "receiver_id", "left")
            .join(cats, "_recv_category", "left")
            .withColumn("receiver_known", F.coalesce("receiver_known", F.lit(False)))
            .withColumn("category_known", F.coalesce("category_known", F.lit(False)))
            .withColumnRenamed("_recv_category", "category_id"))


def admission_reason() -> Column:
    return (F.when(~F.col("receiver_known"), F.lit("unknown_receiver"))
            .when(~F.col("category_known"), F.lit("missing_category")))


def validate(deliveries: DataFrame, receivers: DataFrame, categories: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Distinct, parsed and admitted deliveries with ``reason`` (null = accepted).

    ``alerts`` holds the alerts as :func:`normalized_alerts` reads them, and ``firing`` counts those that fire.
    ``landed``: see :func:`without_copies`."""
    parsed = parse_envelopes(admit(without_copies(deliveries, landed), receivers, categories))
    # A state may have to be read from JSON text, so it is found once, before the columns that depend on it.
    stated = F.transform("alerts_raw", lambda a: a.withField("status", raw_state(a["status"])))
    alerts = F.transform(stated, lambda a: F.struct(*_alert_columns(a, status_of_state(a["status"]))))
    parsed = (parsed.withColumn("alerts", alerts).drop("alerts_raw")
              .withColumn("firing", F.size(F.filter("alerts", lambda a: a["status"] == "firing"))))
    unstarted = F.exists("alerts", lambda a: (a["status"] == "firing") & a["starts_at"].isNull())
    reason = (F.when(~F.col("json_ok"), F.lit("invalid_json"))
              .when(F.col("alerts").isNull(), F.lit("missing_alerts"))
              .when(~F.col("receiver_known"), F.lit("unknown_receiver"))
              .when(~F.col("category_known"), F.lit("missing_category"))
              .when(F.col("body.externalURL").isNull(), F.lit("missing_source"))
              .when(unstarted, F.lit("firing_without_start")))
    return parsed.withColumn("reason", reason)


def rejects(validated: DataFrame) -> DataFrame:
    """The quarantine table: one row per rejected delivery with its reason."""
    return (validated.filter(F.col("reason").isNotNull())
            .select("seq", "received_at", "receiver_id", "kind", "reason", "payload"))


def _alert_columns(alert: Column, status: Column) -> list[Column]:
    """The flat columns of a raw alert with its normalized ``status``."""
    labels = alert["labels"]
    annotations = alert["annotations"]
    return [
        labels.getItem("alertname").alias("alertname"),
        F.coalesce(labels.getItem("id"), F.lit("")).alias("identifier"),
        status.alias("status"),
        labels.getItem("datacenter").alias("datacenter"),
        annotations.getItem("description").alias("description"),
        payload_time(alert["startsAt"]).alias("starts_at"),
        F.when(status == F.lit("resolved"), payload_time(alert["endsAt"])).alias("ends_at"),
        alert["generatorURL"].alias("generator_url"),
        annotations.getItem("link_url").alias("link_url"),
        annotations.getItem("link_text").alias("link_text"),
    ]


def normalized_alerts(parsed: DataFrame) -> DataFrame:
    """Every raw alert of every parseable delivery whose array is an array (P1)."""
    rows = (parsed.filter(F.col("json_ok") & F.col("alerts_raw").isNotNull())
            .select("seq", "kind", F.col("body.externalURL").alias("external_url"),
                    F.posexplode("alerts_raw").alias("pos", "alert")))
    return rows.select("seq", F.col("pos").cast("int").alias("pos"), "kind", "external_url",
                       *_alert_columns(F.col("alert"), normalized_status(F.col("alert.status"))))


def webhook_headers(validated: DataFrame) -> DataFrame:
    """One row per accepted webhook with what routing and incidents need."""
    body = F.col("body")
    ann = body["commonAnnotations"]
    return (validated.filter((F.col("kind") == "webhook") & F.col("reason").isNull())
            .select("seq", "received_at", "receiver_id", "category_id",
                    body["status"].alias("envelope_status"),
                    body["commonLabels"].getItem("alertname").alias("group_alertname"),
                    body["externalURL"].alias("external_url"),
                    base_title(ann, body["groupLabels"]).alias("base_title"),
                    ann.getItem("topic_body").alias("topic_body"),
                    payload_tags(body["commonLabels"], ann).alias("tags"),
                    ann.getItem("topic_assignee").alias("topic_assignee"),
                    ann.getItem("topic_group_assignee").alias("topic_group_assignee"),
                    F.col("firing").cast("bigint").alias("first_firing")))


def webhook_alerts(validated: DataFrame, *kept: str) -> DataFrame:
    """One row per alert of each accepted webhook (S1), with the columns ``kept`` of its delivery."""
    body = F.col("body")
    rows = (validated.filter((F.col("kind") == "webhook") & F.col("reason").isNull())
            .select("seq", "receiver_id", "received_at",
                    body["status"].alias("envelope_status"),
                    body["commonLabels"].getItem("alertname").alias("group_alertname"),
                    body["externalURL"].alias("external_url"), *kept,
                    F.posexplode("alerts").alias("pos", "alert")))
    return rows.select("seq", F.col("pos").cast("int").alias("pos"), "receiver_id", "received_at",
                       "envelope_status", "group_alertname", "external_url", *kept, "alert.*")


def snapshot_rows(validated: DataFrame) -> DataFrame:
    """One row per listed alert of each accepted snapshot, and one header row
    (null ``pos`` and alert columns) for an empty one (S2)."""
    rows = (validated.filter((F.col("kind") == "snapshot") & F.col("reason").isNull())
            .select("seq", "receiver_id", "received_at", F.col("body.externalURL").alias("external_url"),
                    F.posexplode_outer("alerts").alias("pos", "alert")))
    return rows.select("seq", F.col("pos").cast("int").alias("pos"), "receiver_id", "received_at",
                       "external_url", "alert.*")


def snapshot_names(validated: DataFrame) -> DataFrame:
    """The distinct alert names that each accepted snapshot lists, null included."""
    return (validated.filter((F.col("kind") == "snapshot") & F.col("reason").isNull())
            .select("seq", "receiver_id", F.explode(F.array_distinct("alerts.alertname")).alias("alertname")))


def snapshot_headers(validated: DataFrame) -> DataFrame:
    """One row per accepted snapshot: its source and clock, listed alerts or not."""
    return (validated.filter((F.col("kind") == "snapshot") & F.col("reason").isNull())
            .select("seq", "receiver_id", "received_at", F.col("body.externalURL").alias("external_url")))
