"""One merge step against the stored alert table (the step form of the state
machine): a batch of incoming alerts, taken as one delivery, is applied to
the active stored rows of the same keys.

* firing alerts insert an episode when the key has no active row, and
  overwrite active rows whose reported values differ;
* resolved and suppressed alerts change active rows whose status or
  description differs, and never insert;
* a snapshot marks stale the active rows of its source, in open incidents,
  that it does not list and that started more than the grace period before
  it;
* alerts of closed, deleted or missing incidents change nothing.

All comparisons are null-safe and a null value overwrites.  Stored rows are
joined on the alert key; the hot incident is split by adaptive skew-join
handling, and nothing is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.ordered import bucket_of, running_sum
from vigil.session import materialize

KEY = ["topic_id", "external_url", "identifier"]
VALUE_COLUMNS = ["status", "datacenter", "description", "ends_at", "generator_url", "link_url", "link_text"]


def stored_alerts(alert_rows: DataFrame) -> DataFrame:
    """The stored rows with a null identifier read as ``''`` and ``active``."""
    return (alert_rows.withColumn("identifier", F.coalesce("identifier", F.lit("")))
            .withColumn("active", F.col("status").isin("firing", "suppressed")))


def open_topics(topics: DataFrame) -> DataFrame:
    return topics.filter(~F.col("closed") & F.col("deleted_at").isNull()).select("topic_id")


def route_to_topics(rows: DataFrame, routes: DataFrame, alertname_col: str) -> DataFrame:
    """Attach ``topic_id`` from the receiver's routing map; unrouted rows drop."""
    r = routes.select("receiver_id", F.col("alertname").alias("__route"), F.col("incident_id").alias("topic_id"))
    return rows.join(r, (rows["receiver_id"] == r["receiver_id"]) & (rows[alertname_col] == r["__route"])) \
        .drop(r["receiver_id"]).drop("__route")


def first_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """The lowest ``(seq, pos)`` row per key (the batch taken as one delivery)."""
    cols = [c for c in rows.columns if c not in key]
    first = rows.groupBy(*key).agg(F.min_by(F.struct(*cols), F.struct("seq", "pos")).alias("__r"))
    return first.select(*key, "__r.*")


def keep_open(batch: DataFrame, topics: DataFrame) -> DataFrame:
    return batch.join(open_topics(topics), "topic_id", "left_semi")


def upsert_firing(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Per firing batch key: ``insert``, ``update`` or ``unchanged``, with the
    values the key ends up with (``starts_at`` of the earliest active row)."""
    firing = batch.filter(F.col("status") == "firing").withColumn("ends_at", F.lit(None).cast("timestamp"))
    active = stored.filter("active").select(*KEY, *[F.col(c).alias(f"s_{c}") for c in VALUE_COLUMNS],
                                             F.col("starts_at").alias("s_starts_at"))
    j = firing.join(active, KEY, "left")
    diff = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"s_{c}")) for c in VALUE_COLUMNS])
    per_key = (j.groupBy(*KEY)
               .agg(F.count("s_starts_at").alias("n_active"),
                    F.coalesce(F.bool_or(F.col("s_starts_at").isNotNull() & diff), F.lit(False)).alias("any_diff"),
                    F.min("s_starts_at").alias("s_start"),
                    *[F.first(c).alias(c) for c in VALUE_COLUMNS + ["starts_at"]]))
    action = (F.when(F.col("n_active") == 0, F.lit("insert"))
              .when(F.col("any_diff"), F.lit("update")).otherwise(F.lit("unchanged")))
    return per_key.select(*KEY, action.alias("action"), "status", "datacenter", "description",
                          F.when(F.col("n_active") == 0, F.col("starts_at")).otherwise(F.col("s_start"))
                          .alias("starts_at"),
                          "ends_at", "generator_url", "link_url", "link_text")


def resolve_and_suppress(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Active stored rows changed by resolved or suppressed batch rows."""
    reports = batch.filter(F.col("status").isin("resolved", "suppressed")).select(
        *KEY, F.col("status").alias("b_status"), F.col("description").alias("b_description"),
        F.col("ends_at").alias("b_ends_at"), F.col("received_at").alias("b_received_at"))
    active = stored.filter("active")
    j = active.join(reports, KEY)
    changed = ~F.col("status").eqNullSafe(F.col("b_status")) | ~F.col("description").eqNullSafe(F.col("b_description"))
    return j.filter(changed).select(
        F.col("id").alias("row_id"), "topic_id", F.col("b_status").alias("status"),
        F.col("b_description").alias("description"),
        F.when(F.col("b_status") == "suppressed", F.lit(None).cast("timestamp")).otherwise(F.col("b_ends_at"))
        .alias("ends_at"),
        F.when(F.col("b_status") == "suppressed", F.col("b_received_at")).otherwise(F.col("last_suppressed_at"))
        .alias("last_suppressed_at"))


def mark_stale(snapshot_headers: DataFrame, listed: DataFrame, stored: DataFrame, topics: DataFrame,
               grace_seconds: float = 300.0) -> DataFrame:
    """(snapshot seq, stored row) pairs the snapshot marks stale, each snapshot
    judged alone against the stored rows.

    ``snapshot_headers``: seq, received_at, external_url.  ``listed``: seq,
    topic_id, identifier of the snapshot's routed firing or suppressed alerts.
    """
    grace = F.expr(f"make_dt_interval(0, 0, 0, {float(grace_seconds)})")
    active = (stored.filter("active").join(open_topics(topics), "topic_id", "left_semi")
              .select(F.col("id").alias("row_id"), *KEY, "starts_at"))
    pairs = (snapshot_headers.select("seq", "received_at", "external_url").join(active, "external_url")
             .filter(F.col("starts_at") < F.col("received_at") - grace))
    return (pairs.join(listed.select("seq", "topic_id", "identifier"), ["seq", "topic_id", "identifier"],
                       "left_anti")
            .select("seq", "row_id", *KEY))


def stale_topics(snapshot_headers: DataFrame, listed: DataFrame, stored: DataFrame, topics: DataFrame,
                 time_width_us: int, grace_seconds: float = 300.0) -> DataFrame:
    """``topic_id`` of the rows that :func:`mark_stale` pairs with a snapshot, without building the pairs.

    A row goes stale when its source sent more snapshots after its grace period than list it.  Both are
    counted: the first by a bucketed scan along the source, the second from the listed alerts."""
    grace = F.expr(f"make_dt_interval(0, 0, 0, {float(grace_seconds)})")
    active = materialize(stored.filter("active").join(open_topics(topics), "topic_id", "left_semi")
                         .select(F.col("id").alias("row_id"), *KEY, (F.col("starts_at") + grace).alias("due")))
    # The scan runs back in time, so that its count is that of the later snapshots; at one moment rows come first.
    points = (active.select("external_url", (-F.unix_micros("due")).alias("back"), F.lit(0).alias("one"), "row_id", "topic_id")
              .unionByName(snapshot_headers.select("external_url", (-F.unix_micros("received_at")).alias("back"),
                                                   F.lit(1).alias("one")), allowMissingColumns=True)
              .withColumn("bucket", bucket_of(F.col("back"), time_width_us)))
    sent = running_sum(points, ["external_url"], ["back", "one"], "one", "sent", "bucket").filter("one = 0 AND sent > 0")
    lists = (listed.select("seq", "topic_id", "identifier").distinct()
             .join(snapshot_headers.select("seq", "received_at", "external_url"), "seq"))
    seen = lists.join(active, KEY).filter("received_at > due").groupBy("row_id").agg(F.count("*").alias("seen"))
    return (sent.join(seen, "row_id", "left").filter(F.col("sent") > F.coalesce("seen", F.lit(0)))
            .select("topic_id").distinct())


def changed_incidents(upserts: DataFrame, resolves: DataFrame, stales: DataFrame) -> DataFrame:
    """Topics with an inserted or updated alert, a resolved or suppressed one, or a stale one."""
    return (upserts.filter(F.col("action").isin("insert", "update")).select("topic_id")
            .unionByName(resolves.select("topic_id")).unionByName(stales.select("topic_id")).distinct())
