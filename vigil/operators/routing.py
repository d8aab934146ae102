"""Route deliveries to incidents.

A route is ``(receiver_id, alertname)``, nulls equal.  Closures split each
route's log into spans: span ``k`` lies after the route's ``k``-th closure.
In a span, the first webhook whose envelope is not ``resolved`` opens the
incident (its ``seq`` becomes the incident id), earlier ones are dropped and
later ones update it.  The closure that ends the span closes it.  A snapshot
alert joins the open incident of ``(snapshot receiver, its own alertname)``
and never opens one.

Span numbers are running closure counts, computed by the bucketed scan in
:mod:`vigil.operators.ordered`, so a hot route does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.ordered import bucket_of, last_before, running_sum

ROUTE = ["receiver_id", "alertname"]


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def route_spans(webhooks: DataFrame, closures: DataFrame, probes: DataFrame | None,
                bucket_width: int) -> DataFrame:
    """One row per webhook, closure and probe with its route ``span``.

    ``webhooks``: seq, receiver_id, group_alertname, envelope_status.
    ``closures``: seq, receiver_id, alertname.  ``probes`` (optional): seq,
    receiver_id, alertname, points in the log where the open incident is asked.
    """
    parts = [
        webhooks.select("seq", "receiver_id", F.col("group_alertname").alias("alertname"),
                        F.lit("webhook").alias("entry"),
                        F.coalesce(F.col("envelope_status") == "resolved", F.lit(False)).alias("resolved"),
                        F.lit(0).alias("is_closure")),
        closures.select("seq", "receiver_id", "alertname", F.lit("closure").alias("entry"),
                        F.lit(None).cast("boolean").alias("resolved"), F.lit(1).alias("is_closure")),
    ]
    if probes is not None:
        parts.append(probes.select("seq", "receiver_id", "alertname", F.lit("probe").alias("entry"),
                                   F.lit(None).cast("boolean").alias("resolved"), F.lit(0).alias("is_closure")))
    log = parts[0]
    for p in parts[1:]:
        log = log.unionByName(p)
    log = log.withColumn("bucket", bucket_of(F.col("seq"), bucket_width))
    spans = running_sum(log, ROUTE, ["seq"], "is_closure", "span", "bucket", inclusive=True)
    return spans


def span_creates(spans: DataFrame) -> DataFrame:
    """The opening webhook of each (route, span): first non-resolved one."""
    return (spans.filter((F.col("entry") == "webhook") & ~F.col("resolved"))
            .groupBy(*ROUTE, "span").agg(F.min("seq").alias("incident_id")))


def webhook_decisions(spans: DataFrame, creates: DataFrame) -> DataFrame:
    """``decision`` per webhook: update, drop or create, with its incident."""
    hooks = spans.filter(F.col("entry") == "webhook").select("seq", *ROUTE, "span")
    joined = null_safe_join(hooks, creates, ROUTE + ["span"], "left")
    decision = (F.when(F.col("seq") == F.col("incident_id"), F.lit("create"))
                .when(F.col("seq") > F.col("incident_id"), F.lit("update"))
                .otherwise(F.lit("drop")))
    return (joined.withColumn("decision", decision)
            .withColumn("incident_id", F.when(F.col("decision") != "drop", F.col("incident_id")))
            .select("seq", F.col("receiver_id"), F.col("alertname").alias("group_alertname"),
                    "decision", "incident_id"))


def closed_spans(creates: DataFrame, spans: DataFrame) -> DataFrame:
    """``creates`` with ``closed_seq``: the closure numbered ``span + 1`` on the route closes the incident of ``span``."""
    closes = (spans.filter(F.col("entry") == "closure")
              .select(*ROUTE, (F.col("span") - 1).alias("span"), F.col("seq").alias("closed_seq")))
    return null_safe_join(creates, closes, ROUTE + ["span"], "left")


def predecessors(incidents: DataFrame, bucket_width: int) -> DataFrame:
    """``incidents`` with ``previous_incident_id``, the route's incident before each."""
    inc = incidents.withColumn("bucket", bucket_of(F.col("incident_id"), bucket_width)) \
        .withColumn("__v", F.col("incident_id"))
    return last_before(inc, ROUTE, ["incident_id"], "__v", "previous_incident_id", "bucket").drop("__v", "bucket")


def shared_closes(closures: DataFrame, open_routes: DataFrame) -> DataFrame:
    """Closures of every other route that points at the same stored incident as a closed one.

    ``open_routes``: the routes of open stored incidents.  The first closure on any of an incident's
    routes closes it for all of them.
    """
    first = (null_safe_join(open_routes, closures.select("seq", *ROUTE), ROUTE)
             .groupBy("incident_id").agg(F.min("seq").alias("seq")))
    others = open_routes.join(first, "incident_id").select("seq", *ROUTE)
    return others.exceptAll(closures.select("seq", *ROUTE))


def probe_incidents(spans: DataFrame, creates: DataFrame) -> DataFrame:
    """The open incident of each probe's route at the probe's seq (null if none)."""
    probes = spans.filter(F.col("entry") == "probe").select("seq", *ROUTE, "span")
    joined = null_safe_join(probes, creates, ROUTE + ["span"], "left")
    return joined.withColumn("incident_id", F.when(F.col("incident_id") < F.col("seq"), F.col("incident_id"))) \
        .select("seq", *ROUTE, "incident_id")
