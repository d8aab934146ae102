"""The whole-log replay: deliveries and closures in, episodes and incidents out.

:class:`AlertLog` wires the operators together lazily; every property is a
DataFrame and nothing is collected except the log's seq and clock range,
which sizes the scan buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import DEFAULT_BASE_URL, FIRING_TAG, incident_body, incident_title
from vigil.operators import episodes as ep
from vigil.operators import incidents as inc
from vigil.operators import ingest, routing
from vigil.session import materialize

KEY = ep.KEY
ROUTE = routing.ROUTE


@dataclass
class StoredState:
    """What a replay goes on from, instead of from nothing.

    ``incidents``: ``incident_id`` (smaller than every ``seq`` of the log), ``created_at`` and ``closed``; to revise
    them also route, category, ``base_title``, ``topic_body``, ``title``, ``tags``, ``bumped_at`` and
    ``previous_incident_id``.  ``alerts``: all their alert rows, with the columns of ``episodes.EPISODE``.
    ``routes``: the incident that each route points at, open, closed or missing.
    """
    incidents: DataFrame
    alerts: DataFrame
    routes: DataFrame


def current_routes(incidents: DataFrame) -> DataFrame:
    """Each route with the incident it points at: the last one opened."""
    return incidents.groupBy(*ROUTE).agg(F.max("incident_id").alias("incident_id"))


@dataclass
class ReplaySettings:
    grace_seconds: float = 300.0
    bump_seconds: float = 300.0
    enable_assign: bool = True
    base_url: str = DEFAULT_BASE_URL
    with_snapshots: bool = True
    rows_per_bucket: int = 100_000
    buckets: int | None = None


class AlertLog:
    """A landed delivery log with its closures and dimensions, replayed from nothing or from ``stored``.

    ``landed`` may give the ``seq`` of every delivery row, where deliveries are costly to read again."""

    def __init__(self, deliveries: DataFrame, closures: DataFrame, receivers: DataFrame,
                 categories: DataFrame, users: DataFrame | None = None, groups: DataFrame | None = None,
                 settings: ReplaySettings | None = None, stored: StoredState | None = None,
                 landed: DataFrame | None = None):
        self.deliveries = deliveries
        self.landed = landed
        self.closures = closures.select("seq", "closed_at", "receiver_id", "alertname")
        self.receivers = receivers
        self.categories = categories
        self.users = users
        self.groups = groups
        self.s = settings or ReplaySettings()
        self.stored = stored

    # ----- ingest -------------------------------------------------------
    @cached_property
    def validated(self) -> DataFrame:
        """Parsed, admitted deliveries with their reject reason, written once."""
        v = ingest.validate(self.deliveries, self.receivers, self.categories, self.landed)
        return materialize(v.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload"))))

    @cached_property
    def headers(self) -> DataFrame:
        return ingest.webhook_headers(self.validated)

    @cached_property
    def webhook_rows(self) -> DataFrame:
        return ingest.webhook_alerts(self.validated)

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        return ingest.snapshot_rows(self.validated)

    @cached_property
    def snapshot_headers(self) -> DataFrame:
        return ingest.snapshot_headers(self.validated)

    @cached_property
    def widths(self) -> tuple[int, int]:
        """Bucket widths (seq units, microseconds).  Buckets hold about ``rows_per_bucket``
        log entries, and there are 64 at least; results do not depend on their number."""
        r = (self.validated.select("seq", F.unix_micros("received_at").alias("t"))
             .unionByName(self.closures.select("seq", F.unix_micros("closed_at").alias("t")))
             .agg(F.min("seq"), F.max("seq"), F.min("t"), F.max("t"), F.count("*")).first())
        n = self.s.buckets or max(64, r[4] // self.s.rows_per_bucket)
        seq_w = max(1, ((r[1] or 0) - (r[0] or 0)) // n + 1)
        t_w = max(1, ((r[3] or 0) - (r[2] or 0)) // n + 1)
        return int(seq_w), int(t_w)

    # ----- routing ------------------------------------------------------
    @cached_property
    def _probes(self) -> DataFrame | None:
        return ingest.snapshot_names(self.validated) if self.s.with_snapshots else None

    @cached_property
    def _open_routes(self) -> DataFrame:
        """Routes that point at an open stored incident."""
        return self.stored.routes.join(self.stored.incidents.filter("NOT closed").select("incident_id"), "incident_id")

    @cached_property
    def spans(self) -> DataFrame:
        closures = self.closures.select("seq", *ROUTE)
        if self.stored:
            closures = closures.unionByName(routing.shared_closes(closures, self._open_routes))
        return routing.route_spans(self.headers, closures, self._probes, self.widths[0])

    @cached_property
    def creates(self) -> DataFrame:
        created = routing.span_creates(self.spans)
        if self.stored:
            held = self._open_routes.select(*ROUTE, F.lit(0).cast("bigint").alias("span"), "incident_id")
            created = created.unionByName(held).groupBy(*ROUTE, "span").agg(F.min("incident_id").alias("incident_id"))
        return created

    @cached_property
    def decisions(self) -> DataFrame:
        return routing.webhook_decisions(self.spans, self.creates)

    @cached_property
    def closes(self) -> DataFrame:
        """``closed_seq`` of every incident that a route points at during the log; null while it is open."""
        return (routing.closed_spans(self.creates, self.spans).groupBy("incident_id")
                .agg(F.min("closed_seq").alias("closed_seq")))

    @cached_property
    def opened(self) -> DataFrame:
        """Incidents that webhooks of the log opened, with their first values."""
        first_tags = F.array_sort(F.array_distinct(F.when(
            F.col("first_firing") > 0, F.concat("tags", F.array(F.lit(FIRING_TAG)))).otherwise(F.col("tags"))))
        return (self.headers.join(self.decisions.filter("decision = 'create'").select("incident_id"),
                                  F.col("seq") == F.col("incident_id"))
                .select("incident_id", "receiver_id", F.col("group_alertname").alias("alertname"), "category_id",
                        F.col("received_at").alias("created_at"), "base_title", "topic_body", "first_firing",
                        incident_title(F.col("base_title"), F.col("first_firing")).alias("first_title"),
                        first_tags.alias("first_tags"), "topic_assignee", "topic_group_assignee"))

    @cached_property
    def incident_base(self) -> DataFrame:
        """``opened`` with close and predecessor (T1, J12)."""
        routed, born = self.opened.select(*ROUTE, "incident_id"), self.opened.select("incident_id", "created_at")
        if self.stored:
            routed = routed.unionByName(self.stored.routes.select(*routed.columns))
            born = born.unionByName(self.stored.incidents.select(*born.columns))
        before = routing.predecessors(routed, self.widths[0]).select("incident_id", "previous_incident_id")
        closes = self.closures.select(F.col("seq").alias("closed_seq"), "closed_at")
        return (self.opened.join(before, "incident_id")
                .join(born.toDF("previous_incident_id", "previous_created_at"), "previous_incident_id", "left")
                .join(self.closes.join(closes, "closed_seq"), "incident_id", "left"))

    @cached_property
    def snapshot_routed(self) -> DataFrame:
        """Listed snapshot alerts with the open incident of their route (J3)."""
        opened = routing.probe_incidents(self.spans, self.creates)
        rows = self.snapshot_rows.filter(F.col("pos").isNotNull())
        return routing.null_safe_join(rows, opened, ["seq", "receiver_id", "alertname"], "inner") \
            .filter(F.col("incident_id").isNotNull())

    # ----- episodes -----------------------------------------------------
    @cached_property
    def _targets(self) -> tuple[DataFrame, DataFrame]:
        """The incident of every routed webhook, and of every routed alert name of a snapshot, with its source."""
        hooks = (self.decisions.filter("decision != 'drop'").select("seq", "incident_id")
                 .join(self.headers.select("seq", "external_url"), "seq"))
        if not self.s.with_snapshots:
            return hooks, None
        names = (routing.probe_incidents(self.spans, self.creates).filter("incident_id IS NOT NULL")
                 .join(self.snapshot_headers.select("seq", "external_url"), "seq"))
        return hooks, names

    def _observations(self, hooks: DataFrame, names: DataFrame | None) -> DataFrame:
        """Routed observations with the columns that ``hooks`` and ``names`` have for them (W1).

        Webhooks are joined whole, before their alerts are listed."""
        added = [c for c in hooks.columns if c not in ("seq", "external_url")]
        cols = ["external_url", "identifier", "seq", "pos", "received_at", *added,
                *[c for c in ep.VALUES if c != "last_suppressed_at"]]
        rows = ingest.webhook_alerts(self.validated.join(hooks.drop("external_url"), "seq"), *added).select(*cols)
        if names is None:
            return rows
        listed = routing.null_safe_join(self.snapshot_rows.filter("pos IS NOT NULL"), names.drop("external_url"),
                                        ["seq", *ROUTE])
        return rows.unionByName(listed.select(*cols))

    @cached_property
    def _held_alerts(self) -> tuple[DataFrame, DataFrame] | tuple[None, None]:
        """Stored alert rows that the log can change, and the others."""
        if not self.stored:
            return None, None
        rows = self.stored.alerts.join(self.stored.incidents.filter("NOT closed").select("incident_id", F.lit(True).alias("open")),
                                       "incident_id", "left")
        active = F.col("status").isin("firing", "suppressed") & F.col("open").isNotNull()
        return rows.filter(active).select(*ep.EPISODE), rows.filter(~active).select(*ep.EPISODE)

    @cached_property
    def _raw_changes(self) -> DataFrame:
        held, (hooks, names) = self._held_alerts[0], self._targets
        if not self.s.with_snapshots:
            return ep.replay(self._observations(hooks, None), held, self.s.grace_seconds)
        source = ["incident_id", "external_url"]
        pairs = hooks.select(*source).unionByName(names.select(*source))
        if held is not None:
            pairs = pairs.unionByName(held.select(*source))
        ends = (pairs.distinct().join(self.closes, "incident_id", "left")
                .select(*source, F.coalesce("closed_seq", F.lit(ep.MAX_SEQ)).alias("seq")))
        points = (self.headers.select("seq", "external_url").unionByName(self.snapshot_headers.select("seq", "external_url"))
                  .withColumn("incident_id", F.lit(None).cast("bigint")).unionByName(ends))
        found = materialize(ep.last_snapshots(points, self.snapshot_headers, self.widths[0]))
        tails = found.filter("incident_id IS NOT NULL").select(
            *source, F.col("gap_seq").alias("tail_seq"), F.col("gap_at").alias("tail_at"))
        gaps = found.filter("incident_id IS NULL").select("seq", "gap_seq", "gap_at")
        # Whole alerts are joined once, with all that is known of their delivery.
        hooks, names = (rows.join(gaps, "seq", "left").join(tails, source, "left") for rows in (hooks, names))
        return ep.replay(self._observations(hooks, names), held and held.join(tails, source, "left"), self.s.grace_seconds)

    @cached_property
    def changes(self) -> DataFrame:
        """Every change of an episode, with the values it leads to."""
        return self._dated(ep.CHANGE)

    def _dated(self, columns: list[str], written: bool = True) -> DataFrame:
        changed = self._raw_changes.filter("change IS NOT NULL").select(*columns)
        if not self.s.with_snapshots:
            return changed
        return ep.date_stale(changed, self.snapshot_headers, self.s.grace_seconds, self.widths[1], written)

    @cached_property
    def episodes(self) -> DataFrame:
        """Final alert rows, stored ones included."""
        final = self._raw_changes.filter("last").select(*ep.EPISODE)
        return final.unionByName(self._held_alerts[1]) if self.stored else final

    @property
    def transitions(self) -> DataFrame:
        return self.changes.withColumn("status_after", F.col("status"))

    # ----- incidents ----------------------------------------------------
    @cached_property
    def revisions(self) -> DataFrame:
        """Revisions of every incident, and its final values in a row of kind ``final``."""
        starts = self.opened.select(
            "incident_id", "receiver_id", F.lit(True).alias("pointed"), "base_title", "topic_body",
            F.col("first_tags").alias("tags"), F.col("first_title").alias("title"), F.col("created_at").alias("bumped_at"),
            F.lit(0).cast("bigint").alias("firing"), F.col("first_firing").alias("shown"))
        if self.stored:
            alerts = self.stored.alerts
            firing = alerts.filter("status = 'firing'").groupBy("incident_id").agg(F.count("*").alias("firing"))
            places = inc.place_counts(alerts.withColumn("n", F.lit(1)), ["incident_id"])
            pointed = self.stored.routes.select("incident_id", F.lit(True).alias("pointed")).distinct()
            starts = starts.unionByName(
                self.stored.incidents.join(firing, "incident_id", "left").join(places, "incident_id", "left")
                .join(pointed, "incident_id", "left").na.fill(0, ["firing"]).na.fill(False, ["pointed"])
                .select(*starts.columns[:-1], F.col("firing").alias("shown"), "places"), allowMissingColumns=True)
        deliveries = (self.headers.withColumn("kind", F.lit("webhook"))
                      .unionByName(self.snapshot_headers.withColumn("kind", F.lit("snapshot")), allowMissingColumns=True))
        # Revisions need few columns of a change, so whole ones are dated only where a job reads them too.
        changes = self.changes if "changes" in vars(self) else self._dated(inc.CHANGED, written=False)
        return inc.revise(changes, starts, deliveries, self.s.bump_seconds)

    @cached_property
    def final_values(self) -> DataFrame:
        return self.revisions.filter("kind = 'final'")

    @property
    def revised(self) -> DataFrame:
        """Final title, firing count, tags and revision count per incident (T3)."""
        return self.final_values.select("incident_id", "firing_count", "title", "tags", "revisions")

    @property
    def bumps(self) -> DataFrame:
        return self.revisions.filter("bumped").select("incident_id", "seq", "bumped_at")

    @property
    def refreshed(self) -> DataFrame:
        """Base title and body from the latest webhook that changed an alert (T2)."""
        return self.final_values.select("incident_id", "source_seq", "base_title", "topic_body")

    @cached_property
    def change_feed(self) -> DataFrame:
        created = self.opened.select(F.col("incident_id").alias("seq"), "incident_id",
                                     F.col("created_at").alias("received_at"), F.lit("created").alias("event"))
        event = F.when(F.col("bumped"), "bumped").when(F.col("revised"), "revised").otherwise("alerts_only")
        return created.unionByName(self.revisions.filter("kind != 'final'")
                                   .select("seq", "incident_id", "received_at", event.alias("event")))

    def assignments(self) -> DataFrame:
        return inc.assign(self.opened, self.users, self.groups, self.s.enable_assign)

    @cached_property
    def known_incidents(self) -> DataFrame:
        """Route, category, creation, close and predecessor of every incident, stored or opened."""
        cols = ["incident_id", *ROUTE, "category_id", "created_at", "previous_incident_id", "previous_created_at",
                "closed_at"]
        rows = self.incident_base.select(*cols, F.col("closed_at").isNotNull().alias("closed"))
        if not self.stored:
            return rows
        held = self.stored.incidents
        if "closed_at" not in held.columns:
            held = held.withColumn("closed_at", F.lit(None).cast("timestamp"))
        born = held.select(F.col("incident_id").alias("previous_incident_id"), F.col("created_at").alias("previous_created_at"))
        closed = self.closes.join(self.closures.select(F.col("seq").alias("closed_seq"), F.col("closed_at").alias("closed_now")),
                                  "closed_seq").select("incident_id", "closed_now")
        held = (held.drop("previous_created_at").join(born, "previous_incident_id", "left").join(closed, "incident_id", "left")
                .withColumns({"closed": F.col("closed") | F.col("closed_now").isNotNull(),
                              "closed_at": F.coalesce("closed_at", "closed_now")}))
        return rows.unionByName(held.select(*rows.columns))

    @cached_property
    def final_incidents(self) -> DataFrame:
        """Every incident's final state (route, titles, body, tags, bump, close)."""
        values = self.final_values.select("incident_id", "base_title", "topic_body", "title", "tags", "firing_count",
                                          "firing_now", "bumped_at", "revisions")
        body = incident_body(F.col("topic_body"), F.col("previous_incident_id"), F.col("previous_created_at"),
                             self.s.base_url)
        return self.known_incidents.join(values, "incident_id").withColumn("body", body)

    @property
    def routes(self) -> DataFrame:
        """Each route with the incident it points at after the log."""
        opened = self.opened.select(*ROUTE, "incident_id")
        return current_routes(opened.unionByName(self.stored.routes.select(*opened.columns)) if self.stored else opened)

    def firing_now(self) -> DataFrame:
        """Open incidents with at least one firing alert and their count."""
        return (self.final_values.filter("firing_now > 0").join(self.opened, "incident_id")
                .join(self.closes.filter("closed_seq IS NOT NULL"), "incident_id", "left_anti")
                .select("incident_id", "receiver_id", "alertname", "category_id", self.final_values["title"],
                        F.col("firing_now").alias("firing_count")))
