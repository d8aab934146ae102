"""Incident state derived from the episode changes.

Incident titles, tags and bumps depend on the path taken, not on final rows (tags only
accumulate, and datacenters get overwritten):

* a *revision* follows each updating webhook that changed an episode of its incident, and
  each snapshot that changed an episode of an incident its own receiver's routes point at;
  none follows creation;
* a revision takes the webhook's base title and body, builds the title from the number of
  firing episodes, and adds the webhook's tags and every datacenter of the incident's episodes;
* it bumps the incident if alerts are firing, the title changed, and the last bump is more
  than the interval old.  Only accepted bumps reset the clock.

Episode changes are added up per delivery and incident first.  Each incident's deliveries
are then sorted by Spark and folded one by one in ``mapInArrow``, with the incident's
current values as the only state.  The fold starts from an incident's first values, or from
stored ones.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.text import FIRING_TAG, incident_title
from vigil.operators.episodes import to_list
from vigil.session import materialize

_STRINGS = "array<string>"
_PLACES = "array<struct<datacenter:string,n:bigint>>"
_INPUT = {"incident_id": "bigint", "seq": "bigint", "received_at": "bigint", "kind": "string", "receiver_id": "string",
          "base_title": "string", "plain_title": "string", "topic_body": "string", "tags": _STRINGS, "title": "string",
          "firing": "bigint", "places": _PLACES, "shown": "bigint", "pointed": "boolean"}
REVISION = {"incident_id": "bigint", "seq": "bigint", "received_at": "bigint", "kind": "string",
            "firing_count": "bigint", "firing_now": "bigint", "source_seq": "bigint", "base_title": "string",
            "topic_body": "string", "title": "string", "tags": _STRINGS, "bumped_at": "bigint", "bumped": "boolean",
            "revised": "boolean", "revisions": "bigint"}
#: What revisions need to know of an episode change, and of its snapshot.
CHANGED = ["incident_id", "external_url", "seq", "received_at", "change", "before", "status", "datacenter",
           "datacenter_before", "starts_at"]
_ARROW = {"bigint": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), _STRINGS: pa.list_(pa.string())}


class Incident:
    """Current values of one incident."""

    def __init__(self, row: dict):
        self.id, self.receiver, self.pointed = row["incident_id"], row["receiver_id"], row["pointed"]
        self.base, self.plain, self.body, self.title = (row[c] for c in ("base_title", "plain_title", "topic_body", "title"))
        self.tags, self.bumped_at = set(row["tags"]), row["received_at"]
        self.firing, self.shown, self.source_seq, self.revisions = row["firing"], row["shown"], row["incident_id"], 0
        self.places: Counter[str] = Counter()
        self.move(row)

    def move(self, row: dict) -> None:
        for datacenter, n in row["places"]:
            self.places[datacenter] += n

    def output(self, seq: int | None, at: int | None, kind: str, bumped: bool, revised: bool) -> tuple:
        return (self.id, seq, at, kind, self.shown, self.firing, self.source_seq, self.base, self.body, self.title,
                sorted(self.tags), self.bumped_at, bumped, revised, self.revisions)

    def apply(self, row: dict, interval_us: int) -> tuple | None:
        """Take in a delivery's changes; returns the revision, if one follows."""
        self.firing += row["firing"]
        self.move(row)
        seq, at, kind = row["seq"], row["received_at"], row["kind"]
        if kind == "webhook" and seq == self.id or kind == "snapshot" and not (
                self.pointed and row["receiver_id"] == self.receiver):
            return None
        text = self.body
        if kind == "webhook":
            self.base, self.plain, self.body, self.source_seq = row["base_title"], row["plain_title"], row["topic_body"], seq
        title = f"{self.plain} ({self.firing} firing)" if self.firing > 0 else self.plain
        tags = self.tags.union(row["tags"], (p for p, n in self.places.items() if n > 0 and p is not None))
        tags = tags - {FIRING_TAG} | ({FIRING_TAG} if self.firing > 0 else set())
        bumped = self.firing > 0 and title != self.title and self.bumped_at < at - interval_us
        revised = title != self.title or tags != self.tags or (text or "") != (self.body or "")
        self.title, self.tags, self.shown, self.revisions = title, tags, self.firing, self.revisions + 1
        if bumped:
            self.bumped_at = at
        return self.output(seq, at, kind, bumped, revised)


def to_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of ``batch``, converted column by column.  Null lists are empty, and structs in lists are tuples."""
    columns = []
    for column in batch.columns:
        if pa.types.is_list(column.type):
            parts = column.values.flatten() if pa.types.is_struct(column.values.type) else None
            items = list(zip(*map(to_list, parts))) if parts else to_list(column.values)
            ends = column.offsets.to_pylist()
            columns.append([items[a:b] for a, b in itertools.pairwise(ends)])
        else:
            columns.append(to_list(column))
    names = batch.schema.names
    return (dict(zip(names, values)) for values in zip(*columns))


def fold_batches(batches: Iterable[pa.RecordBatch], interval_us: int) -> Iterator[pa.RecordBatch]:
    """Revisions of sorted rows, and each incident's final values as a row of kind ``final``."""
    incident = None
    for b in itertools.chain(batches, [None]):
        out = []
        for row in [None] if b is None else to_rows(b):
            if row is None or row["seq"] is None:
                if incident:
                    out.append(incident.output(None, None, "final", False, False))
                incident = row and Incident(row)
            elif revision := incident.apply(row, interval_us):
                out.append(revision)
        columns = list(zip(*out)) or [()] * len(REVISION)
        yield pa.RecordBatch.from_arrays([pa.array(c, _ARROW[t]) for c, t in zip(columns, REVISION.values())], list(REVISION))


def place_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``places``: how many more rows each datacenter has, from ``datacenter`` and ``n``."""
    return (rows.groupBy(*keys, "datacenter").agg(F.sum("n").alias("n")).filter("n != 0 AND datacenter IS NOT NULL")
            .groupBy(*keys).agg(F.collect_list(F.struct("datacenter", "n")).alias("places")))


def revise(changes: DataFrame, starts: DataFrame, deliveries: DataFrame, interval_seconds: float) -> DataFrame:
    """Revisions of incidents (``REVISION``), and one row of kind ``final`` per incident.

    ``changes``: dated episode changes.  ``starts``: per incident its receiver, whether a route points at it
    (``pointed``), ``base_title``, ``topic_body``, ``tags``, ``title``, ``bumped_at``, the number of its alert
    rows that are ``firing`` and their ``places``, and the firing count ``shown``.  ``deliveries``: per
    ``seq`` its kind, receiver, base title, body and tags.

    Of a revision, ``firing_count`` counts the firing alerts, ``bumped`` says whether it bumps the incident, and
    ``revised`` whether title, tags or body changed.  A final row has the last revision's ``firing_count`` and
    the present ``firing_now``.
    """
    changes = changes.filter(F.col("change").isNotNull())
    fires, fired = F.col("status") == "firing", F.col("before").eqNullSafe("firing")
    inserted = F.col("change") == "insert"
    moved = inserted | ~F.col("datacenter").eqNullSafe(F.col("datacenter_before"))

    def places(when: Column, datacenter: str, n: int) -> Column:
        place = F.struct(F.col(datacenter).alias("datacenter"), F.lit(n).cast("bigint").alias("n"))
        return F.collect_list(F.when(when & F.col(datacenter).isNotNull(), place))

    events = (changes.groupBy("incident_id", "seq")
              .agg(F.sum(fires.cast("int") - fired.cast("int")).alias("firing"), F.max("received_at").alias("received_at"),
                   F.concat(places(moved, "datacenter", 1), places(moved & ~inserted, "datacenter_before", -1)).alias("places"))
              .join(deliveries.select("seq", "kind", "receiver_id", "base_title", "topic_body", "tags"), "seq"))
    rows = events.unionByName(starts.withColumnRenamed("bumped_at", "received_at"), allowMissingColumns=True) \
        .withColumns({"received_at": F.unix_micros("received_at"),
                      "plain_title": incident_title(F.col("base_title"), F.lit(0))})
    interval_us = int(interval_seconds * 1_000_000)
    folded = (rows.select(*[F.col(c).cast(t).alias(c) for c, t in _INPUT.items()])
              .repartition("incident_id").sortWithinPartitions("incident_id", "seq")
              .mapInArrow(lambda batches: fold_batches(batches, interval_us),
                          ", ".join(f"{c} {t}" for c, t in REVISION.items())))
    return materialize(folded.withColumns({c: F.timestamp_micros(c) for c in ("received_at", "bumped_at")}))


def assign(incidents: DataFrame, users: DataFrame, groups: DataFrame, enable_assign: bool = True) -> DataFrame:
    """The user named by ``topic_assignee``, else the group named by
    ``topic_group_assignee``, ignoring case; an unknown user is not retried
    as a group."""
    if not enable_assign:
        return incidents.select("incident_id", F.lit(None).cast("string").alias("assignee_type"),
                                F.lit(None).cast("bigint").alias("assignee_id"))
    u = users.select(F.lower("username").alias("__u"), F.col("user_id"))
    g = groups.select(F.lower("name").alias("__g"), F.col("group_id"))
    base = (incidents.select("incident_id", "topic_assignee", "topic_group_assignee")
            .withColumn("__u", F.lower("topic_assignee"))
            .withColumn("__g", F.when(F.col("topic_assignee").isNull(), F.lower("topic_group_assignee"))))
    j = base.join(u, "__u", "left").join(g, "__g", "left")
    kind = (F.when(F.col("topic_assignee").isNotNull(), F.when(F.col("user_id").isNotNull(), F.lit("user")))
            .when(F.col("group_id").isNotNull(), F.lit("group")))
    ident = F.when(kind == "user", F.col("user_id")).when(kind == "group", F.col("group_id"))
    return j.select("incident_id", kind.alias("assignee_type"), ident.cast("bigint").alias("assignee_id"))
