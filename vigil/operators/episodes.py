"""Replay alert observations into episodes (the alert state machine).

An episode is one alert, keyed by ``(incident_id, external_url, identifier)``, from the
firing that opens it until it is resolved or goes stale.  Per key, in ``(seq, pos)`` order:

* ``firing`` with no active episode opens one; on an active one it overwrites every value
  but ``starts_at`` and ``last_suppressed_at``;
* ``suppressed`` on an active episode sets status and description and stamps
  ``last_suppressed_at``, unless it is already suppressed with that description;
* ``resolved`` on an active episode sets status, end and description;
* a snapshot of the episode's source that omits it marks it ``stale`` when it started
  more than the grace period before the snapshot.

Whether an omission ends an episode depends on its start, which depends on where the
previous episode ended, so no window or aggregate gives the result.  Each key's
observations are sorted by Spark and folded one by one in ``mapInArrow``.  A task holds a
batch of rows and the active episodes of one key, never a key's history.

Since the clock never goes back, only the *last* snapshot before an observation decides
whether the episode went stale since the previous one.  It is the same for all alerts of a
delivery, so it is looked up once per delivery.  The first snapshot that really staled an
episode is looked up afterwards, for those episodes alone.

A replay can go on from stored alert rows.  A key may then have several active rows; each
is compared and changed alone.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.ordered import bucket_of, last_before
from vigil.session import materialize

KEY = ["incident_id", "external_url", "identifier"]
OPENED = ["row_id", "opened_seq", "opened_pos"]
VALUES = ["status", "datacenter", "description", "starts_at", "ends_at", "generator_url", "link_url", "link_text",
          "last_suppressed_at"]
EPISODE = [*KEY, *OPENED, *VALUES]
MAX_SEQ = 9223372036854775807

_TIMES = ["starts_at", "ends_at", "last_suppressed_at", "received_at"]
_TYPES = {"pos": "int", "opened_pos": "int", "last": "boolean",
          **{c: "string" for c in ("external_url", "identifier", "change", "before", "datacenter_before", "status",
                                   "datacenter", "description", "generator_url", "link_url", "link_text")}}
_ARROW = {"int": pa.int32(), "boolean": pa.bool_(), "string": pa.string(), "long": pa.int64()}
_INPUT = [*KEY, "seq", "pos", "received_at", "gap_seq", "gap_at", "tail_seq", "tail_at", "row_id", "opened_seq",
          "opened_pos", *VALUES]
CHANGE = [*KEY, *OPENED, "seq", "pos", "received_at", "change", "before", "datacenter_before", *VALUES, "last"]


class Episode:
    """An active episode: who it is, its values, and its latest change, kept until the next one."""

    __slots__ = ("identity", "values", "latest")

    def __init__(self, identity: tuple, values: list):
        self.identity, self.values, self.latest = identity, values, None

    def change(self, out: list, seq: int | None, pos: int | None, at: int | None, change: str, values: list) -> None:
        if self.latest:
            out.append((*self.latest, False))
        before = self.values if change != "insert" else [None, None]
        self.values = values
        self.latest = (*self.identity, seq, pos, at, change, before[0], before[1], *values)

    def finish(self, out: list) -> None:
        unchanged = (*self.identity, None, None, None, None, self.values[0], self.values[1], *self.values)
        out.append((*(self.latest or unchanged), True))


class AlertFold:
    """Applies the rows of one key after another."""

    def __init__(self, grace_us: int):
        self.grace = grace_us
        self.key, self.active, self.seen, self.seen_at, self.tail = None, [], None, None, (None, None)
        self.delivery: int | None = None

    def omitted(self, out: list, gap_seq: int | None, gap_at: int | None) -> None:
        """Ends the episodes that a snapshot after the last observation left out."""
        if gap_seq is None or self.seen is not None and gap_seq <= self.seen:
            return
        left = []
        for e in self.active:
            if e.values[3] < gap_at - self.grace:
                e.change(out, self.seen, None, self.seen_at, "stale", ["stale", *e.values[1:]])
                e.finish(out)
            else:
                left.append(e)
        self.active = left

    def end_key(self, out: list) -> None:
        self.omitted(out, *self.tail)
        for e in self.active:
            e.finish(out)
        self.active = []

    def apply(self, out: list, key: tuple, seq: int, pos: int | None, at: int | None, gap: tuple, tail: tuple,
              opened: tuple, new: list) -> None:
        if key != self.key:
            self.end_key(out)
            self.key, self.seen, self.seen_at, self.tail, self.delivery = key, None, None, tail, None
        if pos is None:  # a stored row
            self.active.append(Episode((*key, *opened), new))
            return
        status, repeated, self.delivery = new[0], seq == self.delivery, seq
        if repeated or status not in ("firing", "suppressed", "resolved"):
            return
        self.omitted(out, *gap)
        self.seen, self.seen_at = seq, at
        if status == "firing" and not self.active:
            e = Episode((*key, None, seq, pos), [None] * len(new))
            e.change(out, seq, pos, at, "insert", [*new[:4], None, *new[5:8], None])
            self.active = [e]
            return
        for e in self.active:
            old = e.values
            if status == "firing":
                values = ["firing", *new[1:3], old[3], None, *new[5:8], old[8]]
                if values != old:
                    e.change(out, seq, pos, at, "update", values)
            elif status == "suppressed" and (old[0] != status or old[2] != new[2]):
                e.change(out, seq, pos, at, "suppress", [status, old[1], new[2], *old[3:8], at])
            elif status == "resolved":
                e.change(out, seq, pos, at, "resolve", [status, old[1], new[2], old[3], new[4], *old[5:]])
                e.finish(out)
        if status == "resolved":
            self.active = []


def type_of(column: str) -> str:
    return _TYPES.get(column, "long")


def to_list(column: pa.Array) -> list:
    """``column.to_pylist()``, converted as a whole where no number is null."""
    if column.null_count == len(column):
        return [None] * len(column)
    if column.null_count and not pa.types.is_string(column.type):
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def fold_batches(batches: Iterable[pa.RecordBatch], grace_us: int) -> Iterator[pa.RecordBatch]:
    fold = AlertFold(grace_us)
    for b in itertools.chain(batches, [None]):
        out: list[tuple] = []
        if b is None:
            fold.end_key(out)
        else:
            for r in zip(*map(to_list, b.columns)):
                fold.apply(out, r[:3], r[3], r[4], r[5], r[6:8], r[8:10], r[10:13], list(r[13:]))
        columns = list(zip(*out)) or [()] * len(CHANGE)
        yield pa.RecordBatch.from_arrays([pa.array(c, _ARROW[type_of(n)]) for c, n in zip(columns, CHANGE)], CHANGE)


def replay(observations: DataFrame, stored: DataFrame | None, grace_seconds: float) -> DataFrame:
    """Changes of episodes, one row each, with the values they lead to.

    ``observations``: ``KEY``, ``seq``, ``pos``, ``received_at`` and ``VALUES`` without ``last_suppressed_at``,
    routed to open incidents.  Of a delivery, only the first row of a key counts.  With snapshots, they
    also have the last snapshot of their source before them (``gap_seq``, ``gap_at``), and the last one before
    their incident's end (``tail_seq``, ``tail_at``).  ``stored``: active rows to go on from, with the latter.

    Rows that are ``last`` hold the final values of each episode; a stored row that nothing changed has one
    with a null ``change``.  A stale marking has the ``seq`` and ``received_at`` of the observation before it;
    :func:`date_stale` finds the snapshot.
    """
    obs = observations
    if stored is not None:
        obs = obs.unionByName(stored.withColumn("seq", F.lit(-1).cast("bigint")), allowMissingColumns=True)
    obs = obs.withColumns({c: F.lit(None) for c in _INPUT if c not in obs.columns})
    rows = obs.select(
        *[F.unix_micros(F.col(c).cast("timestamp")).alias(c) if c in (*_TIMES, "gap_at", "tail_at")
          else F.col(c).cast(type_of(c)).alias(c) for c in _INPUT])
    grace_us = int(grace_seconds * 1_000_000)
    folded = (rows.repartition(*KEY).sortWithinPartitions(*KEY, "seq", "pos")
              .mapInArrow(lambda batches: fold_batches(batches, grace_us),
                          ", ".join(f"{c} {type_of(c)}" for c in CHANGE)))
    return materialize(folded.select(*[F.timestamp_micros(c).alias(c) if c in _TIMES else F.col(c) for c in CHANGE]))


def last_snapshots(points: DataFrame, snapshots: DataFrame, seq_width: int) -> DataFrame:
    """``points`` (with ``external_url`` and ``seq``) and the source's last snapshot before each:
    ``gap_seq``, ``gap_at``."""
    snap = "struct<gap_seq:bigint,gap_at:timestamp>"
    events = snapshots.select("external_url", "seq", F.struct(F.col("seq").alias("gap_seq"),
                                                              F.col("received_at").alias("gap_at")).alias("snap"))
    scan = (points.withColumn("snap", F.lit(None).cast(snap)).unionByName(events, allowMissingColumns=True)
            .withColumn("after", F.col("snap").isNotNull())
            .withColumn("bucket", bucket_of(F.col("seq"), seq_width)))
    found = last_before(scan, ["external_url"], ["seq", "after"], "snap", "gap", "bucket", written=False)
    return found.filter("NOT after").select(*points.columns, "gap.gap_seq", "gap.gap_at")


def date_stale(changes: DataFrame, snapshots: DataFrame, grace_seconds: float, time_width_us: int,
               written: bool = True) -> DataFrame:
    """``changes`` with each stale marking at its snapshot: the first one of the source after the last
    observation whose clock is past the start plus the grace period.

    ``changes`` may lack the columns of ``CHANGE`` that are not needed.  A result that is read once need not be
    ``written``."""
    due = F.struct((F.col("starts_at") + F.expr(f"make_dt_interval(0, 0, 0, {float(grace_seconds)})")).alias("t"),
                   F.lit(MAX_SEQ).alias("order"))
    seen = F.struct(F.col("received_at").alias("t"), F.col("seq").alias("order"))
    marks = changes.filter(F.col("change") == "stale").withColumn("since", F.greatest(due, F.when(F.col("seq").isNotNull(), seen)))
    snap = F.struct(F.col("seq").alias("seq"), F.col("received_at").alias("received_at"))
    scan = (marks.select(*[c for c in changes.columns if c not in ("seq", "received_at")], "since.t", "since.order",
                         F.lit(None).cast("struct<seq:bigint,received_at:timestamp>").alias("snap"))
            .unionByName(snapshots.select("external_url", F.col("received_at").alias("t"), F.col("seq").alias("order"),
                                          snap.alias("snap")), allowMissingColumns=True)
            .withColumn("bucket", bucket_of(F.unix_micros("t"), time_width_us)))
    dated = last_before(scan, ["external_url"], ["t", "order"], "snap", "first", "bucket", descending=True, written=False)
    stale = (dated.filter(F.col("snap").isNull())
             .withColumns({"seq": F.col("first.seq"), "received_at": F.col("first.received_at")}).select(*changes.columns))
    return changes.filter(~F.col("change").eqNullSafe("stale")).unionByName(materialize(stale) if written else stale)
