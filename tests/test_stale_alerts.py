"""Stale markings against the stored alert table, on made-up rows and on the tables."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import rows
from vigil.operators import merge
from vigil.plans import stored_jobs

NOON = datetime(2026, 3, 15, 12)

#: Made up for the test: id, topic, source, identifier, minutes before noon at which it started, status.
STORED = [
    (1, 10, "a", "listed", 60, "firing"),          # in both snapshots of source a
    (2, 11, "a", "once", 60, "firing"),            # only in the first one
    (3, 12, "a", "gone", 60, "suppressed"),        # in none
    (4, 13, "a", "new", 5, "firing"),              # exactly five minutes old at noon, older at the second one
    (5, 14, "b", "fresh", 5, "firing"),            # exactly five minutes old at the only snapshot of source b
    (6, 15, "a", "ended", 60, "resolved"),         # not active
    (7, 16, "a", "closed", 60, "firing"),          # its topic is closed
    (8, 17, "a", "deleted", 60, "firing"),         # its topic is deleted
    (9, 18, "c", "alone", 60, "firing"),           # its source sent no snapshot
    (10, 10, "b", "listed", 60, "firing"),         # as row 1, but at a source that does not list it
    (11, 19, "a", None, 60, "firing"),             # a null identifier is the empty one, which both list
    (12, 20, "a", "twice", 60, "firing"),          # twice in the first snapshot, missing in the second
]
SNAPSHOTS = [(1, "a", 0), (2, "a", 1), (3, "b", 0)]
LISTED = [(1, 10, "listed"), (2, 10, "listed"), (1, 11, "once"), (1, 19, ""), (2, 19, ""), (1, 20, "twice"), (1, 20, "twice")]


@pytest.fixture(scope="module")
def tables(spark):
    stored = spark.createDataFrame([(*r[:4], NOON - timedelta(minutes=r[4]), r[5]) for r in STORED],
                                   "id long, topic_id long, external_url string, identifier string, starts_at timestamp, status string")
    headers = spark.createDataFrame([(seq, url, NOON + timedelta(minutes=m)) for seq, url, m in SNAPSHOTS],
                                    "seq long, external_url string, received_at timestamp")
    listed = spark.createDataFrame(LISTED, "seq long, topic_id long, identifier string")
    topics = spark.createDataFrame([(t, t == 16, NOON if t == 17 else None) for t in range(10, 21)],
                                   "topic_id long, closed boolean, deleted_at timestamp")
    return headers, listed, merge.stored_alerts(stored), topics


def test_rows_that_snapshots_leave_out(tables):
    got = {(r["seq"], r["row_id"]) for r in rows(merge.mark_stale(*tables))}
    assert got == {(2, 2), (1, 3), (2, 3), (2, 4), (3, 10), (2, 12)}


@pytest.mark.parametrize("width", [1_000_000, 10**12])
def test_counted_topics_are_those_of_the_pairs(tables, width):
    got = [r["topic_id"] for r in rows(merge.stale_topics(*tables, width))]
    assert sorted(got) == [10, 11, 12, 13, 20]


def test_no_snapshots_leave_nothing_stale(tables):
    headers, *rest = tables
    assert merge.stale_topics(headers.filter("false"), *rest, 1_000_000).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_changed_incidents(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    upserts = stored_jobs.upsert_firing(spark, data_dir).filter(F.col("action") != "unchanged")
    want = {r["topic_id"] for part in (upserts, stored_jobs.resolve_and_suppress(spark, data_dir),
                                       stored_jobs.mark_stale(spark, data_dir)) for r in rows(part, ["topic_id"])}
    got = [r["topic_id"] for r in rows(stored_jobs.changed_incidents(spark, data_dir))]
    assert len(got) == len(set(got)) and set(got) == want
