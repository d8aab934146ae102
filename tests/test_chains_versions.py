"""Incident chains against a direct walk, and daily state sizes against the
sequential model read as of each day's end."""

import os
from datetime import date, datetime, timedelta, timezone

import pytest

from tests.alert_model import Model, read, to_micros
from tests.helpers import assert_same, rows
from vigil.plans import log_jobs, stored_jobs


def _walk_chains(data_dir):
    topics = {t["topic_id"] for t in read(data_dir, "topics")}
    prev = {}
    for f in read(data_dir, "topic_fields"):
        if f["name"] != "prom_previous_topic":
            continue
        try:
            v = int(f["value"].strip())
        except (ValueError, AttributeError):
            continue
        prev[f["topic_id"]] = max(prev.get(f["topic_id"], v), v)
    prev = {t: p for t, p in prev.items() if p in topics}
    out = []
    for t in topics:
        path, cur, cyclic = {t}, t, False
        while cur in prev:
            nxt = prev[cur]
            if nxt in path:
                cyclic = True
                break
            path.add(nxt)
            cur = nxt
        out.append(dict(topic_id=t, root_topic_id=cur, depth=len(path) - 1, cyclic=cyclic))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_incident_chains(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    got = rows(stored_jobs.incident_chains(spark, d))
    assert_same(got, _walk_chains(d), ["topic_id"], ["root_topic_id", "depth", "cyclic"])


def test_version_sizes(spark, data_dir):
    m = Model(data_dir)
    got = rows(log_jobs.write_state_versions(spark, data_dir))
    entries = [(to_micros(r["received_at"]), r["seq"]) for r in read(data_dir, "deliveries")]
    entries += [(to_micros(r["closed_at"]), r["seq"]) for r in read(data_dir, "closures")]
    want = []
    day = date(2026, 3, 1)
    while day <= date(2026, 3, 30):
        end = to_micros(datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(days=1))
        seqs = [s for t, s in entries if t < end]
        cut = max(seqs) if seqs else None
        tr = [t for t in m.transitions if cut is not None and t["seq"] <= cut]
        last = {}
        for t in tr:
            last[(t["incident_id"], t["external_url"], t["identifier"], t["opened_seq"])] = t["status_after"]
        incs = [i for i in m.incidents.values() if cut is not None and i.incident_id <= cut]
        open_incs = [i for i in incs if i.closed_at is None or i.closed_at >= end]
        want.append(dict(version_date=day, episodes=len(last),
                         active_episodes=sum(1 for s in last.values() if s in ("firing", "suppressed")),
                         incidents=len(incs), open_incidents=len(open_incs),
                         routes=len({(i.receiver_id, i.alertname) for i in incs}), last_seq=cut))
        day += timedelta(days=1)
    assert_same(got, want, ["version_date"], ["episodes", "active_episodes", "incidents", "open_incidents",
                                              "routes", "last_seq"])
