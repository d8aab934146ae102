"""Rejected deliveries, stale alerts across receivers, resolution times and incident reports, against direct versions."""

import math
import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.alert_model import Model, read
from tests.helpers import assert_same, rows
from vigil.plans import log_jobs, stored_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def replayed(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    return data_dir, Model(data_dir)


def test_quarantine_summary(spark, replayed):
    data_dir, m = replayed
    counts = Counter((date(1970, 1, 1) + timedelta(days=d.received_at // 86_400_000_000), d.kind, d.reason)
                     for d in m.deliveries if d.reason)
    want = [dict(day=day, kind=kind, reason=reason, deliveries=n) for (day, kind, reason), n in counts.items()]
    got = log_jobs.quarantine_summary(spark, data_dir)
    assert want
    assert_same(rows(got), want, ["day", "kind", "reason"], ["deliveries"])


def test_cross_receiver_stale_impacts(spark, replayed):
    data_dir, m = replayed
    senders = {d.seq: d.receiver_id for d in m.deliveries}
    counts = Counter((t["seq"], t["incident_id"]) for t in m.transitions if t["change"] == "stale")
    want = [dict(seq=seq, snapshot_receiver_id=senders[seq], incident_id=i, incident_receiver_id=m.incidents[i].receiver_id,
                 staled=n) for (seq, i), n in counts.items() if senders[seq] != m.incidents[i].receiver_id]
    got = log_jobs.cross_receiver_stale_impacts(spark, data_dir)
    assert_same(rows(got), want, ["seq", "incident_id"], got.columns)


def test_resolution_times(spark, replayed):
    data_dir, m = replayed
    routes, names = defaultdict(list), defaultdict(list)
    for e in m.episodes:
        i = m.incidents[e.incident_id]
        routes[i.receiver_id, i.alertname].append(e)
        if e.status == "resolved":
            names[i.alertname].append(e)

    def seconds(episodes):
        return sorted((e.ends_at - e.starts_at) / 1e6 for e in episodes if e.status == "resolved" and e.ends_at is not None)

    want = []
    for (receiver, name), episodes in routes.items():
        s = seconds(episodes)
        want.append(dict(receiver_id=receiver, alertname=name, episodes=len(episodes),
                         resolved=sum(e.status == "resolved" for e in episodes), stale=sum(e.status == "stale" for e in episodes),
                         mean_seconds=round(sum(s) / len(s), 3) if s else None, max_seconds=max(s, default=None)))
    got = [r | {"mean_seconds": r["mean_seconds"] if r["mean_seconds"] is None else round(r["mean_seconds"], 3)}
           for r in rows(log_jobs.alert_resolution_times(spark, data_dir))]
    assert_same(got, want, ["receiver_id", "alertname"], list(want[0]))

    want = []
    for name, episodes in names.items():
        s = seconds(episodes)
        at = [s[max(0, math.ceil(p * len(s)) - 1)] if s else None for p in (0.5, 0.9, 0.99)]
        want.append(dict(alertname=name, n=len(episodes), p50=at[0], p90=at[1], p99=at[2]))
    assert_same(rows(log_jobs.resolution_time_quantiles(spark, data_dir)), want, ["alertname"], ["n", "p50", "p90", "p99"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incident_alert_report(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    headings = {"firing": "Firing", "suppressed": "Silenced", "stale": "Stale", "resolved": "History"}
    topics = defaultdict(lambda: defaultdict(list))
    for r in sorted(read(data_dir, "alert_rows"), key=lambda r: r["id"]):
        if r["status"] in headings:
            topics[r["topic_id"]][r["status"], r["datacenter"]].append(r)
    want = []
    for topic, groups in topics.items():
        position, collapsed = 0, False
        for status, title in headings.items():
            places = sorted((d for s, d in groups if s == status), key=lambda d: (d is None, d or ""))
            total = sum(len(groups[status, d]) for d in places)
            collapsed |= total > 30
            for d in places:
                position += 1
                want.append(dict(topic_id=topic, status=status, datacenter=d, heading=title, group_position=position,
                                 alert_count=len(groups[status, d]), status_total=total, collapsed=collapsed,
                                 first_external_url=groups[status, d][0]["external_url"],
                                 show_description=any(r["description"] for r in groups[status, d])))
    got = stored_jobs.incident_alert_report(spark, data_dir)
    assert_same(rows(got), want, ["topic_id", "status", "datacenter"], got.columns)
