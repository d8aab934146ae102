"""Stored-dump jobs with no SQL statement, against direct Python versions:
legacy history import, receiver routes, the merge step, titles and tags of
webhooks, and assignment."""

import json
from collections import Counter
from datetime import datetime, timezone

import pytest

from tests.alert_model import Model, base_title, parse_time, payload_tags, read, to_micros
from tests.helpers import assert_same, rows
from vigil.plans import log_jobs, stored_jobs


def _int2(v):
    try:
        return int(v.strip()) == 2
    except (ValueError, AttributeError):
        return False


def test_import_legacy_history(spark, data_dir):
    topics = {t["topic_id"]: t for t in read(data_dir, "topics")}
    fields = read(data_dir, "topic_fields")
    v2 = {f["topic_id"] for f in fields if f["name"] == "prom_alert_history_version" and _int2(f["value"])}
    want = Counter()
    for f in fields:
        if f["name"] != "prom_alert_history" or f["topic_id"] not in topics:
            continue
        t = topics[f["topic_id"]]
        if not (f["topic_id"] in v2 or (t["deleted_at"] is None and not t["closed"])):
            continue
        try:
            h = json.loads(f["value"])
        except ValueError:
            continue
        if not isinstance(h, dict) or not isinstance(h.get("alerts"), list):
            continue
        for a in h["alerts"]:
            a = a if isinstance(a, dict) else {}
            want[(f["topic_id"], a.get("id"), a.get("description"), a.get("status"), a.get("datacenter"),
                  parse_time(a.get("starts_at")), parse_time(a.get("ends_at")), a.get("external_url"),
                  a.get("graph_url"), a.get("logs_url"), a.get("grafana_url"))] += 1
    df = stored_jobs.import_legacy_history(spark, data_dir)
    got = Counter(tuple(r.values()) for r in rows(df))
    assert got == want


def test_receiver_routes(spark, data_dir):
    want = []
    for r in read(data_dir, "receivers"):
        try:
            m = json.loads(r["topic_map"]) if r["topic_map"] is not None else None
        except ValueError:
            m = None
        if isinstance(m, dict):
            for k, v in m.items():
                if isinstance(v, int) and not isinstance(v, bool):
                    want.append(dict(receiver_id=r["receiver_id"], alertname=k, incident_id=v))
    got = rows(stored_jobs.receiver_routes(spark, data_dir))
    assert_same(got, want, ["receiver_id", "alertname"], ["incident_id"])


def _day_batch(data_dir):
    """Batch B: the day's accepted webhook alerts routed by the stored maps,
    first (seq, pos) per key, open topics only."""
    m = Model(data_dir)
    start = to_micros(datetime(2026, 3, 15, tzinfo=timezone.utc))
    end = start + 86400 * 1_000_000
    maps = {}
    for r in read(data_dir, "receivers"):
        try:
            mm = json.loads(r["topic_map"]) if r["topic_map"] else {}
        except ValueError:
            mm = {}
        maps[r["receiver_id"]] = {k: v for k, v in (mm.items() if isinstance(mm, dict) else [])
                                  if isinstance(v, int)}
    topics = {t["topic_id"]: t for t in read(data_dir, "topics")}
    batch = {}
    for d in m.deliveries:
        if d.kind != "webhook" or d.reason or not (start <= d.received_at < end):
            continue
        an = d.body.get("commonLabels", {}).get("alertname") if isinstance(d.body.get("commonLabels"), dict) else None
        tid = maps.get(d.receiver_id, {}).get(an)
        if tid is None:
            continue
        for pos, a in enumerate(d.alerts):
            key = (tid, d.body.get("externalURL"), a["identifier"])
            if key not in batch:
                batch[key] = dict(seq=d.seq, pos=pos, received_at=d.received_at, **a)
    return {k: v for k, v in batch.items()
            if k[0] in topics and not topics[k[0]]["closed"] and topics[k[0]]["deleted_at"] is None}


def test_keep_open_and_upsert(spark, data_dir):
    batch = _day_batch(data_dir)
    got = rows(stored_jobs.keep_open_incident_alerts(spark, data_dir))
    want = [dict(topic_id=k[0], external_url=k[1], identifier=k[2], seq=v["seq"], pos=v["pos"], status=v["status"])
            for k, v in batch.items()]
    assert_same(got, want, ["topic_id", "external_url", "identifier"], ["seq", "pos", "status"])

    stored = read(data_dir, "alert_rows")
    cols = ["status", "datacenter", "description", "ends_at", "generator_url", "link_url", "link_text"]
    want = []
    for k, b in batch.items():
        if b["status"] != "firing":
            continue
        active = [s for s in stored if (s["topic_id"], s["external_url"], s["identifier"] or "") == k
                  and s["status"] in ("firing", "suppressed")]
        new = dict(b, ends_at=None)
        if not active:
            action, start = "insert", b["starts_at"]
        else:
            differs = any(any((to_micros(s[c]) if c == "ends_at" else s[c]) != new[c] for c in cols) for s in active)
            action = "update" if differs else "unchanged"
            start = min(to_micros(s["starts_at"]) for s in active)
        want.append(dict(topic_id=k[0], external_url=k[1], identifier=k[2], action=action, starts_at=start,
                         datacenter=b["datacenter"]))
    got = rows(stored_jobs.upsert_firing(spark, data_dir))
    assert_same(got, want, ["topic_id", "external_url", "identifier"], ["action", "starts_at", "datacenter"])


def test_resolve_and_suppress(spark, data_dir):
    batch = _day_batch(data_dir)
    want = []
    for s in read(data_dir, "alert_rows"):
        k = (s["topic_id"], s["external_url"], s["identifier"] or "")
        b = batch.get(k)
        if not b or b["status"] not in ("resolved", "suppressed") or s["status"] not in ("firing", "suppressed"):
            continue
        if s["status"] == b["status"] and s["description"] == b["description"]:
            continue
        sup = b["status"] == "suppressed"
        want.append(dict(row_id=s["id"], status=b["status"], description=b["description"],
                         ends_at=None if sup else b["ends_at"],
                         last_suppressed_at=b["received_at"] if sup else to_micros(s["last_suppressed_at"])))
    got = rows(stored_jobs.resolve_and_suppress(spark, data_dir))
    assert_same(got, want, ["row_id"], ["status", "description", "ends_at", "last_suppressed_at"])


def test_base_titles_and_tags(spark, data_dir, model):
    hooks = {d.seq: d for d in model.deliveries if d.kind == "webhook" and d.reason is None}
    got = rows(log_jobs.base_titles(spark, data_dir))
    assert_same(got, [dict(seq=s, base_title=base_title(d.body)) for s, d in hooks.items()], ["seq"],
                ["base_title"])
    got = rows(log_jobs.payload_tags(spark, data_dir))
    assert_same(got, [dict(seq=s, tags=payload_tags(d.body)) for s, d in hooks.items()], ["seq"], ["tags"])


def test_assignments(spark, data_dir, model):
    users = {u["username"].lower(): u["user_id"] for u in read(data_dir, "forum_users")}
    groups = {g["name"].lower(): g["group_id"] for g in read(data_dir, "forum_groups")}
    by_seq = {d.seq: d for d in model.deliveries}
    want = []
    for i in model.incidents.values():
        ann = by_seq[i.incident_id].body.get("commonAnnotations") or {}
        kind = ident = None
        if ann.get("topic_assignee") is not None:
            ident = users.get(ann["topic_assignee"].lower())
            kind = "user" if ident is not None else None
        elif ann.get("topic_group_assignee") is not None:
            ident = groups.get(ann["topic_group_assignee"].lower())
            kind = "group" if ident is not None else None
        want.append(dict(incident_id=i.incident_id, assignee_type=kind, assignee_id=ident))
    got = rows(log_jobs.assign_incidents(spark, data_dir))
    assert_same(got, want, ["incident_id"], ["assignee_type", "assignee_id"])



@pytest.fixture(scope="module")
def model(data_dir):
    return Model(data_dir)
