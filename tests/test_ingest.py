"""Payload flattening, per-delivery deduplication and the distinct-key
estimate against direct Python versions."""

import json
from collections import defaultdict

import pytest

from tests.alert_model import Model, flat_alert, read
from tests.helpers import assert_same, rows
from vigil.operators import ingest, maintenance
from vigil.plans import log_jobs
from vigil.sources.schemas import DELIVERIES_SCHEMA

COLS = ["alertname", "identifier", "status", "datacenter", "description", "starts_at", "ends_at",
        "generator_url", "link_url", "link_text"]


@pytest.fixture(scope="module")
def model(data_dir):
    return Model(data_dir)


def test_normalize_alerts(spark, data_dir):
    want, seen = [], set()
    for r in sorted(read(data_dir, "deliveries"), key=lambda r: r["seq"]):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        try:
            body = json.loads(r["payload"])
        except ValueError:
            continue
        arr = body.get("data" if r["kind"] == "snapshot" else "alerts") if isinstance(body, dict) else None
        if not isinstance(arr, list):
            continue
        for pos, a in enumerate(arr):
            want.append(dict(seq=r["seq"], pos=pos, kind=r["kind"], external_url=body.get("externalURL"),
                             **flat_alert(a)))
    got = rows(log_jobs.normalize_alerts(spark, data_dir))
    assert_same(got, want, ["seq", "pos"], ["kind", "external_url"] + COLS)


def _listed(model):
    out = []
    for d in model.deliveries:
        if d.reason:
            continue
        if d.kind == "webhook":
            cl = d.body.get("commonLabels")
            route = cl.get("alertname") if isinstance(cl, dict) else None
        for pos, a in enumerate(d.alerts):
            out.append(dict(seq=d.seq, pos=pos, received_at=d.received_at, external_url=d.body.get("externalURL"),
                            route_alertname=route if d.kind == "webhook" else a["alertname"], **a))
    return out


def test_dedupe_delivery(spark, data_dir, model):
    first = {}
    for r in _listed(model):
        k = (r["seq"], r["route_alertname"], r["external_url"], r["identifier"])
        if k not in first:
            first[k] = r
    got = rows(log_jobs.dedupe_delivery(spark, data_dir))
    assert_same(got, list(first.values()), ["seq", "pos"], ["route_alertname", "external_url", "identifier",
                                                             "status"])


def test_approx_distinct_alert_keys(spark, data_dir, model):
    from datetime import datetime, timezone
    groups = defaultdict(lambda: [0, set()])
    for r in _listed(model):
        day = datetime.fromtimestamp(r["received_at"] / 1e6, tz=timezone.utc).date()
        g = groups[(r["external_url"], day)]
        g[0] += 1
        g[1].add((r["alertname"], r["identifier"]))
    got = {(r["external_url"], r["day"]): r for r in log_jobs.approx_distinct_alert_keys(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, (n, keys) in groups.items():
        assert got[k]["rows"] == n
        assert abs(got[k]["estimate"] - len(keys)) <= 0.05 * len(keys)


def test_odd_payloads(spark):
    # made-up bodies: an element that is no object, text after the body, single quotes, a cut-off body
    bodies = ['{"externalURL":"u","alerts":[{"labels":{"id":"a"}},"text",{"labels":{"id":"b"}}]}',
              '{"externalURL":"u","alerts":[]} trailing', "{'alerts':[]}", '{"alerts":[', '{"alerts":{}}']
    df = spark.createDataFrame([(i, "webhook", b) for i, b in enumerate(bodies)], "seq long, kind string, payload string")
    parsed = ingest.parse_envelopes(df).orderBy("seq")
    assert [r["json_ok"] for r in parsed.collect()] == [True, False, False, False, True]
    got = ingest.normalized_alerts(parsed).orderBy("seq", "pos").collect()
    assert [(r["seq"], r["pos"], r["identifier"]) for r in got] == [(0, 0, "a"), (0, 1, ""), (0, 2, "b")]


def test_parsed_bodies_leave_their_alerts_out(spark):
    """Alerts are moved once, in their own column, whatever the body is (made-up bodies)."""
    bodies = ['{"externalURL":"u","alerts":[{"labels":{"id":"a"}}]}', '[{"externalURL":"v","alerts":[]}]', "null", "1", "",
              '{"externalURL":"w","alerts":[]},{}', None]
    df = spark.createDataFrame([(i, "webhook", b) for i, b in enumerate(bodies)], "seq long, kind string, payload string")
    parsed = ingest.parse_envelopes(df)
    assert not {"alerts", "data"} & set(parsed.schema["body"].dataType.names)
    got = parsed.orderBy("seq").selectExpr("json_ok", "body.externalURL", "size(alerts_raw)").collect()
    assert [tuple(r) for r in got][:1] == [(True, "u", 1)]
    assert [r["json_ok"] for r in got] == [True, True, True, True, False, False, False]


def test_odd_history_and_routes(spark):
    # made-up history and routing maps
    fields = spark.createDataFrame([(1, "prom_alert_history", '{"alerts":[{"id":"a"},"text",{"id":"b","starts_at":"10:00"}]}')],
                                   "topic_id long, name string, value string")
    topics = spark.createDataFrame([(1, False, None)], "topic_id long, closed boolean, deleted_at timestamp")
    got = maintenance.import_legacy_history(fields, topics).collect()
    assert sorted((r["identifier"] or "", r["starts_at"]) for r in got) == [("", None), ("a", None), ("b", None)]
    receivers = spark.createDataFrame([("r", '{"Disk":12,"Load":"13","Net":1.5,"Up":null}'), ("s", None)],
                                      "receiver_id string, topic_map string")
    assert [tuple(r) for r in maintenance.receiver_routes(receivers).collect()] == [("r", "Disk", 12)]


def test_validated_alerts_are_held_once(spark):
    """Alerts are read into their columns while parsing, and the envelope no longer repeats them (made-up rows)."""
    body = json.dumps({"externalURL": "http://source.example", "alerts": [
        {"status": "firing", "labels": {"id": "a"}, "startsAt": "2026-03-01T00:00:00Z"}, {"status": "firing"}]})
    deliveries = spark.createDataFrame([(1, None, "r", "webhook", body)], DELIVERIES_SCHEMA)
    receivers = spark.createDataFrame([("r", 1)], "receiver_id string, category_id long")
    row = ingest.validate(deliveries, receivers, receivers.select("category_id")).first()
    assert not {"alerts", "data"} & set(row.body.asDict())
    assert [(a.identifier, a.status) for a in row.alerts] == [("a", "firing"), ("", "firing")]
    assert row.firing == 2 and row.reason == "firing_without_start"


def test_copies_count_once(spark):
    """Made-up rows: one seq landed three times, and two rows without one."""
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (2, "b"), (None, "c"), (None, "c")], "seq long, payload string")
    assert sorted(r.payload for r in ingest.without_copies(rows).collect()) == ["a", "b", "c"]


def test_names_that_a_snapshot_lists(spark):
    """Each name counts once, a missing one too, and a state may be an object's (made-up rows)."""
    alerts = [{"status": {"state": "active"}, "labels": {"alertname": n}, "startsAt": "2026-03-01T00:00:00Z"} for n in ("Disk", "Disk", None)]
    bodies = [json.dumps({"externalURL": "http://source.example", "data": data}) for data in (alerts, [])]
    deliveries = spark.createDataFrame([(i, None, "r", "snapshot", b) for i, b in enumerate(bodies)], DELIVERIES_SCHEMA)
    receivers = spark.createDataFrame([("r", 1)], "receiver_id string, category_id long")
    validated = ingest.validate(deliveries, receivers, receivers.select("category_id"))
    assert sorted(map(tuple, ingest.snapshot_names(validated).collect()), key=str) == [(0, "r", "Disk"), (0, "r", None)]
    assert [r.firing for r in validated.orderBy("seq").collect()] == [3, 0]
