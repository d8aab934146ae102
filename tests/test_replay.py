"""The whole-log replay against the sequential model, on small tables and on
the odd copy (nulls, repeated rows and keys)."""

from collections import Counter

import pytest

from tests.alert_model import Model, read
from tests.helpers import assert_same, rows
from vigil.operators import episodes
from vigil.plans import log_jobs

EP_COLS = ["status", "datacenter", "description", "starts_at", "ends_at", "generator_url", "link_url", "link_text",
           "last_suppressed_at", "opened_pos"]
EP_KEY = ["incident_id", "external_url", "identifier", "opened_seq"]


@pytest.fixture(scope="module")
def model(data_dir):
    return Model(data_dir)


@pytest.fixture(scope="module")
def log(spark, data_dir):
    return log_jobs.alert_log(spark, data_dir)


def _episodes(m):
    return [dict(vars(e)) for e in m.episodes]


def test_ingest_webhooks(spark, data_dir, model):
    got = rows(log_jobs.ingest_webhooks(spark, data_dir))
    want = []
    for d in model.deliveries:
        if d.kind == "webhook" and d.reason is None:
            for pos, a in enumerate(d.alerts):
                want.append(dict(seq=d.seq, pos=pos, **a))
    cols = ["alertname", "identifier", "status", "datacenter", "description", "starts_at", "ends_at",
            "generator_url", "link_url", "link_text"]
    assert_same(got, want, ["seq", "pos"], cols)


def test_quarantine_reasons(spark, data_dir, model, log):
    from vigil.operators import ingest
    got = rows(ingest.rejects(log.validated), ["seq", "reason"])
    want = [dict(seq=d.seq, reason=d.reason) for d in model.deliveries if d.reason]
    assert_same(got, want, ["seq"], ["reason"])


def test_route_webhooks(model, log):
    got = rows(log.decisions, ["seq", "decision", "incident_id"])
    want = [dict(seq=s, decision=d, incident_id=i) for s, (d, i) in model.decisions.items()]
    assert_same(got, want, ["seq"], ["decision", "incident_id"])


def test_route_snapshots(model, log):
    got = rows(log.snapshot_routed, ["seq", "pos", "incident_id"])
    want = [dict(seq=s, pos=p, incident_id=i) for s, p, _, i in model.snapshot_routes]
    assert_same(got, want, ["seq", "pos"], ["incident_id"])


def test_webhook_only_episodes(spark, data_dir):
    m = Model(data_dir, with_snapshots=False)
    got = rows(log_jobs.replay_alert_episodes(spark, data_dir))
    assert_same(got, _episodes(m), EP_KEY, EP_COLS)


def test_reconciled_episodes(model, log):
    assert_same(rows(log.episodes), _episodes(model), EP_KEY, EP_COLS)


def test_one_active_episode_per_key(log):
    from pyspark.sql import functions as F
    dup = (log.episodes.filter(F.col("status").isin("firing", "suppressed"))
           .groupBy("incident_id", "external_url", "identifier").count().filter("count > 1"))
    assert dup.count() == 0


def test_transition_log(model, log):
    got = rows(log.transitions, ["seq", "pos", "incident_id", "external_url", "identifier", "opened_seq", "change",
                                 "status_after", "received_at"])
    key = ["seq", "incident_id", "external_url", "identifier"]
    assert_same(got, model.transitions, key, ["pos", "opened_seq", "change", "status_after", "received_at"])


def test_open_incidents(model, log):
    got = rows(log.incident_base)
    want = [dict(incident_id=i.incident_id, receiver_id=i.receiver_id, alertname=i.alertname,
                 category_id=i.category_id, created_at=i.created_at, first_firing=i.first_firing,
                 previous_incident_id=i.previous_incident_id, closed_at=i.closed_at)
            for i in model.incidents.values()]
    assert_same(got, want, ["incident_id"], ["receiver_id", "alertname", "category_id", "created_at", "first_firing",
                                             "previous_incident_id", "closed_at"])


def test_revised_incidents(model, log):
    got = rows(log.revised)
    want = [dict(incident_id=i.incident_id, firing_count=i.firing_count, title=i.title, tags=i.tags,
                 revisions=i.revisions) for i in model.incidents.values()]
    assert_same(got, want, ["incident_id"], ["firing_count", "title", "tags", "revisions"])


def test_refreshed_metadata(model, log):
    got = rows(log.refreshed)
    want = [dict(incident_id=i.incident_id, source_seq=i.source_seq, base_title=i.base_title,
                 topic_body=i.topic_body) for i in model.incidents.values()]
    assert_same(got, want, ["incident_id"], ["source_seq", "base_title", "topic_body"])


def test_bumps(model, log):
    got = rows(log.bumps)
    want = [dict(incident_id=i, seq=s, bumped_at=t) for i, s, t in model.bumps]
    assert_same(got, want, ["incident_id", "seq"], ["bumped_at"])


def test_change_feed(model, log):
    got = rows(log.change_feed)
    want = [dict(seq=s, incident_id=i, received_at=t, event=e) for s, i, t, e in model.feed]
    assert_same(got, want, ["seq", "incident_id"], ["received_at", "event"])


def test_revisions_need_no_whole_changes(spark, data_dir, model):
    """The feed alone dates only a few columns of each change, and is the same as beside whole changes."""
    log = log_jobs.alert_log(spark, data_dir)
    got = rows(log.change_feed)
    assert "changes" not in vars(log)
    want = [dict(seq=s, incident_id=i, received_at=t, event=e) for s, i, t, e in model.feed]
    assert_same(got, want, ["seq", "incident_id"], ["received_at", "event"])


def test_bodies_are_read_for_validation_only(spark, data_root):
    """The size of the log is taken from the rows that validation wrote, since a stream's batch is always read whole."""
    log = log_jobs.alert_log(spark, f"{data_root}/sf0.001")
    assert log.validated.count()
    log.deliveries = None
    assert min(log.widths) >= 1


def test_firing_now(model, log):
    got = rows(log.firing_now())
    want = []
    for i in model.incidents.values():
        n = sum(1 for e in model.episodes if e.incident_id == i.incident_id and e.status == "firing")
        if i.closed_at is None and n > 0:
            want.append(dict(incident_id=i.incident_id, title=i.title, firing_count=n))
    assert_same(got, want, ["incident_id"], ["title", "firing_count"])


def test_final_incidents(model, log):
    got = rows(log.final_incidents)
    cols = ["receiver_id", "alertname", "category_id", "created_at", "closed_at", "base_title", "topic_body", "title",
            "tags", "firing_count", "previous_incident_id"]
    want = [{c: getattr(i, c) for c in ["incident_id", *cols]} for i in model.incidents.values()]
    assert_same(got, want, ["incident_id"], cols)


def test_closed_while_firing(spark, data_dir, model):
    firing = Counter(e.incident_id for e in model.episodes if e.status == "firing")
    want = [dict(incident_id=i.incident_id, closed_at=i.closed_at, firing_count=firing[i.incident_id])
            for i in model.incidents.values() if i.closed_at is not None and firing[i.incident_id]]
    assert_same(rows(log_jobs.closed_incidents_still_firing(spark, data_dir)), want, ["incident_id"],
                ["closed_at", "firing_count"])


def test_unmatched_assignees(spark, data_dir, model):
    known = {("user", r["username"].lower()) for r in read(data_dir, "forum_users")}
    known |= {("group", r["name"].lower()) for r in read(data_dir, "forum_groups")}
    bodies = {d.seq: d.body for d in model.deliveries}
    found, every = {}, Counter(i.receiver_id for i in model.incidents.values())
    for i in model.incidents.values():
        notes = bodies[i.incident_id].get("commonAnnotations") or {}
        for kind, field in (("user", "topic_assignee"), ("group", "topic_group_assignee")):
            if notes.get(field) is not None:
                if (kind, notes[field].lower()) not in known:
                    found.setdefault((i.receiver_id, kind, notes[field].lower()), []).append(i.incident_id)
                break
    left = Counter()
    for (receiver, _, _), ids in found.items():
        left[receiver] += len(ids)
    want = [dict(receiver_id=r, assignee_type=k, name=n, incidents=len(ids), last_incident_id=max(ids),
                 receiver_unmatched=left[r], receiver_incidents=every[r]) for (r, k, n), ids in found.items()]
    assert_same(rows(log_jobs.incident_assignment_audit(spark, data_dir)), want, ["receiver_id", "assignee_type", "name"],
                ["incidents", "last_incident_id", "receiver_unmatched", "receiver_incidents"])


def test_only_first_report_of_a_delivery_counts():
    """Made-up rows: of one delivery's reports on an alert, a later one changes nothing, even if the first is ignored."""
    fold, out, key = episodes.AlertFold(0), [], (1, "http://source.example", "a")
    for seq, pos, status in ((1, 0, "firing"), (1, 1, "resolved"), (2, 0, "pending"), (2, 1, "resolved")):
        fold.apply(out, key, seq, pos, seq, (None, None), (None, None), (None, None, None), [status, *[None] * 8])
    fold.end_key(out)
    changes = [dict(zip(episodes.CHANGE, row)) for row in out]
    assert [(c["seq"], c["change"], c["status"], c["last"]) for c in changes] == [(1, "insert", "firing", True)]
