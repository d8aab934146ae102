"""A plain sequential model of the receiver, used only by the tests.

It reads the landed tables with pyarrow, handles one delivery or closure at
a time in seq order, and applies the state machine literally.  The Spark
jobs compute the same results with joins, windows and folds; the tests
compare the two on small inputs.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_TS = re.compile(r"^\s*(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?\s*(Z|[+-]\d{2}:?\d{2})?\s*$")


def to_micros(dt) -> int | None:
    if dt is None:
        return None
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    d = dt - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def parse_time(text) -> int | None:
    """RFC 3339 text as epoch microseconds, extra fraction digits dropped."""
    if not isinstance(text, str):
        return None
    m = _TS.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), tzinfo=timezone.utc)
    except ValueError:
        return None
    micros = to_micros(base) + int(((frac or "") + "000000")[:6])
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        z = zone[1:].replace(":", "")
        micros -= sign * (int(z[:2]) * 3600 + int(z[2:]) * 60) * 1_000_000
    return micros


def read(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def norm_status(raw):
    if isinstance(raw, dict):
        raw = raw.get("state")
        if raw is not None and not isinstance(raw, str):
            raw = json.dumps(raw)
    elif raw is not None and not isinstance(raw, str):
        raw = json.dumps(raw)
    return "firing" if raw == "active" else raw


def _s(v):
    """A JSON value as the text a string column holds."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def _m(v):
    return v if isinstance(v, dict) else {}


def flat_alert(a) -> dict:
    a = a if isinstance(a, dict) else {}
    labels, ann = _m(a.get("labels")), _m(a.get("annotations"))
    status = norm_status(a.get("status"))
    ident = _s(labels.get("id"))
    return {
        "alertname": _s(labels.get("alertname")), "identifier": "" if ident is None else ident,
        "status": status, "datacenter": _s(labels.get("datacenter")), "description": _s(ann.get("description")),
        "starts_at": parse_time(a.get("startsAt")),
        "ends_at": parse_time(a.get("endsAt")) if status == "resolved" else None,
        "generator_url": _s(a.get("generatorURL")), "link_url": _s(ann.get("link_url")),
        "link_text": _s(ann.get("link_text")),
    }


@dataclass
class Delivery:
    seq: int
    received_at: int
    receiver_id: str
    kind: str
    body: dict | None
    reason: str | None
    alerts: list


def load_deliveries(data_dir: str) -> list[Delivery]:
    receivers = {r["receiver_id"]: r for r in read(data_dir, "receivers")}
    categories = {c["category_id"] for c in read(data_dir, "categories")}
    seen, out = set(), []
    for row in sorted(read(data_dir, "deliveries"), key=lambda r: r["seq"]):
        if row["seq"] in seen:
            continue
        seen.add(row["seq"])
        try:
            body = json.loads(row["payload"])
            ok = True
        except ValueError:
            body, ok = None, False
        member = "data" if row["kind"] == "snapshot" else "alerts"
        arr = body.get(member) if isinstance(body, dict) else None
        alerts = [flat_alert(a) for a in arr] if isinstance(arr, list) else None
        recv = receivers.get(row["receiver_id"])
        if not ok:
            reason = "invalid_json"
        elif alerts is None:
            reason = "missing_alerts"
        elif recv is None:
            reason = "unknown_receiver"
        elif recv["category_id"] not in categories:
            reason = "missing_category"
        elif body.get("externalURL") is None:
            reason = "missing_source"
        elif any(a["status"] == "firing" and a["starts_at"] is None for a in alerts):
            reason = "firing_without_start"
        else:
            reason = None
        out.append(Delivery(row["seq"], to_micros(row["received_at"]), row["receiver_id"], row["kind"],
                            body if isinstance(body, dict) else None, reason, alerts or []))
    return out


def base_title(body: dict) -> str:
    ann = _m(body.get("commonAnnotations"))
    if ann.get("topic_title") is not None:
        return _s(ann["topic_title"])
    return ", ".join(f"{k}: {'' if v is None else _s(v)}" for k, v in _m(body.get("groupLabels")).items())


def payload_tags(body: dict) -> list[str]:
    dc = _m(body.get("commonLabels")).get("datacenter")
    tags = [] if dc is None else [_s(dc)]
    tt = _m(body.get("commonAnnotations")).get("topic_tags")
    if tt is not None:
        tags += [t for t in _s(tt).split(",") if t != ""]
    return tags


def title_of(base, n: int) -> str:
    b = "Untitled alert topic" if base is None or base.strip() == "" else base
    return f"{b} ({n} firing)" if n > 0 else b


def body_of(text, prev_id, prev_created, base_url="https://forum.example") -> str:
    t = "" if text is None else text
    if prev_id is None:
        return t
    if prev_created is None:
        return t + "\n\n"
    dt = datetime.fromtimestamp(prev_created / 1e6, tz=timezone.utc)
    link = (f"[Previous alert]({base_url}/t/{prev_id}) [date={dt:%Y-%m-%d} time={dt:%H:%M:%S} "
            'format="YYYY-MM-DD HH:mm" displayedTimezone="UTC"]\n\n')
    return t + "\n\n" + link


@dataclass
class Episode:
    incident_id: int
    external_url: str
    identifier: str
    opened_seq: int
    opened_pos: int
    status: str
    datacenter: str | None
    description: str | None
    starts_at: int | None
    ends_at: int | None
    generator_url: str | None
    link_url: str | None
    link_text: str | None
    last_suppressed_at: int | None = None


@dataclass
class Incident:
    incident_id: int
    receiver_id: str
    alertname: str | None
    category_id: int
    created_at: int
    base_title: str
    topic_body: str | None
    first_firing: int
    previous_incident_id: int | None
    previous_created_at: int | None
    tags: list = field(default_factory=list)
    title: str = ""
    firing_count: int = 0
    revisions: int = 0
    source_seq: int = 0
    bumped_at: int = 0
    closed_at: int | None = None


class Model:
    """Sequential replay of accepted deliveries and closures."""

    def __init__(self, data_dir: str, with_snapshots: bool = True, grace_seconds: float = 300.0,
                 bump_seconds: float = 300.0, before: int | None = None):
        self.grace = int(grace_seconds * 1_000_000)
        self.bump = int(bump_seconds * 1_000_000)
        receivers = {r["receiver_id"]: r for r in read(data_dir, "receivers")}
        self.deliveries = load_deliveries(data_dir)
        closures = read(data_dir, "closures")
        log = [("d", d.seq, d) for d in self.deliveries if d.reason is None
               and (with_snapshots or d.kind == "webhook")]
        log += [("c", c["seq"], c) for c in closures]
        if before is not None:
            log = [e for e in log if (e[2].received_at if e[0] == "d" else to_micros(e[2]["closed_at"])) < before]
        log.sort(key=lambda e: e[1])
        self.open: dict = {}
        self.last_incident: dict = {}
        self.incidents: dict[int, Incident] = {}
        self.episodes: list[Episode] = []
        self.active: dict = {}
        self.transitions: list[dict] = []
        self.decisions: dict[int, tuple] = {}
        self.snapshot_routes: list[tuple] = []
        self.revision_log: list[dict] = []
        self.bumps: list[tuple] = []
        self.feed: list[tuple] = []
        for kind, seq, e in log:
            if kind == "c":
                route = (e["receiver_id"], e["alertname"])
                inc = self.open.pop(route, None)
                if inc is not None:
                    self.incidents[inc].closed_at = to_micros(e["closed_at"])
            elif e.kind == "webhook":
                self._webhook(e, receivers)
            else:
                self._snapshot(e)

    # -- episodes ----------------------------------------------------
    def _apply(self, d: Delivery, pos: int, inc: int, url: str, a: dict) -> bool:
        key = (inc, url, a["identifier"])
        ep = self.active.get(key)
        st = a["status"]
        change = None
        if st == "firing":
            if ep is None:
                ep = Episode(inc, url, a["identifier"], d.seq, pos, "firing", a["datacenter"], a["description"],
                             a["starts_at"], None, a["generator_url"], a["link_url"], a["link_text"])
                self.episodes.append(ep)
                self.active[key] = ep
                change, before = "insert", None
            else:
                new = ("firing", a["datacenter"], a["description"], None, a["generator_url"], a["link_url"],
                       a["link_text"])
                old = (ep.status, ep.datacenter, ep.description, ep.ends_at, ep.generator_url, ep.link_url,
                       ep.link_text)
                before = ep.status
                if new != old:
                    (ep.status, ep.datacenter, ep.description, ep.ends_at, ep.generator_url, ep.link_url,
                     ep.link_text) = new
                    change = "update"
        elif st == "suppressed" and ep is not None:
            before = ep.status
            if ep.status != "suppressed" or ep.description != a["description"]:
                ep.status, ep.description, ep.last_suppressed_at = "suppressed", a["description"], d.received_at
                change = "suppress"
        elif st == "resolved" and ep is not None:
            before = ep.status
            ep.status, ep.ends_at, ep.description = "resolved", a["ends_at"], a["description"]
            del self.active[key]
            change = "resolve"
        if change:
            self.transitions.append(dict(seq=d.seq, pos=pos, received_at=d.received_at, incident_id=inc,
                                         external_url=url, identifier=a["identifier"], opened_seq=ep.opened_seq,
                                         change=change, status_after=ep.status, before=before))
        return change is not None

    def _dedup(self, rows):
        seen, out = set(), []
        for pos, inc, url, a in rows:
            k = (inc, url, a["identifier"])
            if k in seen:
                continue
            seen.add(k)
            out.append((pos, inc, url, a))
        return out

    # -- webhooks ----------------------------------------------------
    def _webhook(self, d: Delivery, receivers):
        body = d.body
        env_status = body.get("status")
        alertname = _s(_m(body.get("commonLabels")).get("alertname"))
        route = (d.receiver_id, alertname)
        inc = self.open.get(route)
        url = body.get("externalURL")
        if inc is not None:
            self.decisions[d.seq] = ("update", inc)
        elif env_status == "resolved":
            self.decisions[d.seq] = ("drop", None)
            return
        else:
            inc = d.seq
            self.decisions[d.seq] = ("create", inc)
            prev = self.last_incident.get(route)
            first_firing = sum(1 for a in d.alerts if a["status"] == "firing")
            ann = _m(body.get("commonAnnotations"))
            i = Incident(inc, d.receiver_id, alertname, receivers[d.receiver_id]["category_id"], d.received_at,
                         base_title(body), _s(ann.get("topic_body")), first_firing, prev,
                         self.incidents[prev].created_at if prev is not None else None)
            i.tags = sorted(set(payload_tags(body) + (["firing"] if first_firing > 0 else [])))
            i.title = title_of(i.base_title, first_firing)
            i.firing_count = first_firing
            i.source_seq = inc
            i.bumped_at = d.received_at
            i._body = body_of(i.topic_body, prev, i.previous_created_at)
            self.incidents[inc] = i
            self.open[route] = inc
            self.last_incident[route] = inc
            self.feed.append((inc, inc, d.received_at, "created"))
            for pos, _, _, a in self._dedup([(p, inc, url, a) for p, a in enumerate(d.alerts)]):
                self._apply(d, pos, inc, url, a)
            return
        changed = False
        for pos, _, _, a in self._dedup([(p, inc, url, a) for p, a in enumerate(d.alerts)]):
            changed |= self._apply(d, pos, inc, url, a)
        if changed:
            i = self.incidents[inc]
            ann = _m(body.get("commonAnnotations"))
            i.base_title, i.topic_body, i.source_seq = base_title(body), _s(ann.get("topic_body")), d.seq
            self._revise(d, inc, payload_tags(body))

    # -- snapshots ---------------------------------------------------
    def _snapshot(self, d: Delivery):
        url = d.body.get("externalURL")
        routed = []
        for pos, a in enumerate(d.alerts):
            inc = self.open.get((d.receiver_id, a["alertname"]))
            if inc is not None:
                routed.append((pos, inc, url, a))
                self.snapshot_routes.append((d.seq, pos, a["alertname"], inc))
        touched = set()
        kept = self._dedup(routed)
        for pos, inc, _, a in kept:
            if self._apply(d, pos, inc, url, a):
                touched.add(inc)
        listed = {(inc, a["identifier"]) for _, inc, _, a in kept if a["status"] in ("firing", "suppressed")}
        open_ids = set(self.open.values())
        for key, ep in list(self.active.items()):
            if (ep.external_url == url and ep.incident_id in open_ids and (ep.incident_id, ep.identifier) not in listed
                    and ep.starts_at < d.received_at - self.grace):
                before = ep.status
                ep.status = "stale"
                del self.active[key]
                touched.add(ep.incident_id)
                self.transitions.append(dict(seq=d.seq, pos=None, received_at=d.received_at,
                                             incident_id=ep.incident_id, external_url=url,
                                             identifier=ep.identifier, opened_seq=ep.opened_seq, change="stale",
                                             status_after="stale", before=before))
        for inc in sorted(touched):
            if self.incidents[inc].receiver_id == d.receiver_id:
                self._revise(d, inc, [])

    # -- incidents ---------------------------------------------------
    def _revise(self, d: Delivery, inc: int, hook_tags: list[str]):
        i = self.incidents[inc]
        eps = [e for e in self.episodes if e.incident_id == inc]
        n = sum(1 for e in eps if e.status == "firing")
        title = title_of(i.base_title, n)
        dcs = {e.datacenter for e in eps if e.datacenter is not None}
        tags = (set(i.tags) | set(hook_tags) | dcs) - {"firing"}
        if n > 0:
            tags.add("firing")
        body = body_of(i.topic_body, i.previous_incident_id, i.previous_created_at)
        prev_body = i._body
        bumped = n > 0 and title != i.title and i.bumped_at < d.received_at - self.bump
        if bumped:
            i.bumped_at = d.received_at
            self.bumps.append((inc, d.seq, d.received_at))
        revised = title != i.title or tags != set(i.tags) or body != prev_body
        self.feed.append((d.seq, inc, d.received_at, "bumped" if bumped else "revised" if revised else "alerts_only"))
        self.revision_log.append(dict(seq=d.seq, incident_id=inc, firing_count=n, title=title))
        i.title, i.tags, i.firing_count = title, sorted(tags), n
        i._body = body
        i.revisions += 1
