"""The sequential model of the receiver, going on from stored incidents and alert rows."""

from __future__ import annotations

from types import SimpleNamespace

from tests.alert_model import (Model, _m, _s, base_title, body_of, load_deliveries, payload_tags, read, title_of,
                               to_micros)

DAY = 86_400_000_000


class StoredModel(Model):
    """Applies log entries one by one to lists of incidents and alert rows.

    ``routes`` maps ``(receiver, alert name)`` to an incident id, which may be missing."""

    def __init__(self, data_dir: str, incidents: dict, alerts: list, routes: dict, first: int | None = None,
                 last: int | None = None):
        self.incidents, self.alerts, self.routes = incidents, alerts, dict(routes)
        log = [(d.received_at, d.seq, d) for d in load_deliveries(data_dir) if d.reason is None]
        log += [(to_micros(c["closed_at"]), c["seq"], c) for c in read(data_dir, "closures")]
        for at, _, entry in sorted((e for e in log if first is None or first <= e[0] < last), key=lambda e: e[1]):
            if isinstance(entry, dict):
                incident = self.incidents.get(self.routes.get((entry["receiver_id"], entry["alertname"])))
                if incident:
                    incident.closed = True
            else:
                (self.webhook if entry.kind == "webhook" else self.snapshot)(entry, at)

    def open_on(self, route):
        incident = self.incidents.get(self.routes.get(route))
        return incident if incident and not incident.closed else None

    def report(self, d, at, pos, incident, a) -> bool:
        url = d.body.get("externalURL")
        key = (incident.incident_id, url, a["identifier"])
        active = [r for r in self.alerts if (r.incident_id, r.external_url, r.identifier) == key
                  and r.status in ("firing", "suppressed")]
        names = ["datacenter", "description", "generator_url", "link_url", "link_text"]
        if a["status"] == "firing" and not active:
            self.alerts.append(SimpleNamespace(
                row_id=None, incident_id=key[0], external_url=url, identifier=key[2], opened_seq=d.seq, opened_pos=pos,
                status="firing", starts_at=a["starts_at"], ends_at=None, last_suppressed_at=None, **{n: a[n] for n in names}))
            return True
        changed = False
        for r in active:
            before = dict(vars(r))
            if a["status"] == "firing":
                r.status, r.ends_at = "firing", None
                for n in names:
                    setattr(r, n, a[n])
            elif a["status"] == "resolved":
                r.status, r.ends_at, r.description = "resolved", a["ends_at"], a["description"]
            elif a["status"] == "suppressed" and (r.status, r.description) != ("suppressed", a["description"]):
                r.status, r.description, r.last_suppressed_at = "suppressed", a["description"], at
            changed |= vars(r) != before
        return changed

    def webhook(self, d, at):
        body, notes = d.body, _m(d.body.get("commonAnnotations"))
        route = (d.receiver_id, _s(_m(body.get("commonLabels")).get("alertname")))
        incident, new = self.open_on(route), False
        if incident is None:
            if body.get("status") == "resolved":
                return
            new, previous = True, self.incidents.get(self.routes.get(route))
            firing = sum(a["status"] == "firing" for a in d.alerts)
            incident = SimpleNamespace(
                incident_id=d.seq, receiver_id=route[0], alertname=route[1], closed=False, base_title=base_title(body),
                topic_body=_s(notes.get("topic_body")), title=title_of(base_title(body), firing), bumped_at=at,
                tags=sorted({*payload_tags(body), *(["firing"] if firing else [])}), created_at=at, revisions=0,
                previous_incident_id=previous and previous.incident_id)
            self.incidents[d.seq], self.routes[route] = incident, d.seq
        rows = self._dedup([(p, incident.incident_id, None, a) for p, a in enumerate(d.alerts)])
        changed = [self.report(d, at, p, incident, a) for p, _, _, a in rows]
        if any(changed) and not new:
            incident.base_title, incident.topic_body = base_title(body), _s(notes.get("topic_body"))
            self.revise(incident, at, payload_tags(body))

    def snapshot(self, d, at):
        url, routed = d.body.get("externalURL"), []
        for pos, a in enumerate(d.alerts):
            incident = self.open_on((d.receiver_id, a["alertname"]))
            if incident:
                routed.append((pos, incident.incident_id, url, a))
        kept = self._dedup(routed)
        touched = {i for p, i, _, a in kept if self.report(d, at, p, self.incidents[i], a)}
        listed = {(i, a["identifier"]) for _, i, _, a in kept if a["status"] in ("firing", "suppressed")}
        for r in self.alerts:
            incident = self.incidents.get(r.incident_id)
            if (r.status in ("firing", "suppressed") and r.external_url == url and incident and not incident.closed
                    and (r.incident_id, r.identifier) not in listed and r.starts_at < at - 300_000_000):
                r.status = "stale"
                touched.add(r.incident_id)
        mine = {i for (receiver, _), i in self.routes.items() if receiver == d.receiver_id}
        for i in touched & mine:
            self.revise(self.incidents[i], at, [])

    def revise(self, incident, at, more_tags):
        if not hasattr(incident, "tags"):
            return
        rows = [r for r in self.alerts if r.incident_id == incident.incident_id]
        firing = sum(r.status == "firing" for r in rows)
        title = title_of(incident.base_title, firing)
        tags = {*incident.tags, *more_tags, *(r.datacenter for r in rows if r.datacenter is not None)} - {"firing"}
        if firing and title != incident.title and incident.bumped_at < at - 300_000_000:
            incident.bumped_at = at
        incident.title, incident.tags = title, sorted(tags | ({"firing"} if firing else set()))
        incident.revisions += 1

    def body(self, incident) -> str:
        previous = self.incidents.get(incident.previous_incident_id)
        return body_of(incident.topic_body, incident.previous_incident_id, previous and previous.created_at)


def alert_rows(data_dir: str, table: str, incident: str) -> list:
    rows = []
    for r in read(data_dir, table):
        times = {c: r[c] and to_micros(r[c]) for c in ("starts_at", "ends_at", "last_suppressed_at")}
        rows.append(SimpleNamespace(
            row_id=r["id"], incident_id=r[incident], external_url=r["external_url"], identifier=r["identifier"] or "",
            opened_seq=None, opened_pos=None, **times,
            **{c: r[c] for c in ("status", "datacenter", "description", "generator_url", "link_url", "link_text")}))
    return rows


def deployment_model(data_dir: str, first: int | None = None, last: int | None = None) -> StoredModel:
    incidents, routes = {}, {}
    for r in sorted(read(data_dir, "state_incidents"), key=lambda r: r["incident_id"]):
        routes[r["receiver_id"], r["alertname"]] = r["incident_id"]
        incidents[r["incident_id"]] = SimpleNamespace(**r | {
            "created_at": to_micros(r["created_at"]), "bumped_at": to_micros(r["bumped_at"]), "revisions": 0,
            "tags": sorted(set(r["tags"]))})
    return StoredModel(data_dir, incidents, alert_rows(data_dir, "state_alerts", "incident_id"), routes, first, last)
