"""Declared schemas for landed payloads and the tables the jobs produce.

Payloads are parsed with ``from_json`` against one envelope schema that
covers both kinds: webhooks carry group metadata and ``alerts``, snapshots
carry ``data``.  Labels and annotations are maps so that payload key order
is kept (group labels make titles).  ``status`` is declared as a string:
an object status, as snapshots send, arrives as its JSON text.
"""

from __future__ import annotations

RAW_ALERT = (
    "struct<status:string,labels:map<string,string>,annotations:map<string,string>,"
    "startsAt:string,endsAt:string,generatorURL:string>"
)

ENVELOPE_SCHEMA = (
    "status string, externalURL string, "
    "groupLabels map<string,string>, commonLabels map<string,string>, "
    "commonAnnotations map<string,string>, "
    f"alerts array<{RAW_ALERT}>, data array<{RAW_ALERT}>"
)

#: The same arrays when an element is not an object: each element as its JSON text.
LOOSE_ARRAYS = "alerts array<string>, data array<string>"

DELIVERIES_SCHEMA = (
    "seq bigint, received_at timestamp, receiver_id string, kind string, payload string"
)

CLOSURES_SCHEMA = (
    "seq bigint, closed_at timestamp, receiver_id string, alertname string, closed_by bigint"
)
