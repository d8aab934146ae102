"""Stored-dump jobs against their plain-SQL statements, run by DuckDB over
the same Parquet tables."""

import os
from collections import Counter

import duckdb
import pytest

from tests.helpers import plain
from vigil.plans import stored_jobs, log_jobs, stored_sql

CASES = {
    "alerts_by_status": (stored_jobs.alerts_by_status, stored_sql.ALERTS_BY_STATUS_SQL),
    "active_key_conflicts": (stored_jobs.active_key_conflicts, stored_sql.ACTIVE_KEY_CONFLICTS_SQL),
    "firing_counts": (stored_jobs.firing_counts, stored_sql.FIRING_COUNTS_SQL),
    "incident_datacenters": (stored_jobs.incident_datacenters, stored_sql.INCIDENT_DATACENTERS_SQL),
    "incident_titles": (stored_jobs.incident_titles, stored_sql.INCIDENT_TITLES_SQL),
    "alert_categories": (stored_jobs.alert_categories, stored_sql.ALERT_CATEGORIES_SQL),
    "firing_incidents": (stored_jobs.firing_incidents, stored_sql.FIRING_INCIDENTS_SQL),
    "list_incidents": (stored_jobs.list_incidents, stored_sql.LIST_INCIDENTS_SQL),
    "status_datacenter_summary": (stored_jobs.status_datacenter_summary, stored_sql.STATUS_DATACENTER_SUMMARY_SQL),
    "groups_with_description": (stored_jobs.groups_with_description, stored_sql.GROUPS_WITH_DESCRIPTION_SQL),
    "flag_large_groups": (stored_jobs.flag_large_groups, stored_sql.FLAG_LARGE_GROUPS_SQL),
    "order_alert_report": (stored_jobs.order_alert_report, stored_sql.ORDER_ALERT_REPORT_SQL),
    "alert_time_ranges": (stored_jobs.alert_time_ranges, stored_sql.ALERT_TIME_RANGES_SQL),
    "flag_recently_suppressed": (stored_jobs.flag_recently_suppressed, stored_sql.FLAG_RECENTLY_SUPPRESSED_SQL),
    "repair_null_identifiers": (stored_jobs.repair_null_identifiers, stored_sql.REPAIR_NULL_IDENTIFIERS_SQL),
    "backfill_link_columns": (stored_jobs.backfill_link_columns, stored_sql.BACKFILL_LINK_COLUMNS_SQL),
    "register_receivers": (stored_jobs.register_receivers, stored_sql.REGISTER_RECEIVERS_SQL),
    "prune_receivers": (stored_jobs.prune_receivers, stored_sql.PRUNE_RECEIVERS_SQL),
    "prune_alerts": (stored_jobs.prune_alerts, stored_sql.PRUNE_ALERTS_SQL),
    "filter_link_notifications": (stored_jobs.filter_link_notifications, stored_sql.FILTER_LINK_NOTIFICATIONS_SQL),
    "admit_deliveries": (log_jobs.admit_deliveries, stored_sql.ADMIT_DELIVERIES_SQL),
    "redelivery_audit": (log_jobs.redelivery_audit, stored_sql.REDELIVERY_AUDIT_SQL),
    "alert_digest_lines": (stored_jobs.alert_digest_lines, stored_sql.ALERT_DIGEST_LINES_SQL),
    "migrate_legacy_alerts": (stored_jobs.migrate_legacy_alerts, stored_sql.MIGRATE_LEGACY_ALERTS_SQL),
    "merge_tags": (stored_jobs.merge_tags, stored_sql.MERGE_TAGS_SQL),
    "incident_bodies": (stored_jobs.incident_bodies, stored_sql.INCIDENT_BODIES_SQL),
}

TABLES = ["deliveries", "closures", "receivers", "categories", "forum_users", "forum_groups", "topics",
          "topic_fields", "alert_rows", "posts"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def duck(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t + '.parquet')}')")
    yield d, con
    con.close()


def _norm(v):
    from datetime import datetime, timezone
    if isinstance(v, datetime) and v.tzinfo is None:
        v = v.replace(tzinfo=timezone.utc)
    return plain(v) if not isinstance(v, list) else [_norm(x) for x in v]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, name):
    d, con = duck
    job, sql = CASES[name]
    df = job(spark, d)
    cols = df.columns
    got = Counter(repr(tuple(_norm(r[c]) for c in cols)) for r in df.collect())
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})")
    want = Counter(repr(tuple(_norm(v) for v in row)) for row in res.fetchall())
    assert got == want, (f"{name}: only in Spark {list((got - want).elements())[:3]}; "
                         f"only in SQL {list((want - got).elements())[:3]}")
