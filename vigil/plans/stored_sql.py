"""Reference statements of what some stored-dump jobs return, in plain SQL
over the tables registered as views under their own names.

They state each result the obvious way (correlated lookups, sorts over
whole groups) and serve as test oracles for the Spark jobs in
:mod:`vigil.plans.stored_jobs`, which compute the same rows with
partitioned aggregates and joins.  Times are rendered in UTC.
"""

ALERTS_BY_STATUS_SQL = """
SELECT id, topic_id, status,
       CASE WHEN status = 'firing' THEN 'firing'
            WHEN status IN ('resolved', 'suppressed') THEN 'resolved_or_suppressed'
            WHEN status = 'stale' THEN 'stale'
            ELSE 'other' END AS status_group
FROM alert_rows
"""

ACTIVE_KEY_CONFLICTS_SQL = """
SELECT topic_id, external_url, coalesce(identifier, '') AS identifier,
       count(*) AS active_rows, min(id) AS min_id, max(id) AS max_id
FROM alert_rows
WHERE status IN ('firing', 'suppressed')
GROUP BY 1, 2, 3
HAVING count(*) > 1
"""

FIRING_COUNTS_SQL = """
SELECT t.topic_id,
       (SELECT count(*) FROM alert_rows a WHERE a.topic_id = t.topic_id AND a.status = 'firing') AS firing_count
FROM topics t
"""

INCIDENT_DATACENTERS_SQL = """
SELECT t.topic_id,
       coalesce((SELECT list(DISTINCT a.datacenter ORDER BY a.datacenter) FROM alert_rows a
                 WHERE a.topic_id = t.topic_id AND a.datacenter IS NOT NULL), []) AS datacenters
FROM topics t
"""

INCIDENT_TITLES_SQL = """
WITH base AS (
  SELECT topic_id, max(value) AS base FROM topic_fields
  WHERE name = 'prom_alert_topic_base_title' GROUP BY topic_id
), n AS (
  SELECT t.topic_id,
         (SELECT count(*) FROM alert_rows a WHERE a.topic_id = t.topic_id AND a.status = 'firing') AS n
  FROM topics t
)
SELECT n.topic_id,
       CASE WHEN n.n > 0 THEN b || ' (' || n.n || ' firing)' ELSE b END AS title
FROM n LEFT JOIN base USING (topic_id),
     LATERAL (SELECT CASE WHEN base.base IS NULL OR regexp_matches(base.base, '^\\s*$')
                          THEN 'Untitled alert topic' ELSE base.base END AS b)
"""

ALERT_CATEGORIES_SQL = """
SELECT DISTINCT category_id FROM receivers WHERE category_id IS NOT NULL
"""

FIRING_INCIDENTS_SQL = """
SELECT t.topic_id, t.category_id, count(*) AS firing_count
FROM topics t JOIN alert_rows a ON a.topic_id = t.topic_id AND a.status = 'firing'
WHERE NOT t.closed AND t.deleted_at IS NULL
  AND t.category_id IN (SELECT category_id FROM receivers WHERE category_id IS NOT NULL)
GROUP BY t.topic_id, t.category_id
"""

LIST_INCIDENTS_SQL = """
SELECT t.category_id, t.topic_id
FROM topics t
WHERE t.deleted_at IS NULL
  AND (t.category_id NOT IN (SELECT category_id FROM receivers WHERE category_id IS NOT NULL)
       OR (NOT t.closed AND EXISTS (SELECT 1 FROM alert_rows a WHERE a.topic_id = t.topic_id
                                    AND a.status = 'firing')))
"""

STATUS_DATACENTER_SUMMARY_SQL = """
WITH r AS (SELECT * FROM alert_rows WHERE status IN ('firing', 'suppressed', 'stale', 'resolved'))
SELECT topic_id, status, datacenter, count(*) AS alert_count,
       arg_min(external_url, id) AS first_external_url,
       (SELECT count(*) FROM r r2 WHERE r2.topic_id = r.topic_id AND r2.status = r.status) AS status_total
FROM r
GROUP BY topic_id, status, datacenter
"""

GROUPS_WITH_DESCRIPTION_SQL = """
SELECT topic_id, status, datacenter,
       coalesce(bool_or(description IS NOT NULL AND description <> ''), false) AS show_description
FROM alert_rows
WHERE status IN ('firing', 'suppressed', 'stale', 'resolved')
GROUP BY topic_id, status, datacenter
"""

FLAG_LARGE_GROUPS_SQL = """
WITH s AS (
  SELECT topic_id, status, count(*) AS total,
         list_position(['firing', 'suppressed', 'stale', 'resolved'], status) AS rank
  FROM alert_rows WHERE status IN ('firing', 'suppressed', 'stale', 'resolved')
  GROUP BY topic_id, status
)
SELECT topic_id, status, total,
       EXISTS (SELECT 1 FROM s s2 WHERE s2.topic_id = s.topic_id AND s2.rank <= s.rank AND s2.total > 30)
         AS collapsed
FROM s
"""

ORDER_ALERT_REPORT_SQL = """
WITH r AS (
  SELECT id, topic_id, status, datacenter,
         list_position(['firing', 'suppressed', 'stale', 'resolved'], status) AS status_rank
  FROM alert_rows WHERE status IN ('firing', 'suppressed', 'stale', 'resolved')
)
SELECT id, topic_id,
       CASE status WHEN 'firing' THEN 'Firing' WHEN 'suppressed' THEN 'Silenced'
                   WHEN 'stale' THEN 'Stale' ELSE 'History' END AS heading,
       CAST(status_rank AS INTEGER) AS status_rank,
       CAST(dense_rank() OVER (PARTITION BY topic_id ORDER BY status_rank, datacenter NULLS LAST) AS INTEGER)
         AS group_position
FROM r
"""

ALERT_TIME_RANGES_SQL = """
SELECT id,
       strftime(timezone('UTC', starts_at), '%Y-%m-%d %H:%M')
       || CASE WHEN ends_at IS NULL THEN ''
               WHEN CAST(timezone('UTC', ends_at) AS DATE) = CAST(timezone('UTC', starts_at) AS DATE)
                 THEN ' - ' || strftime(timezone('UTC', ends_at), '%H:%M')
               ELSE ' - ' || strftime(timezone('UTC', ends_at), '%Y-%m-%d %H:%M') END AS range_text
FROM alert_rows
"""

FLAG_RECENTLY_SUPPRESSED_SQL = """
SELECT id,
       coalesce(timezone('UTC', last_suppressed_at) >= TIMESTAMP '2021-09-01 00:00:00' - INTERVAL 90 DAY, false)
         AS recently_suppressed,
       CAST(timezone('UTC', last_suppressed_at) AS DATE) AS suppressed_date
FROM alert_rows
"""

REPAIR_NULL_IDENTIFIERS_SQL = """
SELECT id, topic_id, external_url, coalesce(identifier, '') AS identifier
FROM alert_rows a
WHERE identifier IS NOT NULL
   OR id = (SELECT max(id) FROM alert_rows b WHERE b.identifier IS NULL
            AND b.topic_id = a.topic_id AND b.external_url = a.external_url)
"""

BACKFILL_LINK_COLUMNS_SQL = """
SELECT id, coalesce(generator_url, graph_url) AS generator_url,
       coalesce(link_url, grafana_url, logs_url) AS link_url, link_text, last_suppressed_at
FROM alert_rows
"""

REGISTER_RECEIVERS_SQL = """
SELECT receiver_id, reason IS NULL AS accepted, reason
FROM (SELECT r.receiver_id,
             CASE WHEN NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = r.category_id)
                    THEN 'unknown_category'
                  WHEN r.assignee_group_id IS NOT NULL
                       AND NOT EXISTS (SELECT 1 FROM forum_groups g WHERE g.group_id = r.assignee_group_id)
                    THEN 'unknown_group' END AS reason
      FROM receivers r)
"""

PRUNE_RECEIVERS_SQL = """
SELECT receiver_id, reason
FROM (SELECT r.receiver_id,
             CASE WHEN NOT EXISTS (SELECT 1 FROM categories c WHERE c.category_id = r.category_id)
                    THEN 'category_deleted'
                  WHEN r.assignee_group_id IS NOT NULL
                       AND NOT EXISTS (SELECT 1 FROM forum_groups g WHERE g.group_id = r.assignee_group_id)
                    THEN 'group_deleted' END AS reason
      FROM receivers r)
WHERE reason IS NOT NULL
"""

PRUNE_ALERTS_SQL = """
SELECT id, topic_id FROM alert_rows a
WHERE NOT EXISTS (SELECT 1 FROM topics t WHERE t.topic_id = a.topic_id)
"""

FILTER_LINK_NOTIFICATIONS_SQL = """
SELECT DISTINCT p.post_id, u.linked_user_id
FROM posts p, unnest(p.linked_user_ids) AS u(linked_user_id)
WHERE u.linked_user_id IS NOT NULL
  AND NOT (p.post_number = 1 AND p.user_id = -1
           AND EXISTS (SELECT 1 FROM topics t JOIN categories c ON c.category_id = t.category_id
                       WHERE t.topic_id = p.topic_id AND c.slug = 'alerts'))
"""

ADMIT_DELIVERIES_SQL = """
SELECT seq, receiver_id, kind, reason IS NULL AS admitted, reason
FROM (SELECT DISTINCT seq, receiver_id, kind,
             CASE WHEN NOT EXISTS (SELECT 1 FROM receivers r WHERE r.receiver_id = d.receiver_id)
                    THEN 'unknown_receiver'
                  WHEN NOT EXISTS (SELECT 1 FROM receivers r JOIN categories c ON c.category_id = r.category_id
                                   WHERE r.receiver_id = d.receiver_id)
                    THEN 'missing_category' END AS reason
      FROM deliveries d)
"""

REDELIVERY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT seq, receiver_id, kind, payload FROM deliveries),
n AS (
  SELECT seq,
         min(seq) OVER (PARTITION BY receiver_id, kind, payload) AS first_seq,
         count(*) OVER (PARTITION BY receiver_id, kind, payload ORDER BY seq
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS copies
  FROM d
)
SELECT seq, first_seq, copies FROM n WHERE copies > 1
"""

ALERT_DIGEST_LINES_SQL = """
SELECT id,
       '**' || coalesce(identifier, '') || '**'
       || CASE WHEN datacenter IS NULL THEN '' ELSE ' - ' || datacenter END
       || ' - [date=' || strftime(timezone('UTC', starts_at), '%Y-%m-%d')
       || ' time=' || strftime(timezone('UTC', starts_at), '%H:%M:%S.%g')
       || 'Z displayedTimezone=UTC format="YYYY-MM-DD HH:mm"]'
       || CASE WHEN description IS NOT NULL AND description <> '' THEN ' - ' || description ELSE '' END AS line
FROM alert_rows
"""

MIGRATE_LEGACY_ALERTS_SQL = """
SELECT id, topic_id, external_url, coalesce(identifier, '') AS identifier, status, datacenter, description,
       starts_at, ends_at, coalesce(generator_url, graph_url) AS generator_url,
       coalesce(link_url, grafana_url, logs_url) AS link_url, link_text, last_suppressed_at
FROM alert_rows a
WHERE identifier IS NOT NULL
   OR id = (SELECT max(id) FROM alert_rows b WHERE b.identifier IS NULL
            AND b.topic_id = a.topic_id AND b.external_url = a.external_url)
"""

MERGE_TAGS_SQL = """
WITH d AS (
  SELECT t.topic_id, coalesce(t.tags, []) AS stored,
         coalesce((SELECT list(DISTINCT a.datacenter) FROM alert_rows a
                   WHERE a.topic_id = t.topic_id AND a.datacenter IS NOT NULL), []) AS dcs,
         (SELECT count(*) FROM alert_rows a WHERE a.topic_id = t.topic_id AND a.status = 'firing') AS n
  FROM topics t
), m AS (
  SELECT topic_id, stored,
         list_sort(list_distinct(list_concat(
           list_filter(list_concat(stored, dcs), lambda x: x <> 'firing'),
           CASE WHEN n > 0 THEN ['firing'] ELSE [] END))) AS tags
  FROM d
)
SELECT topic_id, tags, tags <> list_sort(list_distinct(stored)) AS changed FROM m
"""

INCIDENT_BODIES_SQL = """
WITH text AS (
  SELECT topic_id, max(value) AS text FROM topic_fields WHERE name = 'prom_alert_topic_body' GROUP BY topic_id
), prev AS (
  SELECT topic_id, max(TRY_CAST(trim(value) AS BIGINT)) AS prev FROM topic_fields
  WHERE name = 'prom_previous_topic' GROUP BY topic_id
)
SELECT t.topic_id,
       CASE WHEN p.prev IS NULL THEN coalesce(x.text, '')
            ELSE coalesce(x.text, '') || chr(10) || chr(10) ||
                 CASE WHEN l.topic_id IS NULL THEN ''
                      ELSE '[Previous alert](https://forum.example/t/' || p.prev || ') [date='
                           || strftime(timezone('UTC', l.created_at), '%Y-%m-%d') || ' time='
                           || strftime(timezone('UTC', l.created_at), '%H:%M:%S')
                           || ' format="YYYY-MM-DD HH:mm" displayedTimezone="UTC"]' || chr(10) || chr(10) END
       END AS body
FROM topics t
LEFT JOIN text x ON x.topic_id = t.topic_id
LEFT JOIN prev p ON p.topic_id = t.topic_id
LEFT JOIN topics l ON l.topic_id = p.prev AND l.deleted_at IS NULL
"""
