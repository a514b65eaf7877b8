"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is an independent, plainly written statement over the stored
tables registered as views under their own names; the tests compare the Spark
jobs against them.  They use direct ``COUNT(DISTINCT ...)`` per figure, so they
also check the single-scan plan of the metrics operator.
"""

AS_OF = "(SELECT max(as_of) FROM monitor_runs)"

BOUNCE_METRICS_SQL = f"""
WITH s7 AS (SELECT count(DISTINCT email_id) c FROM mail_events
            WHERE name = 'email.sent' AND timestamp >= {AS_OF} - INTERVAL 7 DAY),
     b7 AS (SELECT count(DISTINCT email_id) c FROM mail_events
            WHERE name = 'email.bounce' AND timestamp >= {AS_OF} - INTERVAL 7 DAY),
     sa AS (SELECT count(DISTINCT email_id) c FROM mail_events WHERE name = 'email.sent'),
     ba AS (SELECT count(DISTINCT email_id) c FROM mail_events WHERE name = 'email.bounce'),
     b16 AS (SELECT count(DISTINCT email_id) c FROM mail_events
            WHERE name = 'email.bounce' AND timestamp >= {AS_OF} - INTERVAL 16 MINUTE)
SELECT s7.c AS sent_7d, b7.c AS bounced_7d,
       CASE WHEN s7.c > 0 THEN b7.c / s7.c ELSE 0.0 END AS rate_7d,
       sa.c AS sent_all, ba.c AS bounced_all,
       CASE WHEN sa.c > 0 THEN ba.c / sa.c ELSE 0.0 END AS rate_all,
       b16.c AS bounced_16m
FROM s7, b7, sa, ba, b16
"""

PROJECT_BOUNCE_METRICS_SQL = f"""
WITH p AS (SELECT DISTINCT project_id FROM mail_events
           WHERE name IN ('email.sent', 'email.bounce') AND email_id IS NOT NULL),
c AS (
  SELECT p.project_id,
    (SELECT count(DISTINCT email_id) FROM mail_events e WHERE e.project_id IS NOT DISTINCT FROM p.project_id
       AND name = 'email.sent' AND timestamp >= {AS_OF} - INTERVAL 7 DAY) AS sent_7d,
    (SELECT count(DISTINCT email_id) FROM mail_events e WHERE e.project_id IS NOT DISTINCT FROM p.project_id
       AND name = 'email.bounce' AND timestamp >= {AS_OF} - INTERVAL 7 DAY) AS bounced_7d,
    (SELECT count(DISTINCT email_id) FROM mail_events e WHERE e.project_id IS NOT DISTINCT FROM p.project_id
       AND name = 'email.sent') AS sent_all,
    (SELECT count(DISTINCT email_id) FROM mail_events e WHERE e.project_id IS NOT DISTINCT FROM p.project_id
       AND name = 'email.bounce') AS bounced_all,
    (SELECT count(DISTINCT email_id) FROM mail_events e WHERE e.project_id IS NOT DISTINCT FROM p.project_id
       AND name = 'email.bounce' AND timestamp >= {AS_OF} - INTERVAL 16 MINUTE) AS bounced_16m
  FROM p)
SELECT project_id, sent_7d, bounced_7d, CASE WHEN sent_7d > 0 THEN bounced_7d / sent_7d ELSE 0.0 END AS rate_7d,
       sent_all, bounced_all, CASE WHEN sent_all > 0 THEN bounced_all / sent_all ELSE 0.0 END AS rate_all,
       bounced_16m
FROM c
"""

SEVERITY_SQL = f"""
SELECT project_id, rate_7d,
  CASE WHEN rate_7d > 0.075 THEN 'CRITICAL' WHEN rate_7d > 0.05 THEN 'WARNING' ELSE 'OK' END AS severity_7d,
  rate_all,
  CASE WHEN rate_all > 0.06 THEN 'CRITICAL' WHEN rate_all > 0.04 THEN 'WARNING' ELSE 'OK' END AS severity_all
FROM ({PROJECT_BOUNCE_METRICS_SQL})
"""

ALERT_MESSAGES_SQL = f"""
WITH m AS ({PROJECT_BOUNCE_METRICS_SQL})
SELECT project_id, 1::BIGINT AS position, '7d' AS rule,
  CASE WHEN rate_7d > 0.075 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
  CASE WHEN rate_7d > 0.075 THEN 'CRITICAL' ELSE 'WARNING' END || ': 7-Day Bounce Rate is '
    || printf('%.2f', rate_7d * 100 + CASE WHEN rate_7d * 800 % 2 = 1 THEN 0.001 ELSE 0 END) || '% (> ' || CASE WHEN rate_7d > 0.075 THEN '7.5' ELSE '5.0' END || '%)' AS message
FROM m WHERE rate_7d > 0.05
UNION ALL
SELECT project_id, 2, 'all',
  CASE WHEN rate_all > 0.06 THEN 'CRITICAL' ELSE 'WARNING' END,
  CASE WHEN rate_all > 0.06 THEN 'CRITICAL' ELSE 'WARNING' END || ': All-Time Bounce Rate is '
    || printf('%.2f', rate_all * 100 + CASE WHEN rate_all * 800 % 2 = 1 THEN 0.001 ELSE 0 END) || '% (> ' || CASE WHEN rate_all > 0.06 THEN '6.0' ELSE '4.0' END || '%)'
FROM m WHERE rate_all > 0.04
UNION ALL
SELECT project_id, 3, 'recent', 'INFO', 'INFO: ' || bounced_16m || ' bounce(s) detected in last 16 minutes.'
FROM m WHERE bounced_16m > 0
"""

ALERTING_PROJECTS_SQL = f"""
SELECT *, ((rate_7d > 0.05)::INT + (rate_all > 0.04)::INT + (bounced_16m > 0)::INT)::BIGINT AS alert_count
FROM ({PROJECT_BOUNCE_METRICS_SQL})
WHERE rate_7d > 0.05 OR rate_all > 0.04 OR bounced_16m > 0
"""

RECIPIENT_LISTS_SQL = r"""
WITH items AS (
  SELECT subscription_id, project_id, sender,
         regexp_replace(unnest(string_split(recipients, ',')), '^\s+|\s+$', '', 'g') AS recipient,
         generate_subscripts(string_split(recipients, ','), 1) AS k
  FROM alert_subscriptions WHERE recipients IS NOT NULL)
SELECT subscription_id, (row_number() OVER (PARTITION BY subscription_id ORDER BY k) - 1)::BIGINT AS item,
       project_id, sender, recipient
FROM items WHERE recipient <> ''
"""

DISTINCT_EMAILS_BY_NAME_SQL = """
SELECT name, count(DISTINCT email_id) AS emails, count(*) AS rows
FROM mail_events WHERE name IS NOT NULL GROUP BY name
"""

DISTINCT_EMAILS_7D_BY_NAME_SQL = f"""
SELECT name, count(DISTINCT email_id) AS emails
FROM mail_events WHERE name IS NOT NULL AND timestamp >= {AS_OF} - INTERVAL 7 DAY GROUP BY name
"""

RECENT_BOUNCE_COUNT_SQL = """
SELECT r.run_id, r.as_of,
  (SELECT count(DISTINCT email_id) FROM mail_events e
   WHERE e.name = 'email.bounce' AND e.timestamp >= r.as_of - INTERVAL 16 MINUTE) AS bounced_16m
FROM monitor_runs r
"""

RECENT_BOUNCES_SQL = """
SELECT row_number() OVER (ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST, raw_json ASC) AS position,
       contact_email, data_subject, data_bounced_at
FROM mail_events WHERE name = 'email.bounce'
ORDER BY position LIMIT 20
"""

PROJECT_RECENT_BOUNCES_SQL = """
SELECT project_id, position, contact_email, data_subject, data_bounced_at FROM (
  SELECT project_id, row_number() OVER (PARTITION BY project_id
           ORDER BY timestamp DESC NULLS LAST, id DESC NULLS LAST, raw_json ASC) AS position,
         contact_email, data_subject, data_bounced_at
  FROM mail_events WHERE name = 'email.bounce')
WHERE position <= 20
"""

BOUNCE_EVENT_ROWS_SQL = "SELECT * FROM mail_events WHERE name = 'email.bounce'"

TRAILING_WINDOW_ROWS_SQL = f"SELECT * FROM mail_events WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY"

# Poll events flattened from the landed JSON bodies (object elements only).
FLAT_POLLS_CTE = """
arr AS (SELECT poll_id, landed_at, json_extract(body, '$.events') AS a FROM poll_files
        WHERE json_type(json_extract(body, '$.events')) = 'ARRAY'),
els AS (SELECT poll_id, landed_at, a, unnest(range(json_array_length(a)::BIGINT)) AS pos FROM arr),
elem AS (SELECT poll_id, landed_at, pos, json_extract(a, '$[' || pos || ']') AS el FROM els),
flat AS (SELECT poll_id, landed_at, pos,
           json_extract_string(el, '$.id') AS id, json_extract_string(el, '$.name') AS name,
           json_extract_string(el, '$.projectId') AS project_id,
           json_extract_string(el, '$.emailId') AS email_id,
           CAST(json_extract_string(el, '$.createdAt') AS TIMESTAMPTZ) AS timestamp
         FROM elem WHERE json_type(el) = 'OBJECT')
"""

# The event table as every run saw it: stored rows merged with the polls landed by its as_of.
RUN_TABLES_CTE = FLAT_POLLS_CTE + """,
pe AS (SELECT r.run_id, r.as_of, f.* FROM monitor_runs r JOIN flat f ON f.landed_at <= r.as_of),
ranked AS (SELECT *,
    row_number() OVER (PARTITION BY run_id, id ORDER BY landed_at DESC, poll_id DESC, pos DESC) AS rl,
    row_number() OVER (PARTITION BY run_id, id ORDER BY landed_at, poll_id, pos) AS rf
  FROM pe WHERE id IS NOT NULL),
lastv AS (SELECT run_id, id, name, email_id FROM ranked WHERE rl = 1),
firstv AS (SELECT run_id, id, project_id, timestamp FROM ranked WHERE rf = 1),
tbl AS (
  SELECT r.run_id, r.as_of, s.project_id, s.timestamp,
         CASE WHEN l.id IS NOT NULL THEN l.name ELSE s.name END AS name,
         CASE WHEN l.id IS NOT NULL THEN l.email_id ELSE s.email_id END AS email_id
  FROM monitor_runs r CROSS JOIN mail_events s
  LEFT JOIN lastv l ON l.run_id = r.run_id AND l.id = s.id
  UNION ALL
  SELECT r.run_id, r.as_of, f.project_id, f.timestamp, l.name, l.email_id
  FROM firstv f JOIN lastv l ON l.run_id = f.run_id AND l.id = f.id
  JOIN monitor_runs r ON r.run_id = f.run_id
  WHERE f.id NOT IN (SELECT id FROM mail_events WHERE id IS NOT NULL)
  UNION ALL
  SELECT run_id, as_of, project_id, timestamp, name, email_id FROM pe WHERE id IS NULL)
"""

_RUN_COUNTS = """
  count(DISTINCT email_id) FILTER (WHERE name = 'email.sent' AND timestamp >= as_of - INTERVAL 7 DAY) AS sent_7d,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce' AND timestamp >= as_of - INTERVAL 7 DAY) AS bounced_7d,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent_all,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced_all,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce' AND timestamp >= as_of - INTERVAL 16 MINUTE)
    AS bounced_16m
"""

_RATES = """
  sent_7d, bounced_7d, CASE WHEN sent_7d > 0 THEN bounced_7d / sent_7d ELSE 0.0 END AS rate_7d,
  sent_all, bounced_all, CASE WHEN sent_all > 0 THEN bounced_all / sent_all ELSE 0.0 END AS rate_all,
  bounced_16m
"""

MONITOR_RUNS_REPLAY_SQL = f"""
WITH {RUN_TABLES_CTE},
c AS (SELECT run_id, any_value(as_of) AS as_of, {_RUN_COUNTS} FROM tbl GROUP BY run_id),
m AS (SELECT run_id, as_of, {_RATES} FROM c)
SELECT *, (rate_7d > 0.05 OR rate_all > 0.04 OR bounced_16m > 0) AS alerted FROM m
"""

PROJECT_RUNS_REPLAY_SQL = f"""
WITH {RUN_TABLES_CTE},
c AS (SELECT run_id, project_id, {_RUN_COUNTS} FROM tbl
      WHERE name IN ('email.sent', 'email.bounce') AND email_id IS NOT NULL GROUP BY run_id, project_id),
m AS (SELECT run_id, project_id, {_RATES} FROM c)
SELECT *, (rate_7d > 0.05 OR rate_all > 0.04 OR bounced_16m > 0) AS alerted FROM m
"""


def _alert_rows(metrics_sql: str, keys: str) -> str:
    return f"""
WITH m AS ({metrics_sql})
SELECT {keys}, 1::BIGINT AS position, '7d' AS rule,
  CASE WHEN rate_7d > 0.075 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
  CASE WHEN rate_7d > 0.075 THEN 'CRITICAL' ELSE 'WARNING' END || ': 7-Day Bounce Rate is '
    || printf('%.2f', rate_7d * 100 + CASE WHEN rate_7d * 800 % 2 = 1 THEN 0.001 ELSE 0 END) || '% (> ' || CASE WHEN rate_7d > 0.075 THEN '7.5' ELSE '5.0' END || '%)' AS message
FROM m WHERE rate_7d > 0.05
UNION ALL
SELECT {keys}, 2, 'all',
  CASE WHEN rate_all > 0.06 THEN 'CRITICAL' ELSE 'WARNING' END,
  CASE WHEN rate_all > 0.06 THEN 'CRITICAL' ELSE 'WARNING' END || ': All-Time Bounce Rate is '
    || printf('%.2f', rate_all * 100 + CASE WHEN rate_all * 800 % 2 = 1 THEN 0.001 ELSE 0 END) || '% (> ' || CASE WHEN rate_all > 0.06 THEN '6.0' ELSE '4.0' END || '%)'
FROM m WHERE rate_all > 0.04
UNION ALL
SELECT {keys}, 3, 'recent', 'INFO', 'INFO: ' || bounced_16m || ' bounce(s) detected in last 16 minutes.'
FROM m WHERE bounced_16m > 0
"""


ALERT_HISTORY_SQL = _alert_rows(MONITOR_RUNS_REPLAY_SQL, "run_id")
PROJECT_ALERT_HISTORY_SQL = _alert_rows(PROJECT_RUNS_REPLAY_SQL, "run_id, project_id")

DAILY_BOUNCE_RATES_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced,
  CASE WHEN count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') > 0
       THEN count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce')
            / count(DISTINCT email_id) FILTER (WHERE name = 'email.sent')
       ELSE 0.0 END AS rate
FROM mail_events
WHERE timestamp IS NOT NULL AND name IN ('email.sent', 'email.bounce') AND email_id IS NOT NULL
GROUP BY 1
"""

# The event table after merging every landed poll.
MERGED_TABLE_CTE = FLAT_POLLS_CTE + """,
ranked AS (SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, poll_id DESC, pos DESC) AS rl,
    row_number() OVER (PARTITION BY id ORDER BY landed_at, poll_id, pos) AS rf
  FROM flat WHERE id IS NOT NULL),
lastv AS (SELECT id, name, email_id FROM ranked WHERE rl = 1),
firstv AS (SELECT id, timestamp FROM ranked WHERE rf = 1),
merged AS (
  SELECT s.timestamp, CASE WHEN l.id IS NOT NULL THEN l.name ELSE s.name END AS name,
         CASE WHEN l.id IS NOT NULL THEN l.email_id ELSE s.email_id END AS email_id
  FROM mail_events s LEFT JOIN lastv l ON l.id = s.id
  UNION ALL
  SELECT f.timestamp, l.name, l.email_id FROM firstv f JOIN lastv l ON l.id = f.id
  WHERE f.id NOT IN (SELECT id FROM mail_events WHERE id IS NOT NULL)
  UNION ALL
  SELECT timestamp, name, email_id FROM flat WHERE id IS NULL)
"""

MERGED_DAILY_RATES_SQL = "WITH " + MERGED_TABLE_CTE + """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced,
  CASE WHEN count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') > 0
       THEN count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce')
            / count(DISTINCT email_id) FILTER (WHERE name = 'email.sent')
       ELSE 0.0 END AS rate
FROM merged
WHERE timestamp IS NOT NULL AND name IN ('email.sent', 'email.bounce') AND email_id IS NOT NULL
GROUP BY 1
"""

ENGAGEMENT_FUNNEL_SQL = """
WITH c AS (
  SELECT project_id, count(*) FILTER (WHERE name = 'email.sent') AS sent_rows,
    count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent,
    count(DISTINCT email_id) FILTER (WHERE name = 'email.delivery') AS delivered,
    count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced,
    count(DISTINCT email_id) FILTER (WHERE name = 'email.open') AS opened,
    count(DISTINCT email_id) FILTER (WHERE name = 'email.click') AS clicked,
    count(DISTINCT email_id) FILTER (WHERE name = 'email.complaint') AS complained
  FROM mail_events GROUP BY project_id)
SELECT * EXCLUDE (sent_rows), CASE WHEN sent > 0 THEN delivered / sent ELSE 0.0 END AS delivery_rate,
  CASE WHEN sent > 0 THEN opened / sent ELSE 0.0 END AS open_rate,
  CASE WHEN sent > 0 THEN clicked / sent ELSE 0.0 END AS click_rate,
  CASE WHEN sent > 0 THEN complained / sent ELSE 0.0 END AS complaint_rate
FROM c WHERE sent_rows > 0
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', timestamp) AS hour, name, count(*) AS rows,
       count(DISTINCT email_id) AS emails, count(DISTINCT contact_id) AS contacts
FROM mail_events WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_EVENT_IDS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT (id, name, project_id, contact_id, email_id, created_at, timestamp,
  data_from, data_subject, data_template_id, data_message_id, data_bounced_at, data_bounce_type, contact_email,
  raw_json)) AS variants,
  count(DISTINCT (id, name, project_id, contact_id, email_id, created_at, timestamp,
  data_from, data_subject, data_template_id, data_message_id, data_bounced_at, data_bounce_type, contact_email,
  raw_json)) > 1 AS conflicting
FROM mail_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ORPHAN_BOUNCES_SQL = """
SELECT email_id, min(project_id) AS project_id, min(timestamp) AS first_bounce, count(*) AS rows
FROM mail_events b WHERE name = 'email.bounce' AND email_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM mail_events s WHERE s.name = 'email.sent' AND s.email_id = b.email_id)
GROUP BY email_id
"""

TEMPLATE_BOUNCE_RATES_SQL = """
SELECT project_id, data_template_id,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced,
  CASE WHEN count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') > 0
       THEN count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce')
            / count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') ELSE 0.0 END AS rate
FROM mail_events WHERE name IN ('email.sent', 'email.bounce') AND email_id IS NOT NULL
GROUP BY project_id, data_template_id
"""

HARD_BOUNCE_SUPPRESSIONS_SQL = r"""
SELECT lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) AS email,
  count(DISTINCT email_id) AS bounces, min(timestamp) AS first_bounce, max(timestamp) AS last_bounce,
  count(DISTINCT project_id) AS projects
FROM mail_events
WHERE name = 'email.bounce' AND data_bounce_type = 'Permanent'
  AND lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) <> ''
GROUP BY 1
"""

CONTACT_ADDRESS_VARIANTS_SQL = r"""
SELECT lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) AS email,
  count(DISTINCT contact_email) AS spellings, count(DISTINCT contact_id) AS contacts, count(*) AS rows
FROM mail_events
WHERE contact_id IS NOT NULL AND lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) <> ''
GROUP BY 1 HAVING count(DISTINCT contact_email) >= 2 OR count(DISTINCT contact_id) >= 2
"""

FUTURE_STAMPED_EVENTS_SQL = f"""
SELECT project_id, name, count(*) AS rows, count(DISTINCT email_id) AS emails,
  max(epoch_us(timestamp) - epoch_us({AS_OF})) / 1e6 AS max_ahead_s
FROM mail_events WHERE timestamp > {AS_OF} GROUP BY project_id, name
"""

BOUNCE_TYPE_BREAKDOWN_SQL = """
WITH t AS (SELECT project_id, data_bounce_type, count(DISTINCT email_id) AS messages, count(*) AS rows
           FROM mail_events WHERE name = 'email.bounce' GROUP BY ALL),
p AS (SELECT project_id, count(DISTINCT email_id) AS total FROM mail_events WHERE name = 'email.bounce' GROUP BY ALL)
SELECT t.project_id, data_bounce_type, messages, rows,
       CASE WHEN total > 0 THEN messages / total ELSE 0.0 END AS share
FROM t JOIN p ON t.project_id IS NOT DISTINCT FROM p.project_id
"""

_DOMAIN = r"lower(regexp_replace(split_part(contact_email, '@', -1), '^\s+|\s+$', '', 'g'))"

RECIPIENT_DOMAIN_BOUNCE_RATES_SQL = f"""
SELECT {_DOMAIN} AS domain,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced,
  CASE WHEN count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') > 0
       THEN count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce')
            / count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') ELSE 0.0 END AS rate
FROM mail_events
WHERE contact_email LIKE '%@%' AND {_DOMAIN} <> '' AND name IN ('email.sent', 'email.bounce') AND email_id IS NOT NULL
GROUP BY 1
"""

TOP_BOUNCE_DOMAINS_SQL = f"""
SELECT row_number() OVER (ORDER BY bounced DESC, domain) AS rank, domain, bounced FROM (
  SELECT {_DOMAIN} AS domain, count(DISTINCT email_id) AS bounced
  FROM mail_events WHERE contact_email LIKE '%@%' AND {_DOMAIN} <> '' AND name = 'email.bounce'
    AND email_id IS NOT NULL
  GROUP BY 1)
ORDER BY rank LIMIT 20
"""

SENDER_BOUNCE_RATES_SQL = rf"""
SELECT lower(regexp_replace(data_from, '^\s+|\s+$', '', 'g')) AS sender,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent_7d,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced_7d,
  CASE WHEN count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') > 0
       THEN count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce')
            / count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') ELSE 0.0 END AS rate_7d
FROM mail_events
WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY AND lower(regexp_replace(data_from, '^\s+|\s+$', '', 'g')) <> ''
  AND name IN ('email.sent', 'email.bounce') AND email_id IS NOT NULL
GROUP BY 1
"""

MESSAGE_STATUS_SQL = """
SELECT email_id, min(project_id) AS project_id,
  CASE WHEN bool_or(name = 'email.complaint') THEN 'complained'
       WHEN bool_or(name = 'email.bounce') THEN 'bounced'
       WHEN bool_or(name = 'email.click') THEN 'clicked'
       WHEN bool_or(name = 'email.open') THEN 'opened'
       WHEN bool_or(name = 'email.delivery') THEN 'delivered'
       ELSE 'sent' END AS status,
  min(timestamp) FILTER (WHERE name = 'email.sent') AS sent_at,
  count(*) FILTER (WHERE name IN ('email.sent', 'email.delivery', 'email.bounce', 'email.open', 'email.click',
                                  'email.complaint')) AS events
FROM mail_events WHERE email_id IS NOT NULL GROUP BY email_id
HAVING count(*) FILTER (WHERE name IN ('email.sent', 'email.delivery', 'email.bounce', 'email.open', 'email.click',
                                       'email.complaint')) > 0
"""

REPEAT_BOUNCE_CONTACTS_SQL = """
SELECT contact_id,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent,
  count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced,
  CASE WHEN count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') > 0
       THEN count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce')
            / count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') ELSE 0.0 END AS rate,
  max(timestamp) FILTER (WHERE name = 'email.bounce') AS last_bounce
FROM mail_events WHERE contact_id IS NOT NULL GROUP BY contact_id
HAVING count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') >= 2
"""

ROLLING_7D_BOUNCE_RATE_SQL = """
WITH days AS (
  SELECT unnest(range(min(CAST(timezone('UTC', timestamp) AS DATE)),
                      max(CAST(timezone('UTC', timestamp) AS DATE)) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
  FROM mail_events WHERE timestamp IS NOT NULL),
c AS (
  SELECT CAST(d AS DATE) AS day,
    (SELECT count(DISTINCT email_id) FROM mail_events e WHERE e.name = 'email.sent'
       AND e.timestamp >= timezone('UTC', d + INTERVAL 1 DAY - INTERVAL 7 DAY)
       AND e.timestamp < timezone('UTC', d + INTERVAL 1 DAY)) AS sent_7d,
    (SELECT count(DISTINCT email_id) FROM mail_events e WHERE e.name = 'email.bounce'
       AND e.timestamp >= timezone('UTC', d + INTERVAL 1 DAY - INTERVAL 7 DAY)
       AND e.timestamp < timezone('UTC', d + INTERVAL 1 DAY)) AS bounced_7d
  FROM days)
SELECT day, sent_7d, bounced_7d, CASE WHEN sent_7d > 0 THEN bounced_7d / sent_7d ELSE 0.0 END AS rate_7d FROM c
"""

BOUNCE_DELAY_BY_TYPE_SQL = """
WITH s AS (SELECT email_id, min(timestamp) AS sent_at FROM mail_events
           WHERE name = 'email.sent' AND email_id IS NOT NULL AND timestamp IS NOT NULL GROUP BY email_id),
p AS (SELECT b.data_bounce_type, (epoch_us(b.timestamp) - epoch_us(s.sent_at)) / 1e6 AS d
      FROM mail_events b JOIN s ON s.email_id = b.email_id
      WHERE b.name = 'email.bounce' AND b.timestamp IS NOT NULL)
SELECT data_bounce_type, count(*) AS pairs, avg(d) AS mean_s, quantile_disc(d, 0.5) AS median_s, max(d) AS max_s
FROM p GROUP BY data_bounce_type
"""

EVENT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM mail_events"
    for c in (
        "id", "name", "project_id", "contact_id", "email_id", "created_at", "timestamp", "data_from",
        "data_subject", "data_template_id", "data_message_id", "data_bounced_at", "data_bounce_type",
        "contact_email", "raw_json",
    )
)

_TS_TEXT = """coalesce(strftime(timezone('UTC', data_bounced_at), '%Y-%m-%d %H:%M:%S')
  || CASE WHEN epoch_us(data_bounced_at) % 1000000 <> 0
          THEN '.' || lpad(CAST(epoch_us(data_bounced_at) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
  || '+00:00', 'None')"""

_GLOBAL_ALERTS = _alert_rows(f"SELECT 1 AS g, * FROM ({BOUNCE_METRICS_SQL})", "g")

ALERT_REPORT_SQL = f"""
WITH m AS ({BOUNCE_METRICS_SQL}),
a AS ({_GLOBAL_ALERTS}),
b AS ({RECENT_BOUNCES_SQL}),
al AS (SELECT list(message ORDER BY position) AS lines, count(*) AS n FROM a),
bl AS (SELECT coalesce(list({_TS_TEXT} || ' | ' || coalesce(contact_email, 'None') || ' | '
                            || coalesce(data_subject, 'None') ORDER BY position), []) AS lines FROM b)
SELECT array_to_string(
  ['ACHTUNG: Email Bounce-Rate Warnung/Critical', ''] || al.lines ||
  ['', '--- Metrics ---',
   '7 Days: ' || printf('%.2f', m.rate_7d * 100 + CASE WHEN m.rate_7d * 800 % 2 = 1 THEN 0.001 ELSE 0 END) || '% (' || m.bounced_7d || '/' || m.sent_7d || ')',
   'All Time: ' || printf('%.2f', m.rate_all * 100 + CASE WHEN m.rate_all * 800 % 2 = 1 THEN 0.001 ELSE 0 END) || '% (' || m.bounced_all || '/' || m.sent_all || ')',
   'Recent 16min Bounces: ' || m.bounced_16m, '', '--- Recent Bounces ---'] || bl.lines,
  chr(10)) AS body,
  al.n AS alert_count
FROM m, al, bl WHERE al.n > 0
"""

PROJECT_ALERT_REPORTS_SQL = f"""
WITH m AS ({PROJECT_BOUNCE_METRICS_SQL}),
a AS ({ALERT_MESSAGES_SQL}),
b AS ({PROJECT_RECENT_BOUNCES_SQL}),
al AS (SELECT project_id, list(message ORDER BY position) AS lines FROM a GROUP BY project_id),
bl AS (SELECT project_id, list({_TS_TEXT} || ' | ' || coalesce(contact_email, 'None') || ' | '
                            || coalesce(data_subject, 'None') ORDER BY position) AS lines FROM b GROUP BY project_id)
SELECT m.project_id, array_to_string(
  ['ACHTUNG: Email Bounce-Rate Warnung/Critical', ''] || al.lines ||
  ['', '--- Metrics ---',
   '7 Days: ' || printf('%.2f', m.rate_7d * 100 + CASE WHEN m.rate_7d * 800 % 2 = 1 THEN 0.001 ELSE 0 END) || '% (' || m.bounced_7d || '/' || m.sent_7d || ')',
   'All Time: ' || printf('%.2f', m.rate_all * 100 + CASE WHEN m.rate_all * 800 % 2 = 1 THEN 0.001 ELSE 0 END) || '% (' || m.bounced_all || '/' || m.sent_all || ')',
   'Recent 16min Bounces: ' || m.bounced_16m, '', '--- Recent Bounces ---'] || coalesce(bl.lines, []),
  chr(10)) AS body
FROM m JOIN al ON al.project_id IS NOT DISTINCT FROM m.project_id
LEFT JOIN bl ON bl.project_id IS NOT DISTINCT FROM m.project_id
"""

_HTML = "replace(replace(replace(body, '&', '&amp;'), '<', '&lt;'), chr(10), '<br>')"

PROJECT_ALERT_OUTBOX_SQL = f"""
WITH r AS ({PROJECT_ALERT_REPORTS_SQL}), s AS ({RECIPIENT_LISTS_SQL})
SELECT r.project_id, s.recipient, 'Email Alert: Bounce Rates Exceeded' AS subject, {_HTML} AS body, s.sender
FROM r JOIN s ON s.project_id IS NOT DISTINCT FROM r.project_id
"""

GLOBAL_ALERT_OUTBOX_SQL = f"""
WITH r AS ({ALERT_REPORT_SQL}), s AS ({RECIPIENT_LISTS_SQL})
SELECT s.recipient, 'Email Alert: Bounce Rates Exceeded' AS subject, {_HTML} AS body, s.sender
FROM r, s WHERE s.project_id IS NULL
"""

POLL_EVENT_COUNTS_SQL = """
SELECT poll_id, landed_at,
  coalesce(CASE WHEN json_type(json_extract(body, '$.events')) = 'ARRAY' THEN
    len(list_filter(CAST(json_extract(body, '$.events') AS JSON[]), lambda x: json_type(x) = 'OBJECT')) END, 0)::BIGINT AS events,
  coalesce(CASE WHEN json_type(json_extract(body, '$.events')) = 'ARRAY' THEN
    len(list_filter(CAST(json_extract(body, '$.events') AS JSON[]), lambda x: json_type(x) <> 'OBJECT')) END, 0)::BIGINT AS rejected
FROM poll_files
"""

POLL_LATENESS_SQL = "WITH " + FLAT_POLLS_CTE + """,
firsts AS (SELECT id, min((landed_at, poll_id, pos)) AS f FROM flat WHERE id IS NOT NULL GROUP BY id),
per AS (SELECT poll_id, count(*) AS events,
          count(*) FILTER (WHERE f.id IS NOT NULL AND (landed_at, poll_id, pos) > f.f) AS repeated,
          count(*) FILTER (WHERE epoch_us(landed_at) - epoch_us(timestamp) > 3600000000) AS late,
          max((epoch_us(landed_at) - epoch_us(timestamp)) / 1e6) AS max_lag_s
        FROM flat LEFT JOIN firsts f USING (id) GROUP BY poll_id)
SELECT p.poll_id, p.landed_at, coalesce(events, 0)::BIGINT AS events, coalesce(repeated, 0)::BIGINT AS repeated,
       coalesce(late, 0)::BIGINT AS late, max_lag_s
FROM poll_files p LEFT JOIN per USING (poll_id)
"""

MONITOR_CYCLE_SQL = "WITH " + RUN_TABLES_CTE + f""",
latest AS (SELECT run_id FROM monitor_runs ORDER BY as_of DESC, run_id DESC LIMIT 1),
c AS (SELECT any_value(as_of) AS as_of, {_RUN_COUNTS} FROM tbl WHERE run_id = (SELECT run_id FROM latest)),
m AS (SELECT as_of, {_RATES} FROM c),
g AS (SELECT count(*) AS n FROM ({RECIPIENT_LISTS_SQL}) WHERE project_id IS NULL)
SELECT m.*, ((rate_7d > 0.05)::INT + (rate_all > 0.04)::INT + (bounced_16m > 0)::INT)::BIGINT AS alert_count,
  CASE WHEN rate_7d > 0.05 OR rate_all > 0.04 OR bounced_16m > 0 THEN g.n ELSE 0 END::BIGINT AS message_count
FROM m, g
"""

PROJECT_MONITOR_CYCLE_SQL = "WITH " + RUN_TABLES_CTE + f""",
latest AS (SELECT run_id FROM monitor_runs ORDER BY as_of DESC, run_id DESC LIMIT 1),
c AS (SELECT project_id, {_RUN_COUNTS} FROM tbl
      WHERE run_id = (SELECT run_id FROM latest) AND name IN ('email.sent', 'email.bounce') AND email_id IS NOT NULL
      GROUP BY project_id),
m AS (SELECT project_id, {_RATES} FROM c),
g AS (SELECT project_id, count(*) AS n FROM ({RECIPIENT_LISTS_SQL}) WHERE project_id IS NOT NULL GROUP BY project_id)
SELECT m.*, ((rate_7d > 0.05)::INT + (rate_all > 0.04)::INT + (bounced_16m > 0)::INT)::BIGINT AS alert_count,
  CASE WHEN rate_7d > 0.05 OR rate_all > 0.04 OR bounced_16m > 0 THEN coalesce(g.n, 0) ELSE 0 END::BIGINT
    AS message_count
FROM m LEFT JOIN g ON g.project_id = m.project_id
"""

SUBSCRIBER_COVERAGE_SQL = f"""
WITH e AS (SELECT DISTINCT project_id FROM mail_events WHERE project_id IS NOT NULL),
s AS (SELECT DISTINCT project_id FROM alert_subscriptions WHERE project_id IS NOT NULL),
r AS (SELECT project_id, count(*) AS n FROM ({RECIPIENT_LISTS_SQL}) WHERE project_id IS NOT NULL GROUP BY project_id),
a AS (SELECT project_id FROM ({ALERTING_PROJECTS_SQL}) WHERE project_id IS NOT NULL)
SELECT p.project_id, p.project_id IN (SELECT project_id FROM e) AS in_events,
       coalesce(r.n, 0)::BIGINT AS recipients, p.project_id IN (SELECT project_id FROM a) AS alerting
FROM (SELECT project_id FROM e UNION SELECT project_id FROM s) p LEFT JOIN r USING (project_id)
"""

RUN_SCHEDULE_GAPS_SQL = """
WITH slots AS (SELECT unnest(range(min(scheduled_for), max(scheduled_for) + INTERVAL 1 MICROSECOND,
                                   INTERVAL 15 MINUTE)) AS slot FROM monitor_runs),
per AS (SELECT scheduled_for AS slot, count(*) AS runs, min(as_of) AS first_as_of FROM monitor_runs GROUP BY 1)
SELECT s.slot, coalesce(runs, 0)::BIGINT AS runs, first_as_of,
       (epoch_us(first_as_of) - epoch_us(s.slot)) / 1e6 AS delay_s
FROM slots s LEFT JOIN per USING (slot)
WHERE coalesce(runs, 0) <> 1 OR (epoch_us(first_as_of) - epoch_us(s.slot)) / 1e6 > 60
"""

DELIVERED_AND_BOUNCED_SQL = """
SELECT email_id, min(timestamp) FILTER (WHERE name = 'email.delivery') AS first_delivery,
       min(timestamp) FILTER (WHERE name = 'email.bounce') AS first_bounce,
       min(timestamp) FILTER (WHERE name = 'email.bounce') < min(timestamp) FILTER (WHERE name = 'email.delivery')
         AS bounce_first
FROM mail_events WHERE email_id IS NOT NULL GROUP BY email_id
HAVING bool_or(name = 'email.delivery') AND bool_or(name = 'email.bounce')
"""

PROJECT_RATE_OUTLIERS_SQL = """
WITH r AS (
  SELECT project_id, count(DISTINCT email_id) FILTER (WHERE name = 'email.sent') AS sent_all,
         count(DISTINCT email_id) FILTER (WHERE name = 'email.bounce') AS bounced_all
  FROM mail_events WHERE project_id IS NOT NULL GROUP BY project_id),
p AS (SELECT *, bounced_all / sent_all AS rate FROM r WHERE sent_all >= 20),
s AS (SELECT avg(rate) AS mean, stddev_pop(rate) AS sd, count(*) AS n FROM p)
SELECT project_id, sent_all, bounced_all, rate, (rate - mean) / sd AS z
FROM p, s WHERE n >= 2 AND sd > 0 AND rate > mean + 3 * sd
"""

ALERT_TRANSITIONS_SQL = f"""
WITH h AS ({ALERT_HISTORY_SQL}),
states AS (
  SELECT r.run_id, r.as_of,
    coalesce(list(struct_pack(position := h.position, rule := h.rule, severity := h.severity)
                  ORDER BY h.position) FILTER (WHERE h.rule IS NOT NULL), []) AS fired
  FROM monitor_runs r LEFT JOIN h USING (run_id) GROUP BY r.run_id, r.as_of),
w AS (SELECT *, coalesce(lag(fired) OVER (ORDER BY as_of, run_id), []) AS prev FROM states)
SELECT run_id, as_of,
  [x.rule FOR x IN fired IF NOT list_contains([(y.rule, y.severity) FOR y IN prev], (x.rule, x.severity))] AS raised,
  [y.rule FOR y IN prev IF NOT list_contains([x.rule FOR x IN fired], y.rule)] AS cleared
FROM w WHERE fired <> prev
"""

SENDS_AFTER_HARD_BOUNCE_SQL = r"""
WITH hard AS (
  SELECT lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) AS email, min(timestamp) AS first_hard_bounce
  FROM mail_events
  WHERE name = 'email.bounce' AND data_bounce_type = 'Permanent' AND timestamp IS NOT NULL
    AND lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) <> ''
  GROUP BY 1),
s AS (
  SELECT lower(regexp_replace(contact_email, '^\s+|\s+$', '', 'g')) AS email, email_id, project_id, timestamp
  FROM mail_events WHERE name = 'email.sent' AND email_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT h.email, any_value(h.first_hard_bounce) AS first_hard_bounce, count(DISTINCT s.email_id) AS later_sends,
       count(DISTINCT s.project_id) AS projects, max(s.timestamp) AS last_send
FROM s JOIN hard h ON h.email = s.email AND s.timestamp > h.first_hard_bounce
GROUP BY h.email
"""

POLL_QUARANTINE_SQL = """
WITH b AS (SELECT poll_id, json_extract(body, '$.events') AS a FROM poll_files),
missing AS (SELECT poll_id, NULL::BIGINT AS position, 'no_events' AS reason, NULL::VARCHAR AS element
            FROM b WHERE a IS NULL OR json_type(a) <> 'ARRAY'),
els AS (SELECT poll_id, a, unnest(range(json_array_length(a)::BIGINT)) AS pos FROM b WHERE json_type(a) = 'ARRAY'),
bad AS (SELECT poll_id, pos AS position, 'not_object' AS reason, CAST(json_extract(a, '$[' || pos || ']') AS VARCHAR)
          AS element
        FROM els WHERE json_type(json_extract(a, '$[' || pos || ']')) <> 'OBJECT')
SELECT * FROM missing UNION ALL SELECT * FROM bad
"""

# Bounce windows of the folded poll events (first event's kept columns, last event's mutable ones).
STREAM_BOUNCE_WINDOWS_SQL = "WITH " + FLAT_POLLS_CTE + """,
ranked AS (SELECT *,
    row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, poll_id DESC, pos DESC) AS rl,
    row_number() OVER (PARTITION BY id ORDER BY landed_at, poll_id, pos) AS rf
  FROM flat WHERE id IS NOT NULL),
folded AS (
  SELECT f.project_id, f.timestamp, l.name, l.email_id
  FROM ranked f JOIN ranked l ON l.id = f.id AND f.rf = 1 AND l.rl = 1
  UNION ALL SELECT project_id, timestamp, name, email_id FROM flat WHERE id IS NULL),
w AS (SELECT project_id, time_bucket(INTERVAL 15 MINUTE, timezone('UTC', timestamp)) AS ws, email_id FROM folded
      WHERE name = 'email.bounce' AND email_id IS NOT NULL AND timestamp IS NOT NULL)
SELECT project_id, timezone('UTC', ws) AS window_start, timezone('UTC', ws + INTERVAL 15 MINUTE) AS window_end,
       count(DISTINCT email_id) AS bounced
FROM w GROUP BY project_id, ws
"""

STREAM_ALERT_OUTBOX_SQL = f"""
WITH m AS ({MONITOR_RUNS_REPLAY_SQL}), s AS ({RECIPIENT_LISTS_SQL})
SELECT m.run_id, s.recipient, s.sender, 'Email Alert: Bounce Rates Exceeded' AS subject, count(*) AS copies
FROM m, s WHERE m.alerted AND s.project_id IS NULL
GROUP BY m.run_id, s.recipient, s.sender
"""

UNALERTED_BOUNCES_SQL = "WITH " + RUN_TABLES_CTE + """,
bounces AS (SELECT * FROM tbl WHERE name = 'email.bounce' AND email_id IS NOT NULL),
reported AS (SELECT email_id FROM bounces WHERE timestamp >= as_of - INTERVAL 16 MINUTE)
SELECT email_id, min(project_id) AS project_id, min(timestamp) AS first_bounce, max(timestamp) AS last_bounce
FROM bounces
WHERE run_id = (SELECT run_id FROM monitor_runs ORDER BY as_of DESC LIMIT 1)
  AND timestamp >= (SELECT min(as_of) FROM monitor_runs) - INTERVAL 16 MINUTE
  AND email_id NOT IN (SELECT email_id FROM reported)
GROUP BY email_id
"""

SENDS_AFTER_UNSUBSCRIBE_SQL = """
WITH rows AS (SELECT * FROM mail_events
  WHERE project_id IS NOT NULL AND contact_id IS NOT NULL AND timestamp IS NOT NULL),
states AS (SELECT project_id, contact_id, timestamp, bool_or(name = 'contact.unsubscribed') AS gone
  FROM rows WHERE name IN ('contact.subscribed', 'contact.unsubscribed') GROUP BY ALL),
sends AS (SELECT s.project_id, s.contact_id, s.email_id, s.timestamp, arg_max(t.gone, t.timestamp) AS gone
  FROM (SELECT DISTINCT project_id, contact_id, email_id, timestamp FROM rows WHERE name = 'email.sent' AND email_id IS NOT NULL) s
  JOIN states t ON t.project_id = s.project_id AND t.contact_id = s.contact_id AND t.timestamp < s.timestamp
  GROUP BY s.project_id, s.contact_id, s.email_id, s.timestamp),
late AS (SELECT project_id, contact_id, count(DISTINCT email_id) AS messages, min(timestamp) AS first_send,
    max(timestamp) AS last_send FROM sends WHERE gone GROUP BY project_id, contact_id)
SELECT l.project_id, l.contact_id, max(u.timestamp) AS unsubscribed_at, any_value(l.messages) AS messages,
  any_value(l.first_send) AS first_send, any_value(l.last_send) AS last_send
FROM late l JOIN states u ON u.project_id = l.project_id AND u.contact_id = l.contact_id
  AND u.gone AND u.timestamp < l.last_send
GROUP BY l.project_id, l.contact_id
"""

# The rules over the merged table as each run would have seen it, had all events come in time.
_FINAL_METRICS_SQL = f"""
WITH {MERGED_TABLE_CTE},
t AS (SELECT r.run_id, r.as_of, m.* FROM monitor_runs r LEFT JOIN merged m ON coalesce(m.timestamp <= r.as_of, true)),
c AS (SELECT run_id, {_RUN_COUNTS} FROM t GROUP BY run_id)
SELECT run_id, {_RATES} FROM c
"""

ALERT_HINDSIGHT_SQL = f"""
WITH a AS ({MONITOR_RUNS_REPLAY_SQL}), b AS ({_FINAL_METRICS_SQL}),
reported AS ({ALERT_HISTORY_SQL}), final AS ({_alert_rows(_FINAL_METRICS_SQL, "run_id")}),
rules AS (SELECT a.run_id, a.as_of, unnest(['7d', 'all', 'recent']) AS rule,
            unnest([a.rate_7d, a.rate_all, a.bounced_16m::DOUBLE]) AS reported_value,
            unnest([b.rate_7d, b.rate_all, b.bounced_16m::DOUBLE]) AS final_value
          FROM a JOIN b USING (run_id))
SELECT run_id, as_of, rule, r.severity AS reported_severity, f.severity AS final_severity, reported_value, final_value
FROM rules LEFT JOIN reported r USING (run_id, rule) LEFT JOIN final f USING (run_id, rule)
WHERE r.severity IS DISTINCT FROM f.severity
"""

DAILY_ALERT_DIGEST_SQL = f"""
WITH alerts AS (
  SELECT run_id, NULL AS project_id, rule, severity, message FROM ({ALERT_HISTORY_SQL})
  UNION ALL
  SELECT run_id, project_id, rule, severity, message FROM ({PROJECT_ALERT_HISTORY_SQL}) WHERE project_id IS NOT NULL),
people AS (SELECT DISTINCT project_id, lower(recipient) AS recipient FROM ({RECIPIENT_LISTS_SQL})),
sent AS (SELECT CAST(timezone('UTC', r.as_of) AS DATE) AS day, r.as_of, p.recipient, a.*
         FROM alerts a JOIN monitor_runs r USING (run_id) JOIN people p ON p.project_id IS NOT DISTINCT FROM a.project_id)
SELECT day, recipient, project_id, rule,
  CASE WHEN bool_or(severity = 'CRITICAL') THEN 'CRITICAL' WHEN bool_or(severity = 'WARNING') THEN 'WARNING' ELSE 'INFO' END
    AS severity,
  count(*) AS runs, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
  last(message ORDER BY as_of, run_id) AS message
FROM sent GROUP BY day, recipient, project_id, rule
"""
