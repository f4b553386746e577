"""DuckDB reference queries for the alert jobs, using their default parameters. Timestamps are in UTC."""

_VALIDATED_UPDATES_CTE = r"""
stored AS (SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM alerts),
checked AS (
    SELECT DISTINCT update_id, alert_id, make_timestamp(epoch_us(requested_at)) AS requested_at, status,
           upper(regexp_replace(status, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS cleaned,
           CASE WHEN status IS NULL THEN 'missing_status'
                WHEN cleaned NOT IN ('NEW', 'ACKNOWLEDGED', 'RESOLVED') THEN 'invalid_status'
                WHEN alert_id NOT IN (SELECT id FROM alerts) THEN 'unknown_alert' END AS reason
    FROM alert_updates
),
accepted AS (SELECT update_id, alert_id, requested_at, cleaned AS status FROM checked WHERE reason IS NULL)"""

_WITH_LAST_UPDATE = f"""
WITH {_VALIDATED_UPDATES_CTE}
SELECT stored.* REPLACE (coalesce(accepted.status, stored.status) AS status),
       update_id AS last_update_id, requested_at AS updated_at
FROM stored LEFT JOIN accepted ON alert_id = id
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, update_id DESC) = 1"""

CURRENT_ALERTS = f"SELECT * EXCLUDE (updated_at) FROM ({_WITH_LAST_UPDATE})"

CURRENT_STATUSES = (
    f"SELECT id, status, last_update_id, updated_at FROM ({_WITH_LAST_UPDATE})"
)

REJECTED_UPDATES = f"WITH {_VALIDATED_UPDATES_CTE} SELECT update_id, alert_id, status, reason FROM checked WHERE reason IS NOT NULL"

ACTIVE_BACKLOG = f"""
SELECT destination_ip, count(*) FILTER (status = 'NEW') AS new_count,
       count(*) FILTER (status = 'ACKNOWLEDGED') AS acknowledged_count,
       min(created_at) AS oldest_created_at, max(created_at) AS newest_created_at
FROM ({CURRENT_ALERTS})
WHERE status IN ('NEW', 'ACKNOWLEDGED')
GROUP BY destination_ip"""

STATUS_HISTORY = f"""
WITH {_VALIDATED_UPDATES_CTE},
events AS (
    SELECT id AS alert_id, 0 AS stage, status, NULL::BIGINT AS update_id, created_at AS valid_from FROM stored
    UNION ALL
    SELECT alert_id, 1, status, update_id, requested_at FROM accepted
),
openings AS (
    SELECT * FROM events
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY alert_id ORDER BY stage, valid_from, update_id)
)
SELECT alert_id, (row_number() OVER life - 1)::INT AS period_no, status, update_id, valid_from,
       lead(valid_from) OVER life AS valid_to
FROM openings
WINDOW life AS (PARTITION BY alert_id ORDER BY stage, valid_from, update_id)"""

RESPONSE_TIMES = f"""
WITH {_VALIDATED_UPDATES_CTE},
waits AS (
    SELECT created_at::DATE AS alert_date,
           min(seconds) FILTER (reached = 'ACKNOWLEDGED') AS to_acknowledge,
           min(seconds) FILTER (reached = 'RESOLVED') AS to_resolve
    FROM (SELECT id, created_at, accepted.status AS reached,
                 greatest(epoch_us(requested_at) - epoch_us(created_at), 0) / 1000000 AS seconds
          FROM stored LEFT JOIN accepted ON alert_id = id)
    GROUP BY id, created_at
)
SELECT alert_date, count(*) AS alert_count, count(to_acknowledge) AS acknowledged_count,
       count(to_resolve) AS resolved_count,
       median(to_acknowledge) AS median_ack_seconds, median(to_resolve) AS median_resolve_seconds
FROM waits
GROUP BY alert_date"""

MISSING_ALERTS = """
SELECT id AS record_id, make_timestamp(epoch_us(created_at)) AS created_at, 'DDoS' AS alert_type, 'HIGH' AS risk_level,
       'DDoS traffic detected by ML classifier.' AS message, source_ip, destination_ip, 'NEW' AS status
FROM traffic_records AS record
WHERE (lower(prediction) = 'ddos' OR lower(record.risk_level) = 'high')
  AND NOT EXISTS (SELECT 1 FROM alerts
                  WHERE alerts.source_ip = record.source_ip AND alerts.destination_ip = record.destination_ip
                    AND epoch_us(alerts.created_at) - epoch_us(record.created_at) BETWEEN 0 AND 2000000)"""
