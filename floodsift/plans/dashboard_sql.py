"""DuckDB reference queries for the dashboard jobs, using their default parameters. Timestamps are in UTC."""

from floodsift.plans.alerts_sql import CURRENT_ALERTS

_RECORDS_CTE = """
records AS (
    SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at),
           CASE WHEN regexp_matches(source_type, 'live|wi-?fi', 'i') THEN 'live'
                WHEN regexp_matches(source_type, 'sample|dataset|test|benchmark', 'i') THEN 'sample'
                ELSE 'unlabeled' END AS source_class,
           lower(concat_ws('|', id, source_ip, destination_ip, protocol)) AS searched
    FROM traffic_records
)"""

_SUMMARY_TEMPLATE = """
SELECT count(*) AS total_traffic, count(*) FILTER (prediction = 'Normal') AS normal_count,
       count(*) FILTER (prediction = 'DDoS') AS ddos_count, count(*) FILTER (risk_level = 'HIGH') AS high_risk_count,
       (SELECT count(*) FROM ({alerts}) WHERE status IN ('NEW', 'ACKNOWLEDGED')) AS active_alerts
FROM traffic_records"""

STORED_SUMMARY = _SUMMARY_TEMPLATE.format(alerts="SELECT * FROM alerts")

CURRENT_SUMMARY = _SUMMARY_TEMPLATE.format(alerts=CURRENT_ALERTS)

RECENT_TRAFFIC = f"""
WITH {_RECORDS_CTE}
SELECT id, (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS position,
       * EXCLUDE (id, source_class, searched)
FROM records
QUALIFY position <= 50"""

RECENT_ALERTS = f"""
SELECT id, (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS position, * EXCLUDE (id, last_update_id)
FROM ({CURRENT_ALERTS})
QUALIFY position <= 50"""

TRAFFIC_BREAKDOWNS = f"""
WITH {_RECORDS_CTE}
SELECT dimension, bucket, sum(records)::BIGINT AS record_count
FROM (SELECT 'prediction' AS dimension, if(lower(prediction) = 'ddos', 'DDoS', 'Normal') AS bucket, 1 AS records
      FROM records WHERE lower(prediction) IN ('ddos', 'normal')
      UNION ALL SELECT 'risk', if(risk_level = '', 'LOW', upper(risk_level)), 1 FROM records
      UNION ALL SELECT 'risk', unnest(['HIGH', 'MEDIUM', 'LOW']), 0
      UNION ALL SELECT 'source', source_class, 1 FROM records
      UNION ALL SELECT 'source', unnest(['live', 'sample', 'unlabeled']), 0)
GROUP BY dimension, bucket"""

TRAFFIC_SEARCHES = f"""
WITH {_RECORDS_CTE}
SELECT 1 AS search_no, * EXCLUDE (searched) FROM records
WHERE contains(searched, '10.0.0.2') AND upper(prediction) = 'DDOS' AND upper(risk_level) = 'HIGH'
  AND source_class = 'live'
UNION ALL
SELECT 2, * EXCLUDE (searched) FROM records WHERE contains(searched, 'udp') AND source_class = 'sample'
UNION ALL
SELECT 3, * EXCLUDE (searched) FROM records WHERE contains(searched, '77') AND upper(prediction) = 'NORMAL'"""

ALERT_SEARCHES = f"""
WITH searchable AS (
    SELECT * EXCLUDE (last_update_id), lower(concat_ws('|', id, message, source_ip, destination_ip)) AS searched
    FROM ({CURRENT_ALERTS})
)
SELECT 1 AS search_no, * EXCLUDE (searched) FROM searchable
WHERE contains(searched, '10.0.0.2') AND upper(status) = 'NEW' AND upper(risk_level) = 'HIGH'
UNION ALL
SELECT 2, * EXCLUDE (searched) FROM searchable WHERE contains(searched, 'débit')
UNION ALL
SELECT 3, * EXCLUDE (searched) FROM searchable WHERE contains(searched, '7%')"""

HISTORY_PAGES = f"""
WITH {_RECORDS_CTE}
SELECT id, created_at, (place // 10 + 1)::INT AS page_no, (place % 10 + 1)::INT AS position_on_page,
       ((count(*) OVER () + 9) // 10)::INT AS total_pages
FROM (SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) - 1 AS place
      FROM (SELECT * FROM records ORDER BY created_at DESC, id DESC LIMIT 50)
      WHERE contains(searched, 'tcp') AND upper(prediction) = 'NORMAL')"""

THREAT_HEATMAP = f"""
WITH {_RECORDS_CTE}
SELECT (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS hour_of_day, count(id) AS record_count,
       count(*) FILTER (lower(prediction) = 'ddos') AS ddos_count,
       ddos_count / greatest(record_count, 1) AS ddos_share,
       count(DISTINCT destination_ip) FILTER (lower(prediction) = 'ddos') AS target_count
FROM range(168) AS week(cell)
LEFT JOIN records ON cell = 24 * (isodow(created_at) - 1) + hour(created_at)
GROUP BY cell"""
