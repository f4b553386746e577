"""DuckDB SQL equivalents of the threat jobs, using their default parameters. Timestamps are in UTC."""

TOP_ATTACK_SOURCES = """
SELECT destination_ip, source_ip,
       (row_number() OVER (target ORDER BY packet_total DESC, flow_count DESC, source_ip))::INT AS source_rank,
       flow_count, packet_total,
       coalesce(packet_total / nullif(sum(packet_total) OVER target, 0), 0) AS packet_share, last_seen
FROM (SELECT destination_ip, source_ip, count(*) AS flow_count, sum(coalesce(packet_count, 0))::BIGINT AS packet_total,
             make_timestamp(epoch_us(max(created_at))) AS last_seen
      FROM traffic_records
      WHERE lower(prediction) = 'ddos'
      GROUP BY destination_ip, source_ip)
WINDOW target AS (PARTITION BY destination_ip)
QUALIFY source_rank <= 10"""

ATTACK_INCIDENTS = """
WITH paused AS (
    SELECT destination_ip, source_ip, make_timestamp(epoch_us(created_at)) AS raised_at,
           epoch_us(created_at) - epoch_us(lag(created_at) OVER (PARTITION BY destination_ip ORDER BY created_at))
               AS pause_us
    FROM alerts
    WHERE destination_ip IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_us > 600000000) OVER (PARTITION BY destination_ip ORDER BY raised_at) AS incident
    FROM paused
)
SELECT destination_ip, min(raised_at) AS started_at, max(raised_at) AS ended_at, count(*) AS alert_count,
       count(DISTINCT source_ip) AS source_count, max(in_minute) AS peak_alerts_per_minute
FROM (SELECT *, count(*) OVER (PARTITION BY destination_ip, incident, date_trunc('minute', raised_at)) AS in_minute
      FROM numbered)
GROUP BY destination_ip, incident"""

RISK_TIERS = """
SELECT id, target_packets,
       CASE WHEN is_confirmed AND target_packets >= 60000 THEN 'Critical' WHEN is_confirmed THEN 'High'
            WHEN is_attack OR target_packets >= 60000 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       is_confirmed AS needs_alert
FROM (SELECT id, lower(prediction) = 'ddos' AS is_attack,
             (is_attack AND confidence >= 0.9 AND NOT isnan(confidence)) IS TRUE AS is_confirmed,
             (sum(coalesce(packet_count, 0)) OVER (PARTITION BY destination_ip ORDER BY epoch_us(created_at)
                                                   RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW))::BIGINT
                 AS target_packets
      FROM traffic_records)"""
