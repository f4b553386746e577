"""DuckDB SQL equivalents of the rate jobs, using their default parameters. Timestamps are in UTC."""

_WINDOWED_CTE = """
windowed AS (
    SELECT make_timestamp((floor(epoch_us(ts) / 5000000)::BIGINT - unnest([0, 1])) * 5000000) AS window_start,
           coalesce(src_ip, '0.0.0.0') AS src_ip, coalesce(dst_ip, '0.0.0.0') AS dst_ip,
           coalesce(length, 64) AS length, coalesce(protocol, 'TCP') = 'TCP' AS is_tcp, tcp_flags
    FROM packets
)"""

TRAFFIC_RATES = f"""
WITH {_WINDOWED_CTE}
SELECT window_start, count(*) AS packet_count, sum(length)::BIGINT AS byte_count,
       count(*) / 10 AS packets_per_s, sum(length) / 10 AS bytes_per_s, sum(length) / count(*) AS mean_packet_size
FROM windowed
GROUP BY window_start"""

SYN_ACK_RATIO = f"""
WITH {_WINDOWED_CTE}
SELECT window_start, dst_ip, count(*) AS tcp_packets,
       count(*) FILTER (tcp_flags.syn) AS syn_count, count(*) FILTER (tcp_flags.ack) AS ack_count,
       syn_count / nullif(ack_count, 0) AS syn_ack_ratio
FROM windowed
WHERE is_tcp
GROUP BY window_start, dst_ip"""

SOURCE_ENTROPY = f"""
WITH {_WINDOWED_CTE}
SELECT window_start, sum(packets)::BIGINT AS packet_count, count(*) AS source_count,
       sum(share * log2(1 / share)) AS entropy_bits
FROM (SELECT window_start, count(*) AS packets, count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
      FROM windowed
      GROUP BY window_start, src_ip)
GROUP BY window_start"""

WINDOW_METRICS = f"""
SELECT window_start, rates.packet_count, packets_per_s, bytes_per_s, mean_packet_size, syn_ack_ratio, entropy_bits
FROM ({TRAFFIC_RATES}) AS rates
JOIN ({SOURCE_ENTROPY}) AS entropy USING (window_start)
LEFT JOIN (SELECT window_start, sum(syn_count) / nullif(sum(ack_count), 0) AS syn_ack_ratio
           FROM ({SYN_ACK_RATIO})
           GROUP BY window_start) AS handshakes USING (window_start)"""

RATE_ANOMALIES = """
WITH minutes AS (
    SELECT coalesce(dst_ip, '0.0.0.0') AS dst_ip, date_trunc('minute', make_timestamp(epoch_us(ts))) AS minute_start,
           count(*) AS packet_count, count(DISTINCT coalesce(src_ip, '0.0.0.0')) AS source_count
    FROM packets
    GROUP BY 1, 2
)
SELECT dst_ip, minute_start, packet_count, recent / 15 AS baseline, source_count
FROM (SELECT *, (SELECT coalesce(sum(packet_count), 0)
                 FROM minutes AS earlier
                 WHERE earlier.dst_ip = this.dst_ip AND earlier.minute_start < this.minute_start
                   AND earlier.minute_start >= this.minute_start - INTERVAL 15 MINUTE) AS recent
      FROM minutes AS this)
WHERE packet_count >= 20 AND 15 * packet_count > 5 * recent
  AND minute_start >= (SELECT min(minute_start) FROM minutes) + INTERVAL 15 MINUTE"""
