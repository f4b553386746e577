"""DuckDB reference queries for the packet and flow jobs, using one window partition per flow. Timestamps are in UTC."""

_PACKETS_CTE = """
complete AS (
    SELECT seq, make_timestamp(epoch_us(ts)) AS ts,
           coalesce(src_ip, '0.0.0.0') AS src_ip, coalesce(dst_ip, '0.0.0.0') AS dst_ip,
           coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port,
           coalesce(protocol, 'TCP') AS protocol,
           coalesce(length, 64) AS length, coalesce(header_length, 40) AS header_length,
           tcp_flags.ack IS TRUE AS ack, tcp_flags.urg IS TRUE AS urg, tcp_flags.syn IS TRUE AS syn,
           tcp_flags.fin IS TRUE AS fin, tcp_flags.rst IS TRUE AS rst, tcp_flags.psh IS TRUE AS psh,
           tcp_window
    FROM packets
)"""

_CONVERSATIONS_CTE = f"""{_PACKETS_CTE},
arrived AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY seq) AS arrival,
           dense_rank() OVER (ORDER BY protocol, least(sender, receiver), greatest(sender, receiver)) AS conversation
    FROM (SELECT *, struct_pack(ip := src_ip, port := src_port) AS sender,
                    struct_pack(ip := dst_ip, port := dst_port) AS receiver,
                    protocol = 'TCP' AND syn AND ack AS is_reply
          FROM complete)
)"""

_WHOLE_FLOWS_CTE = "grouped AS (SELECT *, 0 AS session FROM arrived)"

_SESSIONS_CTE = """
grouped AS (
    SELECT *, count(*) FILTER (pause_us > 120000000) OVER (PARTITION BY conversation ORDER BY ts) AS session
    FROM (SELECT *, epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY conversation ORDER BY ts)) AS pause_us
          FROM arrived)
)"""

_DIRECTED_CTE = """
directed AS (
    SELECT *, source.ip AS source_ip, destination.ip AS destination_ip,
           source.port AS source_port, destination.port AS destination_port,
           concat(source.ip, ':', source.port, '-', destination.ip, ':', destination.port, '-', protocol) AS flow_id,
           sender = source AND NOT (place = 1 AND is_reply) AS is_forward
    FROM (SELECT *, row_number() OVER flow AS place,
                 first_value(if(is_reply, receiver, sender)) OVER flow AS source,
                 first_value(if(is_reply, sender, receiver)) OVER flow AS destination
          FROM grouped
          WINDOW flow AS (PARTITION BY conversation, session ORDER BY arrival))
)"""

_FLOW_AGGREGATES = """
       min(ts) AS start_ts, max(ts) AS end_ts, epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_us,
       count(*) AS packet_count, count(*) FILTER (is_forward) AS fwd_packets,
       count(*) FILTER (NOT is_forward) AS bwd_packets, sum(length)::BIGINT AS total_bytes"""

NORMALIZED_PACKETS = f"WITH {_PACKETS_CTE} SELECT * FROM complete"

DISTINCT_PACKETS = f"WITH {_PACKETS_CTE} SELECT DISTINCT * FROM complete"

DECODED_FRAMES = """
SELECT frame_no, make_timestamp(epoch_us(ts)) AS ts,
       coalesce(ip.src, '0.0.0.0') AS src_ip, coalesce(ip.dst, '0.0.0.0') AS dst_ip,
       coalesce(CASE layer WHEN 'TCP' THEN tcp.sport WHEN 'UDP' THEN udp.sport END, 0) AS src_port,
       coalesce(CASE layer WHEN 'TCP' THEN tcp.dport WHEN 'UDP' THEN udp.dport END, 0) AS dst_port,
       layer AS protocol, wire_length AS length,
       4 * coalesce(ip.ihl, 5)
           + CASE WHEN layer = 'TCP' THEN 4 * coalesce(tcp.dataofs, 5) WHEN layer IN ('UDP', 'ICMP') THEN 8 ELSE 0 END
           AS header_length,
       (tcp.flags LIKE '%A%') IS TRUE AS ack, (tcp.flags LIKE '%U%') IS TRUE AS urg,
       (tcp.flags LIKE '%S%') IS TRUE AS syn, (tcp.flags LIKE '%F%') IS TRUE AS fin,
       (tcp.flags LIKE '%R%') IS TRUE AS rst, (tcp.flags LIKE '%P%') IS TRUE AS psh,
       tcp.window_size AS tcp_window
FROM (SELECT *, CASE WHEN tcp IS NOT NULL THEN 'TCP' WHEN udp IS NOT NULL THEN 'UDP'
                     WHEN icmp_type IS NOT NULL THEN 'ICMP' ELSE 'OTHER' END AS layer
      FROM capture_frames)
WHERE ip IS NOT NULL"""

ASSEMBLED_FLOWS = f"""
WITH {_CONVERSATIONS_CTE}, {_WHOLE_FLOWS_CTE}, {_DIRECTED_CTE}
SELECT source_ip, destination_ip, source_port, destination_port, protocol, flow_id, {_FLOW_AGGREGATES},
       sum(if(is_forward, header_length, 0))::BIGINT AS fwd_header_bytes,
       sum(if(is_forward, 0, header_length))::BIGINT AS bwd_header_bytes,
       count(*) FILTER (ack) AS ack_count, count(*) FILTER (urg) AS urg_count, count(*) FILTER (syn) AS syn_count,
       count(*) FILTER (fin) AS fin_count, count(*) FILTER (rst) AS rst_count, count(*) FILTER (psh) AS psh_count,
       coalesce(first(tcp_window ORDER BY arrival) FILTER (is_forward AND tcp_window IS NOT NULL), -1) AS init_win_fwd,
       coalesce(first(tcp_window ORDER BY arrival) FILTER (NOT is_forward AND tcp_window IS NOT NULL), -1)
           AS init_win_bwd
FROM directed
GROUP BY ALL"""

PACKET_GAPS = f"""
WITH {_CONVERSATIONS_CTE}, {_WHOLE_FLOWS_CTE}, {_DIRECTED_CTE}
SELECT seq, ts, flow_id, is_forward,
       if(in_flow < 0, 0, in_flow) AS flow_iat_us, if(in_direction < 0, 0, in_direction) AS direction_iat_us
FROM (SELECT *,
             epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY conversation ORDER BY arrival)) AS in_flow,
             epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY conversation, is_forward ORDER BY arrival))
                 AS in_direction
      FROM directed)"""

FLOW_SESSIONS = f"""
WITH {_CONVERSATIONS_CTE}, {_SESSIONS_CTE}, {_DIRECTED_CTE}
SELECT source_ip, destination_ip, source_port, destination_port, protocol, {_FLOW_AGGREGATES}
FROM directed
GROUP BY source_ip, destination_ip, source_port, destination_port, protocol, session"""

LATE_PACKETS = """
SELECT seq, make_timestamp(at_us) AS ts, clock_us - at_us AS delay_us, clock_us - at_us > 120000000 AS beyond_timeout
FROM (SELECT *, max(at_us) OVER (ORDER BY seq) AS clock_us
      FROM (SELECT DISTINCT seq, epoch_us(ts) AS at_us FROM packets))
WHERE at_us < clock_us"""
