"""Verify that every job expressible in plain SQL returns the same rows as its reference query."""

import pytest

from floodsift.plans import (
    alerts,
    alerts_sql,
    dashboard,
    dashboard_sql,
    flows,
    flows_sql,
    rates,
    rates_sql,
    streams,
    threats,
    threats_sql,
)
from tests.support.compare import assert_rows_equal, run_sql

REFERENCE_SQL = {
    flows.normalize_packets: flows_sql.NORMALIZED_PACKETS,
    flows.decode_frames: flows_sql.DECODED_FRAMES,
    flows.assemble_flows: flows_sql.ASSEMBLED_FLOWS,
    flows.packet_gaps: flows_sql.PACKET_GAPS,
    flows.late_packets: flows_sql.LATE_PACKETS,
    flows.flow_sessions: flows_sql.FLOW_SESSIONS,
    flows.merge_flow_table: flows_sql.ASSEMBLED_FLOWS,
    rates.traffic_rates: rates_sql.TRAFFIC_RATES,
    rates.syn_ack_ratio: rates_sql.SYN_ACK_RATIO,
    rates.source_entropy: rates_sql.SOURCE_ENTROPY,
    rates.rate_anomalies: rates_sql.RATE_ANOMALIES,
    alerts.apply_alert_updates: alerts_sql.CURRENT_ALERTS,
    alerts.rejected_alert_updates: alerts_sql.REJECTED_UPDATES,
    alerts.active_alert_backlog: alerts_sql.ACTIVE_BACKLOG,
    alerts.alert_status_history: alerts_sql.STATUS_HISTORY,
    alerts.alert_response_times: alerts_sql.RESPONSE_TIMES,
    alerts.repair_missing_alerts: alerts_sql.MISSING_ALERTS,
    dashboard.dashboard_summary: dashboard_sql.STORED_SUMMARY,
    dashboard.recent_traffic: dashboard_sql.RECENT_TRAFFIC,
    dashboard.recent_alerts: dashboard_sql.RECENT_ALERTS,
    dashboard.traffic_breakdowns: dashboard_sql.TRAFFIC_BREAKDOWNS,
    dashboard.search_traffic: dashboard_sql.TRAFFIC_SEARCHES,
    dashboard.search_alerts: dashboard_sql.ALERT_SEARCHES,
    dashboard.traffic_history_pages: dashboard_sql.HISTORY_PAGES,
    dashboard.threat_heatmap: dashboard_sql.THREAT_HEATMAP,
    threats.top_attack_sources: threats_sql.TOP_ATTACK_SOURCES,
    threats.attack_incidents: threats_sql.ATTACK_INCIDENTS,
    threats.risk_tiers: threats_sql.RISK_TIERS,
    streams.stream_packet_ingest: flows_sql.DISTINCT_PACKETS,
    streams.stream_flow_sessions: flows_sql.FLOW_SESSIONS,
    streams.stream_window_metrics: rates_sql.WINDOW_METRICS,
    streams.stream_alert_status: alerts_sql.CURRENT_STATUSES,
    streams.stream_dashboard_summary: dashboard_sql.CURRENT_SUMMARY,
}

SIZE_DEPENDENT_PLANS = [
    alerts.rejected_alert_updates,
    alerts.alert_status_history,
    alerts.repair_missing_alerts,
    threats.attack_incidents,
    threats.risk_tiers,
    streams.stream_alert_status,
]


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    result_df = job(spark, data_dir)
    expected = run_sql(data_dir, REFERENCE_SQL[job])
    assert result_df.columns == list(expected[0])
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_PLANS, ids=lambda job: job.__name__)
def test_large_table_plan_matches_reference_sql(spark, awkward, as_if_large, job):
    assert_rows_equal(job(spark, awkward), run_sql(awkward, REFERENCE_SQL[job]))
