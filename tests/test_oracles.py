"""Jobs against plainly written DuckDB statements over the same tables."""

import pytest

from helpers import duck, duck_rows, rows_of
from mailpulse.plans import jobs
from mailpulse.plans import sql as ref

CASES = [
    (jobs.bounce_metrics, ref.BOUNCE_METRICS_SQL),
    (jobs.project_bounce_metrics, ref.PROJECT_BOUNCE_METRICS_SQL),
    (jobs.classify_severity, ref.SEVERITY_SQL),
    (jobs.project_alert_messages, ref.ALERT_MESSAGES_SQL),
    (jobs.alerting_projects, ref.ALERTING_PROJECTS_SQL),
    (jobs.recipient_lists, ref.RECIPIENT_LISTS_SQL),
    (jobs.distinct_emails_by_name, ref.DISTINCT_EMAILS_BY_NAME_SQL),
    (jobs.distinct_emails_7d_by_name, ref.DISTINCT_EMAILS_7D_BY_NAME_SQL),
    (jobs.recent_bounce_count, ref.RECENT_BOUNCE_COUNT_SQL),
    (jobs.recent_bounces, ref.RECENT_BOUNCES_SQL),
    (jobs.project_recent_bounces, ref.PROJECT_RECENT_BOUNCES_SQL),
    (jobs.bounce_event_rows, ref.BOUNCE_EVENT_ROWS_SQL),
    (jobs.trailing_window_rows, ref.TRAILING_WINDOW_ROWS_SQL),
    (jobs.monitor_runs_replay, ref.MONITOR_RUNS_REPLAY_SQL),
    (jobs.project_runs_replay, ref.PROJECT_RUNS_REPLAY_SQL),
    (jobs.alert_history, ref.ALERT_HISTORY_SQL),
    (jobs.project_alert_history, ref.PROJECT_ALERT_HISTORY_SQL),
    (jobs.daily_bounce_rates, ref.DAILY_BOUNCE_RATES_SQL),
    (jobs.incremental_daily_rates, ref.MERGED_DAILY_RATES_SQL),
    (jobs.engagement_funnel, ref.ENGAGEMENT_FUNNEL_SQL),
    (jobs.hourly_event_counts, ref.HOURLY_EVENT_COUNTS_SQL),
    (jobs.duplicate_event_ids, ref.DUPLICATE_EVENT_IDS_SQL),
    (jobs.orphan_bounces, ref.ORPHAN_BOUNCES_SQL),
    (jobs.template_bounce_rates, ref.TEMPLATE_BOUNCE_RATES_SQL),
    (jobs.hard_bounce_suppressions, ref.HARD_BOUNCE_SUPPRESSIONS_SQL),
    (jobs.contact_address_variants, ref.CONTACT_ADDRESS_VARIANTS_SQL),
    (jobs.future_stamped_events, ref.FUTURE_STAMPED_EVENTS_SQL),
    (jobs.bounce_type_breakdown, ref.BOUNCE_TYPE_BREAKDOWN_SQL),
    (jobs.recipient_domain_bounce_rates, ref.RECIPIENT_DOMAIN_BOUNCE_RATES_SQL),
    (jobs.top_bounce_domains, ref.TOP_BOUNCE_DOMAINS_SQL),
    (jobs.sender_bounce_rates, ref.SENDER_BOUNCE_RATES_SQL),
    (jobs.message_status, ref.MESSAGE_STATUS_SQL),
    (jobs.repeat_bounce_contacts, ref.REPEAT_BOUNCE_CONTACTS_SQL),
    (jobs.rolling_7d_bounce_rate, ref.ROLLING_7D_BOUNCE_RATE_SQL),
    (jobs.bounce_delay_by_type, ref.BOUNCE_DELAY_BY_TYPE_SQL),
    (jobs.event_column_profile, ref.EVENT_COLUMN_PROFILE_SQL),
    (jobs.alert_report, ref.ALERT_REPORT_SQL),
    (jobs.project_alert_reports, ref.PROJECT_ALERT_REPORTS_SQL),
    (jobs.project_alert_outbox, ref.PROJECT_ALERT_OUTBOX_SQL),
    (jobs.global_alert_outbox, ref.GLOBAL_ALERT_OUTBOX_SQL),
    (jobs.poll_event_counts, ref.POLL_EVENT_COUNTS_SQL),
    (jobs.poll_lateness, ref.POLL_LATENESS_SQL),
    (jobs.monitor_cycle, ref.MONITOR_CYCLE_SQL),
    (jobs.project_monitor_cycle, ref.PROJECT_MONITOR_CYCLE_SQL),
    (jobs.subscriber_coverage, ref.SUBSCRIBER_COVERAGE_SQL),
    (jobs.run_schedule_gaps, ref.RUN_SCHEDULE_GAPS_SQL),
    (jobs.delivered_and_bounced, ref.DELIVERED_AND_BOUNCED_SQL),
    (jobs.project_rate_outliers, ref.PROJECT_RATE_OUTLIERS_SQL),
    (jobs.alert_transitions, ref.ALERT_TRANSITIONS_SQL),
    (jobs.sends_after_hard_bounce, ref.SENDS_AFTER_HARD_BOUNCE_SQL),
    (jobs.sends_after_unsubscribe, ref.SENDS_AFTER_UNSUBSCRIBE_SQL),
    (jobs.unalerted_bounces, ref.UNALERTED_BOUNCES_SQL),
    (jobs.alert_hindsight, ref.ALERT_HINDSIGHT_SQL),
    (jobs.daily_alert_digest, ref.DAILY_ALERT_DIGEST_SQL),
    (jobs.poll_quarantine, ref.POLL_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, job, sql, folder):
    sf = f"{data_root}/{folder}"
    df = job(spark, sf)
    cols, expected = duck_rows(duck(sf), sql)
    assert df.columns == cols
    assert rows_of(df) == expected
