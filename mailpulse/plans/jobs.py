"""Batch jobs over one folder of stored tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.config import DEFAULT
from mailpulse.operators import alerts as al
from mailpulse.operators import digest as dg
from mailpulse.operators import engagement as eng
from mailpulse.operators import merge as mg
from mailpulse.operators import metrics as mt
from mailpulse.operators import quality as qa
from mailpulse.operators import rates as rt
from mailpulse.operators import replay as rp
from mailpulse.operators.flatten import flatten_events, unnest_event_batch
from mailpulse.operators.hindsight import alert_hindsight as hindsight
from mailpulse.operators.merge import POLL_ORDER
from mailpulse.operators.pseudonyms import pseudonymised
from mailpulse.operators.repair import repaired_events
from mailpulse.operators.replay import replay_metrics
from mailpulse.operators.risk import bounce_risks
from mailpulse.plans import daily
from mailpulse.plans import monitor as mon
from mailpulse.schema import EVENT_COLUMNS
from mailpulse.session import reliable_checkpoint, work_path
from mailpulse.sources.envelopes import read_event_envelopes as envelopes
from mailpulse.sources.tables import Tables
from mailpulse.sources.writers import read_event_table, write_event_table, write_outbox

PROJECT = ("project_id",)

#: Session setting with the secret behind pseudonyms; without it each copy gets one of its own.
PSEUDONYM_SECRET = "mailpulse.pseudonyms.secret"


# --- metrics of the stored table -------------------------------------------------


def bounce_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sent and bounced messages over 7 days and all time, both rates, recent count."""
    t = Tables(spark, tables_dir)
    return mt.bounce_counts(t.events, t.as_of)


def project_bounce_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bounce metrics for every sending project in one job."""
    t = Tables(spark, tables_dir)
    return mt.bounce_counts(t.events, t.as_of, PROJECT)


def distinct_emails_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages and rows per exact event name over all history."""
    return mt.distinct_emails_by_name(Tables(spark, tables_dir).events)


def distinct_emails_7d_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per exact event name in the trailing seven days."""
    t = Tables(spark, tables_dir)
    return mt.distinct_emails_7d_by_name(t.events, t.as_of)


def recent_bounce_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bounced messages in the sixteen minutes before each scheduled run."""
    t = Tables(spark, tables_dir)
    return mt.recent_bounce_counts(t.events, t.runs)


def recent_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty latest bounce events, as listed in the alert report."""
    return mt.recent_bounces(Tables(spark, tables_dir).events)


def project_recent_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty latest bounce events of every project."""
    return mt.recent_bounces(Tables(spark, tables_dir).events, by=PROJECT)


def bounce_event_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored bounce events, all fifteen columns."""
    return mt.filter_event_name(Tables(spark, tables_dir).events, "email.bounce")


def trailing_window_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored events inside the trailing seven-day window of the latest run."""
    t = Tables(spark, tables_dir)
    return mt.filter_trailing_window(t.events, t.as_of, DEFAULT.span_7d)


# --- alert rules and reports ------------------------------------------------------


def classify_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OK, WARNING or CRITICAL for each project's two rates."""
    return al.classify_severity(project_bounce_metrics(spark, tables_dir))


def project_alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert each project raises, with rule, severity and text."""
    return al.alert_messages(project_bounce_metrics(spark, tables_dir), PROJECT)


def alerting_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose metrics raised at least one alert, with the alert count."""
    return al.alerting(project_bounce_metrics(spark, tables_dir))


def alert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plain-text global alert report (one row when a rule fired)."""
    t = Tables(spark, tables_dir)
    return mon.global_report(t.events, t.as_of)


def project_alert_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert report per alerting project."""
    t = Tables(spark, tables_dir)
    return mon.project_reports(t.events, t.as_of)


def recipient_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each subscription's recipient string parsed into clean addresses."""
    return al.recipient_lists(Tables(spark, tables_dir).subscriptions)


def _latest_run_label(t: Tables) -> str:
    """The latest run's own location: table folders whose runs share ids must not share it."""
    run = t.runs.select(F.max_by("run_id", F.struct("as_of", "run_id"))).first()[0]
    return f"tables-{hashlib.sha256(t.dir.rstrip('/').encode()).hexdigest()[:16]}/run-{run}"


def project_alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-project reports fanned out to each project's subscribers, written per run."""
    t = Tables(spark, tables_dir)
    outbox = al.fan_out_recipients(mon.project_reports(t.events, t.as_of), t.subscriptions, PROJECT)
    path = work_path(spark, "project_outbox", _latest_run_label(t), unique=False)
    write_outbox(outbox, path)
    return spark.read.parquet(path)


def global_alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global report sent to each global subscriber when any rule fires, written per run."""
    t = Tables(spark, tables_dir)
    outbox = al.fan_out_recipients(mon.global_report(t.events, t.as_of), t.subscriptions, ())
    path = work_path(spark, "global_outbox", _latest_run_label(t), unique=False)
    write_outbox(outbox, path)
    return spark.read.parquet(path)


# --- poll ingestion and merge -----------------------------------------------------


def read_event_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of every landed poll's events array."""
    return envelopes(Tables(spark, tables_dir).polls)


def flatten_poll_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw event of every poll mapped to the fifteen typed columns."""
    return flatten_events(Tables(spark, tables_dir).polls)


def unnest_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed events of each poll, handed over as one array, turned back into rows."""
    placed = F.struct("position", F.struct(*EVENT_COLUMNS).alias("event"))
    batches = (
        flatten_events(Tables(spark, tables_dir).polls)
        .groupBy("poll_id")
        .agg(F.sort_array(F.collect_list(placed)).getField("event").alias("events"))
    )
    return unnest_event_batch(batches, "events", "poll_id")


def folded_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All overlapping polls reduced to one batch with the effect of merging them in order."""
    return mg.fold_polls(flatten_events(Tables(spark, tables_dir).polls, "landed_at"))


def merge_update_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows with the folded poll events' mutable columns applied."""
    t = Tables(spark, tables_dir)
    return mg.merge_update_matched(t.events, folded_polls(spark, tables_dir))


def merge_insert_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folded poll events that are new to the stored table."""
    t = Tables(spark, tables_dir)
    return mg.merge_insert_new(t.events, folded_polls(spark, tables_dir))


def merge_poll_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest poll merged without de-duplication, failing on a stored id carried twice."""
    t = Tables(spark, tables_dir)
    return mg.merge_poll_strict(t.events, flatten_events(mg.latest_poll(t.polls)))


def merge_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events the landed polls change, before and after."""
    t = Tables(spark, tables_dir)
    return mg.merge_change_log(t.events, folded_polls(spark, tables_dir))


def poll_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed poll merged into the stored table, written partitioned by event date."""
    t = Tables(spark, tables_dir)
    merged = mon.ingest_polls(t.events, t.polls)
    return mon.persist_event_table(spark, merged, source_paths=(t.path("mail_events"),))


def event_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged event table with the columns that merging leaves stale taken from the raw events."""
    t = Tables(spark, tables_dir)
    repaired = repaired_events(mon.ingest_polls(t.events, t.polls))
    return mon.persist_event_table(spark, repaired, source_paths=(t.path("mail_events"),), name="repaired_table")


def event_table_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored event table rewritten partitioned by UTC event date, read back."""
    t = Tables(spark, tables_dir)
    path = work_path(spark, "event_table")
    write_event_table(t.events, path, source_paths=(t.path("mail_events"),))
    return read_event_table(spark, path, with_date=True).select(*EVENT_COLUMNS, "event_date")


def event_table_pseudonymised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A copy of the stored table for outside analysts, with stable pseudonyms for recipients."""
    t = Tables(spark, tables_dir)
    secret = spark.conf.get(PSEUDONYM_SECRET, None) or secrets.token_hex(32)
    copy = pseudonymised(t.events, secret)
    return mon.persist_event_table(spark, copy, source_paths=(t.path("mail_events"),), name="pseudonymised_table")


# --- monitor cycles ---------------------------------------------------------------


def monitor_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One global monitoring run at the latest run's clock time."""
    t = Tables(spark, tables_dir)
    as_of = t.as_of
    result = mon.monitor_cycle(
        spark, t.events, t.polls, t.subscriptions, as_of, _latest_run_label(t),
        source_paths=(t.path("mail_events"),),
    )
    return result.select(as_of.alias("as_of"), *result.columns)


def project_monitor_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitoring run evaluated for every project, alerting each project's subscribers."""
    t = Tables(spark, tables_dir)
    return mon.monitor_cycle(
        spark, t.events, t.polls, t.subscriptions, t.as_of, _latest_run_label(t) + "-projects",
        by=PROJECT, source_paths=(t.path("mail_events"),), null_matches=False,
    )


# --- replay of every scheduled run ------------------------------------------------


def _replay(spark: SparkSession, tables_dir: str, by=()) -> DataFrame:
    t = Tables(spark, tables_dir)
    flat = flatten_events(t.polls, "landed_at").select(*POLL_ORDER, "id", "project_id", "timestamp", "name", "email_id")
    metrics = replay_metrics(t.events, reliable_checkpoint(flat), t.runs, by)
    return metrics.withColumn("alerted", al.alert_count() > 0)


def monitor_runs_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scheduled run's metrics recomputed from scratch in one batch job."""
    return _replay(spark, tables_dir)


def alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert raised in each scheduled run, with its text."""
    return al.alert_messages(_replay(spark, tables_dir), ["run_id"])


def project_runs_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-project bounce metrics at every scheduled run."""
    return _replay(spark, tables_dir, PROJECT).drop("as_of")


def project_alert_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert each project raised in each scheduled run."""
    return al.alert_messages(_replay(spark, tables_dir, PROJECT), ["run_id", "project_id"])


def alert_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs where the set of fired (rule, severity) pairs changed, with raised and cleared rules."""
    t = Tables(spark, tables_dir)
    return al.alert_transitions(alert_history(spark, tables_dir), t.runs)


def project_alert_cooldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes and daily reminders among all alerts of each project."""
    return al.after_cooldown(project_alert_history(spark, tables_dir), Tables(spark, tables_dir).runs)


def daily_alert_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipient's alerts of each day, summed up and written as one message a day."""
    t = Tables(spark, tables_dir)
    path = work_path(spark, "digests")
    history = alert_history(spark, tables_dir), project_alert_history(spark, tables_dir)
    dg.daily_alerts(*history, t.runs, t.subscriptions).write.parquet(f"{path}/alerts")
    alerts = spark.read.parquet(f"{path}/alerts")
    write_outbox(dg.digest_messages(alerts), f"{path}/outbox")
    return alerts.select(
        "day", "recipient", "project_id", "rule", "severity", "runs", "first_as_of", "last_as_of", "message"
    )


def alert_hindsight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed, false and differing alerts of every run, judged by all events that arrived later."""
    t = Tables(spark, tables_dir)
    flat = flatten_events(t.polls, "landed_at").select(*POLL_ORDER, "id", "project_id", "timestamp", "name", "email_id")
    return hindsight(t.events, reliable_checkpoint(flat), t.runs)


def unalerted_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounced messages that no scheduled run reported as recent."""
    t = Tables(spark, tables_dir)
    return rp.unalerted_bounces(t.events, reliable_checkpoint(flatten_events(t.polls, "landed_at")), t.runs)


# --- data quality -----------------------------------------------------------------


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids stored more than once, exact repeats versus conflicting events."""
    return qa.duplicate_event_ids(Tables(spark, tables_dir).events)


def event_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of the stored table."""
    return qa.event_column_profile(Tables(spark, tables_dir).events)


def poll_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and rejected elements of each landed poll."""
    return qa.poll_event_counts(Tables(spark, tables_dir).polls)


def poll_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of landed polls that cannot become events, written apart from the event table."""
    path = work_path(spark, "quarantine")
    qa.poll_quarantine(Tables(spark, tables_dir).polls).write.parquet(path)
    return spark.read.parquet(path)


def raw_event_key_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level keys and JSON types seen in the provider feed."""
    return qa.raw_event_key_inventory(Tables(spark, tables_dir).polls)


def poll_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per poll, how late its events arrive and how much repeats earlier polls."""
    t = Tables(spark, tables_dir)
    return qa.poll_lateness(flatten_events(t.polls, "landed_at"), t.polls)


def contact_address_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses stored under several spellings or shared by several contacts."""
    return qa.contact_address_variants(Tables(spark, tables_dir).events)


def future_stamped_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stamped after the latest run, per project and name."""
    t = Tables(spark, tables_dir)
    return qa.future_stamped_events(t.events, t.as_of)


def run_schedule_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed, retried and late slots of the monitor's schedule."""
    return qa.run_schedule_gaps(Tables(spark, tables_dir).runs)


def subscriber_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects that would reach nobody, and subscriptions pointing at unknown projects."""
    t = Tables(spark, tables_dir)
    return al.subscriber_coverage(t.events, t.subscriptions, alerting_projects(spark, tables_dir))


# --- rates and distributions ------------------------------------------------------


def daily_bounce_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sent and bounced messages and bounce rate."""
    return rt.daily_bounce_rates(Tables(spark, tables_dir).events)


def rates_from_daily_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated bounce rates of every project and day, from stored daily summaries alone."""
    path = work_path(spark, "daily_summaries")
    rt.daily_message_sketches(Tables(spark, tables_dir).events).write.parquet(path)
    return rt.rates_from_sketches(spark.read.parquet(path))


def rolling_7d_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day bounce rate at the end of each day of history."""
    return rt.rolling_7d_bounce_rate(Tables(spark, tables_dir).events)


def bounce_type_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounced messages per project and bounce type."""
    return rt.bounce_type_breakdown(Tables(spark, tables_dir).events)


def recipient_domain_bounce_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounce rates per recipient mail domain."""
    return rt.recipient_domain_bounce_rates(Tables(spark, tables_dir).events)


def top_bounce_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty domains with the most bounced messages."""
    return rt.top_bounce_domains(Tables(spark, tables_dir).events)


def template_bounce_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounce rates per project and template."""
    return rt.template_bounce_rates(Tables(spark, tables_dir).events)


def sender_bounce_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day bounce rates per sending address."""
    t = Tables(spark, tables_dir)
    return rt.sender_bounce_rates(t.events, t.as_of)


def bounce_delay_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send-to-bounce delay per bounce type: count, mean, median, maximum."""
    return rt.bounce_delay_by_type(Tables(spark, tables_dir).events)


def approx_bounce_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate delay percentiles per project."""
    return rt.approx_bounce_delay_quantiles(Tables(spark, tables_dir).events)


def approx_distinct_emails_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sent and bounced messages per project and day."""
    return rt.approx_distinct_emails_by_project(Tables(spark, tables_dir).events)


def project_rate_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects whose all-time rate stands far above comparable senders."""
    return rt.project_rate_outliers(Tables(spark, tables_dir).events)


def hourly_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event volume per hour and name."""
    return rt.hourly_event_counts(Tables(spark, tables_dir).events)


# --- messages and contacts --------------------------------------------------------


def message_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current status per message."""
    return eng.message_status(Tables(spark, tables_dir).events)


def delivered_and_bounced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages reported both delivered and bounced."""
    return eng.delivered_and_bounced(Tables(spark, tables_dir).events)


def engagement_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-project delivery funnel with rates."""
    return eng.engagement_funnel(Tables(spark, tables_dir).events)


def hard_bounce_suppressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses that bounced permanently."""
    return eng.hard_bounce_suppressions(Tables(spark, tables_dir).events)


def repeat_bounce_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose messages keep bouncing."""
    return eng.repeat_bounce_contacts(Tables(spark, tables_dir).events)


def orphan_bounces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounced messages with no stored send."""
    return eng.orphan_bounces(Tables(spark, tables_dir).events)


def contact_engagement_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open and click sessions per contact."""
    return eng.contact_engagement_sessions(Tables(spark, tables_dir).events)


def incremental_daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rates of the stored table, then updated for the landed polls day by day."""
    t = Tables(spark, tables_dir)
    path = work_path(spark, "daily_rates")
    daily.write_daily_rates(t.events, path)
    batch = mg.fold_polls(flatten_events(t.polls, "landed_at"))
    daily.update_daily_rates(t.events, batch, path)
    return daily.read_daily_rates(spark, path)


def sends_after_hard_bounce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses mailed again after their first permanent bounce."""
    return eng.sends_after_hard_bounce(Tables(spark, tables_dir).events)


def sends_after_unsubscribe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts that a project kept mailing after they had unsubscribed from it."""
    return eng.sends_after_unsubscribe(Tables(spark, tables_dir).events)


def bounce_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The risk to bounce of each message of the last seven days, learned from those before."""
    t = Tables(spark, tables_dir)
    latest = t.runs.select(F.max("as_of") - F.lit(DEFAULT.span_7d)).first()[0]
    return bounce_risks(t.events, latest)
