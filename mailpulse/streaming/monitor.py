"""Streaming monitor: evaluate each scheduled run once, when all polls it sees have landed.

A micro-batch closes the runs before its own latest landing. What it costs depends on its
polls: the messages that these touch are replayed, so that polls landing between two runs
apply exactly, and all others count by their stored figures. A run that no later poll has
closed yet waits for ``finish_runs``. A run with metrics is never evaluated again, whatever
lands later or is started anew; a replayed micro-batch closes the same runs and rewrites the
same folders. Polls that arrive late are merged in their order and count from the next open
run on.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailpulse.config import DEFAULT, MonitorConfig
from mailpulse.functions.text import html_body
from mailpulse.operators.alerts import (
    alert_count,
    fan_out_recipients,
    recipient_lists,
    render_reports,
)
from mailpulse.operators.merge import fold_polls, merge_events
from mailpulse.operators.metrics import bounce_counts, recent_bounces
from mailpulse.operators.replay import (
    event_versions,
    message_intervals,
    metric_intervals,
    metrics_at_runs,
    recent_bounces_at_runs,
)
from mailpulse.sources.tables import read_or_empty
from mailpulse.streaming.figures import MessageFigures, message_figures
from mailpulse.streaming.ingest import start_stream
from mailpulse.streaming.polled import append_polls, current_table, polled_events, polled_files, write_current_table

#: The outbox and the reports as read back; run_id is the folder of each run's messages.
OUTBOX_SCHEMA = "recipient string, subject string, body string, sender string, run_id bigint"
REPORTS_SCHEMA = "run_id bigint, body string, batch string"


def open_runs(runs: DataFrame, out: str, label: str) -> DataFrame:
    """Runs that no other step than ``label`` has evaluated."""
    done = read_or_empty(runs.sparkSession, f"{out}/metrics", "run_id bigint, batch string").where(F.col("batch") != label)
    return runs.join(done.select("run_id"), "run_id", "left_anti")


def evaluate_runs(
    intervals: DataFrame,
    table: DataFrame,
    flat: DataFrame,
    runs: DataFrame,
    subscriptions: DataFrame,
    out: str,
    label: str,
    config: MonitorConfig,
) -> None:
    """Write the metrics of some runs, and the reports and messages of those that alert.

    ``intervals`` say when each message counts. ``table`` has the bounces that may be among
    the latest, and the events ``flat`` are merged into it on their landing.
    """
    spark = runs.sparkSession
    metrics = metrics_at_runs(intervals, runs).withColumn("alerted", alert_count(config) > 0)
    metrics.write.mode("overwrite").parquet(f"{out}/metrics/batch={label}")
    alerting = spark.read.parquet(f"{out}/metrics/batch={label}").where("alerted")
    bounces = recent_bounces_at_runs(table, flat, alerting, config.recent_k)
    reports = render_reports(alerting, bounces, ["run_id"], config).select("run_id", "body")
    reports.write.mode("overwrite").parquet(f"{out}/reports/batch={label}")
    reports = spark.read.parquet(f"{out}/reports/batch={label}")
    # Runs are bounded by their schedule, recipients are not: each recipient gets the list of runs.
    run_ids = alerting.select(F.collect_list("run_id")).scalar()
    addressed = recipient_lists(subscriptions.where(F.col("project_id").isNull())).select(
        "recipient", "sender", F.explode(run_ids).alias("run_id")
    )
    (
        addressed.join(reports, "run_id")
        .select("recipient", F.lit(config.subject).alias("subject"), html_body(F.col("body")).alias("body"), "sender", "run_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{out}/outbox")
    )


def evaluate_batch(
    figures: MessageFigures,
    polls: DataFrame,
    batch_id: int,
    runs: DataFrame,
    subscriptions: DataFrame,
    config: MonitorConfig = DEFAULT,
) -> None:
    """Append a micro-batch's polls, evaluate the runs that it closes and update the figures."""
    spark, out, label = figures.spark, figures.out, f"{batch_id:012d}"
    append_polls(polls, out, batch_id)
    earlier = F.col("batch") < batch_id
    before, latest = (
        polled_files(spark, out)
        .where(F.col("batch") <= batch_id)
        .agg(F.max(F.when(earlier, F.col("landed_at"))), F.max("landed_at"))
        .first()
    )
    touched = figures.touched(batch_id)
    closing = open_runs(runs, out, label).where(F.col("as_of") < F.lit(latest))
    if not closing.isEmpty():
        in_place = earlier if before is None else earlier | (F.col("landed_at") <= F.lit(before))
        stored = merge_events(touched.stored, fold_polls(touched.polled.where(in_place)))
        flat = touched.polled.where(~in_place)
        moving = metric_intervals(event_versions(stored, flat), (), config).join(touched.messages, "email_id", "left_semi")
        still = message_intervals(message_figures(spark, out, batch_id).join(touched.messages, "email_id", "left_anti"), config)
        unnamed = touched.polled.where(in_place & ~earlier & F.col("id").isNull())
        bounces = (
            figures.bounces_before(batch_id, config.recent_k, touched.ids)
            .unionByName(stored.join(touched.ids, "id", "left_semi"))
            .unionByName(unnamed.select(*stored.columns))
        )
        evaluate_runs(still.unionByName(moving), bounces, flat, closing, subscriptions, out, label, config)
    figures.update(touched, batch_id)


def finish_runs(
    spark: SparkSession,
    base: DataFrame,
    runs: DataFrame,
    subscriptions: DataFrame,
    out: str,
    config: MonitorConfig = DEFAULT,
) -> None:
    """Write the merged table and evaluate the runs that are still open.

    Call it when all polls that these runs should see have been streamed.
    """
    following = polled_files(spark, out).select(F.max("batch")).first()[0] + 1
    write_current_table(spark, base, out, f"{out}/tables/batch={following - 1}")
    label = f"open-{following:012d}"
    still_open = open_runs(runs, out, label)
    if still_open.isEmpty():
        return
    bounces = MessageFigures(spark, base, out).bounces_before(following, config.recent_k)
    none = polled_events(spark, out).limit(0)
    evaluate_runs(message_intervals(message_figures(spark, out), config), bounces, none, still_open, subscriptions, out, label, config)


def stream_monitor(
    spark: SparkSession,
    base: DataFrame,
    landing: str,
    runs: DataFrame,
    subscriptions: DataFrame,
    out: str,
    checkpoint: str,
    *,
    config: MonitorConfig = DEFAULT,
    **trigger,
) -> StreamingQuery:
    """Start the streaming monitor; metrics, reports and outboxes land under ``out``."""
    figures = MessageFigures(spark, base, out)
    figures.prepare()

    def run(polls: DataFrame, batch_id: int) -> None:
        evaluate_batch(figures, polls, batch_id, runs, subscriptions, config)

    return start_stream(spark, landing, checkpoint, run, **trigger)


def monitor_results(spark: SparkSession, out: str) -> DataFrame:
    """The metrics of every evaluated run."""
    return spark.read.parquet(f"{out}/metrics").select(
        "run_id", "as_of", "sent_7d", "bounced_7d", "rate_7d", "sent_all", "bounced_all", "rate_all",
        "bounced_16m", "alerted",
    )


def monitor_reports(spark: SparkSession, out: str) -> DataFrame:
    """The full report of every alerting run, as plain text."""
    return spark.read.schema(REPORTS_SCHEMA).parquet(f"{out}/reports").select("run_id", "body")


def monitor_outbox(spark: SparkSession, out: str) -> DataFrame:
    """The messages of every alerting run."""
    # An explicit schema: when no run has alerted the folder holds no data files.
    return spark.read.schema(OUTBOX_SCHEMA).parquet(f"{out}/outbox")


def outbox_summary(outbox: DataFrame) -> DataFrame:
    """Messages per run, recipient and sender."""
    return outbox.groupBy("run_id", "recipient", "sender", "subject").agg(
        F.count(F.lit(1)).alias("copies")
    ).select("run_id", "recipient", "sender", "subject", "copies")


def wall_clock_monitor(
    spark: SparkSession,
    base: DataFrame,
    landing: str,
    subscriptions: DataFrame,
    out: str,
    checkpoint: str,
    *,
    clock: Callable[[], object] | None = None,
    available_now: bool = False,
    interval: str = "15 minutes",
    config: MonitorConfig = DEFAULT,
) -> StreamingQuery:
    """Monitor on processing time: each micro-batch merges its polls and evaluates at the wall clock.

    ``as_of`` is the wall clock when the batch runs (fixed once per batch, so
    every figure of the batch uses the same instant) unless a ``clock`` is
    given.  Each batch writes its metrics under ``out/metrics`` and, when a
    rule fires, one message per global recipient under ``out/outbox``.
    """

    def run(polls: DataFrame, batch_id: int) -> None:
        append_polls(polls, out, batch_id)
        table = current_table(spark, base, out)
        as_of = F.lit(clock() if clock else datetime.now(timezone.utc))
        metrics = bounce_counts(table, as_of, (), config).withColumn("alert_count", alert_count(config))
        path = f"{out}/metrics/batch={batch_id:012d}"
        metrics.select(F.lit(batch_id).cast("bigint").alias("batch_id"), as_of.alias("as_of"), "*").write.mode(
            "overwrite"
        ).parquet(path)
        written = spark.read.parquet(path).drop("batch_id", "as_of")
        reports = render_reports(written.drop("alert_count"), recent_bounces(table, config.recent_k), (), config)
        outbox = fan_out_recipients(reports, subscriptions, (), config)
        outbox.write.mode("overwrite").parquet(f"{out}/outbox/batch={batch_id:012d}")

    return start_stream(spark, landing, checkpoint, run, available_now=available_now, interval=interval)
