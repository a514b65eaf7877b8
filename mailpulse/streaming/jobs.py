"""Streaming jobs over the landed polls of one table folder: ``(spark, tables_dir) -> DataFrame``.

Each job streams all polls that have landed, waits for it to end and returns the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailpulse.session import work_path
from mailpulse.sources.tables import Tables
from mailpulse.sources.writers import read_event_table
from mailpulse.streaming import dedup, figures, ingest, monitor, polled, windows

#: Poll files of a micro-batch.
FILES = 1000


def _landed(spark: SparkSession, tables_dir: str) -> tuple[Tables, str]:
    """The tables and the landing place; as a pattern, it may be a single file too."""
    t = Tables(spark, tables_dir)
    return t, t.path("poll_files") + "*"


def _ingested(spark: SparkSession, tables_dir: str) -> tuple[Tables, str]:
    """Stream all landed polls into an event table; returns its tables and folder."""
    t, landing = _landed(spark, tables_dir)
    out = work_path(spark, "stream_store")
    ingest.stream_ingest(spark, landing, out, work_path(spark, "ckpt"), max_files_per_trigger=FILES).awaitTermination()
    return t, out


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event table after streaming all landed polls into it, written as the base of the next stream."""
    t, out = _ingested(spark, tables_dir)
    polled.write_current_table(spark, t.events, out, f"{out}/table")
    return read_event_table(spark, f"{out}/table")


def stream_merge_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each streamed poll added to the event table and updated in it."""
    t, out = _ingested(spark, tables_dir)
    return polled.merge_log(spark, t.events, out)


def stream_message_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest send and bounce of every message once all landed polls are streamed."""
    t, landing = _landed(spark, tables_dir)
    out = work_path(spark, "stream_figures")
    figures.stream_message_figures(
        spark, t.events, landing, out, work_path(spark, "ckpt"), max_files_per_trigger=FILES
    ).awaitTermination()
    return figures.message_figures(spark, out)


def stream_poll_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts of streamed polls that cannot become events, written apart while the others merge."""
    _, landing = _landed(spark, tables_dir)
    quarantine = work_path(spark, "stream_quarantine")
    q = ingest.stream_ingest(
        spark, landing, work_path(spark, "stream_store"), work_path(spark, "ckpt"),
        quarantine=quarantine, max_files_per_trigger=FILES,
    )
    q.awaitTermination()
    return spark.read.parquet(quarantine).drop("batch")


def _run_monitor(spark: SparkSession, tables_dir: str) -> str:
    """Stream all polls through the monitor and evaluate every run; returns the output folder."""
    t, landing = _landed(spark, tables_dir)
    out = work_path(spark, "stream_monitor")
    q = monitor.stream_monitor(
        spark, t.events, landing, t.runs, t.subscriptions, out, work_path(spark, "ckpt"),
        max_files_per_trigger=FILES,
    )
    q.awaitTermination()
    monitor.finish_runs(spark, t.events, t.runs, t.subscriptions, out)
    return out


def stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics of every scheduled run, from the streaming monitor."""
    return monitor.monitor_results(spark, _run_monitor(spark, tables_dir))


def stream_alert_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of every alerting run per recipient, from the streaming monitor."""
    out = _run_monitor(spark, tables_dir)
    return monitor.outbox_summary(monitor.monitor_outbox(spark, out))


def stream_alert_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full report of every alerting run, from the streaming monitor."""
    return monitor.monitor_reports(spark, _run_monitor(spark, tables_dir))


def stream_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sighting of every streamed event."""
    _, landing = _landed(spark, tables_dir)
    out = work_path(spark, "stream_dedup")
    q = dedup.stream_event_dedup(spark, landing, out, work_path(spark, "ckpt"), max_files_per_trigger=FILES)
    q.awaitTermination()
    return spark.read.parquet(out)


def stream_bounce_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounced messages per project and quarter of an hour, kept current as polls land."""
    _, landing = _landed(spark, tables_dir)
    out = work_path(spark, "stream_windows")
    q = windows.stream_bounce_windows(spark, landing, out, work_path(spark, "ckpt"), max_files_per_trigger=FILES)
    q.awaitTermination()
    return windows.latest_windows(spark, out)


def wall_clock_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the streamed table at the machine's clock."""
    t, landing = _landed(spark, tables_dir)
    out = work_path(spark, "wall_clock")
    q = monitor.wall_clock_monitor(
        spark, t.events, landing, t.subscriptions, out, work_path(spark, "ckpt"), available_now=True
    )
    q.awaitTermination()
    return spark.read.parquet(f"{out}/metrics").drop("batch")
