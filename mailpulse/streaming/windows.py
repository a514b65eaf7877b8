"""Streaming bounce counts per project in fifteen-minute event-time windows.

Exact distinct counts cannot be kept by a streaming aggregation, and a later event may turn a
delivery into a bounce or move a message. A micro-batch therefore counts the windows anew in
which its events lie or lay, and no others, from the polled events. It appends these counts;
the newest ones of a window hold. Late events update their window however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailpulse.config import BOUNCE
from mailpulse.operators.alerts import null_safe_join
from mailpulse.operators.merge import fold_polls
from mailpulse.session import reliable_checkpoint
from mailpulse.streaming.ingest import start_stream
from mailpulse.streaming.polled import append_polls, polled_events

WINDOW = "15 minutes"
CELL = ["project_id", "window_start"]
COUNTS = "project_id string, window_start timestamp, bounced bigint, batch bigint"


def window_start() -> Column:
    return F.window("timestamp", WINDOW).start


def update_windows(spark: SparkSession, out: str, batch_id: int) -> None:
    """Count the windows of a micro-batch's events, which have been appended."""
    polled = polled_events(spark, out).where((F.col("batch") <= batch_id) & F.col("timestamp").isNotNull())
    polled = polled.withColumn("window_start", window_start())
    new = polled_events(spark, out).where(F.col("batch") == batch_id)
    ids = new.where(F.col("id").isNotNull()).select("id").distinct()
    cells = reliable_checkpoint(
        polled.join(ids, "id", "left_semi").select(*CELL)
        .unionByName(polled.where((F.col("batch") == batch_id) & F.col("id").isNull()).select(*CELL))
        .distinct()
    )
    inside = null_safe_join(polled, cells, CELL, "left_semi")
    there = inside.where(F.col("id").isNotNull()).select("id").distinct()
    events = polled_events(spark, out).where(F.col("batch") <= batch_id)
    rows = events.join(there, "id", "left_semi").unionByName(inside.where(F.col("id").isNull()).drop("window_start"))
    counts = (
        fold_polls(rows)
        .where((F.col("name") == BOUNCE) & F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("window_start", window_start())
        .groupBy(*CELL)
        .agg(F.count_distinct("email_id").alias("bounced"))
    )
    result = null_safe_join(cells, counts, CELL, "left").select(*CELL, F.coalesce("bounced", F.lit(0)).alias("bounced"))
    result.write.mode("overwrite").parquet(f"{out}/windows/batch={batch_id}")


def stream_bounce_windows(spark: SparkSession, landing: str, out: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Keep the bounce windows of the landed polls current under ``out``; read them with :func:`latest_windows`."""

    def run(polls: DataFrame, batch_id: int) -> None:
        append_polls(polls, out, batch_id)
        update_windows(spark, out, batch_id)

    return start_stream(spark, landing, checkpoint, run, **trigger)


def latest_windows(spark: SparkSession, out: str) -> DataFrame:
    """The windows with bounces, as the newest micro-batch left them."""
    counts = spark.read.schema(COUNTS).parquet(f"{out}/windows")
    return (
        counts.groupBy(*CELL)
        .agg(F.max_by("bounced", "batch").alias("bounced"))
        .where(F.col("bounced") > 0)
        .select(*CELL, (F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")).alias("window_end"), "bounced")
    )
