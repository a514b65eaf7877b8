"""Polled events as plain Parquet: each micro-batch appends its own, readers fold them.

A micro-batch writes the events of its polls, with their place in the order of polls,
and the polls themselves into folders of its own, which a replay writes again. The
current event table is the stored one merged with all of them. Neither the grouping of
polls into micro-batches nor the order in which they come changes it. When the events
since the stored table have become many, write the current table anew with
``write_current_table`` and start a stream on top of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailpulse.operators.flatten import flatten_events
from mailpulse.operators.merge import POLL_ORDER, fold_polls, merge_events, merge_within_dates
from mailpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA

POLLED_SCHEMA = (
    ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
    + ", landed_at timestamp, poll_id bigint, position bigint, batch bigint"
)


def append_polls(polls: DataFrame, out: str, batch_id: int) -> None:
    """Write the events and the polls of a micro-batch."""
    events = flatten_events(polls, "landed_at")
    events.select(*EVENT_COLUMNS, *POLL_ORDER).write.mode("overwrite").parquet(f"{out}/events/batch={batch_id}")
    polls.select("poll_id", "landed_at").write.mode("overwrite").parquet(f"{out}/polls/batch={batch_id}")


def polled_events(spark: SparkSession, out: str) -> DataFrame:
    """All events polled so far, with their order and micro-batch."""
    return spark.read.schema(POLLED_SCHEMA).parquet(f"{out}/events")


def polled_files(spark: SparkSession, out: str) -> DataFrame:
    """All polls so far, those without events too."""
    return spark.read.schema("poll_id bigint, landed_at timestamp, batch bigint").parquet(f"{out}/polls")


def current_table(spark: SparkSession, base: DataFrame, out: str) -> DataFrame:
    """The event table after the newest micro-batch."""
    return merge_events(base, fold_polls(polled_events(spark, out)))


def write_current_table(spark: SparkSession, base: DataFrame, out: str, path: str) -> None:
    """Write the event table after the newest micro-batch, partitioned by UTC event date."""
    merged = merge_within_dates(base, fold_polls(polled_events(spark, out)))
    merged.write.mode("overwrite").option("compression", "zstd").partitionBy("event_date").parquet(path)


def merge_log(spark: SparkSession, base: DataFrame, out: str) -> DataFrame:
    """What each poll did to the table: events, rows inserted and matched, and the rows there are then.

    An id is inserted by the poll that has it first and matched by all others. Rows are
    added up per day first, so that no task sees all polls.
    """
    polls, events = polled_files(spark, out), polled_events(spark, out)
    poll = F.struct("landed_at", "poll_id")
    named = events.where(F.col("id").isNotNull()).select("id", poll.alias("poll")).distinct()
    copies = base.join(named.select("id"), "id", "left_semi").groupBy("id").agg(F.count("*").alias("copies"))
    firsts = named.groupBy("id").agg(F.min("poll").alias("first"))
    known = F.col("copies").isNotNull()
    effects = (
        named.join(firsts.join(copies, "id", "left"), "id")
        .groupBy("poll.poll_id")
        .agg(
            F.count_if(~known & (F.col("poll") == F.col("first"))).alias("new"),
            F.sum(F.when(known, F.col("copies")).when(F.col("poll") > F.col("first"), 1).otherwise(0)).alias("matched"),
        )
    )
    counts = events.groupBy("poll_id").agg(F.count("*").alias("events"), F.count_if(F.col("id").isNull()).alias("loose"))
    log = polls.join(counts, "poll_id", "left").join(effects, "poll_id", "left").select(
        "poll_id",
        "landed_at",
        F.coalesce("events", F.lit(0)).alias("events"),
        (F.coalesce("loose", F.lit(0)) + F.coalesce("new", F.lit(0))).alias("inserted"),
        F.coalesce("matched", F.lit(0)).alias("matched"),
        F.to_date("landed_at").alias("day"),
    )
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = log.groupBy("day").agg(F.sum("inserted").alias("n")).select("day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("day").orderBy("landed_at", "poll_id").rowsBetween(Window.unboundedPreceding, 0)
    stored = base.select(F.count("*")).scalar()
    return log.join(days, "day").select(
        "poll_id", "landed_at", "events", "inserted", "matched",
        (stored + F.col("before") + F.sum("inserted").over(so_far)).alias("table_rows"),
    )
