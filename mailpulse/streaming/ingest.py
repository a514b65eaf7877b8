"""Streaming ingest of landed polls into the event table, with a quarantine of bad input."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mailpulse.operators.quality import poll_quarantine
from mailpulse.schema import POLL_SCHEMA
from mailpulse.sources.envelopes import read_responses
from mailpulse.streaming.polled import append_polls


def read_poll_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed polls as a stream, oldest files first.

    ``landing`` holds Parquet files of polls or, where its name ends in ``.json``, is a
    pattern of raw responses.
    """
    reader = spark.readStream.option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return read_responses(reader, landing) if landing.endswith(".json") else reader.schema(POLL_SCHEMA).parquet(landing)


def start_stream(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    run: Callable[[DataFrame, int], None],
    *,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Call ``run`` with the polls of each micro-batch: of all that have landed, or for ever."""
    polls = read_poll_stream(spark, landing, max_files_per_trigger)
    writer = polls.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def stream_ingest(
    spark: SparkSession, landing: str, out: str, checkpoint: str, *, quarantine: str | None = None, **trigger
) -> StreamingQuery:
    """Append the events of landing polls under ``out``; returns the running query.

    After each micro-batch, ``polled.current_table`` reads the merged table. A replayed
    micro-batch writes the same folder again, and a restart resumes from the checkpoint.
    With ``quarantine``, bad envelopes and elements that are no objects go to a folder there.
    """

    def run(polls: DataFrame, batch_id: int) -> None:
        if quarantine:
            poll_quarantine(polls).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id:012d}")
        append_polls(polls, out, batch_id)

    return start_stream(spark, landing, checkpoint, run, **trigger)
