"""Streaming de-duplication of events by id, keeping each id's first sighting.

Seen ids live in Structured Streaming state (checkpointed), with no time
limit: ``applyInPandasWithState`` keyed by id emits an id's earliest event of
the micro-batch (by landed_at, poll_id, position) the first time the id
appears and remembers it.  Events without an id all pass through.  The state
grows with the number of distinct ids, so large deployments should run it on
the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mailpulse.operators.flatten import flatten_events
from mailpulse.streaming.ingest import read_poll_stream

OUTPUT_COLUMNS = ["poll_id", "position", "id", "name", "email_id", "timestamp", "raw_json"]
OUTPUT_SCHEMA = (
    "poll_id bigint, position bigint, id string, name string, email_id string, timestamp timestamp, raw_json string"
)


def first_sighting(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Emit the earliest event of an id not seen before, then remember the id."""
    if state.exists:
        return
    frame = pd.concat([b for b in batches if len(b)], ignore_index=True)
    first = frame.sort_values(["landed_at", "poll_id", "position"], kind="stable").head(1)
    state.update((True,))
    yield first[OUTPUT_COLUMNS]


def dedup_events(events: DataFrame) -> DataFrame:
    """Streaming events reduced to the first sighting per non-NULL id."""
    keyed = events.where(F.col("id").isNotNull()).select(*OUTPUT_COLUMNS, "landed_at")
    firsts = keyed.groupBy("id").applyInPandasWithState(
        first_sighting, OUTPUT_SCHEMA, "seen boolean", "append", GroupStateTimeout.NoTimeout
    )
    loose = events.where(F.col("id").isNull()).select(*OUTPUT_COLUMNS)
    return firsts.unionByName(loose)


def stream_event_dedup(
    spark: SparkSession, landing: str, out: str, checkpoint: str, *, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Write first sightings of landed events to a Parquet sink (exactly once via the checkpoint)."""
    events = flatten_events(read_poll_stream(spark, landing, max_files_per_trigger), "landed_at")
    return (
        dedup_events(events)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
