"""Merge a folder of raw provider responses into the event table, each file once.

A ledger names every file that the table holds. A merge writes the new table first and
then its version of the ledger, and only a version with a ledger counts. A file that is
no valid JSON, or a merge that breaks off, thus leaves the table as it was, and the next
merge takes up the same files again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mailpulse.operators.flatten import flatten_events
from mailpulse.operators.merge import fold_polls, merge_events
from mailpulse.session import reliable_checkpoint
from mailpulse.sources.envelopes import read_responses
from mailpulse.sources.tables import read_or_empty
from mailpulse.sources.writers import read_event_table, write_event_table

LEDGER = "file_name string, events long, table string, version int"


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The merged files: ``file_name``, the ``events`` of its merge, its ``table`` and ``version``."""
    return read_or_empty(spark, f"{root}/ledger", LEDGER)


def merged_table(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    """The event table after the latest merge; ``base`` before the first one."""
    latest = read_ledger(spark, root).select(F.max_by("table", "version")).first()[0]
    return base if latest is None else read_event_table(spark, f"{root}/tables/{latest}")


def merge_responses(spark: SparkSession, base: DataFrame, responses: str, root: str) -> int:
    """Merge the files of ``responses`` that the table under ``root`` does not hold yet.

    ``responses`` is a folder or a pattern of JSON files, one response each. They apply in
    the order of their names, and the events of a file in that of its array. One merge runs
    at a time. Returns how many events were merged, counted while they were parsed.
    """
    ledger = read_ledger(spark, root)
    new = read_responses(spark.read, responses).join(ledger.select("file_name"), "file_name", "left_anti")
    if new.isEmpty():
        return 0
    seen = Observation()
    events = flatten_events(new, "file_name").observe(seen, F.count(F.lit(1)).alias("events"))
    batch = fold_polls(reliable_checkpoint(events), ("file_name", "position"))
    found = seen.get["events"]
    table = uuid.uuid4().hex
    write_event_table(merge_events(merged_table(spark, base, root), batch), f"{root}/tables/{table}")
    version = (ledger.select(F.max("version")).first()[0] or 0) + 1
    (
        new.select("file_name", F.lit(found).cast("long").alias("events"), F.lit(table).alias("table"))
        .write.mode("overwrite")
        .parquet(f"{root}/ledger/version={version}")
    )
    return found
