"""Column lists and schemas of the event table and its inputs."""

from __future__ import annotations

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The fifteen event-table columns in table order.
EVENT_COLUMNS = [
    "id",
    "name",
    "project_id",
    "contact_id",
    "email_id",
    "created_at",
    "timestamp",
    "data_from",
    "data_subject",
    "data_template_id",
    "data_message_id",
    "data_bounced_at",
    "data_bounce_type",
    "contact_email",
    "raw_json",
]

# Columns a merge overwrites when an id is seen again (NULL included) ...
UPDATED_COLUMNS = [
    "name",
    "contact_id",
    "email_id",
    "data_bounced_at",
    "data_bounce_type",
    "raw_json",
]

# ... and columns that keep the value of the first event of an id.
KEPT_COLUMNS = [c for c in EVENT_COLUMNS if c not in UPDATED_COLUMNS and c != "id"]

_TS = {"created_at", "timestamp", "data_bounced_at"}

EVENT_SCHEMA = StructType(
    [StructField(c, TimestampType() if c in _TS else StringType()) for c in EVENT_COLUMNS]
)

POLL_SCHEMA = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

SUBSCRIPTION_SCHEMA = StructType(
    [
        StructField("subscription_id", LongType()),
        StructField("project_id", StringType()),
        StructField("recipients", StringType()),
        StructField("sender", StringType()),
    ]
)

RUN_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("scheduled_for", TimestampType()),
        StructField("as_of", TimestampType()),
    ]
)
