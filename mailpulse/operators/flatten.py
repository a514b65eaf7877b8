"""Flatten raw provider events into the fifteen typed columns of the event table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.schema import EVENT_COLUMNS
from mailpulse.sources.envelopes import explode_elements, is_object, parse_bodies

# Event-table column -> JSON path of its value in a raw event.
FIELD_PATHS = {
    "id": "$.id",
    "name": "$.name",
    "project_id": "$.projectId",
    "contact_id": "$.contactId",
    "email_id": "$.emailId",
    "created_at": "$.createdAt",
    "timestamp": "$.createdAt",
    "data_from": "$.data.from",
    "data_subject": "$.data.subject",
    "data_template_id": "$.data.templateId",
    "data_message_id": "$.data.messageId",
    "data_bounced_at": "$.data.bouncedAt",
    "data_bounce_type": "$.data.bounceType",
    "contact_email": "$.contact.email",
}

TIMESTAMP_COLUMNS = {"created_at", "timestamp", "data_bounced_at"}


# A whole date and time; a bare year or time of day would also cast to some timestamp.
_DATE_AND_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?\s*(Z|[+-]\d{2}(:?\d{2})?)?$"


def instant(text: Column) -> Column:
    """ISO-8601 date and time to a UTC timestamp (offsets applied); NULL when it is not one."""
    return F.when(text.rlike(_DATE_AND_TIME), text.try_cast("timestamp"))


def require_instant(text: Column, what: str) -> Column:
    """A row predicate that fails the job when ``text`` is set but not a valid instant.

    Kept as a filter rather than inside the column, so that it still runs
    when a consumer prunes the timestamp columns away (e.g. a row count).
    """
    error = F.raise_error(F.concat(F.lit(f"invalid {what} timestamp: "), text))
    return F.when(text.isNotNull() & instant(text).isNull(), error).otherwise(F.lit(True))


def event_columns(value: Column) -> list[Column]:
    """The fifteen typed columns read from one raw event (a VARIANT object).

    A missing or null key gives NULL; a ``data`` or ``contact`` that is not an
    object has no fields, so its columns are NULL too.  ``raw_json`` is the
    whole event, unknown keys included.
    """
    cols = []
    for name in EVENT_COLUMNS[:-1]:
        text = F.try_variant_get(value, FIELD_PATHS[name], "string")
        if name in TIMESTAMP_COLUMNS:
            text = instant(text)
        cols.append(text.alias(name))
    cols.append(F.to_json(value).alias("raw_json"))
    return cols


def flatten_events(polls: DataFrame, *keep: str) -> DataFrame:
    """One typed row per object element of every poll's events array.

    Output: ``poll_id``, ``position`` (0-based), any ``keep`` columns of the
    poll (e.g. ``landed_at``), then the fifteen event columns.  Elements that
    are not objects, and missing or null arrays, give no rows.
    """
    elements = explode_elements(parse_bodies(polls), "poll_id", *keep)
    checked = elements.where(is_object(F.col("value")))
    for path in ("$.createdAt", "$.data.bouncedAt"):
        text = F.try_variant_get(F.col("value"), path, "string")
        checked = checked.where(require_instant(text, path.removeprefix("$.")))
    return checked.select(
        "poll_id",
        F.col("position").cast("bigint").alias("position"),
        *keep,
        *event_columns(F.col("value")),
    )


def unnest_event_batch(batches: DataFrame, column: str, *keep: str) -> DataFrame:
    """Rows of an array-of-struct column of already typed events, one per element, after the columns ``keep``."""
    return batches.select(*keep, F.inline(column))
