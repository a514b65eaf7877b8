"""Repair of event columns from the raw event that each row carries.

A merge overwrites six columns of a stored row, the raw event among them, so the other
columns may be older than the raw event beside them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.operators.flatten import FIELD_PATHS, TIMESTAMP_COLUMNS, instant
from mailpulse.schema import EVENT_COLUMNS
from mailpulse.sources.envelopes import is_object

#: What ends a time that says which instant it is.
_ZONE = r"T.*(Z|[+-]\d{2}(:?\d{2})?)$"


def raw_value(event: Column, column: str) -> Column:
    """The value that a raw event (VARIANT) holds for a column; NULL unless it is a string of the right form."""
    value = F.try_variant_get(event, FIELD_PATHS[column], "variant")
    text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(event, FIELD_PATHS[column], "string"))
    return F.when(text.rlike(_ZONE), instant(text)) if column in TIMESTAMP_COLUMNS else text


def repaired_events(events: DataFrame) -> DataFrame:
    """Every row with its columns as its raw event has them; what that lacks stays as it is."""
    events.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = events.withColumn("_event", F.try_parse_json("raw_json"))
    event = F.when(is_object(F.col("_event")), F.col("_event"))
    return parsed.select(
        *(
            F.col(c) if c in ("id", "raw_json") else F.coalesce(raw_value(event, c), F.col(c)).alias(c)
            for c in EVENT_COLUMNS
        )
    )
