"""Parse landed poll responses into one row per element of their events array.

Bodies are parsed once into Spark's binary VARIANT form (``parse_json`` fails
the job on invalid JSON), so later steps read fields and JSON types without
re-parsing text and without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader


def parse_bodies(polls: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``events`` (its events array, or NULL).

    ``events`` is NULL when the key is missing, JSON null, or not an array. Where an
    object repeats a key, its last value counts.
    """
    polls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    doc = F.parse_json("body")
    return polls.withColumn("doc", doc).withColumn(
        "events", F.try_variant_get("doc", "$.events", "array<variant>")
    )


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), F.lit("null"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def is_object(value: Column) -> Column:
    return F.schema_of_variant(value).startswith("OBJECT")


def explode_elements(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per array element: ``position`` (0-based) and ``value`` (VARIANT)."""
    return parsed.select(*keep, F.posexplode("events").alias("position", "value"))


def read_responses(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Landed response bodies, one file each, as polls.

    ``reader`` is ``spark.read`` or ``spark.readStream``.  A file's modification time is
    its landing time, and a hash of its name its poll id.
    """
    # The name comes percent-encoded, with plus signs as they are.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return reader.text(folder, wholetext=True).select(
        F.xxhash64(name).alias("poll_id"),
        name.alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )


def read_event_envelopes(polls: DataFrame) -> DataFrame:
    """Every element of every poll's events array with its JSON text.

    Objects and non-objects alike; missing, null or empty arrays give no rows.
    """
    parsed = parse_bodies(polls)
    return explode_elements(parsed, "poll_id").select(
        "poll_id",
        F.col("position").cast("bigint").alias("position"),
        F.to_json("value").alias("element"),
    )
