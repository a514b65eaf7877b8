"""Data-quality checks of the stored table, the landed polls and the run schedule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.addresses import normalized_email
from mailpulse.schema import EVENT_COLUMNS
from mailpulse.sources.envelopes import explode_elements, is_object, json_type, parse_bodies

# Top-level keys of a raw event that the flattening reads.
KNOWN_EVENT_KEYS = ["id", "name", "projectId", "contactId", "emailId", "createdAt", "data", "contact"]


def duplicate_event_ids(events: DataFrame) -> DataFrame:
    """Non-NULL ids stored more than once: copies, distinct variants, conflicting flag.

    Variants compare whole rows (all fifteen columns, NULL equal to NULL).  Ids are
    counted first, so only rows of repeated ids are shuffled whole.
    """
    repeated = (
        events.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        events.join(repeated, "id")
        .select("copies", *EVENT_COLUMNS)
        .distinct()
        .groupBy("id", "copies")
        .agg(F.count(F.lit(1)).alias("variants"))
        .select("id", "copies", "variants", (F.col("variants") > 1).alias("conflicting"))
    )


def event_column_profile(events: DataFrame) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column.

    Each column is counted from a scan of its own that reads nothing else; counting all
    of them at once would multiply every row by the number of columns.
    """

    def profile(column: str) -> DataFrame:
        values = events.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(column).alias("column_name"), "rows", "nulls", "distinct_values")

    return reduce(DataFrame.unionByName, map(profile, EVENT_COLUMNS))


def poll_event_counts(polls: DataFrame) -> DataFrame:
    """Per poll: object elements (events) and other elements (rejected)."""
    parsed = parse_bodies(polls)
    return parsed.select(
        "poll_id",
        "landed_at",
        F.coalesce(F.size(F.filter("events", lambda v: is_object(v))), F.lit(0)).cast("bigint").alias("events"),
        F.coalesce(F.size(F.filter("events", lambda v: ~is_object(v))), F.lit(0)).cast("bigint").alias("rejected"),
    )


def poll_quarantine(polls: DataFrame) -> DataFrame:
    """Problems of landed polls: a missing or null events array, and non-object elements."""
    parsed = parse_bodies(polls)
    missing = parsed.where(F.col("events").isNull()).select(
        "poll_id",
        F.lit(None).cast("bigint").alias("position"),
        F.lit("no_events").alias("reason"),
        F.lit(None).cast("string").alias("element"),
    )
    bad = (
        explode_elements(parsed, "poll_id")
        .where(~is_object(F.col("value")))
        .select(
            "poll_id",
            F.col("position").cast("bigint").alias("position"),
            F.lit("not_object").alias("reason"),
            F.to_json("value").alias("element"),
        )
    )
    return missing.unionByName(bad)


def raw_event_key_inventory(polls: DataFrame) -> DataFrame:
    """Top-level keys of raw events with their JSON types, counts and polls."""
    objects = explode_elements(parse_bodies(polls), "poll_id").where(is_object(F.col("value")))
    keyed = objects.select(
        "poll_id",
        F.explode(F.variant_get("value", "$", "map<string,variant>")).alias("key_name", "v"),
    )
    return (
        keyed.select("poll_id", "key_name", json_type(F.col("v")).alias("json_type"))
        .groupBy("key_name", "json_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("poll_id").alias("polls"))
        .withColumn("known", F.col("key_name").isin(*KNOWN_EVENT_KEYS))
    )


def poll_lateness(flat: DataFrame, polls: DataFrame) -> DataFrame:
    """Per poll: events, repeats of earlier sightings, late events and the largest lag.

    The first sighting of each id is found by aggregation, not by a window, so
    NULL ids (never repeats) do not gather into one partition.
    """
    order = F.struct("landed_at", "poll_id", "position")
    firsts = (
        flat.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(order).alias("first_seen"))
    )
    seen = flat.join(firsts, "id", "left").withColumn(
        "repeat", F.coalesce(order > F.col("first_seen"), F.lit(False))
    )
    lag_s = (F.unix_micros("landed_at") - F.unix_micros("created_at")) / F.lit(1e6)
    per_poll = seen.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if("repeat").alias("repeated"),
        F.count_if(lag_s > 3600).alias("late"),
        F.max(lag_s).alias("max_lag_s"),
    )
    return polls.select("poll_id", "landed_at").join(per_poll, "poll_id", "left").select(
        "poll_id",
        "landed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("events", "repeated", "late")],
        "max_lag_s",
    )


def contact_address_variants(events: DataFrame) -> DataFrame:
    """Normalized addresses with several raw spellings or several contacts."""
    rows = events.select("contact_id", "contact_email", normalized_email(F.col("contact_email")).alias("email"))
    return (
        rows.where(F.col("contact_id").isNotNull() & F.col("email").isNotNull())
        .groupBy("email")
        .agg(
            F.count_distinct("contact_email").alias("spellings"),
            F.count_distinct("contact_id").alias("contacts"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where((F.col("spellings") >= 2) | (F.col("contacts") >= 2))
    )


def future_stamped_events(events: DataFrame, as_of) -> DataFrame:
    """Per project and name, events stamped after ``as_of`` and how far ahead."""
    ahead = (F.unix_micros("timestamp") - F.unix_micros(as_of)) / F.lit(1e6)
    return (
        events.where(F.col("timestamp") > as_of)
        .groupBy("project_id", "name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("email_id").alias("emails"),
            F.max(ahead).alias("max_ahead_s"),
        )
    )


def run_schedule_gaps(runs: DataFrame, slot_minutes: int = 15, late_seconds: int = 60) -> DataFrame:
    """Missed, retried and late fifteen-minute slots of the monitor's schedule."""
    span = runs.agg(F.min("scheduled_for").alias("lo"), F.max("scheduled_for").alias("hi"))
    slots = span.select(
        F.explode(F.sequence("lo", "hi", F.make_dt_interval(F.lit(0), F.lit(0), F.lit(slot_minutes)))).alias("slot")
    )
    per_slot = runs.groupBy(F.col("scheduled_for").alias("slot")).agg(
        F.count(F.lit(1)).alias("runs"), F.min("as_of").alias("first_as_of")
    )
    delay = (F.unix_micros("first_as_of") - F.unix_micros("slot")) / F.lit(1e6)
    return (
        slots.join(per_slot, "slot", "left")
        .select(
            "slot",
            F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
            "first_as_of",
            delay.alias("delay_s"),
        )
        .where((F.col("runs") != 1) | (F.col("delay_s") > late_seconds))
    )
