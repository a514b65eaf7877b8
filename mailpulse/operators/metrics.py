"""Bounce counts and rates over trailing windows and all time.

All counts are of distinct non-NULL ``email_id`` among rows whose ``name`` is
exactly ``email.sent`` or ``email.bounce``.  Windows have a lower bound only
(``timestamp >= as_of - span``), so a message is inside a window exactly when
its latest event of that name is.  :func:`bounce_counts` therefore reduces the
table to one row per (group, name, message) with its latest timestamp and
counts all five figures from that in a single scan, with no ``Expand`` and no
joins between separately computed counts.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.config import BOUNCE, DEFAULT, SENT, MonitorConfig

METRIC_COLUMNS = [
    "sent_7d",
    "bounced_7d",
    "rate_7d",
    "sent_all",
    "bounced_all",
    "rate_all",
    "bounced_16m",
]


def as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def cutoff(as_of, span: timedelta) -> Column:
    """``as_of - span`` as a timestamp column (session zone UTC)."""
    return as_column(as_of) - F.make_dt_interval(
        F.lit(span.days), F.lit(0), F.lit(0), F.lit(span.seconds + span.microseconds / 1e6)
    )


def rate(bounced: Column, sent: Column) -> Column:
    """bounced / sent as a double; 0.0 when nothing was sent; never clamped."""
    return F.coalesce(F.try_divide(bounced.cast("double"), sent.cast("double")), F.lit(0.0))


def filter_event_name(events: DataFrame, *names: str) -> DataFrame:
    """Rows whose name equals one of ``names`` exactly."""
    cond = F.col("name") == names[0] if len(names) == 1 else F.col("name").isin(*names)
    return events.where(cond)


def filter_trailing_window(events: DataFrame, as_of, span: timedelta) -> DataFrame:
    """Rows with ``timestamp >= as_of - span``; no upper bound, NULL timestamps dropped.

    On a table partitioned by ``event_date`` the matching date predicate is
    added too, so whole older partitions are pruned before the scan.
    """
    bound = cutoff(as_of, span)
    cond = F.col("timestamp") >= bound
    if "event_date" in events.columns:
        cond = (F.col("event_date") >= F.to_date(bound)) & cond
    return events.where(cond)


def latest_per_message(events: DataFrame, by=()) -> DataFrame:
    """One row per (group, name, email_id) of sends and bounces with the latest timestamp."""
    return (
        filter_event_name(events, SENT, BOUNCE)
        .where(F.col("email_id").isNotNull())
        .groupBy(*by, "name", "email_id")
        .agg(F.max("timestamp").alias("last_ts"))
    )


def bounce_counts(events: DataFrame, as_of, by=(), config: MonitorConfig = DEFAULT) -> DataFrame:
    """The five distinct-message counts and both rates, per group of ``by``.

    With ``by=()`` the result is one row (zeros over an empty table); with keys,
    one row per group that has a send or bounce with a non-NULL email_id.
    """
    per_message = latest_per_message(events, by)
    is_sent = F.col("name") == SENT
    is_bounce = F.col("name") == BOUNCE
    in_7d = F.col("last_ts") >= cutoff(as_of, config.span_7d)
    in_recent = F.col("last_ts") >= cutoff(as_of, config.span_recent)
    counts = per_message.groupBy(*by).agg(
        F.count_if(is_sent & in_7d).alias("sent_7d"),
        F.count_if(is_bounce & in_7d).alias("bounced_7d"),
        F.count_if(is_sent).alias("sent_all"),
        F.count_if(is_bounce).alias("bounced_all"),
        F.count_if(is_bounce & in_recent).alias("bounced_16m"),
    )
    return with_rates(counts, *by)


def with_rates(counts: DataFrame, *keys: str) -> DataFrame:
    """Add ``rate_7d`` and ``rate_all`` and order the metric columns."""
    return counts.select(
        *keys,
        "sent_7d",
        "bounced_7d",
        rate(F.col("bounced_7d"), F.col("sent_7d")).alias("rate_7d"),
        "sent_all",
        "bounced_all",
        rate(F.col("bounced_all"), F.col("sent_all")).alias("rate_all"),
        "bounced_16m",
    )


def distinct_emails(events: DataFrame, name: str, by=()) -> DataFrame:
    """Distinct non-NULL email_id among rows named ``name``, per group."""
    rows = filter_event_name(events, name)
    return rows.groupBy(*by).agg(F.count_distinct("email_id").alias("emails"))


def distinct_emails_7d(events: DataFrame, name: str, as_of, by=(), span: timedelta = DEFAULT.span_7d) -> DataFrame:
    """Distinct non-NULL email_id among rows named ``name`` in the trailing window, per group."""
    return distinct_emails(filter_trailing_window(events, as_of, span), name, by)


def distinct_emails_by_name(events: DataFrame) -> DataFrame:
    """Per non-NULL name: distinct non-NULL messages and rows."""
    return (
        events.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("email_id").alias("emails"), F.count(F.lit(1)).alias("rows"))
    )


def distinct_emails_7d_by_name(events: DataFrame, as_of, span: timedelta = DEFAULT.span_7d) -> DataFrame:
    """Per non-NULL name, distinct non-NULL messages in the trailing window."""
    return (
        filter_trailing_window(events, as_of, span)
        .where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count_distinct("email_id").alias("emails"))
    )


def recent_bounce_counts(events: DataFrame, runs: DataFrame, span: timedelta = DEFAULT.span_recent) -> DataFrame:
    """Distinct bounced messages with ``timestamp >= as_of - span`` for every run.

    A bounced message counts for a run when ``as_of <= last_ts + span``, where
    ``last_ts`` is its latest bounce.  Messages are reduced to that bound, and
    each bound to the number of runs it still reaches, so the work is one
    aggregation plus a lookup on the schedule-bounded run table; no
    run-by-message pairs are formed.
    """
    from mailpulse.operators.runs import covered_counts, micros

    bound = (
        filter_event_name(events, BOUNCE)
        .where(F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("email_id")
        .agg(F.max("timestamp").alias("last_ts"))
    )
    intervals = bound.select(
        F.lit("bounced_16m").alias("metric"),
        F.lit(None).cast("bigint").alias("start"),
        (micros(F.col("last_ts")) + F.lit(int(span / timedelta(microseconds=1)) + 1)).alias("end"),
    )
    counted = covered_counts(intervals, runs, ["bounced_16m"], by=())
    return runs.join(counted, "run_id", "left").select(
        "run_id", "as_of", F.coalesce("bounced_16m", F.lit(0)).cast("bigint").alias("bounced_16m")
    )


def latest_first() -> list[Column]:
    """The order of the latest events: ties by id descending, then raw_json ascending, NULLs last."""
    return [
        F.col("timestamp").desc_nulls_last(),
        F.col("id").desc_nulls_last(),
        F.col("raw_json").asc_nulls_last(),
    ]


def recent_bounces(events: DataFrame, k: int = DEFAULT.recent_k, by=()) -> DataFrame:
    """The ``k`` latest bounce rows by timestamp, with ``position`` 1..k.

    Ties are broken by id descending and raw_json ascending, NULLs last; rows
    are not de-duplicated.  Per group this plans as a window with a group
    limit, which Spark applies before the shuffle as well, so a hot group
    sends at most ``k`` rows per partition.
    """
    order = latest_first()
    bounces = filter_event_name(events, BOUNCE)
    shown = ["contact_email", "data_subject", "data_bounced_at"]
    if not by:
        top = bounces.orderBy(*order).limit(k)
        w = Window.orderBy(*order)
        return top.select(F.row_number().over(w).cast("bigint").alias("position"), *shown)
    w = Window.partitionBy(*by).orderBy(*order)
    return (
        bounces.withColumn("position", F.row_number().over(w).cast("bigint"))
        .where(F.col("position") <= k)
        .select(*by, "position", *shown)
    )
