"""Bounce rates by day, domain, template, sender and type, and their distributions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.config import BOUNCE, DEFAULT, SENT
from mailpulse.functions.addresses import mail_domain, normalized_email
from mailpulse.operators.alerts import null_safe_join
from mailpulse.operators.metrics import cutoff, filter_event_name, rate
from mailpulse.operators.runs import aligned_blocks
from mailpulse.session import reliable_checkpoint


def sent_and_bounced(events: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct sent and bounced messages and their rate per key.

    One row per key having a send or bounce with a non-NULL email_id.  The
    messages are de-duplicated per (key, name) first, so the second
    aggregation only counts, and a hot key is pre-aggregated map-side.
    """
    rows = filter_event_name(events, SENT, BOUNCE).where(F.col("email_id").isNotNull())
    per_message = rows.select(*keys, "name", "email_id").distinct()
    counts = per_message.groupBy(*keys).agg(
        F.count_if(F.col("name") == SENT).alias("sent"),
        F.count_if(F.col("name") == BOUNCE).alias("bounced"),
    )
    return counts.withColumn("rate", rate(F.col("bounced"), F.col("sent")))


def daily_bounce_rates(events: DataFrame) -> DataFrame:
    """Sent, bounced and rate per UTC day of timestamp."""
    dated = events.where(F.col("timestamp").isNotNull()).withColumn("day", F.to_date("timestamp"))
    return sent_and_bounced(dated, ["day"]).select("day", "sent", "bounced", "rate")


def rolling_7d_bounce_rate(events: DataFrame, days: int = 7) -> DataFrame:
    """The seven-day rate as it stood at the end of each day of history.

    A message seen on day ``d`` counts for days ``d .. d+6``; each distinct
    (name, message, day) is spread over those seven days (a constant factor)
    and counted once per day.  Days without events get zero counts.
    """
    rows = (
        filter_event_name(events, SENT, BOUNCE)
        .where(F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
        .select("name", "email_id", F.to_date("timestamp").alias("d"))
        .distinct()
    )
    spread = rows.select(
        "name", "email_id", F.explode(F.sequence("d", F.date_add("d", days - 1))).alias("day")
    ).distinct()
    counts = spread.groupBy("day").agg(
        F.count_if(F.col("name") == SENT).alias("sent_7d"),
        F.count_if(F.col("name") == BOUNCE).alias("bounced_7d"),
    )
    span = events.where(F.col("timestamp").isNotNull()).agg(
        F.to_date(F.min("timestamp")).alias("lo"), F.to_date(F.max("timestamp")).alias("hi")
    )
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(counts, "day", "left").select(
        "day",
        F.coalesce("sent_7d", F.lit(0)).cast("bigint").alias("sent_7d"),
        F.coalesce("bounced_7d", F.lit(0)).cast("bigint").alias("bounced_7d"),
        rate(F.coalesce("bounced_7d", F.lit(0)), F.coalesce("sent_7d", F.lit(0))).alias("rate_7d"),
    )


def recipient_domain_bounce_rates(events: DataFrame) -> DataFrame:
    """Sent, bounced and rate per recipient mail domain."""
    with_domain = events.withColumn("domain", mail_domain(F.col("contact_email"))).where(
        F.col("domain").isNotNull()
    )
    return sent_and_bounced(with_domain, ["domain"]).select("domain", "sent", "bounced", "rate")


def top_bounce_domains(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` domains with the most bounced messages, ties by domain."""
    bounced = (
        filter_event_name(events, BOUNCE)
        .where(F.col("email_id").isNotNull())
        .select(mail_domain(F.col("contact_email")).alias("domain"), "email_id")
        .where(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count_distinct("email_id").alias("bounced"))
    )
    order = [F.col("bounced").desc(), F.col("domain").asc()]
    top = bounced.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "domain", "bounced")


def template_bounce_rates(events: DataFrame) -> DataFrame:
    """Sent, bounced and rate per (project, template)."""
    return sent_and_bounced(events, ["project_id", "data_template_id"]).select(
        "project_id", "data_template_id", "sent", "bounced", "rate"
    )


def sender_bounce_rates(events: DataFrame, as_of, span=DEFAULT.span_7d) -> DataFrame:
    """Seven-day sent, bounced and rate per normalized sender address."""
    recent = events.where(F.col("timestamp") >= cutoff(as_of, span)).withColumn(
        "sender", normalized_email(F.col("data_from"))
    )
    return sent_and_bounced(recent.where(F.col("sender").isNotNull()), ["sender"]).select(
        "sender",
        F.col("sent").alias("sent_7d"),
        F.col("bounced").alias("bounced_7d"),
        F.col("rate").alias("rate_7d"),
    )


def bounce_type_breakdown(events: DataFrame) -> DataFrame:
    """Bounced messages and rows per project and bounce type, with the type's share."""
    bounces = filter_event_name(events, BOUNCE)
    per_type = bounces.groupBy("project_id", "data_bounce_type").agg(
        F.count_distinct("email_id").alias("messages"), F.count(F.lit(1)).alias("rows")
    )
    per_project = bounces.groupBy("project_id").agg(F.count_distinct("email_id").alias("_total"))
    joined = null_safe_join(per_type, per_project, ["project_id"])
    return joined.select(
        "project_id", "data_bounce_type", "messages", "rows", rate(F.col("messages"), F.col("_total")).alias("share")
    )


def send_bounce_delays(events: DataFrame) -> DataFrame:
    """Each bounce row with a timestamp paired with its message's earliest send, in seconds."""
    first_send = (
        filter_event_name(events, SENT)
        .where(F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("email_id")
        .agg(F.min("timestamp").alias("sent_at"))
    )
    bounces = filter_event_name(events, BOUNCE).where(
        F.col("email_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    delay = (F.unix_micros("timestamp") - F.unix_micros("sent_at")) / F.lit(1e6)
    return bounces.join(first_send, "email_id").select(
        "project_id", "data_bounce_type", delay.alias("delay_s")
    )


def value_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """How often (``n``) each non-NULL value occurs per group, and the ``part`` it lies in.

    Parts are ranges of (keys, value), so a large group spans many tasks while equal
    values are one row.  The result is checkpointed, so that all uses see the same parts.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return reliable_checkpoint(
        counts.repartitionByRange(*keys, value).withColumn("part", F.spark_partition_id())
    )


def percentile_of_counts(counts: DataFrame, keys: list[str], value: str, q: float) -> DataFrame:
    """Exact discrete percentile per group from :func:`value_counts`: ``*keys, value``.

    It is the smallest value whose rank reaches ``ceil(q * n)`` (the lower middle value
    for q = 0.5 and even n).  The sums of the parts (a small table) tell which one holds
    the wanted rank of each group, and only that one is ranked.
    """
    parts = counts.groupBy("part", *keys).agg(F.sum("n").alias("held"))
    group = Window.partitionBy(*keys)
    upto = F.sum("held").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, 0))
    rank = F.ceil(F.sum("held").over(group) * F.lit(q)).cast("bigint")
    located = (
        parts.select("part", *keys, (upto - F.col("held")).alias("before"), upto.alias("upto"), rank.alias("rank"))
        .where((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
        .drop("upto")
    )
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("part", *keys).orderBy(value))
    return (
        null_safe_join(counts, located, ["part", *keys])
        .withColumn("reached", reached)
        .where((F.col("reached") >= F.col("rank")) & (F.col("reached") - F.col("n") < F.col("rank")))
        .select(*keys, value)
    )


def bounce_delay_by_type(events: DataFrame) -> DataFrame:
    """Exact count, mean, lower median and maximum send-to-bounce delay per bounce type."""
    by = ["data_bounce_type"]
    counts = value_counts(send_bounce_delays(events), by, "delay_s")
    summary = counts.groupBy(*by).agg(
        F.sum("n").alias("pairs"),
        (F.sum(F.col("delay_s") * F.col("n")) / F.sum("n")).alias("mean_s"),
        F.max("delay_s").alias("max_s"),
    )
    median = percentile_of_counts(counts, by, "delay_s", 0.5).withColumnRenamed("delay_s", "median_s")
    return null_safe_join(summary, median, by).select(*by, "pairs", "mean_s", "median_s", "max_s")


def approx_bounce_delay_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the delay per project (bounded memory)."""
    q = F.percentile_approx("delay_s", [0.5, 0.9, 0.99], accuracy)
    return (
        send_bounce_delays(events)
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
        .select("project_id", "pairs", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p90_s"), F.col("q")[2].alias("p99_s"))
    )


def approx_distinct_emails_by_project(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of sent and bounced messages per project and day."""
    rows = (
        filter_event_name(events, SENT, BOUNCE)
        .where(F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("day", F.to_date("timestamp"))
    )
    return rows.groupBy("project_id", "day").agg(
        F.approx_count_distinct(F.when(F.col("name") == SENT, F.col("email_id")), rsd).alias("sent"),
        F.approx_count_distinct(F.when(F.col("name") == BOUNCE, F.col("email_id")), rsd).alias("bounced"),
    )


def project_rate_outliers(events: DataFrame, min_sent: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Projects whose all-time rate exceeds the mean by more than three population SDs."""
    # One row per project: materialized once so the event table is scanned a
    # single time for both the statistics and the final filter.
    rates = reliable_checkpoint(
        sent_and_bounced(events.where(F.col("project_id").isNotNull()), ["project_id"])
        .where(F.col("sent") >= min_sent)
    )
    stats = rates.agg(
        F.avg("rate").alias("mean"), F.stddev_pop("rate").alias("sd"), F.count(F.lit(1)).alias("n")
    ).first()
    mean, sd, n = stats["mean"], stats["sd"], stats["n"]
    # Fewer than two projects, or all at one rate, leave no spread to exceed.
    spread = n >= 2 and sd is not None and sd > 0
    mean_c, sd_c = F.lit(mean if spread else 0.0), F.lit(sd if spread else 1.0)
    z = (F.col("rate") - mean_c) / sd_c
    return rates.where(F.lit(spread) & (F.col("rate") > mean_c + F.lit(z_limit) * sd_c)).select(
        "project_id",
        F.col("sent").alias("sent_all"),
        F.col("bounced").alias("bounced_all"),
        "rate",
        z.alias("z"),
    )


def hourly_event_counts(events: DataFrame) -> DataFrame:
    """Rows, distinct messages and distinct contacts per UTC hour and name."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("email_id").alias("emails"),
            F.count_distinct("contact_id").alias("contacts"),
        )
    )


def daily_message_sketches(events: DataFrame, precision: int = 12) -> DataFrame:
    """One small summary per project and UTC day: mergeable sketches of its sent and bounced messages."""
    rows = filter_event_name(events, SENT, BOUNCE).where(F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())

    def sketch(name: str) -> Column:
        return F.hll_sketch_agg(F.when(F.col("name") == name, F.col("email_id")), precision)

    return rows.groupBy("project_id", F.to_date("timestamp").alias("day")).agg(
        sketch(SENT).alias("sent"), sketch(BOUNCE).alias("bounced")
    )


def rates_from_sketches(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Estimated counts and rates of each project's days, over the last ``days`` days and all time.

    Sketches are also merged over aligned blocks of 2, 4, 8, ... days. A window is the union
    of a few blocks, however long it is. With 4096 registers a count is off by 1.6 % on average.
    """
    since = summaries.select(F.min("day")).scalar()
    numbered = summaries.withColumn("at", F.date_diff("day", since).cast("bigint"))
    levels = max(numbered.select(F.max("at")).first()[0] or 0, 1).bit_length() + 1
    blocks = (
        numbered.select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
        .groupBy("project_id", "level", F.call_function("shiftright", F.col("at"), F.col("level")).alias("block"))
        .agg(F.hll_union_agg("sent").alias("sent"), F.hll_union_agg("bounced").alias("bounced"))
    )
    start, end = F.greatest(F.col("at") - (days - 1), F.lit(0)), F.col("at") + 1
    windows = F.array(
        F.struct(F.lit("7d").alias("period"), aligned_blocks(start, end, levels).alias("blocks")),
        F.struct(F.lit("all").alias("period"), aligned_blocks(F.lit(0), end, levels).alias("blocks")),
    )
    asked = numbered.select("project_id", "day", F.inline(windows)).select("project_id", "day", "period", F.inline("blocks"))

    def estimate(column: str, period: str) -> Column:
        of_period = F.when(F.col("period") == period, F.col(column))
        return F.hll_sketch_estimate(F.hll_union_agg(of_period)).alias(f"{column}_{period}")

    counts = null_safe_join(asked, blocks, ["project_id", "level", "block"]).groupBy("project_id", "day").agg(
        *(estimate(c, p) for p in ("7d", "all") for c in ("sent", "bounced"))
    )
    return counts.select(
        "project_id", "day",
        "sent_7d", "bounced_7d", rate(F.col("bounced_7d"), F.col("sent_7d")).alias("rate_7d"),
        "sent_all", "bounced_all", rate(F.col("bounced_all"), F.col("sent_all")).alias("rate_all"),
    )
