"""Per-message and per-contact views: status, funnel, sessions and suppressions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.config import BOUNCE, CLICK, COMPLAINT, DELIVERY, OPEN, SENT, SUBSCRIBED, UNSUBSCRIBED
from mailpulse.functions.addresses import normalized_email
from mailpulse.operators.metrics import filter_event_name, rate
from mailpulse.schema import EVENT_COLUMNS
from mailpulse.session import reliable_checkpoint

# Message statuses from strongest to weakest, with the event name that sets each.
STATUS_ORDER = [
    ("complained", COMPLAINT),
    ("bounced", BOUNCE),
    ("clicked", CLICK),
    ("opened", OPEN),
    ("delivered", DELIVERY),
    ("sent", SENT),
]


def message_status(events: DataFrame) -> DataFrame:
    """One current status per message, its first send, least project and event count."""
    rows = events.where(F.col("email_id").isNotNull())
    known = F.col("name").isin(*[n for _, n in STATUS_ORDER])
    flags = [F.max((F.col("name") == n).cast("int")).alias(f"has_{s}") for s, n in STATUS_ORDER]
    per_message = rows.groupBy("email_id").agg(
        *flags,
        F.min(F.when(F.col("name") == SENT, F.col("timestamp"))).alias("sent_at"),
        F.min("project_id").alias("project_id"),
        F.count_if(known).alias("events"),
    )
    status = F.lit(None).cast("string")
    for s, _ in reversed(STATUS_ORDER):
        status = F.when(F.col(f"has_{s}") == 1, F.lit(s)).otherwise(status)
    return per_message.where(F.col("events") > 0).select(
        "email_id", "project_id", status.alias("status"), "sent_at", "events"
    )


def delivered_and_bounced(events: DataFrame) -> DataFrame:
    """Messages reported both delivered and bounced, and which came first."""
    rows = filter_event_name(events, DELIVERY, BOUNCE).where(F.col("email_id").isNotNull())
    per_message = rows.groupBy("email_id").agg(
        F.max((F.col("name") == DELIVERY).cast("int")).alias("_d"),
        F.max((F.col("name") == BOUNCE).cast("int")).alias("_b"),
        F.min(F.when(F.col("name") == DELIVERY, F.col("timestamp"))).alias("first_delivery"),
        F.min(F.when(F.col("name") == BOUNCE, F.col("timestamp"))).alias("first_bounce"),
    )
    return per_message.where((F.col("_d") == 1) & (F.col("_b") == 1)).select(
        "email_id", "first_delivery", "first_bounce", (F.col("first_bounce") < F.col("first_delivery")).alias("bounce_first")
    )


def engagement_funnel(events: DataFrame) -> DataFrame:
    """Per project with sends: distinct messages per outcome and outcome rates.

    A send without a message id makes its project appear but counts as no message.
    """
    names = {"sent": SENT, "delivered": DELIVERY, "bounced": BOUNCE, "opened": OPEN, "clicked": CLICK, "complained": COMPLAINT}
    rows = filter_event_name(events, *names.values()).select("project_id", "name", "email_id").distinct()
    counts = rows.groupBy("project_id").agg(
        F.bool_or(F.col("name") == SENT).alias("has_sends"),
        *[F.count_if((F.col("name") == n) & F.col("email_id").isNotNull()).alias(k) for k, n in names.items()],
    )
    sent = F.col("sent")
    return counts.where("has_sends").select(
        "project_id",
        *names.keys(),
        rate(F.col("delivered"), sent).alias("delivery_rate"),
        rate(F.col("opened"), sent).alias("open_rate"),
        rate(F.col("clicked"), sent).alias("click_rate"),
        rate(F.col("complained"), sent).alias("complaint_rate"),
    )


def hard_bounce_suppressions(events: DataFrame) -> DataFrame:
    """Normalized addresses that bounced permanently, with counts and first/last bounce."""
    rows = (
        filter_event_name(events, BOUNCE)
        .where(F.col("data_bounce_type") == "Permanent")
        .withColumn("email", normalized_email(F.col("contact_email")))
        .where(F.col("email").isNotNull())
    )
    return rows.groupBy("email").agg(
        F.count_distinct("email_id").alias("bounces"),
        F.min("timestamp").alias("first_bounce"),
        F.max("timestamp").alias("last_bounce"),
        F.count_distinct("project_id").alias("projects"),
    )


def repeat_bounce_contacts(events: DataFrame, min_bounced: int = 2) -> DataFrame:
    """Contacts with at least two bounced messages, against the messages sent to them."""
    rows = filter_event_name(events, SENT, BOUNCE).where(F.col("contact_id").isNotNull())
    per_contact = rows.groupBy("contact_id").agg(
        F.count_distinct(F.when(F.col("name") == SENT, F.col("email_id"))).alias("sent"),
        F.count_distinct(F.when(F.col("name") == BOUNCE, F.col("email_id"))).alias("bounced"),
        F.max(F.when(F.col("name") == BOUNCE, F.col("timestamp"))).alias("last_bounce"),
    )
    return per_contact.where(F.col("bounced") >= min_bounced).select(
        "contact_id", "sent", "bounced", rate(F.col("bounced"), F.col("sent")).alias("rate"), "last_bounce"
    )


def orphan_bounces(events: DataFrame) -> DataFrame:
    """Bounced messages without any stored send."""
    rows = filter_event_name(events, SENT, BOUNCE).where(F.col("email_id").isNotNull())
    is_bounce = F.col("name") == BOUNCE
    per_message = rows.groupBy("email_id").agg(
        F.max((F.col("name") == SENT).cast("int")).alias("_s"),
        F.min(F.when(is_bounce, F.col("project_id"))).alias("project_id"),
        F.min(F.when(is_bounce, F.col("timestamp"))).alias("first_bounce"),
        F.count_if(is_bounce).alias("rows"),
    )
    return per_message.where((F.col("_s") == 0) & (F.col("rows") > 0)).select(
        "email_id", "project_id", "first_bounce", "rows"
    )


def contact_engagement_sessions(events: DataFrame, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions of opens and clicks per contact, split by more than ``gap`` of inactivity.

    Sessions are first built per contact and UTC day in parallel, then the
    day pieces are joined where less than ``gap`` separates them.  A contact
    receiving much of the mail is thus spread over many tasks, and the
    per-contact pass only sees the (far fewer) day pieces.  Its session numbers
    go back to the messages of each piece, which are then counted.
    """
    gap_us = int(gap / timedelta(microseconds=1))
    rows = (
        filter_event_name(events, OPEN, CLICK)
        .where(F.col("contact_id").isNotNull() & F.col("timestamp").isNotNull())
        .dropDuplicates(EVENT_COLUMNS)
        .select("contact_id", "email_id", "name", F.unix_micros("timestamp").alias("t"))
        .withColumn("chunk", F.floor(F.col("t") / F.lit(86_400_000_000)))
    )
    w = Window.partitionBy("contact_id", "chunk").orderBy("t")
    split = (F.col("t") - F.lag("t").over(w)) > gap_us
    piece = ["contact_id", "chunk", "sid"]
    messages = reliable_checkpoint(
        rows.withColumn("new", F.coalesce(split, F.lit(True)).cast("int"))
        .withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*piece, "email_id")
        .agg(
            F.min("t").alias("s"),
            F.max("t").alias("e"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("name") == CLICK).alias("clicks"),
        )
    )
    pieces = messages.groupBy(*piece).agg(F.min("s").alias("s"), F.max("e").alias("e"))
    wc = Window.partitionBy("contact_id").orderBy("s")
    prev_end = F.max("e").over(wc.rowsBetween(Window.unboundedPreceding, -1))
    sessions = (
        pieces.withColumn("new", F.when(prev_end.isNull() | ((F.col("s") - prev_end) > gap_us), 1).otherwise(0))
        .withColumn("session", F.sum("new").over(wc.rowsBetween(Window.unboundedPreceding, 0)))
        .select(*piece, "session")
    )
    totals = [F.min("s").alias("s"), F.max("e").alias("e"), F.sum("events").alias("events"), F.sum("clicks").alias("clicks")]
    joined = (
        messages.join(sessions, piece)
        .groupBy("contact_id", "session", "email_id")
        .agg(*totals)
        .groupBy("contact_id", "session")
        .agg(*totals, F.count("email_id").alias("messages"))
    )
    return joined.select(
        "contact_id",
        F.timestamp_micros("s").alias("session_start"),
        F.timestamp_micros(F.col("e") + F.lit(gap_us)).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.col("messages").cast("bigint").alias("messages"),
        F.col("clicks").cast("bigint").alias("clicks"),
    )


def sends_after_hard_bounce(events: DataFrame) -> DataFrame:
    """Addresses still mailed after they bounced permanently.

    The suppression point of a normalized address is its first permanent
    bounce; every later send to it (distinct messages) should have been
    suppressed.  The bounce side is reduced to one row per address before the
    join, so a much-mailed address meets a single row.
    """
    first_hard = (
        filter_event_name(events, BOUNCE)
        .where((F.col("data_bounce_type") == "Permanent") & F.col("timestamp").isNotNull())
        .withColumn("email", normalized_email(F.col("contact_email")))
        .where(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.min("timestamp").alias("first_hard_bounce"))
    )
    sends = (
        filter_event_name(events, SENT)
        .where(F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
        .withColumn("email", normalized_email(F.col("contact_email")))
        .where(F.col("email").isNotNull())
        .select("email", "email_id", "project_id", "timestamp")
    )
    late = sends.join(first_hard, "email").where(F.col("timestamp") > F.col("first_hard_bounce"))
    return late.groupBy("email").agg(
        F.first("first_hard_bounce").alias("first_hard_bounce"),
        F.count_distinct("email_id").alias("later_sends"),
        F.count_distinct("project_id").alias("projects"),
        F.max("timestamp").alias("last_send"),
    )


def sends_after_unsubscribe(events: DataFrame) -> DataFrame:
    """Contacts that a project mailed after they had unsubscribed from it.

    A send counts when the latest subscription event before it is an unsubscription, also
    where both kinds share that time. That event is looked up among those of the send's own
    day, else in the last state of an earlier day, so no sort holds more of a contact than a
    day's events and one row per day. Only pairs with an unsubscription are looked at.
    """
    pair = ["project_id", "contact_id"]
    left = F.col("name") == UNSUBSCRIBED
    rows = filter_event_name(events, SENT, SUBSCRIBED, UNSUBSCRIBED).where(
        F.col("project_id").isNotNull() & F.col("contact_id").isNotNull() & F.col("timestamp").isNotNull()
    )
    unsubscribed = rows.where(left).select(*pair, F.col("timestamp").alias("left_at")).distinct()
    state = F.when(F.col("name") != SENT, F.struct("timestamp", left.alias("left")))
    rows = (
        rows.where((F.col("name") != SENT) | F.col("email_id").isNotNull())
        .join(unsubscribed.select(*pair).distinct(), pair, "left_semi")
        .select(*pair, "email_id", "timestamp", "name", F.to_date("timestamp").alias("day"), state.alias("state"))
    )
    earlier_days = Window.partitionBy(*pair).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*pair, "day").agg(F.max("state").alias("last")).select(
        *pair, "day", F.max("last").over(earlier_days).alias("carried")
    )
    same_day = Window.partitionBy(*pair, "day").orderBy(F.unix_micros("timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    late = (
        rows.withColumn("before", F.max("state").over(same_day))
        .where(F.col("name") == SENT)
        .join(days, [*pair, "day"])
        .where(F.coalesce("before", "carried").getField("left"))
        .groupBy(*pair)
        .agg(
            F.count_distinct("email_id").alias("messages"),
            F.min("timestamp").alias("first_send"),
            F.max("timestamp").alias("last_send"),
        )
    )
    latest = (
        unsubscribed.join(late.select(*pair, "last_send"), pair)
        .where(F.col("left_at") < F.col("last_send"))
        .groupBy(*pair)
        .agg(F.max("left_at").alias("unsubscribed_at"))
    )
    return late.join(latest, pair).select(*pair, "unsubscribed_at", "messages", "first_send", "last_send")
