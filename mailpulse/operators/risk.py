"""The risk that a message bounces, learned from the messages sent before a cutoff.

The estimate starts from the bounce share of a message's project, drawn towards that of all
messages. It is then adjusted by what the message shares with others: its address, mail
domain, template and sender. Each of them shifts the odds by the bounces seen with that
value against those expected so far, so nothing is counted twice. How many bounces such a
shift needs before it is trusted is chosen on the last week before the cutoff; what does
not help there is left out.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.config import BOUNCE, SENT
from mailpulse.functions.addresses import mail_domain, normalized_email
from mailpulse.session import reliable_checkpoint

#: Messages' worth of the overall share in the estimate of a project.
PROJECT_PRIOR = 20
#: Messages added to both sides of a shift, bounced and not: the more, the less it is trusted.
PRIORS = (0.25, 1.0, 4.0, 16.0)
SHIFTS = ("address", "domain", "template", "sender")
#: A shift is used if the log loss of the last week falls by so many standard errors.
LEAST_GAIN = 3.0
_EDGE = 1e-6


def sent_messages(events: DataFrame) -> DataFrame:
    """One row per sent message: ``email_id, sent_at``, what its first send says, and its ``first_bounce``."""
    value = lambda c: F.coalesce(F.concat(F.lit("="), c), F.lit(""))  # NULL is a value of its own
    features = {
        "project": F.col("project_id"),
        "address": normalized_email(F.col("contact_email")),
        "domain": mail_domain(F.col("contact_email")),
        "template": F.col("data_template_id"),
        "sender": normalized_email(F.col("data_from")),
    }
    send = F.struct(F.col("timestamp").alias("sent_at"), *(value(c).alias(name) for name, c in features.items()))
    return (
        events.where(F.col("name").isin(SENT, BOUNCE) & F.col("email_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("email_id")
        .agg(
            F.min(F.when(F.col("name") == SENT, send)).alias("send"),
            F.min(F.when(F.col("name") == BOUNCE, F.col("timestamp"))).alias("first_bounce"),
        )
        .where(F.col("send").isNotNull())
        .select("email_id", "send.*", "first_bounce")
    )


def _learned(messages: DataFrame, until: datetime) -> DataFrame:
    """Messages sent before ``until``, with the bounces known by then."""
    bounced = F.coalesce(F.col("first_bounce") < F.lit(until), F.lit(False)).cast("double")
    return messages.where(F.col("sent_at") < F.lit(until)).withColumn("bounced", bounced)


def _with_project_risk(rows: DataFrame, learned: DataFrame) -> DataFrame:
    share = learned.agg(F.coalesce(F.avg("bounced"), F.lit(0.5))).first()[0]
    share = min(max(share, _EDGE), 1 - _EDGE)
    projects = learned.groupBy("project").agg(F.sum("bounced").alias("b"), F.count("*").alias("n"))
    estimate = (F.coalesce("b", F.lit(0.0)) + PROJECT_PRIOR * share) / (F.coalesce("n", F.lit(0)) + PROJECT_PRIOR)
    return rows.join(projects, "project", "left").withColumn("risk", estimate).drop("b", "n")


def _shifted(prior: float) -> Column:
    """``risk`` with its odds shifted from the expected ones of ``n`` messages (``e`` bounces) to the seen ones (``b``)."""
    ratio = (F.col("b") + prior) / (F.col("e") + prior) * (F.col("n") - F.col("e") + prior) / (F.col("n") - F.col("b") + prior)
    odds = F.col("risk") / (1 - F.col("risk")) * F.coalesce(ratio, F.lit(1.0))
    return F.least(odds / (1 + odds), F.lit(1 - _EDGE))


def _seen(learned: DataFrame, shift: str) -> DataFrame:
    return learned.groupBy(shift).agg(F.sum("bounced").alias("b"), F.sum("risk").alias("e"), F.count("*").alias("n"))


def log_loss(risk: Column, bounced: Column) -> Column:
    """The log loss of a risk against what happened (1.0 for a bounce)."""
    return -F.log(F.when(bounced == 1, risk).otherwise(1 - risk))


def _gain(prior: float) -> Column:
    """By how much a shift lowers the mean log loss; 0 where that may be chance."""
    less = log_loss(F.col("risk"), F.col("bounced")) - log_loss(_shifted(prior), F.col("bounced"))
    sure = F.avg(less) * F.sqrt(F.count("*")) > LEAST_GAIN * F.stddev(less)
    return F.when(sure, F.avg(less)).otherwise(0.0)


def chosen_priors(messages: DataFrame, cutoff: datetime, span: timedelta) -> dict[str, float]:
    """The shifts that foretell the last ``span`` before the cutoff better, each with its best prior."""
    learned = _learned(messages, cutoff - span)
    judged = _learned(messages, cutoff).where(F.col("sent_at") >= F.lit(cutoff - span))
    learned, judged = _with_project_risk(learned, learned), _with_project_risk(judged, learned)
    chosen = {}
    for shift in SHIFTS:
        seen = _seen(learned, shift)
        tried = judged.join(seen, shift, "left")
        gains = [*tried.agg(*(_gain(p) for p in PRIORS)).first()]
        if max(gains) <= 0:
            continue
        chosen[shift] = prior = PRIORS[gains.index(max(gains))]
        judged = tried.withColumn("risk", _shifted(prior)).drop("b", "e", "n")
        learned = learned.join(seen, shift, "left").withColumn("risk", _shifted(prior)).drop("b", "e", "n")
    return chosen


def bounce_risks(events: DataFrame, cutoff: datetime, span: timedelta = timedelta(days=7)) -> DataFrame:
    """The ``risk``, between 0 and 1, of every message sent at or after ``cutoff``: ``email_id, sent_at, risk``.

    Of what happened from the cutoff on, only a message's own sends matter to its risk. Without
    any earlier message all risks are one half.
    """
    messages = reliable_checkpoint(sent_messages(events))
    priors = chosen_priors(messages, cutoff, span)
    learned = _learned(messages, cutoff)
    new = messages.where(F.col("sent_at") >= F.lit(cutoff))
    learned, new = _with_project_risk(learned, learned), _with_project_risk(new, learned)
    for shift, prior in priors.items():
        seen = _seen(learned, shift)
        new, learned = (
            rows.join(seen, shift, "left").withColumn("risk", _shifted(prior)).drop("b", "e", "n") for rows in (new, learned)
        )
    return new.select("email_id", "sent_at", "risk")
