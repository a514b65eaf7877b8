"""One digest per recipient and day of the alerts that concern them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.config import DEFAULT, MonitorConfig
from mailpulse.functions.text import html_body, timestamp_text
from mailpulse.operators.alerts import null_safe_join, recipient_lists

#: From the least to the most urgent.
SEVERITIES = ("INFO", "WARNING", "CRITICAL")


def _subscribers(subscriptions: DataFrame) -> DataFrame:
    """Each address once per project that it subscribes to; NULL stands for the global alerts."""
    return (
        recipient_lists(subscriptions)
        .groupBy("project_id", F.lower("recipient").alias("recipient"))
        .agg(F.min("sender").alias("sender"))
    )


def daily_alerts(global_alerts: DataFrame, project_alerts: DataFrame, runs: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Per day, recipient, project and rule: in how many runs it fired, its highest severity and last message.

    Days are UTC dates of the runs. Global alerts have a NULL ``project_id`` and go to
    subscriptions without a project; alerts of events without a project go to nobody. The
    runs of a day are summed up before they are fanned out to recipients.
    """
    columns = ["run_id", "project_id", "rule", "severity", "message"]
    alerts = (
        global_alerts.withColumn("project_id", F.lit(None).cast("string"))
        .select(*columns)
        .unionByName(project_alerts.where(F.col("project_id").isNotNull()).select(*columns))
    )
    ranks = F.array(*map(F.lit, SEVERITIES))
    per_day = (
        alerts.join(runs.select("run_id", "as_of"), "run_id")
        .groupBy(F.to_date("as_of").alias("day"), "project_id", "rule")
        .agg(
            F.count("*").alias("runs"),
            F.element_at(ranks, F.max(F.array_position(ranks, F.col("severity"))).cast("int")).alias("severity"),
            F.min("as_of").alias("first_as_of"),
            F.max("as_of").alias("last_as_of"),
            F.max_by("message", F.struct("as_of", "run_id")).alias("message"),
        )
    )
    return null_safe_join(per_day, _subscribers(subscriptions), ["project_id"]).select(
        "day", "recipient", "project_id", "rule", "severity", "runs", "first_as_of", "last_as_of", "message", "sender"
    )


def digest_messages(alerts: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """One HTML message per day and recipient with all of their alerts, the global ones first."""
    line = F.concat(
        F.coalesce(F.concat(F.lit("Project "), "project_id"), F.lit("All projects")),
        F.lit(" | "), "message",
        F.lit(" | in "), F.col("runs").cast("string"), F.lit(" run(s), "),
        timestamp_text(F.col("first_as_of")), F.lit(" to "), timestamp_text(F.col("last_as_of")),
    )
    lines = F.sort_array(F.collect_list(F.struct("project_id", "rule", line.alias("line"))))
    return (
        alerts.groupBy("day", "recipient")
        .agg(lines.getField("line").alias("lines"), F.min("sender").alias("sender"))
        .select(
            "day",
            "recipient",
            F.concat(F.lit(f"{config.digest_subject} "), F.col("day").cast("string")).alias("subject"),
            html_body(F.array_join("lines", "\n")).alias("body"),
            "sender",
        )
    )
