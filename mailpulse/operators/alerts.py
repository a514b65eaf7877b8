"""Alert rules, report rendering and recipient fan-out, all as table operators.

Rules are evaluated on a metrics table with any grouping keys, so the global
monitor (no keys) and the per-project monitor share the same code.  Groups are
joined null-safely: a NULL project is a group of its own.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.config import ALERT_COOLDOWN, DEFAULT, MonitorConfig
from mailpulse.functions.addresses import recipient_array
from mailpulse.functions.text import html_body, or_none, percent, threshold_text, timestamp_text


def severity(rate: Column, warning: float, critical: float) -> Column:
    """CRITICAL above ``critical``, else WARNING above ``warning``, else NULL (strict)."""
    return F.when(rate > F.lit(critical), F.lit("CRITICAL")).when(rate > F.lit(warning), F.lit("WARNING"))


def classify_severity(metrics: DataFrame, keys=("project_id",), config: MonitorConfig = DEFAULT) -> DataFrame:
    """Label both rates OK, WARNING or CRITICAL."""
    return metrics.select(
        *keys,
        "rate_7d",
        F.coalesce(severity(F.col("rate_7d"), config.rate_7d_warning, config.rate_7d_critical), F.lit("OK")).alias(
            "severity_7d"
        ),
        "rate_all",
        F.coalesce(
            severity(F.col("rate_all"), config.rate_all_warning, config.rate_all_critical), F.lit("OK")
        ).alias("severity_all"),
    )


def _rate_message(sev: Column, period: str, rate: Column, warning: float, critical: float) -> Column:
    limit = F.when(sev == "CRITICAL", F.lit(threshold_text(critical))).otherwise(F.lit(threshold_text(warning)))
    return F.concat(sev, F.lit(f": {period} Bounce Rate is "), percent(rate), F.lit("% (> "), limit, F.lit("%)"))


def _rules(config: MonitorConfig):
    """(position, rule, severity, message) expressions of the three rules, in order."""
    sev_7d = severity(F.col("rate_7d"), config.rate_7d_warning, config.rate_7d_critical)
    sev_all = severity(F.col("rate_all"), config.rate_all_warning, config.rate_all_critical)
    sev_recent = F.when(F.col("bounced_16m") > 0, F.lit("INFO"))
    minutes = int(config.span_recent.total_seconds() // 60)
    return [
        (1, "7d", sev_7d,
         _rate_message(sev_7d, "7-Day", F.col("rate_7d"), config.rate_7d_warning, config.rate_7d_critical)),
        (2, "all", sev_all,
         _rate_message(sev_all, "All-Time", F.col("rate_all"), config.rate_all_warning, config.rate_all_critical)),
        (3, "recent", sev_recent,
         F.concat(F.lit("INFO: "), F.col("bounced_16m").cast("string"),
                  F.lit(f" bounce(s) detected in last {minutes} minutes."))),
    ]


def alert_messages(metrics: DataFrame, keys=(), config: MonitorConfig = DEFAULT) -> DataFrame:
    """One row per fired rule: ``*keys, position, rule, severity, message``.

    Rules in order: '7d' (position 1), 'all' (2), 'recent' (3, INFO when the
    recent bounce count is positive).
    """
    rules = F.array(
        *[
            F.struct(
                F.lit(pos).cast("bigint").alias("position"),
                F.lit(rule).alias("rule"),
                sev.alias("severity"),
                msg.alias("message"),
            )
            for pos, rule, sev, msg in _rules(config)
        ]
    )
    return metrics.select(*keys, F.inline(rules)).where(F.col("severity").isNotNull())


def rule_states(metrics: DataFrame, keys=(), config: MonitorConfig = DEFAULT) -> DataFrame:
    """One row per rule, fired or not: ``*keys, rule, severity`` (NULL if it did not fire) and the ``value`` it judges."""
    values = {"7d": F.col("rate_7d"), "all": F.col("rate_all"), "recent": F.col("bounced_16m").cast("double")}
    rules = F.array(
        *(
            F.struct(F.lit(rule).alias("rule"), sev.alias("severity"), values[rule].alias("value"))
            for _, rule, sev, _ in _rules(config)
        )
    )
    return metrics.select(*keys, F.inline(rules))


def alert_lines(config: MonitorConfig = DEFAULT) -> Column:
    """The messages of the fired rules of a metrics row, in rule order, as an array."""
    fired = F.array(*[F.when(sev.isNotNull(), msg) for _, _, sev, msg in _rules(config)])
    return F.filter(fired, lambda m: m.isNotNull())


def alert_count(config: MonitorConfig = DEFAULT) -> Column:
    """Number of fired rules (0 to 3) of a metrics row."""
    fired = [
        F.col("rate_7d") > F.lit(config.rate_7d_warning),
        F.col("rate_all") > F.lit(config.rate_all_warning),
        F.col("bounced_16m") > 0,
    ]
    return reduce(lambda a, b: a + b, [f.cast("bigint") for f in fired])


def alerting(metrics: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Metrics rows that raised at least one alert, with ``alert_count``."""
    return metrics.withColumn("alert_count", alert_count(config)).where(F.col("alert_count") > 0)


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns."""
    keys = list(keys)
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def bounce_line(b: Column) -> Column:
    return F.concat_ws(
        " | ", timestamp_text(b["data_bounced_at"]), or_none(b["contact_email"]), or_none(b["data_subject"])
    )


def render_reports(
    metrics: DataFrame, bounces: DataFrame, keys=(), config: MonitorConfig = DEFAULT
) -> DataFrame:
    """One plain-text report per group that raised an alert: ``*keys, body, alert_count``.

    ``bounces`` are the latest bounces per group with ``position``.  Alerts and
    bounce lines are gathered with ``collect_list`` over at most three and
    ``k`` rows per group and ordered by position.
    """
    keys = list(keys)
    fired = alerting(metrics, config).withColumn("alert_lines", alert_lines(config))
    bounce_lines = bounces.groupBy(*keys).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("position", bounce_line(F.struct(*bounces.columns)).alias("line")))),
            lambda s: s["line"],
        ).alias("bounce_lines")
    )
    if keys:
        joined = null_safe_join(fired, bounce_lines, keys, "left")
    else:
        joined = _single_row_join(fired, bounce_lines)
    metric_lines = F.array(
        F.lit(""),
        F.lit("--- Metrics ---"),
        F.concat(
            F.lit("7 Days: "), percent(F.col("rate_7d")), F.lit("% ("),
            F.col("bounced_7d").cast("string"), F.lit("/"), F.col("sent_7d").cast("string"), F.lit(")"),
        ),
        F.concat(
            F.lit("All Time: "), percent(F.col("rate_all")), F.lit("% ("),
            F.col("bounced_all").cast("string"), F.lit("/"), F.col("sent_all").cast("string"), F.lit(")"),
        ),
        F.concat(F.lit("Recent 16min Bounces: "), F.col("bounced_16m").cast("string")),
        F.lit(""),
        F.lit("--- Recent Bounces ---"),
    )
    lines = F.concat(
        F.array(F.lit(config.heading), F.lit("")),
        F.col("alert_lines"),
        metric_lines,
        F.coalesce(F.col("bounce_lines"), F.array().cast("array<string>")),
    )
    return joined.select(*keys, F.array_join(lines, "\n").alias("body"), "alert_count")


def _single_row_join(fired: DataFrame, bounce_lines: DataFrame) -> DataFrame:
    """Attach the one-row bounce list to the (at most) one-row global metrics without a join.

    Both inputs hold at most one row; they are stacked and folded with
    ``max`` (NULL-padded columns lose), which keeps a cross product out of the
    plan.  No row results when no rule fired.
    """
    parts = [fired, bounce_lines]
    schema = {f.name: f.dataType for p in parts for f in p.schema.fields}
    padded = [p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(t).alias(c) for c, t in schema.items()])
              for p in parts]
    folded = padded[0].unionByName(padded[1]).agg(*[F.max(c).alias(c) for c in schema])
    return folded.where(F.col("alert_count").isNotNull())


def recipient_lists(subscriptions: DataFrame) -> DataFrame:
    """One row per non-blank recipient of each subscription, with its 0-based ``item``."""
    return subscriptions.select(
        "subscription_id",
        F.posexplode(recipient_array(F.col("recipients"))).alias("item", "recipient"),
        "project_id",
        "sender",
    ).select("subscription_id", F.col("item").cast("bigint").alias("item"), "project_id", "sender", "recipient")


def fan_out_recipients(
    reports: DataFrame,
    subscriptions: DataFrame,
    keys=("project_id",),
    config: MonitorConfig = DEFAULT,
    null_matches: bool = True,
) -> DataFrame:
    """One HTML message per report and recipient of the matching subscriptions.

    Per-project reports go to subscriptions of the same project; with
    ``null_matches`` the NULL-project report goes to NULL-project subscriptions,
    otherwise it reaches nobody.  Global reports (no keys) go to subscriptions
    whose project_id is NULL.
    """
    keys = list(keys)
    recipients = recipient_lists(subscriptions)
    if keys and not null_matches:
        matched = reports.join(recipients.select("project_id", "recipient", "sender"), keys)
    elif keys:
        matched = null_safe_join(reports, recipients.select("project_id", "recipient", "sender"), keys)
    else:
        # A global report is a single row: attach its body as a scalar subquery.
        body = reports.select("body").scalar()
        matched = (
            recipients.where(F.col("project_id").isNull())
            .select("recipient", "sender", body.alias("body"))
            .where(F.col("body").isNotNull())
        )
    return matched.select(
        *keys,
        "recipient",
        F.lit(config.subject).alias("subject"),
        html_body(F.col("body")).alias("body"),
        "sender",
    )


def alert_transitions(history: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs whose set of fired (rule, severity) pairs differs from the previous run's.

    ``history`` holds ``run_id, position, rule, severity`` rows.  Runs are
    ordered by (as_of, run_id); the run table is bounded by the schedule, so
    ordering it in one window is cheap.
    """
    per_run = history.groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("position", "rule", "severity"))).alias("fired")
    )
    empty = F.array().cast("array<struct<position:bigint,rule:string,severity:string>>")
    states = runs.select("run_id", "as_of").join(per_run, "run_id", "left").withColumn(
        "fired", F.coalesce("fired", empty)
    )
    w = Window.orderBy("as_of", "run_id")
    with_prev = states.withColumn("prev", F.coalesce(F.lag("fired").over(w), empty))
    raised = F.transform(
        F.filter("fired", lambda a: ~F.exists("prev", lambda b: (b["rule"] == a["rule"]) & (b["severity"] == a["severity"]))),
        lambda a: a["rule"],
    )
    cleared = F.transform(
        F.filter("prev", lambda b: ~F.exists("fired", lambda a: a["rule"] == b["rule"])),
        lambda b: b["rule"],
    )
    return with_prev.where(F.col("fired") != F.col("prev")).select("run_id", "as_of", raised.alias("raised"), cleared.alias("cleared"))


def subscriber_coverage(events: DataFrame, subscriptions: DataFrame, alerting_groups: DataFrame) -> DataFrame:
    """Per known project: in the events, its recipient count, and whether it alerts."""
    in_events = events.where(F.col("project_id").isNotNull()).select("project_id").distinct().withColumn(
        "in_events", F.lit(True)
    )
    recipients = (
        recipient_lists(subscriptions.where(F.col("project_id").isNotNull()))
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("recipients"))
    )
    subscribed = subscriptions.where(F.col("project_id").isNotNull()).select("project_id").distinct()
    alerting_ids = alerting_groups.where(F.col("project_id").isNotNull()).select("project_id").withColumn(
        "alerting", F.lit(True)
    )
    projects = in_events.select("project_id").unionByName(subscribed).distinct()
    return (
        projects.join(in_events, "project_id", "left")
        .join(recipients, "project_id", "left")
        .join(alerting_ids, "project_id", "left")
        .select(
            "project_id",
            F.coalesce("in_events", F.lit(False)).alias("in_events"),
            F.coalesce("recipients", F.lit(0)).cast("bigint").alias("recipients"),
            F.coalesce("alerting", F.lit(False)).alias("alerting"),
        )
    )


def after_cooldown(alerts: DataFrame, runs: DataFrame, by=("project_id",), cooldown: timedelta = ALERT_COOLDOWN) -> DataFrame:
    """The alerts that say something new, or remind of what has lasted for the cooldown.

    An alert is compared with the last one emitted for its group and rule: another severity
    is a ``change``, an equal one a ``reminder`` once ``cooldown`` has passed. Each decision
    depends on the one before, so the alerts of a group and rule are folded in the order of
    their runs; there is at most one per run, and only its time and severity are folded.
    ``suppressed`` counts those held back since the last one emitted.
    """
    key = [*by, "rule"]
    timed = alerts.join(runs.select("run_id", "as_of"), "run_id")
    step = F.struct("as_of", "run_id", "severity")
    start = F.struct(
        F.lit(None).cast("timestamp").alias("as_of"),
        F.lit(None).cast("string").alias("severity"),
        F.lit(0).cast("bigint").alias("suppressed"),
        F.array().cast("array<struct<run_id: bigint, kind: string, suppressed: bigint>>").alias("emitted"),
    )

    def decide(state: Column, alert: Column) -> Column:
        kind = F.when(~state.severity.eqNullSafe(alert.severity), F.lit("change")).when(
            alert.as_of >= state.as_of + F.lit(cooldown), F.lit("reminder")
        )
        entry = F.struct(alert.run_id.alias("run_id"), kind.alias("kind"), state.suppressed.alias("suppressed"))
        return F.when(
            kind.isNotNull(),
            F.struct(
                alert.as_of.alias("as_of"),
                alert.severity.alias("severity"),
                F.lit(0).cast("bigint").alias("suppressed"),
                F.concat(state.emitted, F.array(entry)).alias("emitted"),
            ),
        ).otherwise(
            F.struct(
                state.as_of.alias("as_of"),
                state.severity.alias("severity"),
                (state.suppressed + 1).alias("suppressed"),
                state.emitted.alias("emitted"),
            )
        )

    emitted = (
        timed.groupBy(*key)
        .agg(F.sort_array(F.collect_list(step)).alias("steps"))
        .select(*key, F.inline(F.aggregate("steps", start, decide, lambda state: state.emitted)))
    )
    return null_safe_join(timed, emitted, ["run_id", *key]).select(
        "run_id", "as_of", *key, "severity", "message", "kind", "suppressed"
    )
