"""Compare the alerts of every run with those that all events, late ones included, would have given."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.config import DEFAULT, MonitorConfig
from mailpulse.operators.alerts import rule_states
from mailpulse.operators.replay import event_versions, metric_intervals, metrics_at_runs
from mailpulse.operators.runs import micros
from mailpulse.session import reliable_checkpoint


def alert_hindsight(stored: DataFrame, flat: DataFrame, runs: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """One row per run and rule whose severity changes once every event has arrived.

    The last version of each event row makes up the final table. There a row counts from its
    own timestamp on rather than from its landing, and one without a timestamp always does;
    so both sides are counts of intervals that cover the runs. A NULL ``reported_severity``
    is a missed alert, a NULL ``final_severity`` a false one.
    """
    versions = reliable_checkpoint(event_versions(stored, flat))
    arrived = versions.where(F.col("valid_to").isNull()).withColumn("valid_from", micros(F.col("timestamp")))
    states = []
    for side, rows in (("reported", versions), ("final", arrived)):
        metrics = metrics_at_runs(metric_intervals(rows, (), config), runs)
        states.append(
            rule_states(metrics, ["run_id", "as_of"], config)
            .withColumnRenamed("severity", f"{side}_severity")
            .withColumnRenamed("value", f"{side}_value")
        )
    reported, final = states
    return (
        reported.join(final.drop("as_of"), ["run_id", "rule"])
        .where(~F.col("reported_severity").eqNullSafe(F.col("final_severity")))
        .select("run_id", "as_of", "rule", "reported_severity", "final_severity", "reported_value", "final_value")
    )
