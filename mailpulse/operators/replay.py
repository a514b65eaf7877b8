"""Replay the monitor's metrics at every scheduled run from one batch job.

At run ``r`` the table is the stored events merged with every poll landed at
or before ``as_of_r``.  Instead of merging once per run, the job builds the
*versions* of every event row: the values it has from one poll landing until
the next landing that touches its id.  A version of a send or bounce makes its
message count in a metric for the ``as_of`` interval

* all time: ``[valid_from, valid_to)``
* trailing span: ``[valid_from, min(valid_to, timestamp + span]``

Merging the intervals per message and counting coverage per run (see
:mod:`mailpulse.operators.runs`) yields exact distinct counts for all runs at
once, with work proportional to the number of versions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.config import BOUNCE, DEFAULT, SENT, MonitorConfig
from mailpulse.operators.merge import fold_polls, merge_events
from mailpulse.operators.metrics import filter_trailing_window, latest_first, recent_bounces, with_rates
from mailpulse.operators.runs import aligned_blocks, covered_counts, indexed_runs, merge_overlaps, micros, with_run_position

COUNT_METRICS = ["sent_7d", "bounced_7d", "sent_all", "bounced_all", "bounced_16m"]


def event_versions(
    stored: DataFrame, flat: DataFrame, kept=("project_id", "timestamp"), updated=("name", "email_id")
) -> DataFrame:
    """Every version of every event row with its validity on the landing-time axis.

    Output: ``id``, the columns ``kept`` (which stay as first seen) and ``updated``
    (which later polls overwrite), ``valid_from`` and ``valid_to`` in UTC microseconds,
    NULL meaning minus or plus infinity.  ``flat`` are flattened poll events
    with ``landed_at``, ``poll_id`` and ``position``.
    """
    validity = ("valid_from", "valid_to")
    keyed = flat.where(F.col("id").isNotNull())
    # One state per id and landing time: the last event among polls landed then.
    updates = keyed.groupBy("id", "landed_at").agg(
        F.max_by(F.struct(*updated), F.struct("poll_id", "position")).alias("u")
    )
    w = Window.partitionBy("id").orderBy("landed_at")
    updates = updates.select(
        "id",
        "u.*",
        micros(F.col("landed_at")).alias("valid_from"),
        micros(F.lead("landed_at").over(w)).alias("valid_to"),
    )
    first_landing = updates.groupBy("id").agg(F.min("valid_from").alias("first_from"))

    stored_cols = stored.select("id", *kept, *updated)
    # Stored rows before any poll touches their id (or for ever, if none does).
    stored_initial = stored_cols.join(first_landing, "id", "left").select(
        "id",
        *kept,
        *updated,
        F.lit(None).cast("bigint").alias("valid_from"),
        F.col("first_from").alias("valid_to"),
    )
    # Stored rows as later polls update them: kept columns stay, mutable ones change.
    stored_updated = stored_cols.select("id", *kept).join(updates, "id").select("id", *kept, *updated, *validity)
    # New ids: inserted at their first landing with the kept columns of their first event.
    stored_ids = stored.select("id").where(F.col("id").isNotNull())
    new_ids = keyed.join(stored_ids, "id", "left_anti")
    firsts = new_ids.groupBy("id").agg(
        F.min_by(F.struct(*kept), F.struct("landed_at", "poll_id", "position")).alias("k")
    )
    inserted = firsts.join(updates, "id").select("id", "k.*", *updated, *validity)
    # Events without an id are inserted at their landing and never updated.
    loose = flat.where(F.col("id").isNull()).select(
        "id",
        *kept,
        *updated,
        micros(F.col("landed_at")).alias("valid_from"),
        F.lit(None).cast("bigint").alias("valid_to"),
    )
    return stored_initial.unionByName(stored_updated).unionByName(inserted).unionByName(loose)


def _span_end(valid_to, ts, span: timedelta):
    until = micros(ts) + F.lit(int(span / timedelta(microseconds=1)) + 1)
    return F.when(valid_to.isNull(), until).otherwise(F.least(valid_to, until))


def metric_intervals(versions: DataFrame, by=(), config: MonitorConfig = DEFAULT) -> DataFrame:
    """Per group, metric and message, the merged ``as_of`` intervals where it counts."""
    by = list(by)
    rows = versions.where(F.col("name").isin(SENT, BOUNCE) & F.col("email_id").isNotNull())
    vf, vt, ts = F.col("valid_from"), F.col("valid_to"), F.col("timestamp")
    is_sent = F.col("name") == SENT
    windowed = ts.isNotNull()
    candidates = F.array(
        F.struct(F.when(is_sent, "sent_all").otherwise("bounced_all").alias("metric"), vf.alias("start"), vt.alias("end")),
        F.struct(
            F.when(windowed, F.when(is_sent, "sent_7d").otherwise("bounced_7d")).alias("metric"),
            vf.alias("start"),
            _span_end(vt, ts, config.span_7d).alias("end"),
        ),
        F.struct(
            F.when(windowed & ~is_sent, "bounced_16m").alias("metric"),
            vf.alias("start"),
            _span_end(vt, ts, config.span_recent).alias("end"),
        ),
    )
    exploded = rows.select(*by, "email_id", F.inline(candidates)).where(F.col("metric").isNotNull())
    return merge_overlaps(exploded, [*by, "metric", "email_id"])


def message_intervals(figures: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """The ``as_of`` intervals in which messages count that no poll changes, from their figures."""
    messages = figures.groupBy("email_id").agg(
        F.bool_or("sent").alias("sent"), F.max("last_sent").alias("last_sent"),
        F.bool_or("bounced").alias("bounced"), F.max("last_bounce").alias("last_bounce"),
    )
    always = F.lit(None).cast("bigint")
    metrics = (
        ("sent_all", F.col("sent"), always),
        ("bounced_all", F.col("bounced"), always),
        ("sent_7d", F.col("last_sent").isNotNull(), _span_end(always, F.col("last_sent"), config.span_7d)),
        ("bounced_7d", F.col("last_bounce").isNotNull(), _span_end(always, F.col("last_bounce"), config.span_7d)),
        ("bounced_16m", F.col("last_bounce").isNotNull(), _span_end(always, F.col("last_bounce"), config.span_recent)),
    )
    rows = F.array(*(F.struct(F.when(there, name).alias("metric"), always.alias("start"), end.alias("end")) for name, there, end in metrics))
    return messages.select("email_id", F.inline(rows)).where(F.col("metric").isNotNull()).select("metric", "email_id", "start", "end")


def recent_bounces_at_runs(stored: DataFrame, flat: DataFrame, runs: DataFrame, k: int) -> DataFrame:
    """The ``k`` latest bounces that the table holds at each run: ``run_id``, ``position`` and their figures.

    A bounce holds for a stretch of runs. It is entered at the few aligned blocks of runs that
    make up the stretch, where only the ``k`` latest can matter; a run then chooses among the
    bounces of the blocks it lies in, one of each size.
    """
    versions = event_versions(
        stored, flat, ("timestamp", "contact_email", "data_subject"), ("name", "data_bounced_at", "raw_json")
    ).where(F.col("name") == BOUNCE)
    unchanged = F.col("valid_from").isNull() & F.col("valid_to").isNull()
    candidates = versions.where(unchanged).orderBy(*latest_first()).limit(k).unionByName(versions.where(~unchanged))
    runs_ix = indexed_runs(runs)
    total = runs.count()
    levels = max(total, 1).bit_length()
    placed = with_run_position(candidates, "valid_from", runs_ix, F.lit(total)).withColumnRenamed("pos", "first")
    placed = with_run_position(placed, "valid_to", runs_ix, F.lit(total))
    until = F.when(F.col("valid_to").isNull(), F.lit(total)).otherwise(F.col("pos"))
    in_blocks = placed.select("*", F.inline(aligned_blocks(F.col("first"), until, levels)))
    best = Window.partitionBy("level", "block").orderBy(*latest_first())
    kept = in_blocks.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    of_runs = runs_ix.select("run_id", "idx", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")).select(
        "run_id", "level", F.call_function("shiftright", F.col("idx"), F.col("level")).alias("block")
    )
    return recent_bounces(kept.join(of_runs, ["level", "block"]), k, ["run_id"])


def replay_metrics(
    stored: DataFrame, flat: DataFrame, runs: DataFrame, by=(), config: MonitorConfig = DEFAULT
) -> DataFrame:
    """Bounce metrics at every run: ``run_id``, ``as_of``, ``*by`` and the metric columns.

    Without ``by`` every run gives a row; with ``by`` a group gives a row at a
    run when it has a send or bounce with a non-NULL email_id at that time.
    """
    return metrics_at_runs(metric_intervals(event_versions(stored, flat), by, config), runs, by)


def metrics_at_runs(intervals: DataFrame, runs: DataFrame, by=()) -> DataFrame:
    """Bounce metrics at every run from the intervals in which each message counts."""
    by = list(by)
    present = (F.col("sent_all") + F.col("bounced_all")) > 0
    counts = covered_counts(intervals, runs, COUNT_METRICS, by=by, present=present)
    base = runs.select("run_id", "as_of")
    if by:
        joined = counts.join(base, "run_id")
    else:
        joined = base.join(counts, "run_id", "left")
    filled = joined.select(
        "run_id", "as_of", *by, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in COUNT_METRICS]
    )
    return with_rates(filled, "run_id", "as_of", *by)


def unalerted_bounces(stored: DataFrame, flat: DataFrame, runs: DataFrame, config: MonitorConfig = DEFAULT) -> DataFrame:
    """Bounced messages that no run ever counted as recent, though they bounced after the first run's window began.

    A message counts as recent in some intervals of the clock. It was reported if a run lies
    in one of them, that is, if more runs lie before its end than before its start.
    """
    first, last = runs.agg(F.min("as_of"), F.max("as_of")).first()
    landed = flat.where(F.col("landed_at") <= F.lit(last))
    intervals = metric_intervals(event_versions(stored, landed), (), config).where(F.col("metric") == "bounced_16m")
    runs_ix, total = indexed_runs(runs), F.lit(runs.count())
    placed = with_run_position(intervals, "start", runs_ix, total).withColumnRenamed("pos", "first")
    placed = with_run_position(placed, "end", runs_ix, total)
    reported = placed.where(F.when(F.col("end").isNull(), total).otherwise(F.col("pos")) > F.col("first"))
    bounces = merge_events(stored, fold_polls(landed)).where((F.col("name") == BOUNCE) & F.col("email_id").isNotNull())
    return (
        filter_trailing_window(bounces, first, config.span_recent)
        .groupBy("email_id")
        .agg(
            F.min("project_id").alias("project_id"),
            F.min("timestamp").alias("first_bounce"),
            F.max("timestamp").alias("last_bounce"),
        )
        .join(reported.select("email_id"), "email_id", "left_anti")
    )
