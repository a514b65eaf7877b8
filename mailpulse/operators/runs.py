"""Evaluate interval-valued facts at every scheduled run without a cross product.

Replaying the monitor asks, for each run, how many distinct messages satisfy a
condition at that run's clock time ``as_of``.  Each message's condition holds
on a set of half-open intervals of the ``as_of`` axis (e.g. from the landing
of the poll that renamed an event until the next one, cut at ``timestamp +
7 days``).  After merging overlapping intervals per message, the count at a
run is the number of intervals covering its ``as_of``: a +1 at each start and
a -1 at each end, summed up to the run.  Endpoints are mapped to run positions
through an hourly grid of the run table (bounded by the schedule, not by the
data), aggregated per position, and prefix-summed per group.  The work grows
with the number of intervals, plus one row per run and group of the output.

Times are UTC microseconds (``bigint``); a NULL start means minus infinity and
a NULL end plus infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def indexed_runs(runs: DataFrame) -> DataFrame:
    """Runs with ``idx``, their 0-based position in (as_of, run_id) order."""
    w = Window.orderBy("as_of", "run_id")
    return runs.withColumn("idx", (F.row_number().over(w) - 1).cast("bigint")).withColumn(
        "as_of_us", micros(F.col("as_of"))
    )


def hour_grid(runs_ix: DataFrame) -> DataFrame:
    """One row per hour spanned by the runs: runs before the hour and as_of values in it."""
    hours = runs_ix.select(F.floor(F.col("as_of_us") / HOUR_US).cast("bigint").alias("hour"), "as_of_us")
    per_hour = hours.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("as_of_us")).alias("times")
    )
    span = hours.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi")).alias("hour"))
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    return (
        grid.join(per_hour, "hour", "left")
        .select(
            "hour",
            F.coalesce(F.sum(F.coalesce("n", F.lit(0))).over(w), F.lit(0)).cast("bigint").alias("before"),
            F.coalesce("times", F.array().cast("array<bigint>")).alias("times"),
        )
    )


def with_run_position(times: DataFrame, col: str, runs_ix: DataFrame, total: Column) -> DataFrame:
    """Add ``pos``: the number of runs with ``as_of < t`` (NULL t means minus infinity)."""
    grid = hour_grid(runs_ix)
    hour_of = F.floor(F.unix_micros("as_of") / HOUR_US).cast("bigint")
    lo, hi = runs_ix.select(F.min(hour_of), F.max(hour_of)).first()
    t = F.col(col)
    keyed = times.withColumn("hour", F.floor(t / HOUR_US).cast("bigint"))
    joined = keyed.join(grid, "hour", "left")
    in_hour = F.size(F.filter("times", lambda x: x < t))
    pos = (
        F.when(t.isNull(), F.lit(0))
        .when(F.col("hour") < lo, F.lit(0))
        .when(F.col("hour") > hi, total)
        .otherwise(F.col("before") + in_hour)
    )
    return joined.withColumn("pos", pos.cast("bigint")).drop("hour", "before", "times")


def merge_overlaps(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or touching [start, end) intervals per key (gaps and islands)."""
    neg, pos_inf = -(2**62), 2**62
    s = F.coalesce(F.col("start"), F.lit(neg))
    e = F.coalesce(F.col("end"), F.lit(pos_inf))
    iv = intervals.select(*keys, s.alias("s"), e.alias("e")).where(F.col("s") < F.col("e"))
    w = Window.partitionBy(*keys).orderBy("s", "e")
    prev_end = F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = iv.withColumn("new", F.when(prev_end.isNull() | (F.col("s") > prev_end), 1).otherwise(0))
    islands = flagged.withColumn("island", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy(*keys, "island").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    return merged.select(
        *keys,
        F.when(F.col("s") > F.lit(neg), F.col("s")).alias("start"),
        F.when(F.col("e") < F.lit(pos_inf), F.col("e")).alias("end"),
    )


def covered_counts(
    intervals: DataFrame, runs: DataFrame, metrics: list[str], by=(), present: Column | None = None
) -> DataFrame:
    """Per run (and group), how many intervals of each metric cover its ``as_of``.

    ``intervals`` has ``*by``, ``metric``, ``start``, ``end`` and must already be
    disjoint per counted item (see :func:`merge_overlaps`).  Returns ``run_id``,
    ``*by`` and one bigint column per metric; with ``by`` only rows where
    ``present`` holds are kept (default: some metric is non-zero).
    """
    by = list(by)
    runs_ix = indexed_runs(runs)
    total = runs_ix.select(F.count(F.lit(1))).scalar()
    starts = intervals.select(*by, "metric", F.col("start").alias("t"), F.lit(1).alias("d"))
    ends = intervals.where(F.col("end").isNotNull()).select(*by, "metric", F.col("end").alias("t"), F.lit(-1).alias("d"))
    deltas = starts.unionByName(ends).groupBy(*by, "metric", "t").agg(F.sum("d").alias("d"))
    placed = with_run_position(deltas, "t", runs_ix, total)
    per_pos = placed.groupBy(*by, "pos").agg(
        *[F.sum(F.when(F.col("metric") == m, F.col("d")).otherwise(0)).alias(m) for m in metrics]
    )
    w = Window.partitionBy(*by).orderBy("pos")
    running = per_pos.select(
        *by,
        "pos",
        F.lead("pos").over(w).alias("next"),
        *[F.sum(m).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(m) for m in metrics],
    )
    stop = F.least(F.coalesce(F.col("next"), total), total) - 1
    segments = running.where(F.col("pos") <= stop).select(
        *by, F.explode(F.sequence(F.col("pos"), stop)).alias("idx"), *metrics
    )
    nonzero = [F.col(m) != 0 for m in metrics]
    keep = present if present is not None else nonzero[0] if len(nonzero) == 1 else F.greatest(*nonzero)
    if by:
        segments = segments.where(keep)
    return segments.join(runs_ix.select("idx", "run_id"), "idx").select(
        "run_id", *by, *[F.col(m).cast("bigint").alias(m) for m in metrics]
    )


def aligned_blocks(first: Column, until: Column, levels: int) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... places that make up those from ``first`` up to ``until``, as (level, block)."""
    blocks = []
    for level in range(levels):
        size = 1 << level
        low, high = F.ceil(first / size).cast("bigint"), F.floor(until / size).cast("bigint")
        for odd, block in ((low, low), (high, high - 1)):
            here = (low < high) & (odd % 2 == 1)
            blocks.append(F.when(here, F.struct(F.lit(level).alias("level"), block.alias("block"))))
    return F.array_compact(F.array(*blocks))
