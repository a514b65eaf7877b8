"""A daily bounce-rate table kept current by recomputing only the days a batch touches.

The table is stored partitioned by ``day``.  A batch of polls changes the
counts of the days of (a) stored rows whose name or email_id it changes (their
timestamp is kept) and (b) the rows it inserts.  Only the rows of those days are
merged and recomputed, and written with dynamic partition overwrite; a day left without sends or bounces is written as a marker row
(``present`` false) so that rerunning the same update gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.operators.merge import merge_insert_new, merge_update_matched
from mailpulse.operators.rates import daily_bounce_rates
from mailpulse.session import reliable_checkpoint


def _store(rates: DataFrame, path: str, mode: str) -> None:
    (
        rates.repartition("day")
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def write_daily_rates(events: DataFrame, path: str) -> None:
    """Write the full daily table of ``events``."""
    _store(daily_bounce_rates(events).withColumn("present", F.lit(True)), path, "errorifexists")


def touched_days(target: DataFrame, batch: DataFrame) -> DataFrame:
    """UTC days whose counts a folded batch can change."""
    new = batch.select("id", F.col("name").alias("new_name"), F.col("email_id").alias("new_email_id"))
    same = F.col("name").eqNullSafe(F.col("new_name")) & F.col("email_id").eqNullSafe(F.col("new_email_id"))
    updated = target.join(new, "id").where(~same).select("timestamp")
    inserted = merge_insert_new(target, batch).select("timestamp")
    return (
        updated.unionByName(inserted)
        .where(F.col("timestamp").isNotNull())
        .select(F.to_date("timestamp").alias("day"))
        .distinct()
    )


def update_daily_rates(target: DataFrame, batch: DataFrame, path: str) -> None:
    """Apply a folded batch to the daily table at ``path``, rewriting only touched days.

    Where ``target`` has its partition column ``event_date``, only touched partitions are read.
    """
    days = reliable_checkpoint(touched_days(target, batch))
    day = F.col("event_date") if "event_date" in target.columns else F.to_date("timestamp")
    stored = target.withColumn("day", day).join(days, "day", "left_semi")
    merged = merge_update_matched(stored, batch).unionByName(merge_insert_new(target, batch))
    recomputed = daily_bounce_rates(merged).withColumn("present", F.lit(True))
    markers = days.join(recomputed.select("day"), "day", "left_anti").select(
        "day",
        F.lit(0).cast("bigint").alias("sent"),
        F.lit(0).cast("bigint").alias("bounced"),
        F.lit(0.0).alias("rate"),
        F.lit(False).alias("present"),
    )
    _store(recomputed.unionByName(markers), path, "overwrite")


def read_daily_rates(spark: SparkSession, path: str) -> DataFrame:
    """The current daily table: day, sent, bounced, rate."""
    return spark.read.parquet(path).where("present").select("day", "sent", "bounced", "rate")
