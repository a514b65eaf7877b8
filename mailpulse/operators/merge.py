"""Upsert of event batches into the event table, keyed on the event ``id``.

A matched id has its six mutable columns overwritten (NULL included) and keeps
the rest; an unmatched or NULL id is inserted.  The merge is written as a left
join (updates) plus an anti join (inserts) instead of a full outer join: the
left join can broadcast a small batch, and the anti join reads only the table's
``id`` column.  Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.schema import EVENT_COLUMNS, KEPT_COLUMNS, UPDATED_COLUMNS

POLL_ORDER = ("landed_at", "poll_id", "position")
#: Rows of one date that go to the same task, about.
PART_ROWS = 100_000


def fold_polls(flat: DataFrame, order: tuple[str, ...] = POLL_ORDER) -> DataFrame:
    """Reduce overlapping polls to one batch with the effect of merging them in order.

    Per non-NULL id, the kept columns come from its first event and the mutable
    ones from its last (by ``order``), NULLs included.  NULL-id events pass
    through unchanged, since each of them is inserted.
    """
    key = F.struct(*order)
    keyed = (
        flat.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.min_by(F.struct(*KEPT_COLUMNS), key).alias("first"),
            F.max_by(F.struct(*UPDATED_COLUMNS), key).alias("last"),
        )
        .select(
            "id",
            *[F.col(f"first.{c}").alias(c) for c in KEPT_COLUMNS],
            *[F.col(f"last.{c}").alias(c) for c in UPDATED_COLUMNS],
        )
        .select(*EVENT_COLUMNS)
    )
    loose = flat.where(F.col("id").isNull()).select(*EVENT_COLUMNS)
    return keyed.unionByName(loose)


def _apply_updates(target: DataFrame, updates: DataFrame, guard=None) -> DataFrame:
    """Overwrite the mutable columns of target rows whose id matches ``updates``.

    Rows without an id match nothing and pass by the join, where they would meet in one task.
    """
    loose = target.where(F.col("id").isNull()).select(*EVENT_COLUMNS)
    joined = target.where(F.col("id").isNotNull()).join(updates, on="id", how="left")
    matched = F.col("_matched")
    if guard is not None:
        # A filter, not a column, so that it runs even when columns are pruned.
        error = F.raise_error(F.concat(F.lit("merge cardinality violation: batch carries stored id twice: "), F.col("id")))
        joined = joined.where(F.when(matched & guard, error).otherwise(F.lit(True)))
    cols = []
    for c in EVENT_COLUMNS:
        if c in UPDATED_COLUMNS:
            cols.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols).unionByName(loose)


def merge_update_matched(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Every target row, with the mutable columns of matched ids overwritten.

    ``batch`` must hold each non-NULL id at most once (see :func:`fold_polls`).
    """
    updates = batch.where(F.col("id").isNotNull()).select(
        "id", *[F.col(c).alias(f"_new_{c}") for c in UPDATED_COLUMNS], F.lit(True).alias("_matched")
    )
    return _apply_updates(target, updates)


def merge_insert_new(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows whose id is NULL or not stored: the rows a merge inserts."""
    stored = target.select("id").where(F.col("id").isNotNull())
    return batch.join(stored, on="id", how="left_anti").select(*EVENT_COLUMNS)


def merge_events(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a de-duplicated batch into the table: updates plus inserts."""
    return merge_update_matched(target, batch).unionByName(merge_insert_new(target, batch))


def merge_within_dates(target: DataFrame, batch: DataFrame) -> DataFrame:
    """:func:`merge_events` with its rows dealt out by ``event_date``, which is added, for writing.

    An update leaves a row's timestamp as it is. Once each update knows the dates of its stored
    rows, whole rows move only once, to the task of their date. Large dates get several tasks.
    """
    date = F.to_date("timestamp")
    named = F.col("id").isNotNull()
    known = target.where(named).select("id", date.alias("known_date")).distinct().withColumn("is_update", F.lit(True))
    is_update = F.coalesce("is_update", F.lit(False))
    met = batch.where(named).join(known, "id", "left").select(
        *EVENT_COLUMNS, F.when(is_update, F.col("known_date")).otherwise(date).alias("event_date"), is_update.alias("is_update")
    )
    others = target.select(*EVENT_COLUMNS).unionByName(batch.where(~named).select(*EVENT_COLUMNS))
    rows = met.unionByName(others.select("*", date.alias("event_date"), F.lit(False).alias("is_update")))

    large = (
        target.select("timestamp").unionByName(batch.select("timestamp"))
        .groupBy(date.alias("large_date"))
        .agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
        .where("parts > 1")
    )
    # Rows without an id match nothing, so they need not meet.
    key = F.when(named, F.xxhash64("id")).otherwise(F.xxhash64(*EVENT_COLUMNS))
    dealt = (
        rows.join(F.broadcast(large), F.col("event_date").eqNullSafe(F.col("large_date")), "left")
        .withColumn("part", F.pmod(key, F.coalesce("parts", F.lit(1))))
        .drop("large_date", "parts")
        .repartition("event_date", "part")
    )
    same_id = Window.partitionBy("event_date", "part", key, "id")
    update = F.first(F.when(F.col("is_update"), F.struct(*UPDATED_COLUMNS)), ignorenulls=True).over(same_id)
    new = {c: F.when(F.col("update").isNotNull(), F.col(f"update.{c}")).otherwise(F.col(c)) for c in UPDATED_COLUMNS}
    merged = dealt.withColumn("update", update).where(~F.col("is_update"))
    return merged.select(*(new.get(c, F.col(c)).alias(c) for c in EVENT_COLUMNS), "event_date")


def merge_poll_strict(target: DataFrame, flat: DataFrame) -> DataFrame:
    """Merge one poll's events without folding them first.

    Like a SQL ``MERGE``: a new id repeated in the batch is inserted once per
    occurrence, and a stored id that the batch carries twice fails the job.
    """
    order = F.col("position") if "position" in flat.columns else F.lit(0)
    counts = (
        flat.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max_by(F.struct(*UPDATED_COLUMNS), order).alias("_u"))
        .select(
            "id",
            "_n",
            *[F.col(f"_u.{c}").alias(f"_new_{c}") for c in UPDATED_COLUMNS],
            F.lit(True).alias("_matched"),
        )
    )
    updated = _apply_updates(target, counts, guard=F.col("_n") > 1)
    return updated.unionByName(merge_insert_new(target, flat.select(*EVENT_COLUMNS)))


def merge_change_log(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Distinct stored rows whose name, email_id or bounce fields a batch changes.

    Only rows whose id the batch touches are compared, so the distinct runs
    over the touched rows, not over the whole table.
    """
    new = batch.where(F.col("id").isNotNull()).select(
        "id",
        *[F.col(c).alias(f"_new_{c}") for c in ("name", "email_id", "data_bounce_type", "data_bounced_at")],
    )
    touched = target.join(new, on="id", how="inner")
    changed = (
        ~F.col("name").eqNullSafe(F.col("_new_name"))
        | ~F.col("email_id").eqNullSafe(F.col("_new_email_id"))
        | ~F.col("data_bounce_type").eqNullSafe(F.col("_new_data_bounce_type"))
        | ~F.col("data_bounced_at").eqNullSafe(F.col("_new_data_bounced_at"))
    )
    return (
        touched.where(changed)
        .dropDuplicates(EVENT_COLUMNS)
        .select(
            "id",
            F.col("name").alias("old_name"),
            F.col("_new_name").alias("new_name"),
            F.col("email_id").alias("old_email_id"),
            F.col("_new_email_id").alias("new_email_id"),
            F.col("data_bounce_type").alias("old_bounce_type"),
            F.col("_new_data_bounce_type").alias("new_bounce_type"),
            F.col("data_bounced_at").alias("old_bounced_at"),
            F.col("_new_data_bounced_at").alias("new_bounced_at"),
        )
    )


def latest_poll(polls: DataFrame) -> DataFrame:
    """The poll with the largest ``landed_at`` (then largest ``poll_id``)."""
    last = polls.select(F.max_by("poll_id", F.struct("landed_at", "poll_id"))).scalar()
    return polls.where(F.col("poll_id") == last)
