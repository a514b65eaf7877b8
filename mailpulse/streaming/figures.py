"""Each message's latest send and bounce, kept current as polls stream in.

A poll can rename an event or move it to another message, so the figures of a message
follow from all events that are its own now. A micro-batch works them out anew for the
messages that its events name or named, and for no others. It finds their stored events
in two copies of the stored table, made once: one laid out in buckets of event ids, one in
buckets of messages. Only the buckets in question are read. The copies have no more than
figures and lists of bounces need: other columns read as NULL, and ``raw_json``, most of
an event, is there for bounces only, which it puts in order.

Each micro-batch appends the figures of its messages; the newest ones of a message hold.
The bounces among the events are kept in the same way, for the list of latest bounces.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailpulse.config import BOUNCE, SENT
from mailpulse.operators.merge import fold_polls, merge_events
from mailpulse.operators.metrics import latest_first
from mailpulse.schema import EVENT_COLUMNS, EVENT_SCHEMA
from mailpulse.session import reliable_checkpoint
from mailpulse.sources.tables import read_or_empty
from mailpulse.streaming.ingest import start_stream
from mailpulse.streaming.polled import append_polls, polled_events

#: Stored events in a bucket, about, and the most buckets.
BUCKET_ROWS = 100_000
MOST_BUCKETS = 4096

#: What the copy by message has: the figures of an event, and its id to find the rest.
FIGURE_COLUMNS = ["id", "name", "project_id", "email_id", "timestamp"]
#: What lists of bounces show besides. Polls can make any event a bounce.
BOUNCE_COLUMNS = ["data_subject", "data_bounced_at", "contact_email"]

EVENT_TYPES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)
FIGURES = (
    "email_id string, version bigint, "
    "projects array<struct<project_id: string, sent: boolean, bounced: boolean, last_sent: timestamp, last_bounce: timestamp>>"
)


class Touched(NamedTuple):
    """What a micro-batch is about."""

    ids: DataFrame  #: ids of its events
    messages: DataFrame  #: messages that these events belong to now or did before
    stored: DataFrame  #: stored events that may belong to these messages
    polled: DataFrame  #: polled events that may, up to this micro-batch


def figures_of(events: DataFrame) -> DataFrame:
    """One row per message: its figures in each project."""
    sent, bounced = F.col("name") == SENT, F.col("name") == BOUNCE
    return (
        events.where(F.col("name").isin(SENT, BOUNCE) & F.col("email_id").isNotNull())
        .groupBy("email_id", "project_id")
        .agg(
            F.bool_or(sent).alias("sent"),
            F.bool_or(bounced).alias("bounced"),
            F.max(F.when(sent, F.col("timestamp"))).alias("last_sent"),
            F.max(F.when(bounced, F.col("timestamp"))).alias("last_bounce"),
        )
        .groupBy("email_id")
        .agg(F.collect_list(F.struct("project_id", "sent", "bounced", "last_sent", "last_bounce")).alias("projects"))
    )


class MessageFigures:
    """The figures under ``out``, on top of the stored table ``base``."""

    def __init__(self, spark: SparkSession, base: DataFrame, out: str):
        self.spark, self.base, self.out = spark, base, out
        self.buckets = max(1, min(MOST_BUCKETS, base.count() // BUCKET_ROWS))

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def prepare(self) -> None:
        """Copy the stored table and work out its figures, unless that has been done."""
        if not read_or_empty(self.spark, f"{self.out}/figures", FIGURES).isEmpty():
            return
        messages = self.base.where(F.col("name").isin(SENT, BOUNCE) & F.col("email_id").isNotNull())
        raw_json = F.when(F.col("name") == BOUNCE, F.col("raw_json")).alias("raw_json")
        events = self.base.where(F.col("id").isNotNull()).select(*FIGURE_COLUMNS, *BOUNCE_COLUMNS, raw_json)
        for rows, key, name in ((events, "id", "by_id"), (messages.select(*FIGURE_COLUMNS), "email_id", "by_message")):
            (
                rows.withColumn("bucket", self._bucket(key))
                .hint("rebalance", "bucket")
                .write.mode("overwrite")
                .option("compression", "zstd")
                .partitionBy("bucket")
                .parquet(f"{self.out}/{name}")
            )
        bounces = self.base.where(F.col("name") == BOUNCE).select(*EVENT_COLUMNS)
        bounces.write.mode("overwrite").parquet(f"{self.out}/bounces/version=0")
        figures_of(self.base).write.mode("overwrite").parquet(f"{self.out}/figures/version=0")

    def _stored(self, name: str, keys: DataFrame, key: str) -> DataFrame:
        """Stored events with some keys; other buckets are not read."""
        wanted = [r[0] for r in keys.select(self._bucket(key)).distinct().collect()]
        rows = read_or_empty(self.spark, f"{self.out}/{name}", f"{EVENT_TYPES}, bucket int")
        return rows.where(F.col("bucket").isin(wanted)).join(keys, key, "left_semi").select(*EVENT_COLUMNS)

    def touched(self, batch_id: int) -> Touched:
        polled = polled_events(self.spark, self.out).where(F.col("batch") <= batch_id)
        new = polled.where(F.col("batch") == batch_id)
        named, loose = F.col("id").isNotNull(), F.col("id").isNull()
        ids = reliable_checkpoint(new.where(named).select("id").distinct())
        messages = reliable_checkpoint(
            self._stored("by_id", ids, "id").select("email_id")
            .unionByName(polled.join(ids, "id", "left_semi").select("email_id"))
            .unionByName(new.where(loose).select("email_id"))
            .where(F.col("email_id").isNotNull())
            .distinct()
        )
        of_messages = self._stored("by_message", messages, "email_id")
        also_polled = polled.join(messages, "email_id", "left_semi")
        related = reliable_checkpoint(
            ids.unionByName(of_messages.select("id")).unionByName(also_polled.select("id")).where(named).distinct()
        )
        stored = self._stored("by_id", related, "id").unionByName(of_messages.where(loose))
        unnamed = polled.where(loose)
        polled = (
            polled.join(related, "id", "left_semi")
            .unionByName(unnamed.join(messages, "email_id", "left_semi"))
            .unionByName(unnamed.where((F.col("batch") == batch_id) & F.col("email_id").isNull()))
        )
        return Touched(ids, messages, reliable_checkpoint(stored), reliable_checkpoint(polled))

    def update(self, touched: Touched, batch_id: int) -> None:
        """Append the figures and bounces as the micro-batch leaves them."""
        now = reliable_checkpoint(merge_events(touched.stored, fold_polls(touched.polled)))
        figures = touched.messages.join(figures_of(now), "email_id", "left").select(
            "email_id", F.coalesce("projects", F.array().cast(FIGURES.split("projects ")[1])).alias("projects")
        )
        bounces = now.join(touched.ids, "id", "left_semi").select(*EVENT_COLUMNS).unionByName(
            touched.polled.where(F.col("id").isNull() & (F.col("batch") == batch_id)).select(*EVENT_COLUMNS)
        )
        version = f"version={batch_id + 1}"
        bounces.where(F.col("name") == BOUNCE).write.mode("overwrite").parquet(f"{self.out}/bounces/{version}")
        figures.write.mode("overwrite").parquet(f"{self.out}/figures/{version}")

    def bounces_before(self, batch_id: int, k: int, without: DataFrame | None = None) -> DataFrame:
        """The ``k`` latest bounces that a micro-batch finds, but for events of some ids."""
        rows = self.spark.read.schema(f"{EVENT_TYPES}, version bigint").parquet(f"{self.out}/bounces")
        latest = (
            polled_events(self.spark, self.out)
            .where((F.col("batch") < batch_id) & F.col("id").isNotNull())
            .groupBy("id")
            .agg((F.max("batch") + 1).alias("latest"))
        )
        named = rows.where((F.col("version") <= batch_id) & F.col("id").isNotNull())
        if without is not None:
            named = named.join(without, "id", "left_anti")
        named = named.join(latest, "id", "left").where(F.coalesce("latest", F.lit(0)) == F.col("version"))
        loose = rows.where((F.col("version") <= batch_id) & F.col("id").isNull())
        both = named.select(*EVENT_COLUMNS).unionByName(loose.select(*EVENT_COLUMNS))
        return both.orderBy(*latest_first()).limit(k)


def message_figures(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """The latest send and bounce of every message and project, or as a micro-batch found them."""
    figures = spark.read.schema(FIGURES).parquet(f"{out}/figures")
    if before is not None:
        figures = figures.where(F.col("version") <= before)
    newest = figures.groupBy("email_id").agg(F.max_by("projects", "version").alias("projects"))
    return newest.select("email_id", F.inline("projects")).select(
        "project_id", "email_id", "sent", "bounced", "last_sent", "last_bounce"
    )


def stream_message_figures(
    spark: SparkSession, base: DataFrame, landing: str, out: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Keep the figures under ``out`` current as polls land; read them with :func:`message_figures`."""
    figures = MessageFigures(spark, base, out)
    figures.prepare()

    def run(polls: DataFrame, batch_id: int) -> None:
        append_polls(polls, out, batch_id)
        figures.update(figures.touched(batch_id), batch_id)

    return start_stream(spark, landing, checkpoint, run, **trigger)
