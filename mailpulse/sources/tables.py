"""Readers of the stored Parquet tables, each with an explicit schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.schema import EVENT_SCHEMA, POLL_SCHEMA, RUN_SCHEMA, SUBSCRIPTION_SCHEMA
from mailpulse.session import ensure_utc


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    ensure_utc(spark)
    return spark.read.schema(schema).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet folder, or no rows where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_mail_events(spark: SparkSession, path: str) -> DataFrame:
    """The stored event table (fifteen columns)."""
    return _read(spark, path, EVENT_SCHEMA)


def read_poll_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed provider responses: poll_id, file_name, landed_at, body."""
    return _read(spark, path, POLL_SCHEMA)


def read_subscriptions(spark: SparkSession, path: str) -> DataFrame:
    """Alert subscriptions: who receives the alerts of which project."""
    return _read(spark, path, SUBSCRIPTION_SCHEMA)


def read_monitor_runs(spark: SparkSession, path: str) -> DataFrame:
    """Scheduled monitor runs with the clock time each one evaluates at."""
    return _read(spark, path, RUN_SCHEMA)


def latest_as_of(runs: DataFrame) -> Column:
    """The clock time of the latest run, as a scalar-subquery column.

    Keeps the value inside the query plan instead of collecting it.
    """
    return runs.select(F.max("as_of")).scalar()


class Tables:
    """The four tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    @property
    def events(self) -> DataFrame:
        return read_mail_events(self.spark, self.path("mail_events"))

    @property
    def polls(self) -> DataFrame:
        return read_poll_files(self.spark, self.path("poll_files"))

    @property
    def subscriptions(self) -> DataFrame:
        return read_subscriptions(self.spark, self.path("alert_subscriptions"))

    @property
    def runs(self) -> DataFrame:
        return read_monitor_runs(self.spark, self.path("monitor_runs"))

    @property
    def as_of(self) -> Column:
        return latest_as_of(self.runs)
