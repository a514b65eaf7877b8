"""Small builders shared by the tests."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

from mailpulse.schema import EVENT_SCHEMA, POLL_SCHEMA

UTC = dt.timezone.utc
TABLES = ["mail_events", "poll_files", "alert_subscriptions", "monitor_runs"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC) if "+" not in text else dt.datetime.fromisoformat(text)


def event_row(**kw):
    row = {c.name: None for c in EVENT_SCHEMA.fields}
    row.update(kw)
    if row["raw_json"] is None:
        row["raw_json"] = json.dumps({"id": row["id"]})
    return tuple(row[c.name] for c in EVENT_SCHEMA.fields)


def events_df(spark, rows):
    return spark.createDataFrame([event_row(**r) for r in rows], EVENT_SCHEMA)


def polls_df(spark, polls):
    """``polls``: list of (poll_id, landed_at text, body dict or text)."""
    rows = [
        (pid, f"poll-{pid}.json", ts(landed), body if isinstance(body, str) else json.dumps(body))
        for pid, landed, body in polls
    ]
    return spark.createDataFrame(rows, POLL_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return v.astimezone(UTC).replace(tzinfo=None).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def duck(sf_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con


def duck_rows(con, sql):
    res = con.execute(sql)
    return [d[0] for d in res.description], sorted((tuple(norm(x) for x in r) for r in res.fetchall()), key=repr)
