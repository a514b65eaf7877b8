"""Change log, typed batches, raw responses and approximate figures."""

import json
import math

from pyspark.sql import functions as F

from helpers import events_df, polls_df, rows_of, ts
from mailpulse.config import BOUNCE, SENT
from mailpulse.operators import rates
from mailpulse.operators.flatten import flatten_events, unnest_event_batch
from mailpulse.operators.merge import merge_change_log
from mailpulse.schema import EVENT_COLUMNS
from mailpulse.sources.envelopes import read_responses
from mailpulse.sources.tables import Tables
from mailpulse.streaming import ingest, polled


def test_change_log_has_changed_rows_once(spark):
    same = dict(id="same", name=SENT, email_id="m1")
    renamed = dict(id="renamed", name=SENT, email_id="m2")
    stored = events_df(spark, [same, renamed, renamed, dict(id=None, name=SENT)])
    batch = events_df(spark, [same, dict(id="renamed", name=BOUNCE), dict(id="new", name=SENT), dict(id=None, name=BOUNCE)])
    found = merge_change_log(stored, batch).collect()
    assert [(r.id, r.old_name, r.new_name, r.old_email_id, r.new_email_id) for r in found] == [
        ("renamed", SENT, BOUNCE, "m2", None)
    ]


def test_unnested_batches_keep_repeats_and_nulls(spark):
    # Made-up events, one of them in two batches.
    event = dict(id="a", name=SENT, timestamp=ts("2024-03-29T00:00:00"))
    rows = events_df(spark, [event, event, dict(id=None)])
    batches = rows.agg(F.collect_list(F.struct(*EVENT_COLUMNS)).alias("events")).select(F.lit(1).alias("batch"), "events")
    empty = batches.select("batch", F.slice("events", 1, 0).alias("events"))
    assert rows_of(unnest_event_batch(batches.unionByName(empty), "events")) == rows_of(rows)
    assert unnest_event_batch(batches, "events", "batch").columns == ["batch", *EVENT_COLUMNS]


def test_raw_responses_are_polls(spark, tmp_path):
    # Made-up response bodies, one of them over several lines.
    bodies = [{"events": [{"id": "a", "name": SENT}]}, {"events": None}]
    for i, body in enumerate(bodies):
        (tmp_path / f"response-{i}.json").write_text(json.dumps(body, indent=2 * i or None))
    polls = read_responses(spark.read, str(tmp_path))
    assert polls.schema.names == polls_df(spark, []).schema.names
    assert sorted(r.file_name for r in polls.collect()) == ["response-0.json", "response-1.json"]
    assert [r.id for r in flatten_events(polls).collect()] == ["a"]
    base, store = events_df(spark, []), f"{tmp_path}/store"
    ingest.stream_ingest(spark, f"{tmp_path}/*.json", store, f"{tmp_path}/progress").awaitTermination()
    assert [r.id for r in polled.current_table(spark, base, store).collect()] == ["a"]


def test_approximate_counts_are_near(spark, sf_small):
    events = Tables(spark, sf_small).events
    exact = {
        (r.project_id, r.day): r
        for r in events.where("email_id is not null and timestamp is not null")
        .where(F.col("name").isin(SENT, BOUNCE))
        .groupBy("project_id", F.to_date("timestamp").alias("day"))
        .agg(*[F.count_distinct(F.when(F.col("name") == n, F.col("email_id"))).alias(c) for c, n in (("sent", SENT), ("bounced", BOUNCE))])
        .collect()
    }
    found = rates.approx_distinct_emails_by_project(events).collect()
    assert {(r.project_id, r.day) for r in found} == set(exact)
    for r in found:
        true = exact[r.project_id, r.day]
        assert abs(r.sent - true.sent) <= max(1, 0.05 * true.sent)
        assert abs(r.bounced - true.bounced) <= max(1, 0.05 * true.bounced)


def test_approximate_quantiles_are_near(spark, sf_small):
    events = Tables(spark, sf_small).events
    delays = {}
    for r in rates.send_bounce_delays(events).collect():
        delays.setdefault(r.project_id, []).append(r.delay_s)
    found = rates.approx_bounce_delay_quantiles(events).collect()
    assert {r.project_id: r.pairs for r in found} == {p: len(v) for p, v in delays.items()}
    for r in found:
        values = sorted(delays[r.project_id])
        for q, value in ((0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)):
            at = math.ceil(q * len(values)) - 1
            assert values[max(at - 1, 0)] <= value <= values[min(at + 1, len(values) - 1)]
