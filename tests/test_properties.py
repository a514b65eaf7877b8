"""Round trips and properties of the merge, the metrics and the partitioned table."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import UTC, events_df, rows_of
from mailpulse.operators.merge import merge_events
from mailpulse.operators.metrics import bounce_counts
from mailpulse.plans import jobs
from mailpulse.schema import EVENT_COLUMNS
from mailpulse.sources.tables import Tables
from mailpulse.streaming.polled import append_polls, current_table

AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)

ROW = st.fixed_dictionaries({
    "id": st.sampled_from(["a", "b", "c", "d", None]),
    "name": st.sampled_from(["email.sent", "email.bounce", "EMAIL.BOUNCE", None]),
    "email_id": st.sampled_from(["m1", "m2", "m3", None]),
    "project_id": st.sampled_from(["p1", None]),
    "timestamp": st.one_of(st.none(), st.integers(min_value=-12000, max_value=600).map(
        lambda m: AS_OF + dt.timedelta(minutes=m))),
})


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, max_size=12), st.lists(ROW, max_size=6))
def test_merging_a_unique_batch_twice_equals_once(spark, stored, batch):
    unique = {r["id"]: r for r in batch if r["id"] is not None}
    target = events_df(spark, stored)
    b = events_df(spark, list(unique.values()))
    once = merge_events(target, b)
    twice = merge_events(spark.createDataFrame(once.collect(), once.schema), b)
    assert rows_of(once) == rows_of(twice)


@settings(max_examples=10, deadline=None)
@given(st.lists(ROW, max_size=20))
def test_recent_within_week_within_all_time(spark, rows):
    m = bounce_counts(events_df(spark, rows), AS_OF).first()
    assert m.bounced_16m <= m.bounced_7d <= m.bounced_all
    assert m.sent_7d <= m.sent_all
    expected = {r["email_id"] for r in rows if r["name"] == "email.bounce" and r["email_id"]}
    assert m.bounced_all == len(expected)


def test_partitioned_table_round_trip(spark, sf_small):
    written = jobs.event_table_partitioned(spark, sf_small)
    source = Tables(spark, sf_small).events
    assert rows_of(written.select(*EVENT_COLUMNS)) == rows_of(source)
    assert written.where("event_date IS NULL").count() == source.where("timestamp IS NULL").count()


def test_replayed_batch_rewrites_same_events(spark, sf_small, tmp_path):
    t = Tables(spark, sf_small)
    for _ in range(2):
        append_polls(t.polls, str(tmp_path), 0)
        table = current_table(spark, t.events, str(tmp_path))
        assert rows_of(table) == rows_of(jobs.poll_ingest(spark, sf_small))
