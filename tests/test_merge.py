"""Merge semantics on small made-up tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from helpers import events_df, polls_df, rows_of, ts
from mailpulse.operators.flatten import flatten_events
from mailpulse.operators import merge
from mailpulse.operators.merge import fold_polls, merge_events, merge_insert_new, merge_poll_strict, merge_update_matched
from mailpulse.schema import EVENT_COLUMNS

STORED = [
    dict(id="e1", name="email.sent", project_id="p1", email_id="m1", timestamp=ts("2024-03-01T00:00:00"),
         data_bounce_type=None, raw_json='{"id": "e1"}'),
    dict(id="e1", name="email.sent", project_id="p1", email_id="m1", timestamp=ts("2024-03-01T00:00:00"),
         raw_json='{"id": "e1"}'),
    dict(id="e2", name="email.delivery", project_id="p2", email_id="m2", timestamp=ts("2024-03-02T00:00:00")),
    dict(id=None, name="email.open", project_id="p3"),
]


def poll(pid, landed, events):
    return (pid, landed, {"events": events})


def test_update_overwrites_mutable_columns_with_nulls(spark):
    target = events_df(spark, STORED)
    batch = events_df(spark, [dict(id="e1", name="email.bounce", project_id="other", email_id=None,
                                   data_bounce_type="Permanent", raw_json='{"id": "e1", "v": 2}')])
    out = merge_update_matched(target, batch).where("id = 'e1'").collect()
    assert len(out) == 2
    for r in out:
        assert r.name == "email.bounce" and r.email_id is None and r.data_bounce_type == "Permanent"
        assert r.project_id == "p1"


def test_insert_new_keeps_null_ids(spark):
    target = events_df(spark, STORED)
    batch = events_df(spark, [dict(id="e1"), dict(id="e9"), dict(id=None, name="x")])
    ids = sorted((r.id or "") for r in merge_insert_new(target, batch).collect())
    assert ids == ["", "e9"]


def test_merge_within_dates_moves_whole_rows_once(spark, monkeypatch):
    monkeypatch.setattr(merge, "PART_ROWS", 3)
    # Made-up rows: an id on two dates, without a timestamp or often on one date; updates name other dates.
    days = [ts("2024-03-01T00:00:00"), ts("2024-03-02T23:00:00"), None]
    target = events_df(spark, [
        *STORED, *(dict(id="e3", name="email.open", timestamp=t, contact_email="kept") for t in days),
        *(dict(id=f"h{i % 9}", name="email.sent", timestamp=days[1]) for i in range(20)),
    ])
    batch = events_df(spark, [
        *(dict(id=i, name="email.bounce", timestamp=ts("2024-03-09T00:00:00"), contact_email="new") for i in ("e1", "e3", "h4", "n1")),
        dict(id="h5", name=None), dict(id="n2", name="email.sent"), *[dict(id=None, name="email.bounce")] * 2,
    ])
    merged = merge.merge_within_dates(target, batch)
    assert rows_of(merged.drop("event_date")) == rows_of(merge_events(target, batch))
    assert merged.where("event_date is distinct from to_date(timestamp)").count() == 0
    monkeypatch.setattr(merge, "PART_ROWS", 100)
    rows = [r.id for r in spark.range(30).select(F.format_string("i%d", "id").alias("id")).collect()]
    stored = events_df(spark, [dict(id=i, timestamp=days[0]) for i in rows]).repartition(4)
    places = merge.merge_within_dates(stored, batch).where("event_date = '2024-03-01'").select(F.spark_partition_id())
    assert places.distinct().count() == 1


def test_fold_keeps_first_kept_and_last_mutable(spark):
    polls = polls_df(spark, [
        poll(1, "2024-03-30T00:00:00", [{"id": "n1", "name": "email.sent", "projectId": "pA", "emailId": "m5",
                                          "createdAt": "2024-03-29T00:00:00Z"}]),
        poll(2, "2024-03-30T01:00:00", [{"id": "n1", "name": "email.bounce", "projectId": "pB",
                                          "createdAt": "2024-03-29T05:00:00Z"}]),
    ])
    folded = fold_polls(flatten_events(polls, "landed_at")).collect()
    assert len(folded) == 1
    r = folded[0]
    assert r.project_id == "pA" and r.name == "email.bounce" and r.email_id is None


def test_strict_merge_fails_on_repeated_stored_id(spark):
    target = events_df(spark, STORED)
    polls = polls_df(spark, [poll(1, "2024-03-30T00:00:00", [{"id": "e2", "name": "a"}, {"id": "e2", "name": "b"}])])
    with pytest.raises((PySparkException, Py4JJavaError)):
        merge_poll_strict(target, flatten_events(polls)).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        merge_poll_strict(target, flatten_events(polls)).count()


def test_strict_merge_inserts_repeated_new_ids(spark):
    target = events_df(spark, STORED)
    polls = polls_df(spark, [poll(1, "2024-03-30T00:00:00", [{"id": "z"}, {"id": "z"}, {"id": "e2", "name": "n"}])])
    out = merge_poll_strict(target, flatten_events(polls))
    assert out.where("id = 'z'").count() == 2
    assert out.where("id = 'e2'").first().name == "n"
    assert out.count() == len(STORED) + 2


def test_empty_batch_changes_nothing(spark):
    target = events_df(spark, STORED)
    empty = target.limit(0)
    assert rows_of(merge_events(target, empty)) == rows_of(target)


EVENT = st.fixed_dictionaries({
    "id": st.sampled_from(["a", "b", "c", None]),
    "name": st.sampled_from(["email.sent", "email.bounce", None]),
    "emailId": st.sampled_from(["m1", "m2", None]),
    "projectId": st.sampled_from(["p1", "p2"]),
})


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(EVENT, max_size=4), min_size=1, max_size=3))
def test_fold_equals_merging_polls_in_order(spark, batches):
    """Folding all polls at once equals merging them one at a time."""
    target = events_df(spark, [dict(id="a", name="email.sent", project_id="p0", email_id="m0")])
    polls = [poll(i + 1, f"2024-03-30T0{i}:00:00", evs) for i, evs in enumerate(batches)]
    once = merge_events(target, fold_polls(flatten_events(polls_df(spark, polls), "landed_at")))
    step = target
    for p in polls:
        step = merge_events(step, fold_polls(flatten_events(polls_df(spark, [p]), "landed_at")))
        step = spark.createDataFrame(step.collect(), step.schema)
    assert rows_of(once.select(*EVENT_COLUMNS)) == rows_of(step.select(*EVENT_COLUMNS))
