"""Parsing landed polls and flattening raw events, on small made-up polls."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from helpers import UTC, polls_df
from mailpulse.operators.flatten import flatten_events
from mailpulse.operators.quality import poll_event_counts, poll_quarantine, raw_event_key_inventory
from mailpulse.sources.envelopes import read_event_envelopes

# Made-up provider responses covering odd shapes: non-object elements, null
# data/contact, offsets and whole seconds, unknown keys, missing and null arrays.
POLLS = [
    (1, "2024-03-30T00:00:00", {
        "count": 3,
        "events": [
            {"id": "evt_a", "name": "email.sent", "projectId": "prj_1", "emailId": "eml_1",
             "createdAt": "2024-03-29T10:00:00.123Z",
             "data": {"from": "a@x.example", "subject": "Café & <b>", "extra": 1},
             "contact": {"email": " A@X.example "}, "state": "SENT"},
            None,
            5,
            "text",
            [1, 2],
            {"id": "evt_b", "name": "email.bounce", "emailId": "eml_1",
             "createdAt": "2024-03-29T11:00:00+01:00", "data": "not an object", "contact": None},
        ],
    }),
    (2, "2024-03-30T00:10:00", {"events": None}),
    (3, "2024-03-30T00:20:00", {"cursor": "x"}),
    (4, "2024-03-30T00:30:00", {"events": []}),
    (5, "2024-03-30T00:40:00", {"events": [
        {"id": None, "name": "email.open", "createdAt": "2024-03-29T12:00:00Z",
         "data": {"bouncedAt": "2024-03-29T12:30:00Z", "bounceType": "Permanent"}}]}),
]


def test_envelopes_keep_every_element(spark):
    rows = read_event_envelopes(polls_df(spark, POLLS)).orderBy("poll_id", "position").collect()
    assert [(r.poll_id, r.position) for r in rows] == [(1, i) for i in range(6)] + [(5, 0)]
    assert rows[1].element == "null"
    assert rows[2].element == "5"
    assert rows[3].element == '"text"'


def test_flatten_reads_objects_only(spark):
    flat = flatten_events(polls_df(spark, POLLS)).orderBy("poll_id", "position").collect()
    assert [(r.poll_id, r.position) for r in flat] == [(1, 0), (1, 5), (5, 0)]
    a, b, loose = flat
    assert a.id == "evt_a" and a.project_id == "prj_1" and a.contact_email == " A@X.example "
    assert a.data_subject == "Café & <b>"
    assert a.timestamp == a.created_at
    assert '"state"' in a.raw_json and '"extra"' in a.raw_json
    assert b.data_from is None and b.contact_email is None
    assert loose.id is None and loose.data_bounce_type == "Permanent"


def test_flatten_applies_offsets(spark):
    b = flatten_events(polls_df(spark, POLLS)).where("id = 'evt_b'").selectExpr(
        "date_format(timestamp, 'yyyy-MM-dd HH:mm:ss') AS t"
    ).first()
    assert b.t == "2024-03-29 10:00:00"
    a = flatten_events(polls_df(spark, POLLS)).where("id = 'evt_a'").selectExpr("unix_micros(created_at) AS us").first()
    expected = dt.datetime(2024, 3, 29, 10, 0, 0, 123000, tzinfo=UTC)
    assert a.us == int(expected.timestamp()) * 1_000_000 + 123000


def test_invalid_timestamp_fails(spark):
    bad = [(9, "2024-03-30T00:00:00", {"events": [{"id": "x", "createdAt": "yesterday"}]})]
    with pytest.raises((PySparkException, Py4JJavaError)):
        flatten_events(polls_df(spark, bad)).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        flatten_events(polls_df(spark, bad)).count()
    bounced = [(9, "2024-03-30T00:00:00", {"events": [{"id": "x", "data": {"bouncedAt": "2024-13-45"}}]})]
    with pytest.raises((PySparkException, Py4JJavaError)):
        flatten_events(polls_df(spark, bounced)).select("id").collect()


@pytest.mark.parametrize("text", ["10:15", "2024", "2024-03", "2024-03-29"])
def test_part_of_a_timestamp_fails(spark, text):
    polls = polls_df(spark, [(9, "2024-03-30T00:00:00", {"events": [{"id": "x", "createdAt": text}]})])
    with pytest.raises((PySparkException, Py4JJavaError)):
        flatten_events(polls).collect()


def test_whole_timestamps_pass(spark):
    texts = ["2024-03-29T10:00:00Z", "2024-03-29T11:00:00+01:00", "2024-03-29T10:00:00.000Z", "2024-03-29 10:00:00"]
    polls = polls_df(spark, [(9, "2024-03-30T00:00:00", {"events": [{"id": "x", "createdAt": t} for t in texts]})])
    assert [r.n for r in flatten_events(polls).groupBy("created_at").agg(F.count("*").alias("n")).collect()] == [4]


def test_last_value_of_a_repeated_key_counts(spark):
    polls = polls_df(spark, [(9, "2024-03-30T00:00:00", '{"events": [{"id": "a", "id": "b"}]}')])
    assert flatten_events(polls).first().id == "b"


def test_invalid_json_body_fails(spark):
    bad = [(9, "2024-03-30T00:00:00", '{"events": [')]
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_event_envelopes(polls_df(spark, bad)).collect()


def test_poll_counts_and_quarantine(spark):
    polls = polls_df(spark, POLLS)
    counts = {r.poll_id: (r.events, r.rejected) for r in poll_event_counts(polls).collect()}
    assert counts == {1: (2, 4), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (1, 0)}
    q = sorted(((r.poll_id, r.position, r.reason) for r in poll_quarantine(polls).collect()), key=repr)
    expected = [(1, 1, "not_object"), (1, 2, "not_object"), (1, 3, "not_object"), (1, 4, "not_object"),
                (2, None, "no_events"), (3, None, "no_events")]
    assert q == sorted(expected, key=repr)


def test_key_inventory_types(spark):
    inv = {(r.key_name, r.json_type): (r.events, r.known) for r in raw_event_key_inventory(polls_df(spark, POLLS)).collect()}
    assert inv[("data", "object")] == (2, True)
    assert inv[("data", "string")] == (1, True)
    assert inv[("contact", "null")] == (1, True)
    assert inv[("id", "null")] == (1, True)
    assert inv[("state", "string")] == (1, False)
