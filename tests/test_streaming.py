"""Streaming jobs equal their batch counterparts and survive restarts."""

import os
import random
import tempfile

from pyspark.sql import functions as F

from helpers import events_df, norm, polls_df, rows_of, ts
from mailpulse.operators.metrics import recent_bounces
from mailpulse.streaming import dedup, figures, monitor, polled, windows

STORED = [dict(id="e1", name="email.sent", project_id="p1", email_id="m1", timestamp=ts("2024-03-29T00:00:00"))]


def made_up_polls():
    """Overlapping, repeated and late events across four polls (made up for the test)."""
    return [
        (1, "2024-03-30T00:00:00", {"events": [
            {"id": "e1", "name": "email.bounce", "emailId": "m1", "createdAt": "2024-03-29T00:00:00Z"},
            {"id": "n1", "name": "email.sent", "projectId": "p1", "emailId": "m2", "createdAt": "2024-03-29T01:00:00Z"},
        ]}),
        (2, "2024-03-30T00:15:00", {"events": [
            {"id": "n1", "name": "email.bounce", "projectId": "p9", "emailId": "m2", "createdAt": "2024-03-29T01:05:00Z"},
            {"id": None, "name": "email.bounce", "emailId": "m3", "createdAt": "2024-03-29T01:06:00Z"},
        ]}),
        (3, "2024-03-30T00:30:00", {"events": None}),
        (4, "2024-03-30T00:45:00", {"events": [
            {"id": "n2", "name": "email.bounce", "projectId": "p1", "emailId": "m4", "createdAt": "2024-03-28T23:59:00Z"},
            {"id": "n1", "name": "email.bounce", "projectId": "p9", "emailId": "m2", "createdAt": "2024-03-29T01:05:00Z"},
        ]}),
    ]


def land(spark, folder, polls):
    for p in polls:
        path = os.path.join(folder, f"poll-{p[0]:04d}")
        polls_df(spark, [p]).coalesce(1).write.parquet(path + ".tmp")
        part = [f for f in os.listdir(path + ".tmp") if f.endswith(".parquet")][0]
        os.rename(os.path.join(path + ".tmp", part), path + ".parquet")
        stamp = ts(p[1]).timestamp()
        os.utime(path + ".parquet", (stamp, stamp))


def random_polls(seed, n):
    """Made-up polls whose events repeat, change their names and messages, and lack ids."""
    rng = random.Random(seed)
    polls = []
    for i in range(n):
        events = [
            {
                "id": rng.choice([*"abcdefgh", None]), "projectId": rng.choice(["p1", "p2", None]),
                "name": rng.choice(["email.sent", "email.bounce", "email.delivery"]),
                "emailId": rng.choice(["m1", "m2", "m3", "m4", None]),
                "createdAt": f"2024-03-{rng.randint(20, 29)}T00:{rng.randint(10, 59)}:00Z",
                "contact": {"email": f"x{rng.randint(0, 99)}@made.example"},
            }
            for _ in range(rng.randint(0, 5))
        ]
        polls.append((i, f"2024-03-30T0{i // 4}:{15 * (i % 4):02d}:00", {"events": events}))
    return polls


def stored_events():
    """Made-up stored rows, some ids twice, on which the random polls fall."""
    rng = random.Random(1)
    return [
        dict(id=rng.choice([*"abcdxyz", None]), name=rng.choice(["email.sent", "email.bounce", "email.open"]),
             project_id=rng.choice(["p1", "p3", None]), email_id=rng.choice(["m1", "m2", "m5", None]),
             timestamp=rng.choice([None, ts(f"2024-03-{rng.randint(10, 30)}T00:00:00")]), contact_email=f"s{i}")
        for i in range(30)
    ]


def test_merge_log_equals_polls_merged_one_by_one(spark, tmp_path):
    base, polls, out = events_df(spark, stored_events()), random_polls(4, 9), str(tmp_path)
    for batch, some in enumerate((polls[:1], polls[1:6], polls[6:])):
        polled.append_polls(polls_df(spark, some), out, batch)
    ids, expected = [r["id"] for r in stored_events()], []
    for poll, landed, body in polls:
        found = [e["id"] for e in body["events"]]
        named = set(found) - {None}
        matched = sum(i in named for i in ids)
        new = [*(named - set(ids)), *[None] * found.count(None)]
        ids += new
        expected.append((poll, len(found), len(new), matched, len(ids)))
    log = polled.merge_log(spark, base, out).drop("landed_at")
    assert rows_of(log) == sorted(expected, key=repr)
    assert polled.current_table(spark, base, out).count() == len(ids)


def plain_figures(table):
    figures = {}
    for r in table.collect():
        if r.email_id is not None and r.name in ("email.sent", "email.bounce"):
            own = figures.setdefault((r.project_id, r.email_id), {"email.sent": [], "email.bounce": []})
            own[r.name].append(r.timestamp)

    def latest(times):
        return max((t for t in times if t), default=None)

    return sorted(
        (norm((*key, bool(f["email.sent"]), bool(f["email.bounce"]), latest(f["email.sent"]), latest(f["email.bounce"])))
         for key, f in figures.items()), key=repr,
    )


def test_copies_of_the_stored_table_hold_the_texts_of_bounces_only(spark, tmp_path):
    figures.MessageFigures(spark, events_df(spark, stored_events()), str(tmp_path)).prepare()
    copy = spark.read.parquet(f"{tmp_path}/by_id")
    assert copy.where((F.col("name") == "email.bounce") != F.col("raw_json").isNotNull()).count() == 0
    assert copy.where("raw_json is not null").count() > 0
    assert "raw_json" not in spark.read.parquet(f"{tmp_path}/by_message").columns


def test_windows_go_when_their_bounces_do(spark, tmp_path):
    event = {"id": "a", "name": "email.bounce", "emailId": "m", "createdAt": "2024-03-29T01:00:00Z"}
    for batch, name in enumerate(["email.bounce", "email.delivery"]):
        polls = polls_df(spark, [(batch, f"2024-03-30T0{batch}:00:00", {"events": [event | {"name": name}]})])
        polled.append_polls(polls, str(tmp_path), batch)
        windows.update_windows(spark, str(tmp_path), batch)
        assert windows.latest_windows(spark, str(tmp_path)).count() == 1 - batch


def test_stream_dedup_keeps_first_sighting(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, landing, made_up_polls())
    out = os.path.join(scratch, "out")
    dedup.stream_event_dedup(spark, landing, out, os.path.join(scratch, "ckpt"), max_files_per_trigger=1).awaitTermination()
    got = sorted((r.id or "", r.poll_id, r.position) for r in spark.read.parquet(out).collect())
    assert got == [("", 2, 1), ("e1", 1, 0), ("n1", 1, 1), ("n2", 4, 0)]


def test_stream_windows_follow_updates(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, landing, made_up_polls())
    out = os.path.join(scratch, "out")
    windows.stream_bounce_windows(spark, landing, out, os.path.join(scratch, "ckpt"), max_files_per_trigger=1).awaitTermination()
    got = sorted(
        ((r.project_id or ""), r.window_start.strftime("%d %H:%M"), r.bounced)
        for r in windows.latest_windows(spark, out).collect()
    )
    # n1 became a bounce of p1 (kept project) at 01:00; the NULL-id bounce is its own row.
    assert got == [("", "29 00:00", 1), ("", "29 01:00", 1), ("p1", "28 23:45", 1), ("p1", "29 01:00", 1)]


def test_stream_monitor_outbox_empty_when_no_run_alerts(spark):
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, landing, [made_up_polls()[2]])
    # One run before the only poll lands: it sees the stored send and no bounce.
    runs = spark.createDataFrame([(0, ts("2024-03-29T12:00:00"), ts("2024-03-29T12:00:00"))],
                                 "run_id bigint, scheduled_for timestamp, as_of timestamp")
    # Made-up subscription of a global recipient.
    subs = spark.createDataFrame([(1, None, "a@x.example", "mon@x.example")],
                                 "subscription_id bigint, project_id string, recipients string, sender string")
    out = os.path.join(scratch, "out")
    monitor.stream_monitor(spark, events_df(spark, STORED), landing, runs, subs, out,
                           os.path.join(scratch, "ckpt")).awaitTermination()
    monitor.finish_runs(spark, events_df(spark, STORED), runs, subs, out)
    assert rows_of(monitor.monitor_results(spark, out).select("run_id", "sent_all", "alerted")) == [(0, 1, False)]
    assert monitor.monitor_outbox(spark, out).count() == 0
