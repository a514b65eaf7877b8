"""Alert cooldown, repaired columns, stored daily summaries and aligned blocks, against plain Python."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from helpers import events_df, rows_of, ts
from mailpulse.operators.alerts import after_cooldown
from mailpulse.operators.rates import daily_message_sketches, rates_from_sketches
from mailpulse.operators.repair import repaired_events
from mailpulse.operators.runs import aligned_blocks
from mailpulse.sources.tables import Tables


def test_cooldown_equals_a_plain_loop(spark):
    rng = random.Random(6)
    start = ts("2024-03-01T00:00:00")
    runs = [(i, start + dt.timedelta(hours=6 * (i - i % 7 // 6))) for i in range(60)]
    alerts = [
        (run, project, rule, rng.choice(["WARNING", "WARNING", "WARNING", "CRITICAL"]), f"{run} {rule}")
        for run, _ in runs for project in ("p1", None) for rule in ("7d", "all") if rng.random() < 0.7
    ]
    times, last, expected = dict(runs), {}, []
    for run, project, rule, severity, message in sorted(alerts, key=lambda a: (times[a[0]], a[0])):
        before, state, held = last.get((project, rule), (None, None, 0))
        kind = "change" if state != severity else "reminder" if times[run] - before >= dt.timedelta(hours=24) else None
        if kind:
            expected.append((run, project, rule, severity, message, kind, held))
        last[project, rule] = (times[run], severity, 0) if kind else (before, state, held + 1)
    found = after_cooldown(
        spark.createDataFrame(alerts, "run_id bigint, project_id string, rule string, severity string, message string"),
        spark.createDataFrame(runs, "run_id bigint, as_of timestamp"),
    )
    assert {r[5] for r in expected} == {"change", "reminder"}
    assert rows_of(found.drop("as_of")) == sorted(expected, key=repr)


def test_repair_takes_only_proper_values(spark):
    """Made-up rows whose columns are older than their raw events."""
    old = dict(name="old", project_id="p0", data_subject="s0", timestamp=ts("2024-01-01T00:00:00"), created_at=ts("2024-01-01T00:00:00"))
    new = ts("2024-02-03T03:05:06")
    cases = [
        ({"name": "new", "projectId": "", "createdAt": "2024-02-03T04:05:06+01:00", "data": {"subject": " é "}}, ("new", "", " é ", new)),
        ({"name": None, "projectId": 7, "createdAt": "2024-02-03T04:05:06", "data": "text"}, ("old", "p0", "s0", old["timestamp"])),
        ({"createdAt": "2024-02-03", "data": {"subject": ["x"]}}, ("old", "p0", "s0", old["timestamp"])),
        ({"createdAt": "2024-13-03T04:05:06Z", "id": "other"}, ("old", "p0", "s0", old["timestamp"])),
        ([{"name": "new"}], ("old", "p0", "s0", old["timestamp"])),
    ]
    rows = [dict(old, id=str(i), raw_json=json.dumps(event)) for i, (event, _) in enumerate(cases)]
    rows.append(dict(old, id="5", raw_json='{"name": "new"'))
    expected = [(str(i), *values, values[-1]) for i, (_, values) in enumerate([*cases, (None, cases[-1][1])])]
    repaired = repaired_events(events_df(spark, rows))
    shown = ["id", "name", "project_id", "data_subject", "timestamp", "created_at"]
    want = spark.createDataFrame(expected, "id string, name string, project_id string, data_subject string, timestamp timestamp, created_at timestamp")
    assert rows_of(repaired.select(*shown)) == rows_of(want)
    assert rows_of(repaired_events(repaired)) == rows_of(repaired)


def test_estimates_from_daily_summaries_are_near(spark, sf_small):
    events = Tables(spark, sf_small).events.where("email_id is not null and timestamp is not null")
    days, seen = {}, {}
    for r in events.where(F.col("name").isin("email.sent", "email.bounce")).select("project_id", F.to_date("timestamp"), "name", "email_id").collect():
        days.setdefault(r[0], set()).add(r[1])
        seen.setdefault((r[0], r[2]), []).append((r[1], r[3]))
    found = {(r.project_id, r.day): r for r in rates_from_sketches(daily_message_sketches(events)).collect()}
    assert set(found) == {(p, d) for p, own in days.items() for d in own}
    near = {c: 0 for c in ("sent_7d", "bounced_7d", "sent_all", "bounced_all")}
    for (project, day), row in found.items():
        for column in near:
            name = "email.sent" if column.startswith("sent") else "email.bounce"
            first = day - dt.timedelta(days=6) if column.endswith("7d") else dt.date.min
            exact = len({m for d, m in seen.get((project, name), ()) if first <= d <= day})
            assert row[column] == 0 or exact
            near[column] += abs(row[column] - exact) <= max(1, 0.05 * exact)
        assert row.rate_7d == (row.bounced_7d / row.sent_7d if row.sent_7d else 0.0)
    assert min(near.values()) >= 0.95 * len(found)


def test_aligned_blocks_make_up_every_stretch(spark):
    pairs = [(a, b) for a in range(14) for b in range(14)]
    rows = spark.createDataFrame(pairs, "a bigint, b bigint").select("a", "b", aligned_blocks(F.col("a"), F.col("b"), 4).alias("blocks"))
    for r in rows.collect():
        places = [x for level, block in r.blocks for x in range(block << level, (block + 1) << level)]
        assert sorted(places) == [*range(r.a, r.b)]
        assert len(r.blocks) <= 6
