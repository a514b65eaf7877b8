"""Distributed exact selection and sessionization against brute force on built rows."""

import datetime as dt
import math
import random

from helpers import UTC, events_df, norm
from mailpulse.operators.engagement import contact_engagement_sessions, engagement_funnel
from mailpulse.operators.rates import percentile_of_counts, value_counts


def test_exact_percentile_matches_sorting(spark):
    rng = random.Random(7)
    # One hot group holding most rows, a NULL group, and small groups with ties.
    rows = [("hot", float(rng.randint(0, 500))) for _ in range(3000)]
    rows += [(None, float(v)) for v in (5, 1, 3, 3)]
    rows += [("tiny", 2.0), ("pair", 9.0), ("pair", 1.0)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(5)
    counts = value_counts(df, ["k"], "v")
    for q in (0.5, 0.9, 0.99):
        got = {r.k: r.v for r in percentile_of_counts(counts, ["k"], "v", q).collect()}
        expected = {}
        for key in {k for k, _ in rows}:
            values = sorted(v for k, v in rows if k == key)
            expected[key] = values[math.ceil(q * len(values)) - 1]
        assert got == expected


def brute_sessions(rows, gap):
    out = []
    by_contact = {}
    for r in rows:
        by_contact.setdefault(r["contact_id"], []).append(r)
    for contact, evs in by_contact.items():
        evs.sort(key=lambda r: r["timestamp"])
        current = [evs[0]]
        for e in evs[1:]:
            if e["timestamp"] - current[-1]["timestamp"] > gap:
                out.append((contact, current))
                current = [e]
            else:
                current.append(e)
        out.append((contact, current))
    return sorted(
        (c, s[0]["timestamp"], s[-1]["timestamp"] + gap, len(s), len({e["email_id"] for e in s if e["email_id"]}),
         sum(e["name"] == "email.click" for e in s))
        for c, s in out
    )


def test_sessions_match_brute_force_across_days(spark):
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1, 23, 0, tzinfo=UTC)
    rows = []
    for i in range(400):
        contact = "hot" if i % 4 else f"c{i % 7}"
        t = start + dt.timedelta(minutes=rng.choice([0, 5, 29, 30, 31, 45, 90]) * (i // 4))
        rows.append(dict(id=f"e{i}", name=rng.choice(["email.open", "email.click"]), contact_id=contact,
                         email_id=rng.choice(["m1", "m2", None]), timestamp=t, raw_json=f'{{"i": {i}}}'))
    got = sorted(
        norm((r.contact_id, r.session_start, r.session_end, r.events, r.messages, r.clicks))
        for r in contact_engagement_sessions(events_df(spark, rows)).collect()
    )
    assert got == sorted(norm(s) for s in brute_sessions(rows, dt.timedelta(minutes=30)))


def test_funnel_has_projects_whose_sends_have_no_message(spark):
    rows = [
        dict(id="1", name="email.sent", project_id="p1"),
        dict(id="2", name="email.open", project_id="p1", email_id="m1"),
        dict(id="3", name="email.open", project_id="p2", email_id="m2"),
    ]
    found = engagement_funnel(events_df(spark, rows)).collect()
    assert [(r.project_id, r.sent, r.opened, r.open_rate) for r in found] == [("p1", 0, 1, 0.0)]
