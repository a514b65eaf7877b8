"""Bounce risks, on made-up messages and on the stored table."""

import datetime as dt
import random

from pyspark.sql import functions as F

from helpers import events_df, rows_of, ts
from mailpulse.operators.risk import bounce_risks, chosen_priors, sent_messages
from mailpulse.plans import jobs

CUTOFF = ts("2024-02-01T00:00:00")
WEEK = dt.timedelta(days=7)


def history(dead_addresses):
    """Five weeks of messages to 60 addresses, of which the dead ones bounce mostly."""
    rng, rows = random.Random(3), []
    for i in range(3000):
        at = CUTOFF + dt.timedelta(minutes=rng.randrange(-28 * 1440, 7 * 1440))
        to = rng.randrange(60)
        event = dict(project_id=f"p{to % 2}", email_id=f"m{i}", contact_email=f"a{to}@x.example", timestamp=at)
        rows.append(dict(event, id=f"s{i}", name="email.sent"))
        if rng.random() < (0.9 if to < dead_addresses else 0.03):
            rows.append(dict(event, id=f"b{i}", name="email.bounce", timestamp=at + dt.timedelta(minutes=1)))
    return rows


def test_dead_addresses_are_found(spark):
    events = events_df(spark, history(6))
    assert "address" in chosen_priors(sent_messages(events), CUTOFF, WEEK)
    to = {r.email_id: int(r.contact_email[1:-10]) for r in events.where("name = 'email.sent'").collect()}
    risks = bounce_risks(events, CUTOFF).collect()
    assert len(risks) == len({r.email_id for r in risks}) > 400
    assert min(r.risk for r in risks if to[r.email_id] < 6) > 0.6
    assert max(r.risk for r in risks if to[r.email_id] >= 6) < 0.2


def test_without_a_pattern_projects_decide(spark):
    """The estimate is then the project's share, drawn towards the overall one by 20 messages."""
    rows = history(0)
    risks = {round(r.risk, 12) for r in bounce_risks(events_df(spark, rows), CUTOFF).collect()}
    learned = [r for r in rows if r["timestamp"] < CUTOFF]
    sent, bounced = ([r["project_id"] for r in learned if r["name"] == name] for name in ("email.sent", "email.bounce"))
    share = len(bounced) / len(sent)
    assert risks == {round((bounced.count(p) + 20 * share) / (sent.count(p) + 20), 12) for p in ("p0", "p1")}


def test_later_events_change_no_risk(spark):
    rows = history(6)
    known = [r for r in rows if r["timestamp"] < CUTOFF or r["name"] == "email.sent"]
    rounded = lambda rows: rows_of(bounce_risks(events_df(spark, rows), CUTOFF).withColumn("risk", F.round("risk", 9)))
    assert rounded(rows) == rounded(known)


def test_little_or_no_history(spark, data_root):
    first = dict(id="1", name="email.sent", email_id="m", timestamp=CUTOFF)
    assert [r.risk for r in bounce_risks(events_df(spark, [first]), CUTOFF).collect()] == [0.5]
    assert bounce_risks(events_df(spark, [first]).limit(0), CUTOFF).count() == 0
    risks = jobs.bounce_risk_scores(spark, f"{data_root}/odd")
    assert risks.where("risk > 0 and risk < 1").count() == risks.count() > 0
