"""Alert rules, report text and fan-out on small made-up metrics and subscriptions."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from helpers import UTC, events_df, ts
from mailpulse.functions.text import percent, timestamp_text
from mailpulse.operators.alerts import alert_messages, fan_out_recipients, recipient_lists, render_reports
from mailpulse.operators.metrics import bounce_counts, recent_bounces


def test_percent_rounds_half_up(spark):
    values = [5 / 32, *(i / d for d in (3, 7, 32, 64, 200, 999) for i in range(0, d + 1, max(1, d // 13)))]
    df = spark.createDataFrame([(v,) for v in values], "r double")
    got = [r.p for r in df.select(percent(df.r).alias("p")).collect()]
    assert got == [str(Decimal(v * 100).quantize(Decimal("0.01"), ROUND_HALF_UP)) for v in values]
    assert got[0] == "15.63"


def test_timestamp_text_like_str_of_datetime(spark):
    stamps = [dt.datetime(2024, 3, 1, 8, 0, 0, tzinfo=UTC), dt.datetime(2024, 3, 1, 8, 0, 0, 5000, tzinfo=UTC), None]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp")
    got = [r.s for r in df.select(timestamp_text(df.t).alias("s")).collect()]
    assert got == [str(stamps[0]), str(stamps[1]), "None"]


def test_rules_are_strict_and_ordered(spark):
    m = spark.createDataFrame(
        [("p", 0.05, 0.0600001, 2), ("q", 0.0750001, 0.04, 0), ("r", 0.0, 0.0, 0)],
        "project_id string, rate_7d double, rate_all double, bounced_16m bigint",
    )
    got = sorted((r.project_id, r.position, r.severity, r.message) for r in alert_messages(m, ["project_id"]).collect())
    assert got == [
        ("p", 2, "CRITICAL", "CRITICAL: All-Time Bounce Rate is 6.00% (> 6.0%)"),
        ("p", 3, "INFO", "INFO: 2 bounce(s) detected in last 16 minutes."),
        ("q", 1, "CRITICAL", "CRITICAL: 7-Day Bounce Rate is 7.50% (> 7.5%)"),
    ]


def test_report_text(spark):
    as_of = dt.datetime(2024, 4, 1, tzinfo=UTC)
    rows = [
        dict(id="s1", name="email.sent", email_id="m1", timestamp=ts("2024-03-31T00:00:00")),
        dict(id="s2", name="email.sent", email_id="m2", timestamp=ts("2024-03-31T00:00:00")),
        dict(id="b1", name="email.bounce", email_id="m1", timestamp=ts("2024-03-31T23:50:00"),
             data_bounced_at=dt.datetime(2024, 3, 31, 23, 50, 0, 120000, tzinfo=UTC),
             contact_email="x@y.example", data_subject=None),
    ]
    events = events_df(spark, rows)
    metrics = bounce_counts(events, as_of)
    report = render_reports(metrics, recent_bounces(events), ()).collect()
    assert len(report) == 1
    assert report[0].body == "\n".join([
        "ACHTUNG: Email Bounce-Rate Warnung/Critical",
        "",
        "CRITICAL: 7-Day Bounce Rate is 50.00% (> 7.5%)",
        "CRITICAL: All-Time Bounce Rate is 50.00% (> 6.0%)",
        "INFO: 1 bounce(s) detected in last 16 minutes.",
        "",
        "--- Metrics ---",
        "7 Days: 50.00% (1/2)",
        "All Time: 50.00% (1/2)",
        "Recent 16min Bounces: 1",
        "",
        "--- Recent Bounces ---",
        "2024-03-31 23:50:00.120000+00:00 | x@y.example | None",
    ])
    assert report[0].alert_count == 3


def test_recipients_and_fan_out(spark):
    # Made-up subscriptions with blanks, tabs, repeats and a trailing comma.
    subs = spark.createDataFrame(
        [(1, None, " a@x.example,\tB@x.example ,,a@x.example,", "mon@x.example"), (2, "p1", None, "mon@x.example"),
         (3, "p1", "c@x.example", "other@x.example")],
        "subscription_id bigint, project_id string, recipients string, sender string",
    )
    items = [(r.subscription_id, r.item, r.recipient) for r in recipient_lists(subs).orderBy("subscription_id", "item").collect()]
    assert items == [(1, 0, "a@x.example"), (1, 1, "B@x.example"), (1, 2, "a@x.example"), (3, 0, "c@x.example")]
    reports = spark.createDataFrame([("p1", "a & b < c\nnext"), (None, "global")], "project_id string, body string")
    out = sorted((r.project_id, r.recipient, r.body, r.sender) for r in fan_out_recipients(reports, subs).collect()
                 if r.project_id)
    assert out == [("p1", "c@x.example", "a &amp; b &lt; c<br>next", "other@x.example")]
    null_group = fan_out_recipients(reports, subs).where("project_id IS NULL").count()
    assert null_group == 3
    assert fan_out_recipients(reports, subs, null_matches=False).where("project_id IS NULL").count() == 0
