"""Daily digests of made-up alerts."""

from helpers import ts
from mailpulse.operators.digest import daily_alerts, digest_messages
from mailpulse.schema import SUBSCRIPTION_SCHEMA

ALERTS = "run_id bigint, project_id string, rule string, severity string, message string"


def test_one_message_per_day_and_recipient(spark):
    runs = spark.createDataFrame(
        [(1, ts("2024-01-01T08:00:00")), (2, ts("2024-01-01T23:59:59")), (3, ts("2024-01-02T00:00:00"))], "run_id bigint, as_of timestamp"
    )
    total = spark.createDataFrame([(1, "7d", "WARNING", "total & first"), (3, "7d", "WARNING", "total third")], "run_id bigint, rule string, severity string, message string")
    projects = spark.createDataFrame(
        [(1, "p", "all", "CRITICAL", "p first"), (2, "p", "all", "WARNING", "p second"), (2, None, "all", "WARNING", "nobody's")], ALERTS
    )
    subscriptions = spark.createDataFrame(
        [(1, "p", "A@x.example, a@x.example", "s2"), (2, "p", "a@X.example", "s1"), (3, None, "a@x.example,b@x.example", "s3")], SUBSCRIPTION_SCHEMA
    )
    alerts = daily_alerts(total, projects, runs, subscriptions)
    found = {(r.day.day, r.recipient[0], r.project_id, r.rule): (r.severity, r.runs, r.message) for r in alerts.collect()}
    assert alerts.count() == len(found) == 5
    assert found[1, "a", "p", "all"] == ("CRITICAL", 2, "p second")
    assert found[2, "b", None, "7d"] == ("WARNING", 1, "total third")
    messages = {(r.day.day, r.recipient[0]): r for r in digest_messages(alerts).collect()}
    assert set(messages) == {(1, "a"), (1, "b"), (2, "a"), (2, "b")}
    assert messages[1, "a"].sender == "s1" and messages[1, "a"].subject == "Email Alerts of 2024-01-01"
    first, second = messages[1, "a"].body.split("<br>")
    assert first.startswith("All projects | total &amp; first | in 1 run(s)")
    assert second == "Project p | p second | in 2 run(s), 2024-01-01 08:00:00+00:00 to 2024-01-01 23:59:59+00:00"
