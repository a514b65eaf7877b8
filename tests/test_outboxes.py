"""Outboxes of different table folders do not replace each other."""

from helpers import rows_of
from mailpulse.plans import jobs


def test_table_folders_have_their_own_outboxes(spark, data_root):
    first = jobs.global_alert_outbox(spark, f"{data_root}/sf0.001")
    before = rows_of(first)
    assert rows_of(jobs.global_alert_outbox(spark, f"{data_root}/sf0.01")) != before
    assert rows_of(first) == before
