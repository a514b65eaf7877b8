"""Folders of raw provider responses merge once, in the order of their names."""

import json

import pytest

from helpers import events_df, rows_of, ts
from mailpulse.plans.responses import merge_responses, merged_table

STORED = [dict(id="e1", name="email.sent", project_id="p1", email_id="m1", timestamp=ts("2024-03-29T00:00:00"))]

# Made-up responses that overlap, repeat an event and hold none.
RESPONSES = {
    "poll 1.json": {"events": [
        {"id": "e1", "name": "email.bounce", "emailId": "m1"},
        {"id": "n1", "name": "email.sent", "projectId": "p1", "emailId": "m2", "data": {"subject": "é, \"x\"\n"}},
    ]},
    "poll 2.json": {"count": 0},
    "poll 3.json": {"events": [{"id": "n1", "name": "email.bounce", "emailId": "m2"}, {"id": None}, {"id": "e1"}, {"id": "e1", "name": "x"}]},
}


def test_a_bad_file_leaves_the_table(spark, tmp_path):
    folder, root = tmp_path / "landed", str(tmp_path / "merged")
    folder.mkdir()
    base = events_df(spark, STORED)
    (folder / "1.json").write_text('{"events": [{"id": "a"}]}')
    merge_responses(spark, base, str(folder), root)
    before = rows_of(merged_table(spark, base, root))
    (folder / "2.json").write_text('{"events": [{"id": "b"}')
    with pytest.raises(Exception, match="MALFORMED|PARSE|malformed|JSON"):
        merge_responses(spark, base, str(folder), root)
    assert rows_of(merged_table(spark, base, root)) == before
    (folder / "2.json").write_text('{"events": [{"id": "b"}]}')
    assert merge_responses(spark, base, str(folder), root) == 1
    assert merged_table(spark, base, root).count() == 3
