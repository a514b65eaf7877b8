"""Pseudonymised copies of the event table, on made-up addresses and on the stored table."""

import hashlib
import hmac
import json

import pytest

from helpers import events_df, rows_of, ts
from mailpulse.operators.metrics import bounce_counts
from mailpulse.operators.pseudonyms import pseudonymised
from mailpulse.operators.rates import recipient_domain_bounce_rates
from mailpulse.plans import jobs
from mailpulse.schema import EVENT_COLUMNS
from mailpulse.sources.tables import Tables


def test_pseudonyms_of_addresses(spark):
    addresses = ["a@x.example", " A@X.example\t", "b@x.example", "a@b@Y.example", "plain", "", None]
    rows = [dict(id=str(i), contact_email=a, contact_id=a, data_subject=a) for i, a in enumerate(addresses)]
    found = {r.id: r for r in pseudonymised(events_df(spark, rows), "s1").collect()}
    emails = [found[str(i)].contact_email for i in range(len(addresses))]
    key = hashlib.sha256(b"contact_email\0s1").digest()
    assert emails[0] == hmac.new(key, b"a@x.example", "sha256").hexdigest() + "@x.example"
    assert emails[0] == emails[1] and len(set(emails)) == 6
    assert emails[3].endswith("@y.example") and emails[3].count("@") == 1
    assert "@" not in emails[4] + emails[5] and emails[6] is None
    assert found["0"].contact_id != found["1"].contact_id and found["6"].contact_id is None
    other = {r.id: r for r in pseudonymised(events_df(spark, rows), "s2").collect()}
    assert all(other[i].contact_email != found[i].contact_email for i in "012345")
    with pytest.raises(ValueError):
        pseudonymised(events_df(spark, rows), "")


def test_raw_events_are_written_anew(spark):
    row = dict(
        id="1", name="email.sent", contact_id="c", contact_email="a@x.example", data_subject="Hello",
        created_at=ts("2024-01-02T03:04:05.000006"), raw_json='{"id": "1", "contact": {"email": "a@x.example", "phone": "made up"}}',
    )
    found = pseudonymised(events_df(spark, [row]), "s").first()
    assert json.loads(found.raw_json) == {
        "id": "1", "name": "email.sent", "contactId": found.contact_id, "createdAt": "2024-01-02T03:04:05.000006Z",
        "data": {"subject": found.data_subject}, "contact": {"email": found.contact_email},
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_figures_stay_the_same(spark, data_root, folder):
    t = Tables(spark, f"{data_root}/{folder}")
    copy = jobs.event_table_pseudonymised(spark, t.dir)
    assert copy.columns == EVENT_COLUMNS
    kept = [c for c in EVENT_COLUMNS if c not in ("contact_id", "contact_email", "data_subject", "raw_json")]
    assert rows_of(copy.select(*kept)) == rows_of(t.events.select(*kept))
    assert rows_of(bounce_counts(copy, t.as_of, ["project_id"])) == rows_of(bounce_counts(t.events, t.as_of, ["project_id"]))
    assert rows_of(recipient_domain_bounce_rates(copy)) == rows_of(recipient_domain_bounce_rates(t.events))
