import hashlib
import re
from collections import defaultdict

from odd_rows import ODD

from mailpulse.llm.exact_dedup import exact_duplicates, without_duplicates


def normalized(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalized(text)].append(doc_id)
    return sorted(
        (
            (doc_id, min((i for i in ids if i is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items()
            for doc_id in ids
        ),
        key=repr,
    )


def check(df, rows):
    found = exact_duplicates(df).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=repr) == expected(rows)
    kept = [r.text_sha256 for r in found if r.kept]
    assert len(kept) == len(set(kept)) == len({r.text_sha256 for r in found})
    assert all(r.doc_id == r.keep_id for r in found if r.kept)


def test_odd_rows(odd_documents):
    check(odd_documents, ODD)
    kept = without_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len({normalized(t) for _, t in ODD})


def test_copies_over_many_runs(documents):
    rows = [(i, "copied text" if i % 3 else f"text {i % 50}") for i in range(600)]
    check(documents(rows).repartition(20), rows)


def test_empty_table(documents):
    assert exact_duplicates(documents([])).count() == 0
