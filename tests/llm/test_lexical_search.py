import math
import random
import re
from collections import Counter

import pytest
from odd_rows import ODD

from mailpulse.llm import lexical_search
from mailpulse.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(0x41, 0x5B)}


def plain_search(docs, items, k):
    counts = [(name, Counter(TERM.findall((text or "").translate(CAPITALS)))) for name, text in docs]
    lengths = [sum(c.values()) for _, c in counts]
    n_docs, n_terms = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items:
        found = []
        for (name, c), n in zip(counts, lengths):
            score = 0
            for t in set(TERM.findall((text or "").translate(CAPITALS))) & c.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                norm = 50 + 50 * n * n_docs // n_terms
                score += weight * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * norm))
            if score:
                found.append((-score, name is None, name, score))
        found.sort(key=lambda x: (x[0], x[1], x[2] or 0))
        rows += [(item, rank, name, score) for rank, (_, _, name, score) in enumerate(found[:k], 1)]
    return sorted(rows, key=repr)


def made_up_texts():
    """Random texts of common and rare words, some of them twice."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(400)], k=rng.randint(0, 200))) for _ in range(700)]
    return [(i, texts[i - i % 7 // 6]) for i in range(700)]


@pytest.mark.parametrize("shard", [64, 1 << 15])
def test_equals_plain_scoring_of_all_documents(documents, spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_DOCUMENTS", shard)
    monkeypatch.setattr(lexical_search, "BLOCK", 8)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    docs = made_up_texts() + ODD
    items = [(1, "w1 w2 W3, w50"), (2, "w300 w301 w1"), (3, "nothing here"), (4, None), (5, "word1 same don't Żółć"), (5, "w7"), (6, "w0")]
    try:
        found = ranked_documents(
            documents(docs).repartition(3), spark.createDataFrame(items, "item_id long, text string"), k=20
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found), key=repr) == plain_search(docs, items, 20)


def test_empty_tables(documents, spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(documents([]), items).count() == 0
    assert ranked_documents(documents([(1, "a")]), items.limit(0)).count() == 0
