import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from odd_rows import ODD

from mailpulse.llm import repeated_passages as rp


def plain_passages(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (name, _), t in zip(rows, texts):
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        kept = bytes(b for b, c in zip(t, covered) if not c)
        edges = [i for i in range(len(t) + 1) if (i and covered[i - 1]) != (i < len(t) and covered[i])]
        out.append((name, len(t), [*zip(edges[::2], edges[1::2])], hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=repr)


def made_up_texts(length):
    """Random letters with passages around the length in question, copied, edited and repeated."""
    rng = random.Random(length)

    def noise(n):
        return "".join(rng.choices("abcdéf ", k=n))

    passages = [noise(rng.randint(length - 3, 3 * length)) for _ in range(12)]
    texts = []
    for _ in range(150):
        text = noise(rng.randint(0, 2 * length))
        for _ in range(rng.randint(0, 3)):
            p = rng.choice(passages)
            start = rng.randint(0, len(p) // 2)
            p = p[start : start + rng.randint(length // 2, 3 * length)]
            if rng.random() < 0.5:
                at = rng.randrange(len(p))
                p = p[:at] + "#" + p[at + 1 :]
            text += p + noise(rng.randint(0, 9))
        texts.append(text)
    texts += ["x" * 5 * length, "ab" * 2 * length, "x" * (length + 1), passages[0], passages[0], texts[0]]
    return [*enumerate(texts)]


@pytest.mark.parametrize("length,partitions", [(24, 3), (60, 40)])
def test_equals_plain_comparison_of_all_strings(documents, spark, monkeypatch, length, partitions):
    monkeypatch.setattr(rp, "SLICE", 1 << 10)
    rows = made_up_texts(length) + [(i, t) for i, t in ODD if len(t or "") < 10_000]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = rp.repeated_passages(documents(rows).repartition(4), length).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    got = [(r[0], r.n_bytes, [tuple(p) for p in r.passages], r.kept_sha256) for r in found]
    assert sorted(got, key=repr) == plain_passages(rows, length)


def test_long_texts(documents):
    passage = "a sentence that both texts have, " * 20
    rows = [(1, "1" * 300_000 + passage), (2, "word " * 60_000 + passage + "end"), (3, "short")]
    found = {r.doc_id: r for r in rp.repeated_passages(documents(rows)).collect()}
    assert [tuple(p) for p in found[1].passages] == [(0, 300_000 + len(passage))]
    assert [tuple(p) for p in found[2].passages] == [(0, 300_000 + len(passage))]
    assert not found[3].passages


def test_rows_are_ordered_by_all_tokens():
    random = np.random.default_rng(2)
    tokens = [random.integers(0, 4, 500) for _ in range(4)]
    order = rp.multikey_order(tokens)
    assert [*zip(*(t[order] for t in tokens))] == sorted(zip(*tokens))


def test_empty_table(documents):
    assert rp.repeated_passages(documents([])).count() == 0
