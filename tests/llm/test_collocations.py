import random
import re
from collections import Counter

import pytest
from odd_rows import ODD
from pyspark.sql import functions as F

from mailpulse.llm import collocations

CAPITALS = {c: c + 32 for c in range(0x41, 0x5B)}


def plain_collocations(rows, k, least):
    counts = {}
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(CAPITALS)):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                count.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        total = sum(a for p, a in f.items() if len(p) == 1)
        ranked = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 2 * b >= a and p in (q[:2], q[1:]) for q, b in candidates.items()):
                continue
            score, cut = min((1_000_000 * a * a // (f[p[:i]] * f[p[i:]]), i) for i in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        ranked.sort()
        out += [
            (lang, rank, p.decode(), -a, left, right, total, -score)
            for rank, (score, a, p, left, right) in enumerate(ranked[:k], 1)
        ]
    return sorted(out)


def made_up_texts():
    rng = random.Random(3)
    words = [*"abcdefghij", "New", "york", "é", "Żółć", "the", '"x"', "\x01"]
    gaps = [" "] * 12 + ["  ", "\t", " \t ", ". ", ",", "\n", "\r\n", " \x0b", "! "]
    texts = [
        "".join(rng.choice(["New York City", *words]) + rng.choice(gaps) for _ in range(rng.randint(0, 90))) for _ in range(150)
    ]
    return [(rng.choice(["en", "de", None]), t) for t in texts for _ in range(rng.choice([1, 1, 4]))]


@pytest.mark.parametrize("chunk_words,at_once", [(32, 1 << 23), (3, 2_000)])
def test_equals_plain_counts(spark, monkeypatch, chunk_words, at_once):
    monkeypatch.setattr(collocations, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(collocations, "AT_ONCE", at_once)
    rows = made_up_texts() + [("odd", text) for _, text in ODD] * 2
    docs = spark.createDataFrame(rows, "lang string, text string").select("*", F.lit("x").alias("phrase"), F.lit(1).alias("rank"))
    found = collocations.collocations(docs.repartition(3), k=60, least=4).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 60, 4)


def test_scores_of_huge_counts_are_exact(spark):
    a, left, right = 999_999_999_999_937, 999_999_999_999_989, 999_999_999_999_961
    row = spark.range(1).select(collocations.cohesion(F.lit(a), F.lit(left), F.lit(right)))
    assert int(row.first()[0]) == 1_000_000 * a * a // (left * right)


def test_empty_table(documents):
    assert collocations.collocations(documents([])).count() == 0
    assert collocations.collocations(documents([(1, None), (2, " .\n")])).count() == 0
