"""Both classifiers on texts made up for the tests: they tell good from junk and rude from polite."""

import random
import zlib

from odd_rows import ODD

from mailpulse.llm.nb_svm import quality_scores
from mailpulse.llm.toxicity import toxic_documents, without_toxic

GOOD = "the river runs slowly past old houses while people talk about their long quiet day".split()
JUNK = "click buy cheap WIN now free $$$ offer deal best price !!! order".split()
RUDE = "idiot moron scum".split()


def made(n, seed=0):
    """Documents and labels: a third is junk, a quarter of the others is rude."""
    rng, docs, labels = random.Random(seed), [], []
    for i in range(n):
        junk, rude = i % 3 == 0, i % 3 > 0 and i % 4 == 0
        words = [rng.choice(JUNK if junk else GOOD) for _ in range(rng.randrange(30, 90))]
        for _ in range(3 * rude):
            words[rng.randrange(len(words))] = rng.choice(RUDE)
        docs.append((i, " ".join(words)))
        labels.append((i, int(not junk), int(rude)))
    return docs, labels


def test_quality_of_held_out_documents(spark, documents):
    rows, labels = made(600)
    found = quality_scores(documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(found) == len(rows)
    good = {i: q for i, q, _ in labels}
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in found)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    held_out = [r for r in found if r.held_out]
    assert sum(r.predicted == good[r.doc_id] for r in held_out) >= 0.95 * len(held_out)


def test_toxicity_of_new_documents(spark, documents):
    rows, labels = made(800)
    known = spark.createDataFrame(labels[:600], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.is_toxic for r in toxic_documents(documents(rows), known, ["doc_id"]).collect()}
    new = labels[600:]
    assert sum(found[i] == bool(t) for i, _, t in new) >= 0.95 * len(new)
    clean = without_toxic(documents(rows), known)
    assert clean.columns == documents(rows).columns
    assert sorted(r.doc_id for r in clean.collect()) == sorted(i for i, toxic in found.items() if not toxic)


def test_odd_rows_and_labels(spark, documents, odd_documents):
    rows, labels = made(60)
    labels += [(None, 1, 0), (5, None, 1), (7, 0, 1), (7, 1, 0), (99999, 1, 1)]
    odd_labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    docs = odd_documents.unionByName(documents([(100 + i, t) for i, t in rows]))
    for scores in (quality_scores(docs, odd_labels), toxic_documents(docs, odd_labels, ["doc_id"])):
        assert scores.count() == len(ODD) + len(rows)
        assert scores.dropna(subset=[c for c in scores.columns if c != "doc_id"]).count() == len(ODD) + len(rows)


def test_no_labels_and_no_documents(spark, documents, odd_documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.score for r in quality_scores(odd_documents, none).collect()} == {0.5}
    assert {r.p_toxic for r in toxic_documents(odd_documents, none, ["doc_id"]).collect()} == {0.5}
    assert quality_scores(documents([]), none).count() == 0
    assert without_toxic(documents([]), none).count() == 0
