import random
import re
from collections import Counter

import pytest
from odd_rows import ODD, words
from pyspark.sql import functions as F

from mailpulse.llm.quality_rules import cleaned_documents, judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text):
    text = text or ""
    found = WORD.findall(text)
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(found),
        sum(map(len, found)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated),
        len(found) < 50 or 100 * len(repeated) > 50 * len(found),
    )


def test_figures_of_odd_rows(odd_documents):
    rows = judged_documents(odd_documents, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"
    )
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(repr((i, *figures(t))) for i, t in ODD)


@pytest.fixture
def site(documents):
    """60 pages of one host that share a line; the last two have little else."""
    banner = "Subscribe to our " + words(30, 900)
    own = [words(100, 1000 * i) for i in range(1, 59)] + [words(25, 1000 * i) for i in (70, 71)]
    return banner, documents([(i, f"{text}\n{banner}\nEnd of page {i}") for i, text in enumerate(own)])


def test_common_lines_go_and_depleted_documents_too(site):
    banner, docs = site
    cleaned = {r.doc_id: r.text for r in cleaned_documents(docs).collect()}
    assert sorted(cleaned) == [*range(58)]
    assert all(banner not in t and f"End of page {i}" in t for i, t in cleaned.items())


def test_copies_do_not_make_their_lines_common(documents):
    text = words(80) + "\n" + words(20, 500)
    rows = [(i, text) for i in range(60)] + [(100 + i, words(60, 1000 * i + 1000)) for i in range(20)]
    cleaned = cleaned_documents(documents(rows))
    assert sorted((r.doc_id, r.text) for r in cleaned.collect()) == rows
    assert cleaned.columns == documents(rows).columns


def test_empty_table(documents):
    assert judged_documents(documents([]), "doc_id").count() == 0
    assert cleaned_documents(documents([])).count() == 0


def test_pages_that_are_mostly_template_go(documents):
    template = [words(12, 100 * k + 50_000) for k in range(6)]
    pages = [(i, "\n".join([*template, *(words(14, 1000 * i + 100 * k) for k in range(4))])) for i in range(1, 31)]
    others = [(i, "\n".join(words(14, 1000 * i + 100 * k) for k in range(5))) for i in range(101, 401)]
    cleaned = cleaned_documents(documents(pages + others))
    assert sorted((r.doc_id, r.text) for r in cleaned.collect()) == others


def test_edited_copies_do_not_make_their_lines_common(documents):
    first, second = words(80), words(60, 500).split()
    rows = [(i, f"{first}\n" + " ".join([*second[:i], f"new{i}", *second[i + 1 :]])) for i in range(60)]
    cleaned = cleaned_documents(documents(rows))
    assert sorted((r.doc_id, r.text) for r in cleaned.collect()) == rows


def test_template_of_a_large_host_goes_but_short_lines_stay(documents):
    banner = words(80, 90_000)
    pages = [(i, f"{words(30, 1000 * i)}\n{banner}") for i in range(1, 31)]
    others = [(i, f"{words(60, 1000 * i)}" + "\nRead more" * (i < 130)) for i in range(100, 900)]
    cleaned = cleaned_documents(documents(pages + others))
    assert sorted((r.doc_id, r.text) for r in cleaned.collect()) == others


def test_lines_are_counted_and_removed_per_host(documents):
    """Lines of random hosts, against a plain count of the documents that hold each."""
    rng = random.Random(8)
    lines = [words(rng.randint(5, 30), 1000 * i) for i in range(12)]
    rows = []
    for i in range(300):
        host = rng.choice("aab")
        shared = [line for k, line in enumerate(lines) if rng.random() < (k / 12 if host == "a" else 0.12)]
        rows.append((i, host, "\n".join([words(60, 100_000 + 100 * i), *shared])))
    held = Counter((host, line) for _, host, text in rows for line in text.split("\n"))
    expected = []
    for i, host, text in rows:
        left = "\n".join(line for line in text.split("\n") if held[host, line] <= 20)
        if 2 * len(left.split()) >= len(text.split()):
            expected.append((i, host, left))
    hosts = F.element_at(F.array(*(F.lit(h) for _, h, _ in rows)), F.col("doc_id").cast("int") + 1)
    docs = documents([(i, text) for i, _, text in rows]).withColumn("source", hosts)
    assert sorted((r.doc_id, r.source, r.text) for r in cleaned_documents(docs).collect()) == expected
    assert any("\n" in text and held["a", text.split("\n")[1]] > 20 for _, host, text in expected if host == "b")
