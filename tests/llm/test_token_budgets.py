"""Cuts and budgets, against encoding every prefix anew."""

import random

import sentencepiece
from odd_rows import ODD

from mailpulse.llm.token_budgets import budget_prefix, counts_by_character, prefix_tokens

TEXTS = [t or "" for _, t in ODD if len(t or "") < 2000] + [
    "Several quite ordinary words, unquestionably.", "  two  spaces \n\n", "▁漢字 é é 😀\x00\t1234567", "aaaaaaaaaaaaaaaaaaaaaaaa", " ",
]


def test_counts_are_those_of_each_prefix_alone(vocabulary):
    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for text in TEXTS:
        assert counts_by_character(text, path).tolist() == [len(library.encode(text[:i])) for i in range(len(text) + 1)]


def test_cuts_and_budgets_of_a_table(spark, vocabulary):
    path, rng = vocabulary("piece_bpe_32k.model"), random.Random(2)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(t, n) for t in TEXTS for n in (None, -1, 0, 1, rng.randrange(2, 12), 10**6)] + [(None, 3)]
    table = spark.createDataFrame(rows, "text string, n long")
    found = table.select("text", "n", prefix_tokens("text", "n", path).alias("tokens"), budget_prefix("text", "n", path).alias("fit"))
    for r in found.collect():
        text = r.text or ""
        if r.n is None:
            assert r.tokens is None and r.fit.text is None and r.fit.n_tokens is None
            continue
        assert r.tokens == len(library.encode(text[: max(r.n, 0)]))
        within = [i for i in range(len(text) + 1) if len(library.encode(text[:i])) <= max(r.n, 0)]
        assert (r.fit.text, r.fit.n_tokens) == (text[: within[-1]], len(library.encode(text[: within[-1]])))
    assert found.limit(0).count() == 0
