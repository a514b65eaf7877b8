"""Columns that cut texts by tokens: how many a prefix has, and how much of a text a budget holds.

Both read the stored count at every prefix of a text (see :mod:`mailpulse.llm.token_counts`),
so any cut or budget is answered from one pass, within words too. The count of a prefix is
that of encoding it alone. It can fall as a prefix grows, since more characters may join into
fewer tokens; a budget therefore holds the longest prefix that is within it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from mailpulse.llm.token_counts import counter


def counts_by_character(text: str, vocabulary: str) -> np.ndarray:
    """The token count of ``text[:i]`` for every ``i`` from 0 to the length of the text."""
    if not text:
        return np.zeros(1, np.int64)
    counts = counter(vocabulary).prefixes(text)
    if len(counts) != len(text) + 2:  # one space goes before a text, and every character stays one
        raise ValueError("this vocabulary changes the length of texts, so their characters have no counts")
    return np.concatenate(([0], counts[2:]))


def prefix_tokens(text: Column | str, characters: Column | str, vocabulary: str) -> Column:
    """The tokens of the first ``characters`` of a text.

    A NULL text is empty. A cut past the end takes the whole text, a negative one nothing,
    and a NULL one gives NULL.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series(
            [
                None if pd.isna(cut) else counts_by_character(t, vocabulary)[min(max(int(cut), 0), len(t))]
                for t, cut in zip(texts, cuts)
            ],
            dtype="Int64",
        )

    return count(F.coalesce(text, F.lit("")), characters)


def budget_prefix(text: Column | str, tokens: Column | str, vocabulary: str) -> Column:
    """The longest prefix of a text with at most so many ``tokens``: a struct of ``text`` and ``n_tokens``.

    A NULL text is empty. A budget of nothing or less holds the empty text, and a NULL one
    gives NULL fields.
    """

    @F.pandas_udf("text string, n_tokens long")
    def cut(texts: pd.Series, budgets: pd.Series) -> pd.DataFrame:
        found = []
        for t, budget in zip(texts, budgets):
            if pd.isna(budget):
                found.append((None, None))
                continue
            counts = counts_by_character(t, vocabulary)
            end = np.flatnonzero(counts <= max(int(budget), 0))[-1]
            found.append((t[:end], counts[end]))
        return pd.DataFrame(found, columns=["text", "n_tokens"]).astype({"n_tokens": "Int64"})

    return cut(F.coalesce(text, F.lit("")), tokens)
