"""Toxicity by a chain of classifiers, one for each category.

The categories are predicted in a fixed order. Each one has a linear model over the words
of a text and their beginnings (which tell inflected and compound forms), and each model
also sees the probabilities of the categories before it. In training these come from
models that have not seen the text (out-of-fold), so that a later model learns to trust
the earlier ones only as far as they are right on new texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.labelled import fitted_model, with_scores
from mailpulse.llm.nb_svm import hinge_descent, logistic_curve, sums, unit_length
from mailpulse.llm.texts import TOKENS, mix, words_in

BITS = 18
#: Lengths, in bytes, of the word beginnings that count as features.
BEGINNINGS = (5, 7, 9)
FOLDS = 4
#: From this probability on, a document is taken to be toxic.
THRESHOLD = 0.5


def features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed features of each text, their values, and how many each text has."""
    w = words_in(texts, TOKENS, lower=True, beginnings=BEGINNINGS)
    word = ~w.punctuation
    parts = [(w.text[word], w.hash[word])]
    for i, (n, hashes) in enumerate(zip(BEGINNINGS, w.beginnings)):
        longer = word & (w.length > n)
        parts.append((w.text[longer], mix(hashes[longer], i + 1)))
    owner, ids = (np.concatenate(p) for p in zip(*parts))
    both = np.sort(owner << BITS | (ids >> np.uint64(64 - BITS)).astype(np.int64))
    first = np.flatnonzero(np.diff(both, prepend=-1))
    times = np.diff(first, append=len(both))
    both = both[first]
    counts = np.bincount(both >> BITS, minlength=len(texts))
    return (both & ((1 << BITS) - 1)).astype(np.int32), unit_length((1 + np.log(times)).astype(np.float32), counts), counts


@dataclass
class Link:
    """The model of one category."""

    weights: np.ndarray
    earlier: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, ids, values, counts, before: np.ndarray, labels: np.ndarray, cost: float, epochs: int) -> Link:
        """``before`` has a column of probabilities for each earlier category."""
        n, k = before.shape
        at = np.repeat(np.cumsum(counts), k)
        ids = np.insert(ids, at, np.tile(np.arange(k) + (1 << BITS), n))
        length = np.sqrt(1 + (before**2).sum(axis=1)).astype(np.float32)
        values = np.insert(values, at, before.ravel()) / np.repeat(length, counts + k)
        weights, bias = hinge_descent(ids, values, counts + k, labels, (1 << BITS) + k, cost, epochs)
        return cls(weights[: 1 << BITS].astype(np.float32), weights[1 << BITS :], float(bias))

    def margins(self, ids, values, counts, before: np.ndarray) -> np.ndarray:
        length = np.sqrt(1 + (before**2).sum(axis=1))
        return (sums(values * self.weights[ids], counts) + before @ self.earlier) / length + self.bias

    def probabilities(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30)))


@dataclass
class ToxicityChain:
    """The models of all categories, in their order."""

    categories: list[str]
    links: list[Link]

    @classmethod
    def fit(cls, categories, ids, values, counts, labels: np.ndarray, cost: float = 4.0, epochs: int = 12):
        """``labels`` has a column of 0 and 1 for each category."""
        if len(counts) < FOLDS:
            nothing = np.zeros(1 << BITS, np.float32)
            return cls(list(categories), [Link(nothing, np.zeros(k), 0.0) for k in range(labels.shape[1])])
        fold = (np.arange(len(counts)) % FOLDS).astype(np.int8)
        of_fold = np.repeat(fold, counts)
        before, links = np.empty((len(counts), 0)), []
        for y in labels.T:
            unseen = np.zeros(len(counts))
            for f in range(FOLDS):
                own, rest = fold == f, fold != f
                feature, other = of_fold == f, of_fold != f
                part = Link.fit(ids[other], values[other], counts[rest], before[rest], y[rest], cost, epochs)
                unseen[own] = part.margins(ids[feature], values[feature], counts[own], before[own])
            link = Link.fit(ids, values, counts, before, y, cost, epochs)
            link.slope, link.offset = logistic_curve(unseen, y)
            links.append(link)
            before = np.column_stack((before, link.probabilities(unseen)))
        return cls(list(categories), links)

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """A column of probabilities for each category."""
        ids, values, counts = features(texts)
        before = np.empty((len(texts), 0))
        for link in self.links:
            p = link.probabilities(link.margins(ids, values, counts, before))
            before = np.column_stack((before, p))
        return before


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    keep: list[str],
    text_column: str = "text",
    id_column: str = "doc_id",
    prefix: str = "p_",
) -> DataFrame:
    """The probability of each category for every whole text.

    ``labels`` has a column of 0 and 1 for each category, in the order of the chain. A NULL
    text is scored as an empty one; with fewer labelled texts than folds every probability
    is 0.5.

    Returns one row per input row: the columns ``keep`` and ``<prefix><category>`` for each one.
    """
    chain = fitted_model(
        docs, labels, categories, features, lambda *x: ToxicityChain.fit(categories, *x), id_column, text_column
    )
    return with_scores(docs, [prefix + c for c in categories], chain.probabilities, keep, text_column)


def _judged(labels: DataFrame) -> DataFrame:
    """Junk has few words that could offend, so the chain asks first how likely a text is junk."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def toxic_documents(
    docs: DataFrame, labels: DataFrame, keep: list[str], threshold: float = THRESHOLD, text_column: str = "text"
) -> DataFrame:
    """Judge every document with the chain of low quality and toxicity.

    ``labels`` has ``doc_id, quality`` and ``toxic``. Returns the columns of
    ``toxicity_scores`` and ``is_toxic``: whether ``p_toxic`` reaches the threshold.
    """
    scores = toxicity_scores(docs, _judged(labels), ["low_quality", "toxic"], keep, text_column)
    return scores.withColumn("is_toxic", F.col("p_toxic") >= threshold)


def without_toxic(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
) -> DataFrame:
    """The documents that are not taken to be toxic, with the columns of ``docs``."""
    scores = toxicity_scores(docs, _judged(labels), ["low_quality", "toxic"], docs.columns, text_column, prefix="__p_")
    return scores.where(F.col("__p_toxic") < threshold).select(*docs.columns)
