"""A quality classifier: linear support vectors over Naive Bayes features.

A text is described by the n-grams it holds, present or not. Each n-gram is scaled by
the logarithm of how much likelier it is in texts of label 1 than of label 0, every text
is brought to length one, and a linear model with hinge loss is fitted by dual coordinate
descent. A logistic curve, fitted on texts that the model has not seen, turns its margins
into probabilities.

N-grams are single tokens, pairs of them, and triples of token shapes (capitals,
punctuation, repetition), which also describe texts of unknown words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.labelled import fitted_model, with_scores
from mailpulse.llm.texts import TOKENS, mix, words_in

#: N-grams are hashed to so many bits.
BITS = 18


def ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, one text after another, and how many each has."""
    w = words_in(texts, TOKENS)
    same_text = w.text[1:] == w.text[:-1]
    again = np.concatenate(([False], (w.hash[1:] == w.hash[:-1]) & same_text))
    shape = np.where(
        w.punctuation,
        3 + w.hash % np.uint64(1 << 20),
        np.where((w.capital == w.length) & (w.length > 1), 2, w.capital > 0).astype(np.uint64),
    ) | again.astype(np.uint64) << np.uint64(32)
    pairs = mix(w.hash[:-1] + np.uint64(3) * w.hash[1:], 1)[same_text]
    triples = mix(mix(mix(shape[:-2], 2) + shape[1:-1], 3) + shape[2:], 4)[same_text[1:] & same_text[:-1]]
    owner = np.concatenate((w.text, w.text[1:][same_text], w.text[2:][same_text[1:] & same_text[:-1]]))
    ids = np.concatenate((w.hash, pairs, triples)) >> np.uint64(64 - BITS)
    both = np.sort(owner << BITS | ids.astype(np.int64))
    both = both[np.diff(both, prepend=-1) > 0]
    return (both & ((1 << BITS) - 1)).astype(np.int32), np.bincount(both >> BITS, minlength=len(texts))


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each text's values."""
    out, full = np.zeros(len(counts)), np.flatnonzero(counts)
    if len(full):
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], dtype=float)
    return out


def log_count_ratios(ids: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each n-gram, the log ratio of its share among texts of label 1 and of label 0."""
    of_label = np.repeat(labels.astype(np.int8), counts)
    one, zero = (1.0 + np.bincount(ids[of_label == y], minlength=1 << BITS) for y in (1, 0))
    return (np.log(one / one.sum()) - np.log(zero / zero.sum())).astype(np.float32)


def hinge_descent(
    ids: np.ndarray, values: np.ndarray, counts: np.ndarray, labels: np.ndarray, size: int, cost: float, epochs: int
) -> tuple[np.ndarray, float]:
    """Weights of ``size`` features and the bias that minimise the hinge loss.

    ``counts`` says how many features (``ids``, ``values``) each text has, and their squares
    add up to one for each. The dual problem is solved one text at a time, until a pass over
    all texts changes next to nothing. Both labels count the same in all, however rare one is.
    """
    weights, bias = np.zeros(size), 0.0
    ends = np.cumsum(counts).tolist()
    starts = [0, *ends[:-1]]
    sign, share = np.where(labels == 1, 1.0, -1.0), np.clip(labels.mean(), 1e-9, 1 - 1e-9)
    most = cost * np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    alpha, order = np.zeros(len(counts)), np.random.default_rng(0)
    for _ in range(epochs):
        largest = 0.0
        for i in order.permutation(len(counts)).tolist():
            at, x = ids[starts[i] : ends[i]], values[starts[i] : ends[i]]
            slope = sign[i] * (weights[at].dot(x) + bias) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), most[i])  # with the bias, a text has the squared length 2
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[at] += step * x
                bias += step
                alpha[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-2:
            break
    return weights, bias


def unit_length(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The values divided by the length of the text's vector."""
    length = np.sqrt(np.maximum(sums(values**2, counts), 1e-12)).astype(np.float32)
    return values / np.repeat(length, counts)


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, by Newton's method."""
    x = np.column_stack((margins, np.ones(len(margins))))
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(w[0]), 1e-3), float(w[1])


@dataclass
class NaiveBayesSvm:
    """A fitted model: scale and weight of each n-gram, bias and logistic curve."""

    scale: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    @classmethod
    def fit(cls, ids: np.ndarray, counts: np.ndarray, labels: np.ndarray, cost: float = 1.0, epochs: int = 15):
        """Fit on the n-grams of labelled texts; every fifth text only sets the logistic curve."""
        if not len(counts):
            return cls(*np.zeros((2, 1 << BITS), np.float32), 0.0, 1.0, 0.0)
        curve = np.arange(len(counts)) % 5 == 4
        of_curve = np.repeat(curve, counts)
        train = ids[~of_curve], counts[~curve]
        scale = log_count_ratios(*train, labels[~curve])
        values = unit_length(scale[train[0]], train[1])
        weights, bias = hinge_descent(train[0], values, train[1], labels[~curve], len(scale), cost, epochs)
        model = cls(scale, weights.astype(np.float32), float(bias), 1.0, 0.0)
        if curve.any():
            model.slope, model.offset = logistic_curve(model.margins(ids[of_curve], counts[curve]), labels[curve])
        return model

    def margins(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = unit_length(self.scale[ids], counts)
        return sums(values * self.weights[ids], counts) + self.bias

    def probabilities(self, texts: list[str]) -> np.ndarray:
        """How likely each text has label 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(*ngrams(texts)) + self.offset, -30, 30)))


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Score every whole text by how likely it has label 1.

    The model learns only from documents that are not held out: those whose id, as text,
    has a CRC-32 that five does not divide. Only texts are scored, so copies score alike; a
    NULL text scores as an empty one, and without any labels every score is 0.5.

    Returns one row per input row: ``<id_column>, held_out, score`` and ``predicted`` (1 for
    scores of ``threshold`` or more).
    """

    def held_out(column: str):
        return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % 5 == 0

    model = fitted_model(
        docs, labels.where(~held_out(id_column)), [label_column],
        ngrams, lambda ids, counts, y: NaiveBayesSvm.fit(ids, counts, y[:, 0]), id_column, text_column,
    )
    return with_scores(docs, ["score"], model.probabilities, [id_column], text_column).select(
        id_column,
        held_out(id_column).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
