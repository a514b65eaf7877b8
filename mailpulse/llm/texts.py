"""Texts of a batch, and the words in them as numbers."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

#: Texts are worked on in groups of about so many characters.
GROUP_CHARS = 2_000_000


def groups(texts: Iterable[str | None], size: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts in order, NULL as empty, in lists of about ``size`` characters."""
    own, chars = [], 0
    for text in texts:
        own.append(text or "")
        chars += len(own[-1])
        if chars >= size:
            yield own
            own, chars = [], 0
    if own:
        yield own


#: Longer texts are cut before a word into parts of at most so many bytes.
SLICE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_WRAP = (1 << 64) - 1


def _classes(letters_apart: bool) -> np.ndarray:
    """The class of each byte: 0 for ASCII white space, 1 for others, 2 for punctuation if told apart."""
    classes = np.ones(256, np.int8)
    classes[[0x20, *range(0x09, 0x0E)]] = 0
    if letters_apart:
        classes[[b for b in range(0x21, 0x7F) if not chr(b).isalnum()]] = 2
    return classes


WORDS, TOKENS = _classes(False), _classes(True)
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


@functools.cache
def _powers(base: int) -> np.ndarray:
    powers = np.full(SLICE * 2, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers; each salt gives an unrelated hash."""
    x = x ^ np.uint64((salt * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & _WRAP)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _slices(texts: list[str]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Parts of the texts with the text each belongs to, ``SLICE`` bytes or a little less at a time."""
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        data = text.encode()
        at = 0
        while at < len(data) or not at:
            end = at + SLICE
            if end < len(data):
                end = max(data.rfind(b" ", at + 1, end), data.rfind(b"\n", at + 1, end), at + 1)
                end = end if end > at + 1 else at + SLICE
            part = data[at:end]
            if parts and size + len(part) > SLICE:
                yield owners, parts
                owners, parts, size = [], [], 0
            owners.append(i)
            parts.append(part)
            size += len(part) + 1
            at = max(end, 1)
    if parts:
        yield owners, parts


class Words(NamedTuple):
    """The words of several texts, in order."""

    text: np.ndarray  #: which text a word is in
    hash: np.ndarray  #: of the whole word
    length: np.ndarray  #: in bytes
    capital: np.ndarray  #: ASCII capitals in it
    punctuation: np.ndarray  #: whether it is a run of punctuation
    beginnings: list[np.ndarray]  #: hashes of the first bytes, for each length asked for


def words_in(
    texts: list[str], classes: np.ndarray = WORDS, lower: bool = False, beginnings: tuple[int, ...] = ()
) -> Words:
    """Hash the words of all texts at once.

    A running sum of byte values, each times a power of a base, gives the hash of any
    stretch as a difference, divided by the power where it starts. A word longer than
    ``SLICE`` bytes counts as several.
    """
    power, inverse = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    found = []
    for owners, parts in _slices(texts):
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        kind = classes[data]
        edges = np.flatnonzero(np.diff(kind, prepend=0))
        start, end = edges[:-1], edges[1:]
        word = kind[start] > 0
        start, end = start[word], end[word]
        values = (LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power[: len(data)])))
        capitals = np.concatenate(([0], np.cumsum((data >= 0x41) & (data <= 0x5A), dtype=np.int32)))

        def hashed(to: np.ndarray) -> np.ndarray:
            return mix((sums[to] - sums[start]) * inverse[start])

        ends = np.cumsum([len(p) + 1 for p in parts])
        found.append(
            (
                np.array(owners)[np.searchsorted(ends, start, side="right")],
                hashed(end),
                end - start,
                capitals[end] - capitals[start],
                kind[start] == 2,
                *(hashed(np.minimum(end, start + n)) for n in beginnings),
            )
        )
    empty = (np.empty(0, np.int64), np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 2, np.empty(0, bool))
    columns = [np.concatenate(c) for c in zip(*found)] or [*empty, *[np.empty(0, np.uint64)] * len(beginnings)]
    return Words(*columns[:5], columns[5:])
