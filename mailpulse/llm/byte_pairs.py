"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array. In each round a binary search over
the sorted pair keys gives the rank of every neighbouring pair, and each word merges
its lowest-ranked pair; a word without a known pair leaves the array. The number of
rounds is that of the merges in the hardest word, whatever the number of words.

A text is cut before each space between two other characters, where no token of the
vocabulary's split pattern can cross. These stretches repeat a lot, so their ids are
kept while a task runs, up to a fixed number.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from mailpulse.llm.texts import groups

#: How the vocabulary splits text into words, before any merge.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Stretches whose ids are kept, and how many new ones are encoded at a time.
KEPT = 1_000_000
AT_ONCE = 50_000
NONE = np.iinfo(np.int32).max


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of each row, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BytePairEncoder:
    """Encodes and decodes with the vocabulary and merges of a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        symbols, vocab = byte_symbols(), spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        left, right = (np.array([vocab[p[i]] for p in pairs], np.int64) for i in (0, 1))
        keys = left << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.of_byte = np.empty(256, np.int32)
        for char, byte in symbols.items():
            self.of_byte[byte] = vocab[char]

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        tokens = {i: bytes(symbols[c] for c in token) for token, i in vocab.items()}
        tokens |= {i: content.encode() for content, i in self.special.items()}
        table = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(table), np.uint8)
        self.token_length = np.array([*map(len, table)], np.int64)
        self.token_start = np.cumsum(self.token_length) - self.token_length
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str | tuple[str], int] = {}
        self.ids = np.empty(0, np.int32)
        self.starts = self.lengths = np.empty(0, np.int64)

    def merge_words(self, text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that lie one after another in ``text``, and how many each has."""
        symbols = self.of_byte[np.frombuffer(text, np.uint8)]
        word = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbols), NONE, np.int32)
        changed = np.arange(len(symbols))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            # A pair ranks as before unless one of its symbols has just been merged.
            changed = changed[changed < len(symbols) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            key = symbols[changed].astype(np.int64) << 32 | symbols[changed + 1]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank[changed] = np.where(self.keys[at] == key, self.ranks[at], NONE)

            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(first, append=len(word)))
            final = lowest == NONE
            done.append((word[final], symbols[final]))
            here = np.flatnonzero((rank == lowest) & ~final)
            # In a run of overlapping pairs such as "aaaa", every second one merges.
            run = np.flatnonzero(np.diff(here, prepend=-2) != 1)
            place = np.arange(len(here)) - np.repeat(run, np.diff(run, append=len(here)))
            here = here[place % 2 == 0]
            symbols[here] = self.merged[rank[here]]
            rank[here] = NONE

            keep, touched = ~final, np.zeros(len(symbols), bool)
            keep[here + 1] = False
            touched[here] = True
            before = here[here > 0] - 1
            before -= ~keep[before] & (before > 0)
            touched[before] = True
            rank[before] = NONE
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            changed = np.flatnonzero(touched[keep])
        if not done:
            return np.empty(0, np.int32), sizes
        word, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))

    def _learn(self, stretches: Iterable[str | tuple[str]]) -> None:
        """Encode stretches that are not known yet."""
        new = [*set(stretches).difference(self.known)]
        for at in range(0, len(new), AT_ONCE):
            letters, others = [], []
            for s in new[at : at + AT_ONCE]:
                (letters if isinstance(s, str) and s.isalpha() else others).append(s)
            if letters:  # one word each, and no space but the one before it
                text = (" " + " ".join(letters)).encode()
                starts = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x20)
                self._store(letters, text, np.diff(starts, append=len(text)), np.ones(len(letters), np.int64))
            words, counts, known = [], [], []
            for s in others:
                if isinstance(s, str) and (not s or s[0].isspace() or s[-1].isspace()):
                    # The cut before this stretch was not safe: its text is cut with more care.
                    self.known[s] = -1
                    continue
                own = SPLIT.findall(s[0] if isinstance(s, tuple) else " " + s)
                words += [w.encode() for w in own]
                counts.append(len(own))
                known.append(s)
            if known:
                self._store(known, b"".join(words), np.array([*map(len, words)], np.int64), np.array(counts))

    def _store(self, stretches: list, text: bytes, sizes: np.ndarray, counts: np.ndarray) -> None:
        """Merge the words in ``text`` and keep their ids; ``counts`` says how many words a stretch has."""
        ids, n = self.merge_words(text, sizes)
        ends = np.concatenate(([0], np.cumsum(n)))[np.cumsum(counts)]
        lengths = np.diff(ends, prepend=0)
        self.known |= zip(stretches, range(len(self.starts), len(self.starts) + len(stretches)))
        self.starts = np.concatenate((self.starts, len(self.ids) + ends - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.ids = np.concatenate((self.ids, ids))

    def _stretches(self, text: str) -> list[str | tuple[str]]:
        first, *rest = text.split(" ")
        return [(first,), *rest]

    def _careful(self, text: str) -> list[str | tuple[str]]:
        """Stretches of a text that has white space next to a space, each as a whole."""
        return [(s,) for s in re.split(r"(?<=\S)(?= \S)", text)]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the tokenizer gives them without adding special tokens."""
        parts = [self.cut.split(t) if self.cut else [t] for t in texts]
        plain = [p for own in parts for p in own[::2] if p]
        if len(self.known) > KEPT:
            self._forget()
        cut = [self._stretches(p) for p in plain]
        self._learn(itertools.chain.from_iterable(cut))
        encoded = iter([self._gather(own, text) for own, text in zip(cut, plain)])
        out = []
        for own in parts:
            ids = [
                np.array([self.special[p]], np.int32) if i % 2 else next(encoded)
                for i, p in enumerate(own)
                if p
            ]
            out.append(np.concatenate(ids) if ids else np.empty(0, np.int32))
        return out

    def _gather(self, stretches: list[str | tuple[str]], text: str) -> np.ndarray:
        at = np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches))
        # White space at the end of the first stretch is next to a space as well.
        first = stretches[0][0]
        if (len(at) > 1 and (not first or first[-1].isspace())) or at.min() < 0:
            careful = self._careful(text)
            self._learn(careful)
            at = np.fromiter(map(self.known.__getitem__, careful), np.int64, len(careful))
        return self.ids[ragged(self.starts[at], self.lengths[at])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        at = ragged(self.token_start[ids], self.token_length[ids])
        return self.token_bytes[at].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return BytePairEncoder(path)


def round_trips(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, decode the ids again and give digests of both.

    ``vocabulary`` is the path of the tokenizer's JSON file on every machine. A NULL text
    counts as empty: no ids. Repeated rows give repeated results, an empty table none.

    Returns one row per input row: ``<id_column>, n_tokens, ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the text in UTF-8).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            counts, ids_digests, text_digests = [], [], []
            for texts in groups(x.as_py() for x in batch.column(1)):
                for ids in bpe.encode_batch(texts):
                    counts.append(len(ids))
                    ids_digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    text_digests.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(ids_digests, pa.string()),
                    pa.array(text_digests, pa.string()),
                ],
                names=[id_column, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = docs.select(id_column, text_column)
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(
        run, f"`{id_column}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
