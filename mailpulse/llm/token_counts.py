"""Exact token counts of every prefix of a text, for a SentencePiece BPE vocabulary.

The last token of a prefix settles all tokens before it: the encoding of ``text[:i]``
is that of ``text[:i - n]`` and one more token of ``n`` characters, for the only token
that may follow the last one of ``text[:i - n]``. One pass over the characters
therefore gives the exact count at each of them, and with it answers how many tokens a
cut text has and how much of a text a budget of tokens holds, without encoding again.

Two tokens may follow each other if merging their joined characters would give just
these two. That is decided by undoing their merges along the seam, not by encoding.

No token spans the end of a word, so counts are kept per word while a task runs. New
words are taken in sorted order: where one begins like the last, the pass goes on from
the end of their common prefix.
"""

from __future__ import annotations

import bisect
import functools
import itertools
import os.path
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.texts import groups

#: Words whose counts are kept in a task.
KEPT = 600_000
SPACE = "▁"


class PrefixCounter:
    """Counts the tokens of all prefixes as the vocabulary's own encoder would."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.normalize = model.normalize
        pieces = {}
        for i in range(model.get_piece_size()):
            if not (model.is_unknown(i) or model.is_control(i) or model.is_byte(i) or model.is_unused(i)):
                pieces[model.id_to_piece(i)] = -model.get_score(i)
        #: A piece's rank: pairs whose joined piece has a lower one merge first.
        self.rank = pieces
        self.beginnings = {p[:n] for p in pieces for n in range(len(p) + 1)}
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("this vocabulary has tokens that go on after the end of a word")
        self.parts = functools.lru_cache(maxsize=None)(self._parts)
        self.follows = functools.lru_cache(maxsize=400_000)(self._follows)
        self.ends = functools.lru_cache(maxsize=400_000)(self._ends)
        self.known: dict[str, int] = {}
        #: The word of the last pass and, for each of its prefixes, the longest end of it that
        #: begins a token, its last token and its count.
        self.word, self.open, self.last, self.counts = "", [""], [""], [0]

    def _ends(self, text: str) -> tuple[str, list[str]]:
        """The longest end of ``text`` that begins a token, and the longer tokens that end here."""
        while text not in self.beginnings:
            text = text[1:]
        return text, [text[i:] for i in range(len(text) - 1) if text[i:] in self.rank]

    def _parts(self, piece: str) -> tuple[str, str] | None:
        """The two tokens whose merge made this one; None for a single character."""
        symbols = [*piece]
        while len(symbols) > 2:
            ranks = [self.rank.get(a + b, np.inf) for a, b in itertools.pairwise(symbols)]
            at = ranks.index(min(ranks))
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return (symbols[0], symbols[1]) if len(symbols) == 2 else None

    def _follows(self, left: str, right: str) -> bool:
        """Whether these two tokens stay apart when their joined characters are merged.

        Going back in time, the later merge of the two is undone first. At no time may
        the pieces at the seam have had a merge that came before the next one there; of
        equal ranks, the one further left comes first.
        """
        before, left_wins = np.inf, False
        while True:
            joined = self.rank.get(left + right)
            if joined is not None and (joined < before or (joined == before and not left_wins)):
                return False
            a = self.rank[left] if len(left) > 1 else -np.inf
            b = self.rank[right] if len(right) > 1 else -np.inf
            if a == b == -np.inf:
                return True
            if a > b:
                before, left_wins, left = a, True, self.parts(left)[1]
            else:
                before, left_wins, right = b, False, self.parts(right)[0]

    def _missing(self, char: str) -> int:
        """Tokens of a character that no merge touches: itself, or one for each byte."""
        return 1 if char in self.rank else len(char.encode())

    def word_prefixes(self, word: str) -> list[int]:
        """The token counts of ``"", word[:1], word[:2], ...`` of a normalised word."""
        ends, follows = self.ends, self.follows
        same = len(os.path.commonprefix((self.word, word)))
        opened, last, counts = (x[: same + 1] for x in (self.open, self.last, self.counts))
        for end, char in enumerate(word[same:], same + 1):
            begun, tokens = ends(opened[-1] + char)
            opened.append(begun)
            for token in tokens:
                start = end - len(token)
                if not start or follows(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:
                last.append(char)
                counts.append(counts[-1] + self._missing(char))
        self.word, self.open, self.last, self.counts = word, opened, last, counts
        return counts

    @staticmethod
    def words(normalized: str) -> list[str]:
        """The words of a normalised text, each with the spaces before it."""
        first, *rest = normalized.split(SPACE)
        if "" in rest:  # several spaces in a row, or one at the end
            return re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", normalized)
        return [*([first] if first else []), *(SPACE + w for w in rest)]

    def prefixes(self, text: str) -> np.ndarray:
        """The count at every prefix of the normalised text, the empty one first."""
        counts, total = [0], 0
        for word in self.words(self.normalize(text)):
            own = self.word_prefixes(word)
            counts += [total + n for n in own[1:]]
            total += own[-1]
        return np.array(counts, np.int64)

    def count_batch(self, texts: list[str]) -> list[int]:
        """The last prefix count of each text."""
        cut = [self.words(self.normalize(t)) for t in texts]
        if len(self.known) > KEPT:
            self.known.clear()
        known = self.known
        for word in sorted({w for words in cut for w in words if w not in known}):
            known[word] = self.word_prefixes(word)[-1]
        return [sum(map(known.__getitem__, words)) for words in cut]

    def fitting(self, text: str, budget: int) -> str:
        """The longest prefix of the normalised text, up to a word's end, within the budget of tokens."""
        words = self.words(self.normalize(text))
        totals = [*itertools.accumulate(self.word_prefixes(w)[-1] for w in words)]
        return "".join(words[: bisect.bisect_right(totals, budget)])


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """The counter of a vocabulary file, loaded once in each Python process."""
    return PrefixCounter(path)


def token_counts(
    docs: DataFrame, vocabulary: str, limit: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Count the tokens of every whole text and say which are over a limit.

    ``vocabulary`` is the path of the SentencePiece model on every machine; no begin, end
    or other special tokens are counted, and special strings in a text are plain text. A
    NULL text counts as empty: no tokens. Repeated rows give repeated results, an empty
    table none.

    Returns one row per input row: ``<id_column>, n_bytes`` (in UTF-8), ``n_tokens`` and
    ``over_limit``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes = counter(vocabulary)
        for batch in batches:
            counts = [
                n for texts in groups(x.as_py() for x in batch.column(2)) for n in prefixes.count_batch(texts)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                names=[id_column, "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(id_column, F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema[id_column].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_column}` {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit
    )
