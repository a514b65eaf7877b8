"""Packing of examples into training sequences as vector bin packing.

An example takes up three things in a sequence: tokens, one segment, and tokens that
bear loss (the answers, for instruction data). Each partition packs its own examples
from a pool. A sequence is filled by the dot-product heuristic: of the examples that
fit, the one whose sizes point most in the direction of the room that is left goes
next. Where nothing in the pool fits whole, an example is cut to fill the gap, so
sequences are full unless another limit is reached first.

Parts that fill a sequence alone go out at once; only what is left of each example
enters the pool, whose size is fixed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from mailpulse.llm.byte_pairs import encoder
from mailpulse.llm.texts import groups

#: Examples a task chooses from.
POOL = 2048


@dataclass
class Example:
    """A piece of a document: its token ids, which of them bear loss, and where it starts."""

    document: object
    start: int
    ids: np.ndarray
    loss: np.ndarray | None = None

    def cut(self, length: int) -> tuple[Example, Example]:
        """The first ``length`` tokens and the rest."""
        parts = (slice(None, length), slice(length, None))
        loss = [None if self.loss is None else self.loss[p] for p in parts]
        return (
            Example(self.document, self.start, self.ids[parts[0]], loss[0]),
            Example(self.document, self.start + length, self.ids[parts[1]], loss[1]),
        )


class Packer:
    """Fills sequences with examples under limits on tokens, segments and loss-bearing tokens."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int | None = None):
        self.max_tokens, self.max_segments = max_tokens, max_segments
        self.max_loss = max_loss_tokens or max_tokens
        self.limits = np.array([max_tokens, max_segments, self.max_loss], float)
        self.items: list[Example | None] = [None] * POOL
        self.sizes = np.zeros((POOL, 3))
        self.free = [*range(POOL)]

    def _put(self, item: Example) -> None:
        at = self.free.pop()
        self.items[at] = item
        loss = len(item.ids) if item.loss is None else int(item.loss.sum())
        self.sizes[at] = len(item.ids), 1, loss

    def _take(self, at: int) -> Example:
        item, self.items[at] = self.items[at], None
        self.sizes[at] = 0
        self.free.append(at)
        return item

    def _whole(self, item: Example) -> bool:
        return item.loss is None and self.max_loss >= self.max_tokens

    def _head(self, item: Example, room: np.ndarray) -> int:
        """How many first tokens of an example fit into the room."""
        most = int(min(room[0], len(item.ids)))
        if item.loss is None:
            return min(most, int(room[2]))
        return int(np.searchsorted(np.cumsum(item.loss[:most]), room[2], side="right"))

    def _fill(self, length: int) -> list[Example]:
        """One sequence of at most ``length`` tokens from the pool."""
        room = np.array([length, self.max_segments, min(self.max_loss, length)], float)
        sequence = []
        while room[0] >= 1 and room[1] >= 1:
            used = self.sizes[:, 1] > 0
            fits = used & (self.sizes <= room).all(axis=1)
            if room[1] == 1:  # the last segment has to fill what is left
                fits &= self.sizes[:, 0] == room[0]
            if fits.any():
                score = np.where(fits, (self.sizes / self.limits) @ (room / self.limits), -1)
                item = self._take(int(score.argmax()))
            else:
                longest = int(np.where(used, self.sizes[:, 0], -1).argmax())
                if not used[longest]:
                    break
                item = self._take(longest)
                n = self._head(item, room)
                if n < len(item.ids):
                    head, rest = item.cut(n)
                    self._put(rest)
                    item = head
                if not n:
                    break
            sequence.append(item)
            loss = len(item.ids) if item.loss is None else int(item.loss.sum())
            room -= (len(item.ids), 1, loss)
        return sequence

    def pack(self, examples: Iterable[Example]) -> Iterator[list[Example]]:
        """The sequences, in the order in which they are filled."""
        for item in examples:
            while self._whole(item) and len(item.ids) >= self.max_tokens:
                head, item = item.cut(self.max_tokens)
                yield [head]
            if not len(item.ids):
                continue
            while len(self.free) < 2:
                yield self._fill(self.max_tokens)
            self._put(item)
        while left := int(self.sizes[:, 0].sum()):
            # A sequence whose length is a power of two needs no padding: end on such ones.
            yield self._fill(min(self.max_tokens, 1 << left.bit_length() - 1))


PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, loss_tokens long"


def packed_documents(
    docs: DataFrame,
    vocabulary: str,
    max_tokens: int = 1024,
    max_segments: int = 128,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    max_loss_tokens: int | None = None,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``max_tokens`` tokens.

    ``vocabulary`` is the path of the tokenizer's JSON file on every machine. Each document
    is the ids of its text and ``end_id``; a NULL or empty text is ``end_id`` alone. Each id
    lies in exactly one piece. Repeated rows are packed each for itself; an empty table gives
    no rows.

    For instruction data, ``prompt_column`` names what stands before each text: it is encoded
    on its own, comes first and bears no loss. ``max_loss_tokens`` limits the tokens of a
    sequence that bear loss; without it only ``max_tokens`` does.

    Returns one row per piece: ``<id_column>, start`` (ids of its document before it),
    ``length, ids_crc32`` (of the ids as little-endian unsigned 32-bit integers),
    ``doc_tokens, sequence_id, offset`` (in the sequence) and ``loss_tokens``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)

        def encoded(column: pa.Array) -> Iterator[np.ndarray]:
            for texts in groups(x.as_py() for x in column):
                yield from bpe.encode_batch(texts)

        def examples() -> Iterator[Example]:
            for batch in batches:
                names = (x.as_py() for x in batch.column(0))
                if prompt_column is None:
                    for name, ids in zip(names, encoded(batch.column(1))):
                        ids = np.append(ids, end_id).astype("<u4")
                        yield Example((name, len(ids)), 0, ids)
                else:
                    for name, ids, prompt in zip(names, encoded(batch.column(1)), [*encoded(batch.column(2))]):
                        ids = np.concatenate((prompt, ids, [end_id])).astype("<u4")
                        yield Example((name, len(ids)), 0, ids, np.arange(len(ids)) >= len(prompt))

        sequence = TaskContext.get().partitionId() << 36
        rows: list[tuple] = []
        for pieces in Packer(max_tokens, max_segments, max_loss_tokens).pack(examples()):
            offset = 0
            for p in pieces:
                name, tokens = p.document
                loss = len(p.ids) if p.loss is None else int(p.loss.sum())
                rows.append((name, p.start, len(p.ids), zlib.crc32(p.ids.tobytes()), tokens, sequence, offset, loss))
                offset += len(p.ids)
            sequence += 1
            if len(rows) >= 10_000:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        names = [id_column, *(x.split()[0] for x in PIECES.split(", "))]
        first, *rest = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(first, arrow), *(pa.array(c, pa.int64()) for c in rest)], names=names)

    rows = docs.select(id_column, text_column, *([] if prompt_column is None else [prompt_column]))
    arrow = to_arrow_type(rows.schema[id_column].dataType)
    return rows.mapInArrow(run, f"`{id_column}` {rows.schema[id_column].dataType.simpleString()}, {PIECES}")
