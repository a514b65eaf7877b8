"""Ranked lexical search by Block-Max MaxScore over an index in shards.

Each task indexes its own documents in shards of a bounded size. A shard holds, for
every term that some query asks for, its documents in compressed blocks, and for each
block the pairs of occurrences and text length that no other pair of the block beats.
From these pairs follows the highest score in a block whatever the corpus turns out
to be, so the texts are read once, before its figures are known.

A query takes its terms by falling bound. The first ones are essential: their lists
are read whole and raise the score that a document has to reach. As soon as all other
bounds together stay below it, the rest of the lists can only add to documents already
found. For those, the block maxima reject most documents before a block is decompressed.

A small part of the shards is searched first. Its merged heaps give every query a score
to beat in all others, which then return few rows. The heaps of all shards merge in a
ranking per query.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from mailpulse.session import reliable_checkpoint

#: Documents and bytes of text in a shard, at most (a longer text is a shard of its own).
SHARD_DOCUMENTS = 1 << 15
SHARD_BYTES = 1 << 27
#: Documents in a block of a list.
BLOCK = 128
#: Queries answered in one pass over the index.
QUERIES_AT_ONCE = 5_000
#: One shard in so many is searched first.
FIRST_SHARDS = 16
#: Bytes of a text that are split into terms at a time.
STRETCH = 1 << 22

#: Terms are runs of ASCII letters, digits and all other characters; capitals A-Z count as small.
FOLDED = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)
)


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a stretch of it at a time."""
    at = 0
    folded = text.translate(FOLDED)
    while at < len(folded):
        end = folded.find(b" ", at + STRETCH)
        end = len(folded) if end < 0 else end
        yield folded[at:end].split()
        at = end


class ShardBuilder:
    """Collects documents and writes their lists as one row of the index."""

    def __init__(self, vocabulary: dict[bytes, int]):
        self.vocabulary = vocabulary
        self.ids: list[pa.Array] = []
        self.lengths: list[int] = []
        self.found: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def full(self) -> bool:
        return len(self.lengths) >= SHARD_DOCUMENTS or self.size >= SHARD_BYTES

    def add(self, ids: pa.Array, texts: list[bytes | None]) -> None:
        """Count the terms of some documents."""
        keys = []
        for text in texts:
            length, document = 0, len(self.lengths)
            for terms in terms_of(text or b""):
                codes = np.fromiter(map(self.vocabulary.get, terms, itertools.repeat(-1)), np.int64, len(terms))
                keys.append(codes[codes >= 0] << 32 | document)
                length += len(terms)
            self.lengths.append(length)
            self.size += len(text or b"")
        self.ids.append(ids)
        if keys:
            self.found.append(np.unique(np.concatenate(keys), return_counts=True))

    def row(self, shard: int) -> dict:
        """The shard; its documents are in the order of their ids, so that equal scores rank by position."""
        ids = pa.concat_arrays(self.ids)
        order = pc.array_sort_indices(ids).to_numpy()
        position = np.empty(len(order), np.int64)
        position[order] = np.arange(len(order))
        lengths = np.array(self.lengths, np.int64)[order]

        keys, times = (np.concatenate(x) for x in zip(*self.found)) if self.found else (np.empty(0, np.int64),) * 2
        # A long text adds to one document's count from several stretches.
        keys = (keys >> 32 << 32) | position[keys & 0xFFFFFFFF]
        keys, at = np.unique(keys, return_inverse=True)
        times = np.bincount(at, weights=times, minlength=len(keys)).astype(np.int64)
        term, document = keys >> 32, keys & 0xFFFFFFFF

        starts = np.flatnonzero(np.diff(term, prepend=-1))
        holders = np.diff(starts, append=len(term))
        packed, widths = [], []
        for start, n in zip(starts.tolist(), holders.tolist()):
            gaps = np.diff(document[start : start + n], prepend=0)
            own = times[start : start + n]
            kinds = [np.min_scalar_type(gaps.max()), np.min_scalar_type(own.max())]
            packed += [gaps.astype(kinds[0]).tobytes(), own.astype(kinds[1]).tobytes()]
            widths.append(kinds[0].itemsize * 16 + kinds[1].itemsize)

        within = np.arange(len(term)) - np.repeat(starts, holders)
        block = np.cumsum(within % BLOCK == 0) - 1
        block_starts = np.flatnonzero(np.diff(block, prepend=-1))
        order = np.lexsort((lengths[document], -times, block))
        # The shortest text so far, by falling number of occurrences; each block starts anew.
        shortest = lengths[document[order]] - (block[order] << 40)
        best = shortest < np.concatenate(([np.iinfo(np.int64).max], np.minimum.accumulate(shortest)[:-1]))
        best = order[best]
        return {
            "shard": shard,
            "documents": int((lengths > 0).sum()),
            "terms": int(lengths.sum()),
            "ids": ids.take(pa.array(np.argsort(position))),
            "lengths": lengths,
            "lists": term[starts],
            "holders": holders,
            "widths": np.array(widths, np.int64),
            "block_last": document[np.append(block_starts[1:], len(term))[: len(block_starts)] - 1],
            "best_block": block[best],
            "best_times": times[best],
            "best_length": lengths[document[best]],
            "postings": b"".join(packed),
        }


NUMBERS = ["lengths", "lists", "holders", "widths", "block_last", "best_block", "best_times", "best_length"]


def index_shards(docs: DataFrame, vocabulary: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """The lists of the vocabulary's terms in all documents, one row per shard."""
    rows = docs.select(id_column, F.encode(F.col(text_column), "UTF-8").alias("text"))
    kind = rows.schema[id_column].dataType
    arrow = to_arrow_type(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = ShardBuilder(vocabulary)
        for number in itertools.count(TaskContext.get().partitionId(), 1 << 32):
            for batch in batches:
                builder.add(batch.column(0), batch.column(1).to_pylist())
                if builder.full():
                    break
            if not builder.lengths:
                return
            row, builder = builder.row(number), ShardBuilder(vocabulary)
            yield pa.RecordBatch.from_arrays(
                [
                    *(pa.array([row[c]], pa.int64()) for c in ("shard", "documents", "terms")),
                    pa.ListArray.from_arrays([0, len(row["ids"])], row["ids"].cast(arrow)),
                    *(pa.array([row[c]], pa.list_(pa.int64())) for c in NUMBERS),
                    pa.array([row["postings"]], pa.binary()),
                ],
                names=["shard", "documents", "terms", "ids", *NUMBERS, "postings"],
            )

    return rows.mapInArrow(
        run,
        f"shard long, documents long, terms long, ids array<{kind.simpleString()}>, "
        + ", ".join(f"{c} array<long>" for c in NUMBERS)
        + ", postings binary",
    )


class Shard:
    """A shard in memory, with the scores that the corpus gives its documents."""

    def __init__(self, row: dict, documents: int, terms: int):
        for name in NUMBERS:
            setattr(self, name, row[name].values.to_numpy())
        self.norm = 50 + 50 * self.lengths * documents // max(terms, 1)
        self.place = {code: i for i, code in enumerate(self.lists.tolist())}
        blocks = -(-self.holders // BLOCK)
        self.first_block = np.cumsum(blocks) - blocks
        self.blocks = blocks
        size = self.holders * (self.widths // 16 + self.widths % 16)
        self.offset = np.cumsum(size) - size
        self.postings = row["postings"].as_buffer()
        top = self.impact(self.best_times, 50 + 50 * self.best_length * documents // max(terms, 1))
        starts = np.flatnonzero(np.diff(self.best_block, prepend=-1))
        self.block_top = np.maximum.reduceat(top, starts) if len(top) else top

    @staticmethod
    def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
        """What a term adds to a score, before its weight."""
        return 1_000_000_000 * times // (1000 * times + 20 * norm)

    def tops(self, at: int) -> np.ndarray:
        """The highest impact in each block of a list."""
        return self.block_top[self.first_block[at] : self.first_block[at] + self.blocks[at]]

    def lasts(self, at: int) -> np.ndarray:
        return self.block_last[self.first_block[at] : self.first_block[at] + self.blocks[at]]

    def read(self, at: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a list and their impacts, of all blocks or of some."""
        n, width, offset = int(self.holders[at]), int(self.widths[at]), int(self.offset[at])
        gaps = np.frombuffer(self.postings, f"u{width // 16}", n, offset)
        times = np.frombuffer(self.postings, f"u{width % 16}", n, offset + n * (width // 16))
        if blocks is None:
            document = np.cumsum(gaps, dtype=np.int64)
        else:
            inside = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            inside = inside[inside < n]
            start = np.flatnonzero(inside % BLOCK == 0)
            sums = np.cumsum(gaps[inside], dtype=np.int64)
            before = np.where(blocks > 0, self.lasts(at)[blocks - 1], 0)
            shift = before - np.where(start > 0, sums[start - 1], 0)
            document, times = sums + np.repeat(shift, np.diff(start, append=len(inside))), times[inside]
        return document, self.impact(times.astype(np.int64), self.norm[document])

    def best(self, terms: list[int], weights: list[int], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of the ``k`` best documents that reach the score ``least``."""
        lists = [(w * int(self.tops(self.place[t]).max()), self.place[t], w) for t, w in zip(terms, weights) if t in self.place]
        lists.sort(reverse=True)
        bounds = np.array([bound for bound, _, _ in lists], np.int64)
        left = np.append(np.cumsum(bounds[::-1])[::-1], 0)
        scores = np.zeros(len(self.lengths), np.int64)

        def raised(values: np.ndarray) -> int:
            return max(least, int(np.partition(values, -k)[-k])) if len(values) >= k else least

        essential = 0
        while essential < len(lists) and left[essential] >= least:
            _, at, weight = lists[essential]
            document, impact = self.read(at)
            scores[document] += weight * impact
            essential += 1
            least = raised(scores)

        found = np.flatnonzero(scores + left[essential] >= least)
        found = found[scores[found] > 0]
        others = lists[essential:]
        if others and len(found):
            most = np.zeros((len(others), len(found)), np.int64)
            block = np.zeros_like(most)
            for i, (_, at, weight) in enumerate(others):
                block[i] = np.searchsorted(self.lasts(at), found)
                most[i] = weight * np.append(self.tops(at), 0)[block[i]]
            hope = scores[found] + most.sum(axis=0)
            for i, (_, at, weight) in enumerate(others):
                keep = hope >= least
                found, most, block, hope = found[keep], most[:, keep], block[:, keep], hope[keep]
                wanted = np.unique(block[i][most[i] > 0])
                if not len(wanted):
                    continue
                document, impact = self.read(at, wanted)
                place = np.minimum(np.searchsorted(document, found), len(document) - 1)
                gain = np.where(document[place] == found, weight * impact[place], 0)
                scores[found] += gain
                hope += gain - most[i]
                least = raised(scores[found])
        order = np.lexsort((found, -scores[found]))[:k]
        found = found[order]
        found = found[scores[found] >= least]
        return found, scores[found]


def _search(
    index: DataFrame, queries: list[tuple], weights: dict[int, int], corpus: tuple[int, int], k: int, least: dict[int, int]
) -> DataFrame:
    """The best documents of each shard for each query: ``query, id, score``."""
    asked = [(q, [t for t in terms if weights.get(t)]) for q, (_, terms) in enumerate(queries)]
    kind = index.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.schema.names
            for i in range(batch.num_rows):
                row = {name: batch.column(c)[i] for c, name in enumerate(names)}
                shard = Shard(row, *corpus)
                owners, positions, scores = [], [], []
                for q, terms in asked:
                    position, score = shard.best(terms, [weights[t] for t in terms], k, least.get(q, 1))
                    owners.append(np.full(len(position), q))
                    positions.append(position)
                    scores.append(score)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(owners), pa.int64()),
                        row["ids"].values.take(pa.array(np.concatenate(positions))),
                        pa.array(np.concatenate(scores), pa.int64()),
                    ],
                    names=["query", "id", "score"],
                )

    return index.mapInArrow(run, f"query long, id {kind}, score long")


def _ranked(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``k`` documents that fit each item's text best.

    Terms are runs of letters, digits and characters outside ASCII; capitals A-Z count as
    small. A term counts once per item. Rare terms weigh more, and a term's occurrences
    count less the more there are and the longer the document is. Equal scores rank by
    rising id, missing ids last. Documents and items without terms (NULL or empty texts)
    find nothing; repeated rows count and are answered each for itself. Empty tables give
    no rows.

    Items are answered in groups of about ``QUERIES_AT_ONCE``, each in a pass over the
    documents. Returns ``<item_id_column>, rank, <id_column>, score``.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id_column).alias("item"), F.encode(F.col(item_text_column), "UTF-8").alias("text"))
    groups = max(1, -(-items.count() // QUERIES_AT_ONCE))
    spread = F.pmod(F.xxhash64("item", "text"), F.lit(groups))
    item_type, id_type = items.schema["item"].dataType.simpleString(), docs.schema[id_column].dataType.simpleString()
    answers = []
    for group in range(groups):
        vocabulary: dict[bytes, int] = {}
        queries = []
        for item, text in items.where(spread == group).collect():
            terms = {t for stretch in terms_of(bytes(text or b"")) for t in stretch}
            queries.append((item, [vocabulary.setdefault(t, len(vocabulary)) for t in sorted(terms)]))
        if not vocabulary:
            continue
        index = reliable_checkpoint(index_shards(docs, vocabulary, id_column, text_column))
        documents, terms = index.agg(F.sum("documents"), F.sum("terms")).first()
        if not documents:
            continue
        holders = index.select(F.inline(F.arrays_zip("lists", "holders"))).groupBy("lists").agg(F.sum("holders"))
        weights = {
            term: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for term, n in holders.collect()
        }
        first = F.col("shard") % FIRST_SHARDS == 0
        corpus = (documents, terms)
        early = reliable_checkpoint(_ranked(_search(index.where(first), queries, weights, corpus, k, {}), k)).drop("rank")
        least = early.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("score")).where(F.col("n") == k)
        rest = _search(index.where(~first), queries, weights, corpus, k, {q: s for q, _, s in least.collect()})
        names = spark.createDataFrame([(q, item) for q, (item, _) in enumerate(queries)], f"query long, item {item_type}")
        answers.append(_ranked(early.unionByName(rest), k).join(F.broadcast(names), "query"))
    if not answers:
        return spark.createDataFrame([], f"`{item_id_column}` {item_type}, rank int, `{id_column}` {id_type}, score long")
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found.select(F.col("item").alias(item_id_column), "rank", F.col("id").alias(id_column), "score")
