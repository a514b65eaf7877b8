"""Phrases whose words keep company, counted over a prefix-free parse of the corpus.

Texts are cut into chunks where their own words say so, so repeated passages give the
same chunks wherever they stand. The different chunks of a language form a dictionary
with the number of times each occurs, and phrases are counted once per chunk of the
dictionary, weighted. A chunk reaches two words into the next one; a phrase belongs to
the chunk that owns its first word, so overlaps count once.

A phrase is no more frequent than its parts. Word pairs are therefore counted first, by
hash, and the frequent ones are marked in a bit field of bounded size. Only phrases all
of whose pairs are marked are counted as texts. A hash that two pairs share lets more
phrases through, never fewer, and what is left is counted exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailpulse.llm.byte_pairs import ragged
from mailpulse.llm.texts import mix
from mailpulse.session import reliable_checkpoint, work_path

#: A chunk has about so many words.
CHUNK_WORDS = 32
#: Bytes of text that a task works on at a time.
AT_ONCE = 1 << 23
#: Pairs are told apart by so many bits of their hash while they are counted.
PAIR_BITS = 40
#: The most bits that mark frequent pairs, and how many there are for each such pair.
MOST_BITS = 1 << 30
BITS_PER_PAIR = 32

#: Small letters; a space for blanks, a line feed for what ends a piece of text.
PIECES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else 0x0A if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b for b in range(256)
)
BLANKS = re.compile(b"  +")


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words start and end in texts that end in a line feed."""
    edges = np.flatnonzero(np.diff((data != 0x20) & (data != 0x0A), prepend=False))
    return edges[::2], edges[1::2]


def chunks_of(texts: list[bytes]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """The chunks of some texts: which text each is from, its bytes and how many of them it owns."""
    folded = [BLANKS.sub(b" ", t.translate(PIECES)) for t in texts]
    joined = b"\n".join([*folded, b""])
    data = np.frombuffer(joined, np.uint8)
    start, end = _words(data)
    if not len(start):
        return start, [], start
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in folded]), start, side="right")
    beginning = (end - start).astype(np.uint64)
    for i in range(4):
        beginning = beginning << np.uint64(8) | data[np.minimum(start + i, end - 1)]
    cut = mix(beginning + mix(np.roll(beginning, -1))) % np.uint64(CHUNK_WORDS) == 0
    cut |= np.diff(text, prepend=-1) != 0
    first = np.flatnonzero(cut)
    following = np.append(first[1:], len(start))
    last = np.searchsorted(text, text[first], side="right") - 1
    reach = np.minimum(following + 1, last)
    until = end[reach]
    owned = np.where(following <= last, start[np.minimum(following, last)], until) - start[first]
    return text[first], [joined[a:b] for a, b in zip(start[first].tolist(), until.tolist())], owned


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of several batches at a time."""
    own, size = [], 0
    for batch in batches:
        own.append(batch)
        size += batch.nbytes
        if size >= AT_ONCE:
            yield pa.Table.from_batches(own)
            own, size = [], 0
    if own:
        yield pa.Table.from_batches(own)


def chunk_dictionary(docs: DataFrame, text_column: str, lang_column: str) -> DataFrame:
    """The different chunks of each language: ``lang, chunk, owned`` and how many ``times`` each occurs."""
    rows = docs.select(
        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"),
        F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8").alias("text"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, chunks, owned = chunks_of(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(text)), pa.array(chunks, pa.binary()), pa.array(owned, pa.int64())],
                names=["lang", "chunk", "owned"],
            )

    return (
        rows.mapInArrow(run, "lang string, chunk binary, owned long")
        .groupBy("lang", "chunk", "owned")
        .agg(F.count("*").alias("times"))
    )


class Phrases:
    """The words of some chunks, and the pairs that they form."""

    def __init__(self, table: pa.Table):
        chunks = table["chunk"].to_pylist()
        self.data = np.frombuffer(b"\n".join([*chunks, b""]), np.uint8)
        self.start, self.end = _words(self.data)
        ends = np.cumsum([len(c) + 1 for c in chunks])
        self.chunk = np.searchsorted(ends, self.start, side="right")
        offset = self.start - (ends - [len(c) + 1 for c in chunks])[self.chunk]
        self.owned = offset < table["owned"].to_numpy()[self.chunk]
        self.times = table["times"].to_numpy()[self.chunk]
        langs = table["lang"].combine_chunks().dictionary_encode()
        salts = [int.from_bytes(hashlib.md5(x.encode()).digest()[:8]) for x in langs.dictionary.to_pylist()]
        salt = np.array(salts, np.uint64)[langs.indices.to_numpy()][self.chunk]

        place = np.arange(self.start[0], len(self.data)) - np.repeat(self.start, np.diff(self.start, append=len(self.data)))
        letters = self.data[self.start[0] :]
        hashed = mix(place.astype(np.uint64) << np.uint64(8) | letters)
        hashed[(letters == 0x20) | (letters == 0x0A)] = 0
        self.word = mix(np.add.reduceat(hashed, self.start - self.start[0]) + salt)
        # Two words stand together when one blank parts them.
        following = np.append(self.start[1:], -1)
        self.together = (following == self.end + 1) & (self.data[self.end] == 0x20)
        self.pair = mix(self.word + mix(np.roll(self.word, -1)))

    def totals(self, keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each different key of the words ``at``, one word that has it, and how often it occurs."""
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        return keys[order[first]], at[order[first]], np.add.reduceat(self.times[at[order]], first) if len(first) else first


def frequent_pairs(dictionary: DataFrame, least: int) -> np.ndarray:
    """A bit field in which every pair of words that occurs at least ``least`` times is marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches):
            phrases = Phrases(table)
            at = np.flatnonzero(phrases.owned & phrases.together)
            pairs, _, times = phrases.totals(phrases.pair[at] & np.uint64((1 << PAIR_BITS) - 1), at)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(times, pa.int64())], names=["pair", "times"])

    pairs = reliable_checkpoint(
        dictionary.mapInArrow(run, "pair long, times long")
        .groupBy("pair")
        .agg(F.sum("times").alias("times"))
        .where(F.col("times") >= least)
        .select("pair")
    )
    bits = min(MOST_BITS, max(1 << 16, 1 << (BITS_PER_PAIR * pairs.count()).bit_length()))
    slot = F.col("pair").bitwiseAND(F.lit(bits - 1))
    marked = (
        pairs.groupBy(F.shiftright(slot, 6).alias("at"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))).alias("bits"))
        .toArrow()
    )
    field = np.zeros(bits >> 6, np.uint64)
    field[marked["at"].to_numpy()] = marked["bits"].to_numpy().view(np.uint64)
    return field


def phrase_counts(dictionary: DataFrame, least: int) -> DataFrame:
    """Words and phrases of up to three words with how often each occurs, if at least ``least`` times.

    Returns ``lang, words, phrase, times``; the row of no words has all words of the language.
    """
    field = dictionary.sparkSession.sparkContext.broadcast(frequent_pairs(dictionary, least))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = field.value
        for table in _gathered(batches):
            phrases = Phrases(table)
            slot = phrases.pair & np.uint64((len(marks) << 6) - 1)
            likely = phrases.together & (marks[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1) > 0)
            triple = likely & np.append(likely[1:], False)
            langs = table["lang"].combine_chunks()
            for words, keys, there in (
                (0, np.zeros(len(likely), np.uint64), phrases.owned),
                (1, phrases.word, phrases.owned),
                (2, phrases.pair, phrases.owned & likely),
                (3, mix(phrases.pair + mix(np.roll(phrases.word, -2), 1)), phrases.owned & triple),
            ):
                at = np.flatnonzero(there)
                if not words:
                    for lang in langs.unique().to_pylist():
                        own = pc.equal(langs, lang).to_numpy(zero_copy_only=False)[phrases.chunk[at]]
                        yield as_batch(pa.array([lang]), 0, pa.array([""]), [int(phrases.times[at[own]].sum())])
                    continue
                _, one, times = phrases.totals(keys[at], at)
                start = phrases.start[one]
                lengths = phrases.end[one + words - 1] - start
                text = phrases.data[ragged(start, lengths)]
                ends = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
                texts = pa.StringArray.from_buffers(len(one), pa.py_buffer(ends), pa.py_buffer(text))
                yield as_batch(langs.take(pa.array(phrases.chunk[one])), words, texts, times)

    def as_batch(langs: pa.Array, words: int, texts: pa.Array, times) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [langs, pa.array(np.full(len(texts), words, np.int32)), texts, pa.array(times, pa.int64())],
            names=["lang", "words", "phrase", "times"],
        )

    return (
        dictionary.mapInArrow(run, "lang string, words int, phrase string, times long")
        .groupBy("lang", "words", "phrase")
        .agg(F.sum("times").alias("times"))
        .where((F.col("times") >= least) | (F.col("words") == 0))
    )


def cohesion(together: Column, left: Column, right: Column) -> Column:
    """A million times the share of a phrase in its parts, squared; exact for counts up to 10^15."""
    a, b, c = (x.cast("decimal(15)") for x in (together, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7)"), b * c)


def collocations(
    docs: DataFrame, k: int = 2000, least: int = 10, text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """The ``k`` phrases of two or three words of each language that hold together most.

    Small letters stand for capitals A-Z. Phrases lie within pieces of text between
    punctuation marks and line ends. A phrase needs ``least`` occurrences; it is scored by
    its weakest cut into two parts. One that stands inside a longer phrase at least half
    the time is left out. A NULL language counts as ``und``, a NULL text as empty; repeated
    rows count each. A table without frequent phrases gives no rows.

    Returns ``lang, rank, phrase, a`` (occurrences), ``l`` and ``r`` (those of both parts),
    ``n`` (words of the language) and ``score``.
    """
    path = work_path(docs.sparkSession, "chunks")
    chunk_dictionary(docs, text_column, lang_column).write.parquet(path)
    dictionary = docs.sparkSession.read.parquet(path)
    counts = reliable_checkpoint(phrase_counts(dictionary, least))
    parts = F.split("phrase", " ")

    def joined(first: int, length: int) -> Column:
        return F.array_join(F.slice(parts, first, length), " ")

    phrases = counts.where("words > 1").select("lang", "words", "phrase", F.col("times").alias("a"))
    cuts = phrases.select(
        "*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    ).select("*", joined(1, F.col("cut")).alias("left"), joined(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right"))

    def part(name: str, times: str) -> DataFrame:
        return counts.where("words > 0").select("lang", F.col("phrase").alias(name), F.col("times").alias(times))

    weakest = (
        cuts.join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .withColumn("score", cohesion(F.col("a"), F.col("l"), F.col("r")))
        .groupBy("lang", "words", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
        .select("lang", "words", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    inside = (
        phrases.where("words = 3")
        .select("lang", "a", F.explode(F.array(joined(1, 2), joined(2, 2))).alias("phrase"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        weakest.join(inside, ["lang", "phrase"], "left")
        .where(F.coalesce(2 * F.col("longer") < F.col("a"), F.lit(True)))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .join(counts.where("words = 0").select("lang", F.col("times").alias("n")), "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
    )
