"""Near duplicates by Order MinHash and banded alignment.

A text is the sequence of its five-word shingles, each labelled with its occurrence, so
no two are equal. A sketch takes the few shingles with the smallest hashes and keeps them
in the order of the text; texts that share a sketch have common passages in a common
order. Many sketches with different hashes find texts that are alike in most places.

Candidates are verified by alignment: the longest common sequence of shingles, ``m`` of
``a`` and ``b`` in all, gives the similarity ``m / (a + b - m)``. It is the Jaccard
similarity, but for passages that changed places. Pairs that reach the threshold can only
align near the diagonal, so matches outside that band are left out.

Groups may be very large, so their pairs are not enumerated. First every text is compared
with one leader of each sketch it shares, which connects most of a group. Then only texts
that still are in different components are compared with each other: all of them where
a few share a sketch, and where many do, those whose rarest shingles allow the similarity.
Short texts are all compared in this last way, since one edit may change all their sketches.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.columns import text_key
from mailpulse.llm.components import components
from mailpulse.llm.texts import groups, mix, words_in
from mailpulse.session import reliable_checkpoint

SHINGLE = 5
SIMILARITY = 0.8
#: Sketches of a text, and the shingles in each. Texts of similarity 0.8 share a sketch with
#: a probability of 1 - (1 - 0.8 ** 8) ** 32 = 99.7 %, those of 0.5 with one of 12 %.
SKETCHES = 32
SAMPLED = 8
#: Texts of fewer shingles do not rely on sketches: so few are sampled nearly whole.
SHORT = 50
#: Sketches that more texts share leave their pairs to the filter by rare shingles.
FEW = 50
#: Counters of shingles. Their number bounds what is sent to the driver and to each task; with
#: more shingles per counter, the filter lets more pairs through, but never loses one.
COUNTERS = 1 << 20


def shingles(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, labelled with their occurrence; one for a shorter text."""
    size = min(SHINGLE, len(words))
    if not size:
        return np.empty(0, np.uint64)
    count = len(words) - size + 1
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = mix(hashes + words[i : i + count], i)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    again = ordered[1:] == ordered[:-1]
    if again.any():
        first = np.flatnonzero(np.concatenate(([True], ~again)))
        times = np.arange(count) - np.repeat(first, np.diff(first, append=count))
        hashes[order] = np.where(times > 0, mix(ordered + times.astype(np.uint64), SHINGLE), ordered)
    return hashes


_SALTS = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(hashes: np.ndarray) -> np.ndarray:
    """The order-preserving sketches of a text's shingles; none for a text without words."""
    if not len(hashes):
        return np.empty(0, np.int64)
    take = min(SAMPLED, len(hashes))
    keys = np.empty(SKETCHES, np.uint64)
    step = max(1, (1 << 22) // len(hashes))  # a very long text is sketched a few salts at a time
    for at in range(0, SKETCHES, step):
        salts = _SALTS[at : at + step, None]
        ranks = (hashes ^ (hashes >> np.uint64(29))) * salts
        chosen = np.argpartition(ranks, take - 1, axis=1)[:, :take] if take < len(hashes) else np.arange(take)[None]
        ordered = hashes[np.sort(chosen, axis=1)]
        key = np.broadcast_to(salts[:, 0], len(salts)).copy()
        for i in range(take):
            key = mix(key + ordered[:, i], i)
        keys[at : at + step] = key
    return keys.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """The similarity of two sequences of labelled shingles, or 0 where it is below ``least``."""
    if not len(a) or not len(b):
        return 0.0
    total = len(a) + len(b)
    needed = least * total / (1 + least)  # common shingles
    band = total - 2 * needed  # insertions and deletions that leave so many
    common, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= band
    if near.sum() < needed - 1e-9:
        return 0.0
    ends: list[int] = []  # the smallest end of a common sequence of each length
    for end in at_b[near][np.argsort(at_a[near])].tolist():
        place = bisect_left(ends, end)
        ends[place : place + 1] = [end]
    found = len(ends) / (total - len(ends))
    return found if found >= least - 1e-9 else 0.0


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """The words of each text as 64-bit hashes."""
    w = words_in(texts)
    return np.split(w.hash, np.cumsum(np.bincount(w.text, minlength=len(texts)))[:-1])


def sketched(texts: DataFrame) -> DataFrame:
    """``key, text`` to ``key, n`` (shingles) and ``sketches`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for group in groups(x.as_py() for x in batch.column(1)):
                for words in word_hashes(group):
                    hashes = shingles(words)
                    sizes.append(len(hashes))
                    found.append(sketches(hashes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int32()), pa.array(found, pa.list_(pa.int64()))],
                names=["key", "n", "sketches"],
            )

    return texts.select("key", "text").mapInArrow(run, "key binary, n int, sketches array<long>")


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` of keys whose texts are similar; ``texts`` has ``key, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, None
        for batch in batches:
            keep = []
            for key, one, other in zip(*(batch.column(c) for c in ("a", "text_a", "text_b"))):
                key = key.as_py()
                if key != leader:
                    leader, own = key, shingles(word_hashes([one.as_py()])[0])
                keep.append(similarity(own, shingles(word_hashes([other.as_py()])[0]), least) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda c: texts.select(F.col("key").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a binary, b binary"
    )


def _counted(texts: DataFrame) -> np.ndarray:
    """How many shingles fall on each of ``COUNTERS`` counters: a rough measure of how rare they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                at = shingles(word_hashes([text.as_py()])[0]) % np.uint64(COUNTERS)
                np.add.at(counts, at.astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["counter", "n"])

    sums = texts.select("text").mapInArrow(run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n"))
    table, counts = sums.toArrow(), np.zeros(COUNTERS, np.int64)
    counts[table["counter"].to_numpy()] = table["n"].to_numpy()
    return counts


def _rare_shingles(texts: DataFrame, counts: np.ndarray, least: float) -> DataFrame:
    """The first shingles of each text, rarest first, one of which similar texts must share.

    ``left`` is how many shingles a text has from this one on; ``previous`` is the one before.
    """
    names = ["key", "root", "n", "left", "shingle", "previous"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, text in enumerate(batch.column(2)):
                found = shingles(word_hashes([text.as_py()])[0])
                rarity = counts[(found % np.uint64(COUNTERS)).astype(np.int64)]
                order = np.lexsort((found, rarity))[: len(found) - math.ceil(least * len(found) - 1e-9) + 1]
                first, place = found[order].view(np.int64), np.arange(len(order))
                previous = pa.array(np.roll(first, 1), mask=place == 0)
                shared = pa.array(rarity[order] > 1)
                own = batch.select([0, 1]).take(pa.array(np.full(len(order), at)))
                sizes = [pa.array(np.full(len(order), len(found))), pa.array(len(found) - place)]
                yield pa.RecordBatch.from_arrays([*own.columns, *sizes, pa.array(first), previous], names=names).filter(shared)

    return texts.select("key", "root", "text").mapInArrow(
        run, "key binary, root binary, n long, left long, shingle long, previous long"
    )


def _sizes_allow(n: str, other: str, least: float) -> Column:
    return F.least(n, other) >= least * F.greatest(n, other)


def _with_suffix(rows: DataFrame, *same: str) -> DataFrame:
    return rows.select(*(F.col(c) if c in same else F.col(c).alias(f"{c}_2") for c in rows.columns))


def _size_band(n: Column | str) -> Column:
    """Texts of one band differ in size by 5 % at most."""
    return F.floor(F.log(1.05, n) + 1e-9).cast("int")


def pairs_by_rare_shingles(texts: DataFrame, least: float) -> DataFrame:
    """All pairs ``a, b`` of different ``root`` that can be similar; ``texts`` has ``key, text, root``.

    With the shingles of each text in one order, rarest first, similar texts have one in
    common among the first ones, and enough are left after it. Edits make shingles of their
    own, which come first, so a text with too many edits meets no other. A pair comes up once
    for its first common shingle; later ones mostly follow another common one and are passed
    over.

    A shingle may be in very many texts, so the join itself forms few other pairs. What is
    left after a shingle bounds the size of a partner (``largest``), and only the smaller text
    of a pair looks for bands of sizes, up to its bound: pages of one template with too much
    text of their own look for none. Of the root that most texts of a shingle have, none
    are paired with each other.
    """
    rare = reliable_checkpoint(_rare_shingles(texts, _counted(texts), least))
    usual = (
        rare.groupBy("shingle", "root")
        .agg(F.count("*").alias("texts"))
        .groupBy("shingle")
        .agg(F.max_by("root", F.struct("texts", "root")).alias("usual"), F.count("*").alias("roots"))
        .where("roots > 1")
    )
    largest = F.floor(F.col("left") * ((1 + least) / least) - F.col("n") + 1e-6)
    rare = (
        rare.join(usual.select("shingle", "usual"), "shingle")
        .select("key", "root", "n", "shingle", "previous", largest.alias("largest"), (F.col("root") == F.col("usual")).alias("usual"))
        .where(F.col("largest") >= least * F.col("n") - 1e-6)
    )
    # Side 0 joins smaller texts of other roots with all texts, side 1 those of the usual root with the others.
    top = F.least(F.col("largest"), F.floor(F.col("n") / least + 1e-6))
    smaller = rare.where("largest >= n").select(
        "*", F.col("usual").cast("int").alias("side"), F.explode(F.sequence(_size_band("n"), _size_band(top))).alias("band")
    )
    sides = F.when(F.col("usual"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    larger = rare.select("*", F.explode(sides).alias("side"), _size_band("n").alias("band"))
    return (
        smaller.join(_with_suffix(larger, "shingle", "side", "band"), ["shingle", "side", "band"])
        .where("(n < n_2 or (n = n_2 and key < key_2)) and n_2 <= largest and n <= largest_2")
        .where("root != root_2 and coalesce(previous != previous_2, true)")
        .select(F.least("key", "key_2").alias("a"), F.greatest("key", "key_2").alias("b"))
    )


def similar_texts(texts: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Components of similar texts, as ``node, root`` for all but the roots.

    ``texts`` has ``key, text``; rows of one key have equal texts.
    """
    classes = reliable_checkpoint(
        sketched(texts).groupBy("key").agg(F.first("n").alias("n"), F.first("sketches").alias("sketches"))
    )
    # With those that are long themselves but similar in size to a short one.
    short = classes.where((F.col("n") > 0) & (least * F.col("n") < SHORT)).select("key")
    members = classes.select("key", "n", F.explode("sketches").alias("sketch"))
    leaders = (
        members.groupBy("sketch")
        .agg(F.min(F.struct(F.xxhash64("key", "sketch").alias("order"), "key", "n")).alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
        .select("sketch", F.col("leader.key").alias("a"), F.col("leader.n").alias("n_a"))
    )
    shared = reliable_checkpoint(members.join(leaders, "sketch"))
    first = shared.where(F.col("key") != F.col("a")).where(_sizes_allow("n", "n_a", least))
    involved = shared.select("key").unionByName(short).distinct()
    known = reliable_checkpoint(texts.join(involved, "key", "leftsemi").dropDuplicates(["key"]))
    links = reliable_checkpoint(verified(first.select("a", F.col("key").alias("b")).distinct(), known, least))
    roots = components(links)

    placed = shared.join(roots.withColumnRenamed("node", "key"), "key", "left").select(
        "sketch", "key", "n", F.coalesce("root", "key").alias("root"), "a"
    )
    open_sketches = (
        placed.groupBy("sketch")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
        .where("low != high")
    )
    rest = reliable_checkpoint(placed.join(open_sketches.select("sketch", "size"), "sketch"))
    # The leader of a sketch has been compared with all of its texts.
    few = rest.where((F.col("size") <= FEW) & (F.col("key") != F.col("a"))).drop("size", "a")
    pairs = (
        few.join(_with_suffix(few, "sketch"), "sketch")
        .where("key < key_2 and root != root_2")
        .where(_sizes_allow("n", "n_2", least))
        .select(F.col("key").alias("a"), F.col("key_2").alias("b"))
    )
    crowded = rest.where(F.col("size") > FEW).select("key", "root")
    short = short.join(roots.withColumnRenamed("node", "key"), "key", "left").select("key", F.coalesce("root", "key").alias("root"))
    by_shingles = known.join(crowded.unionByName(short).distinct(), "key")
    pairs = pairs.unionByName(pairs_by_rare_shingles(by_shingles, least)).distinct()
    more = verified(pairs, known, least)
    merged = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more)
    return components(merged)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: float = SIMILARITY
) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Documents are linked if their similarity is ``least`` or more, and a group is all that
    is linked directly or through others; equal texts are always together. Words are runs of
    characters other than white space, and letter case counts. A text of fewer than five
    words is one shingle; NULL and empty texts are one group. The smallest id of a group
    names it (NULL only where all ids are). An empty table gives no rows.

    Returns one row per input row: ``<id_column>, class_id, class_size``, ``kept`` (for the
    rows with the smallest id), ``text_key`` and ``class_key`` (equal for equal texts and in
    one group, even where ids repeat).
    """
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).withColumn("key", text_key(F.col("text")))
    roots = similar_texts(rows.select("key", "text"), least)
    texts = rows.groupBy("key").agg(F.min("id").alias("low"), F.count("*").alias("n"))
    placed = texts.join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    classes = placed.groupBy("root").agg(F.min("low").alias("class_id"), F.sum("n").alias("class_size"))
    named = placed.join(classes, "root").select("key", "root", "class_id", "class_size")
    return rows.select("id", "key").join(named, "key").select(
        F.col("id").alias(id_column),
        "class_id",
        "class_size",
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
        F.col("key").alias("text_key"),
        F.col("root").alias("class_key"),
    )


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with the columns of ``docs``."""
    staying = (
        near_duplicates(docs, id_column, text_column)
        .where("kept")
        .groupBy("class_key")
        .agg(F.min(F.struct("text_key", "class_id")).alias("one"))
        .select(F.col("one.text_key").alias("__key"), F.col("one.class_id").alias("__id"))
    )
    return (
        docs.withColumn("__key", text_key(F.coalesce(F.col(text_column), F.lit(""))))
        .join(staying, "__key")
        .where(F.col(id_column).eqNullSafe(F.col("__id")))
        .dropDuplicates(["__key"])  # rows that repeat both id and text
        .select(*docs.columns)
    )
