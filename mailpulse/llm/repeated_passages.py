"""Passages that occur more than once, found by sorting suffixes in range partitions.

A byte belongs to a repeated passage if a string of ``length`` bytes that covers it
starts anywhere else too. Suffixes are compared by their leading tokens, each the hash
of a stretch of bytes. Sampled splitters deal them out by these tokens, each bucket
sorts its own by multikey quicksort, and equal neighbours are repeats. Splitters may fall
between equal suffixes, so a passage with very many copies fills several buckets; what
stands at the edge of a bucket is compared across it.

Not every suffix takes part in every sort:

1. Suffixes at sampled places. In each string of ``length`` bytes the stretch with the
   smallest hash is one, so equal strings have the same one. Where no other text
   has the stretch, no string around it repeats.
2. Around places that have company, all strings in groups of neighbours. The leading token
   of a group is what its strings have in common, the next one all that they cover.
   Groups that agree in both repeat as a whole; with a unique leading token, none does.
3. The strings of groups that agree in the leading token only, each for itself.

Equal texts are taken as one until the end.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.byte_pairs import ragged
from mailpulse.llm.texts import mix
from mailpulse.session import reliable_checkpoint, work_path

LENGTH = 400
#: Strings in a group of neighbours.
GROUP = 16
#: Bytes hashed at a time.
SLICE = 1 << 18
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
TEXT = ["text_a", "text_b"]


@functools.cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of a base and of its inverse, modulo 2^64."""
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        powers = np.full(size, b, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


def _sums(data: np.ndarray, powers: np.ndarray) -> np.ndarray:
    values = (data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)]
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(values)))


def stretch_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """Hashes of the bytes from each start to its end; no stretch may be longer than ``SLICE``."""
    powers, inverse = _powers(base, 2 * SLICE)
    out = np.empty(len(start), np.uint64)
    part = start // SLICE
    order = np.argsort(part, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
        if len(own):
            at = int(part[own[0]]) * SLICE
            sums = _sums(data[at : at + 2 * SLICE], powers)
            out[own] = (sums[end[own] - at] - sums[start[own] - at]) * inverse[start[own] - at]
    return mix(out)


class Layout:
    """How strings of a length are sampled and grouped."""

    def __init__(self, length: int):
        self.length = length
        self.group = max(1, min(GROUP, length // 8))
        #: Sampled stretches start within the first ``reach`` bytes of a string.
        self.reach = max(1, 2 * length // 3 // self.group) * self.group
        self.seed = length - self.reach + 1


def sampled_places(data: np.ndarray, ends: np.ndarray, layout: Layout) -> tuple[np.ndarray, ...]:
    """The sampled place of each string within the texts that end at ``ends``, joined in ``data``.

    Returns, for each place, its token, where it is, and the first and last start of the
    strings that it stands for.
    """
    powers, inverse = _powers(BASES[0], 2 * SLICE)
    inside = np.ones(len(data) + 1, bool)
    size = np.diff(ends, prepend=0)
    inside[ragged(np.maximum(ends - layout.length + 1, ends - size), np.minimum(size, layout.length - 1))] = False
    found = []
    low = np.uint64((1 << 20) - 1)
    for at in range(0, len(data) - layout.length + 1, SLICE):
        part = data[at : at + SLICE + layout.length - 1]
        sums = _sums(part, powers)
        n = len(part) - layout.seed + 1
        token = mix((sums[layout.seed :] - sums[:n]) * inverse[:n])
        # The smallest hash in each run of ``reach`` places, with its place in the lowest bits.
        rows = -(-n // layout.reach)
        key = np.full(rows * layout.reach, np.iinfo(np.uint64).max)
        key[:n] = token & ~low | np.arange(n, dtype=np.uint64)
        key = key.reshape(rows, layout.reach)
        ahead = np.minimum.accumulate(key, axis=1).ravel()
        behind = np.minimum.accumulate(key[:, ::-1], axis=1)[:, ::-1].ravel()
        strings = len(part) - layout.length + 1
        place = (np.minimum(behind[:strings], ahead[layout.reach - 1 :][:strings]) & low).astype(np.int64)
        start = np.flatnonzero(inside[at : at + strings])
        place = place[start]
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        last = np.append(new[1:], len(start))[: len(new)] - 1
        found.append((token[place[new]], place[new] + at, start[new] + at, start[last] + at))
    if not found:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    token, place, first, last = (np.concatenate(x) for x in zip(*found))
    # A place whose strings start in two slices was found twice.
    new = np.flatnonzero(np.diff(place, prepend=-1))
    return token[new], place[new], first[new], last[np.append(new[1:], len(place))[: len(new)] - 1]


def multikey_order(tokens: list[np.ndarray]) -> np.ndarray:
    """The order of rows by all tokens; a token is looked at only where those before it are equal."""
    order = np.argsort(tokens[0])
    new = np.diff(tokens[0][order], prepend=~tokens[0][order[:1]]) != 0
    for token in tokens[1:]:
        tied = np.flatnonzero(~new | np.append(~new[1:], False))
        own = order[tied]
        own = own[np.lexsort((token[own], np.cumsum(new)[tied]))]
        order[tied] = own
        new = new | (np.diff(token[order], prepend=~token[order[:1]]) != 0)
    return order


def compared(suffixes: DataFrame) -> DataFrame:
    """Sort suffixes by their tokens ``lead`` and ``next`` and compare neighbours.

    Adds ``repeated`` (an equal one is there) and ``open``: another suffix has the same
    leading token only, or may have it in the bucket next door. Of equal suffixes in a
    bucket one stays open for all. Rows that are neither are left out.
    """
    columns = ["lead", "next", *TEXT, "at"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [*batches]
        table = pa.Table.from_batches(own) if own else None
        if not table:
            return
        values = [table[c].to_numpy() for c in columns]
        order = multikey_order(values)
        lead, following, *place = (v[order] for v in values)
        different = np.diff(lead, prepend=~lead[:1]) != 0
        run_start = different | (np.diff(following, prepend=~following[:1]) != 0)
        same_row = ~run_start
        for v in place:
            same_row[1:] &= v[1:] == v[:-1]
        keep = ~same_row
        order, different, run_start = order[keep], different[keep], run_start[keep]
        repeated = ~run_start | np.append(~run_start[1:], False)
        group = np.cumsum(different) - 1
        company = np.bincount(group, weights=run_start) > 1
        company[[0, -1]] = True
        is_open = run_start & company[group]
        chosen = np.flatnonzero(repeated | is_open)
        rows = table.take(pa.array(order[chosen]))
        rows = rows.append_column("repeated", pa.array(repeated[chosen])).append_column("open", pa.array(is_open[chosen]))
        yield from rows.to_batches(max_chunksize=1 << 16)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in suffixes.schema)
    return suffixes.repartitionByRange(*columns).mapInArrow(run, f"{schema}, repeated boolean, open boolean")


def _per_text(texts: DataFrame, job: Callable[[np.ndarray, np.ndarray, np.ndarray, list], dict], schema: str) -> DataFrame:
    """Run ``job`` on joined texts, where each starts, its size and its ``spans``.

    The job returns columns, of which ``text`` says which text a row is about.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                texts = part["text"].to_pylist()
                size = np.array([*map(len, texts)], np.int64)
                spans = part["spans"]
                owner = np.repeat(np.arange(len(texts)), spans.value_lengths().to_numpy())
                fields = spans.flatten()
                out = job(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(size) - size, size, [owner, *(f.to_numpy() for f in fields.flatten())])
                text = pa.array(out.pop("text"))
                names = [*TEXT, *out]
                yield pa.RecordBatch.from_arrays([part[c].take(text) for c in TEXT] + [pa.array(v) for v in out.values()], names=names)

    return texts.select(*TEXT, "text", "spans").mapInArrow(run, f"text_a long, text_b long, {schema}")


def _parts(batch: pa.RecordBatch, size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about ``size`` bytes of text."""
    lengths = pc.binary_length(batch["text"]).to_numpy()
    part = np.cumsum(lengths) // size
    for rows in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1):
        if len(rows):
            yield batch.slice(int(rows[0]), len(rows))


def grouped_strings(layout: Layout) -> Callable:
    """Tokens of the groups of strings around some places of each text."""
    length, group = layout.length, layout.group

    def job(data, offset, size, spans) -> dict:
        text, place, first, last = spans
        nearest, farthest = (place - last) // group, (place - first) // group
        text, place = (np.repeat(x, farthest - nearest + 1) for x in (text, place))
        start = place - group * (ragged(nearest, farthest - nearest + 1) + 1) + 1
        end = start + group - 1 + length
        shift, limit = offset[text], size[text]
        lead = stretch_hashes(data, start + group - 1 + shift, start + length + shift, BASES[0])
        cut_start, cut_end = np.maximum(start, 0), np.minimum(end, limit)
        # Groups that the text cuts short are equal only if cut alike.
        cut = ((cut_start - start) << 32 | (end - cut_end)).astype(np.uint64)
        following = mix(stretch_hashes(data, cut_start + shift, cut_end + shift, BASES[1]) + mix(cut))
        return {"text": text, "at": start, "lead": lead.view(np.int64), "next": following.view(np.int64)}

    return job


def single_strings(layout: Layout) -> Callable:
    """Tokens of all strings of some groups of each text."""

    def job(data, offset, size, spans) -> dict:
        text, start = spans
        first = np.maximum(start, 0)
        count = np.minimum(start + layout.group - 1, size[text] - layout.length) - first + 1
        text, at = np.repeat(text, count), ragged(first, count)
        begin = at + offset[text]
        lead, following = (stretch_hashes(data, begin, begin + layout.length, b).view(np.int64) for b in BASES)
        return {"text": text, "at": at, "lead": lead, "next": following}

    return job


def removal(layout: Layout) -> Callable:
    """The spans of each text that repeated strings cover, and the digest of what is left."""

    def job(data, offset, size, spans) -> dict:
        text, first, last = spans
        cover = np.zeros(len(data) + 1, np.int64)
        np.add.at(cover, np.maximum(first, 0) + offset[text], 1)
        np.add.at(cover, np.minimum(last, size[text] - layout.length) + layout.length + offset[text], -1)
        covered = np.cumsum(cover)[:-1] > 0
        texts = np.unique(text)
        found, digests = [], []
        for t in texts:
            own = slice(offset[t], offset[t] + size[t])
            edges = np.flatnonzero(np.diff(covered[own], prepend=False, append=False)).reshape(-1, 2)
            found.append([{"start": int(a), "end": int(b)} for a, b in edges])
            digests.append(hashlib.sha256(data[own][~covered[own]].tobytes()).hexdigest())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return {"text": texts, "passages": pa.array(found, kind), "kept_sha256": pa.array(digests, pa.string())}

    return job


def text_places(docs: DataFrame, layout: Layout) -> DataFrame:
    """One row per document: the key, size and digest of its text, and its sampled places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                texts = part["text"].to_pylist()
                size = np.array([*map(len, texts)], np.int64)
                ends = np.cumsum(size)
                token, place, first, last = sampled_places(np.frombuffer(b"".join(texts), np.uint8), ends, layout)
                text = np.searchsorted(ends, first, side="right")
                shift = (ends - size)[text]
                places = pa.StructArray.from_arrays(
                    [pa.array(token.view(np.int64)), *(pa.array((x - shift).astype(np.int64)) for x in (place, first, last))],
                    names=["lead", "at", "first", "last"],
                )
                order = np.argsort(text, kind="stable")
                counts = np.bincount(text, minlength=len(texts))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), places.take(pa.array(order)))
                digests = [hashlib.sha256(t).hexdigest() for t in texts]
                yield pa.RecordBatch.from_arrays(
                    [part["id"], *(part[c] for c in TEXT), pa.array(size), pa.array(digests, pa.string()), lists],
                    names=["id", *TEXT, "n_bytes", "text_sha256", "places"],
                )

    kind = docs.schema["id"].dataType.simpleString()
    places = "array<struct<lead: long, at: long, first: long, last: long>>"
    return docs.mapInArrow(run, f"id {kind}, text_a long, text_b long, n_bytes long, text_sha256 string, places {places}")


def repeated_passages(
    docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Where each document repeats ``length`` bytes or more of itself or of another one.

    Texts count as UTF-8 bytes and a NULL text as empty. A passage never crosses documents.
    Repeated rows repeat each other, so a text of at least ``length`` bytes that two rows
    have goes as a whole. An empty table gives no rows.

    Returns one row per input row: ``<id_column>, n_bytes, passages`` (maximal spans of bytes,
    from ``start`` up to ``end``, in order) and ``kept_sha256`` of the bytes outside them.
    """
    spark, layout = docs.sparkSession, Layout(length)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text).alias("text_a"),
        F.xxhash64(F.lit(1), text).alias("text_b"),
        F.encode(text, "UTF-8").alias("text"),
    )
    path = work_path(spark, "passages")
    text_places(rows, layout).write.parquet(f"{path}/places")
    known = spark.read.parquet(f"{path}/places")

    places = known.select(*TEXT, F.inline("places")).withColumn("next", F.xxhash64(*TEXT, "at"))
    shared = compared(places).where("open")
    spans = shared.groupBy(*TEXT).agg(F.collect_list(F.struct("at", "first", "last")).alias("spans"))
    # One text of each key: copies meet as one row per partition.
    texts = rows.groupBy(*TEXT).agg(F.first("text").alias("text"))
    texts.join(spans, TEXT).write.parquet(f"{path}/texts")
    texts = spark.read.parquet(f"{path}/texts")

    suffix = "at long, lead long, next long"
    groups = reliable_checkpoint(compared(_per_text(texts, grouped_strings(layout), suffix)).drop("lead", "next"))
    texts = texts.drop("spans")
    unsettled = groups.where("open").groupBy(*TEXT).agg(F.collect_list(F.struct("at")).alias("spans"))
    singles = reliable_checkpoint(compared(_per_text(texts.join(unsettled, TEXT), single_strings(layout), suffix)))
    # What is still open stands at the edges of buckets: a few rows for each.
    across = (
        singles.where("open")
        .groupBy("lead", "next")
        .agg(F.collect_list(F.struct(*TEXT, "at")).alias("places"))
        .where(F.size("places") > 1)
        .select(F.inline("places"))
    )
    found = (
        groups.where("repeated").select(*TEXT, F.col("at").alias("first"), (F.col("at") + layout.group - 1).alias("last"))
        .unionByName(singles.where("repeated").unionByName(across, allowMissingColumns=True).select(*TEXT, F.col("at").alias("first"), F.col("at").alias("last")))
        .groupBy(*TEXT)
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    spans_type = "array<struct<start: long, end: long>>"
    partly = _per_text(texts.join(found, TEXT), removal(layout), f"passages {spans_type}, kept_sha256 string")
    copied = (
        known.where(F.col("n_bytes") >= length)
        .groupBy(*TEXT)
        .agg(F.count("*").alias("copies"), F.first("n_bytes").alias("n_bytes"))
        .where("copies > 1")
        .select(
            *TEXT,
            F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))).alias("passages"),
            F.sha2(F.lit(""), 256).alias("kept_sha256"),
        )
    )
    answers = partly.join(copied.select(*TEXT), TEXT, "left_anti").unionByName(copied)
    return known.drop("places").join(answers, TEXT, "left").select(
        F.col("id").alias(id_column),
        "n_bytes",
        F.coalesce("passages", F.array().cast(spans_type)).alias("passages"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"),
    )
