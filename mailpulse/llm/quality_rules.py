"""Quality rules: figures of each text and the frequency of its lines across documents.

A line that many different documents of one host share is boilerplate there. Such lines
are removed from that host's documents, and a document that loses most of its words with
them is rejected. Copies of one text must not make its own lines look like
boilerplate, so equal texts count once, and so do edited copies: texts that hold the
same line and also share a run of words in the rest, their uncommon lines.

All rows that leave a text are keyed by its content, never by its id, so repeated
and missing ids need no care.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.columns import let, text_key, words_of
from mailpulse.session import reliable_checkpoint

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: A line is boilerplate when more documents of a host than this hold it ...
MIN_LINE_DOCUMENTS = 20
#: ... and, for lines of fewer words than this, which recur by chance in a large host, ...
MIN_LINE_WORDS = 5
#: ... also more than this share of the host's documents.
MAX_LINE_SHARE = 0.05
#: A document is depleted when less than this share of its words is left.
MIN_WORDS_LEFT = 0.5
#: Edited copies are known by runs of so many words; each mask picks the run whose hash is nearest to it.
RUN = 8
MASKS = [0x1B873593CC9E2D51, 0x38B34AE5A1E38B93, 0x52DCE729DA3ED653, 0x7F4A7C159E3779B9]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text holds at least twice.

    Each window is one number: its hash above, its position in the lowest bits. After
    sorting, equal windows are neighbours and still know where they stand. The longer the
    text, the fewer bits of the hash are left, so neighbours are compared word by word.
    """

    def covered(bits: Column, windows: Column, ws: Column) -> Column:
        def hash_of(w: Column) -> Column:
            return F.call_function("shiftright", w, bits)

        def position(w: Column) -> Column:
            return w - F.call_function("shiftleft", hash_of(w), bits)

        def equal(v: Column, w: Column) -> Column:
            a, b = position(v).cast("int"), position(w).cast("int")
            same = hash_of(v) == hash_of(w)
            for k in range(3):
                same = same & (F.get(ws, a + k) == F.get(ws, b + k))
            return same

        last = F.size(windows) - 1
        at = F.transform(
            F.filter(
                windows,
                lambda w, i: ((i > 0) & equal(F.get(windows, i - 1), w)) | ((i < last) & equal(F.get(windows, i + 1), w)),
            ),
            position,
        )
        return let(
            F.sort_array(at),
            lambda starts: F.aggregate(
                F.transform(starts, lambda s, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(starts, i + 1) - s, F.lit(3)))),
                F.lit(0).cast("long"),
                lambda total, n: total + n,
            ),
        )

    def windows_of(ws: Column) -> Column:
        return let(
            F.ceil(F.log2(F.size(ws) + 1)).cast("int"),
            lambda bits: let(
                F.sort_array(
                    F.transform(
                        F.sequence(F.lit(0), F.size(ws) - 3),
                        lambda i: F.call_function(
                            "shiftleft", F.xxhash64(F.get(ws, i), F.get(ws, i + 1), F.get(ws, i + 2)), bits
                        )
                        + i,
                    )
                ),
                lambda windows: covered(bits, windows, ws),
            ),
        )

    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(windows_of(words))


def _word_figures(text: Column) -> Column:
    return let(
        words_of(text),
        lambda ws: F.struct(
            F.size(ws).cast("long").alias("n_words"),
            F.char_length(F.array_join(ws, "")).cast("long").alias("word_chars"),
            _repeated_words(ws).alias("n_repeat_words"),
        ),
    )


def normalized_line(line: Column) -> Column:
    """A line as it is compared across documents: lower case, runs of other characters as one space."""
    return F.btrim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))


def line_hash(line: Column) -> Column:
    return F.xxhash64(normalized_line(line))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _picked_runs(words: Column) -> Column:
    """For each mask, the run of words it picks; a shorter line is one run."""
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - RUN + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(words, i, RUN))
    )

    def pick(rs: Column, mask: int) -> Column:
        return F.array_min(F.transform(rs, lambda r: r.bitwiseXOR(F.lit(mask))))

    return let(runs, lambda rs: F.array(*(pick(rs, mask) for mask in MASKS)))


def _hashed_line(line: Column) -> Column:
    return let(
        words_of(line),
        lambda ws: F.struct(line_hash(line).alias("line"), F.size(ws).alias("words"), _picked_runs(ws).alias("runs")),
    )


def host_of(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def text_figures(docs: DataFrame, text_column: str, host_column: str, *keep: str) -> DataFrame:
    """One row per document with its figures, the rules on them, and its lines as (hash, words, runs)."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        *keep,
        host_of(host_column).alias("host"),
        text_key(text).alias("key"),
        _word_figures(text).alias("w"),
        F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(
            _lines(text),
            lambda ls: F.struct(
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
                F.transform(ls, _hashed_line).alias("lines"),
            ),
        ).alias("l"),
    )
    return rows.select(*keep, "host", "key", "w.*", "n_symbols", "l.*").withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )


def boilerplate_lines(
    figures: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS, max_share: float = MAX_LINE_SHARE
) -> DataFrame:
    """The lines that too many different documents of a host share, as ``host, line`` (hash).

    ``max_share`` is for lines of few words only: a template is one however large its host is.
    """

    def too_many(documents: str) -> Column:
        return (F.col(documents) > min_documents) & (
            (F.col("words") >= MIN_LINE_WORDS) | (F.col(documents) > max_share * F.col("documents"))
        )

    lines = figures.select("host", "key", F.inline("lines"))
    hosts = figures.select("host", "key").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    common = reliable_checkpoint(
        lines.groupBy("host", "line", "key")
        .agg(F.min("words").alias("words"))
        .groupBy("host", "line")
        .agg(F.count("*").alias("texts"), F.min("words").alias("words"))
        .where(F.col("texts") > min_documents)
        .join(hosts, "host")
        .where(too_many("texts"))
    )
    return (
        _different_holders(lines, common)
        .join(common, ["host", "line"])
        .where(too_many("holding"))
        .select("host", "line")
    )


def _different_holders(lines: DataFrame, common: DataFrame) -> DataFrame:
    """How many documents hold each common line, as ``host, line, holding``; edited copies count once.

    Of the documents that hold a line and share a run picked from their uncommon lines, the
    one with the smallest key stands for the others. A document counts if no other one
    stands for it in any of its runs. One without uncommon lines has its runs from all lines.
    """
    is_common = F.col("texts").isNotNull()

    def picked(i: int) -> Column:
        run = F.get("runs", F.lit(i))
        return F.coalesce(F.min(F.when(~is_common, run)), F.min(run))

    holders = (
        lines.join(common.select("host", "line", "texts"), ["host", "line"], "left")
        .groupBy("host", "key")
        .agg(
            F.collect_set(F.when(is_common, F.col("line"))).alias("held"),
            *(picked(i).alias(f"run_{i}") for i in range(len(MASKS))),
        )
        .where(F.size("held") > 0)
    )
    runs = holders.select("host", "key", "held", F.posexplode(F.array(*(f"run_{i}" for i in range(len(MASKS))))).alias("mask", "run"))
    return (
        runs.select("host", "key", "mask", "run", F.explode("held").alias("line"))
        .groupBy("host", "line", "mask", "run")
        .agg(F.min("key").alias("key"))
        .groupBy("host", "line", "key")
        .agg(F.count("*").alias("leads"))
        .where(F.col("leads") == len(MASKS))
        .groupBy("host", "line")
        .agg(F.count("*").alias("holding"))
    )


def removed_lines(figures: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Per host and text key: the boilerplate lines it holds and how many words they take."""
    texts = figures.select("host", "key", "lines").dropDuplicates(["host", "key"])
    return (
        texts.select("host", "key", F.inline("lines")).drop("runs")
        .join(boilerplate, ["host", "line"])
        .groupBy("host", "key")
        .agg(F.sum("words").alias("removed_words"), F.collect_set("line").alias("removed"))
    )


def judged_documents(
    docs: DataFrame,
    *keep: str,
    text_column: str = "text",
    host_column: str = "source",
    min_documents: int = MIN_LINE_DOCUMENTS,
    max_share: float = MAX_LINE_SHARE,
    min_words_left: float = MIN_WORDS_LEFT,
) -> DataFrame:
    """Figures and verdict of every document.

    A NULL text counts as an empty one, a NULL host as a host of its own; repeated rows
    are judged alike. An empty text fails the base rule for its lack of words. An empty
    table gives no rows.

    Returns one row per input row: the columns ``keep``, ``host``, ``key`` (of the text), ``n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, removed_words,
    removed`` (hashes of the lines that go, NULL for none) and ``kept``.
    """
    figures = reliable_checkpoint(text_figures(docs, text_column, host_column, *keep))
    removed = removed_lines(figures, boilerplate_lines(figures, min_documents, max_share))
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (
        figures.drop("lines")
        .join(removed, ["host", "key"], "left")
        .withColumn("kept", ~F.col("base_failed") & (left >= min_words_left * F.col("n_words")))
    )


def cleaned_documents(docs: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The documents that pass the rules, without their boilerplate lines.

    Returns the columns of ``docs``; a text that loses no line is returned as it is.
    """
    verdicts = (
        judged_documents(docs, text_column=text_column, host_column=host_column)
        .where("kept")
        .groupBy(F.col("host").alias("__host"), F.col("key").alias("__key"))
        .agg(F.first("removed").alias("__removed"))
    )
    text = F.col(text_column)
    without = F.array_join(
        F.filter(
            F.split(text, "\n"),
            lambda line: ~(
                line.rlike(r"[^\x20\x09-\x0D]") & F.array_contains(F.col("__removed"), line_hash(line))
            ),
        ),
        "\n",
    )
    return (
        docs.withColumn("__key", text_key(F.coalesce(text, F.lit(""))))
        .withColumn("__host", host_of(host_column))
        .join(verdicts, ["__host", "__key"])
        .withColumn(text_column, F.when(F.col("__removed").isNull(), text).otherwise(without))
        .select(*docs.columns)
    )
