"""Exact duplicates by a tree merge of sorted digest runs.

Every input partition is one run: its texts are digested and reduced to one row
per digest. Runs then merge in rounds, ``FAN_IN`` neighbours at a time, as in a
binomial tree with a wider fan; each merge keeps the smallest identifier and the
number of copies. The answer goes back down the same tree, so a text with very
many copies never meets in one task: no merge sees more than ``FAN_IN`` rows of a
digest, and no join has more rows of one key than a partition has documents.

A row of the tree is keyed by the SHA-256 of the text together with its length
and a second, unrelated hash, which verifies that equal digests are equal texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.session import reliable_checkpoint

FAN_IN = 8
KEY = ["digest", "length", "proof"]


def normalized_text(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest_runs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document: its id, the key of its text and the run it belongs to."""
    text = docs.select(
        F.col(id_column).alias("id"), normalized_text(F.col(text_column)).alias("text")
    )
    return text.select(
        "id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.octet_length("text").alias("length"),
        F.xxhash64("text").alias("proof"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
    )


def _merge(runs: DataFrame) -> DataFrame:
    return runs.groupBy("run", *KEY).agg(F.min("first").alias("first"), F.sum("copies").alias("copies"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Say for every document which copy of its text stays.

    Texts are equal when they agree after each run of ASCII white space became one
    space; a NULL text equals an empty one. The copy with the smallest id stays.
    Rows that repeat an id are told apart, so exactly one row per text is kept; a
    NULL id stays only where every copy has one. An empty table gives no rows.

    Returns one row per input row: ``<id_column>, keep_id, group_size, kept,
    text_sha256``.
    """
    rows = reliable_checkpoint(digest_runs(docs, id_column, text_column))
    last = rows.agg(F.max("run")).first()[0] or 0

    first = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    levels = [_merge(rows.select("run", *KEY, first.alias("first"), F.lit(1).cast("long").alias("copies")))]
    while last > 0:
        last //= FAN_IN
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / FAN_IN).cast("int"))
        levels.append(_merge(merged))

    answer = levels.pop()
    while levels:
        below = levels.pop().select("run", *KEY, F.floor(F.col("run") / FAN_IN).cast("int").alias("parent"))
        above = answer.withColumnRenamed("run", "parent")
        answer = below.join(above, ["parent", *KEY]).drop("parent")

    return rows.join(answer, ["run", *KEY]).select(
        F.col("id").alias(id_column),
        F.col("first.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each text, the one with the smallest id, with the columns of ``docs``."""
    staying = exact_duplicates(docs, id_column, text_column).where("kept").select(
        F.unhex("text_sha256").alias("__digest"), F.col("keep_id").alias("__id")
    )
    return (
        docs.withColumn("__digest", F.unhex(F.sha2(normalized_text(F.col(text_column)), 256)))
        .join(staying, "__digest")
        .where(F.col(id_column).eqNullSafe(F.col("__id")))
        .dropDuplicates(["__digest"])  # rows that repeat both id and text
        .select(*docs.columns)
    )
