"""Jobs of this package over the tables of one folder: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailpulse.llm import (
    byte_pairs,
    collocations,
    exact_dedup,
    lexical_search,
    licences,
    nb_svm,
    near_dedup,
    packing,
    quality_rules,
    repeated_passages,
    token_counts,
    toxicity,
    warc,
)
from mailpulse.session import work_path
from mailpulse.sources.tables import table_path

#: The longest text, in tokens, that a model is trained on at once.
TOKEN_LIMIT = 4096


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def vocabulary(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, as the labels mark it."""
    return nb_svm.quality_scores(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    )


def toxicity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and whether it is taken to be."""
    return toxicity.toxic_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ["doc_id"]
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures of every document's text and whether it passes the quality rules."""
    judged = quality_rules.judged_documents(read_table(spark, tables_dir, "documents"), "doc_id")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.packed_documents(
        read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"), max_tokens=1024
    )


def token_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests of both."""
    return byte_pairs.round_trips(read_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into WARC archives in the shared folder and read the archives back."""
    pages = read_table(spark, tables_dir, "pages")
    folder = work_path(spark, "warc")
    warc.register(spark)
    warc.archive_records(pages).write.format("warc").mode("append").save(folder)
    return warc.archived_pages(spark, folder, "page_id", pages.schema["page_id"].dataType.simpleString())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which ones exceed the longest input of a model."""
    return token_counts.token_counts(
        read_table(spark, tables_dir, "documents"), vocabulary("piece_bpe_32k.model"), TOKEN_LIMIT
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licences.license_matches(read_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key", "class_key")


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that fit each benchmark item best, to find leaked or related texts."""
    return lexical_search.ranked_documents(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), k=50
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 400 bytes that occur elsewhere are gone."""
    size = F.aggregate("passages", F.lit(0).cast("long"), lambda total, p: total + p.end - p.start)
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("passages").cast("long").alias("n_spans"), "kept_sha256"
    )
