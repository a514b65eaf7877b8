"""Documents for the tests of the text operators."""

import os

import pytest
from odd_rows import ODD
from pyspark.sql import functions as F

#: Names that the operators use for columns of their own.
CLASHING = ["id", "key", "run", "digest", "first", "root", "start", "score", "lines", "label", "payload"]


@pytest.fixture
def documents(spark):
    """Build documents from ``(doc_id, text)`` rows, with extra columns of clashing names."""

    def build(rows):
        df = spark.createDataFrame(rows, "doc_id long, text string")
        return df.select(
            "*", F.lit("en").alias("lang"), F.lit("made.example").alias("source"), F.length("text").alias("n_chars"),
            *(F.lit("x").alias(c) for c in CLASHING),
        )

    return build


@pytest.fixture
def odd_documents(documents):
    return documents(ODD)


@pytest.fixture
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
