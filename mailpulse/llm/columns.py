"""Small helpers for nested column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE = r"[\x20\x09-\x0D]+"
WHITE_CHARS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used.

    A plain column that occurs in a lambda is computed anew for each element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs of characters other than ASCII white space."""
    return let(
        F.btrim(text, F.lit(WHITE_CHARS)),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, WHITE)),
    )


def text_key(text: Column) -> Column:
    """A 128-bit key of a text's content."""
    return F.unhex(F.md5(text))
