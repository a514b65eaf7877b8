"""Text rendering of rates, counts and timestamps for alert messages and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing Unicode white space (spaces, tabs, newlines, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, including tabs and newlines."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def percent(rate: Column, decimals: int = 2) -> Column:
    """``rate`` times 100 with fixed decimals and no grouping separators.

    The exact double value is rounded, half up. The pattern form of ``format_number``
    rounds ties to even, so a tie is raised a little first; only odd multiples of
    ``0.5 ** (decimals + 1)`` can be one.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    value = rate * F.lit(100.0)
    tie = (value * F.lit(2.0 ** (decimals + 1))) % 2 == 1
    return F.call_function("format_number", value + F.when(tie, 10.0 ** -(decimals + 2)).otherwise(0.0), F.lit(pattern))


def threshold_text(value: float) -> str:
    """A threshold as a percentage with one decimal, e.g. 0.075 -> '7.5'."""
    return f"{value * 100:.1f}"


def or_none(col: Column) -> Column:
    """String form of a value, with NULL printed as ``None``."""
    return F.coalesce(col.cast("string"), F.lit("None"))


def timestamp_text(ts: Column) -> Column:
    """Render a UTC timestamp as ``YYYY-MM-DD HH:MM:SS[.ffffff]+00:00``.

    The fraction is printed with six digits unless it is zero; NULL prints as
    ``None``.  Requires the session time zone to be UTC.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    text = F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.coalesce(fraction, F.lit("")),
        F.lit("+00:00"),
    )
    return F.coalesce(text, F.lit("None"))


def html_body(text: Column) -> Column:
    """Plain text to an HTML mail body: escape ``&`` and ``<``, newlines to ``<br>``."""
    escaped = F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))
    return F.replace(escaped, F.lit("\n"), F.lit("<br>"))
