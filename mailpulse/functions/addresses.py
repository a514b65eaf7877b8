"""Address expressions: recipient lists, normalized addresses and mail domains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailpulse.functions.text import strip


def recipient_array(recipients: Column) -> Column:
    """Split a comma-separated list, strip each item and drop blank items.

    Case and repeats are kept; NULL gives an empty array.
    """
    items = F.transform(F.split(F.coalesce(recipients, F.lit("")), ","), strip)
    return F.filter(items, lambda x: x != "")


def normalized_email(address: Column) -> Column:
    """Address trimmed of white space and lower-cased; NULL when empty."""
    norm = F.lower(strip(address))
    return F.when(norm != "", norm)


def mail_domain(address: Column) -> Column:
    """Part after the last ``@``, trimmed and lower-cased; NULL when absent or empty."""
    after = F.substring_index(address, "@", -1)
    domain = F.lower(strip(after))
    return F.when(F.instr(address, "@") > 0, F.when(domain != "", domain))
