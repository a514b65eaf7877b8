"""Replace the people in the event table by pseudonyms that only the holder of a secret can compute."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.functions.text import strip
from mailpulse.operators.flatten import FIELD_PATHS
from mailpulse.schema import EVENT_COLUMNS

_BLOCK = 64  # bytes that SHA-256 takes at a time


def keyed_digest(text: Column, secret: str, purpose: str) -> Column:
    """HMAC-SHA-256 of a text in hexadecimal, under a key derived from the secret for one purpose."""
    key = hashlib.sha256(f"{purpose}\0{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def address_pseudonym(address: Column, secret: str) -> Column:
    """A pseudonym that keeps the mail domain; white space around an address and its case do not count."""
    plain = F.lower(strip(address))
    domain = F.when(F.instr(plain, "@") > 0, F.concat(F.lit("@"), F.substring_index(plain, "@", -1)))
    return F.concat(keyed_digest(plain, secret, "contact_email"), F.coalesce(domain, F.lit("")))


def _raw_event() -> Column:
    """The raw event that the row's own columns describe; keys of NULL columns are absent."""
    fields: dict[str, list[Column]] = {"": [], "data": [], "contact": []}
    for column, path in FIELD_PATHS.items():
        if column == "timestamp":  # the same key as created_at
            continue
        *parent, key = path.removeprefix("$.").split(".")
        value = F.col(column)
        if column in ("created_at", "data_bounced_at"):
            value = F.date_format(value, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
        fields["".join(parent)].append(value.alias(key))
    nested = [F.struct(*fields[name]).alias(name) for name in ("data", "contact")]
    return F.to_json(F.struct(*fields[""], *nested), {"ignoreNullFields": "true"})


def pseudonymised(events: DataFrame, secret: str) -> DataFrame:
    """Every event row with its contact, address and subject replaced; NULL stays NULL.

    The same secret gives the same pseudonyms, so copies made at different times can be
    joined. ``raw_json`` is written anew from the new columns, so nothing else that the
    provider sent gets into the copy. Requires the session time zone to be UTC. The plan
    holds keys derived from the secret: keep plans and event logs of this job private.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    replaced = events.withColumns(
        {
            "contact_id": keyed_digest(F.col("contact_id"), secret, "contact_id"),
            "data_subject": keyed_digest(F.col("data_subject"), secret, "data_subject"),
            "contact_email": address_pseudonym(F.col("contact_email"), secret),
        }
    )
    return replaced.withColumn("raw_json", _raw_event()).select(*EVENT_COLUMNS)
