"""Comparison keys and time-zone independent calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def row_fingerprint(*cols: str) -> Column:
    """32 lower-case hex digits that are equal exactly when the columns are equal.

    ``to_json`` leaves NULL fields out and writes ``""`` for empty strings, so
    NULL and empty get different fingerprints; JSON escaping is injective.
    """
    return F.md5(F.to_json(F.struct(*[F.col(c) for c in cols])))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_of_day(ts) -> Column:
    """UTC hour of day 0-23 of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")
