"""Strict date parsing of raw text keys.

A raw key is a date only if it is exactly ``YYYY-MM-DD`` or ``YYYYMMDD``
(ASCII digits, nothing else) and names a real calendar date.  A plain cast
would also accept ``2013`` or ``2013-1-1``, so the shape is checked first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DASHED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT = r"^[0-9]{8}\z"


def parse_key_date(raw: Column) -> Column:
    """The date named by ``raw``, or NULL when it is not a strict date key."""
    return (
        F.when(raw.rlike(_DASHED), F.try_to_date(raw, "yyyy-MM-dd"))
        .when(raw.rlike(_COMPACT), F.try_to_date(raw, "yyyyMMdd"))
    )


def parse_iso_date(raw: Column) -> Column:
    """The date of ``YYYY-MM-DD`` text, or NULL when missing or unreadable."""
    return F.when(raw.rlike(_DASHED), F.try_to_date(raw, "yyyy-MM-dd"))


def iso_text(date: Column) -> Column:
    """A date written ``YYYY-MM-DD``."""
    return F.date_format(date, "yyyy-MM-dd")


def market_date(bar_ts: Column, market_zone: str) -> Column:
    """Calendar date in ``market_zone`` of a zone-less timestamp meant as UTC.

    ``convert_timezone`` works on the wall-clock value, so the result does not
    depend on the session time zone.
    """
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(market_zone), bar_ts))
