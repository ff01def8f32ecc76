"""Date parsing and conversion expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecast.functions.text import stripped

# Decision dates are written with an English month name, short or full:
# "7 May 2024", "18 June 2024".  Neither pattern accepts the other's text.
MONTH_NAME_PATTERNS = ("d MMM yyyy", "d MMMM yyyy")

# Statistical files write dates day first: "31/03/1990".
DAY_FIRST_PATTERN = "d/M/yyyy"

NANOS_PER_DAY = 86_400_000_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name_date(text) -> Column:
    """Trimmed text as day, English month name and four-digit year; NULL when it does not parse."""
    t = stripped(_col(text))
    return F.coalesce(*[F.try_to_date(t, p) for p in MONTH_NAME_PATTERNS])


def day_first_date(text, patterns=(DAY_FIRST_PATTERN,)) -> Column:
    """Trimmed text parsed day first (``d/M/yyyy``); NULL when invalid."""
    t = stripped(_col(text))
    return F.coalesce(*[F.try_to_date(t, p) for p in patterns])


def epoch_ns_to_date(nanos) -> Column:
    """UTC calendar date of a count of nanoseconds since 1970-01-01.

    Uses exact integer floor division, so negative instants and values near the
    limits of a long keep their day.
    """
    ns = _col(nanos)
    whole = F.call_function("div", ns, F.lit(NANOS_PER_DAY))
    days = whole - F.when((ns < 0) & (ns % NANOS_PER_DAY != 0), 1).otherwise(0)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight_micros(date_col) -> Column:
    """Microseconds since the epoch of 00:00 UTC on a date."""
    return F.unix_date(_col(date_col)).cast("long") * F.lit(MICROS_PER_DAY)
