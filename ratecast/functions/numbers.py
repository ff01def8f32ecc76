"""Number parsing expressions for the text cells of scraped and landed sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecast.functions.text import stripped

# A plain signed decimal such as "-0.25", "+1", "3.", ".5"; no exponent, no NaN,
# no thousands separator.
PLAIN_DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)$"

# A rate written as a range, "17.00 to 17.50".
RANGE_PATTERN = r"^(\S+)\s+to\s+(\S+)$"

RANGE_MODES = ("midpoint", "coerce", "strict")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so that every later NULL test also covers NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def plain_number(text) -> Column:
    """Trimmed text read as a double when it is a plain signed decimal, else NULL."""
    t = stripped(_col(text))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def signed_change(text) -> Column:
    """A change such as "+0.25": the plus sign removed, then read as a plain number."""
    return plain_number(F.regexp_replace(stripped(_col(text)), r"\+", ""))


def rate_value(text, range_mode: str = "midpoint") -> Column:
    """A rate or change cell: plus signs removed, ranges handled by ``range_mode``.

    ``midpoint`` reads "a to b" as (a + b) / 2, ``coerce`` gives NULL, and
    ``strict`` fails the job on the first range.  Other unreadable text is NULL.
    """
    if range_mode not in RANGE_MODES:
        raise ValueError(f"range_mode must be one of {RANGE_MODES}")
    t = F.regexp_replace(stripped(_col(text)), r"\+", "")
    is_range = t.rlike(RANGE_PATTERN)
    low = plain_number(F.regexp_extract(t, RANGE_PATTERN, 1))
    high = plain_number(F.regexp_extract(t, RANGE_PATTERN, 2))
    if range_mode == "midpoint":
        ranged = (low + high) / F.lit(2.0)
    elif range_mode == "coerce":
        ranged = F.lit(None).cast("double")
    else:
        ranged = F.raise_error(F.concat(F.lit("rate given as a range: "), t)).cast("double")
    return F.when(is_range, ranged).otherwise(plain_number(t))
