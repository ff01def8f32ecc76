"""Display formatting for report tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c, places: int = 2) -> Column:
    """Round to ``places`` decimals with ties to even (0.125 gives 0.12)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, places)


def percent_text(c, places: int = 2) -> Column:
    """Value rounded half-even and written with fixed decimals and a '%', e.g. '3.40%'."""
    return F.format_string(f"%.{places}f%%", round_half_even(c, places))
