"""Direction labels for rate changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meeting labels, in the sorted order that also fixes their integer codes.
THREE_WAY_LABELS = ("cut", "hold", "raise")
TWO_WAY_LABELS = ("down", "up")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def direction_three_way(change) -> Column:
    """'raise' above zero, 'hold' at zero, 'cut' below; NULL or NaN stays NULL."""
    c = _col(change)
    return (F.when(F.isnan(c), F.lit(None))
            .when(c > 0, F.lit("raise")).when(c == 0, F.lit("hold")).when(c < 0, F.lit("cut")))


def direction_two_way(change) -> Column:
    """'up' above zero, 'down' at or below zero (no change counts as down); NULL stays NULL."""
    c = _col(change)
    return F.when(F.isnan(c), F.lit(None)).when(c > 0, F.lit("up")).when(c <= 0, F.lit("down"))
