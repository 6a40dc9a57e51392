"""Numeric column helpers.

Rounding goes through a decimal so that halves round away from zero the way
a database's numeric type does, instead of depending on the binary value of
a double (``round(2.675, 2)`` must give 2.68).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(c: Column | str) -> Column:
    """The value, or null when it is NaN or ±Infinity."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as a decimal.

    The value is first fixed to 10 decimals, so a double that prints as a tie
    (1.0049999999999997) rounds like that tie.
    """
    return F.round(finite(c).try_cast("decimal(38,10)"), digits)


def r2(c: Column | str) -> Column:
    """Two-decimal rounding used by every mart; NaN and null give null."""
    return round_half_up(c, 2).cast("double")


def fixed_text(c: Column | str, digits: int) -> Column:
    """Text with exactly ``digits`` decimals and a point, e.g. ``2.68`` or ``41.0``."""
    return round_half_up(c, digits).cast(f"decimal(38,{digits})").cast("string")
