"""Rounding rule of the published reports.

Figures are scaled by 100 in binary floating point, rounded to the nearest
integer with halves to even, and scaled back: 0.125 -> 0.12, 0.545 -> 0.55 (its
double lies above the half), 0.575 -> 0.57. Spark's `round` (half up on the
decimal text) and `bround` both disagree with this rule on some inputs, `rint`
does not. Adding 0.0 turns a negative zero into 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleboard.functions.columns import as_col


def round2(c: Column | str) -> Column:
    x = as_col(c).cast("double")
    return F.rint(x * 100.0) / 100.0 + F.lit(0.0)


def round_whole_half_away(c: Column | str) -> Column:
    """Whole number, halves away from zero (2.5 -> 3, -2.5 -> -3), as a long."""
    return F.round(as_col(c).cast("double"), 0).cast("long")
