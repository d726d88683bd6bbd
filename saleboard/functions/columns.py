"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double; null (never inf or NaN) when the
    denominator is 0 or either side is null. Decimal sums are cast to double
    once, just before the single division, so equal sums give equal prices.
    A zero numerator over a negative denominator gives 0.0, not -0.0."""
    n = as_col(numerator).cast("double")
    d = as_col(denominator).cast("double")
    return F.when(d != 0, n / d + F.lit(0.0))
