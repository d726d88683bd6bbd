"""Season arithmetic as Spark column expressions.

A tea season runs from sale 14 to sale 52 (53 in long years) and is closed by
sales 1-13 of the next calendar year. Reports compare seasons, so sale numbers
are put in *season order* (the sale sequence) before any window is applied, and
a lot only counts when its financial-year label belongs to its season.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleboard.functions.columns import as_col

# Sales 1-13 close a season and come after sale 52 in season order.
LAST_CLOSING_SALE = 13
SEASON_LENGTH = 52


def sale_sequence_of(n: int | None) -> int | None:
    """Season-order position of an ordinary sale number (a plain int)."""
    if n is None:
        return None
    return n + SEASON_LENGTH if 1 <= n <= LAST_CLOSING_SALE else n


def sale_sequence(sale_no: Column | str) -> Column:
    """sale_no + 52 for the closing sales 1-13; any other value unchanged."""
    c = as_col(sale_no)
    return F.when(c.between(1, LAST_CLOSING_SALE), c + SEASON_LENGTH).otherwise(c)


def shown_sale(sale_seq: Column | str) -> Column:
    """Turn a sale sequence back into the sale number printed on reports.

    A real sale 53 and sale 1 share sequence 53, so both print as 1.
    """
    c = as_col(sale_seq)
    return F.when(c > SEASON_LENGTH, c - SEASON_LENGTH).otherwise(c)


def fiscal_year_tag(fin_year: Column | str = "fin_year", season: Column | str = "season") -> Column:
    """`season` when the first four characters of `fin_year` are that year, else 0.

    Malformed labels ('FY25-26', ' 2025-26', null) give 0 instead of failing.
    """
    fy, s = as_col(fin_year), as_col(season)
    prefix = F.substring(fy, 1, 4)
    agrees = prefix.rlike("^[0-9]{4}$") & (prefix.try_cast("int") == s)
    return F.when(agrees, s).otherwise(F.lit(0)).cast("int")


def sale_window_on_sequence(sale_seq: Column | str, lo: Column | int, hi: Column | int) -> Column:
    """Sequence-based window test, for bounds that are columns (one per spec)."""
    c = as_col(sale_seq)
    return c.between(lo, hi)


def sale_window_on_sale_no(sale_no: Column | str, from_sale: int, to_sale: int) -> Column:
    """The inclusive window from_sale..to_sale (ordinary sale numbers, season
    order) as ranges on the raw `sale_no`, so that Parquet can skip row groups.

    A window on the computed sequence reaches the scan as no pushed filter at
    all; this one is two plain ranges ORed together.
    """
    c = as_col(sale_no)
    lo, hi = sale_sequence_of(from_sale), sale_sequence_of(to_sale)
    parts = []
    # Closing sales 1-13 have sequence 53-65.
    c_lo, c_hi = max(1, lo - SEASON_LENGTH), min(LAST_CLOSING_SALE, hi - SEASON_LENGTH)
    if c_lo <= c_hi:
        parts.append(c.between(c_lo, c_hi))
    # Every other sale number is its own sequence.
    if lo <= hi:
        if lo > LAST_CLOSING_SALE or hi < 1:
            parts.append(c.between(lo, hi))
        else:
            if lo < 1:
                parts.append(c.between(lo, 0))
            if hi > LAST_CLOSING_SALE:
                parts.append(c.between(max(lo, LAST_CLOSING_SALE + 1), hi))
    if not parts:
        return F.lit(False)
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out
