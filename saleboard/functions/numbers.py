"""Number text: how report figures are printed, and how printed figures are read
back from archived sheets. All of it is built from Spark's own string functions,
so it runs inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saleboard.functions.columns import as_col
from saleboard.functions.rounding import round_whole_half_away

# A comma before every complete group of three digits counted from the right.
_THREES = r"(\d)(?=(\d{3})+$)"
# A comma before every complete group of two digits counted from the right.
_TWOS = r"(\d)(?=(\d{2})+$)"


def _group_threes(digits: Column) -> Column:
    return F.regexp_replace(digits, _THREES, "$1,")


def display_number(c: Column | str) -> Column:
    """Text of a figure already rounded to two decimals: the shortest decimal
    that reads back as the same double, at least one digit after the point,
    thousands separated by commas ('10,000.0', '1,234,567.5', '-0.12').
    Null becomes empty text.

    A double rounded to two decimals is the nearest double to k/100, so its
    shortest text is k/100 with a trailing zero dropped.
    """
    x = as_col(c).cast("double")
    fixed = x.cast("decimal(38,2)").cast("string")  # e.g. -1234567.50
    trimmed = F.regexp_replace(fixed, r"(\.\d)0$", "$1")
    sign = F.when(F.startswith(trimmed, F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    unsigned = F.regexp_replace(trimmed, "^-", "")
    int_part = F.substring_index(unsigned, ".", 1)
    frac_part = F.substring_index(unsigned, ".", -1)
    text = F.concat(sign, _group_threes(int_part), F.lit("."), frac_part)
    return F.coalesce(text, F.lit(""))


def display_integer(c: Column | str) -> Column:
    """Ranks as plain integers ('3'); null becomes empty text."""
    return F.coalesce(as_col(c).cast("long").cast("string"), F.lit(""))


def whole_number_text(c: Column | str, style: str = "lakh") -> Column:
    """A figure rounded to a whole number (halves away from zero) with digit
    grouping: 'lakh' gives the last three digits then groups of two
    ('-12,34,56,789'); 'threes' gives groups of three ('-123,456,789').
    No decimal point. Null stays null."""
    n = round_whole_half_away(c)
    digits = F.abs(n).cast("string")
    sign = F.when(n < 0, F.lit("-")).otherwise(F.lit(""))
    if style == "threes":
        grouped = _group_threes(digits)
    elif style == "lakh":
        length = F.length(digits)
        lead = F.substring(digits, F.lit(1), length - 3)
        last3 = F.substring(digits, length - 2, F.lit(3))
        grouped = F.when(
            length > 3,
            F.concat(F.regexp_replace(lead, _TWOS, "$1,"), F.lit(","), last3),
        ).otherwise(digits)
    else:
        raise ValueError(f"unknown grouping style {style!r}")
    return F.when(n.isNotNull(), F.concat(sign, grouped))


# A decimal number with optional sign, fraction and exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# What the clean-up readers accept once other characters are deleted.
_SIGNED_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
_UNSIGNED_NUMBER = r"^[0-9]+(\.[0-9]+)?$"


def parse_plain(c: Column | str) -> Column:
    """Printed text to a double: empty text is 0; otherwise commas are removed,
    outer blanks trimmed, and a plain decimal number read. Words ('nan', 'inf',
    '-') and anything else give null."""
    t = as_col(c)
    cleaned = F.regexp_replace(F.regexp_replace(t, ",", ""), r"^\s+|\s+$", "")
    number = F.when(cleaned.rlike(_PLAIN_NUMBER), cleaned.cast("double"))
    return F.when(t == "", F.lit(0.0)).otherwise(number)


def parse_cleaned(c: Column | str, signed: bool = True) -> Column:
    """Delete every character but ASCII digits, '.' and (when `signed`) '-',
    and read what is left if it is a plain number; else null."""
    t = as_col(c)
    if signed:
        kept = F.regexp_replace(t, r"[^0-9.\-]", "")
        pattern = _SIGNED_NUMBER
    else:
        kept = F.regexp_replace(t, r"[^0-9.]", "")
        pattern = _UNSIGNED_NUMBER
    return F.when(kept.rlike(pattern), kept.cast("double"))


# Plain-SQL statement (DuckDB dialect, over published_cells) of the three readers.
PARSE_NUMBERS_SQL = r"""
SELECT cell_id,
    CASE WHEN cell_text = '' THEN 0.0
         WHEN regexp_full_match(trim(replace(cell_text, ',', '')),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(replace(cell_text, ',', '')) AS DOUBLE) END AS plain,
    CASE WHEN regexp_full_match(regexp_replace(cell_text, '[^0-9.\-]', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_replace(cell_text, '[^0-9.\-]', '', 'g') AS DOUBLE) END AS signed,
    CASE WHEN regexp_full_match(regexp_replace(cell_text, '[^0-9.]', '', 'g'), '[0-9]+(\.[0-9]+)?')
         THEN CAST(regexp_replace(cell_text, '[^0-9.]', '', 'g') AS DOUBLE) END AS unsigned
FROM published_cells
"""
