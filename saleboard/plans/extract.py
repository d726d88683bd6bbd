"""The detail extract taken from SQL text with bound parameters.

A report definition supplies parameter values, never text: the statement
(detail_extract.sql) only has one parameter name for each value of its lists.
The sale window is two plain ranges on the raw sale number, which Spark can push
into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from saleboard.functions.seasons import LAST_CLOSING_SALE, SEASON_LENGTH
from saleboard.plans.sql import load_sql
from saleboard.spec import ReportSpec


def _raw_ranges(lo: int, hi: int) -> list[tuple[int, int]]:
    """The raw sale numbers whose sequence lies in lo..hi, as two ranges
    (an empty range is (1, 0))."""
    closing = (max(1, lo - SEASON_LENGTH), min(LAST_CLOSING_SALE, hi - SEASON_LENGTH))
    ordinary = (max(lo, LAST_CLOSING_SALE + 1), hi) if hi > LAST_CLOSING_SALE else (1, 0)
    if lo < 1:
        ordinary = (lo, hi)  # sale 0 and below keep their own number
    return [closing if closing[0] <= closing[1] else (1, 0), ordinary]


LISTS = ("areas", "centres", "categories", "est_blf")


def extract_parameters(spec: ReportSpec) -> dict:
    """The definition's constants by parameter name, each list value on its own."""
    (lo1, hi1), (lo2, hi2) = _raw_ranges(spec.seq_lo, spec.seq_hi)
    listed = {f"{name}_{k}": value for name in LISTS for k, value in enumerate(getattr(spec, name))}
    return listed | {
        "cur_season": spec.cur_season,
        "prev_season": spec.prev_season,
        "raw_lo_1": lo1,
        "raw_hi_1": hi1,
        "raw_lo_2": lo2,
        "raw_hi_2": hi2,
    }


def sql_extract(lots: DataFrame, spec: ReportSpec, statement: str | None = None) -> DataFrame:
    """Run the extract statement over `lots` with the definition's constants
    bound as named parameters. The statement gets only the parameters' names."""
    text = statement if statement is not None else load_sql("detail_extract")
    for name in LISTS:
        text = text.replace(f"{{{name}}}", ", ".join(f":{name}_{k}" for k in range(len(getattr(spec, name)))))
    return lots.sparkSession.sql(text, args=extract_parameters(spec), lots=lots)
