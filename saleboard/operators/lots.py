"""Row-level views of the lot feed and the detail extract.

These are map-only projections and filters (no shuffle), apart from the
detail extract and the fiscal-consistency counts, which aggregate with
map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleboard.functions.columns import ratio
from saleboard.functions.rounding import round2
from saleboard.functions.seasons import (
    fiscal_year_tag,
    sale_sequence,
    sale_window_on_sale_no,
    shown_sale,
)
from saleboard.schema import QTY, TEXT_DIMENSIONS


def fiscal_year_tags(lots: DataFrame) -> DataFrame:
    return lots.select("lot_id", "fin_year", "season", fiscal_year_tag("fin_year", "season").alias("fyear"))


def sale_sequences(lots: DataFrame) -> DataFrame:
    seq = sale_sequence("sale_no")
    return lots.select("lot_id", "sale_no", seq.cast("int").alias("sale_seq"), shown_sale(seq).cast("int").alias("shown_sale"))


def sale_window(lots: DataFrame, from_sale: int = 14, to_sale: int = 21) -> DataFrame:
    """Lot rows whose sale lies in the window from_sale..to_sale, in season
    order, in every season. The test is written on the raw sale number so that
    it is pushed into the Parquet scan."""
    rows = lots.filter(sale_window_on_sale_no("sale_no", from_sale, to_sale))
    return rows.select("lot_id", "season", "sale_no", sale_sequence("sale_no").cast("int").alias("sale_seq"))


def kept_by_fiscal_year(lots: DataFrame) -> DataFrame:
    """The reusable filtered set: lot rows whose financial year agrees with
    their season (fyear is not 0)."""
    return lots.filter(fiscal_year_tag("fin_year", "season") != 0)


def fiscal_consistency(lots: DataFrame) -> DataFrame:
    """Per season (null as its own row): rows kept and dropped by the
    financial-year test, and the kept quantity."""
    kept = fiscal_year_tag("fin_year", "season") != 0
    return lots.groupBy("season").agg(
        F.count(F.when(kept, F.lit(1))).alias("kept_rows"),
        F.count(F.when(~kept, F.lit(1))).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(kept, F.coalesce("total_weight", F.lit(0).cast(QTY)))), F.lit(0).cast("decimal(28,3)"))
        .cast("decimal(28,3)")
        .alias("kept_qty"),
    )


def unit_prices(lots: DataFrame) -> DataFrame:
    """Unit price of every lot (value / weight) and its two-decimal rounding."""
    price = ratio("value", "total_weight")
    return lots.select("lot_id", price.alias("unit_price"), round2(price).alias("unit_price_2dp"))


DETAIL_KEYS = ["fyear", "centre", "season", "fin_year", "sale_seq"] + [
    c for c in TEXT_DIMENSIONS if c != "centre"
]


def detail_extract(tagged: DataFrame) -> DataFrame:
    """Qualifying lot rows summed by the 17 descriptive keys: sold_qty (null
    when every weight is null) and total_value (0 when every value is null)."""
    out = tagged.groupBy(*DETAIL_KEYS).agg(
        F.sum("total_weight").alias("sold_qty"),
        F.coalesce(F.sum("value"), F.lit(0).cast("decimal(28,2)")).alias("total_value"),
    )
    return out.select(
        "fyear",
        "centre",
        "season",
        "fin_year",
        F.col("sale_seq").cast("int").alias("sale_seq"),
        "garden",
        "grade",
        "buyer",
        "buyer_group",
        "broker_code",
        "seller_group",
        "category",
        "sub_category",
        "tea_type",
        "sub_tea_type",
        "area",
        "est_blf",
        "sold_qty",
        "total_value",
    )


# Plain-SQL statements (DuckDB dialect, over auction_lots) of the views above.
_FYEAR_SQL = (
    "CASE WHEN regexp_full_match(substr(fin_year, 1, 4), '[0-9]{4}') "
    "AND TRY_CAST(substr(fin_year, 1, 4) AS INTEGER) = season THEN season ELSE 0 END"
)
_SEQ_SQL = "CASE WHEN sale_no BETWEEN 1 AND 13 THEN sale_no + 52 ELSE sale_no END"

FISCAL_YEAR_TAG_SQL = f"SELECT lot_id, fin_year, season, CAST({_FYEAR_SQL} AS INTEGER) AS fyear FROM auction_lots"

SALE_SEQUENCE_SQL = f"""
SELECT lot_id, sale_no, {_SEQ_SQL} AS sale_seq,
       CASE WHEN {_SEQ_SQL} > 52 THEN {_SEQ_SQL} - 52 ELSE {_SEQ_SQL} END AS shown_sale
FROM auction_lots
"""

SALE_WINDOW_SQL = f"SELECT lot_id, season, sale_no, {_SEQ_SQL} AS sale_seq FROM auction_lots WHERE {_SEQ_SQL} BETWEEN 14 AND 21"

SALE_WINDOW_WRAPPED_SQL = (
    f"SELECT lot_id, season, sale_no, {_SEQ_SQL} AS sale_seq FROM auction_lots WHERE {_SEQ_SQL} BETWEEN 50 AND 54"
)

FISCAL_CONSISTENCY_SQL = f"""
SELECT season,
       COUNT(*) FILTER (WHERE {_FYEAR_SQL} <> 0) AS kept_rows,
       COUNT(*) FILTER (WHERE {_FYEAR_SQL} = 0) AS dropped_rows,
       coalesce(SUM(coalesce(total_weight, 0)) FILTER (WHERE {_FYEAR_SQL} <> 0), 0) AS kept_qty
FROM auction_lots
GROUP BY season
"""

ROUND_MEASURES_SQL = """
SELECT lot_id, unit_price, round_even(unit_price * 100, 0) / 100 + 0.0 AS unit_price_2dp
FROM (SELECT lot_id, CAST(value AS DOUBLE) / NULLIF(CAST(total_weight AS DOUBLE), 0) + 0.0 AS unit_price
      FROM auction_lots) AS u
"""


def _detail_sql(where: str) -> str:
    from saleboard.operators.segments import SPEC_ROWS_BASE_SQL

    return f"""
    SELECT season AS fyear, centre, season, fin_year, sale_seq, garden, grade, buyer, buyer_group, broker_code,
           seller_group, category, sub_category, tea_type, sub_tea_type, area, est_blf,
           SUM(total_weight) AS sold_qty, coalesce(SUM(value), 0) AS total_value
    FROM ({SPEC_ROWS_BASE_SQL}) AS r
    WHERE {where}
    GROUP BY ALL
    """


# The detail extract of definition 2 (AS BLF).
DETAIL_EXTRACT_SQL = _detail_sql("spec_id = 2")
