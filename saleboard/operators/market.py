"""Market views beyond the league tables: centre and segment summaries, the
sale-by-sale price trend, and approximate price spreads and buyer counts.

All work on the lot rows whose financial year agrees with their season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleboard.functions.columns import ratio
from saleboard.functions.seasons import fiscal_year_tag, sale_sequence, sale_window_on_sale_no
from saleboard.schema import QTY, VALUE

def _w0():
    return F.coalesce(F.col("total_weight"), F.lit(0).cast(QTY))


def _v0():
    return F.coalesce(F.col("value"), F.lit(0).cast(VALUE))


def _kept(lots: DataFrame) -> DataFrame:
    return lots.filter(fiscal_year_tag("fin_year", "season") != 0)


def _volume() -> list:
    return [F.count(F.lit(1)).alias("lots"), F.sum(_w0()).alias("qty"), F.sum(_v0()).alias("value")]


def centre_season_summary(lots: DataFrame) -> DataFrame:
    """Per (centre, season): lots, quantity, value, weighted price and the
    number of distinct gardens and buyers."""
    out = _kept(lots).groupBy("centre", "season").agg(
        *_volume(),
        F.count_distinct("garden").alias("gardens"),
        F.count_distinct("buyer").alias("buyers"),
    )
    return out.select("centre", "season", "lots", "qty", "value", ratio("value", "qty").alias("price"), "gardens", "buyers")


def segment_rollup(lots: DataFrame, from_sale: int = 14, to_sale: int = 21) -> DataFrame:
    """Per season, sums at four levels: (area, category, est_blf), (area,
    category), (area) and all, by grouping sets in one aggregation."""
    rows = _kept(lots).filter(sale_window_on_sale_no("sale_no", from_sale, to_sale))
    sets = [
        ["season", "area", "category", "est_blf"],
        ["season", "area", "category"],
        ["season", "area"],
        ["season"],
    ]
    out = rows.groupingSets(sets, "season", "area", "category", "est_blf").agg(
        *_volume(),
        (F.lit(3) - F.grouping("area") - F.grouping("category") - F.grouping("est_blf")).alias("level"),
    )
    return out.select(
        "season",
        F.col("level").cast("int").alias("level"),
        "area",
        "category",
        "est_blf",
        "lots",
        "qty",
        "value",
        ratio("value", "qty").alias("price"),
    )


def weekly_price_trend(lots: DataFrame) -> DataFrame:
    """Per (season, sale, centre, category): volume and weighted price, and the
    change from the previous sale of that season, centre and category."""
    rows = _kept(lots).filter(F.col("sale_no").isNotNull())
    per_sale = rows.groupBy("season", "sale_no", "centre", "category").agg(*_volume())
    per_sale = per_sale.withColumns(
        {"sale_seq": sale_sequence("sale_no").cast("int"), "price": ratio("value", "qty")}
    )
    w = Window.partitionBy("season", "centre", "category").orderBy("sale_seq", "sale_no")
    prev = F.lag("price").over(w)
    return per_sale.select(
        "season",
        "sale_no",
        "centre",
        "category",
        "sale_seq",
        "lots",
        "qty",
        "value",
        "price",
        prev.alias("prev_price"),
        (F.col("price") - prev).alias("price_change"),
    )


# Relative accuracy parameter of the quantile sketch: a returned quantile's
# rank is within n / QUANTILE_ACCURACY of the exact one.
QUANTILE_ACCURACY = 10_000


def approx_price_quantiles(lots: DataFrame) -> DataFrame:
    """Tenth, median and ninetieth percentile of lot unit prices per (season,
    area, category), from mergeable quantile sketches (one partial sketch per
    task, so a large segment never gathers its prices in one place)."""
    rows = _kept(lots).filter(
        (F.col("total_weight") > 0)
        & F.col("value").isNotNull()
        & F.col("area").isNotNull()
        & F.col("category").isNotNull()
    )
    price = (F.col("value").cast("double") / F.col("total_weight").cast("double")).alias("unit_price")
    q = F.percentile_approx(price, [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    out = rows.groupBy("season", "area", "category").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "season", "area", "category", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.02


def approx_distinct_buyers(lots: DataFrame) -> DataFrame:
    """Rows and estimated distinct buyers per (season, garden), from
    HyperLogLog++ sketches merged across tasks."""
    rows = lots.filter(F.col("garden").isNotNull() & F.col("buyer").isNotNull() & F.col("season").isNotNull())
    return rows.groupBy("season", "garden").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("buyer", DISTINCT_RSD).cast("long").alias("buyers_est"),
    )


# Plain-SQL statements (DuckDB dialect, over auction_lots) of the views above.
_KEPT_SQL = (
    "SELECT * FROM auction_lots WHERE regexp_full_match(substr(fin_year, 1, 4), '[0-9]{4}') "
    "AND TRY_CAST(substr(fin_year, 1, 4) AS INTEGER) = season"
)

CENTRE_SEASON_SUMMARY_SQL = f"""
SELECT centre, season, COUNT(*) AS lots, SUM(coalesce(total_weight, 0)) AS qty, SUM(coalesce(value, 0)) AS value,
       CAST(SUM(coalesce(value, 0)) AS DOUBLE) / NULLIF(CAST(SUM(coalesce(total_weight, 0)) AS DOUBLE), 0) + 0.0
           AS price,
       COUNT(DISTINCT garden) AS gardens, COUNT(DISTINCT buyer) AS buyers
FROM ({_KEPT_SQL}) AS k
GROUP BY centre, season
"""

SEGMENT_ROLLUP_SQL = f"""
SELECT season, CAST(3 - grouping(area) - grouping(category) - grouping(est_blf) AS INTEGER) AS level,
       area, category, est_blf, COUNT(*) AS lots, SUM(coalesce(total_weight, 0)) AS qty,
       SUM(coalesce(value, 0)) AS value,
       CAST(SUM(coalesce(value, 0)) AS DOUBLE) / NULLIF(CAST(SUM(coalesce(total_weight, 0)) AS DOUBLE), 0) + 0.0
           AS price
FROM ({_KEPT_SQL}) AS k
WHERE (CASE WHEN sale_no BETWEEN 1 AND 13 THEN sale_no + 52 ELSE sale_no END) BETWEEN 14 AND 21
GROUP BY GROUPING SETS ((season, area, category, est_blf), (season, area, category), (season, area), (season))
"""

WEEKLY_PRICE_TREND_SQL = f"""
WITH s AS (
    SELECT season, sale_no, centre, category,
           CASE WHEN sale_no BETWEEN 1 AND 13 THEN sale_no + 52 ELSE sale_no END AS sale_seq,
           COUNT(*) AS lots, SUM(coalesce(total_weight, 0)) AS qty, SUM(coalesce(value, 0)) AS value,
           CAST(SUM(coalesce(value, 0)) AS DOUBLE) / NULLIF(CAST(SUM(coalesce(total_weight, 0)) AS DOUBLE), 0) + 0.0
               AS price
    FROM ({_KEPT_SQL}) AS k
    WHERE sale_no IS NOT NULL
    GROUP BY season, sale_no, centre, category
)
SELECT *, lag(price) OVER w AS prev_price, price - lag(price) OVER w AS price_change
FROM s
WINDOW w AS (PARTITION BY season, centre, category ORDER BY sale_seq, sale_no)
"""
