"""What became of the lots of each report's segment.

Every lot row of a definition's segment and seasons gets the first outcome that
applies: `fin_year` (its financial year disagrees with its season),
`sale_window`, `no_garden`, then `ranked` or `unranked` as its garden is. The
lots are summed once, by outcome and garden; whether a garden is ranked follows
from those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleboard.functions.columns import ratio
from saleboard.functions.seasons import sale_sequence
from saleboard.operators.segments import fiscal_agrees, segment_pairs
from saleboard.schema import QTY, QTY_SUM, VALUE, VALUE_SUM
from saleboard.spec import ReportSpec


def _holds(test) -> F.Column:
    return F.coalesce(test, F.lit(False))


def segment_reconciliation(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """Lots, quantity and value per (spec_id, season, outcome), and the share of
    the quantity of all outcomes; a row counts in each segment it belongs to."""
    in_window = sale_sequence("sale_no").between(F.col("seq_lo"), F.col("seq_hi"))
    left_out = (
        F.when(~_holds(fiscal_agrees()), "fin_year").when(~_holds(in_window), "sale_window").when(F.col("garden").isNull(), "no_garden")
    )
    pairs = segment_pairs(lots, specs).withColumn("outcome", left_out)
    garden = F.when(F.col("outcome").isNull(), F.col("garden")).alias("garden")
    sums = pairs.groupBy("spec_id", "season", "cutoff", "outcome", garden).agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).alias("qty"),
        F.sum(F.coalesce("value", F.lit(0).cast(VALUE))).alias("value"),
    )
    # A garden is ranked when it reaches the cut-off and has a price.
    ranked = (F.col("qty") >= F.col("cutoff")) & (F.col("qty") != 0)
    outcome = F.coalesce("outcome", F.when(ranked, "ranked").otherwise("unranked"))
    totals = sums.groupBy("spec_id", "season", outcome.alias("outcome")).agg(
        F.sum("lots").alias("lots"), F.sum("qty").alias("qty"), F.sum("value").alias("value")
    )
    every = F.sum("qty").over(Window.partitionBy("spec_id", "season"))
    return totals.withColumn("every", every).select(
        "spec_id",
        "season",
        "outcome",
        "lots",
        F.col("qty").cast(QTY_SUM).alias("qty"),
        F.col("value").cast(VALUE_SUM).alias("value"),
        ratio("qty", "every").alias("qty_share"),
    )


# Plain-SQL statement (DuckDB dialect, over auction_lots and report_specs) of
# `segment_reconciliation`, from the rows of each segment and a list of ranked gardens.
SEGMENT_RECONCILIATION_SQL = """
WITH pairs AS (
    SELECT s.spec_id, s.cutoff, l.season, l.garden, l.total_weight, l.value,
        CASE WHEN NOT coalesce(regexp_full_match(substr(l.fin_year, 1, 4), '[0-9]{4}')
                               AND TRY_CAST(substr(l.fin_year, 1, 4) AS INTEGER) = l.season, false) THEN 'fin_year'
             WHEN NOT coalesce((l.sale_no + CASE WHEN l.sale_no BETWEEN 1 AND 13 THEN 52 ELSE 0 END)
                  BETWEEN s.from_sale + CASE WHEN s.from_sale <= 13 THEN 52 ELSE 0 END
                      AND s.to_sale + CASE WHEN s.to_sale <= 13 THEN 52 ELSE 0 END, false) THEN 'sale_window'
             WHEN l.garden IS NULL THEN 'no_garden' ELSE 'counted' END AS stage
    FROM auction_lots AS l JOIN report_specs AS s
      ON list_contains(s.areas, l.area) AND list_contains(s.centres, l.centre)
     AND list_contains(s.categories, l.category) AND list_contains(s.est_blf, l.est_blf)
     AND l.season IN (s.cur_season, s.prev_season)
), ranked AS (
    SELECT spec_id, season, garden FROM pairs WHERE stage = 'counted' GROUP BY ALL
    HAVING coalesce(sum(total_weight), 0) >= max(cutoff) AND coalesce(sum(total_weight), 0) <> 0
), placed AS (
    SELECT p.*, CASE WHEN stage <> 'counted' THEN stage WHEN r.garden IS NULL THEN 'unranked' ELSE 'ranked' END AS outcome
    FROM pairs AS p LEFT JOIN ranked AS r ON p.spec_id = r.spec_id AND p.season = r.season AND p.garden = r.garden
), sums AS (
    SELECT spec_id, season, outcome, count(*) AS lots,
           CAST(coalesce(sum(total_weight), 0) AS DECIMAL(28, 3)) AS qty, CAST(coalesce(sum(value), 0) AS DECIMAL(28, 2)) AS value
    FROM placed GROUP BY ALL
)
SELECT *, CAST(qty AS DOUBLE) / nullif(CAST(sum(qty) OVER (PARTITION BY spec_id, season) AS DOUBLE), 0) AS qty_share FROM sums
"""
