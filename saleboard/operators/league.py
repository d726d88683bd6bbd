"""The league table: entities (gardens by default) ranked by quantity-weighted
price, current season beside previous, with a total row and differences.

The plan is built around one aggregate. Tagged lot rows are summed straight to
one row per (report key, entity), with the two seasons as conditional sums, so
the fact rows are shuffled once and, thanks to map-side partial aggregation,
a hot entity costs one partial row per task rather than a hot partition. All
later steps (prices, ranks, the total row, rounding, differences, dropping
inactive rows, row order) work on that small per-entity table; the windows are
partitioned by the report key, so each report is ranked in one task over its
entities, never over lot rows.

Order of steps: aggregate -> price -> rank -> total -> round -> subtract ->
drop inactive rows -> number the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleboard.functions.columns import ratio
from saleboard.functions.rounding import round2
from saleboard.operators.ranges import dense_ranks, numbered
from saleboard.schema import QTY, VALUE

TOTAL_LABEL = "Grand Total"
SEASON_SIDES = ("cur", "prev")



def _side_test(side: str) -> Column:
    return F.col("is_cur") if side == "cur" else ~F.col("is_cur")


def season_sums() -> list[Column]:
    """Quantity, value and lot count of each season; a season with no rows
    gives nulls. Nulls in the measures count as 0."""
    weight = F.coalesce(F.col("total_weight"), F.lit(0).cast(QTY))
    value = F.coalesce(F.col("value"), F.lit(0).cast(VALUE))
    aggs = []
    for side in SEASON_SIDES:
        test = _side_test(side)
        aggs += [
            F.sum(F.when(test, weight)).alias(f"{side}_qty"),
            F.sum(F.when(test, value)).alias(f"{side}_value"),
            F.count(F.when(test, F.lit(1))).alias(f"{side}_lots"),
        ]
    return aggs


def season_pivot(tagged: DataFrame, keys: list[str], entity: str = "garden") -> DataFrame:
    """Per (keys, entity) with a non-null entity: quantity, value and lot
    count of each season.

    `tagged` has the key columns, `cutoff`, `is_cur`, the entity,
    `total_weight` and `value`.
    """
    rows = tagged.filter(F.col(entity).isNotNull())
    return rows.groupBy(*keys, "cutoff", entity).agg(*season_sums())


def with_prices(pivot: DataFrame) -> DataFrame:
    """Weighted price of each season, and whether the entity may be ranked in
    it: quantity at or above the cut-off (exact decimals) and a price."""
    cols = {}
    for side in SEASON_SIDES:
        price = ratio(f"{side}_value", f"{side}_qty")
        cols[f"{side}_price"] = price
        cols[f"{side}_eligible"] = F.coalesce(
            (F.col(f"{side}_qty") >= F.col("cutoff")) & price.isNotNull(), F.lit(False)
        )
    return pivot.withColumns(cols)


def dense_rank_where(keys: list[str], eligible: str, price: str) -> Column:
    """Dense rank of `price`, highest first, among rows where `eligible`, per
    report key; null elsewhere. Eligible rows sort first, so their dense ranks
    run 1, 2, ... with no gap left by the others."""
    w = Window.partitionBy(*keys).orderBy(F.col(eligible).desc(), F.col(price).desc())
    return F.when(F.col(eligible), F.dense_rank().over(w).cast("long"))


def with_ranks(priced: DataFrame, keys: list[str]) -> DataFrame:
    return priced.withColumns(
        {f"{side}_rank": dense_rank_where(keys, f"{side}_eligible", f"{side}_price") for side in SEASON_SIDES}
    )


def with_ranks_of_many(priced: DataFrame, keys: list[str]) -> DataFrame:
    """The same ranks for reports too long to be sorted in one task."""
    for side in SEASON_SIDES:
        priced = dense_ranks(priced, f"{side}_rank", keys, f"{side}_eligible", f"{side}_price")
    return priced


def total_rows(pivot: DataFrame, keys: list[str], entity: str = "garden") -> DataFrame:
    """One total row per report key: summed quantity, and the value of the
    entities with a non-zero quantity over it. A season no entity has stays null."""
    aggs = []
    for side in SEASON_SIDES:
        qty = F.col(f"{side}_qty")
        aggs += [
            F.sum(qty).alias(f"{side}_qty"),
            F.sum(F.when(qty != 0, F.col(f"{side}_value"))).alias(f"{side}_value"),
        ]
    totals = pivot.groupBy(*keys).agg(*aggs)
    return totals.select(
        *keys,
        F.lit(TOTAL_LABEL).alias(entity),
        F.lit(True).alias("is_total"),
        *[
            c
            for side in SEASON_SIDES
            for c in (
                F.col(f"{side}_qty"),
                ratio(f"{side}_value", f"{side}_qty").alias(f"{side}_price"),
                F.lit(None).cast("long").alias(f"{side}_rank"),
            )
        ],
    )


def comparison_table(pivot: DataFrame, keys: list[str], entity: str = "garden", many: bool = False) -> DataFrame:
    """Ranked entity rows plus the total row, unrounded (quantities as decimals)."""
    ranked = (with_ranks_of_many if many else with_ranks)(with_prices(pivot), keys).select(
        *keys,
        entity,
        F.lit(False).alias("is_total"),
        *[F.col(f"{side}_{m}") for side in SEASON_SIDES for m in ("qty", "price", "rank")],
    )
    return ranked.unionByName(total_rows(pivot, keys, entity))


def is_inactive(cur_qty: Column, prev_qty: Column) -> Column:
    """Neither season has a quantity once rounded: the table leaves the row out."""
    return (F.coalesce(cur_qty, F.lit(0.0)) == 0) & (F.coalesce(prev_qty, F.lit(0.0)) == 0)


def finish(table: DataFrame, keys: list[str], entity: str = "garden", many: bool = False) -> DataFrame:
    """Round, subtract, drop inactive rows and number the rows of each report."""
    r = {c: round2(c) for side in SEASON_SIDES for c in (f"{side}_qty", f"{side}_price")}
    row_kind = (
        F.when(F.col("is_total"), F.lit("total"))
        .when(F.col("cur_rank").isNotNull(), F.lit("ranked"))
        .otherwise(F.lit("unranked"))
    )
    rounded = table.select(
        *keys,
        entity,
        *[r[c].alias(c) for c in r],
        "cur_rank",
        "prev_rank",
        round2(r["cur_qty"] - r["prev_qty"]).alias("diff_qty"),
        round2(r["cur_price"] - r["prev_price"]).alias("diff_price"),
        row_kind.alias("row_kind"),
    )
    inactive = is_inactive(F.col("cur_qty"), F.col("prev_qty"))
    section = F.when(F.col("row_kind") == "ranked", 0).when(F.col("row_kind") == "unranked", 1).otherwise(2)
    order = [section, F.col("cur_rank").asc(), F.col("cur_price").desc_nulls_last(), F.col(entity).asc()]
    shown = rounded.filter(~inactive)
    if many:
        shown = numbered(shown, "position", order, keys)
    else:
        shown = shown.withColumn("position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long"))
    return shown.select(
        *keys,
        "position",
        "row_kind",
        entity,
        "cur_qty",
        "cur_price",
        "cur_rank",
        "prev_qty",
        "prev_price",
        "prev_rank",
        "diff_qty",
        "diff_price",
    )


def league_from_pivot(pivot: DataFrame, keys: list[str], entity: str = "garden", many: bool = False) -> DataFrame:
    """The finished table. With `many`, rows are ranked and numbered by ranges of
    their prices, so that no task holds a whole report; this takes some more
    passes, and pays off from some millions of entities on."""
    gardens = pivot.filter(F.col(entity).isNotNull())
    return finish(comparison_table(gardens, keys, entity, many), keys, entity, many)


def league_table(tagged: DataFrame, keys: list[str], entity: str = "garden") -> DataFrame:
    """League table of every report key in `tagged` (see `season_pivot`)."""
    return league_from_pivot(season_pivot(tagged, keys, entity), keys, entity)
