"""The steps of a league table exposed one by one, per report definition.

These are the intermediate tables a reader audits a report with: per-season
garden sums, weighted prices, ranks and ties, the side-by-side comparison, the
total row, the differences and the rows a report drops. Each is computed from
the tagged lot rows (`segments.tag_spec_rows`) with the same rules the league
table uses, so they agree with it by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleboard.functions.columns import ratio
from saleboard.functions.rounding import round2
from saleboard.operators import league as lg
from saleboard.schema import QTY, VALUE

KEYS = ["spec_id"]


def garden_summary(tagged: DataFrame, entity: str = "garden") -> DataFrame:
    """One row per (spec_id, season, entity) with a non-null entity: quantity
    and value summed with nulls as 0, and the number of lot rows."""
    rows = tagged.filter(F.col(entity).isNotNull())
    return rows.groupBy("spec_id", "cutoff", "season", entity).agg(
        F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).alias("qty"),
        F.sum(F.coalesce("value", F.lit(0).cast(VALUE))).alias("value"),
        F.count(F.lit(1)).alias("lots"),
    )


def weighted_price(summary: DataFrame) -> DataFrame:
    """value / qty as a double, null when qty is 0."""
    return summary.withColumn("price", ratio("value", "qty"))


def price_rank(priced: DataFrame, entity: str = "garden") -> DataFrame:
    """Eligibility (qty at or above the cut-off, and a price) and the dense
    price rank among eligible entities of the same (spec_id, season)."""
    eligible = F.coalesce((F.col("qty") >= F.col("cutoff")) & F.col("price").isNotNull(), F.lit(False))
    ranked = priced.withColumn("eligible", eligible)
    return ranked.withColumn("rank", lg.dense_rank_where(["spec_id", "season"], "eligible", "price"))


def price_rank_ties(ranked: DataFrame, entity: str = "garden") -> DataFrame:
    """Groups of two or more eligible entities sharing a rank (their prices are
    exactly equal): sorted names, common price and size."""
    tied = ranked.filter(F.col("eligible"))
    return (
        tied.groupBy("spec_id", "season", "rank")
        .agg(
            F.first("price").alias("price"),
            F.count(F.lit(1)).alias("size"),
            F.array_sort(F.collect_list(entity)).alias("gardens"),
        )
        .filter(F.col("size") >= 2)
    )


def season_comparison(tagged: DataFrame, entity: str = "garden") -> DataFrame:
    """Current and previous season quantity and price side by side, unrounded."""
    pivot = lg.with_prices(lg.season_pivot(tagged, KEYS, entity))
    return pivot.select(
        "spec_id",
        entity,
        F.col("cur_qty").cast("double").alias("cur_qty"),
        "cur_price",
        F.col("prev_qty").cast("double").alias("prev_qty"),
        "prev_price",
    )


def grand_total(summary: DataFrame) -> DataFrame:
    """Per (spec_id, season): total quantity, and the value of entities with a
    non-zero quantity over it."""
    totals = summary.groupBy("spec_id", "season").agg(
        F.sum("qty").alias("qty"),
        F.sum(F.when(F.col("qty") != 0, F.col("value"))).alias("value"),
    )
    return totals.select("spec_id", "season", F.col("qty").cast("double").alias("qty"), ratio("value", "qty").alias("price"))


def with_total_row(tagged: DataFrame, entity: str = "garden") -> DataFrame:
    """The comparison rows (row_kind 'garden') plus one 'Grand Total' row per
    definition, unrounded."""
    pivot = lg.season_pivot(tagged, KEYS, entity)
    table = lg.comparison_table(pivot, KEYS, entity)
    return table.select(
        "spec_id",
        F.when(F.col("is_total"), F.lit("total")).otherwise(F.lit("garden")).alias("row_kind"),
        entity,
        *[
            F.col(f"{side}_{m}").cast("double").alias(f"{side}_{m}")
            for side in lg.SEASON_SIDES
            for m in ("qty", "price")
        ],
    )


def season_diff(totalled: DataFrame, entity: str = "garden") -> DataFrame:
    """Rounded current minus rounded previous, rounded again; null if either is."""
    return totalled.select(
        "spec_id",
        "row_kind",
        entity,
        round2(round2("cur_qty") - round2("prev_qty")).alias("diff_qty"),
        round2(round2("cur_price") - round2("prev_price")).alias("diff_price"),
    )


def inactive_rows(totalled: DataFrame, entity: str = "garden") -> DataFrame:
    """Rows (the total included) whose rounded quantity is 0 or missing in both seasons."""
    zero_cur = F.coalesce(round2("cur_qty"), F.lit(0.0)) == 0
    zero_prev = F.coalesce(round2("prev_qty"), F.lit(0.0)) == 0
    return totalled.filter(zero_cur & zero_prev).select("spec_id", "row_kind", entity)


def league_order(league: DataFrame, entity: str = "garden") -> DataFrame:
    return league.select("spec_id", "row_kind", entity, "position")


def rank_change(league: DataFrame, entity: str = "garden") -> DataFrame:
    """How each ranked entity moved: prev_rank - cur_rank (positive is a climb)."""
    rows = league.filter((F.col("row_kind") != "total") & (F.col("cur_rank").isNotNull() | F.col("prev_rank").isNotNull()))
    status = (
        F.when(F.col("cur_rank").isNotNull() & F.col("prev_rank").isNotNull(), F.lit("both"))
        .when(F.col("cur_rank").isNotNull(), F.lit("new"))
        .otherwise(F.lit("lost"))
    )
    return rows.select(
        "spec_id",
        entity,
        "cur_rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("cur_rank")).alias("moved"),
        status.alias("status"),
    )


def top_ranked(league: DataFrame, k: int = 10, entity: str = "garden") -> DataFrame:
    """Ranked rows with cur_rank <= k; shared ranks can give more than k rows."""
    return league.filter(F.col("cur_rank") <= k).select("spec_id", entity, "cur_rank", "cur_qty", "cur_price")


def garden_share(summary: DataFrame, entity: str = "garden") -> DataFrame:
    """Each entity's share of its definition's quantity and value per season."""
    w = Window.partitionBy("spec_id", "season")
    return summary.select(
        "spec_id",
        "season",
        entity,
        ratio(F.col("qty"), F.sum("qty").over(w)).alias("qty_share"),
        ratio(F.col("value"), F.sum("value").over(w)).alias("value_share"),
    )


def buyer_reach(tagged: DataFrame, entity: str = "garden", buyer: str = "buyer") -> DataFrame:
    """Distinct buyers per (spec_id, season, entity) and the share of the
    entity's quantity taken by its biggest buyer.

    Rows are first summed per buyer (a partial aggregate, so a hot garden
    is combined map-side), then per entity."""
    rows = tagged.filter(F.col(entity).isNotNull())
    weight = F.coalesce("total_weight", F.lit(0).cast(QTY))
    per_buyer = rows.groupBy("spec_id", "season", entity, buyer).agg(F.sum(weight).alias("bqty"))
    per_entity = per_buyer.groupBy("spec_id", "season", entity).agg(
        F.count(buyer).alias("buyers"),
        F.max(F.when(F.col(buyer).isNotNull(), F.col("bqty"))).alias("top_qty"),
        F.sum("bqty").alias("qty"),
    )
    return per_entity.select(
        "spec_id", "season", entity, "buyers", ratio("top_qty", "qty").alias("top_buyer_share")
    )


def history(tagged_any_season: DataFrame, entity: str = "garden") -> DataFrame:
    """Per (season, entity) over every season on record: rounded quantity and
    price, and the dense rank of the unrounded price among eligible entities."""
    ranked = price_rank(weighted_price(garden_summary(tagged_any_season, entity)), entity)
    return ranked.select(
        "spec_id", "season", entity, round2("qty").alias("qty"), round2("price").alias("price"), "rank"
    )


def cumulative_ranking(tagged: DataFrame, seq_lo: int, seq_hi: int, entity: str = "garden") -> DataFrame:
    """The current-season ranking as it stood after each sale of the window.

    Lot rows are summed per (entity, sale sequence) first; each of those small
    rows is then repeated for every later sale of the window it counts towards
    (at most 53 of them), and summed again per (through sale, entity)."""
    cur = tagged.filter(F.col("is_cur") & F.col(entity).isNotNull())
    per_sale = cur.groupBy("spec_id", "cutoff", entity, "sale_seq").agg(
        F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).alias("qty"),
        F.sum(F.coalesce("value", F.lit(0).cast(VALUE))).alias("value"),
    )
    through = per_sale.withColumn(
        "through_seq", F.explode(F.sequence(F.greatest(F.col("sale_seq"), F.lit(seq_lo)), F.lit(seq_hi)))
    )
    cum = through.groupBy("spec_id", "through_seq", "cutoff", entity).agg(
        F.sum("qty").alias("qty"), F.sum("value").alias("value")
    )
    priced = cum.withColumn("price", ratio("value", "qty"))
    eligible = F.coalesce((F.col("qty") >= F.col("cutoff")) & F.col("price").isNotNull(), F.lit(False))
    ranked = priced.withColumn("eligible", eligible).withColumn(
        "cum_rank", lg.dense_rank_where(["spec_id", "through_seq"], "eligible", "price")
    )
    return ranked.select(
        "spec_id",
        F.col("through_seq").cast("int").alias("through_seq"),
        entity,
        round2("qty").alias("cum_qty"),
        round2("price").alias("cum_price"),
        "cum_rank",
    )


def price_bands(tagged: DataFrame, width: int = 50) -> DataFrame:
    """Where each report's volume clears: per (spec_id, season, price band of
    `width` rupees per kg), the lots and quantity sold in the band and the
    band's share of the season's priced quantity. Only lots with a positive
    weight and a value have a unit price."""
    priced = tagged.filter((F.col("total_weight") > 0) & F.col("value").isNotNull())
    unit = F.col("value").cast("double") / F.col("total_weight").cast("double")
    band = (F.floor(unit / width) * width).cast("long")
    per_band = priced.groupBy("spec_id", "season", band.alias("band_from")).agg(
        F.count(F.lit(1)).alias("lots"), F.sum("total_weight").alias("qty")
    )
    w = Window.partitionBy("spec_id", "season")
    return per_band.select(
        "spec_id",
        "season",
        "band_from",
        (F.col("band_from") + width).alias("band_to"),
        "lots",
        "qty",
        ratio(F.col("qty"), F.sum("qty").over(w)).alias("qty_share"),
    )


def sale_consistency(tagged: DataFrame, entity: str = "garden") -> DataFrame:
    """How steadily each entity sold through a report's window: per (spec_id,
    season, entity), the number of sales it sold at and the lowest, highest
    and spread (population standard deviation) of its sale-by-sale weighted
    prices. Lot rows are summed per sale first, then per entity."""
    rows = tagged.filter(F.col(entity).isNotNull())
    per_sale = rows.groupBy("spec_id", "season", entity, "sale_seq", "sale_no").agg(
        F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).alias("qty"),
        F.sum(F.coalesce("value", F.lit(0).cast(VALUE))).alias("value"),
    )
    per_sale = per_sale.withColumn("price", ratio("value", "qty"))
    return per_sale.groupBy("spec_id", "season", entity).agg(
        F.count(F.lit(1)).alias("sales"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.stddev_pop("price").alias("price_spread"),
    )


def buyer_concentration(tagged: DataFrame, top: int = 5) -> DataFrame:
    """How concentrated each report's buying is: per (spec_id, season), the
    number of buyers, the share of quantity taken by the `top` largest buyers
    (ties broken by buyer name) and the Herfindahl index of buyer shares.
    Rows without a buyer are left out; shares are null when the quantity is 0.
    Lot rows are summed per buyer first (map-side), so only one row per buyer
    reaches the window that orders them."""
    rows = tagged.filter(F.col("buyer").isNotNull())
    per_buyer = rows.groupBy("spec_id", "season", "buyer").agg(
        F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).alias("qty")
    )
    order = Window.partitionBy("spec_id", "season").orderBy(F.col("qty").desc(), F.col("buyer").asc())
    whole = Window.partitionBy("spec_id", "season")
    ranked = per_buyer.select(
        "spec_id",
        "season",
        "qty",
        F.row_number().over(order).alias("place"),
        F.sum("qty").over(whole).alias("total"),
    )
    share = ratio("qty", "total")
    return ranked.groupBy("spec_id", "season").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.sum(F.when(F.col("place") <= top, share)).alias("top_share"),
        F.sum(share * share).alias("hhi"),
    )


def grade_mix(tagged: DataFrame, entity: str = "grade") -> DataFrame:
    """Each grade's share of a report's quantity in the current and previous
    season and the change. A grade absent from a season that has quantity
    has share 0; a season without quantity gives null shares."""
    pivot = lg.season_pivot(tagged, KEYS, entity)
    w = Window.partitionBy(*KEYS)
    cur = ratio(F.coalesce(F.col("cur_qty"), F.lit(0)), F.sum("cur_qty").over(w))
    prev = ratio(F.coalesce(F.col("prev_qty"), F.lit(0)), F.sum("prev_qty").over(w))
    out = pivot.select("spec_id", entity, cur.alias("cur_share"), prev.alias("prev_share"))
    return out.withColumn("share_change", F.col("cur_share") - F.col("prev_share"))


def centre_price_gap(tagged: DataFrame, entity: str = "garden") -> DataFrame:
    """Where an entity fetched more at one auction centre than at another: per
    (spec_id, season, entity) priced at two or more centres, the number of
    such centres, the best and worst centre with their weighted prices and
    the gap between them. Ties go to the centre name that sorts first.

    Lot rows are summed per centre first; the second aggregate then sees one
    row per (entity, centre), and picks best and worst with struct minima
    (no window, no sort of lot rows)."""
    rows = tagged.filter(F.col(entity).isNotNull() & F.col("centre").isNotNull())
    per_centre = rows.groupBy("spec_id", "season", entity, "centre").agg(
        F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).alias("qty"),
        F.sum(F.coalesce("value", F.lit(0).cast(VALUE))).alias("value"),
    )
    priced = per_centre.withColumn("price", ratio("value", "qty")).filter(F.col("price").isNotNull())
    per_entity = priced.groupBy("spec_id", "season", entity).agg(
        F.count(F.lit(1)).alias("centres"),
        F.min(F.struct((-F.col("price")).alias("k"), F.col("centre").alias("c"))).alias("best"),
        F.min(F.struct(F.col("price").alias("k"), F.col("centre").alias("c"))).alias("worst"),
    )
    return per_entity.filter(F.col("centres") >= 2).select(
        "spec_id",
        "season",
        entity,
        "centres",
        F.col("best.c").alias("best_centre"),
        (-F.col("best.k")).alias("best_price"),
        F.col("worst.c").alias("worst_centre"),
        F.col("worst.k").alias("worst_price"),
        (-F.col("best.k") - F.col("worst.k")).alias("price_gap"),
    )


def garden_top_buyer(tagged: DataFrame, entity: str = "garden") -> DataFrame:
    """Each entity's main buyer in the current and the previous season: per
    (spec_id, entity), the buyer who took the most quantity in each season
    (ties go to the buyer name that sorts first), that quantity and its share
    of the entity's quantity with a buyer, and whether the main buyer changed
    (null when a season has no buyer). Rows without a buyer are left out.

    Lot rows are summed per (entity, buyer) with both seasons as conditional
    sums; the second aggregate picks each season's top buyer with a struct
    minimum, so no window sorts buyer rows."""
    rows = tagged.filter(F.col(entity).isNotNull() & F.col("buyer").isNotNull())
    weight = F.coalesce(F.col("total_weight"), F.lit(0).cast(QTY))
    per_buyer = rows.groupBy("spec_id", entity, "buyer").agg(
        F.sum(F.when(F.col("is_cur"), weight)).alias("cur_qty"),
        F.sum(F.when(~F.col("is_cur"), weight)).alias("prev_qty"),
    )

    def top(side: str) -> Column:
        qty = F.col(f"{side}_qty")
        return F.min(F.when(qty.isNotNull(), F.struct((-qty).alias("k"), F.col("buyer").alias("b"))))

    per_entity = per_buyer.groupBy("spec_id", entity).agg(
        top("cur").alias("cur_top"),
        F.sum("cur_qty").alias("cur_total"),
        top("prev").alias("prev_top"),
        F.sum("prev_qty").alias("prev_total"),
    )
    cols = []
    for side in ("cur", "prev"):
        qty = -F.col(f"{side}_top.k")
        cols += [
            F.col(f"{side}_top.b").alias(f"{side}_top_buyer"),
            qty.alias(f"{side}_top_qty"),
            ratio(qty, F.col(f"{side}_total")).alias(f"{side}_top_share"),
        ]
    out = per_entity.select("spec_id", entity, *cols)
    return out.withColumn("buyer_changed", F.col("cur_top_buyer") != F.col("prev_top_buyer"))


def sale_price_momentum(tagged: DataFrame) -> DataFrame:
    """Price direction through each report's sale window: per (spec_id,
    season, sale), the lots, quantity and weighted price of the sale and the
    change from the report's previous sale with rows in that season (null for
    the first). Sales are in season order (closing sales 1-13 last).

    Lot rows are summed per sale first; the lag window then runs over at most
    one row per sale of a season."""
    per_sale = tagged.groupBy("spec_id", "season", "sale_seq", "sale_no").agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).alias("qty"),
        F.sum(F.coalesce("value", F.lit(0).cast(VALUE))).alias("value"),
    )
    priced = per_sale.withColumn("price", ratio("value", "qty"))
    w = Window.partitionBy("spec_id", "season").orderBy("sale_seq", "sale_no")
    return priced.select(
        "spec_id",
        "season",
        "sale_no",
        "sale_seq",
        "lots",
        "qty",
        "price",
        (F.col("price") - F.lag("price").over(w)).alias("price_change"),
    )


def garden_attendance_gap(tagged: DataFrame, entity: str = "garden") -> DataFrame:
    """Gardens that sold in only one of a report's two seasons: 'dropped'
    when they sold in the previous season's window but not the current one,
    'new' for the reverse, with the quantity of the season they sold in."""
    pivot = lg.season_pivot(tagged, KEYS, entity)
    cur, prev = F.col("cur_lots") > 0, F.col("prev_lots") > 0
    status = F.when(prev & ~cur, F.lit("dropped")).when(cur & ~prev, F.lit("new"))
    return pivot.select(
        "spec_id",
        entity,
        status.alias("status"),
        F.when(cur, F.col("cur_qty")).otherwise(F.col("prev_qty")).alias("qty"),
    ).filter(F.col("status").isNotNull())


def buyer_switching(tagged: DataFrame, entity: str = "garden") -> DataFrame:
    """Which buyers moved between gardens: per (spec_id, buyer), the gardens
    it bought in both seasons, the gardens it bought in the previous season
    only (lost) with the quantity it took from them then, and the gardens it
    bought in the current season only (gained) with the quantity it takes
    now. Rows without a buyer or a garden are left out.

    Lot rows are summed per (buyer, garden) with both seasons as conditional
    sums; the second aggregate counts and sums those rows per buyer."""
    rows = tagged.filter(F.col(entity).isNotNull() & F.col("buyer").isNotNull())
    per_pair = rows.groupBy("spec_id", "buyer", entity).agg(
        F.count(F.when(F.col("is_cur"), F.lit(1))).alias("cur_lots"),
        F.count(F.when(~F.col("is_cur"), F.lit(1))).alias("prev_lots"),
        F.sum(F.when(F.col("is_cur"), F.coalesce("total_weight", F.lit(0).cast(QTY)))).alias("cur_qty"),
        F.sum(F.when(~F.col("is_cur"), F.coalesce("total_weight", F.lit(0).cast(QTY)))).alias("prev_qty"),
    )
    cur, prev = F.col("cur_lots") > 0, F.col("prev_lots") > 0
    lost, gained = prev & ~cur, cur & ~prev
    zero = F.lit(0).cast(QTY)
    return per_pair.groupBy("spec_id", "buyer").agg(
        F.count(F.when(cur & prev, F.lit(1))).alias("kept_gardens"),
        F.count(F.when(lost, F.lit(1))).alias("lost_gardens"),
        F.coalesce(F.sum(F.when(lost, F.col("prev_qty"))), zero).alias("lost_qty"),
        F.count(F.when(gained, F.lit(1))).alias("gained_gardens"),
        F.coalesce(F.sum(F.when(gained, F.col("cur_qty"))), zero).alias("gained_qty"),
    )


def garden_price_trend(tagged_any_season: DataFrame, entity: str = "garden") -> DataFrame:
    """Long-run price direction: per (spec_id, entity) over every season on
    record in the definition's segment and sale window, the number of seasons
    with a price, the first and last such season with their weighted prices,
    and the average change per season between them (null with one season).

    Lot rows are summed per (entity, season); the first and last seasons are
    then picked with struct minima and maxima, so no window sorts seasons."""
    per_season = garden_summary(tagged_any_season, entity)
    priced = per_season.withColumn("price", ratio("value", "qty")).filter(F.col("price").isNotNull())
    point = F.struct(F.col("season").alias("s"), F.col("price").alias("p"))
    per_entity = priced.groupBy("spec_id", entity).agg(
        F.count(F.lit(1)).alias("seasons"), F.min(point).alias("first"), F.max(point).alias("last")
    )
    span = F.col("last.s") - F.col("first.s")
    return per_entity.select(
        "spec_id",
        entity,
        "seasons",
        F.col("first.s").alias("first_season"),
        F.col("first.p").alias("first_price"),
        F.col("last.s").alias("last_season"),
        F.col("last.p").alias("last_price"),
        F.when(span > 0, (F.col("last.p") - F.col("first.p")) / span).alias("change_per_season"),
    )


# Plain-SQL statements (DuckDB dialect) of the steps above over all report
# definitions, built on the qualifying rows; the tests compare the Spark
# plans with them.
def _summary_sql() -> str:
    from saleboard.operators.segments import SPEC_ROWS_BASE_SQL

    return f"""
    SELECT spec_id, cutoff, season, garden,
           SUM(coalesce(total_weight, 0)) AS qty,
           SUM(coalesce(value, 0)) AS value,
           COUNT(*) AS lots
    FROM ({SPEC_ROWS_BASE_SQL}) AS r
    WHERE garden IS NOT NULL
    GROUP BY spec_id, cutoff, season, garden
    """


def _spec_rows_ref() -> str:
    from saleboard.operators.segments import SPEC_ROWS_BASE_SQL

    return SPEC_ROWS_BASE_SQL


SPEC_ROWS_BASE_SQL_REF = _spec_rows_ref()

GARDEN_SUMMARY_SQL = f"SELECT spec_id, season, garden, qty, value, lots FROM ({_summary_sql()}) AS g"

_PRICED_SQL = f"""
SELECT *, CAST(value AS DOUBLE) / NULLIF(CAST(qty AS DOUBLE), 0) + 0.0 AS price FROM ({_summary_sql()}) AS g
"""

WEIGHTED_PRICE_SQL = f"SELECT spec_id, season, garden, price FROM ({_PRICED_SQL}) AS p"

_RANKED_SQL = f"""
SELECT *,
       CASE WHEN eligible THEN DENSE_RANK() OVER (PARTITION BY spec_id, season, eligible ORDER BY price DESC) END
           AS rank
FROM (SELECT *, coalesce(qty >= cutoff AND price IS NOT NULL, false) AS eligible FROM ({_PRICED_SQL}) AS p) AS e
"""

PRICE_RANK_SQL = f"SELECT spec_id, season, garden, eligible, CAST(rank AS BIGINT) AS rank FROM ({_RANKED_SQL}) AS r"

PRICE_RANK_TIES_SQL = f"""
SELECT spec_id, season, CAST(rank AS BIGINT) AS rank, min(price) AS price, COUNT(*) AS size,
       list_sort(list(garden)) AS gardens
FROM ({_RANKED_SQL}) AS r
WHERE eligible
GROUP BY spec_id, season, rank
HAVING COUNT(*) >= 2
"""

GRAND_TOTAL_SQL = f"""
SELECT spec_id, season, CAST(SUM(qty) AS DOUBLE) AS qty,
       CAST(SUM(CASE WHEN qty <> 0 THEN value END) AS DOUBLE) / NULLIF(CAST(SUM(qty) AS DOUBLE), 0) + 0.0 AS price
FROM ({_summary_sql()}) AS g
GROUP BY spec_id, season
"""

_SIDES_SQL = f"""
SELECT g.spec_id, g.garden,
       CAST(max(CASE WHEN g.season = s.cur_season THEN g.qty END) AS DOUBLE) AS cur_qty,
       max(CASE WHEN g.season = s.cur_season THEN g.price END) AS cur_price,
       CAST(max(CASE WHEN g.season = s.prev_season THEN g.qty END) AS DOUBLE) AS prev_qty,
       max(CASE WHEN g.season = s.prev_season THEN g.price END) AS prev_price
FROM ({_PRICED_SQL}) AS g JOIN report_specs AS s USING (spec_id)
GROUP BY g.spec_id, g.garden
"""

SEASON_PIVOT_SQL = _SIDES_SQL

_TOTALS_SQL = f"""
SELECT t.spec_id, 'total' AS row_kind, 'Grand Total' AS garden,
       max(CASE WHEN t.season = s.cur_season THEN t.qty END) AS cur_qty,
       max(CASE WHEN t.season = s.cur_season THEN t.price END) AS cur_price,
       max(CASE WHEN t.season = s.prev_season THEN t.qty END) AS prev_qty,
       max(CASE WHEN t.season = s.prev_season THEN t.price END) AS prev_price
FROM ({GRAND_TOTAL_SQL}) AS t JOIN report_specs AS s USING (spec_id)
GROUP BY t.spec_id
"""

WITH_TOTAL_ROW_SQL = f"""
SELECT spec_id, 'garden' AS row_kind, garden, cur_qty, cur_price, prev_qty, prev_price FROM ({_SIDES_SQL}) AS a
UNION ALL
SELECT * FROM ({_TOTALS_SQL}) AS b
"""


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


SEASON_DIFF_SQL = f"""
SELECT spec_id, row_kind, garden,
       {_r2(_r2('cur_qty') + ' - ' + _r2('prev_qty'))} AS diff_qty,
       {_r2(_r2('cur_price') + ' - ' + _r2('prev_price'))} AS diff_price
FROM ({WITH_TOTAL_ROW_SQL}) AS w
"""

DROP_INACTIVE_SQL = f"""
SELECT spec_id, row_kind, garden
FROM ({WITH_TOTAL_ROW_SQL}) AS w
WHERE coalesce({_r2('cur_qty')}, 0) = 0 AND coalesce({_r2('prev_qty')}, 0) = 0
"""

GARDEN_SHARE_SQL = f"""
SELECT spec_id, season, garden,
       CAST(qty AS DOUBLE) / NULLIF(CAST(SUM(qty) OVER (PARTITION BY spec_id, season) AS DOUBLE), 0) + 0.0 AS qty_share,
       CAST(value AS DOUBLE) / NULLIF(CAST(SUM(value) OVER (PARTITION BY spec_id, season) AS DOUBLE), 0) + 0.0
           AS value_share
FROM ({_summary_sql()}) AS g
"""


def _buyer_reach_sql() -> str:
    from saleboard.operators.segments import SPEC_ROWS_BASE_SQL

    return f"""
    WITH per_buyer AS (
        SELECT spec_id, season, garden, buyer, SUM(coalesce(total_weight, 0)) AS bqty
        FROM ({SPEC_ROWS_BASE_SQL}) AS r
        WHERE garden IS NOT NULL
        GROUP BY spec_id, season, garden, buyer
    )
    SELECT spec_id, season, garden, COUNT(buyer) AS buyers,
           CAST(max(CASE WHEN buyer IS NOT NULL THEN bqty END) AS DOUBLE)
               / NULLIF(CAST(SUM(bqty) AS DOUBLE), 0) + 0.0 AS top_buyer_share
    FROM per_buyer
    GROUP BY spec_id, season, garden
    """


GARDEN_BUYER_REACH_SQL = _buyer_reach_sql()


def _league_sql() -> str:
    from saleboard.operators.segments import SPEC_ROWS_BASE_SQL
    from saleboard.plans.league_sql import league_statement

    return league_statement(SPEC_ROWS_BASE_SQL, ["spec_id"])


LEAGUE_ORDER_SQL = f"SELECT spec_id, row_kind, garden, position FROM ({_league_sql()}) AS l"

RANK_CHANGE_SQL = f"""
SELECT spec_id, garden, cur_rank, prev_rank, prev_rank - cur_rank AS moved,
       CASE WHEN cur_rank IS NOT NULL AND prev_rank IS NOT NULL THEN 'both'
            WHEN cur_rank IS NOT NULL THEN 'new' ELSE 'lost' END AS status
FROM ({_league_sql()}) AS l
WHERE row_kind <> 'total' AND (cur_rank IS NOT NULL OR prev_rank IS NOT NULL)
"""

TOP_GARDENS_SQL = f"""
SELECT spec_id, garden, cur_rank, cur_qty, cur_price FROM ({_league_sql()}) AS l WHERE cur_rank <= 10
"""


PRICE_BANDS_SQL = f"""
WITH b AS (
    SELECT spec_id, season,
           CAST(floor(CAST(value AS DOUBLE) / CAST(total_weight AS DOUBLE) / 50) * 50 AS BIGINT) AS band_from,
           COUNT(*) AS lots, SUM(total_weight) AS qty
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    WHERE total_weight > 0 AND value IS NOT NULL
    GROUP BY ALL
)
SELECT spec_id, season, band_from, band_from + 50 AS band_to, lots, qty,
       CAST(qty AS DOUBLE) / NULLIF(CAST(SUM(qty) OVER (PARTITION BY spec_id, season) AS DOUBLE), 0) + 0.0
           AS qty_share
FROM b
"""

SALE_CONSISTENCY_SQL = f"""
WITH s AS (
    SELECT spec_id, season, garden, sale_seq, sale_no,
           CAST(SUM(coalesce(value, 0)) AS DOUBLE) / NULLIF(CAST(SUM(coalesce(total_weight, 0)) AS DOUBLE), 0) + 0.0
               AS price
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    WHERE garden IS NOT NULL
    GROUP BY ALL
)
SELECT spec_id, season, garden, COUNT(*) AS sales, min(price) AS min_price, max(price) AS max_price,
       stddev_pop(price) AS price_spread
FROM s
GROUP BY spec_id, season, garden
"""


BUYER_CONCENTRATION_SQL = f"""
WITH b AS (
    SELECT spec_id, season, buyer, SUM(coalesce(total_weight, 0)) AS qty
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    WHERE buyer IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY spec_id, season ORDER BY qty DESC, buyer) AS place,
           CAST(qty AS DOUBLE) / NULLIF(CAST(SUM(qty) OVER (PARTITION BY spec_id, season) AS DOUBLE), 0) + 0.0
               AS share
    FROM b
)
SELECT spec_id, season, COUNT(*) AS buyers, SUM(CASE WHEN place <= 5 THEN share END) AS top_share,
       SUM(share * share) AS hhi
FROM r
GROUP BY spec_id, season
"""

GRADE_MIX_SHIFT_SQL = f"""
WITH g AS (
    SELECT spec_id, grade,
           SUM(CASE WHEN is_cur THEN coalesce(total_weight, 0) END) AS cur_qty,
           SUM(CASE WHEN NOT is_cur THEN coalesce(total_weight, 0) END) AS prev_qty
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    WHERE grade IS NOT NULL
    GROUP BY spec_id, grade
), s AS (
    SELECT spec_id, grade,
           CAST(coalesce(cur_qty, 0) AS DOUBLE)
               / NULLIF(CAST(SUM(cur_qty) OVER (PARTITION BY spec_id) AS DOUBLE), 0) + 0.0 AS cur_share,
           CAST(coalesce(prev_qty, 0) AS DOUBLE)
               / NULLIF(CAST(SUM(prev_qty) OVER (PARTITION BY spec_id) AS DOUBLE), 0) + 0.0 AS prev_share
    FROM g
)
SELECT spec_id, grade, cur_share, prev_share, cur_share - prev_share AS share_change FROM s
"""

CENTRE_PRICE_GAP_SQL = f"""
WITH c AS (
    SELECT spec_id, season, garden, centre,
           CAST(SUM(coalesce(value, 0)) AS DOUBLE) / NULLIF(CAST(SUM(coalesce(total_weight, 0)) AS DOUBLE), 0) + 0.0
               AS price
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    WHERE garden IS NOT NULL AND centre IS NOT NULL
    GROUP BY ALL
), p AS (
    SELECT *,
           row_number() OVER (PARTITION BY spec_id, season, garden ORDER BY price DESC, centre) AS best_place,
           row_number() OVER (PARTITION BY spec_id, season, garden ORDER BY price ASC, centre) AS worst_place,
           COUNT(*) OVER (PARTITION BY spec_id, season, garden) AS centres
    FROM c
    WHERE price IS NOT NULL
)
SELECT b.spec_id, b.season, b.garden, b.centres,
       b.centre AS best_centre, b.price AS best_price,
       w.centre AS worst_centre, w.price AS worst_price,
       b.price - w.price AS price_gap
FROM p AS b JOIN p AS w USING (spec_id, season, garden)
WHERE b.best_place = 1 AND w.worst_place = 1 AND b.centres >= 2
"""

GARDEN_TOP_BUYER_SQL = f"""
WITH b AS (
    SELECT spec_id, garden, buyer,
           SUM(CASE WHEN is_cur THEN coalesce(total_weight, 0) END) AS cur_qty,
           SUM(CASE WHEN NOT is_cur THEN coalesce(total_weight, 0) END) AS prev_qty
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    WHERE garden IS NOT NULL AND buyer IS NOT NULL
    GROUP BY ALL
), t AS (
    SELECT spec_id, garden,
           arg_min(buyer, (-cur_qty, buyer)) FILTER (WHERE cur_qty IS NOT NULL) AS cur_top_buyer,
           max(cur_qty) AS cur_top_qty, SUM(cur_qty) AS cur_total,
           arg_min(buyer, (-prev_qty, buyer)) FILTER (WHERE prev_qty IS NOT NULL) AS prev_top_buyer,
           max(prev_qty) AS prev_top_qty, SUM(prev_qty) AS prev_total
    FROM b
    GROUP BY spec_id, garden
)
SELECT spec_id, garden,
       cur_top_buyer, cur_top_qty,
       CAST(cur_top_qty AS DOUBLE) / NULLIF(CAST(cur_total AS DOUBLE), 0) + 0.0 AS cur_top_share,
       prev_top_buyer, prev_top_qty,
       CAST(prev_top_qty AS DOUBLE) / NULLIF(CAST(prev_total AS DOUBLE), 0) + 0.0 AS prev_top_share,
       cur_top_buyer <> prev_top_buyer AS buyer_changed
FROM t
"""

SALE_PRICE_MOMENTUM_SQL = f"""
WITH s AS (
    SELECT spec_id, season, sale_seq, sale_no, COUNT(*) AS lots,
           SUM(coalesce(total_weight, 0)) AS qty,
           CAST(SUM(coalesce(value, 0)) AS DOUBLE) / NULLIF(CAST(SUM(coalesce(total_weight, 0)) AS DOUBLE), 0) + 0.0
               AS price
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    GROUP BY spec_id, season, sale_seq, sale_no
)
SELECT spec_id, season, sale_no, sale_seq,
       lots, qty, price,
       price - lag(price) OVER (PARTITION BY spec_id, season ORDER BY sale_seq, sale_no) AS price_change
FROM s
"""

GARDEN_ATTENDANCE_GAP_SQL = f"""
WITH g AS (
    SELECT spec_id, garden,
           COUNT(*) FILTER (WHERE is_cur) AS cur_lots, COUNT(*) FILTER (WHERE NOT is_cur) AS prev_lots,
           SUM(CASE WHEN is_cur THEN coalesce(total_weight, 0) END) AS cur_qty,
           SUM(CASE WHEN NOT is_cur THEN coalesce(total_weight, 0) END) AS prev_qty
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    WHERE garden IS NOT NULL
    GROUP BY spec_id, garden
)
SELECT spec_id, garden, CASE WHEN cur_lots > 0 THEN 'new' ELSE 'dropped' END AS status,
       CASE WHEN cur_lots > 0 THEN cur_qty ELSE prev_qty END AS qty
FROM g
WHERE (cur_lots > 0) <> (prev_lots > 0)
"""

BUYER_SWITCHING_SQL = f"""
WITH p AS (
    SELECT spec_id, buyer, garden,
           COUNT(*) FILTER (WHERE is_cur) > 0 AS cur, COUNT(*) FILTER (WHERE NOT is_cur) > 0 AS prev,
           SUM(CASE WHEN is_cur THEN coalesce(total_weight, 0) END) AS cur_qty,
           SUM(CASE WHEN NOT is_cur THEN coalesce(total_weight, 0) END) AS prev_qty
    FROM ({SPEC_ROWS_BASE_SQL_REF}) AS r
    WHERE garden IS NOT NULL AND buyer IS NOT NULL
    GROUP BY spec_id, buyer, garden
)
SELECT spec_id, buyer,
       COUNT(*) FILTER (WHERE cur AND prev) AS kept_gardens,
       COUNT(*) FILTER (WHERE prev AND NOT cur) AS lost_gardens,
       coalesce(SUM(CASE WHEN prev AND NOT cur THEN prev_qty END), 0) AS lost_qty,
       COUNT(*) FILTER (WHERE cur AND NOT prev) AS gained_gardens,
       coalesce(SUM(CASE WHEN cur AND NOT prev THEN cur_qty END), 0) AS gained_qty
FROM p
GROUP BY spec_id, buyer
"""

# Qualifying rows of every definition in any season (the segment, window and
# financial-year tests, without the two-season test).
SPEC_ROWS_ANY_SEASON_SQL = """
SELECT s.spec_id, l.season, l.garden, l.total_weight, l.value
FROM auction_lots AS l
JOIN (
    SELECT *,
        CASE WHEN from_sale BETWEEN 1 AND 13 THEN from_sale + 52 ELSE from_sale END AS lo,
        CASE WHEN to_sale BETWEEN 1 AND 13 THEN to_sale + 52 ELSE to_sale END AS hi
    FROM report_specs
) AS s
  ON list_contains(s.areas, l.area)
 AND list_contains(s.centres, l.centre)
 AND list_contains(s.categories, l.category)
 AND list_contains(s.est_blf, l.est_blf)
 AND regexp_full_match(substr(l.fin_year, 1, 4), '[0-9]{4}')
 AND TRY_CAST(substr(l.fin_year, 1, 4) AS INTEGER) = l.season
 AND (CASE WHEN l.sale_no BETWEEN 1 AND 13 THEN l.sale_no + 52 ELSE l.sale_no END) BETWEEN s.lo AND s.hi
"""

GARDEN_PRICE_TREND_SQL = f"""
WITH g AS (
    SELECT spec_id, garden, season,
           CAST(SUM(coalesce(value, 0)) AS DOUBLE) / NULLIF(CAST(SUM(coalesce(total_weight, 0)) AS DOUBLE), 0) + 0.0
               AS price
    FROM ({SPEC_ROWS_ANY_SEASON_SQL}) AS r
    WHERE garden IS NOT NULL
    GROUP BY spec_id, garden, season
), p AS (
    SELECT * FROM g WHERE price IS NOT NULL
), t AS (
    SELECT spec_id, garden, COUNT(*) AS seasons,
           min(season) AS first_season, arg_min(price, season) AS first_price,
           max(season) AS last_season, arg_max(price, season) AS last_price
    FROM p
    GROUP BY spec_id, garden
)
SELECT spec_id, garden, seasons, first_season, first_price, last_season, last_price,
       CASE WHEN last_season > first_season
            THEN (last_price - first_price) / (last_season - first_season) END AS change_per_season
FROM t
"""
