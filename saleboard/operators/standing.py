"""Where prices stand: each lot in its season's market, and what moved a report's
average price between the seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saleboard.functions.columns import ratio
from saleboard.operators.league import SEASON_SIDES, season_pivot
from saleboard.operators.ranges import sums_before

MARKET = ["season", "category"]


def lot_price_standing(lots: DataFrame) -> DataFrame:
    """For every priced lot row with a season, the number of lots of its market
    (season and category) that fetched more, plus one, and the share of the
    market's weight that sold for less.

    A market holds a large part of all lots, so it is never sorted in one task:
    lots are summed by price first, the prices are summed up by ranges, and the
    lots take what belongs to their price."""
    priced = lots.filter(F.col("season").isNotNull() & F.col("value").isNotNull() & (F.col("total_weight") > 0))
    priced = priced.select("lot_id", *MARKET, ratio("value", "total_weight").alias("price"), "total_weight")
    prices = priced.groupBy(*MARKET, "price").agg(F.count(F.lit(1)).alias("lots"), F.sum("total_weight").alias("weight"))
    above = sums_before(prices, [F.desc("price")], MARKET, {"lots_above": "lots", "weight_above": "weight"})
    whole = prices.groupBy(*MARKET).agg(F.sum("weight").alias("market_weight"))

    def same(a: str, b: str, *columns: str):
        test = F.lit(True)
        for c in columns:
            test &= F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
        return test

    cheaper = F.col("market_weight") - F.col("weight_above") - F.col("weight")
    standing = above.alias("a").join(whole.alias("w"), same("a", "w", *MARKET)).select(
        "a.season", "a.category", "price", (F.col("lots_above") + 1).cast("long").alias("price_rank"), ratio(cheaper, "market_weight").alias("cheaper_share")
    )
    return priced.alias("l").join(standing.alias("s"), same("l", "s", *MARKET, "price")).select("lot_id", "l.season", "l.category", "l.price", "price_rank", "cheaper_share")


LOT_PRICE_STANDING_SQL = """
WITH priced AS (
    SELECT lot_id, season, category, CAST(value AS DOUBLE) / CAST(total_weight AS DOUBLE) + 0.0 AS price, total_weight
    FROM auction_lots WHERE season IS NOT NULL AND value IS NOT NULL AND total_weight > 0
)
SELECT lot_id, season, category, price, rank() OVER (PARTITION BY season, category ORDER BY price DESC) AS price_rank,
    CAST(coalesce(sum(total_weight) OVER (PARTITION BY season, category ORDER BY price
                                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS DOUBLE)
        / CAST(sum(total_weight) OVER (PARTITION BY season, category) AS DOUBLE) AS cheaper_share
FROM priced
"""


def price_change_drivers(tagged: DataFrame) -> DataFrame:
    """How much each garden added to the change of a report's average price: by
    its own price (`price_effect`) and by its share of the quantity (`mix_effect`).
    Over a report's gardens both add up to the whole change. Reports without a
    price in both seasons have no rows."""
    pivot = season_pivot(tagged, ["spec_id"])
    report = Window.partitionBy("spec_id")
    share, price, total = {}, {}, {}
    columns = {}
    for side in SEASON_SIDES:
        there = F.col(f"{side}_qty") != 0  # a garden without quantity counts as absent
        columns[f"{side}_there"] = F.coalesce(there, F.lit(False))
        columns[f"{side}_total"] = F.sum(f"{side}_qty").over(report)
        columns[f"{side}_sold"] = F.sum(F.when(there, F.col(f"{side}_value"))).over(report)
        price[side] = ratio(f"{side}_value", f"{side}_qty")
        share[side] = F.when(F.col(f"{side}_there"), ratio(f"{side}_qty", f"{side}_total")).otherwise(0.0)
        total[side] = ratio(f"{side}_sold", f"{side}_total")
    both = F.col("cur_there") & F.col("prev_there")
    own = F.when(both, (price["cur"] + price["prev"]) / 2).otherwise(F.coalesce(price["cur"], price["prev"]))
    rows = pivot.withColumns(columns).filter((F.col("cur_there") | F.col("prev_there")) & total["cur"].isNotNull() & total["prev"].isNotNull())
    return rows.select(
        "spec_id",
        "garden",
        F.when(both, (share["cur"] + share["prev"]) / 2 * (price["cur"] - price["prev"])).otherwise(0.0).alias("price_effect"),
        ((share["cur"] - share["prev"]) * (own - (total["cur"] + total["prev"]) / 2)).alias("mix_effect"),
    )
