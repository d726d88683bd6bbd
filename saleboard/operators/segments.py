"""Selecting the lot rows of each report definition.

A lot row belongs to a report when its area, centre, category and estate type
each occur in the definition's lists (exact text; a null never matches), its
season is one of the two compared seasons, its financial-year label starts with
that season, and its sale lies in the definition's window in season order.

For one definition the tests are literal predicates. For several, the union of
their predicates is pushed into the scan first, then each row is tagged with
every definition it passes through an equi-join on the segment keys against a
small key table (one row per accepted combination and season), broadcast when
its size is within a checked bound. Beyond that bound the join falls back to a
shuffle join, where adaptive execution splits the skewed segment keys.
"""

from __future__ import annotations

import itertools
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.functions.seasons import fiscal_year_tag, sale_sequence, sale_window_on_sale_no
from saleboard.schema import QTY
from saleboard.sources.local import small_frame
from saleboard.spec import ReportSpec

# Largest key table that is broadcast to every task (rows of a few short strings).
BROADCAST_KEY_ROWS = 200_000

SEGMENT_COLUMNS = ("area", "centre", "category", "est_blf")
_SPEC_LISTS = {"area": "areas", "centre": "centres", "category": "categories", "est_blf": "est_blf"}


def _any_of(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds) if preds else F.lit(False)


def fiscal_agrees(fin_year: str = "fin_year", season: str = "season") -> Column:
    """True when the first four characters of fin_year read as the season."""
    prefix = F.substring(F.col(fin_year), 1, 4)
    return prefix.rlike("^[0-9]{4}$") & (prefix.try_cast("int") == F.col(season))


def with_sale_fields(lots: DataFrame) -> DataFrame:
    """Add `fyear` (financial-year tag) and `sale_seq` (sale in season order)."""
    return lots.withColumns(
        {"fyear": fiscal_year_tag("fin_year", "season"), "sale_seq": sale_sequence("sale_no")}
    )


def scan_predicate(specs: list[ReportSpec], any_season: bool = False) -> Column:
    """Union of the definitions' tests that Parquet can evaluate: IN-lists on
    the segment columns and seasons, and plain ranges on the raw sale number."""
    preds = []
    for col in SEGMENT_COLUMNS:
        values = sorted({v for s in specs for v in getattr(s, _SPEC_LISTS[col])})
        preds.append(F.col(col).isin(values))
    if not any_season:
        preds.append(F.col("season").isin(sorted({y for s in specs for y in s.seasons})))
    windows = sorted({(s.from_sale, s.to_sale) for s in specs})
    preds.append(_any_of([sale_window_on_sale_no("sale_no", a, b) for a, b in windows]))
    return reduce(lambda a, b: a & b, preds)


def _spec_literals(spec: ReportSpec) -> dict[str, Column]:
    return {
        "spec_id": F.lit(spec.spec_id).cast("int"),
        "cur_season": F.lit(spec.cur_season).cast("int"),
        "prev_season": F.lit(spec.prev_season).cast("int"),
        "cutoff": F.lit(spec.cutoff).cast(QTY),
    }


def key_table(spark: SparkSession, specs: list[ReportSpec], any_season: bool = False) -> DataFrame:
    """One row per (definition, area, centre, category, estate type[, season])."""
    rows = []
    for s in specs:
        seasons = [None] if any_season else list(s.seasons)
        for a, c, g, e, y in itertools.product(
            sorted(set(s.areas)), sorted(set(s.centres)), sorted(set(s.categories)), sorted(set(s.est_blf)), seasons
        ):
            rows.append(
                (s.spec_id, a, c, g, e, y, s.cur_season, s.prev_season, s.seq_lo, s.seq_hi, s.cutoff)
            )
    schema = (
        "spec_id int, area string, centre string, category string, est_blf string, season int, "
        "cur_season int, prev_season int, seq_lo int, seq_hi int, cutoff decimal(18,3)"
    )
    keys = small_frame(spark, rows, schema)
    if any_season:
        keys = keys.drop("season")
    return keys


def key_count(specs: list[ReportSpec], any_season: bool = False) -> int:
    """Rows of the key table, computed from the definitions without a job."""
    return sum(
        len(set(s.areas))
        * len(set(s.centres))
        * len(set(s.categories))
        * len(set(s.est_blf))
        * (1 if any_season else len(s.seasons))
        for s in specs
    )


def _maybe_broadcast(keys: DataFrame, specs: list[ReportSpec], any_season: bool = False) -> DataFrame:
    return F.broadcast(keys) if key_count(specs, any_season) <= BROADCAST_KEY_ROWS else keys


def _spec_test(spec: ReportSpec, any_season: bool = False) -> Column:
    tests = [F.col(c).isin(list(getattr(spec, _SPEC_LISTS[c]))) for c in SEGMENT_COLUMNS]
    if not any_season:
        tests.append(F.col("season").isin(list(spec.seasons)))
    tests.append(sale_sequence("sale_no").between(spec.seq_lo, spec.seq_hi))
    return reduce(lambda a, b: a & b, tests)


def tag_spec_rows(lots: DataFrame, specs: list[ReportSpec], any_season: bool = False) -> DataFrame:
    """Lot rows with the definitions they qualify for.

    Output: the lot columns plus spec_id, cur_season, prev_season, cutoff,
    fyear, sale_seq and is_cur (season is the current one). A row appears once
    per definition it passes; repeated rows appear each time. Null gardens are
    kept. With `any_season` the season test is dropped (the financial-year test
    stays) and is_cur is null.
    """
    spark = lots.sparkSession
    kept = scan_predicate(specs, any_season) & fiscal_agrees()
    fields = {"fyear": fiscal_year_tag("fin_year", "season"), "sale_seq": sale_sequence("sale_no")}
    if len(specs) == 1:
        spec = specs[0]
        literals = _spec_literals(spec)
        is_cur = F.lit(None).cast("boolean") if any_season else (F.col("season") == literals["cur_season"])
        return lots.filter(kept & _spec_test(spec, any_season)).withColumns({**fields, **literals, "is_cur": is_cur})
    base = lots.filter(kept).withColumns(fields)
    keys = _maybe_broadcast(key_table(spark, specs, any_season), specs, any_season)
    join_cols = list(SEGMENT_COLUMNS) + ([] if any_season else ["season"])
    tagged = base.join(keys, join_cols, "inner").filter(F.col("sale_seq").between(F.col("seq_lo"), F.col("seq_hi")))
    is_cur = F.lit(None).cast("boolean") if any_season else (F.col("season") == F.col("cur_season"))
    return tagged.drop("seq_lo", "seq_hi").withColumn("is_cur", is_cur)


def spec_rows(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """Every (definition, lot row) pair that passes all of the definition's tests."""
    return tag_spec_rows(lots, specs).select(
        "spec_id",
        "lot_id",
        "season",
        "fin_year",
        "sale_no",
        "sale_seq",
        "centre",
        "area",
        "category",
        "est_blf",
        "garden",
        "total_weight",
        "value",
    )


def segment_pairs(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """Rows of each definition's segment and two seasons, before any sale
    window or financial-year test, with the definition's window and cut-off."""
    spark = lots.sparkSession
    preds = []
    for col in SEGMENT_COLUMNS:
        preds.append(F.col(col).isin(sorted({v for s in specs for v in getattr(s, _SPEC_LISTS[col])})))
    preds.append(F.col("season").isin(sorted({y for s in specs for y in s.seasons})))
    base = lots.filter(reduce(lambda a, b: a & b, preds))
    keys = _maybe_broadcast(key_table(spark, specs).drop("cur_season", "prev_season"), specs)
    return base.join(keys, list(SEGMENT_COLUMNS) + ["season"], "inner")


def segment_filter(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    return segment_pairs(lots, specs).select("spec_id", "lot_id", "season", "sale_no")


# Plain-SQL statement (DuckDB dialect, over the tables auction_lots and
# report_specs) of the rows each definition qualifies, with the columns the
# later steps need. The tests compare the Spark plans with statements built on it.
SPEC_ROWS_BASE_SQL = """
SELECT
    s.spec_id, s.cur_season, s.prev_season, s.cutoff, s.from_sale,
    l.season = s.cur_season AS is_cur,
    l.lot_id, l.season, l.fin_year, l.sale_no,
    CASE WHEN l.sale_no BETWEEN 1 AND 13 THEN l.sale_no + 52 ELSE l.sale_no END AS sale_seq,
    l.centre, l.area, l.category, l.est_blf, l.garden, l.grade, l.buyer, l.buyer_group,
    l.broker_code, l.seller_group, l.sub_category, l.tea_type, l.sub_tea_type,
    l.total_weight, l.value, l.loaded_at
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
 AND l.season IN (s.cur_season, s.prev_season)
 AND regexp_full_match(substr(l.fin_year, 1, 4), '[0-9]{4}')
 AND TRY_CAST(substr(l.fin_year, 1, 4) AS INTEGER) = l.season
 AND (CASE WHEN l.sale_no BETWEEN 1 AND 13 THEN l.sale_no + 52 ELSE l.sale_no END) BETWEEN s.lo AND s.hi
"""

SPEC_ROWS_SQL = f"""
SELECT spec_id, lot_id, season, fin_year, sale_no, sale_seq, centre, area, category, est_blf, garden,
       total_weight, value
FROM ({SPEC_ROWS_BASE_SQL}) AS r
"""

SEGMENT_FILTER_SQL = """
SELECT s.spec_id, l.lot_id, l.season, l.sale_no
FROM auction_lots AS l
JOIN report_specs AS s
  ON list_contains(s.areas, l.area)
 AND list_contains(s.centres, l.centre)
 AND list_contains(s.categories, l.category)
 AND list_contains(s.est_blf, l.est_blf)
 AND l.season IN (s.cur_season, s.prev_season)
"""
