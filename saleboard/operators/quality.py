"""Checks on the lot feed: how far the reports built from it can be trusted.

The feed repeats rows, delivers some rows weeks after their auction, carries
malformed financial-year labels and spells one garden several ways. These jobs
count and list such problems. Every one of them is a partial-aggregate plan:
a hot key (one lot delivered many times, one garden with a large share of the
rows) is combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleboard.functions.seasons import fiscal_year_tag
from saleboard.schema import LOT_COLUMNS

# The calendar has one row per (centre, season, sale) that was held; it is
# broadcast when it is within this many rows, else joined by a shuffle.
CALENDAR_BROADCAST_ROWS = 1_000_000

DEFAULT_LAG_DAYS = 7


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast `df` only after checking it has at most `max_rows` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def with_calendar(lots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lot rows with their auction's sale_date (null when unmatched) and
    delay_days: UTC date of loaded_at minus sale_date."""
    cal = bounded_broadcast(calendar.select("centre", "season", "sale_no", "sale_date"), CALENDAR_BROADCAST_ROWS)
    joined = lots.join(cal, ["centre", "season", "sale_no"], "left")
    return joined.withColumn("delay_days", F.datediff(utc_date("loaded_at"), F.col("sale_date")).cast("int"))


def late_arrivals(lots: DataFrame, calendar: DataFrame, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """Per held auction with matched lot rows: rows, late rows (delay above
    lag_days) and the largest delay."""
    cal = bounded_broadcast(calendar.select("centre", "season", "sale_no", "sale_date"), CALENDAR_BROADCAST_ROWS)
    matched = lots.select("centre", "season", "sale_no", "loaded_at").join(cal, ["centre", "season", "sale_no"], "inner")
    delay = F.datediff(utc_date("loaded_at"), F.col("sale_date"))
    return matched.groupBy("centre", "season", "sale_no", "sale_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > lag_days, F.lit(1))).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


QUALITY_CHECKS = (
    "rows",
    "repeated_row",
    "null_garden",
    "null_weight",
    "null_value",
    "zero_weight",
    "negative_weight",
    "fy_mismatch",
    "bad_sale",
    "unknown_sale",
    "late_row",
)


def transaction_quality(lots: DataFrame, calendar: DataFrame, lag_days: int = DEFAULT_LAG_DAYS) -> DataFrame:
    """One row per check: how many lot rows fail it, and their share of all rows.

    The checks of single rows are counted in one pass within the tasks. Repeats
    are counted apart, among the rows whose lot id occurs more than once."""
    rows = with_calendar(lots, calendar)

    def weighted(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    all_set = F.col("centre").isNotNull() & F.col("season").isNotNull() & F.col("sale_no").isNotNull()
    counts = {
        "rows": F.count(F.lit(1)),
        "null_garden": weighted(F.col("garden").isNull()),
        "null_weight": weighted(F.col("total_weight").isNull()),
        "null_value": weighted(F.col("value").isNull()),
        "zero_weight": weighted(F.col("total_weight") == 0),
        "negative_weight": weighted(F.col("total_weight") < 0),
        "fy_mismatch": weighted(fiscal_year_tag("fin_year", "season") == 0),
        "bad_sale": weighted(F.col("sale_no").isNull() | ~F.col("sale_no").between(1, 53)),
        "unknown_sale": weighted(all_set & F.col("sale_date").isNull()),
        "late_row": weighted(F.col("delay_days") > lag_days),
    }
    totals = rows.agg(*[c.alias(k) for k, c in counts.items()])
    repeated = versions_of_repeated(lots).agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row"))
    # Both have one row.
    totals = totals.withColumn("one", F.lit(1)).join(repeated.withColumn("one", F.lit(1)), "one")
    stacked = F.explode(
        F.array(*[F.struct(F.lit(k).alias("check"), F.col(k).alias("rows")) for k in QUALITY_CHECKS])
    )
    out = totals.select(F.col("rows").alias("all_rows"), stacked.alias("c"))
    return out.select(
        "c.check",
        "c.rows",
        F.when(F.col("all_rows") > 0, F.col("c.rows") / F.col("all_rows")).alias("share"),
    )


def versions_of_repeated(lots: DataFrame) -> DataFrame:
    """The distinct rows, with their number `n`, of lot ids that occur more than
    once. Only ids are counted over the whole feed; full rows are compared for
    the few that repeat."""
    ids = lots.groupBy("lot_id").count().where("count > 1").select("lot_id")
    return lots.join(ids, "lot_id", "left_semi").groupBy(*LOT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def duplicate_lots(lots: DataFrame) -> DataFrame:
    """Lot ids delivered more than once: copies, distinct versions (rows equal
    in every column, nulls equal), whether the copies agree, first and last load."""
    per_lot = versions_of_repeated(lots).groupBy("lot_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )
    return per_lot.select(
        "lot_id",
        "copies",
        "versions",
        (F.col("versions") == 1).alias("identical"),
        "first_loaded",
        "last_loaded",
    )


def garden_name_variants(lots: DataFrame) -> DataFrame:
    """Garden names that differ only by letter case or outer blanks."""
    named = lots.filter(F.col("garden").isNotNull()).withColumn("garden_key", F.upper(F.trim(F.col("garden"))))
    per_text = named.groupBy("garden_key", "garden").agg(F.count(F.lit(1)).alias("n"))
    per_key = per_text.groupBy("garden_key").agg(
        F.array_sort(F.collect_list("garden")).alias("spellings"),
        F.sum("n").alias("rows"),
    )
    return per_key.filter(F.size("spellings") >= 2)


# Plain-SQL statements (DuckDB dialect, over auction_lots and sale_calendar)
# of the checks above.
LATE_ARRIVALS_SQL = """
SELECT c.centre, c.season, c.sale_no, c.sale_date, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE (CAST(l.loaded_at AT TIME ZONE 'UTC' AS DATE) - c.sale_date) > 7) AS late_rows,
       CAST(max(CAST(l.loaded_at AT TIME ZONE 'UTC' AS DATE) - c.sale_date) AS INTEGER) AS max_delay_days
FROM auction_lots AS l JOIN sale_calendar AS c USING (centre, season, sale_no)
GROUP BY c.centre, c.season, c.sale_no, c.sale_date
"""

DUPLICATE_LOT_AUDIT_SQL = """
SELECT lot_id, c.copies, d.versions, d.versions = 1 AS identical, c.first_loaded, c.last_loaded
FROM (SELECT lot_id, COUNT(*) AS copies, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
      FROM auction_lots GROUP BY lot_id HAVING COUNT(*) > 1) AS c
JOIN (SELECT lot_id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM auction_lots) GROUP BY lot_id) AS d
USING (lot_id)
"""

GARDEN_NAME_VARIANTS_SQL = """
SELECT upper(trim(garden, ' ')) AS garden_key, list_sort(list(DISTINCT garden)) AS spellings, COUNT(*) AS rows
FROM auction_lots
WHERE garden IS NOT NULL
GROUP BY 1
HAVING COUNT(DISTINCT garden) >= 2
"""

TRANSACTION_QUALITY_SQL = """
WITH l AS (
    SELECT a.*, c.sale_date,
           CAST(a.loaded_at AT TIME ZONE 'UTC' AS DATE) - c.sale_date AS delay_days
    FROM auction_lots AS a LEFT JOIN sale_calendar AS c USING (centre, season, sale_no)
), counts AS (
    SELECT
        COUNT(*) AS "rows",
        COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM auction_lots)) AS repeated_row,
        COUNT(*) FILTER (WHERE garden IS NULL) AS null_garden,
        COUNT(*) FILTER (WHERE total_weight IS NULL) AS null_weight,
        COUNT(*) FILTER (WHERE value IS NULL) AS null_value,
        COUNT(*) FILTER (WHERE total_weight = 0) AS zero_weight,
        COUNT(*) FILTER (WHERE total_weight < 0) AS negative_weight,
        COUNT(*) FILTER (WHERE NOT coalesce(regexp_full_match(substr(fin_year, 1, 4), '[0-9]{4}')
                                   AND TRY_CAST(substr(fin_year, 1, 4) AS INTEGER) = season, false)) AS fy_mismatch,
        COUNT(*) FILTER (WHERE sale_no IS NULL OR sale_no NOT BETWEEN 1 AND 53) AS bad_sale,
        COUNT(*) FILTER (WHERE centre IS NOT NULL AND season IS NOT NULL AND sale_no IS NOT NULL
                           AND sale_date IS NULL) AS unknown_sale,
        COUNT(*) FILTER (WHERE delay_days > 7) AS late_row
    FROM l
)
SELECT "check", CAST("rows" AS BIGINT) AS "rows", CAST("rows" AS DOUBLE) / (SELECT "rows" FROM counts) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME "check" VALUE "rows")
"""
