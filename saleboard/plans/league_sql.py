"""Plain-SQL statements (DuckDB dialect) of the league tables, as independent
statements of what the Spark plans compute; the tests run them over the same
tables and compare.

`league_statement` turns any statement of qualifying rows (report key columns,
`cutoff`, `is_cur`, the entity, `total_weight`, `value`) into the league table
of every report key in it. The constants below apply it to the report
definitions, to other entities, to market segments and to a load moment.
"""

from __future__ import annotations

from saleboard.operators.segments import SPEC_ROWS_BASE_SQL

_LEAGUE_FIGURES = (
    "cur_qty, cur_price, cur_rank, prev_qty, prev_price, prev_rank, diff_qty, diff_price"
)


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100 + 0.0)"


def league_statement(rows: str, keys: list[str], entity: str = "garden") -> str:
    k = ", ".join(keys)
    gk = ", ".join(f"g.{c}" for c in keys)
    return f"""
WITH tagged AS (
    SELECT {k}, cutoff, is_cur, {entity} AS entity,
           coalesce(total_weight, 0) AS w, coalesce(value, 0) AS v
    FROM ({rows}) AS r
    WHERE {entity} IS NOT NULL
),
g AS (
    SELECT {k}, cutoff, entity,
           SUM(CASE WHEN is_cur THEN w END) AS cur_qty, SUM(CASE WHEN is_cur THEN v END) AS cur_value,
           SUM(CASE WHEN NOT is_cur THEN w END) AS prev_qty, SUM(CASE WHEN NOT is_cur THEN v END) AS prev_value
    FROM tagged
    GROUP BY {k}, cutoff, entity
),
flagged AS (
    SELECT *,
           coalesce(cur_qty >= cutoff AND cur_price IS NOT NULL, false) AS ce,
           coalesce(prev_qty >= cutoff AND prev_price IS NOT NULL, false) AS pe
    FROM (
        SELECT *,
               CAST(cur_value AS DOUBLE) / NULLIF(CAST(cur_qty AS DOUBLE), 0) + 0.0 AS cur_price,
               CAST(prev_value AS DOUBLE) / NULLIF(CAST(prev_qty AS DOUBLE), 0) + 0.0 AS prev_price
        FROM g
    ) AS p
),
comparison AS (
    SELECT {k}, entity, false AS is_total,
           CAST(cur_qty AS DOUBLE) AS cur_qty, cur_price,
           CASE WHEN ce THEN DENSE_RANK() OVER (PARTITION BY {k}, ce ORDER BY cur_price DESC) END AS cur_rank,
           CAST(prev_qty AS DOUBLE) AS prev_qty, prev_price,
           CASE WHEN pe THEN DENSE_RANK() OVER (PARTITION BY {k}, pe ORDER BY prev_price DESC) END AS prev_rank
    FROM flagged
    UNION ALL
    SELECT {gk}, 'Grand Total', true,
           CAST(SUM(g.cur_qty) AS DOUBLE),
           CAST(SUM(CASE WHEN g.cur_qty <> 0 THEN g.cur_value END) AS DOUBLE)
               / NULLIF(CAST(SUM(g.cur_qty) AS DOUBLE), 0) + 0.0,
           NULL,
           CAST(SUM(g.prev_qty) AS DOUBLE),
           CAST(SUM(CASE WHEN g.prev_qty <> 0 THEN g.prev_value END) AS DOUBLE)
               / NULLIF(CAST(SUM(g.prev_qty) AS DOUBLE), 0) + 0.0,
           NULL
    FROM g AS g
    GROUP BY {gk}
),
rounded AS (
    SELECT {k}, entity, is_total, cur_rank, prev_rank,
           {_r2('cur_qty')} AS cur_qty, {_r2('cur_price')} AS cur_price,
           {_r2('prev_qty')} AS prev_qty, {_r2('prev_price')} AS prev_price
    FROM comparison
),
kept AS (
    SELECT *,
           {_r2('cur_qty - prev_qty')} AS diff_qty,
           {_r2('cur_price - prev_price')} AS diff_price,
           CASE WHEN is_total THEN 'total' WHEN cur_rank IS NOT NULL THEN 'ranked' ELSE 'unranked' END AS row_kind
    FROM rounded
    WHERE NOT (coalesce(cur_qty, 0) = 0 AND coalesce(prev_qty, 0) = 0)
)
SELECT {k},
       CAST(ROW_NUMBER() OVER (
           PARTITION BY {k}
           ORDER BY CASE row_kind WHEN 'ranked' THEN 0 WHEN 'unranked' THEN 1 ELSE 2 END,
                    cur_rank, cur_price DESC NULLS LAST, entity
       ) AS BIGINT) AS position,
       row_kind, entity AS {entity},
       cur_qty, cur_price, CAST(cur_rank AS BIGINT) AS cur_rank,
       prev_qty, prev_price, CAST(prev_rank AS BIGINT) AS prev_rank,
       diff_qty, diff_price
FROM kept
"""


# Report names made unique in spec order, and pack positions (one level of
# '_copy'; definitions whose own names end in '_copy' are out of its scope).
NAMED_SPECS_SQL = """
SELECT spec_id, report_name,
       CAST(row_number() OVER (ORDER BY spec_id) AS INTEGER) AS report_order,
       report_name || repeat('_copy', CAST(row_number() OVER (PARTITION BY report_name ORDER BY spec_id) - 1
                                           AS INTEGER)) AS report
FROM report_specs
"""

REPORT_PACK_SQL = f"""
SELECT n.report_order, n.report, l.position, l.row_kind, l.garden, {_LEAGUE_FIGURES}
FROM ({league_statement(SPEC_ROWS_BASE_SQL, ["spec_id"])}) AS l
JOIN ({NAMED_SPECS_SQL}) AS n USING (spec_id)
"""


def single_report_sql(spec_id: int, entity: str = "garden", where: str = "TRUE") -> str:
    """One definition's league table, named by its report_name."""
    rows = f"SELECT * FROM ({SPEC_ROWS_BASE_SQL}) AS b WHERE spec_id = {int(spec_id)} AND {where}"
    return f"""
SELECT s.report_name AS report, l.position, l.row_kind, l.{entity}, {_LEAGUE_FIGURES}
FROM ({league_statement(rows, ["spec_id"], entity)}) AS l
JOIN report_specs AS s USING (spec_id)
"""


# League tables of definition 2 (AS BLF).
LEAGUE_TABLE_SQL = single_report_sql(2)
BUYER_LEAGUE_TABLE_SQL = single_report_sql(2, "buyer")
BROKER_LEAGUE_TABLE_SQL = single_report_sql(2, "broker_code")
GRADE_LEAGUE_TABLE_SQL = single_report_sql(2, "grade")
SELLER_GROUP_LEAGUE_TABLE_SQL = single_report_sql(2, "seller_group")
BUYER_GROUP_LEAGUE_TABLE_SQL = single_report_sql(2, "buyer_group")
# Definition 2 as it stood at the load moment 2025-09-01 00:00 UTC.
AS_OF_LEAGUE_TABLE_SQL = single_report_sql(2, where="loaded_at <= TIMESTAMPTZ '2025-09-01 00:00:00+00'")

_SEGMENT_ROWS_SQL = """
SELECT area, category, est_blf, CAST(10000 AS DECIMAL(18, 3)) AS cutoff, season = 2025 AS is_cur,
       garden, total_weight, value
FROM auction_lots
WHERE area IS NOT NULL AND category IS NOT NULL AND est_blf IS NOT NULL
  AND season IN (2025, 2024)
  AND regexp_full_match(substr(fin_year, 1, 4), '[0-9]{4}')
  AND TRY_CAST(substr(fin_year, 1, 4) AS INTEGER) = season
  AND (CASE WHEN sale_no BETWEEN 1 AND 13 THEN sale_no + 52 ELSE sale_no END) BETWEEN 14 AND 21
"""

# League tables of every (area, category, est_blf) segment, any centre,
# seasons 2025 against 2024, sales 14 to 21, cut-off 10000.
ALL_SEGMENTS_LEAGUE_SQL = f"""
SELECT area, category, est_blf, area || ' ' || category || ' ' || est_blf AS report,
       position, row_kind, garden, {_LEAGUE_FIGURES}
FROM ({league_statement(_SEGMENT_ROWS_SQL, ["area", "category", "est_blf"])}) AS l
"""


def _moment(ts: str) -> str:
    return f"loaded_at <= TIMESTAMPTZ '{ts}+00'"


# Rows of definition 2 whose current-season figures differ between the load
# moments 2025-08-15 and 2026-01-01 (UTC).
RESTATEMENT_DIFF_SQL = f"""
SELECT coalesce(b.report, a.report) AS report,
       coalesce(b.row_kind, a.row_kind) AS row_kind,
       coalesce(b.garden, a.garden) AS garden,
       a.cur_qty AS qty_t1, b.cur_qty AS qty_t2,
       a.cur_price AS price_t1, b.cur_price AS price_t2,
       a.cur_rank AS rank_t1, b.cur_rank AS rank_t2
FROM ({single_report_sql(2, where=_moment('2025-08-15 00:00:00'))}) AS a
FULL OUTER JOIN ({single_report_sql(2, where=_moment('2026-01-01 00:00:00'))}) AS b
  ON (a.row_kind = 'total') = (b.row_kind = 'total') AND a.garden = b.garden
WHERE NOT (a.cur_qty IS NOT DISTINCT FROM b.cur_qty
           AND a.cur_price IS NOT DISTINCT FROM b.cur_price
           AND a.cur_rank IS NOT DISTINCT FROM b.cur_rank)
"""

_SPEC2_ANY_SEASON_ROWS_SQL = """
SELECT l.season, l.garden, s.cutoff, coalesce(l.total_weight, 0) AS w, coalesce(l.value, 0) AS v
FROM auction_lots AS l
JOIN (
    SELECT *,
        CASE WHEN from_sale BETWEEN 1 AND 13 THEN from_sale + 52 ELSE from_sale END AS lo,
        CASE WHEN to_sale BETWEEN 1 AND 13 THEN to_sale + 52 ELSE to_sale END AS hi
    FROM report_specs WHERE spec_id = 2
) AS s
  ON list_contains(s.areas, l.area) AND list_contains(s.centres, l.centre)
 AND list_contains(s.categories, l.category) AND list_contains(s.est_blf, l.est_blf)
 AND regexp_full_match(substr(l.fin_year, 1, 4), '[0-9]{4}')
 AND TRY_CAST(substr(l.fin_year, 1, 4) AS INTEGER) = l.season
 AND (CASE WHEN l.sale_no BETWEEN 1 AND 13 THEN l.sale_no + 52 ELSE l.sale_no END) BETWEEN s.lo AND s.hi
WHERE l.garden IS NOT NULL
"""

# Every season on record for definition 2's segment and sale window.
MULTI_SEASON_HISTORY_SQL = f"""
WITH g AS (
    SELECT season, garden, cutoff, SUM(w) AS qty, SUM(v) AS value
    FROM ({_SPEC2_ANY_SEASON_ROWS_SQL}) AS r
    GROUP BY season, garden, cutoff
), p AS (
    SELECT *, CAST(value AS DOUBLE) / NULLIF(CAST(qty AS DOUBLE), 0) + 0.0 AS price FROM g
), e AS (
    SELECT *, coalesce(qty >= cutoff AND price IS NOT NULL, false) AS eligible FROM p
)
SELECT CAST(2 AS INTEGER) AS spec_id, season, garden,
       {_r2('CAST(qty AS DOUBLE)')} AS qty, {_r2('price')} AS price,
       CAST(CASE WHEN eligible THEN DENSE_RANK() OVER (PARTITION BY season, eligible ORDER BY price DESC) END
            AS BIGINT) AS rank
FROM e
"""

# Definition 2's current-season ranking after each sale of its window.
SALE_BY_SALE_RANKING_SQL = f"""
WITH r AS (
    SELECT * FROM ({SPEC_ROWS_BASE_SQL}) AS b WHERE spec_id = 2 AND is_cur AND garden IS NOT NULL
), t AS (
    SELECT UNNEST(range(
        CASE WHEN from_sale BETWEEN 1 AND 13 THEN from_sale + 52 ELSE from_sale END,
        (CASE WHEN to_sale BETWEEN 1 AND 13 THEN to_sale + 52 ELSE to_sale END) + 1)) AS through_seq
    FROM report_specs WHERE spec_id = 2
), g AS (
    SELECT t.through_seq, r.garden, any_value(r.cutoff) AS cutoff,
           SUM(coalesce(r.total_weight, 0)) AS qty, SUM(coalesce(r.value, 0)) AS value
    FROM t JOIN r ON r.sale_seq <= t.through_seq
    GROUP BY t.through_seq, r.garden
), e AS (
    SELECT *, coalesce(qty >= cutoff AND price IS NOT NULL, false) AS eligible
    FROM (SELECT *, CAST(value AS DOUBLE) / NULLIF(CAST(qty AS DOUBLE), 0) + 0.0 AS price FROM g) AS p
)
SELECT CAST(2 AS INTEGER) AS spec_id, CAST(through_seq AS INTEGER) AS through_seq, garden,
       {_r2('CAST(qty AS DOUBLE)')} AS cum_qty, {_r2('price')} AS cum_price,
       CAST(CASE WHEN eligible THEN DENSE_RANK() OVER (PARTITION BY through_seq, eligible ORDER BY price DESC) END
            AS BIGINT) AS cum_rank
FROM e
"""


# Per definition: current-season rows delivered more than 7 days after their
# auction (UTC dates), and how many garden ranks differ between the league
# without them and the league with them.
_LATE_ROWS_SQL = f"""
SELECT b.*,
       coalesce((CAST(b.loaded_at AT TIME ZONE 'UTC' AS DATE) - c.sale_date) > 7, false) AS late
FROM ({SPEC_ROWS_BASE_SQL}) AS b
LEFT JOIN sale_calendar AS c ON b.centre = c.centre AND b.season = c.season AND b.sale_no = c.sale_no
WHERE b.garden IS NOT NULL
"""

_VIEWED_ROWS_SQL = f"""
SELECT *, 'final' AS view FROM ({_LATE_ROWS_SQL}) AS a
UNION ALL
SELECT *, 'on_time' AS view FROM ({_LATE_ROWS_SQL}) AS a WHERE NOT late
"""

LATE_RESTATEMENT_IMPACT_SQL = f"""
WITH l AS ({league_statement(_VIEWED_ROWS_SQL, ["spec_id", "view"])}),
ranks AS (
    SELECT spec_id, garden,
           max(CASE WHEN view = 'on_time' THEN cur_rank END) AS r0,
           max(CASE WHEN view = 'final' THEN cur_rank END) AS r1
    FROM l WHERE row_kind <> 'total'
    GROUP BY spec_id, garden
),
ch AS (
    SELECT spec_id, COUNT(*) FILTER (WHERE r0 IS DISTINCT FROM r1) AS ranks_changed FROM ranks GROUP BY spec_id
),
s AS (
    SELECT spec_id,
           COUNT(*) FILTER (WHERE late AND is_cur) AS late_rows,
           SUM(CASE WHEN late AND is_cur THEN coalesce(total_weight, 0) END) AS q,
           COUNT(DISTINCT CASE WHEN late AND is_cur THEN garden END) AS late_gardens
    FROM ({_LATE_ROWS_SQL}) AS a
    GROUP BY spec_id
)
SELECT s.spec_id, s.late_rows, coalesce({_r2('s.q')}, 0.0) AS late_qty, s.late_gardens,
       CAST(coalesce(ch.ranks_changed, 0) AS BIGINT) AS ranks_changed
FROM s LEFT JOIN ch USING (spec_id)
"""
