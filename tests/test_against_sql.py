"""Every job that has a plain-SQL statement of its result is compared with
DuckDB running that statement over the same tables: the regular tables and
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from saleboard import jobs
from saleboard.functions.numbers import PARSE_NUMBERS_SQL
from saleboard.operators import header, lots, market, quality, reconciliation, seasonal, segments, standing
from saleboard.plans import league_sql
from saleboard.spec import SPEC_VALIDATION_SQL

CASES = {
    "spec_validation": (jobs.spec_validation, SPEC_VALIDATION_SQL),
    "spec_rows": (jobs.spec_rows, segments.SPEC_ROWS_SQL),
    "segment_filter": (jobs.segment_filter, segments.SEGMENT_FILTER_SQL),
    "lot_price_standing": (jobs.lot_price_standing, standing.LOT_PRICE_STANDING_SQL),
    "segment_reconciliation": (jobs.segment_reconciliation, reconciliation.SEGMENT_RECONCILIATION_SQL),
    "fiscal_year_tag": (jobs.fiscal_year_tag, lots.FISCAL_YEAR_TAG_SQL),
    "sale_sequence": (jobs.sale_sequence, lots.SALE_SEQUENCE_SQL),
    "sale_window": (jobs.sale_window, lots.SALE_WINDOW_SQL),
    "sale_window_wrapped": (jobs.sale_window_wrapped, lots.SALE_WINDOW_WRAPPED_SQL),
    "fiscal_consistency": (jobs.fiscal_consistency, lots.FISCAL_CONSISTENCY_SQL),
    "round_measures": (jobs.round_measures, lots.ROUND_MEASURES_SQL),
    "detail_extract": (jobs.detail_extract, lots.DETAIL_EXTRACT_SQL),
    "sql_extract": (jobs.sql_extract, lots.DETAIL_EXTRACT_SQL),
    "garden_summary": (jobs.garden_summary, seasonal.GARDEN_SUMMARY_SQL),
    "weighted_price": (jobs.weighted_price, seasonal.WEIGHTED_PRICE_SQL),
    "price_rank": (jobs.price_rank, seasonal.PRICE_RANK_SQL),
    "price_rank_ties": (jobs.price_rank_ties, seasonal.PRICE_RANK_TIES_SQL),
    "season_pivot": (jobs.season_pivot, seasonal.SEASON_PIVOT_SQL),
    "grand_total": (jobs.grand_total, seasonal.GRAND_TOTAL_SQL),
    "with_total_row": (jobs.with_total_row, seasonal.WITH_TOTAL_ROW_SQL),
    "season_diff": (jobs.season_diff, seasonal.SEASON_DIFF_SQL),
    "drop_inactive": (jobs.drop_inactive, seasonal.DROP_INACTIVE_SQL),
    "league_order": (jobs.league_order, seasonal.LEAGUE_ORDER_SQL),
    "rank_change": (jobs.rank_change, seasonal.RANK_CHANGE_SQL),
    "top_gardens": (jobs.top_gardens, seasonal.TOP_GARDENS_SQL),
    "garden_share": (jobs.garden_share, seasonal.GARDEN_SHARE_SQL),
    "garden_buyer_reach": (jobs.garden_buyer_reach, seasonal.GARDEN_BUYER_REACH_SQL),
    "league_table": (jobs.league_table, league_sql.LEAGUE_TABLE_SQL),
    "buyer_league_table": (jobs.buyer_league_table, league_sql.BUYER_LEAGUE_TABLE_SQL),
    "broker_league_table": (jobs.broker_league_table, league_sql.BROKER_LEAGUE_TABLE_SQL),
    "grade_league_table": (jobs.grade_league_table, league_sql.GRADE_LEAGUE_TABLE_SQL),
    "seller_group_league_table": (jobs.seller_group_league_table, league_sql.SELLER_GROUP_LEAGUE_TABLE_SQL),
    "as_of_league_table": (jobs.as_of_league_table, league_sql.AS_OF_LEAGUE_TABLE_SQL),
    "all_segments_league": (jobs.all_segments_league, league_sql.ALL_SEGMENTS_LEAGUE_SQL),
    "buyer_group_league_table": (jobs.buyer_group_league_table, league_sql.BUYER_GROUP_LEAGUE_TABLE_SQL),
    "price_band_distribution": (jobs.price_band_distribution, seasonal.PRICE_BANDS_SQL),
    "garden_sale_consistency": (jobs.garden_sale_consistency, seasonal.SALE_CONSISTENCY_SQL),
    "buyer_concentration": (jobs.buyer_concentration, seasonal.BUYER_CONCENTRATION_SQL),
    "grade_mix_shift": (jobs.grade_mix_shift, seasonal.GRADE_MIX_SHIFT_SQL),
    "centre_price_gap": (jobs.centre_price_gap, seasonal.CENTRE_PRICE_GAP_SQL),
    "garden_top_buyer": (jobs.garden_top_buyer, seasonal.GARDEN_TOP_BUYER_SQL),
    "sale_price_momentum": (jobs.sale_price_momentum, seasonal.SALE_PRICE_MOMENTUM_SQL),
    "garden_attendance_gap": (jobs.garden_attendance_gap, seasonal.GARDEN_ATTENDANCE_GAP_SQL),
    "buyer_switching": (jobs.buyer_switching, seasonal.BUYER_SWITCHING_SQL),
    "garden_price_trend": (jobs.garden_price_trend, seasonal.GARDEN_PRICE_TREND_SQL),
    "late_restatement_impact": (jobs.late_restatement_impact, league_sql.LATE_RESTATEMENT_IMPACT_SQL),
    "restatement_diff": (jobs.restatement_diff, league_sql.RESTATEMENT_DIFF_SQL),
    "multi_season_history": (jobs.multi_season_history, league_sql.MULTI_SEASON_HISTORY_SQL),
    "sale_by_sale_ranking": (jobs.sale_by_sale_ranking, league_sql.SALE_BY_SALE_RANKING_SQL),
    "report_pack": (jobs.report_pack, league_sql.REPORT_PACK_SQL),
    "report_status": (jobs.report_status, header.REPORT_STATUS_SQL),
    "report_header": (jobs.report_header, header.REPORT_HEADER_SQL),
    "report_header_wrapped": (jobs.report_header_wrapped, header.REPORT_HEADER_WRAPPED_SQL),
    "header_lines": (jobs.header_lines, header.HEADER_LINES_SQL),
    "parse_numbers": (jobs.parse_numbers, PARSE_NUMBERS_SQL),
    "late_arrivals": (jobs.late_arrivals, quality.LATE_ARRIVALS_SQL),
    "duplicate_lot_audit": (jobs.duplicate_lot_audit, quality.DUPLICATE_LOT_AUDIT_SQL),
    "garden_name_variants": (jobs.garden_name_variants, quality.GARDEN_NAME_VARIANTS_SQL),
    "transaction_quality_report": (jobs.transaction_quality_report, quality.TRANSACTION_QUALITY_SQL),
    "centre_season_summary": (jobs.centre_season_summary, market.CENTRE_SEASON_SUMMARY_SQL),
    "segment_rollup": (jobs.segment_rollup, market.SEGMENT_ROLLUP_SQL),
    "weekly_price_trend": (jobs.weekly_price_trend, market.WEEKLY_PRICE_TREND_SQL),
}

TABLES = ("auction_lots", "report_specs", "sale_calendar", "published_cells")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_duck(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder_and_duck, name):
    folder, con = folder_and_duck
    job, sql = CASES[name]
    df = job(spark, folder)
    cols = df.columns
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = sorted((tuple(norm(dict(zip(names, r))[c]) for c in cols) for r in cur.fetchall()), key=repr)
    got = sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    assert got == want
