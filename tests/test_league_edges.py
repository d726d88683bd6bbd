"""League-table rules at their edges: zero and negative quantities, a garden
named like the total row, one season only, no rows, and ranks left with a gap
when a ranked garden is dropped as inactive."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from saleboard.plans import reports
from saleboard.spec import AS_BLF, CA_TP
from tests.conftest import lot, lots_frame


def row(garden, season, weight, value, sale=15, centre="KOL", area="AS", eb="BLF", lot_id=1):
    fy = f"{season}-{(season + 1) % 100:02d}"
    return lot(lot_id=lot_id, fin_year=fy, season=season, sale_no=sale, centre=centre, area=area,
               category="CTC", est_blf=eb, garden=garden, total_weight=weight, value=value)


def league(spark, rows, spec=AS_BLF):
    return {r.garden: r for r in reports.league_table(lots_frame(spark, rows), spec).collect()}


def test_zero_quantity_has_null_price_and_is_kept(spark):
    out = league(spark, [row("A", 2025, 0, 700), row("A", 2024, 500, 1000), row("B", 2025, 20000, 100000)])
    a = out["A"]
    assert a.cur_qty == 0.0 and a.cur_price is None and a.row_kind == "unranked"
    assert a.prev_price == 2.0
    total = out["Grand Total"]
    assert total.cur_qty == 20000.0 and total.cur_price == 5.0  # A's value is left out


def test_negative_quantity_keeps_sign(spark):
    out = league(spark, [row("N", 2025, -50, -5000)])
    n = out["N"]
    assert (n.cur_qty, n.cur_price, n.row_kind) == (-50.0, 100.0, "unranked")


def test_garden_named_like_the_total(spark):
    out = reports.league_table(lots_frame(spark, [row("Grand Total", 2025, 20000, 100000)]), AS_BLF).collect()
    kinds = sorted((r.row_kind, r.garden) for r in out)
    assert kinds == [("ranked", "Grand Total"), ("total", "Grand Total")]


def test_one_season_only(spark):
    out = league(spark, [row("A", 2025, 20000, 100000)])
    assert out["A"].prev_qty is None and out["A"].diff_qty is None
    assert out["Grand Total"].prev_qty is None


def test_no_rows_gives_empty_table(spark):
    out = reports.league_table(lots_frame(spark, [row("A", 2023, 20000, 100000)]), AS_BLF).collect()
    assert out == []


def test_rank_gap_after_dropping_tiny_garden(spark):
    rows = [
        row("TINY", 2025, Decimal("0.004"), 10, area="CA", eb="EST"),
        row("BIG", 2025, 100, 1000, area="CA", eb="EST"),
    ]
    out = league(spark, rows, CA_TP)
    assert "TINY" not in out
    assert out["BIG"].cur_rank == 2 and out["BIG"].position == 1


def test_case_and_blank_variants_are_separate_gardens(spark):
    out = league(spark, [row("NAME HILL", 2025, 100, 1000), row("Name Hill", 2025, 100, 2000), row("NAME HILL ", 2025, 1, 1)])
    assert {"NAME HILL", "Name Hill", "NAME HILL "} <= set(out)


def test_repeated_rows_count_each_time(spark):
    out = league(spark, [row("A", 2025, 100, 1000), row("A", 2025, 100, 1000)])
    assert out["A"].cur_qty == 200.0


def test_overlapping_specs_count_row_in_each(spark):
    wide = replace(AS_BLF, spec_id=9, report_name="WIDE", centres=("KOL", "GUW", "SIL"))
    pack = reports.report_pack(lots_frame(spark, [row("A", 2025, 100, 1000)]), [AS_BLF, wide]).collect()
    assert sorted((r.report, r.garden, r.cur_qty) for r in pack if r.row_kind != "total") == [
        ("AS BLF", "A", 100.0),
        ("WIDE", "A", 100.0),
    ]


def test_invalid_spec_is_rejected_before_reading(spark):
    bad = replace(AS_BLF, prev_season=2025)
    with pytest.raises(ValueError, match="same_season"):
        reports.league_table(lots_frame(spark, [row("A", 2025, 100, 1000)]), bad)


def test_row_order_is_independent_of_partitioning(spark):
    rows = [row(f"G{i:03d}", 2025 - (i % 2), 1000 + i * 37, (1000 + i * 37) * (200 + i % 7), lot_id=i) for i in range(300)]
    df = lots_frame(spark, rows)
    one = sorted(reports.league_table(df.coalesce(1), AS_BLF).collect())
    many = sorted(reports.league_table(df.repartition(7), AS_BLF).collect())
    assert one == many
