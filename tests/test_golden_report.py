"""The AS BLF report on a hand-computed input: every rule of the league
table (window, season check, null garden, cut-off, exact ties, rounding,
totals, inactive rows, order) shows up in one small table."""

from __future__ import annotations

import pytest

from saleboard.plans import reports
from saleboard.spec import AS_BLF, AS_EST, AS_ORTH, CA_TP, DO_BLF, DO_EST
from tests.conftest import lot, lots_frame


def golden_rows():
    base = dict(area="AS", category="CTC")
    rows = [
        ("2025-26", 2025, 14, "KOL", "BLF", "ALDER", 6000, 1200000),
        ("2025-26", 2025, 20, "GUW", "BLF", "ALDER", 4000, 1300000),
        ("2024-25", 2024, 21, "KOL", "BLF", "ALDER", 12000, 2400000),
        ("2025-26", 2025, 15, "KOL", "BLF", "BIRCH", 20000, 5000000),
        ("2024-25", 2024, 15, "KOL", "BLF", "BIRCH", 15000, 3900000),
        ("2025-26", 2025, 16, "GUW", "BLF", "CEDAR", 10000, 2499990),
        ("2025-26", 2025, 17, "KOL", "BLF", "DAMSON", 9999, 3999600),
        ("2024-25", 2024, 17, "KOL", "BLF", "DAMSON", 8, 1),
        ("2024-25", 2024, 18, "GUW", "BLF", "ELM", 30000, 5400000),
        ("2025-26", 2025, 18, "KOL", "BLF", "FIR", None, 50000),
        ("2025-26", 2025, 19, "KOL", "BLF", "GORSE", 100, None),
        ("2025-26", 2025, 19, "KOL", "BLF", None, 5000, 9000000),
        ("2025-26", 2024, 15, "KOL", "BLF", "ALDER", 1000, 900000),
        ("2025-26", 2025, 13, "KOL", "BLF", "ALDER", 1000, 900000),
        ("2025-26", 2025, 22, "KOL", "BLF", "ALDER", 1000, 900000),
        ("2025-26", 2025, 15, "SIL", "BLF", "ALDER", 1000, 900000),
        ("2025-26", 2025, 15, "KOL", "EST", "HAZEL", 1000, 900000),
        ("2023-24", 2023, 15, "KOL", "BLF", "ALDER", 1000, 900000),
    ]
    out = []
    for i, (fy, season, sale, centre, eb, garden, w, v) in enumerate(rows):
        out.append(
            lot(lot_id=i + 1, fin_year=fy, season=season, sale_no=sale, centre=centre, est_blf=eb,
                garden=garden, total_weight=w, value=v, **base)
        )
    return out


EXPECTED = [
    (1, "ranked", "ALDER", 10000.0, 250.0, 1, 12000.0, 200.0, 2, -2000.0, 50.0),
    (2, "ranked", "BIRCH", 20000.0, 250.0, 1, 15000.0, 260.0, 1, 5000.0, -10.0),
    (3, "ranked", "CEDAR", 10000.0, 250.0, 2, None, None, None, None, None),
    (4, "unranked", "DAMSON", 9999.0, 400.0, None, 8.0, 0.12, None, 9991.0, 399.88),
    (5, "unranked", "GORSE", 100.0, 0.0, None, None, None, None, None, None),
    (6, "unranked", "ELM", None, None, None, 30000.0, 180.0, 3, None, None),
    (7, "total", "Grand Total", 50099.0, 279.44, None, 57008.0, 205.23, None, -6909.0, 74.21),
]


@pytest.fixture(scope="module")
def golden(spark):
    return lots_frame(spark, golden_rows())


def test_golden_league_table(golden):
    out = reports.league_table(golden, AS_BLF).orderBy("position").collect()
    got = [
        (r.position, r.row_kind, r.garden, r.cur_qty, r.cur_price, r.cur_rank, r.prev_qty, r.prev_price,
         r.prev_rank, r.diff_qty, r.diff_price)
        for r in out
    ]
    assert got == EXPECTED
    assert {r.report for r in out} == {"AS BLF"}


def test_golden_header_lines(golden):
    lines = reports.report_header_lines(golden, [AS_BLF]).orderBy("line_no").collect()
    assert [r.text for r in lines] == [
        "Area: AS",
        "Est / Blf: BLF",
        "Centre: GUW, KOL",
        "Current Season: Season- 2025 FY- 2025-26",
        "Previous Season: Season- 2024 FY- 2024-25",
        "From Sale No: 14",
        "Category: CTC",
        "To Sale No: 21",
        "Cut Off Qty: 10000",
    ]


def test_golden_status_of_presets(golden):
    status = {r.report: r.status for r in reports.report_status(golden, list((AS_EST, AS_BLF, DO_EST, DO_BLF, CA_TP, AS_ORTH))).collect()}
    assert status == {
        "AS EST": "missing_season",
        "AS BLF": "ok",
        "DO EST": "empty",
        "DO BLF": "empty",
        "CA TP": "empty",
        "AS ORTH": "empty",
    }


def test_pack_equals_single_reports(golden):
    presets = [AS_EST, AS_BLF, AS_ORTH]
    pack = reports.report_pack(golden, presets).drop("report_order")
    singles = None
    for s in presets:
        one = reports.league_table(golden, s)
        singles = one if singles is None else singles.unionByName(one)
    assert sorted(pack.collect()) == sorted(singles.collect())
