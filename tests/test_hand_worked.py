"""League tables whose rows are worked out by hand: the segments of the
standard reports, and tables of buyers, brokers, grades and groups."""

from __future__ import annotations

import pytest

from saleboard.plans import reports
from saleboard.spec import AS_BLF, AS_EST, AS_ORTH, DO_BLF, DO_EST
from tests.conftest import lot, lots_frame


def sold(season, weight, value, **kw):
    row = {"area": "AS", "est_blf": "BLF", "centre": "KOL", "category": "CTC", "garden": "G", "sale_no": 15} | kw
    return lot(season=season, fin_year=f"{season}-{season + 1 - 2000}", total_weight=weight, value=value, **row)


@pytest.fixture(scope="module")
def segments(spark):
    return lots_frame(spark, [
        sold(2025, 20000, 100000, garden="Assam estate", est_blf="EST"),
        sold(2025, 20000, 120000, garden="Assam leaf"),
        sold(2025, 20000, 140000, garden="Dooars estate", area="DO", est_blf="EST", centre="SIL"),
        sold(2025, 20000, 160000, garden="Terai estate", area="TR", est_blf="EST"),
        sold(2025, 20000, 180000, garden="Terai leaf", area="TR", centre="SIL"),
        sold(2025, 20000, 200000, garden="Assam orthodox", est_blf="EST", centre="GUW", category="ORTHODOX"),
        sold(2025, 20000, 220000, garden="Dooars elsewhere", area="DO", est_blf="EST", centre="GUW"),
        sold(2025, 20000, 240000, garden="Assam elsewhere", est_blf="EST", centre="SIL"),
        sold(2025, 20000, 260000, garden="Assam too late", est_blf="EST", sale_no=22),
    ])


@pytest.mark.parametrize(
    "spec, ranked",
    [
        (AS_EST, [("Assam estate", 5.0, 1)]),
        (DO_EST, [("Terai estate", 8.0, 1), ("Dooars estate", 7.0, 2)]),
        (DO_BLF, [("Terai leaf", 9.0, 1)]),
        (AS_ORTH, [("Assam orthodox", 10.0, 1)]),
    ],
    ids=lambda x: getattr(x, "report_name", ""),
)
def test_standard_reports_hold_their_segment(segments, spec, ranked):
    rows = reports.league_table(segments, spec).orderBy("position").collect()
    assert [(r.garden, r.cur_price, r.cur_rank) for r in rows if r.row_kind == "ranked"] == ranked
    assert {r.row_kind for r in rows} == {"ranked", "total"}
    assert {r.report for r in rows} == {spec.report_name}


@pytest.mark.parametrize("entity", ["buyer", "broker_code", "grade", "buyer_group", "seller_group"])
def test_league_of_other_entities(spark, entity):
    lots = lots_frame(spark, [
        sold(2025, 4000, 15000, **{entity: "X"}),
        sold(2025, 8000, 45000, garden="H", **{entity: "X"}),
        sold(2025, 15000, 90000, **{entity: "Y"}),
        sold(2025, 500, 4000, **{entity: "Z"}),  # below the cut-off
        sold(2024, 10000, 40000, **{entity: "X"}),
    ])
    rows = reports.league_table(lots, AS_BLF, entity).collect()
    found = {r[entity]: tuple(r)[2:3] + tuple(r)[4:] for r in rows}  # kind and figures
    assert found == {
        "Y": ("ranked", 15000.0, 6.0, 1, None, None, None, None, None),
        "X": ("ranked", 12000.0, 5.0, 2, 10000.0, 4.0, 1, 2000.0, 1.0),
        "Z": ("unranked", 500.0, 8.0, None, None, None, None, None, None),
        "Grand Total": ("total", 27500.0, 5.6, None, 10000.0, 4.0, None, 17500.0, pytest.approx(1.6)),
    }
