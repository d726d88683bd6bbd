"""Buyers season on season, on small hand-made tables: each garden's main
buyer (tied buyers, rows without a buyer or weight, a season with no buyer)
and the gardens each buyer kept, lost and gained."""

from __future__ import annotations

from saleboard.operators.seasonal import buyer_switching, garden_top_buyer
from saleboard.operators.segments import tag_spec_rows
from saleboard.spec import AS_BLF
from tests.conftest import lot, lots_frame


def row(garden, season, buyer, weight, lot_id=1):
    fy = f"{season}-{(season + 1) % 100:02d}"
    return lot(lot_id=lot_id, fin_year=fy, season=season, sale_no=15, centre="KOL", area="AS",
               category="CTC", est_blf="BLF", garden=garden, buyer=buyer, total_weight=weight, value=100)


def test_top_buyer_per_season(spark):
    rows = [
        row("A", 2025, "ZETA", 300),
        row("A", 2025, "ALPHA", 100),
        row("A", 2025, "ALPHA", 200),  # ALPHA ties ZETA at 300 and sorts first
        row("A", 2025, None, 5000),  # no buyer: left out of shares too
        row("A", 2024, "ZETA", 400),
        row("A", 2024, "BETA", None),  # no weight counts as 0
        row("B", 2025, "BETA", 50),
        row("B", 2024, None, 70),  # previous season has no buyer
    ]
    out = {r.garden: r for r in garden_top_buyer(tag_spec_rows(lots_frame(spark, rows), [AS_BLF])).collect()}
    a = out["A"]
    assert (a.cur_top_buyer, float(a.cur_top_qty), a.cur_top_share) == ("ALPHA", 300.0, 0.5)
    assert (a.prev_top_buyer, float(a.prev_top_qty), a.prev_top_share) == ("ZETA", 400.0, 1.0)
    assert a.buyer_changed is True
    b = out["B"]
    assert (b.cur_top_buyer, b.cur_top_share, b.prev_top_buyer, b.buyer_changed) == ("BETA", 1.0, None, None)


def test_buyer_switching(spark):
    rows = [
        row("A", 2025, "B1", 100),
        row("A", 2024, "B1", 50),  # kept
        row("C", 2024, "B1", 70),
        row("C", 2024, "B1", None),  # lost: 70 taken last season
        row("D", 2025, "B1", 30),  # gained
        row("D", 2025, "B2", 40),
        row(None, 2024, "B1", 500),  # no garden: left out
        row("E", 2024, None, 500),  # no buyer: left out
    ]
    out = {r.buyer: r for r in buyer_switching(tag_spec_rows(lots_frame(spark, rows), [AS_BLF])).collect()}
    b1 = out["B1"]
    assert (b1.kept_gardens, b1.lost_gardens, float(b1.lost_qty), b1.gained_gardens, float(b1.gained_qty)) == (
        1, 1, 70.0, 1, 30.0
    )
    b2 = out["B2"]
    assert (b2.kept_gardens, b2.lost_gardens, float(b2.lost_qty), b2.gained_gardens, float(b2.gained_qty)) == (
        0, 0, 0.0, 1, 40.0
    )
    assert set(out) == {"B1", "B2"}
