"""Price direction sale by sale and season by season, and gardens present in
only one season, on small hand-made tables (a window running into the closing
sales, a sale with no weight, a season without a price, a gap between seasons,
a garden in both seasons, one only now and one only before)."""

from __future__ import annotations

from dataclasses import replace

from saleboard.operators.seasonal import garden_attendance_gap, garden_price_trend, sale_price_momentum
from saleboard.operators.segments import tag_spec_rows
from saleboard.spec import AS_BLF
from tests.conftest import lot, lots_frame

# A window from sale 50 to closing sale 2, which runs past the season's sale 52.
WRAPPED = replace(AS_BLF, from_sale=50, to_sale=2)


def row(garden, season, sale, weight, value, lot_id=1):
    fy = f"{season}-{(season + 1) % 100:02d}"
    return lot(lot_id=lot_id, fin_year=fy, season=season, sale_no=sale, centre="KOL", area="AS",
               category="CTC", est_blf="BLF", garden=garden, total_weight=weight, value=value)


def test_momentum_follows_season_order(spark):
    rows = [
        row("A", 2025, 50, 100, 400),
        row("B", 2025, 50, 100, 600),  # sale 50: price 5
        row("A", 2025, 1, 100, 700),  # closing sale 1 comes after sale 50: price 7
        row("A", 2025, 2, None, 300),  # no weight: no price
        row("A", 2024, 51, 10, 30),  # previous season: its own first sale
    ]
    out = sale_price_momentum(tag_spec_rows(lots_frame(spark, rows), [WRAPPED])).collect()
    got = {(r.season, r.sale_no): r for r in out}
    assert set(got) == {(2025, 50), (2025, 1), (2025, 2), (2024, 51)}
    assert got[(2025, 50)].price == 5.0 and got[(2025, 50)].price_change is None
    assert got[(2025, 1)].price_change == 2.0 and got[(2025, 1)].sale_seq == 53
    assert got[(2025, 2)].price is None and got[(2025, 2)].price_change is None
    assert got[(2024, 51)].price == 3.0 and got[(2024, 51)].price_change is None


def test_attendance_gap(spark):
    rows = [
        row("BOTH", 2025, 15, 100, 400),
        row("BOTH", 2024, 15, 100, 400),
        row("NEW", 2025, 15, 30, 90),
        row("NEW", 2025, 16, None, 90),
        row("GONE", 2024, 15, 70, 90),
        row(None, 2024, 15, 70, 90),
    ]
    out = garden_attendance_gap(tag_spec_rows(lots_frame(spark, rows), [AS_BLF])).collect()
    got = {r.garden: (r.status, float(r.qty)) for r in out}
    assert got == {"NEW": ("new", 30.0), "GONE": ("dropped", 70.0)}


def test_price_trend_over_seasons_on_record(spark):
    rows = [
        row("A", 2021, 15, 100, 200),  # price 2
        row("A", 2023, 15, 0, 500),  # no price: not a season on record
        row("A", 2025, 15, 100, 600),  # price 6, four seasons after 2021
        row("B", 2024, 15, 100, 300),
        row("A", 2026, 30, 100, 900),  # outside the sale window
    ]
    tagged = tag_spec_rows(lots_frame(spark, rows), [AS_BLF], any_season=True)
    got = {r.garden: r for r in garden_price_trend(tagged).collect()}
    a = got["A"]
    assert (a.seasons, a.first_season, a.first_price, a.last_season, a.last_price) == (2, 2021, 2.0, 2025, 6.0)
    assert a.change_per_season == 1.0
    b = got["B"]
    assert (b.seasons, b.first_season, b.last_season, b.change_per_season) == (1, 2024, 2024, None)
