"""Centre price gaps and the effect of late deliveries, on small hand-made
tables with ties, unpriced centres, rows at the lateness boundary, auctions
missing from the calendar and rows without a weight."""

from __future__ import annotations

from datetime import date, datetime, timezone

from saleboard.operators.seasonal import centre_price_gap
from saleboard.operators.segments import tag_spec_rows
from saleboard.plans import reports
from saleboard.plans.timeline import late_restatement_impact
from saleboard.schema import CALENDAR_SCHEMA
from saleboard.spec import AS_BLF
from tests.conftest import lot, lots_frame


def row(garden, season, weight, value, sale=15, centre="KOL", loaded=None, lot_id=1):
    fy = f"{season}-{(season + 1) % 100:02d}"
    extra = {"loaded_at": loaded} if loaded else {}
    return lot(lot_id=lot_id, fin_year=fy, season=season, sale_no=sale, centre=centre, area="AS",
               category="CTC", est_blf="BLF", garden=garden, total_weight=weight, value=value, **extra)


def utc(y, m, d, h=0):
    return datetime(y, m, d, h, tzinfo=timezone.utc)


def test_centre_price_gap_best_worst_and_ties(spark):
    rows = [
        row("A", 2025, 20000, 100000, centre="KOL"),
        row("A", 2025, 10000, 30000, centre="GUW"),
        row("A", 2025, 10000, 30000, centre="GUW"),  # a repeated row counts twice; the price stays 3
        row("B", 2025, 100, 400, centre="KOL"),
        row("B", 2025, 200, 800, centre="GUW"),
        row("C", 2025, 100, 400, centre="KOL"),
        row("D", 2025, 100, 500, centre="KOL"),
        row("D", 2025, 0, 300, centre="GUW"),
        row(None, 2025, 100, 500, centre="GUW"),
    ]
    out = centre_price_gap(tag_spec_rows(lots_frame(spark, rows), [AS_BLF])).collect()
    got = {r.garden: r for r in out}
    assert set(got) == {"A", "B"}  # C sold at one centre, D has one priced centre
    a = got["A"]
    assert (a.centres, a.best_centre, a.best_price, a.worst_centre, a.worst_price, a.price_gap) == (
        2, "KOL", 5.0, "GUW", 3.0, 2.0
    )
    b = got["B"]
    assert (b.best_centre, b.worst_centre, b.price_gap) == ("GUW", "GUW", 0.0)


def test_late_rows_change_ranks(spark):
    calendar = spark.createDataFrame(
        [("KOL", 2025, 15, date(2025, 6, 1)), ("KOL", 2024, 15, date(2024, 6, 1))], CALENDAR_SCHEMA
    )
    on_time = utc(2025, 6, 3)
    rows = [
        row("A", 2025, 20000, 100000, loaded=on_time, lot_id=1),
        row("A", 2025, 1, 5, loaded=utc(2025, 6, 8, 23), lot_id=2),  # exactly 7 days: on time
        row("B", 2025, 20000, 80000, loaded=on_time, lot_id=3),
        row("B", 2025, 20000, 200000, loaded=utc(2025, 6, 20), lot_id=4),  # 19 days late
        row("C", 2025, 20000, 20000, sale=16, loaded=utc(2026, 1, 1), lot_id=5),  # auction not in the calendar
        row("D", 2025, None, 100, loaded=utc(2025, 7, 1), lot_id=6),  # late, no weight
        row("E", 2024, 20000, 60000, loaded=utc(2024, 7, 1), lot_id=7),  # late, previous season
    ]
    lots = lots_frame(spark, rows)
    out = late_restatement_impact(lots, calendar, [AS_BLF]).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.spec_id, r.late_rows, r.late_qty, r.late_gardens, r.ranks_changed) == (2, 2, 20000.0, 2, 2)

    # The same count from two league tables built separately.
    late_ids = {4, 6, 7}
    kept = lots_frame(spark, [x for x in rows if x["lot_id"] not in late_ids])

    def ranks(frame):
        return {x.garden: x.cur_rank for x in reports.league_table(frame, AS_BLF).collect() if x.row_kind != "total"}

    before, after = ranks(kept), ranks(lots)
    assert sum(before.get(g) != after.get(g) for g in set(before) | set(after)) == r.ranks_changed


def test_no_late_rows(spark):
    calendar = spark.createDataFrame([("KOL", 2025, 15, date(2025, 6, 1))], CALENDAR_SCHEMA)
    lots = lots_frame(spark, [row("A", 2025, 20000, 100000, loaded=utc(2025, 6, 2))])
    r = late_restatement_impact(lots, calendar, [AS_BLF]).collect()[0]
    assert (r.late_rows, r.late_qty, r.late_gardens, r.ranks_changed) == (0, 0.0, 0, 0)
