"""Sheets, corrected packs, drivers of price changes and lots in their market:
small tables with results worked out by hand, and laws on larger ones."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from saleboard.operators import standing
from saleboard.operators.segments import tag_spec_rows
from saleboard.operators.seasonal import garden_summary, grand_total
from saleboard.plans import corrections, reports, sheets
from saleboard.sources.tables import read_lots, read_specs, table_path
from saleboard.spec import AS_BLF, AS_EST, collect_specs
from tests.conftest import lots_frame
from tests.test_runs_and_feeds import sold

MOMENT = datetime(2025, 6, 1, tzinfo=timezone.utc)


def stored(spark, folder):
    return read_lots(spark, table_path(folder, "auction_lots")), collect_specs(read_specs(spark, table_path(folder, "report_specs")))


def test_a_sheet_reads_back_from_its_file(spark, scratch):
    odd = ' "A", B\n of C '
    rows = [sold(1, odd, 1234567, 246913400), sold(2, "D", 10, 1000), sold(3, odd, 20000, 2000000, season=2024)]
    found = sheets.sheet_rows(lots_frame(spark, rows), [AS_EST, AS_BLF]).orderBy("sheet_row").collect()
    assert {(r.report_order, r.report) for r in found} == {(2, "AS BLF")}
    cells = [tuple(r)[3:] for r in found]
    assert [c[0] for c in cells[:10]] == ["AS BLF", "Area: AS", "Est / Blf: BLF", "Centre: KOL", "Current Season: Season- 2025 FY- 2025-26", "Previous Season: Season- 2024 FY- 2024-25",
                                          "From Sale No: 14", "Category: CTC", "To Sale No: 15", "Cut Off Qty: 10000"]
    assert cells[10:] == [
        ("Season", "2025-26", "", "", "2024-25", "", "", "Difference", ""),
        ("Garden", "Sold Qty", "Avg Price", "Rank", "Sold Qty", "Avg Price", "Rank", "Diff Qty", "Diff Price"),
        (odd, "12,34,567", "200", "1", "20,000", "100", "1", "1,214,567", "100"),
        ("D", "10", "100", "", "", "", "", "", ""),
        ("Grand Total", "12,34,577", "200", "", "20,000", "100", "", "1,214,577", "100"),
    ]
    for _ in range(2):
        sheets.write_sheets(sheets.sheet_rows(lots_frame(spark, rows), [AS_EST, AS_BLF]), f"{scratch}/sheets")
    files = spark.read.text(f"{scratch}/sheets").inputFiles()
    assert len(files) == 1
    back = spark.read.options(**sheets.CSV).csv(unquote(files[0])).fillna("").collect()
    assert [tuple(r) for r in back] == cells


def test_corrected_lots_count_once(spark):
    rows = [sold(1, "Hill ", 20000, 200000, loaded_at=MOMENT), sold(1, "HILL", 30000, 600000, loaded_at=MOMENT + timedelta(1)), sold(2, "hill", 10000, 100000, area="as ")]
    rows += [sold(3, "DALE", 50000, 50000), sold(3, " dale", 50000, 50000), sold(4, "DALE", 1, 1), sold(4, "DALE", 2, 1)]
    lots = lots_frame(spark, rows)
    latest = corrections.latest_lots(lots)
    assert {r.lot_id: r.disputed for r in latest.collect()} == {1: False, 2: False, 3: False, 4: True}
    found = {(r.row_kind, r.garden): tuple(r)[3:] for r in corrections.corrected_pack(latest, lots, [AS_BLF]).collect()}
    assert found == {
        ("garden", "HILL"): (40000, 17.5, 1, 50000, 1),
        ("garden", "DALE"): (50000, 1, 2, 100003, 3),
        ("total", "Grand Total"): (90000, 8.33, None, 150003, None),
    }


def test_repeats_and_spelling_change_no_corrected_figure(spark, data_dir):
    lots, specs = stored(spark, f"{data_dir}/sf0.001")
    again = lots.filter("lot_id % 3 = 0").withColumns({"garden": F.concat(F.lit(" "), F.lower("garden")), "area": F.lower("area")})

    def figures(rows):
        pack = corrections.corrected_pack(corrections.latest_lots(rows), lots, specs)
        return sorted(map(repr, pack.filter("cur_qty IS NOT NULL").select("report", "row_kind", "garden", "cur_qty", "cur_price", "cur_rank").collect()))

    assert figures(lots) == figures(lots.unionByName(again))


def test_price_effects_by_hand(spark):
    """A becomes dearer and B is new: the average goes from 10 to 17.5."""
    rows = [sold(1, "A", 100, 1000, season=2024), sold(2, "A", 100, 1500), sold(3, "B", 100, 2000), sold(4, "C", 0, 70)]
    found = {r.garden: (r.price_effect, r.mix_effect) for r in standing.price_change_drivers(tag_spec_rows(lots_frame(spark, rows), [AS_BLF])).collect()}
    assert found == {"A": (0.75 * 5, -0.5 * (12.5 - 13.75)), "B": (0, 0.5 * (20 - 13.75))}
    assert sum(map(sum, found.values())) == 7.5


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_price_effects_add_up_to_the_change(spark, data_dir, scale):
    tagged = tag_spec_rows(*stored(spark, f"{data_dir}/{scale}"))
    totals = {}
    for r in grand_total(garden_summary(tagged)).collect():
        totals.setdefault(r.spec_id, {})[r.season] = r.price
    effects = standing.price_change_drivers(tagged).groupBy("spec_id").agg((F.sum("price_effect") + F.sum("mix_effect")).alias("change"))
    expected = {k: v[max(v)] - v[min(v)] for k, v in totals.items() if len(v) == 2 and None not in v.values()}
    assert {r.spec_id: r.change for r in effects.collect()} == pytest.approx(expected, abs=1e-6)


def test_lots_stand_among_those_of_their_market(spark):
    rows = [sold(1, "A", 10, 100), sold(2, "B", 30, 300), sold(3, "C", 60, 1200), sold(4, "D", 5, 5, category=None), sold(5, "E", 0, 5), sold(6, "F", 5, None), {**sold(7, "G", 5, 5), "season": None}]
    found = {r.lot_id: tuple(r)[3:] for r in standing.lot_price_standing(lots_frame(spark, rows)).collect()}
    assert found == {1: (10, 2, 0), 2: (10, 2, 0), 3: (20, 1, 0.4), 4: (1, 1, 0)}
