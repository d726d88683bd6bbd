"""Stored tables: ingest and one-sale refresh, pack storage with resume and
refresh, and reading stored reports back unchanged."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from saleboard.plans import ingest, publish, reports
from saleboard.spec import AS_BLF, AS_EST, CA_TP, pack_names
from tests.conftest import lot, lots_frame


def feed(spark):
    rows = []
    for i, (season, sale, garden, w, v, fy) in enumerate(
        [
            (2025, 15, "A", 20000, 100000, "2025-26"),
            (2025, 15, "B", 500, 9000, "2025-26"),
            (2024, 15, "A", 15000, 60000, "2024-25"),
            (2025, 16, "C", 100, 1000, "FY25-26"),
            (2025, 0, "C", 100, 1000, "2025-26"),
            (2025, 17, None, 100, None, "2025-26"),
        ]
    ):
        rows.append(lot(lot_id=i, fin_year=fy, season=season, sale_no=sale, centre="KOL", area="AS",
                        category="CTC", est_blf="BLF", garden=garden, total_weight=w, value=v))
    return lots_frame(spark, rows)


def test_ingest_splits_usable_and_quarantined(spark, scratch):
    lots = feed(spark)
    ingest.ingest(lots, scratch)
    stored = ingest.read_transactions(spark, scratch)
    quarantined = ingest.read_quarantine(spark, scratch)
    assert stored.count() + quarantined.count() == lots.count()
    assert sorted(r.reason for r in quarantined.collect()) == ["fin_year", "sale_no"]
    assert {(r.sale_no, r.sale_seq) for r in stored.collect()} == {(15, 15), (17, 17)}


def test_sale_refresh_replaces_only_that_sale_and_can_empty_it(spark, scratch):
    lots = feed(spark)
    ingest.ingest(lots, scratch)
    newer = lots.filter(~((F.col("season") == 2025) & (F.col("sale_no") == 15)))
    out = ingest.refresh_sale(newer, scratch, 2025, 15)
    assert out.count() == 0
    stored = ingest.read_transactions(spark, scratch)
    assert sorted((r.season, r.sale_no) for r in stored.collect()) == [(2024, 15), (2025, 17)]
    ingest.refresh_sale(lots, scratch, 2025, 15)
    assert ingest.read_transactions(spark, scratch).count() == 4


def test_pack_round_trip_keeps_nulls_and_names(spark, scratch):
    lots = feed(spark)
    specs = [AS_BLF, replace(AS_BLF, spec_id=7), AS_EST]
    publish.run_pack(lots, specs, scratch)
    back = publish.read_pack(spark, scratch)
    assert sorted(back.collect()) == sorted(reports.report_pack(lots, specs).collect())
    assert {r.report for r in back.collect()} == {"AS BLF", "AS BLF_copy"}
    assert any(r.prev_qty is None for r in back.collect())


def test_resume_after_stop_mid_write(spark, scratch):
    lots = feed(spark)
    specs = [AS_EST, AS_BLF, replace(AS_BLF, spec_id=7, report_name="SECOND")]
    names = [pack_names(specs)[s.spec_id][0] for s in specs]
    publish.run_pack(lots, specs, scratch, only=names[:1], run_id="run-1")
    # A writer stopped half-way left one stray row in the last report's folder.
    reports.report_pack(lots, specs).filter(F.col("report") == "SECOND").limit(1).drop("report").write.mode(
        "append"
    ).parquet(f"{scratch}/pack/report=SECOND/run_id=run-1")
    assert "SECOND" not in {r.report for r in publish.read_pack(spark, scratch).collect()}
    publish.run_pack(lots, specs, scratch, run_id="run-1", resume=True)
    assert sorted(publish.read_pack(spark, scratch).collect()) == sorted(reports.report_pack(lots, specs).collect())
    assert sorted(publish.read_status(spark, scratch).collect()) == sorted(reports.report_status(lots, specs).collect())


def test_refresh_replaces_one_report_even_when_it_empties(spark, scratch):
    lots = feed(spark)
    specs = [AS_BLF, CA_TP]
    publish.run_pack(lots, specs, scratch)
    before = {r.report for r in publish.read_pack(spark, scratch).collect()}
    assert before == {"AS BLF"}
    out = publish.refresh_report(lots.filter(F.col("garden") != "A"), specs, AS_BLF.spec_id, scratch)
    gardens = sorted((r.report, r.garden) for r in out.collect())
    assert gardens == [("AS BLF", "B"), ("AS BLF", "Grand Total")]
    publish.refresh_report(lots.filter(F.col("season") == 2023), specs, AS_BLF.spec_id, scratch)
    assert publish.read_pack(spark, scratch).count() == 0


def test_stored_single_report_replaces_earlier_run(spark, scratch):
    lots = feed(spark)
    first = publish.store_report(lots, AS_BLF, scratch).collect()
    again = publish.store_report(lots, AS_BLF, scratch).collect()
    assert sorted(first) == sorted(again)
    assert publish.read_report_headers(spark, scratch, "AS BLF").count() == 9
