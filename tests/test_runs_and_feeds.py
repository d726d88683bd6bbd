"""Feeds of several files, stored runs and their differences, refreshes that
fail, and sale 53: small tables with the expected rows written out."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleboard import jobs
from saleboard.operators import quality, seasonal
from saleboard.operators.segments import tag_spec_rows
from saleboard.plans import ingest, publish
from saleboard.plans.extract import sql_extract
from saleboard.schema import SPEC_SCHEMA
from saleboard.sources.tables import SchemaMismatch, read_lots
from saleboard.spec import AS_BLF, AS_EST, specs_frame, validate_specs
from saleboard.streaming import feed as stream
from tests.conftest import lot, lots_frame


def sold(i, garden, weight, value, season=2025, sale=15, **kw):
    base = dict(lot_id=i, fin_year=f"{season}-{season % 100 + 1}", season=season, sale_no=sale, centre="KOL", area="AS", category="CTC", est_blf="BLF")
    return lot(**{**base, "garden": garden, "total_weight": weight, "value": value, **kw})


def test_streams_take_all_files_of_a_folder_and_only_new_ones_later(spark, scratch):
    path = f"{scratch}/auction_lots.parquet"
    lots_frame(spark, [sold(i, "A", 100, 1000) for i in range(9)]).repartition(3).write.parquet(path)

    def totals():
        stream.sale_totals_stream(stream.stream_table(spark, path), f"{scratch}/totals", f"{scratch}/progress")
        return [(r.lots, r.qty) for r in stream.read_sale_totals(spark, f"{scratch}/totals").collect()]

    assert totals() == [(9, Decimal("900.000"))]
    assert totals() == [(9, Decimal("900.000"))]
    lots_frame(spark, [sold(10, "A", 50, 500)]).write.mode("append").parquet(path)
    assert totals() == [(10, Decimal("950.000"))]


def test_a_replaced_file_is_read_afresh(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "store_for", lambda *_: f"{scratch}/store")
    for weights in ([100, 200], [50, 60, 70]):
        lots_frame(spark, [sold(i, "A", x, 1000) for i, x in enumerate(weights)]).toPandas().to_parquet(f"{scratch}/auction_lots.parquet")
        for _ in range(2):
            assert [(r.lots, r.qty) for r in jobs.streaming_sale_totals(spark, scratch).collect()] == [(len(weights), sum(weights))]


def test_a_column_missing_from_one_file_fails_by_name(spark, scratch):
    rows = lots_frame(spark, [sold(1, "A", 1, 1)])
    rows.write.parquet(f"{scratch}/lots")
    assert read_lots(spark, f"{scratch}/lots").count() == 1
    rows.drop("value").write.mode("append").parquet(f"{scratch}/lots")
    with pytest.raises(SchemaMismatch, match="'value' is missing"):
        read_lots(spark, f"{scratch}/lots")


def test_a_refresh_that_fails_leaves_the_stored_sale(spark, scratch):
    lots = lots_frame(spark, [sold(1, "A", 1, 1), sold(2, "B", 2, 2)])
    ingest.ingest(lots, scratch)
    broken = lots.withColumn("garden", F.when(F.col("lot_id") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("garden")))
    with pytest.raises(Exception, match="lost"):
        ingest.refresh_sale(broken, scratch, 2025, 15)
    assert ingest.read_transactions(spark, scratch).count() == 2


def test_a_run_that_stops_leaves_the_run_before_it_visible(spark, scratch, monkeypatch):
    first, second = lots_frame(spark, [sold(1, "A", 20000, 200000)]), lots_frame(spark, [sold(1, "A", 30000, 600000)])
    publish.run_pack(first, [AS_BLF], scratch, display=True)
    tables = (publish.read_pack, publish.read_headers, publish.read_status, publish.read_display)
    before = [sorted(read(spark, scratch).collect()) for read in tables]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(publish, "append_rows", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            publish.run_pack(second, [AS_BLF], scratch, display=True)
    assert [sorted(read(spark, scratch).collect()) for read in tables] == before
    assert publish.pack_changes(spark, scratch).count() == 0


def test_changes_between_the_two_latest_runs(spark, scratch):
    rows = [sold(1, "A", 20000, 200000), sold(2, "B", 20000, 300000), sold(3, "C", 20000, 100000)]
    for lots in ([sold(9, "Z", 1, 1)], rows, [rows[0], sold(2, "B", 20000, 180000), sold(4, "D", 10, 10)]):
        publish.run_pack(lots_frame(spark, lots), [AS_BLF], scratch)
    found = {(r.row_kind, r.garden): (r.old_cur_qty, r.new_cur_qty, r.old_cur_price, r.new_cur_price, r.old_cur_rank, r.new_cur_rank) for r in publish.pack_changes(spark, scratch).collect()}
    assert {k: v for k, v in found.items() if k[0] != "total"} == {
        ("ranked", "A"): (20000, 20000, 10, 10, 2, 1),
        ("ranked", "B"): (20000, 20000, 15, 9, 1, 2),
        ("ranked", "C"): (20000, None, 5, None, 3, None),
        ("unranked", "D"): (None, 10, None, 1, None, None),
    }
    assert [v[:2] for k, v in found.items() if k[0] == "total"] == [(60000, 40010)]


def test_the_pack_carries_on_past_a_bad_definition(spark, scratch):
    bad = replace(AS_EST, areas=(), cutoff=Decimal(-1))
    run = publish.run_pack(lots_frame(spark, [sold(1, "A", 20000, 200000)]), [bad, AS_BLF], scratch)
    assert {r.report for r in publish.read_pack(spark, scratch).collect()} == {"AS BLF"}
    assert [tuple(r) for r in publish.read_rejected(spark, scratch, run).collect()] == [(1, "AS EST", ["cutoff", "empty_list"])]


def test_each_problem_of_a_definition_is_named(spark):
    cases = {
        "": AS_BLF,
        "cutoff": replace(AS_BLF, spec_id=3, cutoff=Decimal(-1)),
        "empty_list": replace(AS_BLF, spec_id=4, centres=()),
        "name": replace(AS_BLF, spec_id=5, report_name=" "),
        "sale_range": replace(AS_BLF, spec_id=6, to_sale=54),
        "same_season": replace(AS_BLF, spec_id=7, prev_season=2025),
    }
    found = {r.spec_id: ",".join(r.problems) for r in validate_specs(specs_frame(spark, list(cases.values()))).collect()}
    assert found == {s.spec_id: problem for problem, s in cases.items()}


def test_sale_53_and_sale_1_are_two_sales(spark):
    spec = replace(AS_BLF, cur_season=2024, prev_season=2023, from_sale=52, to_sale=2)
    rows = [sold(i, "A", 100, v, season=2024, sale=s) for i, (s, v) in enumerate([(52, 1000), (53, 3000), (1, 2000)])]
    tagged = tag_spec_rows(lots_frame(spark, rows), [spec])
    assert [(r.sales, r.min_price, r.max_price) for r in seasonal.sale_consistency(tagged).collect()] == [(3, 10, 30)]
    assert {r.sale_no: r.price for r in seasonal.sale_price_momentum(tagged).collect()} == {52: 10, 53: 30, 1: 20}


def test_wrapped_reports_keep_their_name_in_the_pack(spark, scratch):
    wrapped = replace(AS_BLF, spec_id=9, from_sale=50, to_sale=2)
    specs_frame(spark, [AS_BLF, wrapped]).write.parquet(f"{scratch}/report_specs.parquet")
    lots_frame(spark, [sold(1, "A", 1, 1, sale=51)]).write.parquet(f"{scratch}/auction_lots.parquet")
    assert [r.report for r in jobs.report_header_wrapped(spark, scratch).collect()] == ["AS BLF_copy"]


def test_repeated_lots_and_their_versions(spark):
    a, b = sold(1, "A", 1, 1), sold(2, "B", 2, 2)
    lots = lots_frame(spark, [a, a, b, {**b, "garden": None}, sold(3, "C", 3, 3)])
    found = {r.lot_id: (r.copies, r.versions, r.identical) for r in quality.duplicate_lots(lots).collect()}
    assert found == {1: (2, 1, True), 2: (2, 2, False)}
    calendar = spark.createDataFrame([], "centre string, season int, sale_no int, sale_date date")
    checks = {r["check"]: r["rows"] for r in quality.transaction_quality(lots, calendar).collect()}
    assert (checks["repeated_row"], checks["null_garden"], checks["unknown_sale"]) == (1, 1, 5)


def test_the_extract_statement_sums_and_pushes_its_lists(spark, scratch, capsys):
    rows = [sold(1, "A", 1, 10), sold(2, "A", 2, 20), sold(3, "A", 4, 40, area="DO"), sold(4, "A", 8, 80, fin_year="2024-25"), sold(5, "A", 16, 160, sale=22)]
    lots_frame(spark, rows).write.parquet(f"{scratch}/lots")
    found = sql_extract(read_lots(spark, f"{scratch}/lots"), AS_BLF)
    assert [(r.fyear, r.sale_seq, r.sold_qty, r.total_value) for r in found.collect()] == [(2025, 15, 3, 30)]
    found.explain("formatted")
    pushed = next(x for x in capsys.readouterr().out.splitlines() if x.startswith("PushedFilters"))
    assert all(f"({c}" in pushed for c in ("area", "centre", "category", "season", "sale_no"))


def test_definitions_have_no_upper_number(spark):
    assert len(SPEC_SCHEMA) == 12
    from saleboard.spec import collect_specs

    assert len(collect_specs(specs_frame(spark, [replace(AS_BLF, spec_id=k) for k in range(10_001)]))) == 10_001


def test_a_bad_definition_changes_no_other_report(spark, scratch, monkeypatch):
    """Definition 1 has the same name as 2 and cannot run: 2 keeps the second
    name and place everywhere, and 1 is only listed as empty."""
    monkeypatch.setattr(jobs, "store_for", lambda *_: f"{scratch}/store")
    bad = replace(AS_BLF, spec_id=1, areas=())
    specs_frame(spark, [bad, AS_BLF]).write.parquet(f"{scratch}/report_specs.parquet")
    lots_frame(spark, [sold(1, "A", 20000, 200000)]).write.parquet(f"{scratch}/auction_lots.parquet")
    name = "AS BLF_copy"
    assert {(r.report, r.report_order) for r in jobs.report_pack(spark, scratch).collect()} == {(name, 2)}
    assert {(r.report, r.status, r.seasons_present) for r in jobs.report_status(spark, scratch).collect()} == {("AS BLF", "empty", 0), (name, "missing_season", 1)}
    assert [(r.report, r.areas) for r in jobs.report_header(spark, scratch).collect()] == [(name, "AS")]
    assert {r.report for r in jobs.header_lines(spark, scratch).collect()} == {name}
    assert {r.report for r in jobs.whole_number_display(spark, scratch).collect()} == {name}
    assert {r.report for r in jobs.report_publish(spark, scratch).collect()} == {name}
    assert [r.garden for r in jobs.garden_summary(spark, scratch).collect()] == ["A"]
    more = lots_frame(spark, [sold(1, "A", 20000, 200000), sold(2, "A", 10000, 100000)])
    rows = publish.refresh_report(more, [bad, AS_BLF], 2, f"{scratch}/store").collect()
    assert {(r.report, r.cur_qty) for r in rows} == {(name, 30000)}
    with pytest.raises(ValueError, match="empty_list"):
        publish.refresh_report(more, [bad, AS_BLF], 1, f"{scratch}/store")


def test_no_definition_that_can_run_gives_empty_tables(spark, scratch):
    specs_frame(spark, [replace(AS_BLF, cutoff=Decimal(-1))]).write.parquet(f"{scratch}/report_specs.parquet")
    lots_frame(spark, [sold(1, "A", 20000, 200000)]).write.parquet(f"{scratch}/auction_lots.parquet")
    for job in (jobs.report_header, jobs.header_lines, jobs.whole_number_display, jobs.spec_rows, jobs.segment_filter, jobs.price_rank):
        assert job(spark, scratch).isEmpty()


def test_changes_are_joined_by_garden(spark, scratch, capsys):
    for weight in (20000, 30000):
        publish.run_pack(lots_frame(spark, [sold(1, "A", weight, 200000)]), [AS_BLF], scratch)
    publish.pack_changes(spark, scratch).explain()
    joins = [x for x in capsys.readouterr().out.splitlines() if "FullOuter" in x]
    assert joins and all("named" in x for x in joins)
