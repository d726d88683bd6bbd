"""Nightly loads, editions, merged reports and reconciliation: against full runs,
and with results worked out by hand. Interrupted runs are stopped on purpose."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from saleboard import jobs
from saleboard.operators import reconciliation, seasonal
from saleboard.operators.segments import segment_filter, tag_spec_rows
from saleboard.plans import editions, ingest, nightly, publish, timeline
from saleboard.sources.local import small_frame
from saleboard.sources.tables import read_calendar, read_lots, read_specs, table_path
from saleboard.schema import CALENDAR_SCHEMA
from saleboard.spec import AS_BLF, AS_EST, AS_ORTH, DO_EST, PRESETS, collect_specs
from tests.conftest import lots_frame
from tests.test_runs_and_feeds import sold

SINCE, UNTIL = "2025-06-01 00:00:00", "2025-06-08 00:00:00"


def rows_of(df):
    return sorted(map(repr, df.collect()))


def same_as_a_full_run(spark, lots, specs, store, scratch, until):
    loaded = timeline.loaded_by(lots, until)
    full = f"{scratch}/full-{datetime.now().timestamp()}"
    ingest.ingest(loaded, full)
    publish.run_pack(loaded, specs, full)
    assert rows_of(nightly.read_transactions(spark, store)) == rows_of(ingest.read_transactions(spark, full))
    assert rows_of(nightly.read_quarantine(spark, store)) == rows_of(ingest.read_quarantine(spark, full))
    assert rows_of(publish.read_pack(spark, store)) == rows_of(publish.read_pack(spark, full))


def test_a_nightly_update_equals_a_full_run(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    lots, specs = read_lots(spark, table_path(folder, "auction_lots")), collect_specs(read_specs(spark, table_path(folder, "report_specs")))
    store = f"{scratch}/store"
    nightly.start(lots, specs, store, SINCE)
    same_as_a_full_run(spark, lots, specs, store, scratch, SINCE)
    first = rows_of(nightly.update(lots, specs, store, SINCE, UNTIL))
    same_as_a_full_run(spark, lots, specs, store, scratch, UNTIL)
    assert rows_of(nightly.update(lots, specs, store, SINCE, UNTIL)) == first
    same_as_a_full_run(spark, lots, specs, store, scratch, UNTIL)


@pytest.mark.parametrize("stop_at", range(1, 8))
def test_an_update_stopped_at_any_write_can_be_repeated(spark, scratch, monkeypatch, stop_at):
    """Two reports; only the first has new lots, one of them late and one without
    a garden. The update is stopped at its first, second, ... write."""
    before, after = datetime(2025, 5, 30, tzinfo=timezone.utc), datetime(2025, 6, 3, tzinfo=timezone.utc)
    rows = [sold(1, "A", 20000, 200000, loaded_at=before), sold(2, "O", 20000, 200000, category="ORTHODOX", loaded_at=before)]
    rows += [sold(3, "A", 10000, 400000, loaded_at=after), sold(4, None, 7, 7, sale=14, loaded_at=after), sold(5, "A", 1, 1, fin_year="2024-25", loaded_at=after)]
    lots, specs, store = lots_frame(spark, rows), [AS_BLF, AS_ORTH], f"{scratch}/store"
    nightly.start(lots, specs, store, SINCE)
    left = stop_at

    def stopping(write):
        def stopped(*args, **kw):
            nonlocal left
            left -= 1
            if left == 0:
                raise RuntimeError("stopped")
            return write(*args, **kw)

        return stopped

    with monkeypatch.context() as patch:
        for module, name in ((nightly, "write_partitions"), (nightly, "append_rows"), (publish, "write_partitions"), (publish, "append_rows")):
            patch.setattr(module, name, stopping(getattr(module, name)))
        if stop_at < 7:
            with pytest.raises(RuntimeError, match="stopped"):
                nightly.update(lots, specs, store, SINCE, UNTIL)
    found = nightly.update(lots, specs, store, SINCE, UNTIL).orderBy("report_order").collect()
    assert [tuple(r) for r in found] == [("AS BLF", 1, 2, Decimal("10007.000"), True), ("AS ORTH", 2, 0, Decimal("0.000"), False)]
    same_as_a_full_run(spark, lots, specs, store, scratch, UNTIL)
    runs = publish.complete_runs(spark, store).groupBy("report").count()
    assert {r["report"]: r["count"] for r in runs.collect()} == {"AS BLF": 2, "AS ORTH": 1}


def test_loads_must_follow_each_other(spark, scratch):
    lots = lots_frame(spark, [sold(1, "A", 1, 1)])
    nightly.start(lots, [AS_BLF], scratch, SINCE)
    with pytest.raises(ValueError, match="cannot start"):
        nightly.update(lots, [AS_BLF], scratch, "2025-06-02", UNTIL)


def test_each_edition_equals_its_own_run(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    lots, calendar = read_lots(spark, table_path(folder, "auction_lots")), read_calendar(spark, table_path(folder, "sale_calendar"))
    found = editions.editions(lots, calendar, 2024).drop("season").persist()
    every = editions.editions_of(calendar, 2024)
    assert {e.upto_sale for e in every} >= {14, 52, 53, 1, 13}
    for e in [x for x in every if x.upto_sale in (14, 30, 53, 1, 13)]:
        expected = []
        for order, preset in enumerate(PRESETS, 1):
            spec = replace(preset, cur_season=2024, prev_season=2023, from_sale=14, to_sale=e.upto_sale)
            table = timeline.as_of_league_table(lots, spec, f"{e.issue_date}T23:59:59.999999")
            expected += [repr(tuple([e.upto_sale, e.issue_date, order, *r])) for r in table.collect()]
        assert sorted(repr(tuple(r)) for r in found.filter(F.col("upto_sale") == e.upto_sale).collect()) == sorted(expected)


def test_editions_by_hand_and_one_alone(spark, scratch):
    """Sale 15 is issued before sale 14 here; a late lot of sale 14 appears only
    where it was loaded in time."""
    days = [("KOL", 2025, 14, date(2025, 4, 20)), ("GUW", 2025, 14, date(2025, 4, 21)), ("KOL", 2025, 15, date(2025, 4, 10)), ("KOL", 2024, 16, date(2024, 5, 1))]
    calendar = small_frame(spark, days, CALENDAR_SCHEMA)

    def at(day, hour=0):
        return datetime(2025, 4, day, hour, tzinfo=timezone.utc)

    rows = [sold(1, "A", 20000, 200000, sale=14, loaded_at=at(1)), sold(2, "A", 5000, 50000, sale=14, loaded_at=at(28, 23)), sold(3, "A", 1000, 10000, sale=15, loaded_at=at(2)),
            sold(4, "A", 7, 7, sale=14, loaded_at=at(29)), sold(5, "A", 300, 300, sale=14, season=2024, loaded_at=at(17, 23))]
    lots = lots_frame(spark, rows)

    def figures(df):
        return {(r.upto_sale, str(r.issue_date)): (r.cur_qty, r.prev_qty) for r in df.filter("garden = 'A'").collect()}

    whole = {(14, "2025-04-28"): (25000, 300), (15, "2025-04-17"): (21000, 300)}
    assert figures(editions.store_editions(lots, calendar, 2025, scratch)) == whole
    more = lots.filter("lot_id <> 2")
    assert figures(editions.store_editions(more, calendar, 2025, scratch, only=[14])) == {(14, "2025-04-28"): (20000, 300)}
    stored = editions.read_stored(spark, f"{scratch}/editions", editions.EDITION_SCHEMA)
    assert figures(stored) == {**whole, (14, "2025-04-28"): (20000, 300)}
    assert editions.store_editions(lots.limit(0), calendar, 2025, scratch, only=[15]).isEmpty()
    assert figures(stored.sparkSession.read.schema(editions.EDITION_SCHEMA).parquet(f"{scratch}/editions")) == {(14, "2025-04-28"): (20000, 300)}


def test_finished_reports_keep_their_stored_figures(spark, scratch):
    lots = lots_frame(spark, [sold(1, "A", 20000, 200000), sold(2, "E", 30000, 300000, est_blf="EST")])
    for spec in (AS_BLF, AS_EST, DO_EST):  # the last one is stored without rows
        publish.store_report(lots, spec, scratch)
    run, missing = publish.merge_reports(spark, scratch, ["DO EST", "AS BLF", "AS EST", "AS BLF", "CA TP"])
    rows = publish.read_merged(spark, scratch, run).filter("row_kind = 'ranked'").orderBy("report_order").collect()
    assert [(r.report_order, r.report, r.garden, r.cur_qty) for r in rows] == [(1, "AS BLF", "A", 20000), (2, "AS EST", "E", 30000), (3, "AS BLF_copy", "A", 20000)]
    assert missing == ["DO EST", "CA TP"]
    run, missing = publish.merge_reports(spark, scratch, ["CA TP"])
    assert publish.read_merged(spark, scratch, run).isEmpty() and missing == ["CA TP"]
    run, missing = publish.merge_reports(spark, f"{scratch}/new", ["CA TP"])
    assert publish.read_merged(spark, f"{scratch}/new", run).isEmpty()


def test_every_lot_of_a_segment_has_one_outcome(spark):
    rows = [sold(1, "A", 20000, 200000), sold(2, "B", 10, 100), sold(3, "B", 5, 50, fin_year="2024-25", sale=40), sold(4, "C", 3, 30, sale=40), sold(5, "C", 4, None, sale=None),
            sold(6, None, 8, 80), sold(7, "Z", 0, 5), sold(8, "A", 1, 1, area="DO"), sold(1, "A", 20000, 200000)]
    found = reconciliation.segment_reconciliation(lots_frame(spark, rows), [AS_BLF]).collect()
    assert {r.outcome: (r.lots, r.qty, r.value) for r in found} == {
        "ranked": (2, 40000, 400000), "unranked": (2, 10, 105), "fin_year": (1, 5, 50), "sale_window": (2, 7, 30), "no_garden": (1, 8, 80),
    }
    assert sum(r.qty_share for r in found) == pytest.approx(1)


def test_outcomes_add_up_to_the_segment_and_the_totals(spark, data_dir):
    folder = f"{data_dir}/odd"
    lots, specs = read_lots(spark, table_path(folder, "auction_lots")), collect_specs(read_specs(spark, table_path(folder, "report_specs")))
    found = reconciliation.segment_reconciliation(lots, specs).persist()
    lots_in = {(r.spec_id, r.season): r["count"] for r in segment_filter(lots, specs).groupBy("spec_id", "season").count().collect()}
    assert {(r.spec_id, r.season): r.n for r in found.groupBy("spec_id", "season").agg(F.sum("lots").alias("n")).collect()} == lots_in
    totals = {(r.spec_id, r.season): r.qty for r in seasonal.grand_total(seasonal.garden_summary(tag_spec_rows(lots, specs))).collect()}
    counted = found.filter("outcome IN ('ranked', 'unranked')").groupBy("spec_id", "season").agg(F.sum("qty").cast("double").alias("qty"))
    assert {(r.spec_id, r.season): r.qty for r in counted.collect()} == totals
    ranks = seasonal.price_rank(seasonal.weighted_price(seasonal.garden_summary(tag_spec_rows(lots, specs)))).filter("rank IS NOT NULL")
    ranked = {(r.spec_id, r.season): r.n for r in ranks.groupBy("spec_id", "season").agg(F.sum("lots").alias("n")).collect()}
    assert {(r.spec_id, r.season): r.lots for r in found.filter("outcome = 'ranked'").collect()} == ranked


def test_the_jobs_run_on_stored_tables(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "store_for", lambda *_: scratch)
    folder = f"{data_dir}/sf0.001"
    jobs.report_as_blf(spark, folder)
    assert {r.report for r in jobs.combine_finished_reports(spark, folder).collect()} == {"AS BLF"}
    assert jobs.season_editions(spark, folder, only=[20]).select("upto_sale").distinct().count() == 1
    assert jobs.segment_reconciliation(spark, folder).count() > 5
