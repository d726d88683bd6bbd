"""Runnable jobs: each takes a Spark session and the folder holding the input
tables (auction_lots, report_specs, sale_calendar, published_cells as
`<name>.parquet`) and returns its result as a DataFrame.

Report definitions are read from `report_specs` unless a job is one of the
six standard reports, whose constants belong to the job itself. Jobs that
store results place them under the session's shared folder
(`spark.checkpoint.dir`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard import spec as sp
from saleboard.operators import display as disp
from saleboard.operators import lots as lotops
from saleboard.operators import market, quality, reconciliation, seasonal, standing
from saleboard.operators.league import league_table as league_over
from saleboard.operators.ranges import numbered, unique_names
from saleboard.operators.segments import segment_filter as segment_rows
from saleboard.operators.segments import spec_rows as qualifying_rows
from saleboard.operators.segments import tag_spec_rows
from saleboard.plans import corrections, editions, extract, nightly, publish, reports, sheets, timeline
from saleboard.plans import requests as asked
from saleboard.sinks.store import ensure_checkpoint_dir, fresh_folder, store_for
from saleboard.sources.local import small_frame
from saleboard.sources.tables import read_calendar, read_cells, read_lots, read_requests, read_specs, table_path

DEFAULT_SPEC_ID = 2


def lots_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_lots(spark, table_path(folder, "auction_lots"))


def specs_of(spark: SparkSession, folder: str) -> list[sp.ReportSpec]:
    return sp.collect_specs(read_specs(spark, table_path(folder, "report_specs")))


def runnable_specs_of(spark: SparkSession, folder: str) -> list[sp.ReportSpec]:
    """The definitions without those that cannot run (see `spec_validation`)."""
    return sp.runnable(specs_of(spark, folder))[0]


def calendar_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_calendar(spark, table_path(folder, "sale_calendar"))


def _spec(spark: SparkSession, folder: str, spec_id: int) -> sp.ReportSpec:
    """The definition `spec_id`, checked before any lot row is read."""
    spec = reports.find_spec(specs_of(spark, folder), spec_id)
    sp.require_valid([spec])
    return spec


# ------------------------------------------------------------ reading and tagging


def scan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return lots_of(spark, folder)


def spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    return sp.validate_specs(read_specs(spark, table_path(folder, "report_specs")))


def spec_rows(spark: SparkSession, folder: str) -> DataFrame:
    return qualifying_rows(lots_of(spark, folder), runnable_specs_of(spark, folder))


def fiscal_year_tag(spark: SparkSession, folder: str) -> DataFrame:
    return lotops.fiscal_year_tags(lots_of(spark, folder))


def sale_sequence(spark: SparkSession, folder: str) -> DataFrame:
    return lotops.sale_sequences(lots_of(spark, folder))


def segment_filter(spark: SparkSession, folder: str) -> DataFrame:
    return segment_rows(lots_of(spark, folder), runnable_specs_of(spark, folder))


def sale_window(spark: SparkSession, folder: str, from_sale: int = 14, to_sale: int = 21) -> DataFrame:
    return lotops.sale_window(lots_of(spark, folder), from_sale, to_sale)


def sale_window_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    return lotops.sale_window(lots_of(spark, folder), 50, 2)


def fiscal_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return lotops.fiscal_consistency(lots_of(spark, folder))


def round_measures(spark: SparkSession, folder: str) -> DataFrame:
    return lotops.unit_prices(lots_of(spark, folder))


def detail_extract(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    spec = _spec(spark, folder, spec_id)
    return lotops.detail_extract(tag_spec_rows(lots_of(spark, folder), [spec]))


def sql_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.sql_extract(lots_of(spark, folder), sp.AS_BLF)


# ------------------------------------------------------------ league steps


def _tagged_all(spark: SparkSession, folder: str) -> DataFrame:
    specs = runnable_specs_of(spark, folder)
    return tag_spec_rows(lots_of(spark, folder), specs)


def garden_summary(spark: SparkSession, folder: str) -> DataFrame:
    s = seasonal.garden_summary(_tagged_all(spark, folder))
    return s.select("spec_id", "season", "garden", "qty", "value", "lots")


def weighted_price(spark: SparkSession, folder: str) -> DataFrame:
    s = seasonal.weighted_price(seasonal.garden_summary(_tagged_all(spark, folder)))
    return s.select("spec_id", "season", "garden", "price")


def _ranked(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.price_rank(seasonal.weighted_price(seasonal.garden_summary(_tagged_all(spark, folder))))


def price_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked(spark, folder).select("spec_id", "season", "garden", "eligible", "rank")


def price_rank_ties(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.price_rank_ties(_ranked(spark, folder)).select(
        "spec_id", "season", "rank", "price", "size", "gardens"
    )


def season_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.season_comparison(_tagged_all(spark, folder))


def grand_total(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.grand_total(seasonal.garden_summary(_tagged_all(spark, folder)))


def with_total_row(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.with_total_row(_tagged_all(spark, folder))


def season_diff(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.season_diff(seasonal.with_total_row(_tagged_all(spark, folder)))


def drop_inactive(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.inactive_rows(seasonal.with_total_row(_tagged_all(spark, folder)))


def _league_all(spark: SparkSession, folder: str) -> DataFrame:
    return league_over(_tagged_all(spark, folder), ["spec_id"])


def league_order(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.league_order(_league_all(spark, folder))


def rank_change(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.rank_change(_league_all(spark, folder))


def top_gardens(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return seasonal.top_ranked(_league_all(spark, folder), k)


def garden_share(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.garden_share(seasonal.garden_summary(_tagged_all(spark, folder)))


def garden_buyer_reach(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.buyer_reach(_tagged_all(spark, folder))


def price_band_distribution(spark: SparkSession, folder: str, width: int = 50) -> DataFrame:
    return seasonal.price_bands(_tagged_all(spark, folder), width)


def garden_sale_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.sale_consistency(_tagged_all(spark, folder))


def buyer_concentration(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    return seasonal.buyer_concentration(_tagged_all(spark, folder), top)


def grade_mix_shift(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.grade_mix(_tagged_all(spark, folder))


def centre_price_gap(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.centre_price_gap(_tagged_all(spark, folder))


def garden_top_buyer(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.garden_top_buyer(_tagged_all(spark, folder))


def sale_price_momentum(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.sale_price_momentum(_tagged_all(spark, folder))


def garden_attendance_gap(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.garden_attendance_gap(_tagged_all(spark, folder))


def buyer_switching(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal.buyer_switching(_tagged_all(spark, folder))


def garden_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    specs = runnable_specs_of(spark, folder)
    return seasonal.garden_price_trend(tag_spec_rows(lots_of(spark, folder), specs, any_season=True))


# ------------------------------------------------------------ league tables


def league_table(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    spec = _spec(spark, folder, spec_id)
    return reports.league_table(lots_of(spark, folder), spec)


def _entity_league(spark: SparkSession, folder: str, entity: str, spec_id: int) -> DataFrame:
    spec = _spec(spark, folder, spec_id)
    return reports.league_table(lots_of(spark, folder), spec, entity=entity)


def buyer_league_table(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    return _entity_league(spark, folder, "buyer", spec_id)


def broker_league_table(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    return _entity_league(spark, folder, "broker_code", spec_id)


def grade_league_table(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    return _entity_league(spark, folder, "grade", spec_id)


def buyer_group_league_table(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    return _entity_league(spark, folder, "buyer_group", spec_id)


def seller_group_league_table(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    return _entity_league(spark, folder, "seller_group", spec_id)


def _preset(spark: SparkSession, folder: str, spec: sp.ReportSpec) -> DataFrame:
    """A standard report: computed, stored under its name with its header
    lines (replacing an earlier run), and returned as stored."""
    return publish.store_report(lots_of(spark, folder), spec, store_for(spark, folder))


def report_as_est(spark: SparkSession, folder: str) -> DataFrame:
    return _preset(spark, folder, sp.AS_EST)


def report_as_blf(spark: SparkSession, folder: str) -> DataFrame:
    return _preset(spark, folder, sp.AS_BLF)


def report_do_est(spark: SparkSession, folder: str) -> DataFrame:
    return _preset(spark, folder, sp.DO_EST)


def report_do_blf(spark: SparkSession, folder: str) -> DataFrame:
    return _preset(spark, folder, sp.DO_BLF)


def report_ca_tp(spark: SparkSession, folder: str) -> DataFrame:
    return _preset(spark, folder, sp.CA_TP)


def report_as_orth(spark: SparkSession, folder: str) -> DataFrame:
    return _preset(spark, folder, sp.AS_ORTH)


def report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Produce every definition's report in one pass over the lots, store the
    pack (with header lines and statuses) partitioned by report, replacing
    only these reports, and return them as stored."""
    specs = specs_of(spark, folder)
    store = store_for(spark, folder)
    publish.run_pack(lots_of(spark, folder), specs, store)
    return publish.read_pack(spark, store).filter(F.col("report").isin(publish.produced_names(specs)))


def _answered(spark: SparkSession, folder: str) -> tuple[str, str]:
    store = store_for(spark, folder)
    requests = read_requests(spark, table_path(folder, "report_requests"))
    return store, asked.run_requests(lots_of(spark, folder), requests, store)


def requested_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Every league table that readers asked for, stored by report; requests
    that cannot run are stored with their problems."""
    return asked.read_requested(spark, *_answered(spark, folder))


def request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every request: produced, one season only, nothing found,
    or rejected and why."""
    return asked.read_outcomes(spark, *_answered(spark, folder))


def report_status(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_status(lots_of(spark, folder), specs_of(spark, folder))


def report_header(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_header(lots_of(spark, folder), specs_of(spark, folder))


def report_header_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    specs = specs_of(spark, folder)
    wrapped = [s for s in sp.runnable(specs)[0] if s.wraps]
    if not wrapped:
        from saleboard.schema import HEADER_SCHEMA

        return small_frame(spark, [], HEADER_SCHEMA)
    # Named as in the pack of all definitions.
    return reports.header_from_specs_pivot(reports.header_pivot(lots_of(spark, folder), wrapped), specs, wrapped)


def header_lines(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_header_lines(lots_of(spark, folder), specs_of(spark, folder))


def combine_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The name and place of every definition in the pack."""
    specs = read_specs(spark, table_path(folder, "report_specs")).select("spec_id", "report_name")
    named = numbered(specs.join(unique_names(specs, "spec_id"), "spec_id"), "report_order", ["spec_id"])
    return named.select("spec_id", "report_name", "report", F.col("report_order").cast("int").alias("report_order"))


def display_format(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    league = league_table(spark, folder, spec_id)
    return disp.display_rows(league).select(*[f.name for f in disp.DISPLAY_SCHEMA.fields])


def whole_number_display(spark: SparkSession, folder: str) -> DataFrame:
    return disp.whole_number_rows(reports.report_pack(lots_of(spark, folder), specs_of(spark, folder)))


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    from saleboard.functions.numbers import parse_cleaned, parse_plain

    cells = read_cells(spark, table_path(folder, "published_cells"))
    return cells.select(
        "cell_id",
        parse_plain("cell_text").alias("plain"),
        parse_cleaned("cell_text", signed=True).alias("signed"),
        parse_cleaned("cell_text", signed=False).alias("unsigned"),
    )


def all_segments_league(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.all_segments_league(lots_of(spark, folder))


def multi_season_history(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    spec = _spec(spark, folder, spec_id)
    return seasonal.history(tag_spec_rows(lots_of(spark, folder), [spec], any_season=True))


def sale_by_sale_ranking(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    spec = _spec(spark, folder, spec_id)
    tagged = tag_spec_rows(lots_of(spark, folder), [spec])
    return seasonal.cumulative_ranking(tagged, spec.seq_lo, spec.seq_hi)


# ------------------------------------------------------------ as of a moment

DEFAULT_AS_OF = "2025-09-01 00:00:00"
DEFAULT_T1 = "2025-08-15 00:00:00"
DEFAULT_T2 = "2026-01-01 00:00:00"


def as_of_league_table(
    spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    spec = _spec(spark, folder, spec_id)
    return timeline.as_of_league_table(lots_of(spark, folder), spec, as_of)


def restatement_diff(
    spark: SparkSession,
    folder: str,
    spec_id: int = DEFAULT_SPEC_ID,
    t1: str = DEFAULT_T1,
    t2: str = DEFAULT_T2,
) -> DataFrame:
    spec = _spec(spark, folder, spec_id)
    return timeline.restatement_diff(lots_of(spark, folder), spec, t1, t2)


def late_restatement_impact(spark: SparkSession, folder: str) -> DataFrame:
    specs = runnable_specs_of(spark, folder)
    return timeline.late_restatement_impact(lots_of(spark, folder), calendar_of(spark, folder), specs)


# ------------------------------------------------------------ feed quality and market


def transaction_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.transaction_quality(lots_of(spark, folder), calendar_of(spark, folder))


def duplicate_lot_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_lots(lots_of(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(lots_of(spark, folder), calendar_of(spark, folder))


def garden_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.garden_name_variants(lots_of(spark, folder))


def centre_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    return market.centre_season_summary(lots_of(spark, folder))


def segment_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return market.segment_rollup(lots_of(spark, folder))


def weekly_price_trend(spark: SparkSession, folder: str) -> DataFrame:
    return market.weekly_price_trend(lots_of(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_price_quantiles(lots_of(spark, folder))


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return market.approx_distinct_buyers(lots_of(spark, folder))


# ------------------------------------------------------------ stored results


def report_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pack in a new folder and read it back with its declared schema."""
    store = fresh_folder(spark, "pack")
    publish.run_pack(lots_of(spark, folder), specs_of(spark, folder), store)
    return publish.read_pack(spark, store)


def report_publish(spark: SparkSession, folder: str) -> DataFrame:
    return publish.publish_pack(lots_of(spark, folder), specs_of(spark, folder), store_for(spark, folder))


RUN_MOMENTS = ("2025-06-01 00:00:00", "2025-07-01 00:00:00", "2025-08-01 00:00:00")


def pack_change_log(spark: SparkSession, folder: str, run_moments: tuple[str, ...] = RUN_MOMENTS) -> DataFrame:
    """Store the pack as it stood at each load moment (UTC), one run after the
    other, and list what moved between each report's two latest runs."""
    store, specs, lots = fresh_folder(spark, "changes"), specs_of(spark, folder), lots_of(spark, folder)
    for moment in run_moments:
        publish.run_pack(timeline.loaded_by(lots, moment), specs, store)
    return publish.pack_changes(spark, store)


STANDARD_REPORTS = tuple(s.report_name for s in sp.PRESETS)


def combine_finished_reports(spark: SparkSession, folder: str, names: tuple[str, ...] = STANDARD_REPORTS) -> DataFrame:
    """Merge reports that were stored on their own (by `report_as_est` and the
    like) into one pack in the order given, without computing them again."""
    store = store_for(spark, folder)
    run_id, _ = publish.merge_reports(spark, store, list(names))
    return publish.read_merged(spark, store, run_id)


def season_editions(spark: SparkSession, folder: str, season: int = 2025, only: list[int] | None = None) -> DataFrame:
    """Every weekly edition of the six standard reports for one season, or those
    up to the sales in `only`, each as it stood when it was issued."""
    return editions.store_editions(lots_of(spark, folder), calendar_of(spark, folder), season, store_for(spark, folder), only)


NIGHT = ("2025-06-01 00:00:00", "2025-06-08 00:00:00")


def nightly_update(spark: SparkSession, folder: str, since: str = NIGHT[0], until: str = NIGHT[1], store: str | None = None) -> DataFrame:
    """Take the feed's newly loaded rows into the stored transactions of `store`
    and refresh the reports they touch (see `plans.nightly`)."""
    store = store or f"{store_for(spark, folder)}/nightly"
    return nightly.update(lots_of(spark, folder), specs_of(spark, folder), store, since, until)


def segment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every lot of each report's segment."""
    return reconciliation.segment_reconciliation(lots_of(spark, folder), runnable_specs_of(spark, folder))


def price_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which gardens moved each report's average price, and how."""
    return standing.price_change_drivers(_tagged_all(spark, folder))


def lot_price_standing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each lot's price stood in its season's market."""
    return standing.lot_price_standing(lots_of(spark, folder))


def corrected_pack(spark: SparkSession, folder: str) -> DataFrame:
    """The pack over corrected lots beside the published one. Lots left out
    because their latest rows disagree are stored under `disputed_lots`."""
    lots, store = lots_of(spark, folder), store_for(spark, folder)
    ensure_checkpoint_dir(spark)
    latest = corrections.latest_lots(lots).checkpoint(eager=True)
    latest.filter("disputed").select("lot_id").write.mode("overwrite").parquet(f"{store}/disputed_lots")
    return corrections.corrected_pack(latest, lots, specs_of(spark, folder))


def printed_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Every report as the finished sheet that readers open, each stored as a
    CSV file of its own."""
    ensure_checkpoint_dir(spark)
    rows = sheets.sheet_rows(lots_of(spark, folder), specs_of(spark, folder)).checkpoint(eager=True)
    sheets.write_sheets(rows, f"{store_for(spark, folder)}/sheets")
    return rows


def ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    from saleboard.plans import ingest

    store = f"{store_for(spark, folder)}/transactions"
    ingest.ingest(lots_of(spark, folder), store)
    return ingest.read_transactions(spark, store)


# ------------------------------------------------------------ streaming


def _digest(spec: sp.ReportSpec) -> str:
    """Names the state that belongs to a definition as it is now."""
    return hashlib.sha1(repr(spec).encode()).hexdigest()[:12]


def streaming_league_table(spark: SparkSession, folder: str, spec_id: int = DEFAULT_SPEC_ID) -> DataFrame:
    """Take what is new in the feed into the streaming league table and return
    the maintained table. Progress is kept for each feed and definition; a feed
    of one file that was replaced is read afresh."""
    from saleboard.schema import league_schema
    from saleboard.streaming import feed as stream

    spec = _spec(spark, folder, spec_id)
    path = table_path(folder, "auction_lots")
    work = f"{store_for(spark, folder)}/stream-league-{_digest(spec)}{stream.file_version(spark, path)}"
    source = stream.stream_table(spark, path)
    stream.league_stream(source, [spec], f"{work}/league", f"{work}/checkpoint")
    return stream.read_league(spark, f"{work}/league").select(*[f.name for f in league_schema().fields])


def streaming_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    from saleboard.streaming import feed as stream

    path = table_path(folder, "auction_lots")
    work = f"{store_for(spark, folder)}/stream-sales{stream.file_version(spark, path)}"
    source = stream.stream_table(spark, path)
    stream.sale_totals_stream(source, f"{work}/totals", f"{work}/checkpoint")
    return stream.read_sale_totals(spark, f"{work}/totals")


def late_row_alerts(spark: SparkSession, folder: str) -> DataFrame:
    from saleboard.streaming import feed as stream

    path = table_path(folder, "auction_lots")
    work = f"{store_for(spark, folder)}/stream-alerts{stream.file_version(spark, path)}"
    source = stream.stream_table(spark, path)
    stream.late_row_alerts_stream(source, calendar_of(spark, folder), f"{work}/alerts", f"{work}/checkpoint")
    return stream.read_alerts(spark, f"{work}/alerts")
