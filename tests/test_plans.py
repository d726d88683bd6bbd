"""Physical plans: the pack reads the lot table once, filters reach the scan
(and the folders of a stored transaction table), windows are partitioned by
report, and no Python runs in the row path."""

from __future__ import annotations

import re

import pytest

from saleboard import jobs
from saleboard.plans import ingest, reports
from saleboard.spec import AS_BLF


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The plan as `explain("formatted")` prints it, with full scan details."""
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df.collect()
        return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def test_pack_reads_the_lot_table_once(spark, folder):
    plan = final_plan(reports.report_pack(jobs.lots_of(spark, folder), jobs.specs_of(spark, folder)))
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final


def test_filters_reach_the_scan(spark, folder):
    plan = formatted_plan(reports.league_table(jobs.lots_of(spark, folder), AS_BLF))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    for part in ("EqualTo(area,AS)", "In(centre, [GUW,KOL])", "In(season, [2024,2025])", "GreaterThanOrEqual(sale_no,14)"):
        assert part in pushed
    read = re.search(r"ReadSchema: struct<(.*?)>", plan).group(1)
    assert "buyer" not in read and "lot_no" not in read


def test_stored_transactions_prune_folders(spark, folder, scratch):
    ingest.ingest(jobs.lots_of(spark, folder), scratch)
    stored = ingest.read_transactions(spark, scratch)
    plan = formatted_plan(reports.league_table(stored, AS_BLF))
    filters = re.search(r"PartitionFilters: \[(.*)\]", plan).group(1)
    assert "season" in filters and "sale_no" in filters
    assert sorted(reports.league_table(stored, AS_BLF).collect()) == sorted(
        reports.league_table(jobs.lots_of(spark, folder), AS_BLF).collect()
    )


def test_windows_are_partitioned_by_report(spark, folder):
    plan = final_plan(reports.report_pack(jobs.lots_of(spark, folder), jobs.specs_of(spark, folder)))
    specs = re.findall(r"windowspecdefinition\(([^,]+),", plan)
    assert specs and all(s.startswith("spec_id") for s in specs)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize(
    "job",
    [
        jobs.report_pack,
        jobs.report_header,
        jobs.display_format,
        jobs.whole_number_display,
        jobs.parse_numbers,
        jobs.transaction_quality_report,
        jobs.all_segments_league,
        jobs.sale_by_sale_ranking,
        jobs.weekly_price_trend,
        jobs.sql_extract,
    ],
)
def test_no_python_in_the_row_path(spark, folder, job):
    plan = final_plan(job(spark, folder))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("job", [jobs.report_status, jobs.report_header, jobs.report_header_wrapped])
def test_headers_and_statuses_aggregate_each_row_once(spark, folder, job):
    assert "Expand" not in final_plan(job(spark, folder))
