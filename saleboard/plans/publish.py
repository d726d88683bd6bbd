"""Storing reports: single reports, the pack, its publication, refresh and resume.

Layout of a store folder:

    reports/        single league tables, partitioned by report
    report_headers/ their header lines, partitioned by report
    pack/           the pack's numeric rows, partitioned by report and run
    headers/        header lines of the pack's reports, likewise
    status/         report_status rows of the pack, likewise
    display/        the published display text, likewise
    merged/         packs merged from single reports, by run and report, and
    merged_missing/ the reports named for them that were not found
    rejected/       definitions that a run left out, with their problems, by run
    pack_log/       one row per report and run stored completely

A run's reports become visible only once they are in `pack_log`, which is
appended after everything else of the run has been written; until then readers
see the whole of the run before it. Earlier runs are kept, so that they can be
compared. A stopped run restarted with the same run id skips the reports already
logged and rewrites the rest, whose partitions are replaced as a whole.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.operators import header as hdr
from saleboard.operators.display import DISPLAY_SCHEMA, display_rows
from saleboard.operators.league import league_from_pivot
from saleboard.plans import reports
from saleboard.schema import HEADER_LINE_SCHEMA, PACK_SCHEMA, STATUS_SCHEMA, league_schema
from saleboard.sinks.store import (
    append_rows,
    ensure_checkpoint_dir,
    read_stored,
    replace_partition,
    table_exists,
    write_partitions,
)
from saleboard.sources.local import small_frame
from saleboard.spec import ReportSpec, pack_names, require_valid, runnable, unique_report_names

LOG_SCHEMA = "report string, report_order int, run_id string, committed_at timestamp"
REJECTED_SCHEMA = "spec_id int, report_name string, problems array<string>, run_id string"


def _path(store: str, table: str) -> str:
    return f"{store.rstrip('/')}/{table}"


def _frozen(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate that feeds several writes, with
    a reliable checkpoint in the shared folder (it survives lost executors)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------- single reports


def store_report(lots: DataFrame, spec: ReportSpec, store: str) -> DataFrame:
    """Compute one report, store it and its header lines under its name
    (replacing an earlier run of the same report) and return the stored rows."""
    require_valid([spec])
    spark = lots.sparkSession
    pivot = _frozen(reports.pack_pivot(lots, [spec]))
    league = league_from_pivot(pivot.filter(~F.col("is_header")), reports.KEYS).select(
        F.lit(spec.report_name).alias("report"),
        *[f.name for f in league_schema().fields if f.name != "report"],
    )
    lines = hdr.header_lines(reports.header_from_specs_pivot(pivot, [spec]).withColumn("report", F.lit(spec.report_name)))
    partition = {"report": spec.report_name}
    _replace(league, _path(store, "reports"), league_schema(), partition)
    _replace(lines, _path(store, "report_headers"), HEADER_LINE_SCHEMA, partition)
    return read_report(spark, store, spec.report_name)


def _replace(rows: DataFrame, path: str, schema, partition: dict) -> None:
    """Replace one report's partition. Rows computed from a frozen, small
    intermediate are checked for emptiness first: a non-empty partition is
    swapped in by a dynamic overwrite, an emptied one by a static overwrite."""
    if rows.limit(1).count() > 0:
        write_partitions(rows, path, list(partition))
    else:
        replace_partition(rows, path, schema, partition)


def read_report(spark: SparkSession, store: str, name: str) -> DataFrame:
    return read_stored(spark, _path(store, "reports"), league_schema()).filter(F.col("report") == name)


def read_report_headers(spark: SparkSession, store: str, name: str) -> DataFrame:
    return read_stored(spark, _path(store, "report_headers"), HEADER_LINE_SCHEMA).filter(F.col("report") == name)


def merge_reports(spark: SparkSession, store: str, names: list[str]) -> tuple[str, list[str]]:
    """Merge reports that were stored on their own into one pack, in the order of
    `names`; returns the run id of the merged pack and the names that were not
    found. Figures stay as they were stored. A report that was never stored, or
    is empty, is left out; one that is named twice appears again as its copy."""
    run_id = uuid.uuid4().hex
    path = _path(store, "reports")
    rows = read_stored(spark, path, league_schema()) if table_exists(spark, path) else small_frame(spark, [], league_schema())
    rows = rows.filter(F.col("report").isin(names))  # other reports' files are not read
    stored = {r["report"] for r in rows.select("report").distinct().collect()}
    found = [n for n in names if n in stored]
    places = [(n, new, k + 1) for k, (n, new) in enumerate(zip(found, unique_report_names(found)))]
    catalogue = F.broadcast(small_frame(spark, places, "stored_name string, new_name string, report_order int"))
    merged = rows.join(catalogue, F.col("report") == F.col("stored_name")).withColumn("report", F.col("new_name"))
    merged = merged.select(*[f.name for f in PACK_SCHEMA.fields]).withColumn("run_id", F.lit(run_id))
    write_partitions(merged, _path(store, "merged"), ["run_id", "report"])
    missing = [n for n in dict.fromkeys(names) if n not in stored]
    write_partitions(small_frame(spark, [(n, run_id) for n in missing], "report string, run_id string"), _path(store, "merged_missing"), ["run_id"])
    return run_id, missing


def read_merged(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """A merged pack; one in which no report was found is empty."""
    path = f"{_path(store, 'merged')}/run_id={run_id}"
    return read_stored(spark, path, PACK_SCHEMA) if table_exists(spark, path) else small_frame(spark, [], PACK_SCHEMA)


# ---------------------------------------------------------------- the pack


def logged_reports(spark: SparkSession, store: str, run_id: str | None = None) -> DataFrame:
    """Reports whose storing completed, latest entry per report."""
    path = _path(store, "pack_log")
    if not table_exists(spark, path):
        return small_frame(spark, [], LOG_SCHEMA)
    log = spark.read.schema(LOG_SCHEMA).parquet(path)
    if run_id is not None:
        log = log.filter(F.col("run_id") == run_id)
    return log.select("report").distinct()


def complete_runs(spark: SparkSession, store: str) -> DataFrame:
    """(report, run_id, age): the runs in which each report was stored
    completely, the latest with age 1. Rows are reports of runs, not lots."""
    path = _path(store, "pack_log")
    log = spark.read.schema(LOG_SCHEMA).parquet(path) if table_exists(spark, path) else small_frame(spark, [], LOG_SCHEMA)
    runs = log.groupBy("report", "run_id").agg(F.max("committed_at").alias("committed_at"))
    latest = Window.partitionBy("report").orderBy(F.desc("committed_at"), F.desc("run_id"))
    return runs.select("report", "run_id", F.row_number().over(latest).alias("age"))


def _with_run(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("run_id", T.StringType())])


def _latest(spark: SparkSession, store: str, table: str, schema: T.StructType) -> DataFrame:
    rows = read_stored(spark, _path(store, table), _with_run(schema))
    runs = complete_runs(spark, store).filter(F.col("age") == 1).select("report", "run_id")
    return rows.join(runs, ["report", "run_id"], "left_semi").select(*[f.name for f in schema.fields])


def read_pack(spark: SparkSession, store: str) -> DataFrame:
    """The stored pack: each report from its latest complete run."""
    return _latest(spark, store, "pack", PACK_SCHEMA)


def read_status(spark: SparkSession, store: str) -> DataFrame:
    return _latest(spark, store, "status", STATUS_SCHEMA)


def read_headers(spark: SparkSession, store: str) -> DataFrame:
    return _latest(spark, store, "headers", HEADER_LINE_SCHEMA)


def read_display(spark: SparkSession, store: str) -> DataFrame:
    return _latest(spark, store, "display", DISPLAY_SCHEMA)


def read_rejected(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """The definitions that a run left out, and why."""
    path = _path(store, "rejected")
    found = spark.read.schema(REJECTED_SCHEMA).parquet(path) if table_exists(spark, path) else small_frame(spark, [], REJECTED_SCHEMA)
    return found.filter(F.col("run_id") == run_id).drop("run_id")


FIGURES = ("cur_qty", "cur_price", "cur_rank", "prev_qty", "prev_price", "prev_rank")


def pack_changes(spark: SparkSession, store: str) -> DataFrame:
    """The rows of each report whose figures or ranks differ between its two
    latest complete runs, with both values. Gardens pair up by their exact name,
    total rows only with each other. A row that only one run has is listed with
    nulls for the other; a report stored once has no changes."""
    runs = complete_runs(spark, store).filter(F.col("age") <= 2)
    compared = runs.filter(F.col("age") == 2).select("report")
    rows = read_stored(spark, _path(store, "pack"), _with_run(PACK_SCHEMA)).join(runs, ["report", "run_id"])
    rows = rows.join(compared, "report", "left_semi").withColumn("total", F.col("row_kind") == "total")

    def side(age: int, name: str) -> DataFrame:
        values = [F.col(c).alias(f"{name}_{c}") for c in FIGURES]
        named = F.when(~F.col("total"), F.col("garden")).alias("named")  # total rows pair up whatever gardens are called
        return rows.filter(F.col("age") == age).select("report", "garden", "total", named, F.col("row_kind").alias(f"{name}_kind"), *values)

    old, new = side(2, "old").alias("o"), side(1, "new").alias("n")
    same = (F.col("o.report") == F.col("n.report")) & (F.col("o.total") == F.col("n.total")) & F.col("o.named").eqNullSafe(F.col("n.named"))
    moved = F.col("old_kind").isNull() | F.col("new_kind").isNull()
    for c in FIGURES:
        moved |= ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    return old.join(new, same, "full").filter(moved).select(
        F.coalesce("n.report", "o.report").alias("report"),
        F.coalesce("new_kind", "old_kind").alias("row_kind"),
        F.coalesce("n.garden", "o.garden").alias("garden"),
        *[f"{side}_{c}" for c in FIGURES for side in ("old", "new")],
    )


def run_pack(
    lots: DataFrame,
    specs: list[ReportSpec],
    store: str,
    only: list[str] | None = None,
    run_id: str | None = None,
    resume: bool = False,
    display: bool = False,
) -> str:
    """Produce and store the pack (or the named reports of it) in one pass over
    the lots: numeric rows, header lines and statuses, and with `display` the
    published text. Returns the run id. With `resume`, reports already logged
    under `run_id` are skipped. Definitions that cannot run are left out and
    stored with their problems (`read_rejected`); the others are produced."""
    spark = lots.sparkSession
    run_id = run_id or uuid.uuid4().hex
    able, rejected = runnable(specs)
    if rejected:
        rows = small_frame(spark, [(*r, run_id) for r in rejected], REJECTED_SCHEMA)
        write_partitions(rows, _path(store, "rejected"), ["run_id"])
    names = pack_names(specs)
    wanted = [s for s in able if only is None or names[s.spec_id][0] in set(only)]
    if resume:
        done = {r["report"] for r in logged_reports(spark, store, run_id).collect()}
        wanted = [s for s in wanted if names[s.spec_id][0] not in done]
    if not wanted:
        return run_id
    pivot = _frozen(reports.pack_pivot(lots, wanted, header=True))
    pack = reports.pack_from_pivot(pivot, specs)

    def write(rows: DataFrame, table: str) -> None:
        write_partitions(rows.withColumn("run_id", F.lit(run_id)), _path(store, table), ["report", "run_id"])

    write(pack, "pack")
    lines = hdr.header_lines(reports.header_from_specs_pivot(pivot, specs, wanted))
    write(lines, "headers")
    status = reports.status_from_pivot(pivot, specs).join(
        F.broadcast(small_frame(spark, [(names[s.spec_id][0],) for s in wanted], "report string")), "report"
    )
    write(status.select(*[f.name for f in STATUS_SCHEMA.fields]), "status")
    if display:
        write(display_rows(pack), "display")
    now = datetime.now(timezone.utc)
    log = small_frame(
        spark,
        [(names[s.spec_id][0], names[s.spec_id][1], run_id, now) for s in wanted], LOG_SCHEMA
    )
    append_rows(log, _path(store, "pack_log"))
    return run_id


def produced_names(specs: list[ReportSpec]) -> list[str]:
    """The names, among all definitions, of those that can run."""
    names = pack_names(specs)
    return [names[s.spec_id][0] for s in runnable(specs)[0]]


def publish_pack(lots: DataFrame, specs: list[ReportSpec], store: str) -> DataFrame:
    """Store the whole pack with its headers, statuses and display text, and
    return the display rows in pack order."""
    run_pack(lots, specs, store, display=True)
    names = produced_names(specs)
    return read_display(lots.sparkSession, store).filter(F.col("report").isin(names)).orderBy("report_order", "position")


def refresh_report(lots: DataFrame, specs: list[ReportSpec], spec_id: int, store: str) -> DataFrame:
    """Recompute one report on the current lots and replace only its stored
    partitions; returns the whole stored pack afterwards. Other definitions may
    be broken, this one may not."""
    require_valid([reports.find_spec(specs, spec_id)])
    names = pack_names(specs)
    run_pack(lots, specs, store, only=[names[spec_id][0]])
    return read_pack(lots.sparkSession, store)
