"""Taking newly loaded lots into the stored transactions, and refreshing only the
reports that they touch.

Layout of a store folder, beside the pack's own tables (see `publish`):

    loads/     lot rows, partitioned by load, kind (usable or quarantine), season and sale
    load_log/  one row for each complete load: its id and the range of load times

A load's rows count once it is in the log, which is written after them, so a load
that stops part-way leaves nothing to clean up: its rows are never seen, and the
next run writes them again under another id. A range that is in the log is not
loaded twice. The reports are refreshed after that, under a run id that follows
from the range, so a run that stops between the two tables refreshes what is left
of the pack when it is repeated.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.operators.segments import tag_spec_rows
from saleboard.plans import publish
from saleboard.plans.ingest import KINDS_PARTITIONS, QUARANTINE_SCHEMA, QUARANTINED, STORED_SCHEMA, TRANSACTION_SCHEMA, USABLE, labelled
from saleboard.schema import LOT_COLUMNS, QTY, QTY_SUM
from saleboard.sinks.store import append_rows, read_stored, table_exists, write_partitions
from saleboard.sources.local import small_frame
from saleboard.spec import ReportSpec, pack_names, runnable

LOAD_LOG = "load string, since timestamp, until timestamp"
LOADED_SCHEMA = T.StructType([*STORED_SCHEMA.fields, T.StructField("load", T.StringType())])
UPDATE_SCHEMA = f"report string, report_order int, new_lots long, new_qty {QTY_SUM.simpleString()}, refreshed boolean"
START = datetime(1, 1, 2, tzinfo=timezone.utc)


def utc(moment: str | datetime) -> datetime:
    """A load moment; text without a zone is UTC, as load times are."""
    found = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return found if found.tzinfo else found.replace(tzinfo=timezone.utc)


def _name(moment: datetime) -> str:
    return moment.astimezone(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")


def _loads(spark: SparkSession, store: str) -> list[tuple[str, datetime, datetime]]:
    """The complete loads in their order: a row for each time that lots were taken in."""
    path = f"{store}/load_log"
    if not table_exists(spark, path):
        return []
    micros = [F.unix_micros(c).alias(c) for c in ("since", "until")]  # whatever the session's time zone
    rows = spark.read.schema(LOAD_LOG).parquet(path).select("load", *micros).orderBy("until").collect()
    return [(r["load"], *(datetime.fromtimestamp(r[c] // 10**6, timezone.utc).replace(microsecond=r[c] % 10**6) for c in ("since", "until"))) for r in rows]


def _stored(spark: SparkSession, store: str, loads: list[str]) -> DataFrame:
    path = f"{store}/loads"
    if not loads or not table_exists(spark, path):
        return small_frame(spark, [], LOADED_SCHEMA)
    return read_stored(spark, path, LOADED_SCHEMA).filter(F.col("load").isin(loads))


def _every(spark: SparkSession, store: str) -> DataFrame:
    return _stored(spark, store, [load for load, *_ in _loads(spark, store)])


def read_transactions(spark: SparkSession, store: str) -> DataFrame:
    """The usable rows of all complete loads."""
    return _every(spark, store).filter(F.col("kind") == USABLE).select(*[f.name for f in TRANSACTION_SCHEMA.fields])


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The rows that no report can use, with the reason."""
    return _every(spark, store).filter(F.col("kind") == QUARANTINED).select(*[f.name for f in QUARANTINE_SCHEMA.fields])


def take_in(lots: DataFrame, store: str, since: datetime, until: datetime) -> str:
    """Store the feed's rows loaded after `since`, up to and including `until`,
    unless they are stored already; returns the load's id. Loads must follow
    each other without a gap."""
    spark = lots.sparkSession
    loads = _loads(spark, store)
    for load, start, end in loads:
        if (start, end) == (since, until):
            return load
    if loads and loads[-1][2] != since:
        raise ValueError(f"the stored transactions end at {loads[-1][2]}, so the next load cannot start at {since}")
    load = f"{_name(since)}-{_name(until)}-{uuid.uuid4().hex[:8]}"
    new = lots.filter((F.col("loaded_at") > F.lit(since)) & (F.col("loaded_at") <= F.lit(until)))
    rows = labelled(new).hint("rebalance", *KINDS_PARTITIONS).withColumn("load", F.lit(load))
    write_partitions(rows, f"{store}/loads", ["load", *KINDS_PARTITIONS])
    append_rows(small_frame(spark, [(load, since, until)], LOAD_LOG), f"{store}/load_log")
    return load


def touched(rows: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """How many of the rows each definition counts, and their weight."""
    counts = tag_spec_rows(rows, runnable(specs)[0]).groupBy("spec_id").agg(
        F.count(F.lit(1)).alias("new_lots"), F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).cast(QTY_SUM).alias("new_qty")
    )
    names = pack_names(specs)
    every = small_frame(rows.sparkSession, [(s.spec_id, *names[s.spec_id]) for s in specs], "spec_id int, report string, report_order int")
    lots = F.coalesce("new_lots", F.lit(0))
    return every.join(counts, "spec_id", "left").select(
        "report", "report_order", lots.alias("new_lots"), F.coalesce("new_qty", F.lit(0).cast(QTY_SUM)).alias("new_qty"), (lots > 0).alias("refreshed")
    )


def start(lots: DataFrame, specs: list[ReportSpec], store: str, until: str | datetime) -> None:
    """Take in everything loaded up to a moment, and store the whole pack."""
    take_in(lots, store, START, utc(until))
    publish.run_pack(_every(lots.sparkSession, store).select(*LOT_COLUMNS), specs, store, run_id=f"start-{_name(utc(until))}", resume=True)


def update(lots: DataFrame, specs: list[ReportSpec], store: str, since: str | datetime, until: str | datetime) -> DataFrame:
    """Take in the rows loaded after `since` up to `until`, and produce again the
    reports that count any of them, from the stored rows of their seasons and
    sales. One row for each definition says what was new for it. May be repeated
    at any time, also after a failure."""
    spark = lots.sparkSession
    load = take_in(lots, store, utc(since), utc(until))
    new = small_frame(spark, [tuple(r) for r in touched(_stored(spark, store, [load]), specs).collect()], UPDATE_SCHEMA)  # a row for each definition
    names = [r["report"] for r in new.filter("refreshed").collect()]
    # Quarantined rows are read too: reports count a sale number that the
    # transactions reject when it lies in their window.
    publish.run_pack(_every(spark, store).select(*LOT_COLUMNS), specs, store, only=names, run_id=f"load-{_name(utc(since))}-{_name(utc(until))}", resume=True)
    return new
