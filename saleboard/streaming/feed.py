"""Structured Streaming jobs over the lot feed.

The feed is read as a file stream with the declared lot schema; files are
taken in arrival order. Each job keeps its progress (source offsets and
aggregation state) in a checkpoint folder, so a stopped job restarted on the
same folder neither loses nor double counts rows.

* `league_stream` keeps one or more league tables current. The per-(report,
  garden) season sums are a streaming aggregation whose state is bounded by the
  number of gardens; after every micro-batch the complete aggregate (small) is
  turned into league tables with the batch plan and stored as the next version
  of the table; readers see the one before until it is complete. Late rows of any age count: there is no watermark, because no row
  may be dropped for lateness, and the state does not grow with time.
* `sale_totals_stream` keeps running totals per (season, sale, centre).
* `late_row_alerts_stream` emits each late lot row once, when it arrives,
  through a stream-static join with the sale calendar and an exactly-once file
  sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.functions.columns import ratio
from saleboard.functions.seasons import fiscal_year_tag
from saleboard.operators.league import season_pivot
from saleboard.operators.quality import CALENDAR_BROADCAST_ROWS, DEFAULT_LAG_DAYS, bounded_broadcast, utc_date
from saleboard.operators.segments import tag_spec_rows
from saleboard.plans import reports
from saleboard.schema import LOT_SCHEMA, QTY, VALUE
from saleboard.sinks.snapshots import SnapshotWriter, read_newest
from saleboard.spec import ReportSpec, require_valid


def read_feed(
    spark: SparkSession, folder: str, file_pattern: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """The lot feed as a stream: the Parquet files arriving in `folder`
    (only those whose names match `file_pattern`, when given)."""
    reader = spark.readStream.schema(LOT_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as a stream: all files of its folder, or the one file."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(name).isDirectory():
        return read_feed(spark, path)
    return read_feed(spark, str(name.getParent().toString()), name.getName())


def file_version(spark: SparkSession, path: str) -> str:
    """Tells a table that is one file from an earlier file of the same name, by
    modification time and length. Empty for a folder, whose files are only
    added to: a file stream takes each path once."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(name)
    return "" if status.isDirectory() else f"-{status.getModificationTime()}-{status.getLen()}"


def _run(writer, available_now: bool = True):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def league_stream(
    feed: DataFrame,
    specs: list[ReportSpec],
    output: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Maintain the league tables of `specs` in `output` while lot rows arrive on
    `feed`: a new version after every micro-batch (see `sinks.snapshots`)."""
    require_valid(specs)
    pivot = season_pivot(tag_spec_rows(feed, specs), reports.KEYS)
    versions = SnapshotWriter(output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The table reads the sums twice, for its rows and its totals.
        batch.persist()
        try:
            versions.write(reports.pack_from_pivot(batch, specs), batch_id)
        finally:
            batch.unpersist()

    writer = (
        pivot.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def read_league(spark: SparkSession, output: str) -> DataFrame:
    from saleboard.schema import PACK_SCHEMA

    return read_newest(spark, output, PACK_SCHEMA)


SALE_TOTALS_SCHEMA = (
    "season int, sale_no int, centre string, lots bigint, qty decimal(28,3), value decimal(28,2), price double"
)


def sale_totals_stream(feed: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Running lot count, quantity, value and weighted price per (season,
    sale, centre), over rows whose financial year agrees with their season."""
    kept = feed.filter(fiscal_year_tag("fin_year", "season") != 0)
    totals = kept.groupBy("season", "sale_no", "centre").agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum(F.coalesce("total_weight", F.lit(0).cast(QTY))).alias("qty"),
        F.sum(F.coalesce("value", F.lit(0).cast(VALUE))).alias("value"),
    )

    versions = SnapshotWriter(output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        versions.write(batch.withColumn("price", ratio("value", "qty")), batch_id)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_sale_totals(spark: SparkSession, output: str) -> DataFrame:
    return read_newest(spark, output, SALE_TOTALS_SCHEMA)


ALERT_COLUMNS = ["lot_id", "centre", "season", "sale_no", "garden", "sale_date", "loaded_at", "delay_days"]
ALERT_SCHEMA = (
    "lot_id bigint, centre string, season int, sale_no int, garden string, sale_date date, "
    "loaded_at timestamp, delay_days int"
)


def late_row_alerts_stream(
    feed: DataFrame,
    calendar: DataFrame,
    output: str,
    checkpoint: str,
    lag_days: int = DEFAULT_LAG_DAYS,
    available_now: bool = True,
):
    """Append one alert per lot row that reaches the feed more than `lag_days`
    after its auction. Rows without a calendar match never alert."""
    cal = bounded_broadcast(calendar.select("centre", "season", "sale_no", "sale_date"), CALENDAR_BROADCAST_ROWS)
    matched = feed.join(cal, ["centre", "season", "sale_no"], "inner")
    delay = F.datediff(utc_date("loaded_at"), F.col("sale_date")).cast("int")
    alerts = matched.withColumn("delay_days", delay).filter(F.col("delay_days") > lag_days).select(*ALERT_COLUMNS)
    writer = (
        alerts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(output)
