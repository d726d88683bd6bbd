"""What reports would say if re-delivered lots counted once and differently spelt
names were one, beside the figures as published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.plans import reports
from saleboard.schema import LOT_SCHEMA
from saleboard.spec import ReportSpec

# What reports read of a lot.
READ = ["fin_year", "season", "sale_no", "centre", "area", "category", "est_blf", "garden", "total_weight", "value"]


def corrected_text(column: str) -> F.Column:
    return F.upper(F.trim(F.col(column)))


def latest_lots(lots: DataFrame) -> DataFrame:
    """One row for each lot_id with corrected text: the columns that reports read,
    from the row that was loaded last, and `disputed` if rows that were loaded at
    that same moment still differ in any column."""
    text = [f.name for f in LOT_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    rows = lots.withColumns({c: corrected_text(c) for c in text})
    content = F.xxhash64(*[F.coalesce(F.col(f.name).cast("string"), F.lit("\0")) for f in LOT_SCHEMA.fields if f.name not in ("lot_id", "loaded_at")])
    # Of the rows loaded last, the one with the highest and the one with the lowest hash.
    found = rows.withColumn("content", content).groupBy("lot_id").agg(
        F.max(F.struct("loaded_at", "content", *READ)).alias("last"), F.max(F.struct("loaded_at", F.bitwise_not("content").alias("low"))).alias("other")
    )
    return found.select("lot_id", *[F.col(f"last.{c}").alias(c) for c in READ], (F.col("last.content") != F.bitwise_not(F.col("other.low"))).alias("disputed"))


def corrected_pack(latest: DataFrame, lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """Each report's gardens over the corrected lots (`latest`), beside what was
    published for the gardens whose names become theirs. Total rows pair up only
    with each other."""
    kind = F.when(F.col("row_kind") == "total", "total").otherwise("garden").alias("kind")
    now = reports.report_pack(latest.filter(~F.col("disputed")), specs).select("report", kind, "garden", "cur_qty", "cur_price", "cur_rank")
    name = F.when(F.col("kind") == "total", F.col("garden")).otherwise(corrected_text("garden")).alias("garden")
    published = reports.report_pack(lots, specs).select("report", kind, "garden", "cur_qty", "cur_rank")
    published = published.groupBy("report", "kind", name).agg(F.sum("cur_qty").alias("published_qty"), F.min("cur_rank").alias("published_rank"))
    both = now.join(published, ["report", "kind", "garden"], "full")
    return both.select("report", F.col("kind").alias("row_kind"), "garden", "cur_qty", "cur_price", "cur_rank", "published_qty", "published_rank")
