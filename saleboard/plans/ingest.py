"""Loading the lot feed into a stored transaction table.

Usable rows (financial year agrees with the season, sale number 1-53) are
stored with their `fyear` and `sale_seq`; every other row goes to the
quarantine with its reason. Repeated rows are kept: reports count them each
time. Stored plus quarantined rows equal the feed.

Both come from one scan of the feed and one write: rows are labelled with
their kind and written to one folder partitioned by (kind, season, sale_no).
The transaction table is the `kind=usable` subfolder and the quarantine the
`kind=quarantine` one, each read as a table partitioned by (season, sale_no),
so a report's season and sale window prune whole folders.

Before writing, rows are rebalanced on the partition columns (adaptive
execution splits a busy sale into several files and merges quiet ones), so
each sale folder gets a few well-sized files rather than one per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.operators.segments import with_sale_fields
from saleboard.schema import LOT_COLUMNS, LOT_SCHEMA
from saleboard.sinks.store import read_stored, replace_partition, write_partitions

PARTITIONS = ["season", "sale_no"]

TRANSACTION_SCHEMA = T.StructType(
    LOT_SCHEMA.fields + [T.StructField("fyear", T.IntegerType()), T.StructField("sale_seq", T.IntegerType())]
)
QUARANTINE_SCHEMA = T.StructType(LOT_SCHEMA.fields + [T.StructField("reason", T.StringType())])


USABLE, QUARANTINED = "usable", "quarantine"
KINDS_PARTITIONS = ["kind", *PARTITIONS]
STORED_SCHEMA = T.StructType(
    LOT_SCHEMA.fields
    + [
        T.StructField("fyear", T.IntegerType()),
        T.StructField("sale_seq", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)


def _root(store: str) -> str:
    return f"{store.rstrip('/')}/lots"


def _kind_path(store: str, kind: str) -> str:
    return f"{_root(store)}/kind={kind}"


def labelled(rows: DataFrame) -> DataFrame:
    """Every lot row with fyear, sale_seq, the reason it cannot be used (null
    when it can) and its kind."""
    tagged = with_sale_fields(rows)
    reason = F.when(F.col("fyear") == 0, F.lit("fin_year")).when(
        F.col("sale_no").isNull() | ~F.col("sale_no").between(1, 53), F.lit("sale_no")
    )
    out = tagged.withColumn("reason", reason)
    kind = F.when(F.col("reason").isNull(), F.lit(USABLE)).otherwise(F.lit(QUARANTINED))
    return out.select(
        *LOT_COLUMNS, "fyear", F.col("sale_seq").cast("int").alias("sale_seq"), "reason", kind.alias("kind")
    )


def usable(rows: DataFrame) -> DataFrame:
    return labelled(rows).filter(F.col("kind") == USABLE).select(*[f.name for f in TRANSACTION_SCHEMA.fields])


def rejected(rows: DataFrame) -> DataFrame:
    return labelled(rows).filter(F.col("kind") == QUARANTINED).select(*[f.name for f in QUARANTINE_SCHEMA.fields])


def ingest(lots: DataFrame, store: str) -> None:
    """Write the usable rows and the quarantine in one pass, replacing the
    partitions the feed has (a rerun on the same feed leaves the same rows)."""
    write_partitions(labelled(lots).hint("rebalance", *KINDS_PARTITIONS), _root(store), KINDS_PARTITIONS)


def read_transactions(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, _kind_path(store, USABLE), TRANSACTION_SCHEMA)


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return read_stored(spark, _kind_path(store, QUARANTINED), QUARANTINE_SCHEMA)


def refresh_sale(lots: DataFrame, store: str, season: int, sale_no: int) -> DataFrame:
    """Replace one weekly sale in the stored table (and its quarantined rows)
    with the feed's current rows for it; other sales are untouched. The feed
    is read with the sale's predicates pushed into the scan. New rows are
    swapped in when their write has committed, so a refresh that fails leaves
    the stored sale as it was. What the feed no longer has is emptied last."""
    spark = lots.sparkSession
    one_sale = labelled(lots.filter((F.col("season") == season) & (F.col("sale_no") == sale_no)))
    present = {r["kind"] for r in one_sale.select("kind").distinct().collect()}
    if present:
        write_partitions(one_sale, _root(store), KINDS_PARTITIONS)
    for kind in {USABLE, QUARANTINED} - present:
        empty = one_sale.limit(0)
        replace_partition(empty, _root(store), STORED_SCHEMA, {"kind": kind, "season": season, "sale_no": sale_no})
    stored = read_transactions(spark, store)
    return stored.filter((F.col("season") == season) & (F.col("sale_no") == sale_no))
