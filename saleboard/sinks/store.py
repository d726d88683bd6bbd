"""Stored tables: reports, headers, statuses and the transaction table.

Tables are Parquet folders partitioned by their natural unit of replacement
(a report, or a weekly sale). Writes use Spark's dynamic partition overwrite:
output is staged in a hidden folder and each partition is swapped in when the
job commits, so a rerun replaces exactly the partitions it produces and a
failed job leaves the previous contents visible.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data, as named by
    `spark.checkpoint.dir`. Raises when the session names none."""
    folder = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not folder:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; cannot place stored tables")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point `DataFrame.checkpoint()` at the shared folder when the context has
    no checkpoint directory yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_folder(spark)}/rdd-checkpoints")


def store_for(spark: SparkSession, source: str) -> str:
    """A stable store folder for the reports computed from one source folder."""
    # A URI (s3://, hdfs://, file:/...) is taken as written; a plain path is made absolute.
    key = source if "://" in source or source.startswith("file:") else os.path.abspath(source)
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    base = os.path.basename(source.rstrip("/")) or "root"
    return f"{shared_folder(spark)}/saleboard/{base}-{digest}"


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder (one per run)."""
    return f"{shared_folder(spark)}/saleboard/{label}-{uuid.uuid4().hex[:12]}"


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions present in `df`, leaving all others untouched."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _sql_literal(value) -> str:
    if value is None:
        raise ValueError("a partition to replace needs non-null values")
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


def replace_partition(df: DataFrame, path: str, schema: T.StructType, partition: dict) -> None:
    """Replace exactly one partition of a stored table with the rows of `df`
    (its non-partition columns), even when `df` is empty, by a static
    `INSERT OVERWRITE ... PARTITION` through a transient catalog entry for the
    folder. Other partitions are untouched; dropping the entry keeps the data."""
    spark = df.sparkSession
    name = f"saleboard_replace_{uuid.uuid4().hex[:16]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    keys = list(partition)
    data_cols = [f.name for f in schema.fields if f.name not in partition]
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) LOCATION '{path}'"
    )
    try:
        spec = ", ".join(f"`{k}` = {_sql_literal(v)}" for k, v in partition.items())
        select = ", ".join(f"`{c}`" for c in data_cols)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {select} FROM {{rows}}", rows=df)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order
    (partition columns come back from the folder names)."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])
