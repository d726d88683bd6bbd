"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleboard.sinks.store import CHECKPOINT_CONF

#: A table of at most this many short rows may be broadcast.
BROADCAST_ROWS = 500_000


def work_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; where it is unset, the
    context's checkpoint folder, which a local session gets on demand."""
    named = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if named:
        return named.rstrip("/")
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="saleboard-work-"))
    return context.getCheckpointDir().rstrip("/")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write the rows once and read them back: later steps neither repeat the
    work nor depend on executors that may be lost."""
    path = f"{work_folder(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table of short rows, marked for broadcast if it has at most
    `rows` rows; a larger one is joined by a shuffle."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def free_name(df: DataFrame, name: str) -> str:
    """`name`, made longer until no column of the table has it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def text_key(column: str = "text") -> Column:
    """A 64-bit key of a text; a null counts as the empty text. Among n
    different texts two share a key with a chance of about n**2 / 2**65."""
    return F.xxhash64(F.coalesce(F.col(column), F.lit("")))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
