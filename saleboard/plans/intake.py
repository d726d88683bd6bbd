"""Taking in a lot feed that arrives as many files.

Every file is checked by its footer. Rows of files whose columns fit are stored;
a file that lacks a column, or has it with another type, is set aside by name.

    intake/lots/   lot rows, partitioned by run
    intake/files/  one row for each file seen: its rows, problems and run

A run's files are recorded after its rows are stored, and only rows of recorded
runs count. A run that stops part-way is therefore as if it had never begun, and
the next one takes in the same files.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.schema import LOT_SCHEMA
from saleboard.sinks.store import append_rows, read_stored, table_exists, write_partitions
from saleboard.sources.footers import footers
from saleboard.sources.local import small_frame
from saleboard.sources.tables import schema_problems

FILE_SCHEMA = "file string, lots long, problems array<string>, accepted boolean, run_id string"
STORED_LOTS = T.StructType([*LOT_SCHEMA.fields, T.StructField("run_id", T.StringType())])


def seen_files(spark: SparkSession, store: str) -> DataFrame:
    """Every file seen so far, with its problems."""
    path = f"{store}/intake/files"
    return spark.read.schema(FILE_SCHEMA).parquet(path) if table_exists(spark, path) else small_frame(spark, [], FILE_SCHEMA)


def stored_lots(spark: SparkSession, store: str) -> DataFrame:
    """The rows of all accepted files."""
    path = f"{store}/intake/lots"
    if not table_exists(spark, path):
        return small_frame(spark, [], LOT_SCHEMA)
    runs = F.broadcast(seen_files(spark, store).select("run_id").distinct())
    return read_stored(spark, path, STORED_LOTS).join(runs, "run_id", "left_semi").drop("run_id")


def take_in_files(spark: SparkSession, feed: str, store: str) -> DataFrame:
    """Take in the files of the folder `feed` that were not seen before; returns
    all files seen so far."""
    files = small_frame(spark, [(x,) for x in spark.read.schema(LOT_SCHEMA).parquet(feed).inputFiles()], "file string")
    new = [r["file"] for r in files.join(seen_files(spark, store), "file", "left_anti").collect()]
    if not new:
        return seen_files(spark, store)
    run_id = uuid.uuid4().hex
    found = [(r["file"], r["lots"], schema_problems(T._parse_datatype_json_string(r["schema"]), LOT_SCHEMA)) for r in footers(spark, new).collect()]
    fitting = [file for file, _, problems in found if not problems]
    if fitting:
        lots = spark.read.schema(LOT_SCHEMA).parquet(*[unquote(x) for x in fitting])
        write_partitions(lots.withColumn("run_id", F.lit(run_id)), f"{store}/intake/lots", ["run_id"])
    rows = [(file, lots, problems, not problems, run_id) for file, lots, problems in found]
    append_rows(small_frame(spark, rows, FILE_SCHEMA).coalesce(1), f"{store}/intake/files")
    return seen_files(spark, store)
