"""What the footers of many Parquet files say, read by the tasks of one job."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlparse

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.sources.local import small_frame

FOOTERS = "file string, lots long, schema string"
# Stores that tasks can open by themselves; Spark's reader opens all others.
OPENED = ("", "file")
FILES_A_TASK = 64
# Where Spark notes the schema that it wrote.
SPARK_SCHEMA = b"org.apache.spark.sql.parquet.row.metadata"


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import from_arrow_schema

    for batch in batches:
        files, counts, schemas = batch.column("file").to_pylist(), [], []
        for file in files:
            footer = pq.read_metadata(unquote(urlparse(file).path))
            noted = (footer.metadata or {}).get(SPARK_SCHEMA)
            counts.append(footer.num_rows)
            schemas.append(noted.decode() if noted else from_arrow_schema(footer.schema.to_arrow_schema()).json())
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string()), pa.array(counts, pa.int64()), pa.array(schemas, pa.string())], ["file", "lots", "schema"])


def footers(spark: SparkSession, files: list[str]) -> DataFrame:
    """(file, lots, schema) of each file: its rows, and its schema as JSON."""
    if any(urlparse(x).scheme not in OPENED for x in files):
        def one(file: str) -> tuple:
            table = spark.read.parquet(unquote(file))
            return file, table.count(), table.schema.json()

        with ThreadPoolExecutor(16) as pool:
            return small_frame(spark, list(pool.map(one, files)), FOOTERS)
    names = small_frame(spark, [(x,) for x in files], "file string")
    return names.repartition(len(files) // FILES_A_TASK + 1).mapInArrow(_read, FOOTERS)


def distinct_schemas(spark: SparkSession, files: list[str]) -> list[tuple[str, T.StructType]]:
    """The different schemas among the files, each with one file that has it."""
    found = footers(spark, files).groupBy("schema").agg(F.min("file").alias("file")).collect()
    return [(r["file"], T._parse_datatype_json_string(r["schema"])) for r in found]
