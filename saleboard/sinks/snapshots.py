"""Tables that are replaced again and again while others read them.

Every version is written to a folder of its own, and a version counts once Spark
has marked it as complete. Readers take the newest complete one, so they see the
whole previous table until the next is there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from saleboard.sources.local import small_frame

# Versions that a writer leaves, so that readers can finish with an older one.
KEPT = 3


def _files(spark: SparkSession, path: str):
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return name, name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class SnapshotWriter:
    """Writes versions of one table. It removes old ones, but only of its own."""

    def __init__(self, path: str):
        self.path, self.made = path, []

    def write(self, rows: DataFrame, number: int) -> None:
        """The table's version `number`; a higher number is newer."""
        folder = f"{self.path}/{number:012d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(folder)
        self.made.append(folder)
        while len(self.made) > KEPT:
            name, files = _files(rows.sparkSession, self.made.pop(0))
            files.delete(name, True)


def read_newest(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The newest complete version; an empty table if there is none."""
    name, files = _files(spark, path)
    versions = [x.getPath() for x in files.listStatus(name)] if files.exists(name) else []
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = [str(x.toString()) for x in versions if files.exists(mark(x, "_SUCCESS"))]
    return spark.read.schema(schema).parquet(max(done)) if done else small_frame(spark, [], schema)
