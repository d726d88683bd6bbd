"""Reading with declared schemas: extra columns are ignored, narrower stored
types are widened, and a missing or mistyped column fails by name."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from saleboard.sources.tables import SchemaMismatch, read_lots
from saleboard.schema import LOT_COLUMNS
from saleboard import jobs


@pytest.fixture(scope="module")
def lots(spark, data_dir):
    return jobs.lots_of(spark, f"{data_dir}/sf0.001")


def test_declared_read_keeps_every_row(spark, data_dir, lots):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/auction_lots.parquet")
    assert lots.columns == LOT_COLUMNS
    assert lots.count() == raw.count()


def test_extra_and_narrower_columns(spark, lots, scratch):
    path = os.path.join(scratch, "feed")
    lots.withColumn("note", F.lit("x")).withColumn("season", F.col("season").cast("short")).write.parquet(path)
    back = read_lots(spark, path)
    assert back.columns == LOT_COLUMNS
    assert dict(back.dtypes)["season"] == "int"
    assert sorted(back.collect(), key=repr) == sorted(lots.collect(), key=repr)


def test_missing_column_fails_by_name(spark, lots, scratch):
    path = os.path.join(scratch, "feed")
    lots.drop("garden").write.parquet(path)
    with pytest.raises(SchemaMismatch, match="'garden' is missing"):
        read_lots(spark, path)


def test_mistyped_column_fails_by_name(spark, lots, scratch):
    path = os.path.join(scratch, "feed")
    lots.withColumn("total_weight", F.col("total_weight").cast("string")).write.parquet(path)
    with pytest.raises(SchemaMismatch, match="'total_weight'"):
        read_lots(spark, path)
