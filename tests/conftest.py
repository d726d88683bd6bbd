"""Shared fixtures: one local Spark session for the whole run, the folder of
test tables (from TEST_DATA_DIR) and a builder for small hand-made lot tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from saleboard.schema import LOT_COLUMNS, LOT_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("saleboard-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="saleboard-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    """A new scratch folder for one test."""
    return tempfile.mkdtemp(prefix="saleboard-test-")


DEFAULT_LOADED = datetime(2025, 9, 1, tzinfo=timezone.utc)


def lot(**kw):
    """One lot row as a dict over all 21 columns; unspecified text is null."""
    row = {c: None for c in LOT_COLUMNS}
    row.update(lot_id=kw.pop("lot_id", 1), loaded_at=kw.pop("loaded_at", DEFAULT_LOADED))
    for k in ("total_weight", "value"):
        if k in kw and kw[k] is not None:
            kw[k] = Decimal(str(kw[k]))
    row.update(kw)
    return row


def lots_frame(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in LOT_COLUMNS) for r in rows], LOT_SCHEMA)
