"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table of the
same columns, and returns those it keeps; the last one returns the packed
pieces. Every stage's result is written and read again, so a lost executor costs
one stage at most. A run that names its own folder can be stopped and repeated: it
goes on after the last stage that it finished.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from saleboard.llm.decontamination import without_benchmark
from saleboard.llm.encoding import vocabulary_file
from saleboard.llm.language_id import in_known_language
from saleboard.llm.near_duplicates import one_per_group
from saleboard.llm.packing import pack
from saleboard.llm.quality import of_good_quality
from saleboard.llm.tables import read, stored
from saleboard.sinks.store import table_exists


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    return in_known_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model accepts."""
    return of_good_quality(docs, read(spark, sf_dir, "labels"))


def near_duplicates_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_per_group(docs)


def benchmark_removed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their token ids, packed into sequences."""
    return pack(docs, vocabulary_file())


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", near_duplicates_removed),
    ("decontamination", benchmark_removed),
    ("packing", packed),
]


def _finished(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that an earlier run finished in `folder`, or else a new one. What
    a stopped run left there is passed over."""
    for attempt in count():
        path = f"{folder}/{attempt}"
        if table_exists(spark, f"{path}/_SUCCESS"):
            break
        if not table_exists(spark, path):
            make().write.parquet(path)
            break
    return spark.read.parquet(path)


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """All stages in their order, over `documents`. With a `folder` for this run on
    shared storage, stages that are finished there are not repeated; use a new one
    when the input has changed."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if folder is None:
            docs = stored(stage(spark, docs, sf_dir), name)
        else:
            docs = _finished(spark, f"{folder}/{name}", lambda: stage(spark, docs, sf_dir))
    return docs
