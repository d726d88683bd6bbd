"""Token counts of a corpus from an exact histogram of encoded lengths.

The documents are encoded once and counted by length. Totals, quantiles and
totals after truncation then follow from running sums over the histogram, for
every context limit and without another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saleboard.llm.encoding import encoder, vocabulary_file
from saleboard.llm.tables import read, stored
from saleboard.llm.words import pieces

#: Lengths that share a bucket of the two-level running sums.
BUCKET = 1024


def _lengths(batches: Iterable[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        yield pa.RecordBatch.from_arrays([pa.array(encoder(path).lengths_of(batch.column("text")))], ["length"])


def length_histogram(documents: DataFrame, vocabulary: str) -> DataFrame:
    """(length, documents): how many documents have each encoded length. Null
    and empty texts have length 0; repeated rows count each time."""
    return documents.select("text").mapInArrow(lambda x: _lengths(x, vocabulary), "length long").groupBy("length").agg(F.count("*").alias("documents"))


def with_running_sums(histogram: DataFrame) -> DataFrame:
    """The histogram with what a context limit of each length means:

    - tokens: of the documents of that length
    - documents_longer: documents that the limit cuts
    - tokens_within: tokens of all documents that fit
    - tokens_truncated: tokens left if every document is cut at the limit
    - share_within: the quantile, as the share of documents that fit

    For a limit between two lengths take the row below it, and add
    documents_longer for each further token of the limit to tokens_truncated.
    """
    rows = stored(
        histogram.select("length", "documents", (F.col("length") * F.col("documents")).alias("tokens"), F.floor(F.col("length") / BUCKET).alias("bucket")),
        "lengths",
    )
    sums = rows.groupBy("bucket").agg(F.sum("documents").alias("n"), F.sum("tokens").alias("t"))
    # One row for each 1024 lengths: few, however many documents there are.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    sums = sums.select(
        "bucket",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("t").over(before), F.lit(0)).alias("t_before"),
        F.sum("n").over(every).alias("n_all"),
    )
    here = Window.partitionBy("bucket").orderBy("length")
    within, fitting = F.col("n_before") + F.sum("documents").over(here), F.col("t_before") + F.sum("tokens").over(here)
    return (
        rows.join(sums, "bucket")
        .withColumns({"within": within, "tokens_within": fitting})
        .select(
            "length",
            "documents",
            "tokens",
            (F.col("n_all") - F.col("within")).alias("documents_longer"),
            "tokens_within",
            (F.col("tokens_within") + F.col("length") * (F.col("n_all") - F.col("within"))).alias("tokens_truncated"),
            (F.col("within") / F.col("n_all")).alias("share_within"),
        )
    )


def token_length_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each encoded length in `documents`, with the totals and the
    quantile that hold if this length were the context limit."""
    return with_running_sums(length_histogram(read(spark, folder, "documents"), vocabulary_file()))
