"""Numbers, ranks and unique names for tables of any size.

A window over a whole table or report sorts it in one task. Here rows are dealt
to ranges of the sort key instead, numbered or ranked within each range, and
moved up by what the ranges before it hold. Only one row for each range and key
is ever brought together.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saleboard.sinks.store import ensure_checkpoint_dir
from saleboard.spec import unique_report_names


def _in_ranges(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """The rows with the `_range` they lie in: earlier ranges hold earlier rows,
    and rows that are equal in `order` share one. Ranges depend on a sample, so
    they are fixed by a checkpoint."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)


def _moved_up(placed: DataFrame, keys: list[str], held: dict[str, Column]) -> DataFrame:
    """The rows with what earlier ranges hold of the same keys, by column name."""
    sizes = placed.groupBy(*keys, "_range").agg(*[c.alias(name) for name, c in held.items()])
    earlier = Window.partitionBy(*(keys or [F.lit(0)])).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_range", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(name) for name in held])
    same = (F.col("p._range") == F.col("o._range"))
    for key in keys:
        same &= F.col(f"p.{key}").eqNullSafe(F.col(f"o.{key}"))
    return placed.alias("p").join(offsets.alias("o"), same).select("p.*", *held)


def numbered(df: DataFrame, name: str, order: list[Column | str], keys: list[str] = []) -> DataFrame:
    """The rows with their place in `order`, from 1, as column `name`: among all
    rows, or among those with the same `keys`."""
    placed = _moved_up(_in_ranges(df, [*keys, *order]), keys, {"_before": F.count(F.lit(1))})
    within = F.row_number().over(Window.partitionBy("_range", *keys).orderBy(*order))
    return placed.withColumn(name, (F.col("_before") + within).cast("long")).drop("_range", "_before")


def dense_ranks(df: DataFrame, name: str, keys: list[str], eligible: str, price: str) -> DataFrame:
    """The rows with the dense rank of `price`, highest first, among the rows of
    the same keys where `eligible` holds; null elsewhere."""
    shown = F.when(F.col(eligible), F.col(price))
    placed = _in_ranges(df.withColumn("_price", shown), [*keys, F.desc_nulls_last("_price")])
    placed = _moved_up(placed, keys, {"_before": F.count_distinct("_price")})
    within = F.dense_rank().over(Window.partitionBy("_range", *keys).orderBy(F.desc_nulls_last("_price")))
    rank = F.when(F.col("_price").isNotNull(), F.col("_before") + within)
    return placed.withColumn(name, rank.cast("long")).drop("_range", "_before", "_price")


def sums_before(df: DataFrame, order: list[Column | str], keys: list[str], columns: dict[str, str]) -> DataFrame:
    """The rows with the sum of each column over the earlier rows of the same
    keys; `columns` maps the new names to the columns."""
    placed = _moved_up(_in_ranges(df, [*keys, *order]), keys, {f"_{new}": F.sum(c) for new, c in columns.items()})
    earlier = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = {new: F.col(f"_{new}") + F.coalesce(F.sum(c).over(earlier), F.lit(0)) for new, c in columns.items()}
    return placed.withColumns(sums).drop("_range", *[f"_{new}" for new in columns])


def unique_names(definitions: DataFrame, key: str, name: str = "report_name") -> DataFrame:
    """(key, report): each definition's name, made unique in the order of `key`
    (see `spec.unique_report_names`). Names can only clash if they are equal
    without their trailing '_copy', so each such group is named on its own."""
    kind = definitions.schema[key].dataType.simpleString()

    def named(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(key)
        return pd.DataFrame({key: rows[key], "report": unique_report_names(rows[name].tolist())})

    stem = F.regexp_replace(name, f"({re.escape('_copy')})+$", "")
    return definitions.select(key, name).groupBy(stem).applyInPandas(named, f"{key} {kind}, report string")
