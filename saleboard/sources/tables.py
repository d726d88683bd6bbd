"""Readers for the input tables, each with a declared schema.

The schema of every file is checked against the declared one before any row is read: a
missing column, or one whose stored type cannot be read as the declared type,
fails the read with the column's name. Extra columns are ignored. Rows are then
read with the declared schema, so Spark prunes columns and pushes filters into
the Parquet scan as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from saleboard.schema import CALENDAR_SCHEMA, CELL_SCHEMA, LOT_SCHEMA, REQUEST_SCHEMA, SPEC_SCHEMA
from saleboard.sources.footers import distinct_schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with an unusable type."""


_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _readable_as(stored: T.DataType, declared: T.DataType) -> bool:
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_WIDTH and type(declared) in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[type(stored)] <= _INTEGRAL_WIDTH[type(declared)]
    if isinstance(stored, T.DecimalType) and isinstance(declared, T.DecimalType):
        return stored.scale == declared.scale and stored.precision <= declared.precision
    if isinstance(declared, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    if isinstance(stored, T.ArrayType) and isinstance(declared, T.ArrayType):
        return _readable_as(stored.elementType, declared.elementType)
    return False


def schema_problems(stored: T.StructType, declared: T.StructType) -> list[str]:
    """'missing:NAME' for each declared column that is absent, 'type:NAME' for
    each of an unusable type, sorted."""
    by_name = {f.name: f.dataType for f in stored.fields}
    lacking = [f"missing:{f.name}" for f in declared.fields if f.name not in by_name]
    mistyped = [f"type:{f.name}" for f in declared.fields if f.name in by_name and not _readable_as(by_name[f.name], f.dataType)]
    return sorted(lacking + mistyped)


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    by_name = {f.name: f for f in stored.fields}
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        if not _readable_as(got.dataType, field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is stored as {got.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def file_schemas(spark: SparkSession, path: str, table: str) -> list[tuple[str, T.StructType]]:
    """The different schemas of a table's files, with what has them. Spark takes
    one file's schema for the whole table, and would read a column that another
    file lacks as nulls. The footers of all files are read by one job."""
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    if len(files) < 2:
        return [(table, whole.schema)]
    found = distinct_schemas(spark, files)
    # Columns that are part of the folders' names belong to every file.
    stored = {f.name for _, schema in found for f in schema.fields}
    folders = [f for f in whole.schema.fields if f.name not in stored]
    return [(f"{table} ({file})", T.StructType([*schema.fields, *folders])) for file, schema in found]


def read_declared(spark: SparkSession, path: str, schema: T.StructType, table: str) -> DataFrame:
    """Read a Parquet table with a declared schema after checking the stored one."""
    named = file_schemas(spark, path, table)
    for name, stored in named:
        check_schema(stored, schema, name)
    found = [stored for _, stored in named]
    exact = all({f.name: f.dataType for f in x.fields}[d.name] == d.dataType for x in found for d in schema.fields)
    if exact:
        return spark.read.schema(schema).parquet(path)
    # Narrower stored types are read as stored and widened by a projection.
    raw = spark.read.parquet(path)
    return raw.select(*[raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_lots(spark: SparkSession, path: str) -> DataFrame:
    """The auction lot feed, 21 typed columns, every row as delivered."""
    return read_declared(spark, path, LOT_SCHEMA, "auction_lots")


def read_specs(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, SPEC_SCHEMA, "report_specs")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, REQUEST_SCHEMA, "report_requests")


def read_calendar(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CALENDAR_SCHEMA, "sale_calendar")


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, CELL_SCHEMA, "published_cells")


def table_path(folder: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"
