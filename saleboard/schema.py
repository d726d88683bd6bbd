"""Declared schemas of the input tables and of the report outputs.

Every input is read with one of these schemas instead of an inferred one, so a
feed with a missing or mistyped column fails on read, by name, rather than
half-way through a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

QTY = T.DecimalType(18, 3)
VALUE = T.DecimalType(18, 2)
# Sums of the measures: Spark widens a decimal sum by ten digits.
QTY_SUM = T.DecimalType(28, 3)
VALUE_SUM = T.DecimalType(28, 2)

LOT_SCHEMA = T.StructType(
    [
        T.StructField("lot_id", T.LongType()),
        T.StructField("lot_no", T.StringType()),
        T.StructField("fin_year", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("sale_no", T.IntegerType()),
        T.StructField("centre", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("est_blf", T.StringType()),
        T.StructField("garden", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("buyer_group", T.StringType()),
        T.StructField("broker_code", T.StringType()),
        T.StructField("seller_group", T.StringType()),
        T.StructField("sub_category", T.StringType()),
        T.StructField("tea_type", T.StringType()),
        T.StructField("sub_tea_type", T.StringType()),
        T.StructField("total_weight", QTY),
        T.StructField("value", VALUE),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
LOT_COLUMNS = [f.name for f in LOT_SCHEMA.fields]

# The thirteen descriptive text columns of a lot, in extract order.
TEXT_DIMENSIONS = [
    "centre",
    "garden",
    "grade",
    "buyer",
    "buyer_group",
    "broker_code",
    "seller_group",
    "category",
    "sub_category",
    "tea_type",
    "sub_tea_type",
    "area",
    "est_blf",
]

SPEC_SCHEMA = T.StructType(
    [
        T.StructField("spec_id", T.IntegerType()),
        T.StructField("report_name", T.StringType()),
        T.StructField("areas", T.ArrayType(T.StringType())),
        T.StructField("centres", T.ArrayType(T.StringType())),
        T.StructField("categories", T.ArrayType(T.StringType())),
        T.StructField("est_blf", T.ArrayType(T.StringType())),
        T.StructField("cur_season", T.IntegerType()),
        T.StructField("prev_season", T.IntegerType()),
        T.StructField("from_sale", T.IntegerType()),
        T.StructField("to_sale", T.IntegerType()),
        T.StructField("cutoff", QTY),
        T.StructField("cutoff_label", T.StringType()),
    ]
)

# Definitions that readers asked for: a request_id in place of the spec_id.
REQUEST_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), *SPEC_SCHEMA.fields[1:]])

CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("centre", T.StringType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("sale_no", T.IntegerType()),
        T.StructField("sale_date", T.DateType()),
    ]
)

CELL_SCHEMA = T.StructType(
    [
        T.StructField("cell_id", T.LongType()),
        T.StructField("report_name", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("column_label", T.StringType()),
        T.StructField("cell_text", T.StringType()),
    ]
)

# Figures of a league table, after the entity column.
LEAGUE_FIGURES = [
    "cur_qty",
    "cur_price",
    "cur_rank",
    "prev_qty",
    "prev_price",
    "prev_rank",
    "diff_qty",
    "diff_price",
]


def league_schema(entity: str = "garden", with_order: bool = False) -> T.StructType:
    """Schema of a stored league table (one report, or a pack when `with_order`)."""
    fields = []
    if with_order:
        fields.append(T.StructField("report_order", T.IntegerType()))
    fields += [
        T.StructField("report", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField(entity, T.StringType()),
        T.StructField("cur_qty", T.DoubleType()),
        T.StructField("cur_price", T.DoubleType()),
        T.StructField("cur_rank", T.LongType()),
        T.StructField("prev_qty", T.DoubleType()),
        T.StructField("prev_price", T.DoubleType()),
        T.StructField("prev_rank", T.LongType()),
        T.StructField("diff_qty", T.DoubleType()),
        T.StructField("diff_price", T.DoubleType()),
    ]
    return T.StructType(fields)


PACK_SCHEMA = league_schema(with_order=True)

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("areas", T.StringType()),
        T.StructField("est_blf", T.StringType()),
        T.StructField("centres", T.StringType()),
        T.StructField("categories", T.StringType()),
        T.StructField("cur_season", T.IntegerType()),
        T.StructField("cur_fin_year", T.StringType()),
        T.StructField("prev_season", T.IntegerType()),
        T.StructField("prev_fin_year", T.StringType()),
        T.StructField("from_sale", T.IntegerType()),
        T.StructField("to_sale", T.IntegerType()),
        T.StructField("cutoff_label", T.StringType()),
    ]
)

HEADER_LINE_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("report_order", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("seasons_present", T.IntegerType()),
    ]
)
