"""Reader-facing text of league tables.

`display_rows` prints every figure of a league table: quantities, prices and
differences as shortest decimal text with thousands separators, ranks as plain
integers, nulls as empty text. `whole_number_rows` prints whole numbers
instead: lakh grouping for quantities and prices, groups of three for the
differences. Both are projections; the numeric rows are left as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.functions.numbers import display_integer, display_number, whole_number_text

MEASURES = ("cur_qty", "cur_price", "prev_qty", "prev_price", "diff_qty", "diff_price")
RANKS = ("cur_rank", "prev_rank")

DISPLAY_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("report_order", T.IntegerType()),
        T.StructField("position", T.LongType()),
        T.StructField("row_kind", T.StringType()),
        T.StructField("garden", T.StringType()),
    ]
    + [
        T.StructField(c, T.StringType())
        for c in ("cur_qty", "cur_price", "cur_rank", "prev_qty", "prev_price", "prev_rank", "diff_qty", "diff_price")
    ]
)


def display_rows(league: DataFrame, entity: str = "garden") -> DataFrame:
    """Text of a league table with `report_order` (a pack, or one report)."""
    order = F.col("report_order") if "report_order" in league.columns else F.lit(1)
    figures = {c: display_number(c) for c in MEASURES}
    figures.update({c: display_integer(c) for c in RANKS})
    return league.select(
        "report",
        order.cast("int").alias("report_order"),
        "position",
        "row_kind",
        entity,
        *[
            figures[c].alias(c)
            for c in ("cur_qty", "cur_price", "cur_rank", "prev_qty", "prev_price", "prev_rank", "diff_qty", "diff_price")
        ],
    )


LAKH_FIGURES = ("cur_qty", "cur_price", "prev_qty", "prev_price")
THREES_FIGURES = ("diff_qty", "diff_price")


def whole_number_rows(league: DataFrame, entity: str = "garden") -> DataFrame:
    return league.select(
        "report",
        "row_kind",
        entity,
        *[whole_number_text(c, "lakh").alias(c) for c in LAKH_FIGURES],
        *[whole_number_text(c, "threes").alias(c) for c in THREES_FIGURES],
    )
