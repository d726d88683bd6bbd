"""Reports as finished sheets: title, header lines, column labels and figures.

A sheet has nine text columns, a to i. Each is stored as one CSV file, whose rows
stand in sheet order and whose cells read back unchanged:

    sheets/report=<name>/part-....csv
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleboard.functions.numbers import display_integer, whole_number_text
from saleboard.operators.display import RANKS, THREES_FIGURES
from saleboard.operators.header import header_lines
from saleboard.plans import reports
from saleboard.schema import LEAGUE_FIGURES
from saleboard.sinks.store import ensure_checkpoint_dir
from saleboard.sources.local import small_frame
from saleboard.spec import ReportSpec, runnable

CELLS = list("abcdefghi")
LABELS = ["Garden", *["Sold Qty", "Avg Price", "Rank"] * 2, "Diff Qty", "Diff Price"]
FIRST_FIGURES = 13  # the row of the first garden
# How the cells of a sheet are written and read: every cell in quotes, blanks kept.
CSV = {"quoteAll": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": "", "multiLine": "true"}


def season_label(season: int) -> str:
    return f"{season}-{(season + 1) % 100:02d}"


def sheet_rows(lots: DataFrame, specs: list[ReportSpec]) -> DataFrame:
    """(report_order, report, sheet_row, a..i) of every report that has rows, from
    one pass over the lots."""
    spark, able = lots.sparkSession, runnable(specs)[0]
    ensure_checkpoint_dir(spark)
    pivot = reports.pack_pivot(lots, able).checkpoint(eager=True)
    pack = reports.pack_from_pivot(pivot, specs)

    def cell(name: str):
        if name in RANKS:
            return display_integer(name)
        return F.coalesce(whole_number_text(name, "threes" if name in THREES_FIGURES else "lakh"), F.lit(""))

    row = (F.col("position") + FIRST_FIGURES - 1).cast("int").alias("sheet_row")
    figures = pack.select("report_order", "report", row, F.col("garden").alias("a"), *[cell(c).alias(x) for c, x in zip(LEAGUE_FIGURES, CELLS[1:])])

    names = F.broadcast(reports.spec_info(spark, specs)).select("spec_id", "report", "report_order")
    labels = [(s.spec_id, 11, "Season", season_label(s.cur_season), "", "", season_label(s.prev_season), "", "", "Difference", "") for s in able]
    labels += [(s.spec_id, 12, *LABELS) for s in able]
    labels = small_frame(spark, labels, f"spec_id int, sheet_row int, {', '.join(f'{c} string' for c in CELLS)}").join(names, "spec_id").drop("spec_id")
    lines = header_lines(reports.header_from_specs_pivot(pivot, specs, able)).join(names.drop("spec_id"), "report")
    title = names.select("report_order", "report", F.lit(1).alias("sheet_row"), F.col("report").alias("a"))
    top = title.unionByName(lines.select("report_order", "report", (F.col("line_no") + 1).alias("sheet_row"), F.col("text").alias("a")))
    top = top.withColumns({c: F.lit("") for c in CELLS[1:]}).unionByName(labels).join(pack.select("report").distinct(), "report", "left_semi")
    return top.unionByName(figures).select("report_order", "report", "sheet_row", *CELLS)


def write_sheets(rows: DataFrame, path: str) -> None:
    """One file for each sheet; sheets that are not among the rows stay as they are."""
    placed = rows.repartition("report").sortWithinPartitions("report", "sheet_row").select("report", *CELLS)
    placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV).partitionBy("report").csv(path)
