"""League tables over other report keys: as of a load moment, between two
load moments, and for every market segment in the feed.

The league operator is keyed by any set of columns, so each of these is the
ordinary plan with a different key: (moment) for restatements, (area,
category, est_blf) for segments. Several keys are computed in one pass.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleboard.functions.seasons import sale_sequence_of, sale_window_on_sale_no
from saleboard.functions.rounding import round2
from saleboard.operators.league import TOTAL_LABEL, is_inactive, league_table, season_sums, with_prices, with_ranks
from saleboard.operators.quality import DEFAULT_LAG_DAYS, with_calendar
from saleboard.operators.segments import fiscal_agrees, tag_spec_rows, with_sale_fields
from saleboard.schema import QTY, league_schema
from saleboard.spec import ReportSpec, require_valid


def _ts(value: str | datetime):
    """A load moment; text without a zone is UTC, as load times are."""
    moment = datetime.fromisoformat(value) if isinstance(value, str) else value
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc))


def loaded_by(lots: DataFrame, moment: str | datetime) -> DataFrame:
    """The lot rows that had reached the feed at a moment."""
    return lots.filter(F.col("loaded_at") <= _ts(moment))


def as_of_league_table(lots: DataFrame, spec: ReportSpec, as_of: str | datetime) -> DataFrame:
    """The report as it stood at `as_of`: only lot rows loaded by then count."""
    require_valid([spec])
    loaded = loaded_by(lots, as_of)
    league = league_table(tag_spec_rows(loaded, [spec]), ["spec_id"])
    return league.select(F.lit(spec.report_name).alias("report"), *[f.name for f in league_schema().fields][1:])


def restatement_diff(lots: DataFrame, spec: ReportSpec, t1: str | datetime, t2: str | datetime) -> DataFrame:
    """Rows of the report whose current-season quantity, price or rank differ
    between load moments t1 < t2.

    Both moments come from one pass: a row loaded by t1 counts for both, a row
    loaded between t1 and t2 for t2 only, and the league is keyed by moment."""
    require_valid([spec])
    loaded = lots.filter(F.col("loaded_at") <= _ts(t2))
    moments = F.when(F.col("loaded_at") <= _ts(t1), F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(2)))
    tagged = tag_spec_rows(loaded, [spec]).withColumn("moment", F.explode(moments))
    league = league_table(tagged, ["spec_id", "moment"])
    is_total = F.col("row_kind") == "total"

    def at(moment: int, col: str):
        return F.max(F.when(F.col("moment") == moment, F.col(col)))

    both = league.groupBy(is_total.alias("is_total"), "garden").agg(
        at(1, "row_kind").alias("kind_t1"),
        at(2, "row_kind").alias("kind_t2"),
        at(1, "cur_qty").alias("qty_t1"),
        at(2, "cur_qty").alias("qty_t2"),
        at(1, "cur_price").alias("price_t1"),
        at(2, "cur_price").alias("price_t2"),
        at(1, "cur_rank").alias("rank_t1"),
        at(2, "cur_rank").alias("rank_t2"),
    )
    same = (
        F.col("qty_t1").eqNullSafe(F.col("qty_t2"))
        & F.col("price_t1").eqNullSafe(F.col("price_t2"))
        & F.col("rank_t1").eqNullSafe(F.col("rank_t2"))
    )
    present_t2 = F.col("kind_t2").isNotNull()
    return both.filter(~same).select(
        F.lit(spec.report_name).alias("report"),
        F.when(present_t2, F.col("kind_t2")).otherwise(F.col("kind_t1")).alias("row_kind"),
        "garden",
        "qty_t1",
        "qty_t2",
        "price_t1",
        "price_t2",
        "rank_t1",
        "rank_t2",
    )


def late_restatement_impact(
    lots: DataFrame, calendar: DataFrame, specs: list[ReportSpec], lag_days: int = DEFAULT_LAG_DAYS
) -> DataFrame:
    """What rows delivered late changed in each report's current season.

    A lot row is late when it was loaded more than `lag_days` days (UTC dates)
    after its auction's date in the calendar; rows of auctions missing from
    the calendar count as on time. Two views of every report come out of one
    pass: 'on_time' (late rows left out) and 'final' (all rows). A late row
    is tagged for the final view only, any other row for both; gardens are
    summed and ranked per (spec_id, view) with the league's own steps, and
    the late-row counts ride along in the same per-garden rows, so the lot
    rows are scanned and shuffled once.

    One row per report definition with a garden row: late_rows and late_qty
    (current-season rows with a garden that came late, and their quantity
    with nulls as 0), late_gardens (gardens with such a row) and
    ranks_changed (gardens whose current rank in the table differs between
    the views, counting a rank that appears or disappears).
    """
    require_valid(specs)
    tagged = with_calendar(tag_spec_rows(lots, specs), calendar)
    late = F.coalesce(F.col("delay_days") > F.lit(lag_days), F.lit(False))
    views = F.when(late, F.array(F.lit("final"))).otherwise(F.array(F.lit("on_time"), F.lit("final")))
    rows = tagged.filter(F.col("garden").isNotNull()).withColumn("late", late).withColumn("view", F.explode(views))
    counted = F.col("late") & F.col("is_cur") & (F.col("view") == "final")
    keys = ["spec_id", "view"]
    pivot = rows.groupBy(*keys, "cutoff", "garden").agg(
        *season_sums(),
        F.count(F.when(counted, F.lit(1))).alias("late_rows"),
        F.sum(F.when(counted, F.coalesce(F.col("total_weight"), F.lit(0).cast(QTY)))).alias("late_qty"),
    )
    ranked = with_ranks(with_prices(pivot), keys)
    shown_rank = F.when(~is_inactive(round2("cur_qty"), round2("prev_qty")), F.col("cur_rank"))

    def rank_in(view: str):
        return F.max(F.when(F.col("view") == view, shown_rank))

    per_garden = ranked.groupBy("spec_id", "garden").agg(
        rank_in("on_time").alias("rank_on_time"),
        rank_in("final").alias("rank_final"),
        F.sum("late_rows").alias("late_rows"),
        F.sum("late_qty").alias("late_qty"),
    )
    changed = ~F.col("rank_on_time").eqNullSafe(F.col("rank_final"))
    per_spec = per_garden.groupBy("spec_id").agg(
        F.sum("late_rows").alias("late_rows"),
        F.sum("late_qty").alias("late_qty"),
        F.count(F.when(F.col("late_rows") > 0, F.lit(1))).alias("late_gardens"),
        F.count(F.when(changed, F.lit(1))).alias("ranks_changed"),
    )
    return per_spec.select(
        "spec_id",
        "late_rows",
        F.coalesce(round2("late_qty"), F.lit(0.0)).alias("late_qty"),
        "late_gardens",
        "ranks_changed",
    )


SEGMENT_KEYS = ["area", "category", "est_blf"]


def all_segments_league(
    lots: DataFrame,
    cur_season: int = 2025,
    prev_season: int = 2024,
    from_sale: int = 14,
    to_sale: int = 21,
    cutoff: str = "10000",
) -> DataFrame:
    """League tables of every (area, category, est_blf) present, any centre,
    in one pass keyed by the segment."""
    rows = lots.filter(
        F.col("area").isNotNull()
        & F.col("category").isNotNull()
        & F.col("est_blf").isNotNull()
        & F.col("season").isin(cur_season, prev_season)
        & sale_window_on_sale_no("sale_no", from_sale, to_sale)
    )
    rows = with_sale_fields(rows).filter(fiscal_agrees())
    rows = rows.filter(F.col("sale_seq").between(sale_sequence_of(from_sale), sale_sequence_of(to_sale)))
    tagged = rows.withColumns(
        {"cutoff": F.lit(cutoff).cast(QTY), "is_cur": F.col("season") == F.lit(cur_season)}
    )
    league = league_table(tagged, SEGMENT_KEYS)
    return league.select(
        *SEGMENT_KEYS,
        F.concat_ws(" ", *SEGMENT_KEYS).alias("report"),
        *[f.name for f in league_schema().fields][1:],
    )


__all__ = [
    "TOTAL_LABEL",
    "all_segments_league",
    "as_of_league_table",
    "late_restatement_impact",
    "restatement_diff",
]
