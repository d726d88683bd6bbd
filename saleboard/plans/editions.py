"""Every weekly edition of the standard pack, as it stood when it was issued.

The edition "up to sale N" holds the sales from the season's first up to N, from
lots loaded by its issue date. Editions overlap almost wholly, so no lot row is
copied for each: a row is given the first edition that includes it, rows are
summed once by edition and garden, and running sums over the editions give the
figures of each. This needs later editions to be issued later; sales that are
out of that order form a series of their own.

Editions are stored under their season and last sale, and each run replaces only
those that it produced.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleboard.functions.seasons import sale_sequence_of
from saleboard.operators.league import SEASON_SIDES, league_from_pivot, season_sums
from saleboard.operators.segments import tag_spec_rows
from saleboard.schema import PACK_SCHEMA
from saleboard.sinks.store import ensure_checkpoint_dir, read_stored, replace_partition, table_exists, write_partitions
from saleboard.sources.local import small_frame
from saleboard.spec import PRESETS, ReportSpec

FIRST_SALE = 14
ISSUED_AFTER = 7  # days after the last auction of the sale
EPOCH = date(1970, 1, 1)

EDITION_SCHEMA = T.StructType(
    [
        T.StructField("season", T.IntegerType()),
        T.StructField("upto_sale", T.IntegerType()),
        T.StructField("issue_date", T.DateType()),
        *PACK_SCHEMA.fields,
    ]
)


@dataclass(frozen=True)
class Edition:
    upto_sale: int
    issue_date: date

    @property
    def upto_seq(self) -> int:
        return sale_sequence_of(self.upto_sale)

    @property
    def day(self) -> int:
        return (self.issue_date - EPOCH).days


def editions_of(calendar: DataFrame, season: int) -> list[Edition]:
    """One edition for each sale number of the season in the calendar."""
    sales = calendar.filter(F.col("season") == season).groupBy("sale_no").agg(F.max("sale_date").alias("last"))
    return [Edition(r["sale_no"], r["last"] + timedelta(days=ISSUED_AFTER)) for r in sales.collect()]


def series_of(editions: list[Edition]) -> list[list[Edition]]:
    """The editions in season order, split so that issue dates rise in each part."""
    series: list[list[Edition]] = []
    for edition in sorted(editions, key=lambda e: (e.upto_seq, e.issue_date)):
        home = next((s for s in series if s[-1].issue_date <= edition.issue_date), None)
        if home is None:
            series.append(home := [])
        home.append(edition)
    return series


def _first_edition(series: list[Edition]) -> Column:
    """The place in the series of the first edition that includes a lot row, by
    its sale and by the UTC day it was loaded; null if none does."""
    count = len(series)

    def first(values: range, of) -> Column:
        return F.array(*[F.lit(next((k for k in range(count) if of(series[k]) >= v), None)).cast("int") for v in values])

    sales = range(sale_sequence_of(FIRST_SALE), series[-1].upto_seq + 1)
    days = range(series[0].day, series[-1].day + 1)
    day = F.floor(F.unix_seconds("loaded_at") / 86400)
    by_sale = F.get(first(sales, lambda e: e.upto_seq), F.col("sale_seq") - sales[0])
    by_day = F.get(first(days, lambda e: e.day), F.greatest(day - days[0], F.lit(0)).cast("int"))
    return F.when(by_sale.isNotNull() & by_day.isNotNull(), F.greatest(by_sale, by_day))


def _series_rows(lots: DataFrame, specs: list[ReportSpec], series: list[Edition]) -> DataFrame:
    last = series[-1]
    end = datetime.combine(last.issue_date + timedelta(days=1), datetime.min.time(), timezone.utc)
    specs = [replace(s, from_sale=FIRST_SALE, to_sale=last.upto_sale) for s in specs]
    tagged = tag_spec_rows(lots.filter(F.col("loaded_at") < F.lit(end)), specs).withColumn("edition", _first_edition(series))
    sums = tagged.filter(F.col("garden").isNotNull() & F.col("edition").isNotNull()).groupBy("spec_id", "cutoff", "garden", "edition").agg(*season_sums())

    by_edition = Window.partitionBy("spec_id", "garden").orderBy("edition")
    figures = [f"{side}_{m}" for side in SEASON_SIDES for m in ("qty", "value", "lots")]
    until = F.coalesce(F.lead("edition").over(by_edition) - 1, F.lit(len(series) - 1))
    running = sums.select("spec_id", "cutoff", "garden", "edition", until.alias("until"), *[F.sum(c).over(by_edition).alias(c) for c in figures])
    # Sums stand until the next edition that brings new rows.
    running = running.withColumn("edition", F.explode(F.sequence("edition", "until"))).drop("until")
    league = league_from_pivot(running, ["edition", "spec_id"])
    issues = [(k, e.upto_sale, e.issue_date) for k, e in enumerate(series)]
    return league.join(F.broadcast(small_frame(lots.sparkSession, issues, "edition int, upto_sale int, issue_date date")), "edition")


def editions(
    lots: DataFrame, calendar: DataFrame, season: int, only: list[int] | None = None, presets: tuple[ReportSpec, ...] = PRESETS
) -> DataFrame:
    """The editions of a season, or those up to the sales in `only`."""
    spark = lots.sparkSession
    wanted = [e for e in editions_of(calendar, season) if only is None or e.upto_sale in only]
    wanted = [e for e in wanted if e.upto_seq >= FIRST_SALE]
    specs = [replace(s, cur_season=season, prev_season=season - 1) for s in presets]
    names = F.broadcast(small_frame(spark, [(s.spec_id, s.report_name, k + 1) for k, s in enumerate(specs)], "spec_id int, report string, report_order int"))
    out = small_frame(spark, [], EDITION_SCHEMA)
    for series in series_of(wanted):
        rows = _series_rows(lots, specs, series).join(names, "spec_id").withColumn("season", F.lit(season))
        out = out.unionByName(rows.select(*[f.name for f in EDITION_SCHEMA.fields]))
    return out


def store_editions(lots: DataFrame, calendar: DataFrame, season: int, store: str, only: list[int] | None = None) -> DataFrame:
    """Produce and store the editions; returns the stored rows of those produced.
    An edition that has lost all its rows is emptied."""
    spark, path = lots.sparkSession, f"{store}/editions"
    ensure_checkpoint_dir(spark)
    rows = editions(lots, calendar, season, only).checkpoint(eager=True)
    write_partitions(rows, path, ["season", "upto_sale"])
    produced = [e.upto_sale for e in editions_of(calendar, season) if only is None or e.upto_sale in only]
    if not table_exists(spark, path):
        return rows

    def stored() -> DataFrame:
        return read_stored(spark, path, EDITION_SCHEMA).filter((F.col("season") == season) & F.col("upto_sale").isin(produced))

    filled = {r[0] for r in rows.select("upto_sale").distinct().collect()}
    for sale in {r[0] for r in stored().select("upto_sale").distinct().collect()} - filled:
        replace_partition(rows.limit(0), path, EDITION_SCHEMA, {"season": season, "upto_sale": sale})
    return stored()
