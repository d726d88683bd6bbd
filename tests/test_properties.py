"""Properties over generated lot tables: results do not depend on row order
or partitioning, the pack equals the single reports, summing the detail
extract again gives the garden sums, ranks are dense, and printed figures read
back to the same numbers."""

from __future__ import annotations

import math
from dataclasses import replace
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from saleboard.functions.numbers import display_number, parse_cleaned
from saleboard.functions.rounding import round2
from saleboard.operators import lots as lotops
from saleboard.operators import seasonal
from saleboard.operators.segments import tag_spec_rows
from saleboard.plans import reports
from saleboard.spec import AS_BLF, CA_TP
from tests.conftest import lot, lots_frame

GARDENS = ["ALDER", "BIRCH", "Birch", "BIRCH ", None]
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@st.composite
def lot_tables(draw):
    n = draw(st.integers(min_value=0, max_value=40))
    rows = []
    for i in range(n):
        season = draw(st.sampled_from([2024, 2025, 2023]))
        fy = draw(st.sampled_from([f"{season}-{(season + 1) % 100:02d}", f"{season - 1}-00", None, "FY25-26"]))
        weight = draw(st.one_of(st.none(), st.integers(min_value=-50, max_value=30000).map(Decimal)))
        value = draw(st.one_of(st.none(), st.integers(min_value=-5000, max_value=9_000_000).map(Decimal)))
        rows.append(
            lot(
                lot_id=draw(st.integers(min_value=1, max_value=10)),
                fin_year=fy,
                season=season,
                sale_no=draw(st.sampled_from([0, 1, 13, 14, 17, 21, 22, 53, None])),
                centre=draw(st.sampled_from(["KOL", "GUW", "SIL", None])),
                area=draw(st.sampled_from(["AS", "CA", "AS ", None])),
                category="CTC",
                est_blf=draw(st.sampled_from(["BLF", "EST"])),
                garden=draw(st.sampled_from(GARDENS)),
                buyer=draw(st.sampled_from(["B1", "B2", None])),
                total_weight=weight,
                value=value,
            )
        )
    return rows


def _rows(df):
    return sorted(df.collect(), key=repr)


@SETTINGS
@given(lot_tables())
def test_order_and_partitioning_do_not_matter(spark, rows):
    df = lots_frame(spark, rows)
    base = _rows(reports.league_table(df, AS_BLF))
    assert _rows(reports.league_table(lots_frame(spark, list(reversed(rows))).repartition(3), AS_BLF)) == base


@SETTINGS
@given(lot_tables())
def test_pack_equals_single_reports(spark, rows):
    df = lots_frame(spark, rows)
    specs = [AS_BLF, CA_TP, replace(AS_BLF, spec_id=9, report_name="WIDE", areas=("AS", "CA"))]
    pack = reports.report_pack(df, specs).drop("report_order")
    singles = None
    for s in specs:
        one = reports.league_table(df, s)
        singles = one if singles is None else singles.unionByName(one)
    assert _rows(pack) == _rows(singles)


@SETTINGS
@given(lot_tables())
def test_summing_the_extract_again_gives_garden_sums(spark, rows):
    df = lots_frame(spark, rows)
    tagged = tag_spec_rows(df, [AS_BLF])
    extract = lotops.detail_extract(tagged).filter(F.col("garden").isNotNull())
    again = extract.groupBy("season", "garden").agg(
        F.sum(F.coalesce("sold_qty", F.lit(0))).alias("qty"), F.sum("total_value").alias("value")
    )
    direct = seasonal.garden_summary(tagged).select("season", "garden", "qty", "value")
    assert _rows(again.select("season", "garden", "qty", "value")) == _rows(direct)


@SETTINGS
@given(lot_tables())
def test_ranks_are_dense_before_dropping(spark, rows):
    df = lots_frame(spark, rows)
    ranked = seasonal.price_rank(seasonal.weighted_price(seasonal.garden_summary(tag_spec_rows(df, [AS_BLF]))))
    by_season = {}
    for r in ranked.collect():
        if r.eligible:
            by_season.setdefault(r.season, set()).add(r["rank"])
        else:
            assert r["rank"] is None
    for ranks in by_season.values():
        assert ranks == set(range(1, len(ranks) + 1))


@SETTINGS
@given(st.lists(st.floats(min_value=-1e9, max_value=1e9, allow_nan=False), max_size=30))
def test_printed_figures_read_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double").select(round2("x").alias("x"))
    back = df.select("x", parse_cleaned(display_number("x"), signed=True).alias("y")).collect()
    assert all(r.x == r.y for r in back)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def _price(value, qty):
    return None if qty == 0 else float(value) / float(qty) + 0.0


@SETTINGS
@given(lot_tables())
def test_top_buyer_matches_brute_force(spark, rows):
    tagged = tag_spec_rows(lots_frame(spark, rows), [AS_BLF])
    sums = {}
    for r in tagged.select("is_cur", "garden", "buyer", "total_weight").collect():
        if r.garden is None or r.buyer is None:
            continue
        per_buyer = sums.setdefault((r.garden, "cur" if r.is_cur else "prev"), {})
        per_buyer[r.buyer] = per_buyer.get(r.buyer, Decimal(0)) + (r.total_weight or Decimal(0))
    expected = {}
    for (garden, side), per_buyer in sums.items():
        buyer, qty = min(per_buyer.items(), key=lambda kv: (-kv[1], kv[0]))
        expected.setdefault(garden, {})[side] = (buyer, qty, _price(qty, sum(per_buyer.values())))
    got = {r.garden: r for r in seasonal.garden_top_buyer(tagged).collect()}
    assert set(got) == set(expected)
    for garden, r in got.items():
        for side in ("cur", "prev"):
            buyer, qty, share = expected[garden].get(side, (None, None, None))
            assert getattr(r, f"{side}_top_buyer") == buyer
            assert getattr(r, f"{side}_top_qty") == qty
            assert _close(getattr(r, f"{side}_top_share"), share)


@SETTINGS
@given(lot_tables())
def test_centre_price_gap_matches_brute_force(spark, rows):
    tagged = tag_spec_rows(lots_frame(spark, rows), [AS_BLF])
    sums = {}
    for r in tagged.select("season", "garden", "centre", "total_weight", "value").collect():
        if r.garden is None or r.centre is None:
            continue
        q, v = sums.get((r.season, r.garden, r.centre), (Decimal(0), Decimal(0)))
        sums[(r.season, r.garden, r.centre)] = (q + (r.total_weight or 0), v + (r.value or 0))
    priced = {}
    for (season, garden, centre), (q, v) in sums.items():
        p = _price(v, q)
        if p is not None:
            priced.setdefault((season, garden), []).append((p, centre))
    expected = {}
    for key, centres in priced.items():
        if len(centres) >= 2:
            best = min(centres, key=lambda pc: (-pc[0], pc[1]))
            worst = min(centres)
            expected[key] = (len(centres), best[1], best[0], worst[1], worst[0])
    got = {(r.season, r.garden): r for r in seasonal.centre_price_gap(tagged).collect()}
    assert set(got) == set(expected)
    for key, r in got.items():
        n, best_c, best_p, worst_c, worst_p = expected[key]
        assert (r.centres, r.best_centre, r.worst_centre) == (n, best_c, worst_c)
        assert _close(r.best_price, best_p) and _close(r.worst_price, worst_p)
        assert _close(r.price_gap, best_p - worst_p)
