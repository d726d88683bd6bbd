"""Jobs without an exact statement: approximate quantiles and distinct counts
against brute force, and the streaming jobs against their batch results,
including a restart part-way through the feed."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from saleboard import jobs
from saleboard.operators import market
from saleboard.spec import AS_BLF
from saleboard.streaming import feed as stream


@pytest.fixture(scope="module")
def odd_lots(spark, data_dir):
    return jobs.lots_of(spark, f"{data_dir}/odd")


def test_price_quantiles_within_rank_error(spark, odd_lots):
    got = {(r.season, r.area, r.category): r for r in market.approx_price_quantiles(odd_lots).collect()}
    pdf = odd_lots.select("fin_year", "season", "area", "category", "total_weight", "value").toPandas()
    prefix = pdf["fin_year"].str[:4]
    digits = prefix.str.fullmatch(r"[0-9]{4}").astype("boolean").fillna(False).astype(bool)
    ok = digits & (pd.to_numeric(prefix, errors="coerce") == pdf["season"])
    pdf = pdf[ok & (pdf["total_weight"] > 0) & pdf["value"].notna() & pdf["area"].notna() & pdf["category"].notna()]
    pdf = pdf.assign(price=pdf["value"].astype(float) / pdf["total_weight"].astype(float))
    groups = pdf.groupby(["season", "area", "category"])
    assert len(got) == groups.ngroups
    for key, g in groups:
        prices = np.sort(g["price"].to_numpy())
        n = len(prices)
        row = got[(int(key[0]), key[1], key[2])]
        assert row.n == n
        for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lo = np.searchsorted(prices, value, side="left") + 1
            hi = np.searchsorted(prices, value, side="right")
            assert lo <= hi, "returned value is not a price of the group"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_buyers_within_error(spark, odd_lots):
    est = market.approx_distinct_buyers(odd_lots)
    exact = (
        odd_lots.filter(F.col("garden").isNotNull() & F.col("buyer").isNotNull() & F.col("season").isNotNull())
        .groupBy("season", "garden")
        .agg(F.count(F.lit(1)).alias("rows_exact"), F.count_distinct("buyer").alias("exact"))
    )
    rows = est.join(exact, ["season", "garden"], "full").collect()
    assert all(r.rows == r.rows_exact for r in rows)
    errors = [abs(r.buyers_est - r.exact) / r.exact for r in rows]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


def _split_feed(spark, lots, folder, parts):
    """Write the feed as `parts` files in load order (made up for the test:
    the given table is one file, a live feed arrives as many)."""
    micros = F.unix_micros("loaded_at")
    qs = [i / parts for i in range(1, parts)]
    cuts = lots.select(F.percentile_approx(micros, qs, 100000).alias("c")).first()["c"]
    bounds = [None] + list(cuts) + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (micros > bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (micros <= bounds[i + 1])
        path = os.path.join(folder, f"stage-{i:03d}")
        lots.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_streaming_league_survives_restart(spark, odd_lots, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    staged = _split_feed(spark, odd_lots, os.path.join(scratch, "staged"), 4)

    def arrive(path, i):
        name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.link(os.path.join(path, name), os.path.join(incoming, f"part-{i:03d}.parquet"))

    out, ckpt = os.path.join(scratch, "league"), os.path.join(scratch, "ckpt")
    for i in (0, 1):
        arrive(staged[i], i)
    stream.league_stream(stream.read_feed(spark, incoming, files_per_batch=1), [AS_BLF], out, ckpt)
    # Stopped; more of the feed arrives; the job restarts on the same checkpoint.
    for i in (2, 3):
        arrive(staged[i], i)
    stream.league_stream(stream.read_feed(spark, incoming, files_per_batch=1), [AS_BLF], out, ckpt)
    got = stream.read_league(spark, out).drop("report_order")
    from saleboard.plans import reports

    want = reports.league_table(odd_lots, AS_BLF)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_streaming_sale_totals_and_alerts_match_batch(spark, odd_lots, data_dir, scratch):
    folder = f"{data_dir}/odd"
    totals = jobs.streaming_sale_totals(spark, folder)
    kept = odd_lots.filter(F.col("fin_year").substr(1, 4).try_cast("int") == F.col("season"))
    kept = kept.filter(F.col("fin_year").substr(1, 4).rlike("^[0-9]{4}$"))
    want = kept.groupBy("season", "sale_no", "centre").agg(F.count(F.lit(1)).alias("lots"))
    got_rows = sorted(totals.select("season", "sale_no", "centre", "lots").collect(), key=repr)
    assert got_rows == sorted(want.collect(), key=repr)

    alerts = jobs.late_row_alerts(spark, folder)
    late = jobs.late_arrivals(spark, folder).agg(F.sum("late_rows")).first()[0]
    assert alerts.count() == late
    assert alerts.filter(F.col("delay_days") <= 7).count() == 0


def test_alerts_once_across_restart(spark, odd_lots, data_dir, scratch):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    staged = _split_feed(spark, odd_lots, os.path.join(scratch, "staged"), 3)
    calendar = jobs.calendar_of(spark, f"{data_dir}/odd")
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt")
    for i, path in enumerate(staged):
        name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        os.link(os.path.join(path, name), os.path.join(incoming, f"part-{i:03d}.parquet"))
        # One run per arriving file: each restart continues from the checkpoint.
        stream.late_row_alerts_stream(stream.read_feed(spark, incoming), calendar, out, ckpt)
    alerts = stream.read_alerts(spark, out)
    late = jobs.late_arrivals(spark, f"{data_dir}/odd").agg(F.sum("late_rows")).first()[0]
    assert alerts.count() == late
    batch = (
        odd_lots.join(calendar, ["centre", "season", "sale_no"])
        .withColumn("delay_days", F.datediff(F.to_date("loaded_at"), "sale_date"))
        .filter(F.col("delay_days") > 7)
        .select(*stream.ALERT_COLUMNS)
    )
    assert sorted(alerts.collect(), key=repr) == sorted(batch.collect(), key=repr)
