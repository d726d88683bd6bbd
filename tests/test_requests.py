"""Requested league tables against tables made one by one, and naming and
ranking by ranges against their plain rules."""

from __future__ import annotations

import random
from dataclasses import replace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from saleboard.operators.ranges import dense_ranks, numbered, unique_names
from saleboard.plans import reports
from saleboard.schema import REQUEST_SCHEMA
from saleboard.sources.local import small_frame
from saleboard.sources.tables import read_lots, table_path
from saleboard.spec import AS_BLF, AS_EST, collect_specs, runnable, unique_report_names

FIRST = 8_000_000_000_000  # request ids need more than 32 bits


def request_frame(spark, specs):
    return small_frame(spark, [(FIRST + s.spec_id, *s.as_row()[1:]) for s in specs], REQUEST_SCHEMA)


def test_names_and_numbers_equal_the_plain_rule(spark):
    draw = random.Random(3)
    names = [draw.choice(["A", "A", "B", "A ", None]) for _ in range(60)]
    names = [n and n + "_copy" * draw.choice([0, 0, 0, 1, 2, 5]) for n in names]
    ids = draw.sample(range(1 << 40, (1 << 40) + 1000), 60)
    frame = spark.createDataFrame(list(zip(ids, names)), "id long, report_name string").repartition(7)
    found = {r.id: r.report for r in unique_names(frame, "id").collect()}
    pairs = sorted(zip(ids, names))
    assert [found[k] for k, _ in pairs] == unique_report_names([n for _, n in pairs])
    assert {r.id: r.place for r in numbered(frame, "place", ["id"]).collect()} == {k: n + 1 for n, (k, _) in enumerate(pairs)}


def test_ranks_by_ranges_equal_a_window(spark):
    draw = random.Random(4)
    rows = [(draw.choice([1, 1, 1, 2, None]), k, draw.random() < 0.8, draw.choice([None, *map(float, range(40))])) for k in range(900)]
    frame = spark.createDataFrame(rows, "report int, id int, eligible boolean, price double").repartition(5)
    frame = frame.withColumn("eligible", F.col("eligible") & F.col("price").isNotNull())
    order = Window.partitionBy("report").orderBy(F.desc("eligible"), F.desc("price"))
    expected = {r.id: r.rank for r in frame.withColumn("rank", F.when(F.col("eligible"), F.dense_rank().over(order))).collect()}
    assert {r.id: r.rank for r in dense_ranks(frame, "rank", ["report"], "eligible", "price").collect()} == expected


@pytest.mark.parametrize("entity", ["garden", "lot_no"])
def test_a_table_of_many_entities_equals_the_plain_one(spark, data_dir, entity):
    lots = read_lots(spark, table_path(f"{data_dir}/odd", "auction_lots"))
    plain, by_ranges = (reports.league_table(lots, AS_BLF, entity, many).collect() for many in (False, True))
    assert len(plain) > 5 and sorted(map(repr, plain)) == sorted(map(repr, by_ranges))
