"""Column functions: season order, financial-year tag, rounding, number text
and number parsing, on small values that include the awkward cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from saleboard.functions.numbers import display_number, parse_cleaned, parse_plain, whole_number_text
from saleboard.functions.rounding import round2
from saleboard.functions.seasons import fiscal_year_tag, sale_sequence, sale_window_on_sale_no, shown_sale
from saleboard.spec import unique_report_names


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_sale_sequence_and_shown_sale(spark):
    df = one_col(spark, [0, 1, 13, 14, 52, 53, None], "int")
    out = df.select(sale_sequence("x").alias("s")).select("s", shown_sale("s").alias("shown")).collect()
    assert [r.s for r in out] == [0, 53, 65, 14, 52, 53, None]
    assert [r.shown for r in out] == [0, 1, 13, 14, 52, 1, None]


def test_wrapped_window_keeps_closing_sales(spark):
    df = one_col(spark, list(range(0, 56)) + [None], "int")
    kept = sorted(r.x for r in df.filter(sale_window_on_sale_no("x", 50, 2)).collect())
    assert kept == [1, 2, 50, 51, 52, 53, 54]


@pytest.mark.parametrize("lo,hi", [(14, 21), (50, 2), (14, 13), (1, 13), (22, 30), (53, 1)])
def test_raw_window_equals_sequence_window(spark, lo, hi):
    from saleboard.functions.seasons import sale_sequence_of

    df = one_col(spark, list(range(-2, 70)) + [None], "int")
    by_raw = {r.x for r in df.filter(sale_window_on_sale_no("x", lo, hi)).collect()}
    by_seq = {r.x for r in df.filter(sale_sequence("x").between(sale_sequence_of(lo), sale_sequence_of(hi))).collect()}
    assert by_raw == by_seq


def test_fiscal_year_tag(spark):
    rows = [("2025-26", 2025), ("2024-25", 2025), (None, 2025), ("FY25-26", 2025), (" 2025-26", 2025),
            ("2025/26", 2025), ("202", 2025), ("2025-26", None)]
    df = spark.createDataFrame(rows, "fin_year string, season int")
    assert [r.t for r in df.select(fiscal_year_tag().alias("t")).collect()] == [2025, 0, 0, 0, 0, 2025, 0, 0]


def test_round2_is_half_even_in_binary(spark):
    df = one_col(spark, [0.125, 0.545, 0.575, 1.015, -0.001, None, 10.004 - 5.006], "double")
    out = [r.r for r in df.select(round2("x").alias("r")).collect()]
    assert out[:6] == [0.12, 0.55, 0.57, 1.01, 0.0, None]
    assert str(out[4]) == "0.0"


def test_round2_matches_numpy_on_a_grid(spark):
    import numpy as np

    values = np.round(np.arange(-20000, 20001) * 0.001, 3)
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    got = np.array([r.r for r in df.select(round2("x").alias("r")).collect()])
    assert np.array_equal(got, np.round(values, 2) + 0.0)


def test_round_then_subtract(spark):
    df = spark.createDataFrame([(10.004, 5.006)], "a double, b double")
    r = df.select(round2(round2("a") - round2("b")).alias("d")).first()
    assert r.d == 4.99


def test_display_number(spark):
    df = one_col(spark, [1234567.5, 10000.0, -0.12, None, 279.44, 0.1, -1234.0, 0.0], "double")
    out = [r.t for r in df.select(display_number("x").alias("t")).collect()]
    assert out == ["1,234,567.5", "10,000.0", "-0.12", "", "279.44", "0.1", "-1,234.0", "0.0"]


def test_display_number_round_trips(spark):
    import random

    rnd = random.Random(7)
    values = [round(rnd.uniform(-1e7, 1e7), 2) for _ in range(2000)]
    df = one_col(spark, values, "double")
    out = df.select("x", display_number("x").alias("t"), parse_plain(display_number("x")).alias("back")).collect()
    for r in out:
        assert r.back == r.x
        assert r.t == f"{r.x:,}"


def test_whole_numbers(spark):
    df = one_col(spark, [-123456789.0, 2.5, -2.5, 999.0, 1000.0, 123456.4, None], "double")
    out = df.select(whole_number_text("x", "lakh").alias("l"), whole_number_text("x", "threes").alias("t")).collect()
    assert [r.l for r in out] == ["-12,34,56,789", "3", "-3", "999", "1,000", "1,23,456", None]
    assert [r.t for r in out] == ["-123,456,789", "3", "-3", "999", "1,000", "123,456", None]


def test_parsing(spark):
    # Cell texts as printed on old sheets; all made up for the test.
    texts = ["-1,234.5", "", "n/a", "(1,234)", "−12.5", "#DIV/0!", "Rs. 1,234.50/kg", " 1,234.5 ", "1e3",
             "nan", "-", None, "12 345"]
    df = spark.createDataFrame([(t,) for t in texts], "x string")
    out = df.select(
        parse_plain("x").alias("p"), parse_cleaned("x", True).alias("s"), parse_cleaned("x", False).alias("u")
    ).collect()
    assert [r.p for r in out] == [-1234.5, 0.0, None, None, None, None, None, 1234.5, 1000.0, None, None, None, None]
    assert [r.s for r in out] == [-1234.5, None, None, 1234.0, 12.5, 0.0, None, 1234.5, 13.0, None, None, None, 12345.0]
    assert [r.u for r in out] == [1234.5, None, None, 1234.0, 12.5, 0.0, None, 1234.5, 13.0, None, None, None, 12345.0]


def test_unique_report_names():
    assert unique_report_names(["AS BLF", "AS EST", "AS BLF"]) == ["AS BLF", "AS EST", "AS BLF_copy"]
    assert unique_report_names(["A", "A_copy", "A", "A"]) == ["A", "A_copy", "A_copy_copy", "A_copy_copy_copy"]
    assert unique_report_names(["a", "A"]) == ["a", "A"]


def test_no_python_udf_in_functions(spark):
    df = one_col(spark, [1.0], "double")
    plan = df.select(display_number("x"), whole_number_text("x"), parse_plain(F.lit("1"))).select("*")
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
