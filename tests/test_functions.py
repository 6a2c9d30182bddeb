"""Scalar rules on hand-made rows, including irregular text."""

import datetime as dt

from pyspark.sql import functions as F

from riskframe.functions.parsing import normalize_sheet_date, parse_amount, parse_date, parse_int
from riskframe.functions.risk import delinquency_bucket, months_since, months_until, risk_label, age_years


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_parse_int_lenient(spark):
    got = _one_col(spark, ["30", "30.0", "30.7", "-3.9", "+7", " 04 ", "1e2", "1,000", "abc", "2147483648", "",
                           ".5", None, "N/D"], parse_int)
    assert got == [30, 30, 30, -3, 7, 4, None, None, None, None, None, None, None, None]


def test_parse_amount_commas_are_thousands(spark):
    got = _one_col(spark, ["1,234.50", "12,5", "1e3", "$5", "", " -100 ", "NaN", "1.5d", None, "1,234,567.89", ".5", "5."],
                   parse_amount)
    assert got == [1234.5, 125.0, 1000.0, None, None, -100.0, None, None, None, 1234567.89, None, 5.0]


def test_parse_date_formats_in_order(spark):
    got = _one_col(spark, ["30/04/2026", "04/30/2026", "03/04/2026", "1/2/2026", "2026-02-30",
                           "2026-04-30 10:00:00", "46142", " 2026-04-30 ", "n/a", None], parse_date)
    d = dt.date
    assert got == [d(2026, 4, 30), d(2026, 4, 30), d(2026, 4, 3), None, None, None, None, d(2026, 4, 30), None, None]


def test_sheet_dates_normalised(spark):
    got = _one_col(spark, ["46142.75", "1", "60", "61", "46142", "20260430", "2026-04-30 00:00:00", "", "n/a",
                           "99999999"], normalize_sheet_date)
    assert got == ["2026-04-30", "1899-12-31", "1900-02-28", "1900-03-01", "2026-04-30", "2026-04-30",
                   "2026-04-30", "", "n/a", "99999999"]


def test_months_at_month_end_cutoff(spark):
    cutoff = dt.date(2026, 4, 30)
    df = spark.createDataFrame([(dt.date(2026, 3, 31), dt.date(2026, 4, 29)), (dt.date(2026, 1, 31), dt.date(2027, 2, 28)),
                                (dt.date(2026, 2, 28), dt.date(2028, 2, 28)), (dt.date(1990, 1, 1), None)], "a date, b date")
    rows = df.select(months_since("a", cutoff), months_until("b", cutoff), age_years("a", cutoff)).collect()
    assert [tuple(r) for r in rows] == [(1, -1, 0), (3, 10, 0), (2, 21, 0), (435, None, 36)]


def test_buckets_and_label(spark):
    # The special 999 code has its own bucket; the model frame drops those rows before labelling.
    df = spark.createDataFrame([(0, 0.0), (15, 0.0), (30, 0.0), (0, 500.0), (60, 1000.0), (None, 100.0),
                                (999, 0.0), (31, 0.0), (181, None), (None, None), (-2, 0.0)], "d int, a double")
    rows = df.select(delinquency_bucket("d"), risk_label("d", "a")).collect()
    assert [tuple(r) for r in rows] == [
        ("000", 0), ("001_030", 0), ("001_030", 1), ("000", 1), ("031_060", 1), ("181_mas", 1),
        ("999_especial", 1), ("031_060", 1), ("181_mas", 1), ("181_mas", 0), ("000", 0)]


def test_formats_of_one_shape_share_its_test(spark):
    rows = spark.createDataFrame([("2024-02-29",), ("2023-02-29",), (" 05/04/2024 ",), ("04/25/2024",), ("25/25/2024",), ("",), (None,)], "x string")
    parsed = parse_date("x")
    assert [str(r[0]) for r in rows.select(parsed).collect()] == ["2024-02-29", "None", "2024-04-05", "2024-04-25", "None", "None", "None"]
    assert str(parsed).count("rlike") == 2
