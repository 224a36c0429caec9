"""Hand-written cases for the column functions."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from starmart.functions import (
    arrival_mode,
    calendar_columns,
    days_to_date,
    gender,
    parse_mmddyyyy,
    to_int64,
    to_numeric,
    visa_category,
    year_prefix,
)


def one_col(spark, values, expr, dtype="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_int64_rounds_half_away_from_zero(spark):
    assert one_col(spark, [2.5, -2.5, 2.7, None], to_int64) == [3, -3, 3, None]


def test_days_to_date(spark):
    got = one_col(spark, [0.0, -1.0, 20545.0, 20544.5, None], days_to_date)
    assert got == [dt.date(1960, 1, 1), dt.date(1959, 12, 31), dt.date(2016, 4, 1), dt.date(2016, 4, 1), None]


def test_days_to_date_out_of_range_raises(spark):
    with pytest.raises(Exception):
        one_col(spark, [3_000_000.0], days_to_date)


def test_to_numeric_is_exact(spark):
    got = one_col(spark, [98765432123.0, None], to_numeric)
    assert str(got[0]) == "98765432123.000000000" and got[1] is None


@pytest.mark.parametrize("bad", [math.nan, math.inf, -math.inf])
def test_to_numeric_rejects_non_finite(spark, bad):
    with pytest.raises(Exception):
        one_col(spark, [bad], to_numeric)


def test_decodes(spark):
    assert one_col(spark, [1.0, 2.0, 3.0, 9.0, None], arrival_mode) == ["Air", "Sea", "Land", "Not reported", "Not reported"]
    assert one_col(spark, [1.0, 2.0, 3.0, 4.0, None], visa_category) == ["Business", "Pleasure", "Student", None, None]
    assert one_col(spark, ["F", "M", "f", None], gender, "string") == ["FEMALE", "MALE", "UNKNOWN", "UNKNOWN"]


def test_region_state_substring(spark):
    got = one_col(spark, ["US-CA", "US-U-A", "US", None], lambda c: F.substring(c, 4, 2), "string")
    assert got == ["CA", "U-", "", None]


def test_year_prefix_of_text_and_date(spark):
    assert one_col(spark, ["1743-11-01"], year_prefix, "string") == ["1743"]
    assert one_col(spark, [dt.date(1743, 11, 1)], year_prefix, "date") == ["1743"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2017, 1, 1),), (dt.date(2018, 12, 31),)], "d date")
    rows = df.select(*calendar_columns("d")).collect()
    assert [(r.YEAR, r.DAYOFWEEK, r.WEEKOFYEAR) for r in rows] == [(2016, 6, 53), (2017, 1, 52), (2018, 2, 1)]


def test_parse_mmddyyyy(spark):
    got = one_col(spark, ["04162015", "D/S", "02302016", "4162015", None], parse_mmddyyyy, "string")
    assert got == [dt.date(2015, 4, 16), None, None, None, None]
