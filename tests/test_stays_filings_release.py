"""Stay lengths, late filings, joinable columns and published counts on small rows with known answers."""

import datetime as dt

import pytest

from starmart.plans.completion import arrivals_completion_estimate
from starmart.plans import joinable
from starmart.plans.joinable import joinable_columns
from starmart.plans.release import anonymous_arrivals_release
from starmart.plans.survival import stay_survival_curve


def day(text):
    return text and dt.date.fromisoformat(text)


def test_open_stays_count_as_long_as_they_were_observed(spark):
    rows = [
        (1, "A", "2017-01-01", "2017-01-03"), (1, "A", "2017-01-01", None), (2, "A", "2017-01-01", "2017-01-06"),
        (3, "A", "2017-12-29", None), (4, "A", "2017-12-31", "2018-02-01"),
        (5, "A", "2018-01-02", "2018-01-05"), (6, "A", "2017-05-02", "2017-05-01"), (7, "A", None, "2017-05-01"),
        (8, None, "2017-05-01", "2017-05-01"), (9, "B", "2017-05-01", None),
    ]
    fact = spark.createDataFrame(
        [(i, v, day(a), day(d)) for i, v, a, d in rows], "CICID long, VISA_CATEGORY string, ARRIVAL_DATE date, DEPARTURE_DATE date"
    )
    got = {tuple(r)[:2]: tuple(r)[2:] for r in stay_survival_curve(fact).collect()}
    assert got == {("A", 2): (3, 1, pytest.approx(2 / 3)), ("A", 5): (1, 1, 0.0), (None, 0): (1, 1, 0.0)}


def test_recent_months_grow_as_earlier_ones_did(spark):
    first = (dt.date(2016, 1, 1) - dt.date(1960, 1, 1)).days
    months = [0, 31, 60]
    filings = [(0, 0)] * 4 + [(0, 1)] * 2 + [(0, 2)] * 3 + [(1, 1)] * 6 + [(1, 2)] * 4 + [(2, 2)] * 5
    rows = [(float(i), float(first + months[m]), 2016.0, f + 1.0) for i, (m, f) in enumerate(filings)]
    rows += rows[:3] + [(99.0, None, 2016.0, 1.0)]
    records = spark.createDataFrame(rows, "cicid double, arrdate double, i94yr double, i94mon double")
    got = {r[0].month: tuple(r)[1:] for r in arrivals_completion_estimate(records).collect()}
    # After one month 16 of 10 were filed, after two 9 of 6.
    assert got == {1: (9, 2, 9.0), 2: (10, 1, pytest.approx(10 * 9 / 6)), 3: (5, 0, pytest.approx(5 * 16 / 10 * 9 / 6))}
    assert arrivals_completion_estimate(records.limit(0)).count() == 0


def test_columns_match_by_value_whatever_their_number_type(spark):
    left = spark.createDataFrame([(101, "a"), (102, "A"), (102, None), (None, "a ")], "code int, label string")
    right = spark.createDataFrame([(101.0, "a"), (float("nan"), "101"), (102.0, "a")], "id double, name string")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in joinable_columns({"left": left, "right": right}).collect()}
    assert got == {
        ("left", "code", "right", "id"): (2, 2, 3, 3, True),
        ("right", "id", "left", "code"): (2, 2, 2, 2, False),
        ("left", "label", "right", "name"): (3, 1, 3, 1, False),
        ("right", "name", "left", "label"): (2, 1, 3, 2, True),
    }


def test_small_groups_are_published_with_less_detail(spark):
    when = dt.date(2016, 4, 9)
    rows = [("FR", "NY", when, "F", 1980 + i % 10, i, i) for i in range(4)]
    rows += [("FR", "NY", when, "M", 1990, 10 + i % 2, 10 + i) for i in range(9)]
    rows += [("FR", None, when, "M", 1990, 20 + i, 20 + i) for i in range(3)]
    rows += [("PE", None, None, None, None, 30, 30)]
    columns = "COUNTRY_OF_ORIGIN string, DESTINATION_STATE_ID string, ARRIVAL_DATE date, GENDER string, BIRTH_YEAR int, ADMISSION_NUMBER long, CICID long"
    fact = spark.createDataFrame(rows, columns)
    month = dt.date(2016, 4, 1)
    # Two travelers to one state and one of another country are enough only together.
    assert {tuple(r) for r in anonymous_arrivals_release(fact, least=3).collect()} == {
        (1, "FR", None, month, "M", 1990, 3, 3),
        (1, "FR", "NY", month, "F", 1980, 4, 4),
        (6, None, None, None, None, None, 3, 10),
    }
    # The one that is left alone is withheld.
    assert sum(r.travelers for r in anonymous_arrivals_release(fact, least=2).collect()) == 9


def test_counted_cells_carry_numbers_instead_of_names(spark):
    cells = joinable._cells({"left": spark.sql("SELECT 'x' AS a, 1 AS b"), "right": spark.sql("SELECT 1.0D AS c, DATE'2020-01-01' AS d")})
    assert sorted(map(tuple, cells.collect()), key=str) == [(1, "x", None), (2, None, 1.0), (3, None, 1.0)]
