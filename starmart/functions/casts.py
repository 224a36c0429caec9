"""Numeric and date conversions of the arrivals records.

The record file stores every number as a double and every date as a day count
since 1960-01-01.  The warehouse wants exact decimals and calendar dates, and it
must refuse values that have no exact meaning (NaN, infinity, days outside the
years 1 to 9999) instead of silently turning them into NULL, which is what a
plain Spark cast does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal used for every numeric measure of the fact: 38 digits, 9 after the point.
EXACT_DECIMAL = "decimal(38,9)"

# Day counts in the arrivals records start at this date.
RECORD_EPOCH = dt.date(1960, 1, 1)

_FIRST_DAY = dt.date(1, 1, 1)
_LAST_DAY = dt.date(9999, 12, 31)


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def is_non_finite(x: Column | str) -> Column:
    """True for NaN and for positive or negative infinity."""
    d = _col(x).cast("double")
    return F.isnan(d) | (F.abs(d) == F.lit(float("inf")))


def to_numeric(x: Column | str, what: str = "value") -> Column:
    """Exact decimal(38,9) of a number; raises on NaN and infinity, keeps NULL."""
    c = _col(x)
    return F.when(
        is_non_finite(c),
        F.raise_error(F.concat(F.lit(f"non-finite {what}: "), c.cast("string"))),
    ).otherwise(c.cast(EXACT_DECIMAL))


def to_int64(x: Column | str, what: str = "value") -> Column:
    """Whole number of a double, halves rounded away from zero (2.5 -> 3, -2.5 -> -3)."""
    c = _col(x)
    return F.when(
        is_non_finite(c),
        F.raise_error(F.concat(F.lit(f"non-finite {what}: "), c.cast("string"))),
    ).otherwise(F.round(c.cast("double")).cast("long"))


def days_to_date(
    days: Column | str, epoch: dt.date = RECORD_EPOCH, what: str = "day count"
) -> Column:
    """The date `days` days after `epoch`; NULL stays NULL.

    Halves round away from zero.  Raises when the date would fall outside the
    years 1 to 9999, which Spark would otherwise accept.
    """
    offset = to_int64(days, what)
    lo = (_FIRST_DAY - epoch).days
    hi = (_LAST_DAY - epoch).days
    return F.when(
        (offset < F.lit(lo)) | (offset > F.lit(hi)),
        F.raise_error(F.concat(F.lit(f"{what} out of range: "), offset.cast("string"))),
    ).otherwise(F.date_add(F.lit(epoch), offset.cast("int")))


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so that month differences are plain subtraction."""
    return year.cast("int") * F.lit(12) + month.cast("int") - F.lit(1)
