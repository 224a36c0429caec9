"""Calendar attributes and date text helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column | str) -> list[Column]:
    """DAY, MONTH, YEAR, QUARTER, DAYOFWEEK (Sunday 1 .. Saturday 7), WEEKOFYEAR (ISO 8601).

    YEAR is the calendar year even where the ISO week belongs to the
    neighbouring year: 2016-01-01 is year 2016, weekday 6, week 53.
    """
    c = F.col(d) if isinstance(d, str) else d
    return [
        F.dayofmonth(c).cast("long").alias("DAY"),
        F.month(c).cast("long").alias("MONTH"),
        F.year(c).cast("long").alias("YEAR"),
        F.quarter(c).cast("long").alias("QUARTER"),
        F.dayofweek(c).cast("long").alias("DAYOFWEEK"),
        F.weekofyear(c).cast("long").alias("WEEKOFYEAR"),
    ]


def year_prefix(s: Column | str) -> Column:
    """First four characters of a date, as text; works on a string or a date column."""
    c = F.col(s) if isinstance(s, str) else s
    return F.substring(c.cast("string"), 1, 4)


def parse_mmddyyyy(s: Column | str) -> Column:
    """Date of exactly eight digits MMDDYYYY; NULL for anything else ('D/S', bad days)."""
    c = F.col(s) if isinstance(s, str) else s
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, "MMddyyyy"))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
