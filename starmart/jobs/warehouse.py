"""Staging tables to the star schema, in dependency order.

The country, port and state dimensions are stored first and the fact is built
from the stored dimensions; the calendar is built from the stored fact, so the
fact's joins and deduplication run once.  Each table is replaced whole and a
failure stops the refresh with earlier tables intact.  Tables that do not
depend on each other are built concurrently: the three code-list dimensions
first, then the fact, then the other four.

The fact can be stored by arrival month, in a column beside its own.  Reports
on some months then read only those, see `arrivals_between`.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.concurrent import run_wave
from starmart.plans import warehouse as wh
from starmart.sources.tables import (
    ensure_namespace,
    qualified,
    read_table,
    replace_table,
    row_count_table,
)

WAREHOUSE_TABLES = (
    "D_COUNTRY", "D_PORT", "D_STATE", "F_IMMIGRATION_DATA", "D_WEATHER", "D_AIRPORT",
    "D_CITY_DEMO", "D_TIME",
)

FACT = "F_IMMIGRATION_DATA"

#: First day of the month of ARRIVAL_DATE; NULL for facts without a date.
ARRIVAL_MONTH = "ARRIVAL_MONTH"


def refresh_warehouse(
    spark: SparkSession, staging_ns: str, warehouse_ns: str, location: str | None = None, by_month: bool = False
) -> DataFrame:
    """Rebuild all eight warehouse tables; one row per table with its row count.

    With `by_month` the fact is stored in one partition per arrival month.
    """
    ensure_namespace(spark, warehouse_ns, location)

    def staged(name: str) -> DataFrame:
        return read_table(spark, staging_ns, name)

    def stored(name: str) -> DataFrame:
        return read_table(spark, warehouse_ns, name)

    def store(df: DataFrame, name: str) -> None:
        replace_table(df, qualified(warehouse_ns, name))

    run_wave(
        [
            lambda: store(wh.dim_country(staged("countries")), "D_COUNTRY"),
            lambda: store(wh.dim_port(staged("ports")), "D_PORT"),
            lambda: store(wh.dim_state(staged("states")), "D_STATE"),
        ]
    )
    month = ARRIVAL_MONTH if by_month else None
    fact = wh.fact_immigration(
        staged("immigration_data"), stored("D_COUNTRY"), stored("D_PORT"), stored("D_STATE"), month=month
    )
    replace_table(fact, qualified(warehouse_ns, FACT), month)
    run_wave(
        [
            lambda: store(wh.dim_weather(staged("weathers")), "D_WEATHER"),
            lambda: store(wh.dim_airport(staged("airport_codes")), "D_AIRPORT"),
            lambda: store(wh.dim_city_demo(staged("demographic")), "D_CITY_DEMO"),
            lambda: store(wh.dim_time(stored("F_IMMIGRATION_DATA")), "D_TIME"),
        ]
    )
    return row_count_table(spark, warehouse_ns, WAREHOUSE_TABLES)


def refresh_warehouse_partitioned(
    spark: SparkSession, staging_ns: str, warehouse_ns: str, location: str | None = None
) -> DataFrame:
    """Rebuild the warehouse with the fact stored by arrival month.

    One row per partition of the fact, and one for each other table, with the number of rows stored there.
    """
    refresh_warehouse(spark, staging_ns, warehouse_ns, location, by_month=True)
    month = {FACT: F.col(ARRIVAL_MONTH)}
    parts = [
        read_table(spark, warehouse_ns, name)
        .groupBy(month.get(name, F.lit(None).cast("date")).alias("arrival_month"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "arrival_month", "row_count")
        for name in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def arrivals_between(fact: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Arrivals from `first` to `last` of a fact stored by month; no other month's files are read."""
    months = F.col(ARRIVAL_MONTH).between(first.replace(day=1), last)
    return fact.where(months & F.col("ARRIVAL_DATE").between(first, last)).drop(ARRIVAL_MONTH)
