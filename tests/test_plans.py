"""Physical plans: pushed filters, pruned scans, broadcast lookups and shuffle counts."""

import contextlib
import io

from starmart import queries as q
from starmart.sources.raw import read_source
from starmart.plans import warehouse as wh


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_airport_filters_reach_the_scan(spark, small):
    p = plan(wh.dim_airport(read_source(spark, small, "airports")))
    assert "PushedFilters: [IsNotNull(iso_country), IsNotNull(type), EqualTo(iso_country,US), Not(EqualTo(type,closed))]" in p


def test_weather_filter_reaches_the_scan_and_prunes_columns(spark, small):
    p = plan(wh.dim_weather(read_source(spark, small, "city_temperatures")))
    assert "EqualTo(Country,United States)" in p
    assert "AverageTemperatureUncertainty" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_city_pivot_takes_one_shuffle(spark, small):
    tree = plan(q.city_dimension(spark, small)).split("\n\n")[0]
    assert tree.count("Exchange") == 1 and tree.count("HashAggregate") == 2


def test_calendar_from_a_stored_fact_reads_one_column(spark, small, tmp_path):
    path = str(tmp_path / "fact.parquet")
    q.fact_immigration(spark, small).write.parquet(path)
    p = plan(wh.dim_time(spark.read.parquet(path)))
    assert "ReadSchema: struct<ARRIVAL_DATE:date>" in p


def test_broadcast_check_bounds_rows_and_bytes(spark):
    from pyspark.sql import functions as F

    from starmart.operators.relational import fits_broadcast, fits_broadcast_all

    small = spark.range(100).select(F.col("id"), F.lit("x").alias("s"))
    wide = spark.range(100).select(F.col("id"), F.repeat(F.lit("y"), 10_000).alias("s"))
    assert fits_broadcast_all([small, wide], max_rows=1000, max_bytes=100_000) == [True, False]
    assert not fits_broadcast(small, max_rows=99)
    assert fits_broadcast(spark.range(0), max_rows=10)


def test_decoded_genders_can_be_stored(spark, small, tmp_path):
    """Column names that differ in case only can't stand in one file."""
    q.decode_string(spark, small).write.parquet(str(tmp_path / "genders"))
    stored = spark.read.parquet(str(tmp_path / "genders"))
    assert {r.GENDER for r in stored.where("gender_code = 'F'").collect()} == {"FEMALE"}
