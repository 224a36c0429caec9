"""One runnable job per report or table: each takes a session and a source folder.

A source folder holds the seven raw tables as `<name>.parquet` (see
`starmart.sources.raw`).  Every function reads what it needs from there and
returns a DataFrame.  No table passes through the driver: the only values
collected are bounded ones such as row counts of size checks and the list of
monthly files a merge walks through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import arrivals as ar
from starmart.plans import completion
from starmart.plans import history
from starmart.plans import joinable
from starmart.plans import places as pl
from starmart.plans import models
from starmart.plans import quality as dq
from starmart.plans import release
from starmart.plans import stays
from starmart.plans import steps
from starmart.plans import survival
from starmart.jobs.monthly import merge_supplements
from starmart.jobs.staging import load_table
from starmart.plans import warehouse as wh
from starmart.sources.raw import (
    AIRPORTS,
    ARRIVAL_RECORDS,
    ARRIVAL_SUPPLEMENTS,
    CITY_DEMOGRAPHICS,
    CITY_TEMPERATURES,
    COUNTRY_CODES,
    ENTRY_DECLARATIONS,
    PORT_CODES,
    SOURCE_TABLES,
    STATE_CODES,
    read_source,
)
from starmart.session import work_path
from starmart.sources.files import read_parts, write_parquet
from starmart.sources.tables import ensure_namespace, read_table, replace_table
from starmart.streaming import dedup as st_dedup
from starmart.streaming import port_counts as st_ports


def _read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_dir, name)


def arrivals_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The arrivals fact built from the raw records and the three code lists."""
    return wh.fact_immigration(
        _read(spark, source_dir, ARRIVAL_RECORDS),
        _countries(spark, source_dir),
        _ports(spark, source_dir),
        _states(spark, source_dir),
    )


def city_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_city_demo(_read(spark, source_dir, CITY_DEMOGRAPHICS))


# ---------------------------------------------------------------------------
# Star schema tables: each job stores its warehouse table, replacing it, and returns it read back.

# Nothing else writes there: reports build what they need from the source folder.

WAREHOUSE = "warehouse"


def store(df: DataFrame, name: str) -> DataFrame:
    """`df` as warehouse table `name`; a namespace that is missing is made where the catalog keeps its tables."""
    spark = df.sparkSession
    ensure_namespace(spark, WAREHOUSE)
    replace_table(df, f"{WAREHOUSE}.{name}")
    return read_table(spark, WAREHOUSE, name)


def dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(_countries(spark, source_dir), "D_COUNTRY")


def dim_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(_ports(spark, source_dir), "D_PORT")


def dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(_states(spark, source_dir), "D_STATE")


def dim_airport(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(_open_airports(spark, source_dir), "D_AIRPORT")


def dim_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(wh.dim_weather(_read(spark, source_dir, CITY_TEMPERATURES)), "D_WEATHER")


def dim_city_demo(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(city_dimension(spark, source_dir), "D_CITY_DEMO")


def fact_immigration(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(arrivals_fact(spark, source_dir), "F_IMMIGRATION_DATA")


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return store(wh.dim_time(arrivals_fact(spark, source_dir)), "D_TIME")


def _countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_country(_read(spark, source_dir, COUNTRY_CODES))


def _ports(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_port(_read(spark, source_dir, PORT_CODES))


def _states(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_state(_read(spark, source_dir, STATE_CODES))


def _open_airports(spark: SparkSession, source_dir: str) -> DataFrame:
    return wh.dim_airport(_read(spark, source_dir, AIRPORTS))


# ---------------------------------------------------------------------------
# Reports over the arrivals fact


def arrivals_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_by_country_month(arrivals_fact(spark, source_dir))


def arrivals_by_port_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_by_port_day(arrivals_fact(spark, source_dir))


def arrivals_by_state_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_by_state_visa(arrivals_fact(spark, source_dir))


def top_ports_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.top_ports_by_month(arrivals_fact(spark, source_dir))


def top_origin_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.top_origin_countries(arrivals_fact(spark, source_dir))


def arrival_mode_share_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrival_mode_share_by_port(arrivals_fact(spark, source_dir))


def airline_share_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.airline_share_by_port(arrivals_fact(spark, source_dir))


def gender_age_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.gender_age_profile(arrivals_fact(spark, source_dir))


def visa_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.visa_category_trend(arrivals_fact(spark, source_dir))


def origin_destination_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.origin_destination_matrix(arrivals_fact(spark, source_dir))


def port_mode_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.port_mode_pivot(arrivals_fact(spark, source_dir))


def arrivals_per_capita_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_per_capita_by_state(
        arrivals_fact(spark, source_dir), city_dimension(spark, source_dir)
    )


def weekday_arrival_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = arrivals_fact(spark, source_dir)
    return ar.weekday_arrival_pattern(fact, wh.dim_time(fact))


def quarterly_arrivals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = arrivals_fact(spark, source_dir)
    return ar.quarterly_arrivals_by_state(fact, wh.dim_time(fact))


def port_month_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.port_month_yoy_change(arrivals_fact(spark, source_dir))


def rolling_7day_arrivals_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.rolling_7day_arrivals_by_port(arrivals_fact(spark, source_dir))


def year_to_date_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.year_to_date_by_country(arrivals_fact(spark, source_dir))


def seasonal_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.seasonal_share_by_country(arrivals_fact(spark, source_dir))


def stay_length_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.stay_length_by_visa(arrivals_fact(spark, source_dir))


def stay_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.stay_length_histogram(arrivals_fact(spark, source_dir))


def departure_match_rate_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.departure_match_rate_by_port(arrivals_fact(spark, source_dir))


def visitor_nights_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return stays.visitor_nights_by_state(arrivals_fact(spark, source_dir))


def stay_survival_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return survival.stay_survival_curve(arrivals_fact(spark, source_dir))


def anonymous_arrivals_release(spark: SparkSession, source_dir: str) -> DataFrame:
    return release.anonymous_arrivals_release(arrivals_fact(spark, source_dir))


def arrivals_vs_airports_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.arrivals_vs_airports_by_state(arrivals_fact(spark, source_dir), _open_airports(spark, source_dir))


def port_daily_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.port_daily_spikes(arrivals_fact(spark, source_dir))


def approx_age_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.approx_age_quantiles_by_country(arrivals_fact(spark, source_dir))


def approx_stay_quantiles_by_visa(spark: SparkSession, source_dir: str) -> DataFrame:
    return ar.approx_stay_quantiles_by_visa(arrivals_fact(spark, source_dir))


# ---------------------------------------------------------------------------
# Places: airports, city demographics, temperatures


def airport_counts_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.airport_counts_by_state(_read(spark, source_dir, AIRPORTS))


def airport_elevation_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.airport_elevation_by_state(_open_airports(spark, source_dir))


def airport_nearest_weather_place(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.airport_nearest_weather_place(_read(spark, source_dir, AIRPORTS), _read(spark, source_dir, CITY_TEMPERATURES))


def largest_cities_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.largest_cities_by_state(city_dimension(spark, source_dir))


def state_demographic_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.state_demographic_summary(city_dimension(spark, source_dir))


def race_totals_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.race_totals_by_state(_read(spark, source_dir, CITY_DEMOGRAPHICS))


def city_demo_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.city_demo_conflicts(_read(spark, source_dir, CITY_DEMOGRAPHICS))


def city_temperature_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.city_temperature_annual(_read(spark, source_dir, CITY_TEMPERATURES))


def city_temperature_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.city_temperature_trend(_read(spark, source_dir, CITY_TEMPERATURES))


def weather_monthly_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.weather_monthly_anomaly(_read(spark, source_dir, CITY_TEMPERATURES))


def weather_coverage_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.weather_coverage_by_city(_read(spark, source_dir, CITY_TEMPERATURES))


def arrivals_vs_climate_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return pl.arrivals_vs_climate_by_state(
        arrivals_fact(spark, source_dir),
        city_dimension(spark, source_dir),
        _read(spark, source_dir, CITY_TEMPERATURES),
    )


# ---------------------------------------------------------------------------
# Data quality


def unmatched_codes_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.unmatched_codes_report(
        _read(spark, source_dir, ARRIVAL_RECORDS),
        _read(spark, source_dir, COUNTRY_CODES),
        _read(spark, source_dir, PORT_CODES),
        _read(spark, source_dir, STATE_CODES),
    )


def duplicate_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.duplicate_record_report(_read(spark, source_dir, ARRIVAL_RECORDS))


def country_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.country_code_conflicts(
        _read(spark, source_dir, COUNTRY_CODES), _read(spark, source_dir, ARRIVAL_RECORDS)
    )


def late_file_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.late_file_records(_read(spark, source_dir, ARRIVAL_RECORDS))


def validate_arrival_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the records into clean and quarantined tables, then count failures per rule."""
    out = work_path(spark, "validate_arrival_records")
    clean, quarantine = f"{out}/clean", f"{out}/quarantine"
    dq.split_records(dq.flag_records(_read(spark, source_dir, ARRIVAL_RECORDS)), clean, quarantine)
    return dq.rule_failure_counts(spark.read.parquet(quarantine))


def port_label_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.port_label_parse(
        _read(spark, source_dir, PORT_CODES), _read(spark, source_dir, STATE_CODES)
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.column_profile({name: _read(spark, source_dir, name) for name in SOURCE_TABLES})


def joinable_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return joinable.joinable_columns({name: _read(spark, source_dir, name) for name in SOURCE_TABLES})


def fact_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.fact_reconciliation(
        _read(spark, source_dir, ARRIVAL_RECORDS),
        _countries(spark, source_dir),
        arrivals_fact(spark, source_dir),
    )


def admission_number_reuse(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.admission_number_reuse(_read(spark, source_dir, ARRIVAL_RECORDS))


def overstay_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return dq.overstay_candidates(_read(spark, source_dir, ARRIVAL_RECORDS))


# ---------------------------------------------------------------------------
# Streams over the record file (read as a stream, run until caught up)


def stream_dedup_records(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "stream_dedup_records")
    return st_dedup.stream_dedup_records(
        spark, source_dir, f"{root}/table", f"{root}/checkpoint", glob=f"{ARRIVAL_RECORDS}.parquet"
    )


def stream_port_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    root = work_path(spark, "stream_port_daily_counts")
    return st_ports.stream_port_daily_counts(
        spark, source_dir, f"{root}/out", f"{root}/checkpoint", glob=f"{ARRIVAL_RECORDS}.parquet"
    )


def port_daily_counts_late_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of the monthly and supplementary files that come too late for the streamed counts."""
    root = work_path(spark, "port_daily_counts_late_report")
    files = f"{source_dir}/{{{ARRIVAL_RECORDS},{ARRIVAL_SUPPLEMENTS}}}.parquet"
    return st_ports.port_daily_counts_late_report(spark, files, f"{root}/out", f"{root}/checkpoint")


# ---------------------------------------------------------------------------
# Record-level jobs, model and forecast


def _all_filings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows of the monthly files and of their supplements."""
    return _read(spark, source_dir, ARRIVAL_RECORDS).unionByName(_read(spark, source_dir, ARRIVAL_SUPPLEMENTS))


def arrival_record_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of every record id over the monthly files and their supplements."""
    return history.arrival_record_history(_all_filings(spark, source_dir))


def arrivals_completion_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals still to be filed, from the monthly files and their supplements."""
    return completion.arrivals_completion_estimate(_all_filings(spark, source_dir))


def fact_month_upsert_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the supplementary files into the records stored by filing month, and report what each merge changed."""
    return merge_supplements(
        _read(spark, source_dir, ARRIVAL_RECORDS),
        _read(spark, source_dir, ARRIVAL_SUPPLEMENTS),
        work_path(spark, "fact_month_upsert_incremental"),
    )


def departure_match_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.departure_match_model(_read(spark, source_dir, ARRIVAL_RECORDS), _read(spark, source_dir, ENTRY_DECLARATIONS))


def arrival_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.arrival_volume_forecast(arrivals_fact(spark, source_dir))


# ---------------------------------------------------------------------------
# Single building blocks over whole tables


def rename_positional(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.rename_positional(_read(spark, source_dir, CITY_DEMOGRAPHICS))


def project_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.project_alias(_read(spark, source_dir, AIRPORTS))


def filter_equal(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.filter_equal(_read(spark, source_dir, CITY_TEMPERATURES))


def filter_and_not_equal(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.filter_and_not_equal(_read(spark, source_dir, AIRPORTS))


def lookup_join_string(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.lookup_join_string(_read(spark, source_dir, ARRIVAL_RECORDS), _ports(spark, source_dir))


def lookup_join_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.lookup_join_numeric(_read(spark, source_dir, ARRIVAL_RECORDS), _countries(spark, source_dir))


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.star_join(
        _read(spark, source_dir, ARRIVAL_RECORDS),
        _countries(spark, source_dir),
        _ports(spark, source_dir),
        _states(spark, source_dir),
    )


def distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.distinct_rows(_read(spark, source_dir, ARRIVAL_RECORDS))


def group_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.group_average(_read(spark, source_dir, ARRIVAL_RECORDS))


def pivot_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.pivot_average(_read(spark, source_dir, ARRIVAL_RECORDS))


def substr_region_code(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.substr_region_code(_read(spark, source_dir, AIRPORTS))


def substr_year_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.substr_year_prefix(_read(spark, source_dir, CITY_TEMPERATURES))


def cast_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.cast_numeric(_read(spark, source_dir, ARRIVAL_RECORDS))


def cast_int64(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.cast_int64(_read(spark, source_dir, ARRIVAL_RECORDS))


def epoch_days_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.epoch_days_to_date(_read(spark, source_dir, ARRIVAL_RECORDS))


def decode_with_default(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.decode_with_default(_read(spark, source_dir, ARRIVAL_RECORDS))


def decode_or_null(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.decode_or_null(_read(spark, source_dir, ARRIVAL_RECORDS))


def decode_string(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.decode_string(_read(spark, source_dir, ARRIVAL_RECORDS))


def value_if(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.value_if(_read(spark, source_dir, CITY_DEMOGRAPHICS))


def date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.date_parts(_read(spark, source_dir, ARRIVAL_RECORDS))


def date_day_of_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.date_day_of_week(_read(spark, source_dir, ARRIVAL_RECORDS))


def date_iso_week(spark: SparkSession, source_dir: str) -> DataFrame:
    return steps.date_iso_week(_read(spark, source_dir, ARRIVAL_RECORDS))


# ---------------------------------------------------------------------------
# Parquet sinks and catalog tables over whole tables


def parquet_sink_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the records twice to one Parquet folder (the second replaces the first), read back."""
    path = f"{work_path(spark, 'parquet_sink_overwrite')}/records.parquet"
    records = _read(spark, source_dir, ARRIVAL_RECORDS)
    write_parquet(records, path)
    write_parquet(records, path)
    return spark.read.parquet(path)


def parquet_scan_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the records as a Parquet folder and read back only its part-* data files."""
    path = f"{work_path(spark, 'parquet_scan_parts')}/records.parquet"
    write_parquet(_read(spark, source_dir, ARRIVAL_RECORDS), path)
    return read_parts(spark, path)


def _scratch_namespace(spark: SparkSession, name: str) -> str:
    root = work_path(spark, name)
    namespace = f"{name}_{root.rsplit('-', 1)[-1]}"
    ensure_namespace(spark, namespace, f"{root}/tables")
    return namespace


def table_load_truncate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the records' part files into a table twice; the second load replaces the first."""
    path = f"{work_path(spark, 'table_load_truncate')}/records.parquet"
    write_parquet(_read(spark, source_dir, ARRIVAL_RECORDS), path)
    namespace = _scratch_namespace(spark, "table_load_truncate")
    load_table(spark, path, f"{namespace}.immigration_data")
    load_table(spark, path, f"{namespace}.immigration_data")
    return read_table(spark, namespace, "immigration_data")


def table_scan_qualified(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the temperatures in a namespace chosen at run time and read them by qualified name."""
    namespace = _scratch_namespace(spark, "table_scan_qualified")
    replace_table(_read(spark, source_dir, CITY_TEMPERATURES), f"{namespace}.weathers")
    return read_table(spark, namespace, "weathers")


def table_replace_as_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the airport dimension as a table, then replace it by a rebuild; read the result."""
    namespace = _scratch_namespace(spark, "table_replace_as_select")
    replace_table(_countries(spark, source_dir), f"{namespace}.D_AIRPORT")
    replace_table(_open_airports(spark, source_dir), f"{namespace}.D_AIRPORT")
    return read_table(spark, namespace, "D_AIRPORT")


# Reference SQL (DuckDB) of the sink and table steps: each returns its whole input.
PARQUET_SINK_OVERWRITE_SQL = "SELECT * FROM i94_records"
PARQUET_SCAN_PARTS_SQL = "SELECT * FROM i94_records"
TABLE_LOAD_TRUNCATE_SQL = "SELECT * FROM i94_records"
TABLE_SCAN_QUALIFIED_SQL = "SELECT * FROM city_temperatures"
TABLE_REPLACE_AS_SELECT_SQL = wh.DIM_AIRPORT_SQL
