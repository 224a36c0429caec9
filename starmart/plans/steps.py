"""Single building blocks of the warehouse, each applied to a whole raw table.

Every step here is one operation the star schema is made of - a projection,
a filter, a lookup, a cast, a decode - shown on its own so that it can be
checked and timed by itself on data that grows with the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    arrival_mode,
    calendar_columns,
    days_to_date,
    gender,
    to_int64,
    to_numeric,
    visa_category,
    year_prefix,
)
from starmart.jobs.staging import DEMOGRAPHIC_SOURCE_HEADER
from starmart.operators import relational as rel
from starmart.operators.copies import distinct_by_key
from starmart.operators.relational import enrich, lookup, project, rename_all
from starmart.plans.warehouse import DIM_COUNTRY_SQL, DIM_PORT_SQL, DIM_STATE_SQL

# Visa codes averaged side by side by the pivot step, and their output columns.
VISA_AGE_COLUMNS = {1: "business_age", 2: "pleasure_age", 3: "student_age"}


def rename_positional(demographics: DataFrame) -> DataFrame:
    """The demographics columns renamed, by position, to the header of the delivered file."""
    return rename_all(demographics, DEMOGRAPHIC_SOURCE_HEADER)


def project_alias(airports: DataFrame) -> DataFrame:
    """Airports projected and renamed to the warehouse's names (names match in any case)."""
    return project(
        airports,
        {
            "AIRPORT_ID": "IDENT",
            "AIRPORT_NAME": "name",
            "IATA_CODE": "iata_code",
            "LOCAL_CODE": "local_code",
            "COORDINATES": "Coordinates",
            "ELEVATION_FT": "elevation_ft",
        },
    )


def filter_equal(temperatures: DataFrame) -> DataFrame:
    """Readings whose country is exactly 'United States' (case-sensitive; NULL dropped)."""
    return temperatures.where(F.col("Country") == "United States")


def filter_and_not_equal(airports: DataFrame) -> DataFrame:
    """US airports that are not closed; a NULL type fails the inequality and is dropped."""
    return airports.where((F.col("iso_country") == "US") & (F.col("type") != "closed"))


def lookup_join_string(records: DataFrame, port_dim: DataFrame) -> DataFrame:
    """Each record with its port name looked up by text code; unmatched codes get NULL."""
    return lookup(records.select("cicid", "i94port"), port_dim, "i94port", "PORT_ID").select(
        "cicid", "i94port", "PORT_NAME"
    )


def lookup_join_numeric(records: DataFrame, country_dim: DataFrame) -> DataFrame:
    """Each record with its residence country looked up: a double code against integer ids."""
    return lookup(records.select("cicid", "i94res"), country_dim, "i94res", "COUNTRY_ID").select(
        "cicid", "i94res", "COUNTRY_NAME"
    )


def star_join(records: DataFrame, country_dim: DataFrame, port_dim: DataFrame, state_dim: DataFrame) -> DataFrame:
    """Each record with country, port and state looked up; a code listed twice multiplies rows."""
    return enrich(
        records.select("cicid", "i94res", "i94port", "i94addr"),
        [(country_dim, "i94res", "COUNTRY_ID"), (port_dim, "i94port", "PORT_ID"), (state_dim, "i94addr", "STATE_ID")],
    ).select("cicid", "i94res", "i94port", "i94addr", "COUNTRY_NAME", "PORT_NAME", "STATE_ID", "STATE_NAME")


def distinct_rows(records: DataFrame) -> DataFrame:
    """The distinct records, all columns compared, NULLs equal."""
    return distinct_by_key(records, "cicid")


def group_average(records: DataFrame) -> DataFrame:
    """Mean age per port and visa code, NULL ages skipped, NULL keys grouped."""
    return records.groupBy("i94port", "i94visa").agg(F.avg("i94bir").alias("mean_age"))


def pivot_average(records: DataFrame) -> DataFrame:
    """Mean age per port, one column per visa code; a code with no ages gives NULL."""
    return rel.pivot_average(records, ["i94port"], "i94visa", "i94bir", VISA_AGE_COLUMNS)


def substr_region_code(airports: DataFrame) -> DataFrame:
    """Two characters from position 4 of the region code ('US-CA' -> 'CA')."""
    return airports.select("ident", "iso_region", F.substring("iso_region", 4, 2).alias("STATE_ID"))


def substr_year_prefix(temperatures: DataFrame) -> DataFrame:
    """The year text of each reading's month."""
    return temperatures.select("City", "dt", year_prefix("dt").alias("YEAR"))


def cast_numeric(records: DataFrame) -> DataFrame:
    """Record numbers as exact decimals; NaN or infinity fails the job."""
    return records.select(
        "cicid",
        to_numeric("i94yr", "i94yr").alias("YEAR"),
        to_numeric("i94bir", "i94bir").alias("AGE"),
        to_numeric("admnum", "admnum").alias("ADMISSION_NUMBER"),
    )


def cast_int64(records: DataFrame) -> DataFrame:
    """Arrival day counts as whole numbers, halves rounded away from zero."""
    return records.select("cicid", "arrdate", to_int64("arrdate", "arrdate").alias("arrival_day_number"))


def epoch_days_to_date(records: DataFrame) -> DataFrame:
    """Arrival and departure day counts as dates."""
    return records.select(
        "cicid",
        days_to_date("arrdate", what="arrdate").alias("ARRIVAL_DATE"),
        days_to_date("depdate", what="depdate").alias("DEPARTURE_DATE"),
    )


def decode_with_default(records: DataFrame) -> DataFrame:
    return records.select("cicid", "i94mode", arrival_mode("i94mode").alias("ARRIVAL_MODE"))


def decode_or_null(records: DataFrame) -> DataFrame:
    return records.select("cicid", "i94visa", visa_category("i94visa").alias("VISA_CATEGORY"))


def decode_string(records: DataFrame) -> DataFrame:
    return records.select("cicid", F.col("gender").alias("gender_code"), gender("gender").alias("GENDER"))


def value_if(demographics: DataFrame) -> DataFrame:
    """Each demographic row's count where its category is 'White', else NULL."""
    return demographics.select(
        "City", "Race", F.when(F.col("Race") == "White", F.col("Count")).alias("white_count")
    )


CALENDAR_PARTS = ("DAY", "MONTH", "YEAR", "QUARTER", "DAYOFWEEK", "WEEKOFYEAR")


def _arrival_parts(records: DataFrame, names: list[str]) -> DataFrame:
    day = days_to_date("arrdate", what="arrdate")
    parts = dict(zip(CALENDAR_PARTS, calendar_columns(day)))
    return records.select("cicid", day.alias("ARRIVAL_DATE"), *[parts[n] for n in names])


def date_parts(records: DataFrame) -> DataFrame:
    """Day of month, month, year and quarter of each arrival date."""
    return _arrival_parts(records, ["DAY", "MONTH", "YEAR", "QUARTER"])


def date_day_of_week(records: DataFrame) -> DataFrame:
    """Weekday of each arrival date, Sunday 1 to Saturday 7."""
    return _arrival_parts(records, ["DAYOFWEEK"])


def date_iso_week(records: DataFrame) -> DataFrame:
    """ISO 8601 week of each arrival date."""
    return _arrival_parts(records, ["WEEKOFYEAR"])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

_ARR = "DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER)"

RENAME_POSITIONAL_SQL = (
    "SELECT "
    + ", ".join(
        f'"{src}" AS "{dst}"'
        for src, dst in zip(
            ["City", "State", "MedianAge", "MalePopulation", "FemalePopulation", "TotalPopulation",
             "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize", "StateCode", "Race", "Count"],
            DEMOGRAPHIC_SOURCE_HEADER,
        )
    )
    + " FROM city_demographics"
)
PROJECT_ALIAS_SQL = """
SELECT ident AS AIRPORT_ID, name AS AIRPORT_NAME, iata_code AS IATA_CODE, local_code AS LOCAL_CODE,
       coordinates AS COORDINATES, elevation_ft AS ELEVATION_FT FROM airports
"""
FILTER_EQUAL_SQL = "SELECT * FROM city_temperatures WHERE Country = 'United States'"
FILTER_AND_NOT_EQUAL_SQL = "SELECT * FROM airports WHERE iso_country = 'US' AND type <> 'closed'"
LOOKUP_JOIN_STRING_SQL = f"""
SELECT r.cicid, r.i94port, p.PORT_NAME FROM i94_records r LEFT JOIN ({DIM_PORT_SQL}) p ON p.PORT_ID = r.i94port
"""
LOOKUP_JOIN_NUMERIC_SQL = f"""
SELECT r.cicid, r.i94res, c.COUNTRY_NAME FROM i94_records r LEFT JOIN ({DIM_COUNTRY_SQL}) c ON c.COUNTRY_ID = r.i94res
"""
STAR_JOIN_SQL = f"""
SELECT r.cicid, r.i94res, r.i94port, r.i94addr, c.COUNTRY_NAME, p.PORT_NAME, s.STATE_ID, s.STATE_NAME
FROM i94_records r
LEFT JOIN ({DIM_COUNTRY_SQL}) c ON c.COUNTRY_ID = r.i94res
LEFT JOIN ({DIM_PORT_SQL}) p ON p.PORT_ID = r.i94port
LEFT JOIN ({DIM_STATE_SQL}) s ON s.STATE_ID = r.i94addr
"""
DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM i94_records"
GROUP_AVERAGE_SQL = "SELECT i94port, i94visa, avg(i94bir) AS mean_age FROM i94_records GROUP BY 1, 2"
PIVOT_AVERAGE_SQL = """
SELECT i94port, avg(CASE WHEN i94visa = 1 THEN i94bir END) AS business_age,
       avg(CASE WHEN i94visa = 2 THEN i94bir END) AS pleasure_age,
       avg(CASE WHEN i94visa = 3 THEN i94bir END) AS student_age
FROM i94_records GROUP BY 1
"""
SUBSTR_REGION_CODE_SQL = "SELECT ident, iso_region, substr(iso_region, 4, 2) AS STATE_ID FROM airports"
SUBSTR_YEAR_PREFIX_SQL = "SELECT City, dt, substr(CAST(dt AS VARCHAR), 1, 4) AS \"YEAR\" FROM city_temperatures"
CAST_NUMERIC_SQL = """
SELECT cicid, CAST(CAST(i94yr AS VARCHAR) AS DECIMAL(38,9)) AS "YEAR",
       CAST(CAST(i94bir AS VARCHAR) AS DECIMAL(38,9)) AS AGE,
       CAST(CAST(admnum AS VARCHAR) AS DECIMAL(38,9)) AS ADMISSION_NUMBER
FROM i94_records
"""
CAST_INT64_SQL = "SELECT cicid, arrdate, CAST(round(arrdate) AS BIGINT) AS arrival_day_number FROM i94_records"
EPOCH_DAYS_TO_DATE_SQL = f"""
SELECT cicid, {_ARR} AS ARRIVAL_DATE,
       DATE '1960-01-01' + CAST(round(depdate) AS INTEGER) AS DEPARTURE_DATE
FROM i94_records
"""
DECODE_WITH_DEFAULT_SQL = """
SELECT cicid, i94mode, CASE WHEN i94mode = 1 THEN 'Air' WHEN i94mode = 2 THEN 'Sea' WHEN i94mode = 3 THEN 'Land'
                            ELSE 'Not reported' END AS ARRIVAL_MODE FROM i94_records
"""
DECODE_OR_NULL_SQL = """
SELECT cicid, i94visa, CASE WHEN i94visa = 1 THEN 'Business' WHEN i94visa = 2 THEN 'Pleasure'
                            WHEN i94visa = 3 THEN 'Student' END AS VISA_CATEGORY FROM i94_records
"""
DECODE_STRING_SQL = """
SELECT cicid, gender AS gender_code, CASE WHEN gender = 'F' THEN 'FEMALE' WHEN gender = 'M' THEN 'MALE' ELSE 'UNKNOWN' END AS GENDER
FROM i94_records
"""
VALUE_IF_SQL = "SELECT City, Race, CASE WHEN Race = 'White' THEN \"Count\" END AS white_count FROM city_demographics"
DATE_PARTS_SQL = f"""
SELECT cicid, {_ARR} AS ARRIVAL_DATE, CAST(day({_ARR}) AS BIGINT) AS "DAY", CAST(month({_ARR}) AS BIGINT) AS "MONTH",
       CAST(year({_ARR}) AS BIGINT) AS "YEAR", CAST(quarter({_ARR}) AS BIGINT) AS "QUARTER"
FROM i94_records
"""
DATE_DAY_OF_WEEK_SQL = f"""
SELECT cicid, {_ARR} AS ARRIVAL_DATE, CAST(dayofweek({_ARR}) + 1 AS BIGINT) AS DAYOFWEEK FROM i94_records
"""
DATE_ISO_WEEK_SQL = f"""
SELECT cicid, {_ARR} AS ARRIVAL_DATE, CAST(weekofyear({_ARR}) AS BIGINT) AS WEEKOFYEAR FROM i94_records
"""
