"""The star schema: seven dimensions and the arrivals fact.

Each builder is a pure function from input DataFrames to the output table.
Every output is distinct over its whole row (NULLs equal), which is the
schema's only integrity rule: a country code listed under two names therefore
doubles its fact rows, and records that decode alike merge.

The `*_SQL` constants state the same tables in DuckDB SQL over the raw tables
(registered under their own names); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    arrival_mode,
    calendar_columns,
    days_to_date,
    gender,
    to_numeric,
    visa_category,
    year_prefix,
)
from starmart.operators.copies import repeated_filter, split_rows, unsigned_zeros
from starmart.operators.relational import DEFAULT_BROADCAST_ROWS, enrich, pivot_average

# Race categories averaged into the city dimension, and the column each becomes.
RACE_COLUMNS = {
    "White": "WHITE_POPULATION",
    "Black or African-American": "BLACK_POPULATION",
    "Asian": "ASIAN_POPULATION",
    "Hispanic or Latino": "LATINO_POPULATION",
    "American Indian and Alaska Native": "NATIVE_POPULATION",
}

# City attributes that identify one city dimension row: (input column, output column).
CITY_ATTRIBUTES = (
    ("City", "CITY_NAME"),
    ("State", "STATE_NAME"),
    ("StateCode", "STATE_ID"),
    ("MedianAge", "MEDIAN_AGE"),
    ("MalePopulation", "MALE_POPULATION"),
    ("FemalePopulation", "FEMALE_POPULATION"),
    ("TotalPopulation", "TOTAL_POPULATION"),
    ("NumberOfVeterans", "NUMBER_OF_VETERANS"),
    ("ForeignBorn", "FOREIGN_BORN"),
    ("AverageHouseholdSize", "AVERAGE_HOUSEHOLD_SIZE"),
)

US_COUNTRY = "United States"
US_ISO = "US"
CLOSED_TYPE = "closed"


def dim_country(countries: DataFrame) -> DataFrame:
    """Distinct (code, label) pairs of the country list, unchanged."""
    return countries.select(
        F.col("Code").alias("COUNTRY_ID"), F.col("I94CTRY").alias("COUNTRY_NAME")
    ).distinct()


def dim_port(ports: DataFrame) -> DataFrame:
    """Distinct (code, label) pairs of the port list; blanks and placeholders kept."""
    return ports.select(F.col("ID").alias("PORT_ID"), F.col("Port").alias("PORT_NAME")).distinct()


def dim_state(states: DataFrame) -> DataFrame:
    """Distinct (code, name) pairs of the destination state list."""
    return states.select(
        F.col("Code").alias("STATE_ID"), F.col("State").alias("STATE_NAME")
    ).distinct()


def dim_airport(airports: DataFrame) -> DataFrame:
    """Open US airports with the two-letter state cut from the region code ('US-CA' -> 'CA').

    Both comparisons are exact; a NULL type fails `!= 'closed'` and is dropped.
    The filters sit on bare columns so that they reach the Parquet scan.
    """
    return (
        airports.where((F.col("iso_country") == US_ISO) & (F.col("type") != CLOSED_TYPE))
        .select(
            F.substring("iso_region", 4, 2).alias("STATE_ID"),
            F.col("name").alias("AIRPORT_NAME"),
            F.col("iata_code").alias("IATA_CODE"),
            F.col("local_code").alias("LOCAL_CODE"),
            F.col("coordinates").alias("COORDINATES"),
            F.col("elevation_ft").alias("ELEVATION_FT"),
        )
        .distinct()
    )


def dim_weather(temperatures: DataFrame) -> DataFrame:
    """Distinct US monthly readings tagged by city and year; readings are not averaged."""
    return (
        temperatures.where(F.col("Country") == US_COUNTRY)
        .select(
            year_prefix("dt").alias("YEAR"),
            F.col("City").alias("CITY"),
            F.col("Country").alias("COUNTRY"),
            F.col("Latitude").alias("LATITUDE"),
            F.col("Longitude").alias("LONGITUDE"),
            F.col("AverageTemperature").alias("AVG_TEMPERATURE"),
        )
        .distinct()
    )


def dim_city_demo(demographics: DataFrame) -> DataFrame:
    """One row per set of city attributes, with the mean count of five race categories.

    A city whose rows disagree on an attribute forms two rows; NULL attributes
    group together; a missing category is NULL, never 0.
    """
    keys = [F.col(src).alias(out) for src, out in CITY_ATTRIBUTES]
    return pivot_average(demographics, keys, "Race", "Count", RACE_COLUMNS)


def fact_immigration(
    records: DataFrame,
    countries: DataFrame,
    ports: DataFrame,
    states: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    month: str | None = None,
) -> DataFrame:
    """Arrivals with names looked up, codes decoded, dates converted, duplicates removed.

    `countries`, `ports` and `states` are the dimension tables (dim_country,
    dim_port, dim_state).  The destination code comes from the state dimension,
    so an unknown code yields NULL.  Raises on NaN or infinite numbers and on
    day counts outside the years 1 to 9999.

    With `month` a column of that name holds the first day of the arrival month, and the facts of a month
    are gathered in tasks of even size; a month too large for one task is split.
    """
    lookups = [
        (countries.select("COUNTRY_ID", "COUNTRY_NAME").distinct(), "i94res", "COUNTRY_ID"),
        (ports.select("PORT_ID", "PORT_NAME").distinct(), "i94port", "PORT_ID"),
        (states.select("STATE_ID", "STATE_NAME").distinct(), "i94addr", "STATE_ID"),
    ]

    arrival = days_to_date("arrdate", what="arrdate")
    months = [month] if month else []

    def gathered(rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", month) if month else rows

    def facts(rows: DataFrame) -> DataFrame:
        return enrich(rows, lookups, max_broadcast_rows).select(
            F.col("cicid").alias("CICID"),
            to_numeric("i94yr", "i94yr").alias("YEAR"),
            to_numeric("i94mon", "i94mon").alias("MONTH"),
            F.col("COUNTRY_NAME").alias("COUNTRY_OF_ORIGIN"),
            F.col("PORT_NAME"),
            arrival.alias("ARRIVAL_DATE"),
            arrival_mode("i94mode").alias("ARRIVAL_MODE"),
            F.col("STATE_ID").alias("DESTINATION_STATE_ID"),
            F.col("STATE_NAME").alias("DESTINATION_STATE"),
            days_to_date("depdate", what="depdate").alias("DEPARTURE_DATE"),
            to_numeric("i94bir", "i94bir").alias("AGE"),
            visa_category("i94visa").alias("VISA_CATEGORY"),
            F.col("matflag").alias("MATCH_FLAG"),
            to_numeric("biryear", "biryear").alias("BIRTH_YEAR"),
            gender("gender").alias("GENDER"),
            F.col("insnum").alias("INS_NUMBER"),
            F.col("airline").alias("AIRLINE"),
            to_numeric("admnum", "admnum").alias("ADMISSION_NUMBER"),
            F.col("fltno").alias("FLIGHT_NUMBER"),
            F.col("visatype").alias("VISA_TYPE"),
            *months,
        )

    # The lookups give one record different names only, so facts can be equal only where a record id is repeated.
    found = repeated_filter(records, "cicid")
    if month:
        records = records.withColumn(month, F.trunc(arrival, "month"))
    again, once = split_rows(records, found, "cicid")
    # Records are gathered before they become facts, which are far wider.
    return unsigned_zeros(facts(gathered(once))).unionByName(gathered(facts(again).distinct()))


def dim_time(fact: DataFrame) -> DataFrame:
    """Calendar attributes of each arrival date present in the fact, NULL date included.

    No gaps are filled and departure dates are not added.
    """
    dates = fact.select(F.col("ARRIVAL_DATE").alias("DATE")).distinct()
    return dates.select("DATE", *calendar_columns("DATE"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

DIM_COUNTRY_SQL = "SELECT DISTINCT Code AS COUNTRY_ID, I94CTRY AS COUNTRY_NAME FROM country_codes"
DIM_PORT_SQL = "SELECT DISTINCT ID AS PORT_ID, Port AS PORT_NAME FROM port_codes"
DIM_STATE_SQL = "SELECT DISTINCT Code AS STATE_ID, State AS STATE_NAME FROM state_codes"

DIM_AIRPORT_SQL = """
SELECT DISTINCT substr(iso_region, 4, 2) AS STATE_ID, name AS AIRPORT_NAME,
       iata_code AS IATA_CODE, local_code AS LOCAL_CODE, coordinates AS COORDINATES,
       elevation_ft AS ELEVATION_FT
FROM airports
WHERE iso_country = 'US' AND type <> 'closed'
"""

DIM_WEATHER_SQL = """
SELECT DISTINCT substr(CAST(dt AS VARCHAR), 1, 4) AS "YEAR", City AS CITY, Country AS COUNTRY,
       Latitude AS LATITUDE, Longitude AS LONGITUDE, AverageTemperature AS AVG_TEMPERATURE
FROM city_temperatures
WHERE Country = 'United States'
"""

DIM_CITY_DEMO_SQL = """
SELECT City AS CITY_NAME, State AS STATE_NAME, StateCode AS STATE_ID, MedianAge AS MEDIAN_AGE,
       MalePopulation AS MALE_POPULATION, FemalePopulation AS FEMALE_POPULATION,
       TotalPopulation AS TOTAL_POPULATION, NumberOfVeterans AS NUMBER_OF_VETERANS,
       ForeignBorn AS FOREIGN_BORN, AverageHouseholdSize AS AVERAGE_HOUSEHOLD_SIZE,
       avg(CASE WHEN Race = 'White' THEN "Count" END) AS WHITE_POPULATION,
       avg(CASE WHEN Race = 'Black or African-American' THEN "Count" END) AS BLACK_POPULATION,
       avg(CASE WHEN Race = 'Asian' THEN "Count" END) AS ASIAN_POPULATION,
       avg(CASE WHEN Race = 'Hispanic or Latino' THEN "Count" END) AS LATINO_POPULATION,
       avg(CASE WHEN Race = 'American Indian and Alaska Native' THEN "Count" END) AS NATIVE_POPULATION
FROM city_demographics
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
"""

FACT_IMMIGRATION_SQL = f"""
SELECT DISTINCT
  r.cicid AS CICID,
  CAST(CAST(r.i94yr AS VARCHAR) AS DECIMAL(38,9)) AS "YEAR",
  CAST(CAST(r.i94mon AS VARCHAR) AS DECIMAL(38,9)) AS "MONTH",
  c.COUNTRY_NAME AS COUNTRY_OF_ORIGIN,
  p.PORT_NAME AS PORT_NAME,
  DATE '1960-01-01' + CAST(round(r.arrdate) AS INTEGER) AS ARRIVAL_DATE,
  CASE WHEN r.i94mode = 1 THEN 'Air' WHEN r.i94mode = 2 THEN 'Sea'
       WHEN r.i94mode = 3 THEN 'Land' ELSE 'Not reported' END AS ARRIVAL_MODE,
  s.STATE_ID AS DESTINATION_STATE_ID,
  s.STATE_NAME AS DESTINATION_STATE,
  DATE '1960-01-01' + CAST(round(r.depdate) AS INTEGER) AS DEPARTURE_DATE,
  CAST(CAST(r.i94bir AS VARCHAR) AS DECIMAL(38,9)) AS AGE,
  CASE WHEN r.i94visa = 1 THEN 'Business' WHEN r.i94visa = 2 THEN 'Pleasure'
       WHEN r.i94visa = 3 THEN 'Student' END AS VISA_CATEGORY,
  r.matflag AS MATCH_FLAG,
  CAST(CAST(r.biryear AS VARCHAR) AS DECIMAL(38,9)) AS BIRTH_YEAR,
  CASE WHEN r.gender = 'F' THEN 'FEMALE' WHEN r.gender = 'M' THEN 'MALE' ELSE 'UNKNOWN' END AS GENDER,
  r.insnum AS INS_NUMBER,
  r.airline AS AIRLINE,
  CAST(CAST(r.admnum AS VARCHAR) AS DECIMAL(38,9)) AS ADMISSION_NUMBER,
  r.fltno AS FLIGHT_NUMBER,
  r.visatype AS VISA_TYPE
FROM i94_records r
LEFT JOIN ({DIM_COUNTRY_SQL}) c ON c.COUNTRY_ID = r.i94res
LEFT JOIN ({DIM_PORT_SQL}) p ON p.PORT_ID = r.i94port
LEFT JOIN ({DIM_STATE_SQL}) s ON s.STATE_ID = r.i94addr
"""

DIM_TIME_SQL = f"""
SELECT DISTINCT ARRIVAL_DATE AS "DATE",
       CAST(day(ARRIVAL_DATE) AS BIGINT) AS "DAY",
       CAST(month(ARRIVAL_DATE) AS BIGINT) AS "MONTH",
       CAST(year(ARRIVAL_DATE) AS BIGINT) AS "YEAR",
       CAST(quarter(ARRIVAL_DATE) AS BIGINT) AS "QUARTER",
       CAST(dayofweek(ARRIVAL_DATE) + 1 AS BIGINT) AS DAYOFWEEK,
       CAST(weekofyear(ARRIVAL_DATE) AS BIGINT) AS WEEKOFYEAR
FROM ({FACT_IMMIGRATION_SQL}) fact
"""


def with_fact(sql: str) -> str:
    """Prefix a query over `fact` (and the raw tables) with the fact as a CTE."""
    return f"WITH fact AS ({FACT_IMMIGRATION_SQL})\n{sql}"
