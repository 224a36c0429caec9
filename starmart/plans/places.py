"""Reports on places: airports, city demographics and monthly city temperatures.

A temperature "place" is the exact text of (City, Country, Latitude,
Longitude).  Temperature reports work on distinct rows, so repeated copies of
a reading never weigh twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.nearest import nearest_place, position
from starmart.plans.warehouse import (
    CLOSED_TYPE,
    DIM_AIRPORT_SQL,
    DIM_CITY_DEMO_SQL,
    US_COUNTRY,
    US_ISO,
    with_fact,
)

PLACE = ["City", "Country", "Latitude", "Longitude"]

# Years whose monthly means form the climate baseline of the anomaly report.
BASELINE_YEARS = (1951, 1980)

# Fewest complete years for which a warming trend is reported.
MIN_TREND_YEARS = 30


def _year_of(dt: Column) -> Column:
    return F.substring(dt, 1, 4).cast("int")


def _month_of(dt: Column) -> Column:
    return F.substring(dt, 6, 2).cast("int")


# ---------------------------------------------------------------------------
# Airports


def airport_counts_by_state(airports: DataFrame) -> DataFrame:
    """US airports per state and facility type, closed ones included."""
    us = airports.where(F.col("iso_country") == US_ISO)
    per_airport = us.groupBy(
        F.substring("iso_region", 4, 2).alias("STATE_ID"), "type", "ident"
    ).agg(F.max(F.col("iata_code").isNotNull()).alias("has_iata"))
    return per_airport.groupBy("STATE_ID", "type").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count(F.when(F.col("has_iata"), 1)).alias("with_iata"),
    )


def airport_elevation_by_state(airport_dim: DataFrame) -> DataFrame:
    """Elevation statistics of the airport dimension per state."""
    e = F.col("ELEVATION_FT")
    return airport_dim.groupBy("STATE_ID").agg(
        F.count(F.lit(1)).alias("airports"),
        F.min(e).alias("min_elevation"),
        F.max(e).alias("max_elevation"),
        F.avg(e).alias("mean_elevation"),
        F.count(F.when(e.isNull(), 1)).alias("unknown_elevation"),
    )


def _degrees(text: str, letters: str) -> Column:
    """Signed degrees of a text like '41.52N'; the second letter means south or west."""
    size = F.regexp_extract(text, rf"^\s*([0-9.]+)\s*[{letters}]\s*$", 1).try_cast("double")
    return F.when(F.rtrim(text).endswith(letters[1]), -size).otherwise(size)


def airport_nearest_weather_place(airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """The nearest US temperature place of each open US airport, with its great-circle distance.

    An airport whose coordinates can't be read keeps its row, without a place.
    """
    pair = r"^\s*([+-]?[0-9.]+)\s*,\s*([+-]?[0-9.]+)\s*$"
    longitude, latitude = (F.regexp_extract("coordinates", pair, i).try_cast("double") for i in (1, 2))
    open_us = airports.where((F.col("iso_country") == US_ISO) & (F.col("type") != CLOSED_TYPE))
    points = open_us.groupBy("ident").agg(F.min("coordinates").alias("coordinates"))
    label = ["CITY", "LATITUDE", "LONGITUDE"]
    places = (
        temperatures.where(F.col("Country") == US_COUNTRY)
        .select(F.col("City").alias("CITY"), F.col("Latitude").alias("LATITUDE"), F.col("Longitude").alias("LONGITUDE"))
        .distinct()
        .withColumn("position", position(_degrees("LATITUDE", "NS"), _degrees("LONGITUDE", "EW")))
    )
    nearest = nearest_place(points.withColumn("position", position(latitude, longitude)), places, "ident", label)
    return points.select("ident").join(nearest, "ident", "left").select("ident", *label, "distance_km")


# ---------------------------------------------------------------------------
# City demographics


def largest_cities_by_state(city_dim: DataFrame, top: int = 5) -> DataFrame:
    """The `top` most populous cities of each state; a city split by conflicts counts once."""
    cities = (
        city_dim.where(F.col("STATE_ID").isNotNull())
        .groupBy("STATE_ID", "CITY_NAME")
        .agg(F.max("TOTAL_POPULATION").alias("TOTAL_POPULATION"))
    )
    w = Window.partitionBy("STATE_ID").orderBy(
        F.col("TOTAL_POPULATION").desc(), F.col("CITY_NAME").asc()
    )
    return (
        cities.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("STATE_ID", "rank", "CITY_NAME", "TOTAL_POPULATION")
    )


def state_demographic_summary(city_dim: DataFrame) -> DataFrame:
    """Per state city population, veterans and foreign-born, and population-weighted median age."""
    pop = F.col("TOTAL_POPULATION")
    fb = F.col("FOREIGN_BORN")
    age = F.col("MEDIAN_AGE")
    both = age.isNotNull() & pop.isNotNull()
    return city_dim.groupBy("STATE_ID").agg(
        F.countDistinct("CITY_NAME").alias("cities"),
        F.sum(pop).cast("long").alias("population"),
        F.sum("NUMBER_OF_VETERANS").cast("long").alias("veterans"),
        F.sum(fb).cast("long").alias("foreign_born"),
        F.try_divide(F.sum(fb), F.sum(F.when(fb.isNotNull(), pop))).alias("foreign_born_share"),
        F.try_divide(
            F.sum(F.when(both, age * pop)), F.sum(F.when(both, pop))
        ).alias("weighted_median_age"),
    )


def race_totals_by_state(demographics: DataFrame) -> DataFrame:
    """People per race category and state, summed over distinct rows (categories compared exactly)."""
    count = F.col("Count")
    return (
        demographics.distinct()
        .groupBy(F.col("StateCode").alias("STATE_ID"), "Race")
        .agg(
            F.sum(count).cast("long").alias("people"),
            F.countDistinct(F.when(count.isNotNull(), F.col("City"))).alias("cities"),
        )
    )


# The city attributes that must agree across one city's demographic rows.
CITY_ATTRIBUTE_INPUTS = (
    "State", "MedianAge", "MalePopulation", "FemalePopulation", "TotalPopulation",
    "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize",
)


def city_demo_conflicts(demographics: DataFrame) -> DataFrame:
    """Cities whose rows disagree on an attribute, with the number of attribute sets."""
    sets = demographics.groupBy("City", "StateCode", *CITY_ATTRIBUTE_INPUTS).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        sets.groupBy(F.col("City").alias("CITY_NAME"), F.col("StateCode").alias("STATE_ID"))
        .agg(F.count(F.lit(1)).alias("attribute_sets"), F.sum("n").cast("long").alias("row_count"))
        .where(F.col("attribute_sets") > 1)
    )


# ---------------------------------------------------------------------------
# Temperatures


def city_temperature_annual(temperatures: DataFrame) -> DataFrame:
    """Annual mean, minimum and maximum per place, with the number of months behind them."""
    d = temperatures.distinct()
    return d.groupBy(*PLACE, _year_of(F.col("dt")).alias("year")).agg(
        F.countDistinct(F.when(F.col("AverageTemperature").isNotNull(), F.col("dt"))).alias("months"),
        F.avg(F.col("AverageTemperature")).alias("mean_temperature"),
        F.min(F.col("AverageTemperature")).alias("min_temperature"),
        F.max(F.col("AverageTemperature")).alias("max_temperature"),
    )


def city_temperature_trend(temperatures: DataFrame, min_years: int = MIN_TREND_YEARS) -> DataFrame:
    """Least-squares warming per century of each US place over its complete years."""
    annual = city_temperature_annual(temperatures.where(F.col("Country") == US_COUNTRY))
    complete = F.col("months") == 12
    year = F.when(complete, F.col("year"))
    mean = F.when(complete, F.col("mean_temperature"))
    out = annual.groupBy(*PLACE).agg(
        F.count(year).alias("years"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        F.regr_slope(mean, year.cast("double")).alias("slope"),
    )
    return out.select(
        *PLACE,
        "years",
        "first_year",
        "last_year",
        F.when(F.col("years") >= min_years, F.col("slope") * 100).alias("slope_per_century"),
    )


def weather_monthly_anomaly(temperatures: DataFrame, baseline_years=BASELINE_YEARS) -> DataFrame:
    """Each reading's departure from its place's baseline mean for that calendar month."""
    first, last = baseline_years
    d = temperatures.distinct().where(F.col("AverageTemperature").isNotNull())
    dt = F.col("dt")
    w = Window.partitionBy(*PLACE, _month_of(dt))
    baseline = F.avg(F.when(_year_of(dt).between(first, last), F.col("AverageTemperature"))).over(w)
    return d.select(*PLACE, "dt", "AverageTemperature", baseline.alias("baseline")).withColumn(
        "anomaly", F.col("AverageTemperature") - F.col("baseline")
    )


def weather_coverage_by_city(temperatures: DataFrame) -> DataFrame:
    """First and last month, months present, months without a reading, gaps and copies per place."""
    cols = temperatures.columns
    copies = temperatures.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_month = copies.groupBy(*PLACE, "dt").agg(
        F.sum("n").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max(F.col("AverageTemperature").isNotNull()).alias("has_reading"),
    )
    out = per_month.groupBy(*PLACE).agg(
        F.min("dt").alias("first_month"),
        F.max("dt").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
        F.count(F.when(~F.col("has_reading"), 1)).alias("missing_readings"),
        (F.sum("raw_rows") - F.sum("distinct_rows")).cast("long").alias("repeated_rows"),
    )

    def idx(c: str) -> Column:
        return _year_of(F.col(c)) * 12 + _month_of(F.col(c))

    span = idx("last_month") - idx("first_month") + 1
    return out.select(
        *PLACE,
        "first_month",
        "last_month",
        "months",
        "missing_readings",
        (span - F.col("months")).cast("long").alias("gap_months"),
        "repeated_rows",
    )


def arrivals_vs_climate_by_state(
    fact: DataFrame, city_dim: DataFrame, temperatures: DataFrame, year: int = 2012
) -> DataFrame:
    """Destination-state arrivals beside the mean `year` temperature of the state's listed cities.

    A US temperature place belongs to every state whose listed cities include
    its city name; only places with all twelve months of `year` count.
    """
    annual = city_temperature_annual(
        temperatures.where(F.col("Country") == US_COUNTRY)
    ).where((F.col("year") == year) & (F.col("months") == 12))
    city_states = city_dim.select("CITY_NAME", "STATE_ID").distinct()
    climate = (
        annual.join(city_states, annual["City"] == city_states["CITY_NAME"])
        .groupBy(F.col("STATE_ID").alias("DESTINATION_STATE_ID"))
        .agg(
            F.count(F.lit(1)).alias("places"),
            F.avg("mean_temperature").alias("mean_temperature_2012"),
        )
    )
    arrivals = (
        fact.where(F.col("DESTINATION_STATE_ID").isNotNull())
        .groupBy("DESTINATION_STATE_ID")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    return arrivals.join(climate, "DESTINATION_STATE_ID", "left").select(
        "DESTINATION_STATE_ID",
        "arrivals",
        F.coalesce(F.col("places"), F.lit(0)).cast("long").alias("places"),
        "mean_temperature_2012",
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

AIRPORT_COUNTS_BY_STATE_SQL = """
SELECT substr(iso_region, 4, 2) AS STATE_ID, type, count(DISTINCT ident) AS airports,
       count(DISTINCT ident) FILTER (WHERE iata_code IS NOT NULL) AS with_iata
FROM airports WHERE iso_country = 'US' GROUP BY 1, 2
"""

AIRPORT_ELEVATION_BY_STATE_SQL = f"""
SELECT STATE_ID, count(*) AS airports, min(ELEVATION_FT) AS min_elevation,
       max(ELEVATION_FT) AS max_elevation, avg(ELEVATION_FT) AS mean_elevation,
       count(*) FILTER (WHERE ELEVATION_FT IS NULL) AS unknown_elevation
FROM ({DIM_AIRPORT_SQL}) d GROUP BY 1
"""

LARGEST_CITIES_BY_STATE_SQL = f"""
SELECT STATE_ID, "rank", CITY_NAME, TOTAL_POPULATION FROM (
  SELECT STATE_ID, CITY_NAME, TOTAL_POPULATION,
         CAST(row_number() OVER (PARTITION BY STATE_ID ORDER BY TOTAL_POPULATION DESC, CITY_NAME) AS INT) AS "rank"
  FROM (SELECT STATE_ID, CITY_NAME, max(TOTAL_POPULATION) AS TOTAL_POPULATION
        FROM ({DIM_CITY_DEMO_SQL}) d WHERE STATE_ID IS NOT NULL GROUP BY 1, 2) c) r
WHERE "rank" <= 5
"""

STATE_DEMOGRAPHIC_SUMMARY_SQL = f"""
SELECT STATE_ID, count(DISTINCT CITY_NAME) AS cities, sum(TOTAL_POPULATION) AS population,
       sum(NUMBER_OF_VETERANS) AS veterans, sum(FOREIGN_BORN) AS foreign_born,
       sum(FOREIGN_BORN) / sum(CASE WHEN FOREIGN_BORN IS NOT NULL THEN TOTAL_POPULATION END) AS foreign_born_share,
       sum(CASE WHEN MEDIAN_AGE IS NOT NULL AND TOTAL_POPULATION IS NOT NULL THEN MEDIAN_AGE * TOTAL_POPULATION END)
         / sum(CASE WHEN MEDIAN_AGE IS NOT NULL AND TOTAL_POPULATION IS NOT NULL THEN TOTAL_POPULATION END)
         AS weighted_median_age
FROM ({DIM_CITY_DEMO_SQL}) d GROUP BY 1
"""

RACE_TOTALS_BY_STATE_SQL = """
SELECT StateCode AS STATE_ID, Race, sum("Count") AS people,
       count(DISTINCT City) FILTER (WHERE "Count" IS NOT NULL) AS cities
FROM (SELECT DISTINCT * FROM city_demographics) d GROUP BY 1, 2
"""

CITY_DEMO_CONFLICTS_SQL = """
SELECT City AS CITY_NAME, StateCode AS STATE_ID, count(*) AS attribute_sets, sum(n) AS row_count
FROM (SELECT City, StateCode, State, MedianAge, MalePopulation, FemalePopulation, TotalPopulation,
             NumberOfVeterans, ForeignBorn, AverageHouseholdSize, count(*) AS n
      FROM city_demographics GROUP BY ALL) s
GROUP BY 1, 2 HAVING count(*) > 1
"""

CITY_TEMPERATURE_ANNUAL_SQL = """
SELECT City, Country, Latitude, Longitude, CAST(substr(dt, 1, 4) AS INT) AS "year",
       count(DISTINCT dt) FILTER (WHERE AverageTemperature IS NOT NULL) AS months,
       avg(AverageTemperature) AS mean_temperature, min(AverageTemperature) AS min_temperature,
       max(AverageTemperature) AS max_temperature
FROM (SELECT DISTINCT * FROM city_temperatures) d GROUP BY 1, 2, 3, 4, 5
"""

CITY_TEMPERATURE_TREND_SQL = f"""
SELECT City, Country, Latitude, Longitude,
       count(*) FILTER (WHERE months = 12) AS years,
       min("year") FILTER (WHERE months = 12) AS first_year,
       max("year") FILTER (WHERE months = 12) AS last_year,
       CASE WHEN count(*) FILTER (WHERE months = 12) >= 30
            THEN 100 * regr_slope(mean_temperature, "year") FILTER (WHERE months = 12) END AS slope_per_century
FROM ({CITY_TEMPERATURE_ANNUAL_SQL}) a
WHERE Country = 'United States'
GROUP BY 1, 2, 3, 4
"""

WEATHER_MONTHLY_ANOMALY_SQL = """
SELECT City, Country, Latitude, Longitude, dt, AverageTemperature, baseline,
       AverageTemperature - baseline AS anomaly
FROM (SELECT *, avg(CASE WHEN CAST(substr(dt, 1, 4) AS INT) BETWEEN 1951 AND 1980 THEN AverageTemperature END)
                  OVER (PARTITION BY City, Country, Latitude, Longitude, substr(dt, 6, 2)) AS baseline
      FROM (SELECT DISTINCT * FROM city_temperatures) d) b
WHERE AverageTemperature IS NOT NULL
"""

WEATHER_COVERAGE_BY_CITY_SQL = """
WITH raw AS (SELECT City, Country, Latitude, Longitude, count(*) AS n FROM city_temperatures GROUP BY 1, 2, 3, 4),
     d AS (SELECT DISTINCT * FROM city_temperatures),
     m AS (SELECT City, Country, Latitude, Longitude, dt, bool_or(AverageTemperature IS NOT NULL) AS has
           FROM d GROUP BY 1, 2, 3, 4, 5),
     dn AS (SELECT City, Country, Latitude, Longitude, count(*) AS n FROM d GROUP BY 1, 2, 3, 4)
SELECT m.City, m.Country, m.Latitude, m.Longitude, min(dt) AS first_month, max(dt) AS last_month,
       count(*) AS months, count(*) FILTER (WHERE NOT has) AS missing_readings,
       (CAST(substr(max(dt), 1, 4) AS INT) * 12 + CAST(substr(max(dt), 6, 2) AS INT))
         - (CAST(substr(min(dt), 1, 4) AS INT) * 12 + CAST(substr(min(dt), 6, 2) AS INT)) + 1 - count(*) AS gap_months,
       max(raw.n) - max(dn.n) AS repeated_rows
FROM m JOIN raw USING (City, Country, Latitude, Longitude) JOIN dn USING (City, Country, Latitude, Longitude)
GROUP BY 1, 2, 3, 4
"""

ARRIVALS_VS_CLIMATE_BY_STATE_SQL = with_fact(f"""
, annual AS ({CITY_TEMPERATURE_ANNUAL_SQL})
, cs AS (SELECT DISTINCT CITY_NAME, STATE_ID FROM ({DIM_CITY_DEMO_SQL}) d)
, climate AS (SELECT cs.STATE_ID, count(*) AS places, avg(a.mean_temperature) AS t
              FROM annual a JOIN cs ON cs.CITY_NAME = a.City
              WHERE a.Country = 'United States' AND a."year" = 2012 AND a.months = 12
              GROUP BY 1)
SELECT f.DESTINATION_STATE_ID, count(*) AS arrivals, coalesce(max(c.places), 0) AS places,
       max(c.t) AS mean_temperature_2012
FROM fact f LEFT JOIN climate c ON c.STATE_ID = f.DESTINATION_STATE_ID
WHERE f.DESTINATION_STATE_ID IS NOT NULL
GROUP BY 1
""")

# Every airport against every place.
AIRPORT_NEAREST_WEATHER_PLACE_SQL = """
WITH points AS (
  SELECT ident, radians(TRY_CAST(split_part(coordinates, ',', 1) AS DOUBLE)) AS lon,
         radians(TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE)) AS lat
  FROM airports WHERE iso_country = 'US' AND type <> 'closed'
), places AS (
  SELECT DISTINCT City AS CITY, Latitude AS LATITUDE, Longitude AS LONGITUDE,
         radians(CAST(rtrim(Latitude, 'NS') AS DOUBLE) * CASE WHEN Latitude LIKE '%S' THEN -1 ELSE 1 END) AS la,
         radians(CAST(rtrim(Longitude, 'EW') AS DOUBLE) * CASE WHEN Longitude LIKE '%W' THEN -1 ELSE 1 END) AS lo
  FROM city_temperatures WHERE Country = 'United States'
), pairs AS (
  SELECT *, 2 * 6371 * asin(sqrt(sin((la - lat) / 2) ** 2 + cos(la) * cos(lat) * sin((lo - lon) / 2) ** 2)) AS km
  FROM points LEFT JOIN places ON lat IS NOT NULL
)
SELECT ident, CITY, LATITUDE, LONGITUDE, km AS distance_km FROM pairs
QUALIFY row_number() OVER (PARTITION BY ident ORDER BY round(km, 6), CITY, LATITUDE, LONGITUDE) = 1
"""
