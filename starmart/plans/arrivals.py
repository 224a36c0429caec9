"""Reports over the arrivals fact: volumes, shares, rankings and calendars.

Every report aggregates first (partial aggregation runs before the shuffle,
so a hot port or country costs one combined row per task), and only then
applies windows.  Window partitions therefore hold aggregated rows - a few
hundred ports per month, a few categories per state - never raw records.
Totals for shares come from a window over the aggregate, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.warehouse import DIM_AIRPORT_SQL, with_fact

def _arrival_date() -> Column:
    return F.col("ARRIVAL_DATE")


def _year() -> Column:
    return F.year(_arrival_date()).alias("arrival_year")


def _month() -> Column:
    return F.month(_arrival_date()).alias("arrival_month")


def _arrivals() -> Column:
    return F.count(F.lit(1)).alias("arrivals")


def _share_of(total_keys: list[str], value: str = "arrivals") -> Column:
    w = Window.partitionBy(*total_keys)
    return F.col(value) / F.sum(value).over(w)


def arrivals_by_country_month(fact: DataFrame) -> DataFrame:
    """Monthly arrivals per country of origin; NULL country and NULL date are groups."""
    return fact.groupBy("COUNTRY_OF_ORIGIN", _year(), _month()).agg(_arrivals())


def arrivals_by_port_day(fact: DataFrame) -> DataFrame:
    """Daily arrivals per port name (kept exactly), with the air arrivals among them."""
    return fact.groupBy("PORT_NAME", "ARRIVAL_DATE").agg(
        _arrivals(),
        F.count(F.when(F.col("ARRIVAL_MODE") == "Air", 1)).alias("air_arrivals"),
    )


def arrivals_by_state_visa(fact: DataFrame) -> DataFrame:
    """Arrivals per destination state and visa category, with the category's share of the state."""
    counts = fact.groupBy("DESTINATION_STATE_ID", "VISA_CATEGORY").agg(_arrivals())
    return counts.withColumn("share", _share_of(["DESTINATION_STATE_ID"]))


def top_ports_by_month(fact: DataFrame, top: int = 10) -> DataFrame:
    """The `top` busiest ports of each arrival month; ties are cut by port name."""
    counts = (
        fact.where(F.col("PORT_NAME").isNotNull() & _arrival_date().isNotNull())
        .groupBy(_year(), _month(), "PORT_NAME")
        .agg(_arrivals())
    )
    w = Window.partitionBy("arrival_year", "arrival_month").orderBy(
        F.col("arrivals").desc(), F.col("PORT_NAME").asc()
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("arrival_year", "arrival_month", "rank", "PORT_NAME", "arrivals")
    )


def top_origin_countries(fact: DataFrame, top: int = 20) -> DataFrame:
    """The `top` countries of origin by arrivals, with their share of all fact rows."""
    counts = fact.groupBy("COUNTRY_OF_ORIGIN").agg(_arrivals())
    # One row per country label: the global window below sorts that small table only.
    ranked = counts.withColumn("share", F.col("arrivals") / F.sum("arrivals").over(Window.partitionBy()))
    ranked = ranked.where(F.col("COUNTRY_OF_ORIGIN").isNotNull())
    w = Window.orderBy(F.col("arrivals").desc(), F.col("COUNTRY_OF_ORIGIN").asc())
    return (
        ranked.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("rank", "COUNTRY_OF_ORIGIN", "arrivals", "share")
    )


def arrival_mode_share_by_port(fact: DataFrame) -> DataFrame:
    """How each port's arrivals split between the arrival modes."""
    counts = fact.groupBy("PORT_NAME", "ARRIVAL_MODE").agg(_arrivals())
    return counts.withColumn("share", _share_of(["PORT_NAME"]))


def airline_share_by_port(fact: DataFrame) -> DataFrame:
    """Carrier share of each port's air arrivals, ranked within the port."""
    counts = (
        fact.where(
            (F.col("ARRIVAL_MODE") == "Air")
            & F.col("PORT_NAME").isNotNull()
            & F.col("AIRLINE").isNotNull()
        )
        .groupBy("PORT_NAME", "AIRLINE")
        .agg(_arrivals())
    )
    w = Window.partitionBy("PORT_NAME").orderBy(F.col("arrivals").desc(), F.col("AIRLINE").asc())
    return counts.select(
        "PORT_NAME",
        "AIRLINE",
        "arrivals",
        _share_of(["PORT_NAME"]).alias("share"),
        F.row_number().over(w).alias("rank"),
    )


def age_band(age: Column) -> Column:
    """'0-17', '18-34', '35-54', '55-74', '75+' by whole years; 'unknown' for NULL or negative."""
    whole = F.floor(age)
    return (
        F.when(age.isNull() | (age < 0), "unknown")
        .when(whole <= 17, "0-17")
        .when(whole <= 34, "18-34")
        .when(whole <= 54, "35-54")
        .when(whole <= 74, "55-74")
        .otherwise("75+")
    )


def gender_age_profile(fact: DataFrame) -> DataFrame:
    """Arrivals per country of origin, gender and age band."""
    return fact.groupBy(
        "COUNTRY_OF_ORIGIN", "GENDER", age_band(F.col("AGE")).alias("age_band")
    ).agg(_arrivals())


def visa_category_trend(fact: DataFrame) -> DataFrame:
    """Yearly arrivals per visa category and type, with growth over the year before."""
    counts = (
        fact.where(_arrival_date().isNotNull())
        .groupBy(_year(), "VISA_CATEGORY", "VISA_TYPE")
        .agg(_arrivals())
    )
    w = Window.partitionBy("VISA_CATEGORY", "VISA_TYPE").orderBy("arrival_year")
    prev = F.when(
        F.lag("arrival_year").over(w) == F.col("arrival_year") - 1, F.lag("arrivals").over(w)
    )
    return counts.withColumn("previous_arrivals", prev).withColumn(
        "growth", F.col("arrivals") / F.col("previous_arrivals") - 1
    )


def origin_destination_matrix(fact: DataFrame) -> DataFrame:
    """Arrivals from each country to each destination state, with the state's rank for the country."""
    counts = fact.groupBy("COUNTRY_OF_ORIGIN", "DESTINATION_STATE_ID").agg(_arrivals())
    w = Window.partitionBy("COUNTRY_OF_ORIGIN").orderBy(F.col("arrivals").desc())
    return counts.select(
        "COUNTRY_OF_ORIGIN",
        "DESTINATION_STATE_ID",
        "arrivals",
        F.rank().over(w).alias("destination_rank"),
        _share_of(["COUNTRY_OF_ORIGIN"]).alias("country_share"),
    )


# Arrival modes as pivot columns: (label in the fact, output column).
MODE_COLUMNS = (("Air", "air"), ("Sea", "sea"), ("Land", "land"), ("Not reported", "not_reported"))


def port_mode_pivot(fact: DataFrame) -> DataFrame:
    """One row per port with a count column per arrival mode (0 when none) and the total."""
    mode = F.col("ARRIVAL_MODE")
    return fact.groupBy("PORT_NAME").agg(
        *[F.count(F.when(mode == label, 1)).alias(out) for label, out in MODE_COLUMNS],
        F.count(F.lit(1)).alias("total"),
    )


def arrivals_per_capita_by_state(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Arrivals per destination state per 100,000 people of the state's listed cities.

    `cities` is the city dimension; its rows are small per state, so the
    population total is aggregated first and joined to the state counts.
    """
    arrivals = (
        fact.where(F.col("DESTINATION_STATE_ID").isNotNull())
        .groupBy("DESTINATION_STATE_ID")
        .agg(_arrivals())
    )
    population = cities.groupBy(F.col("STATE_ID").alias("DESTINATION_STATE_ID")).agg(
        F.sum("TOTAL_POPULATION").cast("long").alias("city_population")
    )
    out = arrivals.join(population, "DESTINATION_STATE_ID", "left")
    pop = F.col("city_population")
    return out.withColumn(
        "arrivals_per_100k",
        F.when(pop.isNotNull() & (pop != 0), F.col("arrivals") * F.lit(100000) / pop),
    )


def weekday_arrival_pattern(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean arrivals per weekday and year, over the dates of the calendar dimension."""
    per_day = (
        fact.where(_arrival_date().isNotNull()).groupBy("ARRIVAL_DATE").agg(_arrivals())
    )
    days = calendar.where(F.col("DATE").isNotNull())
    joined = days.join(per_day, days["DATE"] == per_day["ARRIVAL_DATE"], "left")
    return (
        joined.groupBy("YEAR", "DAYOFWEEK")
        .agg(
            F.coalesce(F.sum("arrivals"), F.lit(0)).cast("long").alias("arrivals"),
            F.count(F.lit(1)).alias("days"),
        )
        .withColumn("mean_per_day", F.col("arrivals") / F.col("days"))
    )


def quarterly_arrivals_by_state(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Arrivals per destination state and calendar quarter, ranked within the quarter."""
    per_day = (
        fact.where(_arrival_date().isNotNull())
        .groupBy("ARRIVAL_DATE", "DESTINATION_STATE_ID")
        .agg(_arrivals())
    )
    days = calendar.where(F.col("DATE").isNotNull()).select("DATE", "YEAR", "QUARTER")
    joined = per_day.join(days, per_day["ARRIVAL_DATE"] == days["DATE"], "inner")
    counts = joined.groupBy("YEAR", "QUARTER", "DESTINATION_STATE_ID").agg(
        F.sum("arrivals").cast("long").alias("arrivals")
    )
    w = Window.partitionBy("YEAR", "QUARTER").orderBy(F.col("arrivals").desc())
    return counts.withColumn("state_rank", F.rank().over(w))


def _monthly_port_counts(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("PORT_NAME").isNotNull() & _arrival_date().isNotNull())
        .groupBy("PORT_NAME", _year(), _month())
        .agg(_arrivals())
    )


def port_month_yoy_change(fact: DataFrame) -> DataFrame:
    """Monthly arrivals per port against the same month a year earlier."""
    counts = _monthly_port_counts(fact)
    year_ago = counts.select(
        "PORT_NAME",
        (F.col("arrival_year") + 1).alias("arrival_year"),
        "arrival_month",
        F.col("arrivals").alias("year_ago_arrivals"),
    )
    out = counts.join(year_ago, ["PORT_NAME", "arrival_year", "arrival_month"], "left")
    ago = F.coalesce(F.col("year_ago_arrivals"), F.lit(0)).cast("long")
    return out.select(
        "PORT_NAME",
        "arrival_year",
        "arrival_month",
        "arrivals",
        ago.alias("year_ago_arrivals"),
        (F.col("arrivals") - ago).alias("change"),
        F.when(ago != 0, F.col("arrivals") / ago).alias("ratio"),
    )


def rolling_7day_arrivals_by_port(fact: DataFrame, days: int = 7) -> DataFrame:
    """Daily arrivals per port with the total over the trailing `days` calendar days."""
    per_day = (
        fact.where(F.col("PORT_NAME").isNotNull() & _arrival_date().isNotNull())
        .groupBy("PORT_NAME", "ARRIVAL_DATE")
        .agg(_arrivals())
    )
    day_number = F.datediff(F.col("ARRIVAL_DATE"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("PORT_NAME").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return per_day.withColumn("rolling_7d", F.sum("arrivals").over(w).cast("long"))


def year_to_date_by_country(fact: DataFrame) -> DataFrame:
    """Monthly arrivals per country with the running total since January of that year."""
    counts = (
        fact.where(_arrival_date().isNotNull())
        .groupBy("COUNTRY_OF_ORIGIN", _year(), _month())
        .agg(_arrivals())
    )
    w = (
        Window.partitionBy("COUNTRY_OF_ORIGIN", "arrival_year")
        .orderBy("arrival_month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return counts.withColumn("year_to_date", F.sum("arrivals").over(w).cast("long"))


def seasonal_share_by_country(fact: DataFrame) -> DataFrame:
    """Each calendar month's share of a country's arrivals over all years, peak months flagged."""
    counts = (
        fact.where(_arrival_date().isNotNull() & F.col("COUNTRY_OF_ORIGIN").isNotNull())
        .groupBy("COUNTRY_OF_ORIGIN", F.month(_arrival_date()).alias("calendar_month"))
        .agg(_arrivals())
    )
    w = Window.partitionBy("COUNTRY_OF_ORIGIN")
    return counts.select(
        "COUNTRY_OF_ORIGIN",
        "calendar_month",
        "arrivals",
        (F.col("arrivals") / F.sum("arrivals").over(w)).alias("share"),
        (F.col("arrivals") == F.max("arrivals").over(w)).alias("peak"),
    )


def _stays(fact: DataFrame) -> DataFrame:
    dep = F.col("DEPARTURE_DATE")
    return fact.where(_arrival_date().isNotNull() & dep.isNotNull() & (dep >= _arrival_date())).withColumn(
        "stay", F.datediff(dep, _arrival_date())
    )


def stay_length_by_visa(fact: DataFrame) -> DataFrame:
    """Stay statistics per visa category and type; the median is the lower median, exact."""
    return _stays(fact).groupBy("VISA_CATEGORY", "VISA_TYPE").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("stay").alias("mean_stay"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY stay)").cast("int").alias("median_stay"),
        F.max("stay").alias("max_stay"),
    )


# Stay buckets in days, inclusive: (label, lowest, highest or None).
STAY_BUCKETS = (
    ("0", 0, 0),
    ("1-3", 1, 3),
    ("4-7", 4, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181+", 181, None),
)


def stay_bucket(arrival: Column, departure: Column) -> Column:
    stay = F.datediff(departure, arrival)
    expr = F.when(arrival.isNull() | departure.isNull(), "no departure").when(stay < 0, "negative")
    for label, lo, hi in STAY_BUCKETS:
        expr = expr.when(stay >= lo if hi is None else stay.between(lo, hi), label)
    return expr


def stay_length_histogram(fact: DataFrame) -> DataFrame:
    """Fact rows per arrival mode and stay bucket, missing and negative stays included."""
    return fact.groupBy(
        "ARRIVAL_MODE", stay_bucket(_arrival_date(), F.col("DEPARTURE_DATE")).alias("bucket")
    ).agg(F.count(F.lit(1)).alias("rows"))


def departure_match_rate_by_port(fact: DataFrame) -> DataFrame:
    """Share of each port's monthly arrivals whose departure was matched."""
    return (
        fact.groupBy("PORT_NAME", _year(), _month())
        .agg(_arrivals(), F.count(F.when(F.col("MATCH_FLAG") == "M", 1)).alias("matched"))
        .withColumn("match_rate", F.col("matched") / F.col("arrivals"))
    )


def arrivals_vs_airports_by_state(fact: DataFrame, airport_dim: DataFrame) -> DataFrame:
    """Arrivals per destination state beside the state's open airports from the airport dimension."""
    arrivals = (
        fact.where(F.col("DESTINATION_STATE_ID").isNotNull())
        .groupBy("DESTINATION_STATE_ID")
        .agg(_arrivals())
    )
    airports = airport_dim.groupBy(F.col("STATE_ID").alias("DESTINATION_STATE_ID")).agg(
        F.count(F.lit(1)).alias("open_airports"),
        F.count("IATA_CODE").alias("iata_airports"),
    )
    out = arrivals.join(airports, "DESTINATION_STATE_ID", "left")
    n = F.coalesce(F.col("open_airports"), F.lit(0))
    return out.select(
        "DESTINATION_STATE_ID",
        "arrivals",
        n.alias("open_airports"),
        F.coalesce(F.col("iata_airports"), F.lit(0)).alias("iata_airports"),
        F.when(n > 0, F.col("arrivals") / n).alias("arrivals_per_airport"),
    )


# Trailing calendar days that form a port's baseline, and the ratio that marks a spike.
SPIKE_BASELINE_DAYS = 28
SPIKE_RATIO = 3.0


#: Mean daily arrivals from which on a port can have spikes.
SPIKE_LEAST_BASELINE = 1.0


def port_daily_spikes(fact: DataFrame, days: int = SPIKE_BASELINE_DAYS, ratio: float = SPIKE_RATIO) -> DataFrame:
    """Each port-day against the mean of the port's previous `days` calendar days (empty days count 0).

    A port's days count from its first arrival on.  `spike` marks days with at least `ratio` times the
    baseline, if that is `SPIKE_LEAST_BASELINE` or more: a second arrival at a quiet port is no spike.  The window
    runs over daily aggregates, so a hot port costs one row per day.
    """
    per_day = (
        fact.where(F.col("PORT_NAME").isNotNull() & _arrival_date().isNotNull())
        .groupBy("PORT_NAME", "ARRIVAL_DATE")
        .agg(_arrivals())
    )
    day_number = F.datediff(F.col("ARRIVAL_DATE"), F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("PORT_NAME").orderBy(day_number).rangeBetween(-days, -1)
    first = F.min(day_number).over(Window.partitionBy("PORT_NAME"))
    observed = F.greatest(F.least(F.lit(days), day_number - first), F.lit(1))
    baseline = F.coalesce(F.sum("arrivals").over(w), F.lit(0)) / observed.cast("double")
    out = per_day.withColumn("baseline_mean", baseline)
    rate = F.when(F.col("baseline_mean") > 0, F.col("arrivals") / F.col("baseline_mean"))
    return out.withColumn("ratio", rate).withColumn(
        "spike", F.coalesce((F.col("ratio") >= ratio) & (F.col("baseline_mean") >= SPIKE_LEAST_BASELINE), F.lit(False))
    )


# Accuracy of the quantile sketches: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_age_quantiles_by_country(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate age quartiles and 95th percentile per country (mergeable sketch per task)."""
    age = F.col("AGE").cast("double")
    qs = F.percentile_approx(age, [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        fact.where(F.col("AGE").isNotNull() & (F.col("AGE") >= 0))
        .groupBy("COUNTRY_OF_ORIGIN")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
        .select(
            "COUNTRY_OF_ORIGIN",
            "n",
            *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p95"])],
        )
    )


def approx_stay_quantiles_by_visa(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of stay length per visa type."""
    qs = F.percentile_approx(F.col("stay"), [0.5, 0.9], accuracy)
    return (
        _stays(fact)
        .groupBy("VISA_TYPE")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("q"))
        .select(
            "VISA_TYPE",
            "n",
            F.col("q")[0].cast("int").alias("p50_stay"),
            F.col("q")[1].cast("int").alias("p90_stay"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB); `fact` is the arrivals fact as a CTE.

ARRIVALS_BY_COUNTRY_MONTH_SQL = with_fact("""
SELECT COUNTRY_OF_ORIGIN, CAST(year(ARRIVAL_DATE) AS INT) AS arrival_year,
       CAST(month(ARRIVAL_DATE) AS INT) AS arrival_month, count(*) AS arrivals
FROM fact GROUP BY 1, 2, 3
""")

ARRIVALS_BY_PORT_DAY_SQL = with_fact("""
SELECT PORT_NAME, ARRIVAL_DATE, count(*) AS arrivals,
       count(*) FILTER (WHERE ARRIVAL_MODE = 'Air') AS air_arrivals
FROM fact GROUP BY 1, 2
""")

ARRIVALS_BY_STATE_VISA_SQL = with_fact("""
SELECT DESTINATION_STATE_ID, VISA_CATEGORY, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY DESTINATION_STATE_ID) AS share
FROM fact GROUP BY 1, 2
""")

TOP_PORTS_BY_MONTH_SQL = with_fact("""
SELECT arrival_year, arrival_month, "rank", PORT_NAME, arrivals FROM (
  SELECT CAST(year(ARRIVAL_DATE) AS INT) AS arrival_year, CAST(month(ARRIVAL_DATE) AS INT) AS arrival_month,
         PORT_NAME, count(*) AS arrivals,
         CAST(row_number() OVER (PARTITION BY CAST(year(ARRIVAL_DATE) AS INT), CAST(month(ARRIVAL_DATE) AS INT)
                                 ORDER BY count(*) DESC, PORT_NAME) AS INT) AS "rank"
  FROM fact WHERE PORT_NAME IS NOT NULL AND ARRIVAL_DATE IS NOT NULL
  GROUP BY 1, 2, 3) t
WHERE "rank" <= 10
""")

TOP_ORIGIN_COUNTRIES_SQL = with_fact("""
SELECT "rank", COUNTRY_OF_ORIGIN, arrivals, share FROM (
  SELECT COUNTRY_OF_ORIGIN, arrivals, arrivals / (SELECT count(*) FROM fact) AS share,
         CAST(row_number() OVER (ORDER BY arrivals DESC, COUNTRY_OF_ORIGIN) AS INT) AS "rank"
  FROM (SELECT COUNTRY_OF_ORIGIN, count(*) AS arrivals FROM fact
        WHERE COUNTRY_OF_ORIGIN IS NOT NULL GROUP BY 1) c) t
WHERE "rank" <= 20
""")

ARRIVAL_MODE_SHARE_BY_PORT_SQL = with_fact("""
SELECT PORT_NAME, ARRIVAL_MODE, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY PORT_NAME) AS share
FROM fact GROUP BY 1, 2
""")

AIRLINE_SHARE_BY_PORT_SQL = with_fact("""
SELECT PORT_NAME, AIRLINE, count(*) AS arrivals,
       count(*) / sum(count(*)) OVER (PARTITION BY PORT_NAME) AS share,
       CAST(row_number() OVER (PARTITION BY PORT_NAME ORDER BY count(*) DESC, AIRLINE) AS INT) AS "rank"
FROM fact
WHERE ARRIVAL_MODE = 'Air' AND PORT_NAME IS NOT NULL AND AIRLINE IS NOT NULL
GROUP BY 1, 2
""")

GENDER_AGE_PROFILE_SQL = with_fact("""
SELECT COUNTRY_OF_ORIGIN, GENDER,
       CASE WHEN AGE IS NULL OR AGE < 0 THEN 'unknown'
            WHEN floor(AGE) <= 17 THEN '0-17' WHEN floor(AGE) <= 34 THEN '18-34'
            WHEN floor(AGE) <= 54 THEN '35-54' WHEN floor(AGE) <= 74 THEN '55-74'
            ELSE '75+' END AS age_band,
       count(*) AS arrivals
FROM fact GROUP BY 1, 2, 3
""")

VISA_CATEGORY_TREND_SQL = with_fact("""
, g AS (SELECT CAST(year(ARRIVAL_DATE) AS INT) AS arrival_year, VISA_CATEGORY, VISA_TYPE, count(*) AS arrivals
        FROM fact WHERE ARRIVAL_DATE IS NOT NULL GROUP BY 1, 2, 3)
SELECT g.arrival_year, g.VISA_CATEGORY, g.VISA_TYPE, g.arrivals, p.arrivals AS previous_arrivals,
       g.arrivals / p.arrivals - 1 AS growth
FROM g LEFT JOIN g p
  ON p.arrival_year = g.arrival_year - 1
 AND p.VISA_CATEGORY IS NOT DISTINCT FROM g.VISA_CATEGORY
 AND p.VISA_TYPE IS NOT DISTINCT FROM g.VISA_TYPE
""")

ORIGIN_DESTINATION_MATRIX_SQL = with_fact("""
SELECT COUNTRY_OF_ORIGIN, DESTINATION_STATE_ID, count(*) AS arrivals,
       CAST(rank() OVER (PARTITION BY COUNTRY_OF_ORIGIN ORDER BY count(*) DESC) AS INT) AS destination_rank,
       count(*) / sum(count(*)) OVER (PARTITION BY COUNTRY_OF_ORIGIN) AS country_share
FROM fact GROUP BY 1, 2
""")

PORT_MODE_PIVOT_SQL = with_fact("""
SELECT PORT_NAME,
       count(*) FILTER (WHERE ARRIVAL_MODE = 'Air') AS air,
       count(*) FILTER (WHERE ARRIVAL_MODE = 'Sea') AS sea,
       count(*) FILTER (WHERE ARRIVAL_MODE = 'Land') AS land,
       count(*) FILTER (WHERE ARRIVAL_MODE = 'Not reported') AS not_reported,
       count(*) AS total
FROM fact GROUP BY 1
""")

PORT_MONTH_YOY_CHANGE_SQL = with_fact("""
, m AS (SELECT PORT_NAME, CAST(year(ARRIVAL_DATE) AS INT) AS arrival_year,
               CAST(month(ARRIVAL_DATE) AS INT) AS arrival_month, count(*) AS arrivals
        FROM fact WHERE PORT_NAME IS NOT NULL AND ARRIVAL_DATE IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.PORT_NAME, m.arrival_year, m.arrival_month, m.arrivals,
       coalesce(p.arrivals, 0) AS year_ago_arrivals,
       m.arrivals - coalesce(p.arrivals, 0) AS change,
       CASE WHEN coalesce(p.arrivals, 0) <> 0 THEN m.arrivals / p.arrivals END AS ratio
FROM m LEFT JOIN m p
  ON p.PORT_NAME = m.PORT_NAME AND p.arrival_year = m.arrival_year - 1
 AND p.arrival_month = m.arrival_month
""")

ROLLING_7DAY_ARRIVALS_BY_PORT_SQL = with_fact("""
SELECT PORT_NAME, ARRIVAL_DATE, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY PORT_NAME ORDER BY ARRIVAL_DATE
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_7d
FROM (SELECT PORT_NAME, ARRIVAL_DATE, count(*) AS arrivals FROM fact
      WHERE PORT_NAME IS NOT NULL AND ARRIVAL_DATE IS NOT NULL GROUP BY 1, 2) d
""")

YEAR_TO_DATE_BY_COUNTRY_SQL = with_fact("""
SELECT COUNTRY_OF_ORIGIN, arrival_year, arrival_month, arrivals,
       CAST(sum(arrivals) OVER (PARTITION BY COUNTRY_OF_ORIGIN, arrival_year ORDER BY arrival_month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS year_to_date
FROM (SELECT COUNTRY_OF_ORIGIN, CAST(year(ARRIVAL_DATE) AS INT) AS arrival_year,
             CAST(month(ARRIVAL_DATE) AS INT) AS arrival_month, count(*) AS arrivals
      FROM fact WHERE ARRIVAL_DATE IS NOT NULL GROUP BY 1, 2, 3) m
""")

SEASONAL_SHARE_BY_COUNTRY_SQL = with_fact("""
SELECT COUNTRY_OF_ORIGIN, calendar_month, arrivals,
       arrivals / sum(arrivals) OVER (PARTITION BY COUNTRY_OF_ORIGIN) AS share,
       arrivals = max(arrivals) OVER (PARTITION BY COUNTRY_OF_ORIGIN) AS peak
FROM (SELECT COUNTRY_OF_ORIGIN, CAST(month(ARRIVAL_DATE) AS INT) AS calendar_month, count(*) AS arrivals
      FROM fact WHERE ARRIVAL_DATE IS NOT NULL AND COUNTRY_OF_ORIGIN IS NOT NULL GROUP BY 1, 2) m
""")

STAY_LENGTH_BY_VISA_SQL = with_fact("""
, s AS (SELECT VISA_CATEGORY, VISA_TYPE, DEPARTURE_DATE - ARRIVAL_DATE AS stay FROM fact
        WHERE ARRIVAL_DATE IS NOT NULL AND DEPARTURE_DATE IS NOT NULL AND DEPARTURE_DATE >= ARRIVAL_DATE)
, r AS (SELECT *, row_number() OVER (PARTITION BY VISA_CATEGORY, VISA_TYPE ORDER BY stay) AS pos,
               count(*) OVER (PARTITION BY VISA_CATEGORY, VISA_TYPE) AS n FROM s)
SELECT VISA_CATEGORY, VISA_TYPE, count(*) AS stays, avg(stay) AS mean_stay,
       CAST(min(stay) FILTER (WHERE pos = CAST(ceil(n / 2) AS BIGINT)) AS INT) AS median_stay,
       CAST(max(stay) AS INT) AS max_stay
FROM r GROUP BY 1, 2
""")

STAY_LENGTH_HISTOGRAM_SQL = with_fact("""
SELECT ARRIVAL_MODE,
       CASE WHEN ARRIVAL_DATE IS NULL OR DEPARTURE_DATE IS NULL THEN 'no departure'
            WHEN DEPARTURE_DATE - ARRIVAL_DATE < 0 THEN 'negative'
            WHEN DEPARTURE_DATE - ARRIVAL_DATE = 0 THEN '0'
            WHEN DEPARTURE_DATE - ARRIVAL_DATE <= 3 THEN '1-3'
            WHEN DEPARTURE_DATE - ARRIVAL_DATE <= 7 THEN '4-7'
            WHEN DEPARTURE_DATE - ARRIVAL_DATE <= 14 THEN '8-14'
            WHEN DEPARTURE_DATE - ARRIVAL_DATE <= 30 THEN '15-30'
            WHEN DEPARTURE_DATE - ARRIVAL_DATE <= 90 THEN '31-90'
            WHEN DEPARTURE_DATE - ARRIVAL_DATE <= 180 THEN '91-180'
            ELSE '181+' END AS bucket,
       count(*) AS "rows"
FROM fact GROUP BY 1, 2
""")

DEPARTURE_MATCH_RATE_BY_PORT_SQL = with_fact("""
SELECT PORT_NAME, CAST(year(ARRIVAL_DATE) AS INT) AS arrival_year,
       CAST(month(ARRIVAL_DATE) AS INT) AS arrival_month, count(*) AS arrivals,
       count(*) FILTER (WHERE MATCH_FLAG = 'M') AS matched,
       count(*) FILTER (WHERE MATCH_FLAG = 'M') / count(*) AS match_rate
FROM fact GROUP BY 1, 2, 3
""")

WEEKDAY_ARRIVAL_PATTERN_SQL = with_fact("""
, cal AS (SELECT DISTINCT ARRIVAL_DATE AS d FROM fact WHERE ARRIVAL_DATE IS NOT NULL)
, per_day AS (SELECT ARRIVAL_DATE AS d, count(*) AS arrivals FROM fact WHERE ARRIVAL_DATE IS NOT NULL GROUP BY 1)
SELECT CAST(year(cal.d) AS BIGINT) AS "YEAR", CAST(dayofweek(cal.d) + 1 AS BIGINT) AS DAYOFWEEK,
       CAST(coalesce(sum(per_day.arrivals), 0) AS BIGINT) AS arrivals, count(*) AS days,
       coalesce(sum(per_day.arrivals), 0) / count(*) AS mean_per_day
FROM cal LEFT JOIN per_day ON per_day.d = cal.d
GROUP BY 1, 2
""")

QUARTERLY_ARRIVALS_BY_STATE_SQL = with_fact("""
SELECT "YEAR", "QUARTER", DESTINATION_STATE_ID, arrivals,
       CAST(rank() OVER (PARTITION BY "YEAR", "QUARTER" ORDER BY arrivals DESC) AS INT) AS state_rank
FROM (SELECT CAST(year(ARRIVAL_DATE) AS BIGINT) AS "YEAR", CAST(quarter(ARRIVAL_DATE) AS BIGINT) AS "QUARTER",
             DESTINATION_STATE_ID, count(*) AS arrivals
      FROM fact WHERE ARRIVAL_DATE IS NOT NULL GROUP BY 1, 2, 3) q
""")

ARRIVALS_PER_CAPITA_BY_STATE_SQL = with_fact("""
, pop AS (SELECT StateCode AS s, sum(TotalPopulation) AS p FROM (
            SELECT City, State, StateCode, MedianAge, MalePopulation, FemalePopulation, TotalPopulation,
                   NumberOfVeterans, ForeignBorn, AverageHouseholdSize
            FROM city_demographics GROUP BY ALL) d GROUP BY 1)
SELECT DESTINATION_STATE_ID, count(*) AS arrivals, CAST(max(pop.p) AS BIGINT) AS city_population,
       CASE WHEN max(pop.p) <> 0 THEN count(*) * 100000 / max(pop.p) END AS arrivals_per_100k
FROM fact LEFT JOIN pop ON pop.s = fact.DESTINATION_STATE_ID
WHERE DESTINATION_STATE_ID IS NOT NULL
GROUP BY 1
""")

ARRIVALS_VS_AIRPORTS_BY_STATE_SQL = with_fact(f"""
, a AS (SELECT STATE_ID AS s, count(*) AS n, count(IATA_CODE) AS iata
        FROM ({DIM_AIRPORT_SQL}) d GROUP BY 1)
SELECT DESTINATION_STATE_ID, count(*) AS arrivals, coalesce(max(a.n), 0) AS open_airports,
       coalesce(max(a.iata), 0) AS iata_airports,
       CASE WHEN coalesce(max(a.n), 0) > 0 THEN count(*) / max(a.n) END AS arrivals_per_airport
FROM fact LEFT JOIN a ON a.s = fact.DESTINATION_STATE_ID
WHERE DESTINATION_STATE_ID IS NOT NULL
GROUP BY 1
""")

PORT_DAILY_SPIKES_SQL = with_fact("""
, d AS (SELECT PORT_NAME, ARRIVAL_DATE, count(*) AS arrivals FROM fact
        WHERE PORT_NAME IS NOT NULL AND ARRIVAL_DATE IS NOT NULL GROUP BY 1, 2)
, b AS (SELECT *, coalesce(sum(arrivals) OVER (PARTITION BY PORT_NAME ORDER BY ARRIVAL_DATE
                  RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING), 0)
               / CAST(greatest(least(28, ARRIVAL_DATE - min(ARRIVAL_DATE) OVER (PARTITION BY PORT_NAME)), 1) AS DOUBLE) AS baseline_mean
        FROM d)
SELECT PORT_NAME, ARRIVAL_DATE, arrivals, baseline_mean,
       CASE WHEN baseline_mean > 0 THEN arrivals / baseline_mean END AS ratio,
       baseline_mean >= 1.0 AND arrivals / baseline_mean >= 3.0 AS spike
FROM b
""")
