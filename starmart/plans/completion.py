"""How many arrivals of each month are still to be filed.

Records reach the monthly files late.  From how much earlier months grew with each further month of filing,
the arrivals of recent months are carried on to their expected total (the chain-ladder method).  Records are
counted per arrival month and delay first; everything after that grows with the calendar only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.casts import days_to_date, month_index


def arrivals_completion_estimate(records: DataFrame) -> DataFrame:
    """Filed and estimated arrivals per arrival month, over all rows of the monthly and supplementary files.

    A record id counts once, in the month of its earliest arrival day and with its earliest filing.  Repeated rows
    change nothing, and rows without an arrival day only tell how far the files reach.
    """
    filed = month_index(F.col("i94yr"), F.col("i94mon"))
    day = days_to_date("arrdate")
    latest = records.agg(F.max(filed)).scalar()
    ids = records.where("arrdate IS NOT NULL").groupBy("cicid").agg(F.min(day).alias("day"), F.min(filed).alias("filed"))
    month = month_index(F.year("day"), F.month("day"))
    counts = (
        ids.groupBy(F.trunc("day", "month").alias("arrival_month"), F.greatest(F.col("filed") - month, F.lit(0)).alias("delay"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("months", latest - month_index(F.year("arrival_month"), F.month("arrival_month")))
    )
    # An id with delay e belongs to the total after d months for each d >= e, as far as its month was observed.
    start = F.greatest(F.col("delay") - 1, F.lit(0))
    growth = (
        counts.where(start < F.col("months"))
        .select("n", "delay", F.explode(F.sequence(start, F.col("months") - 1)).alias("after"))
        .groupBy("after")
        .agg(F.sum("n").alias("later"), F.sum(F.when(F.col("delay") <= F.col("after"), F.col("n"))).alias("sooner"))
        .select("after", F.coalesce(F.col("later") / F.col("sooner"), F.lit(1.0)).alias("factor"))
    )
    months = counts.groupBy("arrival_month").agg(
        F.sum("n").alias("filed_arrivals"), F.greatest(F.max("months"), F.lit(0)).alias("months_observed")
    )
    # Factors and months in one order: a month meets the factors of all delays that it has still ahead.
    ahead = Window.orderBy(F.desc("months_observed")).rangeBetween(Window.unboundedPreceding, 0)
    return (
        months.withColumn("factor", F.lit(1.0))
        .unionByName(growth.withColumnRenamed("after", "months_observed"), allowMissingColumns=True)
        .withColumn("growth", F.product("factor").over(ahead))
        .where("arrival_month IS NOT NULL")
        .select("arrival_month", "filed_arrivals", "months_observed", (F.col("filed_arrivals") * F.col("growth")).alias("estimated_arrivals"))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables: the whole triangle of months and delays.

ARRIVALS_COMPLETION_ESTIMATE_SQL = """
WITH filings AS (
  SELECT cicid, arrdate, CAST(i94yr AS INT) * 12 + CAST(i94mon AS INT) - 1 AS filed
  FROM (SELECT * FROM i94_records UNION ALL SELECT * FROM i94_supplements)
), latest AS (
  SELECT max(filed) AS latest FROM filings
), ids AS (
  SELECT cicid, DATE '1960-01-01' + CAST(min(round(arrdate)) AS INT) AS day, min(filed) AS filed
  FROM filings WHERE arrdate IS NOT NULL GROUP BY 1
), placed AS (
  SELECT date_trunc('month', day) AS arrival_month, year(day) * 12 + month(day) - 1 AS m, filed FROM ids
), totals AS (
  SELECT m, d, count(*) FILTER (greatest(filed - m, 0) <= d) AS c
  FROM placed, (SELECT unnest(range(0, 400)) AS d) GROUP BY 1, 2
), factors AS (
  SELECT a.d, CASE WHEN sum(a.c) > 0 THEN sum(b.c) / sum(a.c) ELSE 1 END AS f
  FROM totals a JOIN totals b ON b.m = a.m AND b.d = a.d + 1, latest
  WHERE a.m + a.d + 1 <= latest GROUP BY 1
), months AS (
  SELECT CAST(arrival_month AS DATE) AS arrival_month, count(*) AS filed_arrivals,
         greatest(any_value(latest) - any_value(m), 0) AS months_observed
  FROM placed, latest GROUP BY 1
)
SELECT arrival_month, filed_arrivals, months_observed,
       filed_arrivals * coalesce(product(f), 1) AS estimated_arrivals
FROM months LEFT JOIN factors ON d >= months_observed GROUP BY 1, 2, 3
"""
