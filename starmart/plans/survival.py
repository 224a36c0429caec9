"""How long visitors stay, counting also those who have not left yet.

A visitor without a departure has stayed at least until the day of the report.  Leaving such stays out
would make stays look too short, so each counts as long as it was observed (the Kaplan-Meier estimate).
Stays are added up per visa category and day first; what is sorted grows with the calendar only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.warehouse import with_fact

CATEGORY = "VISA_CATEGORY"
#: Day of the report, unless told otherwise.
AS_OF = dt.date(2018, 1, 1)


def stay_survival_curve(fact: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Share of visitors still in the country after each number of days on which a stay ended.

    A stay is a record id in a visa category, from its earliest arrival to its latest departure.  Stays that
    begin after `as_of`, never begin or end before they begin are left out.
    """
    today = F.lit(as_of)
    stays = fact.groupBy("CICID", CATEGORY).agg(F.min("ARRIVAL_DATE").alias("first"), F.max("DEPARTURE_DATE").alias("last"))
    stays = stays.where((F.col("first") <= today) & (F.col("last").isNull() | (F.col("last") >= F.col("first"))))
    ended = F.coalesce(F.col("last") <= today, F.lit(False))
    daily = stays.groupBy(CATEGORY, F.datediff(F.when(ended, F.col("last")).otherwise(today), "first").alias("day")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(ended).alias("ended")
    )
    longest_first = Window.partitionBy(CATEGORY).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0)
    shortest_first = Window.partitionBy(CATEGORY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.withColumn("at_risk", F.sum("stays").over(longest_first))
        .where("ended > 0")
        .withColumn("share_staying", F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first))
        .select(CATEGORY, "day", "at_risk", "ended", "share_staying")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables: stays at risk counted anew for every day.

STAY_SURVIVAL_CURVE_SQL = with_fact(
    """, stays AS (
  SELECT CICID, VISA_CATEGORY, min(ARRIVAL_DATE) AS first, max(DEPARTURE_DATE) AS last FROM fact GROUP BY 1, 2
), observed AS (
  SELECT VISA_CATEGORY, coalesce(last <= DATE '2018-01-01', false) AS over,
         CAST(least(coalesce(last, DATE '2018-01-01'), DATE '2018-01-01') - first AS INT) AS day
  FROM stays WHERE first <= DATE '2018-01-01' AND (last IS NULL OR last >= first)
), ends AS (
  SELECT VISA_CATEGORY, day, count(*) AS ended FROM observed WHERE over GROUP BY 1, 2
), risks AS (
  SELECT e.VISA_CATEGORY, e.day, count(*) AS at_risk, any_value(e.ended) AS ended
  FROM ends e JOIN observed o ON o.VISA_CATEGORY IS NOT DISTINCT FROM e.VISA_CATEGORY AND o.day >= e.day
  GROUP BY 1, 2
)
SELECT a.VISA_CATEGORY, a.day, any_value(a.at_risk) AS at_risk, any_value(a.ended) AS ended,
       product(1 - b.ended / b.at_risk) AS share_staying
FROM risks a JOIN risks b ON b.VISA_CATEGORY IS NOT DISTINCT FROM a.VISA_CATEGORY AND b.day <= a.day
GROUP BY 1, 2"""
)
