"""How many visitors are in the country on each night, from arrival and departure dates alone.

A stay adds one visitor on its arrival date and takes one away on its departure date.  The running sum of
these changes is the number of visitors of every night until the next change, so no row per night is ever
made.  Changes are added up per state and date first: what is sorted and summed grows with the calendar,
not with the arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.plans.warehouse import with_fact

STATE = "DESTINATION_STATE_ID"


def _change(day, visitors: int, stays: int):
    return F.struct(day.alias("day"), (F.col("n") * visitors).alias("visitors"), (F.col("n") * stays).alias("stays"))


def visitor_nights_by_state(fact: DataFrame) -> DataFrame:
    """Nights, stays and the busiest night per destination state and month.

    A stay counts one night on each date from its arrival to the day before its departure; facts without
    both dates, or with a departure on or before the arrival, are no stays.  A stay that crosses months counts in each.
    """
    first, last = F.col("ARRIVAL_DATE"), F.col("DEPARTURE_DATE")
    stays = fact.where(last > first).groupBy(STATE, first, last).agg(F.count(F.lit(1)).alias("n"))
    changes = stays.select(
        STATE,
        F.inline(
            F.array(
                _change(first, 1, 0),
                _change(last, -1, 0),
                _change(F.trunc(first, "month"), 0, 1),
                _change(F.add_months(F.trunc(F.date_sub(last, 1), "month"), 1), 0, -1),
            )
        ),
    )
    daily = changes.groupBy(STATE, "day").agg(F.sum("visitors").alias("visitors"), F.sum("stays").alias("stays"))
    in_order = Window.partitionBy(STATE).orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    stretches = daily.select(
        STATE,
        "day",
        F.lead("day").over(in_order).alias("next"),
        F.sum("visitors").over(so_far).alias("visitors"),
        F.sum("stays").over(so_far).alias("stays"),
    ).where("visitors > 0")
    # A stretch between two changes may cross months; each month gets its part.
    months = F.sequence(F.trunc("day", "month"), F.date_sub("next", 1), F.expr("interval 1 month"))
    parts = stretches.withColumn("month", F.explode(months))
    days = F.datediff(F.least("next", F.add_months("month", 1)), F.greatest("day", "month"))
    return parts.groupBy(STATE, "month").agg(
        F.sum(F.col("visitors") * days).alias("nights"),
        F.max("stays").alias("stays"),
        F.max("visitors").alias("peak_visitors"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables: one row per night.

VISITOR_NIGHTS_BY_STATE_SQL = with_fact(
    """, stays AS (
  SELECT row_number() OVER () AS id, DESTINATION_STATE_ID, ARRIVAL_DATE, DEPARTURE_DATE
  FROM fact WHERE DEPARTURE_DATE > ARRIVAL_DATE
), nights AS (
  SELECT id, DESTINATION_STATE_ID,
         CAST(unnest(generate_series(ARRIVAL_DATE, DEPARTURE_DATE - 1, INTERVAL 1 DAY)) AS DATE) AS night
  FROM stays
), daily AS (
  SELECT DESTINATION_STATE_ID, night, count(*) AS visitors FROM nights GROUP BY 1, 2
), peaks AS (
  SELECT DESTINATION_STATE_ID, date_trunc('month', night) AS month, max(visitors) AS peak FROM daily GROUP BY 1, 2
)
SELECT n.DESTINATION_STATE_ID, CAST(date_trunc('month', n.night) AS DATE) AS month, count(*) AS nights,
       count(DISTINCT n.id) AS stays, max(p.peak) AS peak_visitors
FROM nights n JOIN peaks p
  ON p.DESTINATION_STATE_ID IS NOT DISTINCT FROM n.DESTINATION_STATE_ID AND p.month = date_trunc('month', n.night)
GROUP BY 1, 2"""
)
