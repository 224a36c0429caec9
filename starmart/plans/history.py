"""What the monthly files said about each arrival record, and from when until when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "cicid"
TRACKED = ("i94addr", "depdate", "matflag")


def arrival_record_history(records: DataFrame) -> DataFrame:
    """Periods of each record id, each with the set of values that the files gave for it.

    A monthly file states a set of destination, departure and match flag combinations for every id that it
    holds.  A period starts with a file whose set differs from that of the id's file before, so a set that
    returns starts a new one.  Every combination of the set gets a row; the last period has no end.

    Sets are compared without gathering them: two are equal if they are of one size and every combination
    of the later one was last seen in the earlier file.
    """
    filed = F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1))
    stated = records.select(KEY, *TRACKED, filed.alias("month")).distinct()
    of_combination = Window.partitionBy(KEY, *TRACKED).orderBy("month")
    files = (
        stated.withColumn("seen", F.lag("month").over(of_combination))
        .groupBy(KEY, "month")
        .agg(
            F.count(F.lit(1)).alias("size"),
            F.count("seen").alias("known"),
            F.min("seen").alias("first_seen"),
            F.max("seen").alias("last_seen"),
        )
    )
    of_record = Window.partitionBy(KEY).orderBy("month")
    before, size_before = F.lag("month").over(of_record), F.lag("size").over(of_record)
    same = (
        (F.col("size") == size_before)
        & (F.col("known") == F.col("size"))
        & (F.col("first_seen") == before)
        & (F.col("last_seen") == before)
    )
    periods = (
        files.withColumn("same", F.coalesce(same, F.lit(False)))
        .where("NOT same")
        .select(KEY, F.col("month"), F.lead("month").over(of_record).alias("valid_to"))
    )
    return stated.join(periods, [KEY, "month"]).select(KEY, *TRACKED, F.col("month").alias("valid_from"), "valid_to")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables: the sets as sorted lists.

ARRIVAL_RECORD_HISTORY_SQL = """
WITH stated AS (
  SELECT DISTINCT cicid, make_date(CAST(i94yr AS INT), CAST(i94mon AS INT), 1) AS month, i94addr, depdate, matflag
  FROM (SELECT * FROM i94_records UNION ALL SELECT * FROM i94_supplements)
), files AS (
  SELECT cicid, month,
         list_sort(list(concat_ws('|', coalesce('=' || i94addr, ''), coalesce('=' || depdate, ''), coalesce('=' || matflag, '')))) AS said
  FROM stated GROUP BY 1, 2
), marked AS (
  SELECT *, lag(said) OVER (PARTITION BY cicid ORDER BY month) AS before FROM files
), periods AS (
  SELECT cicid, month, lead(month) OVER (PARTITION BY cicid ORDER BY month) AS valid_to
  FROM marked WHERE before IS NULL OR before <> said
)
SELECT s.cicid, s.i94addr, s.depdate, s.matflag, s.month AS valid_from, p.valid_to
FROM stated s JOIN periods p USING (cicid, month)
"""
