"""Arrival counts that can be published: no row stands for fewer than a given number of travelers.

Groups that are too small in full detail are counted again with less detail, level by level.  Only their rows
go on, so each level handles less than the one before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import with_fact
from starmart.session import cut_lineage

#: Fewest travelers behind a published row, unless told otherwise.
LEAST_TRAVELERS = 10
DETAILS = {
    "COUNTRY_OF_ORIGIN": "string",
    "DESTINATION_STATE_ID": "string",
    "arrival_month": "date",
    "GENDER": "string",
    "birth_decade": "int",
}
#: The columns published at each level, from the most detail to none.
LEVELS = (
    ("COUNTRY_OF_ORIGIN", "DESTINATION_STATE_ID", "arrival_month", "GENDER", "birth_decade"),
    ("COUNTRY_OF_ORIGIN", "DESTINATION_STATE_ID", "arrival_month", "GENDER"),
    ("COUNTRY_OF_ORIGIN", "DESTINATION_STATE_ID", "arrival_month"),
    ("COUNTRY_OF_ORIGIN", "arrival_month"),
    ("COUNTRY_OF_ORIGIN",),
    (),
)


def anonymous_arrivals_release(fact: DataFrame, least: int = LEAST_TRAVELERS) -> DataFrame:
    """Travelers and arrivals of every group with at least `least` travelers, each at the first level that allows it.

    Rows that are too few even without any detail are withheld.  NULL is a value like any other.
    """
    rest = cut_lineage(
        fact.select(
            "COUNTRY_OF_ORIGIN",
            "DESTINATION_STATE_ID",
            F.trunc("ARRIVAL_DATE", "month").alias("arrival_month"),
            "GENDER",
            (F.floor(F.col("BIRTH_YEAR") / 10) * 10).cast("int").alias("birth_decade"),
            "ADMISSION_NUMBER",
            "CICID",
        ).distinct()
    )
    published = []
    for level, columns in enumerate(LEVELS, 1):
        groups = cut_lineage(
            rest.groupBy(*columns).agg(
                F.count_distinct("ADMISSION_NUMBER").alias("travelers"), F.count_distinct("CICID").alias("arrivals")
            )
        )
        shown = [F.col(c) if c in columns else F.lit(None).cast(kind).alias(c) for c, kind in DETAILS.items()]
        published.append(groups.where(F.col("travelers") >= least).select(F.lit(level).alias("level"), *shown, "travelers", "arrivals"))
        if columns:
            small = groups.where(F.col("travelers") < least).select(*(F.col(c).alias(f"_{c}") for c in columns))
            same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns))
            rest = cut_lineage(rest.join(small, same, "left_semi"))
    return reduce(DataFrame.unionByName, published)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables: the rows of each level carry their group's number of travelers.


def _level_sql(level: int, columns: tuple[str, ...]) -> str:
    listed = ", ".join(columns) or "1"
    return f"""rows{level} AS (
  SELECT * EXCLUDE (travelers), count(DISTINCT ADMISSION_NUMBER) OVER (PARTITION BY {listed}) AS travelers
  FROM rows{level - 1} WHERE travelers < {LEAST_TRAVELERS}
)"""


def _published_sql(level: int, columns: tuple[str, ...]) -> str:
    shown = ", ".join(c if c in columns else f"CAST(NULL AS {kind}) AS {c}" for c, kind in DETAILS.items())
    return f"""SELECT {level} AS level, {shown}, count(DISTINCT ADMISSION_NUMBER) AS travelers, count(DISTINCT CICID) AS arrivals
FROM rows{level} WHERE travelers >= {LEAST_TRAVELERS} GROUP BY {", ".join(columns) or "travelers"}"""


ANONYMOUS_ARRIVALS_RELEASE_SQL = with_fact(
    """, rows0 AS (
  SELECT COUNTRY_OF_ORIGIN, DESTINATION_STATE_ID, CAST(date_trunc('month', ARRIVAL_DATE) AS DATE) AS arrival_month, GENDER,
         CAST(floor(BIRTH_YEAR / 10) * 10 AS INT) AS birth_decade, ADMISSION_NUMBER, CICID, 0 AS travelers
  FROM fact
), """
    + ", ".join(_level_sql(i, c) for i, c in enumerate(LEVELS, 1))
    + "\n"
    + "\nUNION ALL\n".join(_published_sql(i, c) for i, c in enumerate(LEVELS, 1))
)
