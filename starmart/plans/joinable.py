"""Which columns of several tables can be joined, and what such a join would do.

Every table is read once.  Its cells are counted per column and value, and each value then learns which
columns hold it: a list as long as there are columns, whatever the number of rows.  Pairs of columns are
formed only from the few different lists, never value by value.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from starmart.session import cut_lineage
from starmart.sources.raw import SOURCE_TABLES, schema_columns


def _columns(tables: dict[str, DataFrame]) -> list[tuple[str, StructField]]:
    """The columns with texts or numbers, and their tables."""
    return [(name, f) for name, table in tables.items() for f in table.schema if isinstance(f.dataType, (StringType, NumericType))]


def _cells(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per cell with a text or a number, with its column's place in `_columns`; NULL and NaN are none."""
    entries = defaultdict(list)
    for place, (name, field) in enumerate(_columns(tables), 1):
        value, is_text = F.col(f"`{field.name}`"), isinstance(field.dataType, StringType)
        text = value if is_text else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if is_text else F.nanvl(value.cast("double"), F.lit(None).cast("double"))
        entries[name].append(F.struct(F.lit(place).alias("place"), text.alias("text"), number.alias("number")))
    cells = [tables[name].select(F.inline(F.array(*found))) for name, found in entries.items()]
    return reduce(DataFrame.unionByName, cells).where("text IS NOT NULL OR number IS NOT NULL")


def joinable_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Every ordered pair of columns of different tables that have a value in common.

    Texts match exactly, numbers by their value as doubles.  `other_unique` tells that no value stands in more than one
    row of the other column, so that a join adds no rows.
    """
    # Numbers stand for the columns while values are counted, as names would take up most of each counted row.
    counted = _cells(tables).groupBy("place", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    holders = counted.groupBy("text", "number").agg(F.sort_array(F.collect_list(F.struct("place", "n"))).alias("held"))
    places = cut_lineage(
        holders.select(F.inline("held"), F.col("held.place").alias("others"))
        .groupBy("place", "others")
        .agg(F.count(F.lit(1)).alias("found"), F.sum("n").alias("matched"), F.max("n").alias("most"))
    )
    names = F.array(*(F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name")) for name, f in _columns(tables)))
    others = F.transform("others", lambda place: F.element_at(names, place))
    column = ["table_name", "column_name"]
    groups = places.select(F.element_at(names, F.col("place")).alias("name"), others.alias("others"), "found", "matched", "most")
    groups = groups.select("name.*", "others", "found", "matched", "most")
    totals = groups.groupBy(column).agg(
        F.sum("found").alias("distinct_values"), F.sum("matched").alias("filled_rows"), (F.max("most") == 1).alias("is_unique")
    )
    shared = (
        groups.select(*column, "found", "matched", F.inline("others").alias("other_table", "other_column"))
        .where("table_name <> other_table")
        .groupBy(*column, "other_table", "other_column")
        .agg(F.sum("found").alias("shared_values"), F.sum("matched").alias("matched_rows"))
    )
    unique = totals.select(F.col("table_name").alias("other_table"), F.col("column_name").alias("other_column"), F.col("is_unique").alias("other_unique"))
    return (
        shared.join(totals, column)
        .join(unique, ["other_table", "other_column"])
        .select(*column, "other_table", "other_column", "distinct_values", "shared_values", "filled_rows", "matched_rows", "other_unique")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables: every value joined with every equal one.

_ALL_CELLS = " UNION ALL ".join(
    f"SELECT '{table}' AS t, '{column}' AS c, "
    + (f"'=' || \"{column}\"" if kind == "STRING" else f"CAST(CAST(\"{column}\" AS DOUBLE) + 0.0 AS VARCHAR)")
    + f" AS v FROM {table}"
    for table in SOURCE_TABLES
    for column, kind in schema_columns(table)
)
JOINABLE_COLUMNS_SQL = f"""
WITH counted AS (
  SELECT t, c, v, count(*) AS n FROM ({_ALL_CELLS}) WHERE v IS NOT NULL AND v <> 'nan' GROUP BY 1, 2, 3
), totals AS (
  SELECT t, c, count(*) AS found, sum(n) AS filled, max(n) = 1 AS is_unique FROM counted GROUP BY 1, 2
), shared AS (
  SELECT a.t, a.c, b.t AS t2, b.c AS c2, count(*) AS found, sum(a.n) AS matched
  FROM counted a JOIN counted b ON a.v = b.v AND a.t <> b.t GROUP BY 1, 2, 3, 4
)
SELECT s.t AS table_name, s.c AS column_name, s.t2 AS other_table, s.c2 AS other_column, x.found AS distinct_values,
       s.found AS shared_values, x.filled AS filled_rows, s.matched AS matched_rows, y.is_unique AS other_unique
FROM shared s JOIN totals x ON x.t = s.t AND x.c = s.c JOIN totals y ON y.t = s.t2 AND y.c = s.c2
"""
