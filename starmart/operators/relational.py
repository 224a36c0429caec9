"""Table-level building blocks: renames, projections, lookups and the conditional pivot.

Lookups broadcast the dimension only after proving it small (a bounded
`limit(...)` count of rows and bytes); a dimension above the bound joins by
shuffle, where adaptive execution splits hot fact keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows and in bytes, that a lookup ships whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def rename_all(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace every column name by position; the name count must equal the column count."""
    if len(names) != len(df.columns):
        raise ValueError(
            f"expected {len(df.columns)} names for columns {df.columns}, got {len(names)}"
        )
    return df.toDF(*names)


def project(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Select, order and rename: {output name: input column name or expression}."""
    return df.select(
        *[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()]
    )


def _row_bytes(df: DataFrame) -> Column:
    """Bytes a row takes at most in a broadcast table: text by its length, other values 8 bytes."""
    total = F.lit(16)
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() in ("string", "binary"):
            total = total + F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
        else:
            total = total + F.lit(16)
    return total


def fits_broadcast_all(
    dfs: Sequence[DataFrame],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> list[bool]:
    """For each table, whether it has at most `max_rows` rows and about `max_bytes` bytes.

    One job checks all tables; each reads at most max_rows + 1 rows.
    """
    if not dfs:
        return []
    capped = [
        d.limit(max_rows + 1).select(F.lit(i).alias("_table"), _row_bytes(d).alias("_bytes"))
        for i, d in enumerate(dfs)
    ]
    union = capped[0]
    for more in capped[1:]:
        union = union.unionByName(more)
    sizes = {
        r["_table"]: (r["_rows"], r["_size"])
        for r in union.groupBy("_table")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("_bytes").alias("_size"))
        .collect()
    }
    out = []
    for i in range(len(dfs)):
        rows, size = sizes.get(i, (0, 0))
        out.append(rows <= max_rows and (size or 0) <= max_bytes)
    return out


def fits_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> bool:
    """True when `df` has at most `max_rows` rows and about `max_bytes` bytes."""
    return fits_broadcast_all([df], max_rows, max_bytes)[0]


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """`df` marked for broadcast when its size is proven small, else `df` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str | Column,
    dim_key: str,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left outer equi-join adding the dimension's columns to every fact row.

    Unmatched and NULL fact keys get NULL attributes; a dimension key listed
    twice yields two rows.  Keys of different numeric types compare after
    Spark widens them (an integer code against a double column matches 101.0
    but not 101.5), the fact key is never narrowed.
    """
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    d = sized_broadcast(dim, max_broadcast_rows)
    return fact.join(d, fk == d[dim_key], "left")


def enrich(
    fact: DataFrame,
    lookups: Sequence[tuple[DataFrame, str | Column, str]],
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Chain several lookups from one fact: [(dimension, fact key, dimension key), ...]."""
    small = fits_broadcast_all([dim for dim, _, _ in lookups], max_broadcast_rows)
    out = fact
    for (dim, fact_key, dim_key), fits in zip(lookups, small):
        d = F.broadcast(dim) if fits else dim
        fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
        out = out.join(d, fk == d[dim_key], "left")
    return out


def pivot_average(
    df: DataFrame,
    keys: Sequence[str | Column],
    category: str,
    value: str,
    labels: Mapping[str, str],
) -> DataFrame:
    """Long to wide: per group of `keys`, the mean `value` of each listed category.

    labels maps a category value (compared exactly) to its output column.  A
    category without a non-NULL value gives NULL, and a group holding only
    unlisted categories still appears.  One aggregation, one shuffle, with
    partial aggregation before it.
    """
    cat = F.col(category)
    aggs = [F.avg(F.when(cat == F.lit(label), F.col(value))).alias(out) for label, out in labels.items()]
    return df.groupBy(*keys).agg(*aggs)
