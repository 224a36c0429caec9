"""Catalog tables in namespaces, replaced whole without losing the old table on failure.

Every version of a table has a folder of its own under the namespace's location, so replacing a table
moves no files and never meets a folder that an earlier session left behind.  The new version is
complete before the old name is given up, and gets its name back if the swap fails.

A replaced version stays readable while two newer ones replace it, for readers that started on it and for
comparisons.  After that its folder takes the next version, so a table that one process reloads again and
again keeps a bounded number of folders.  Folders of other processes are never touched; those that no
catalog names any more are left to the owner's retention rules.
"""

from __future__ import annotations

import uuid
from collections import defaultdict, deque
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Replaced versions of a table that stay readable.
KEPT_VERSIONS = 2

#: Folders that this process wrote, by table, oldest version first; the last one is the current version.
_written: dict[str, deque[str]] = defaultdict(deque)


def quote(name: str) -> str:
    """Back-quoted multi-part identifier: 'ns.t' -> '`ns`.`t`'."""
    return ".".join(f"`{part}`" for part in name.split("."))


def qualified(namespace: str, name: str) -> str:
    return f"{namespace}.{name}"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace when missing, optionally at an explicit folder."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(namespace)}{where}")


def read_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """A table of a namespace chosen at run time."""
    return spark.table(quote(qualified(namespace, name)))


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds the current version of a table."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quote(table)}")
    return described.where("col_name = 'Location'").first()["data_type"]


def replace_table(df: DataFrame, table: str, partition_by: str | None = None) -> None:
    """Store `df` as `table` ('namespace.name'), replacing rows, schema and partitions.

    The old table stays readable until the new one is fully written, and if the swap fails.
    """
    spark = df.sparkSession
    namespace, name = table.rsplit(".", 1)
    tag = uuid.uuid4().hex[:12]
    staged = qualified(namespace, f"{name}__new_{tag}")
    root = f"{spark.catalog.getDatabase(quote(namespace)).locationUri.rstrip('/')}/{name}"
    versions = _written[root]
    folder = versions.popleft() if len(versions) > KEPT_VERSIONS + 1 else f"{root}-{tag}"
    try:
        writer = df.write.format("parquet").mode("overwrite").option("compression", "zstd").option("path", folder)
        (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(quote(staged))
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {quote(staged)}")
        versions.appendleft(folder)
        raise
    retired = None
    if spark.catalog.tableExists(table):
        retired = qualified(namespace, f"{name}__old_{tag}")
        spark.sql(f"ALTER TABLE {quote(table)} RENAME TO {quote(retired)}")
    try:
        spark.sql(f"ALTER TABLE {quote(staged)} RENAME TO {quote(table)}")
    except Exception:
        if retired:
            spark.sql(f"ALTER TABLE {quote(retired)} RENAME TO {quote(table)}")
        spark.sql(f"DROP TABLE IF EXISTS {quote(staged)}")
        versions.appendleft(folder)
        raise
    versions.append(folder)
    if retired:
        spark.sql(f"DROP TABLE IF EXISTS {quote(retired)}")


def row_count_table(spark: SparkSession, namespace: str, names, column: str = "table_name") -> DataFrame:
    """One row per table with its row count, as a lazy union of per-table counts."""
    parts = [
        read_table(spark, namespace, n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias(column), "row_count"
        )
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)
