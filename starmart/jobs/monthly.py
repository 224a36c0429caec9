"""Merge monthly files into arrival records stored by filing month, rewriting only the months they change.

The stored table is a list of folders, one per filing month, and an index that says which month holds each
record id.  A merge looks up the ids of its file there, so it never reads the records of months that the
file leaves alone.  The index lies in partitions by a hash of the id; a lookup reads those that its ids
fall into, two numbers per id, and a merge appends its own ids and rewrites nothing.

A merge publishes the new list of folders last, as one small file.  If it fails before, the old table is
whole and the merge can be run again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.copies import distinct_by_key, key_filter, without_keys
from starmart.plans.records import latest_filings

KEY = "cicid"
FILE_MONTH = "file_month"
BUCKET = "bucket"
#: Partitions of the index.  More of them make small files cheaper to look up, and merges write more files.
INDEX_PARTITIONS = 16

_LISTED = "merge int, month int, folder string, rows long, departed long"
_CHANGES = "file_month date, stored_month date, rows_before bigint, rows_after bigint, departed_after bigint"


def _month() -> Column:
    return F.col("i94yr").cast("int") * 100 + F.col("i94mon").cast("int")


def _first_day(column: str) -> Column:
    return F.make_date(F.floor(F.col(column) / 100).cast("int"), F.col(column) % 100, F.lit(1))


@dataclass
class MonthlyTable:
    """Arrival records stored by filing month under `path`."""

    spark: SparkSession
    path: str
    index_partitions: int = INDEX_PARTITIONS

    def listing(self, merge: int | None = None) -> tuple[int, dict[int, tuple[str, int, int]]]:
        """Number of a merge (the last one by default), and folder, rows and departures of each month after it."""
        rows = self.spark.read.schema(_LISTED).parquet(f"{self.path}/months")
        last = rows.agg(F.max("merge")).first()[0] if merge is None else merge
        listed = rows.where(F.col("merge") == last).where("month IS NOT NULL").collect()
        return last, {r.month: (r.folder, r.rows, r.departed) for r in listed}

    def read(self) -> DataFrame:
        """All stored records."""
        return self.spark.read.parquet(*(folder for folder, _, _ in self.listing()[1].values()))

    def create(self, records: DataFrame) -> None:
        """Start the table with the latest filing of each record id in `records`."""
        self._write(0, latest_filings(records), {})

    def _bucketed(self, ids: DataFrame) -> DataFrame:
        return ids.withColumn(BUCKET, F.pmod(F.xxhash64(KEY), F.lit(self.index_partitions)).cast("int"))

    def _write(self, merge: int, rows: DataFrame, others: dict[int, tuple[str, int, int]], changed: DataFrame | None = None) -> dict:
        """Write `rows` and list their months beside the `others`; `changed` are the rows whose ids are new to their month."""
        tag = f"{merge}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.path}/rows/{tag}"
        rows.withColumn(FILE_MONTH, _month()).write.partitionBy(FILE_MONTH).parquet(folder)
        written = self.spark.read.parquet(folder)
        indexed = self._bucketed((written if changed is None else changed).select(KEY, _month().alias("month")).distinct())
        # The number of a merge orders its entries; what a failed merge left under the same number is replaced.
        indexed.repartition(BUCKET).write.partitionBy(BUCKET).mode("overwrite").parquet(f"{self.path}/index/merge={merge}")
        counts = written.groupBy(_month().alias("month")).agg(F.count(F.lit(1)).alias("n"), F.count("depdate").alias("d")).collect()
        months = others | {r.month: (f"{folder}/{FILE_MONTH}={r.month}", r.n, r.d) for r in counts}
        listed = [(merge, m, *entry) for m, entry in months.items()] or [(merge, None, None, 0, 0)]
        self.spark.createDataFrame(listed, _LISTED).coalesce(1).write.mode("append").parquet(f"{self.path}/months")
        return months

    def months_of(self, ids: DataFrame, merge: int) -> set[int]:
        """The months that hold any of the `ids` after a merge."""
        wanted = self._bucketed(ids)
        buckets = [r[0] for r in wanted.select(BUCKET).distinct().collect()]
        schema = f"{KEY} double, month int, merge int, {BUCKET} int"
        index = self.spark.read.schema(schema).parquet(f"{self.path}/index")
        entries = index.where(F.col(BUCKET).isin(buckets) & (F.col("merge") <= merge)).join(wanted, [BUCKET, KEY], "left_semi")
        return {r[0] for r in entries.groupBy(KEY).agg(F.max_by("month", "merge").alias("month")).select("month").distinct().collect()}

    def merge_file(self, file_rows: DataFrame) -> DataFrame:
        """Merge the file of one filing month; one row per month that it changes.

        Every record id of the file loses all its stored rows and gets the file's distinct rows instead.  All
        other rows stay, also those of the file's own month.  Merging a file again changes nothing.  Rows
        without an id replace none.
        """
        fresh = distinct_by_key(file_rows, KEY)
        own = [r[0] for r in file_rows.select(_month().alias("month")).distinct().limit(2).collect()]
        if len(own) > 1:
            raise ValueError("a monthly file holds records of one filing month")
        if not own:
            return self.spark.createDataFrame([], _CHANGES)
        last, before = self.listing()
        ids = file_rows.select(KEY).where(F.col(KEY).isNotNull()).distinct()
        affected = self.months_of(ids, last) | set(own)
        rows = fresh
        old = [before[m][0] for m in sorted(affected & before.keys())]
        if old:
            kept = self.spark.read.parquet(*old)
            # An id-less row has no key to be replaced by; a file merged twice must not repeat it.
            rows = without_keys(kept, ids, key_filter(ids, KEY), KEY).unionByName(fresh)
            if file_rows.where(F.col(KEY).isNull()).limit(1).count():
                rows = rows.where(F.col(KEY).isNotNull()).unionByName(rows.where(F.col(KEY).isNull()).distinct())
        after = self._write(last + 1, rows, {m: e for m, e in before.items() if m not in affected}, file_rows.where(F.col(KEY).isNotNull()))
        none = (None, 0, 0)
        changes = [(own[0], m, before.get(m, none)[1], *after.get(m, none)[1:]) for m in sorted(affected)]
        found = self.spark.createDataFrame(changes, "f int, s int, rows_before bigint, rows_after bigint, departed_after bigint")
        return found.select(_first_day("f").alias("file_month"), _first_day("s").alias("stored_month"), *found.columns[2:])


def merge_supplements(records: DataFrame, supplements: DataFrame, path: str) -> DataFrame:
    """Store `records` by filing month, then merge the file of each month of `supplements` in order.

    One row per merge and month that it changed, with the month's rows before and after, and those with a departure after.
    """
    table = MonthlyTable(records.sparkSession, f"{path}/table")
    table.create(records)
    files = f"{path}/files"
    supplements.withColumn(FILE_MONTH, _month()).write.partitionBy(FILE_MONTH).parquet(files)
    stored = records.sparkSession.read.parquet(files)
    changes = records.sparkSession.createDataFrame([], _CHANGES)
    for month in sorted(r[0] for r in stored.select(FILE_MONTH).distinct().collect()):
        changes = changes.unionByName(table.merge_file(stored.where(F.col(FILE_MONTH) == month).drop(FILE_MONTH)))
    return changes
