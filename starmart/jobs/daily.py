"""The daily full reload: delivered files to staged Parquet, staging tables and star schema.

Every stage replaces its outputs whole, so the result depends only on the delivered files.  A stage
that completes is noted in the run's journal with a fingerprint of the delivered files.  A restarted
run skips a stage only if the files are the same and the stage's outputs are still there, and resumes
at the first other one.  A run that finished starts afresh when called again.  A failing stage is
retried once; if it fails again the run fails and later stages do not start.

A finished run notes where its warehouse tables lie, so that two runs can be compared, also from another
process and after the tables were replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.jobs.staging import SOURCES, extract_sources, load_staging, staged_path
from starmart.jobs.warehouse import WAREHOUSE_TABLES, refresh_warehouse
from starmart.sources.tables import qualified, row_count_table, table_location

FINISHED = "finished"


class StageFailed(RuntimeError):
    """A stage of the reload failed after its retries."""


def fingerprint(spark: SparkSession, input_dir: str) -> str:
    """A digest of the names, sizes and times of the delivered files; their contents are not read."""
    files = spark.read.format("binaryFile").load(input_dir).select("path", "length", "modificationTime")
    rows = sorted(tuple(map(str, r)) for r in files.collect())
    return spark.range(1).select(F.sha2(F.lit(str(rows)), 256)).first()[0]


@dataclass
class Journal:
    """Completed stages of one run date, one small appended file per stage."""

    spark: SparkSession
    run_dir: str

    def entries(self) -> list[tuple[int, str, str]]:
        try:
            return [tuple(r) for r in self.spark.read.parquet(f"{self.run_dir}/journal").select("attempt", "stage", "files").collect()]
        except AnalysisException:
            return []

    def attempt(self) -> int:
        """Number of the unfinished attempt, or of a new one after a finished run."""
        return sum(stage == FINISHED for _, stage, _ in self.entries())

    def note(self, attempt: int, stage: str, files: str) -> None:
        row = self.spark.createDataFrame([(attempt, stage, files)], "attempt int, stage string, files string")
        row.coalesce(1).write.mode("append").parquet(f"{self.run_dir}/journal")


def run_stage(stage: str, work: Callable[[], object], retries: int = 1) -> None:
    """Run `work`; retry it `retries` times, then fail."""
    for attempt in range(retries + 1):
        try:
            work()
            return
        except Exception as exc:
            if attempt == retries:
                raise StageFailed(f"stage {stage} failed after {retries + 1} attempts") from exc


def _staged(spark: SparkSession, staged_dir: str) -> bool:
    try:
        for source in SOURCES:
            spark.read.parquet(staged_path(staged_dir, source))
    except AnalysisException:
        return False
    return True


def _stored(spark: SparkSession, namespace: str, names) -> bool:
    return all(spark.catalog.tableExists(f"{namespace}.{name}") for name in names)


def daily_star_refresh(
    spark: SparkSession,
    input_dir: str,
    work_dir: str,
    run_date: str,
    staging_ns: str,
    warehouse_ns: str,
    retries: int = 1,
) -> DataFrame:
    """Run the three stages for `run_date`; one row per warehouse table with its row count."""
    root = work_dir.rstrip("/")
    run_dir = f"{root}/runs/{run_date}"
    journal = Journal(spark, run_dir)
    attempt = journal.attempt()
    staged_dir = f"{run_dir}/staged-{attempt}"
    files = ""

    def look() -> None:
        nonlocal files
        files = fingerprint(spark, input_dir)

    run_stage("extract", look, retries)
    done = {stage for a, stage, f in journal.entries() if a == attempt and f == files}
    stages = (
        ("extract", lambda: extract_sources(spark, input_dir, staged_dir), lambda: _staged(spark, staged_dir)),
        (
            "load",
            lambda: load_staging(spark, staged_dir, staging_ns, f"{root}/staging"),
            lambda: _stored(spark, staging_ns, [s.table for s in SOURCES]),
        ),
        (
            "build",
            lambda: refresh_warehouse(spark, staging_ns, warehouse_ns, f"{root}/warehouse"),
            lambda: _stored(spark, warehouse_ns, WAREHOUSE_TABLES),
        ),
    )
    # All dates share the tables, so a stage that fills them counts as done only if no other run has
    # started to write them since.
    skip = True
    for stage, work, there in stages:
        skip = skip and stage in done and there() and (stage == "extract" or _last_run(spark, root, stage) == f"{run_date}/{attempt}")
        if not skip:
            _note_run(spark, root, stage, f"{run_date}/{attempt}")
            run_stage(stage, work, retries)
            journal.note(attempt, stage, files)
    stored = [(attempt, name, table_location(spark, qualified(warehouse_ns, name))) for name in WAREHOUSE_TABLES]
    noted = spark.createDataFrame(stored, "attempt int, table_name string, location string")
    noted.coalesce(1).write.mode("append").parquet(f"{run_dir}/tables")
    journal.note(attempt, FINISHED, files)
    return row_count_table(spark, warehouse_ns, WAREHOUSE_TABLES)


def _note_run(spark: SparkSession, root: str, stage: str, run: str) -> None:
    row = spark.range(1).select(F.lit(run).alias("run"), F.current_timestamp().alias("at"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/writers/{stage}")


def _last_run(spark: SparkSession, root: str, stage: str) -> str | None:
    """The run that last started to write the stage's tables."""
    try:
        return spark.read.parquet(f"{root}/writers/{stage}").agg(F.max_by("run", "at")).first()[0]
    except AnalysisException:
        return None


def _tables_of(spark: SparkSession, work_dir: str, run_date: str) -> dict[str, str]:
    """Where the last finished run of a date stored its warehouse tables."""
    noted = spark.read.parquet(f"{work_dir.rstrip('/')}/runs/{run_date}/tables")
    return {r.table_name: r.location for r in noted.groupBy("table_name").agg(F.max_by("location", "attempt").alias("location")).collect()}


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows each table has, and how many were added, removed and kept.

    Whole rows are compared, NULLs equal; of a repeated row each copy counts.  Both tables go through one
    aggregation, so there is no join that could meet a NULL or a hot key.  Rows meet by a 128-bit digest of all
    their values, which is a fraction of their size.
    """

    def digests(table: DataFrame, b: int, a: int) -> DataFrame:
        # Adding zero turns -0.0 into 0.0, which it equals.
        values = [(F.col(c) + F.lit(0.0) if kind in ("double", "float") else F.col(c)).alias(c) for c, kind in table.select(before.columns).dtypes]
        row = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
        return table.select(F.unhex(F.md5(row)).alias("_row"), F.lit(b).alias("_b"), F.lit(a).alias("_a"))

    counts = digests(before, 1, 0).unionByName(digests(after, 0, 1)).groupBy("_row").agg(F.sum("_b").alias("_before"), F.sum("_a").alias("_after"))
    b, a = F.col("_before"), F.col("_after")
    totals = {
        "rows_before": b,
        "rows_after": a,
        "added": F.greatest(a - b, F.lit(0)),
        "removed": F.greatest(b - a, F.lit(0)),
        "kept": F.least(a, b),
    }
    return counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(name) for name, c in totals.items()))


def reload_changes(spark: SparkSession, work_dir: str, first_date: str, second_date: str) -> DataFrame:
    """Rows of each warehouse table after two successive runs, and how many appeared, vanished and stayed.

    The tables of a run stay readable while two later reloads replace them.
    """
    first, second = (_tables_of(spark, work_dir, date) for date in (first_date, second_date))
    parts = [
        compare_rows(spark.read.parquet(first[name]), spark.read.parquet(second[name])).select(
            F.lit(name).alias("table_name"),
            F.col("rows_before").alias("day1_rows"),
            F.col("rows_after").alias("day2_rows"),
            "added",
            "removed",
            "kept",
        )
        for name in WAREHOUSE_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
