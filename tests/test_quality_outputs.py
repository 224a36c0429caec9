"""Validation outputs and the stage retry rule of the daily reload."""

import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs.daily import FINISHED, Journal, StageFailed, run_stage
from starmart.plans import quality as dq
from starmart.session import work_path


def test_clean_and_quarantine_partition_the_records(spark, odd):
    records = spark.read.parquet(os.path.join(odd, "i94_records.parquet"))
    out = work_path(spark, "validate_test")
    dq.split_records(dq.flag_records(records), f"{out}/clean", f"{out}/q")
    clean, quarantine = spark.read.parquet(f"{out}/clean"), spark.read.parquet(f"{out}/q")
    assert clean.count() + quarantine.count() == records.count()
    assert quarantine.where(F.size("failed_rules") == 0).count() == 0
    back = clean.unionByName(quarantine.drop("failed_rules"))
    assert back.exceptAll(records).count() == 0 and records.exceptAll(back).count() == 0
    counts = {r.rule: r.failing_rows for r in dq.rule_failure_counts(quarantine).collect()}
    assert len(counts) == 7


def test_stage_is_retried_once():
    calls = []

    def flaky():
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("made-up transient failure for the test")

    run_stage("s", flaky, retries=1)
    assert len(calls) == 2


def test_stage_failing_twice_fails_the_run():
    calls = []

    def broken():
        calls.append(1)
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(StageFailed):
        run_stage("s", broken, retries=1)
    assert len(calls) == 2


def test_finished_run_starts_a_new_attempt(spark):
    journal = Journal(spark, work_path(spark, "journal"))
    assert journal.attempt() == 0
    journal.note(0, "extract", "f")
    assert journal.attempt() == 0 and journal.entries() == [(0, "extract", "f")]
    journal.note(0, FINISHED, "f")
    assert journal.attempt() == 1


def test_profile_keeps_the_columns_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b double")
    rows = {r.column_name: r for r in dq.column_profile({"t": empty}).collect()}
    assert set(rows) == {"a", "b"}
    assert all((r.row_count, r.null_count, r.distinct_count, r.max_length) == (0, 0, 0, None) for r in rows.values())


def test_wave_returns_results_in_order_and_raises_the_first_failure(spark):
    from starmart.jobs.concurrent import run_wave

    assert run_wave([lambda i=i: spark.range(i).count() for i in range(5)]) == [0, 1, 2, 3, 4]
    finished = []

    def ok():
        finished.append(spark.range(10).count())

    def broken():
        raise RuntimeError("made-up failure for the test")

    with pytest.raises(RuntimeError):
        run_wave([ok, broken, ok])
    assert finished == [10, 10]
