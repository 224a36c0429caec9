"""Deduplication that moves only rows with a repeated key."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import copies
from starmart.operators.copies import distinct_by_key, key_filter, repeated_filter, split_rows, without_keys

ROWS = [(1.0, "a"), (1.0, "a"), (1.0, "b"), (2.0, None), (3.0, "c"), (None, "d"), (None, "d"), (None, None), (0.0, "z"), (-0.0, "z")]


@pytest.mark.parametrize("bits", [64, 1 << 26])
def test_distinct_rows_whatever_the_filter_lets_pass(spark, monkeypatch, bits):
    monkeypatch.setattr(copies, "FILTER_BITS", bits)
    rows = spark.createDataFrame(ROWS, "id double, v string")
    assert sorted(map(str, distinct_by_key(rows, "id").collect())) == sorted(map(str, rows.distinct().collect()))
    keys = spark.createDataFrame([(1.0,), (9.0,)], "id double")
    left = without_keys(rows, keys, key_filter(keys, "id"), "id")
    assert sorted(map(str, left.collect())) == sorted(map(str, rows.join(keys, "id", "left_anti").collect()))


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    rows = spark.range(5000).select(F.greatest("id", F.lit(4)).alias("id"), F.lit("text").alias("v"))
    again, once = split_rows(rows, repeated_filter(rows, "id"), "id")
    assert once.count() > 4900 and 5 <= again.count() < 100


def test_a_lone_negative_zero_reads_as_zero(spark):
    rows = spark.createDataFrame([(1.0, -0.0), (2.0, 3.0)], "id double, age double")
    assert sorted(str(r.age) for r in distinct_by_key(rows, "id").collect()) == ["0.0", "3.0"]


def test_each_task_counts_a_bounded_number_of_keys(spark, monkeypatch):
    monkeypatch.setattr(copies, "COUNTED_KEYS", 100)
    rows = spark.range(5000).select(F.greatest("id", F.lit(4)).alias("id"))
    counts = copies._key_counts(rows, "id")
    assert max(counts.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 200
    assert [r._n for r in counts.where("_n > 1").collect()] == [5]
