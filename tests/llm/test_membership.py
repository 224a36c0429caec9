"""The key filter before an exact join, and quality verdicts that follow the trusted text."""

import random

from pyspark.sql import functions as F

from starmart.llm import queries
from starmart.llm.membership import rows_with_keys


def test_rows_equal_a_plain_semi_join(spark):
    rows = spark.range(-20_000, 20_000).select(F.when(F.col("id") % 7 != 0, F.col("id")).alias("doc_id"), F.col("id").alias("text"))
    keys = spark.range(0, 60_000, 3).select(F.col("id").alias("doc_id")).union(spark.range(5).selectExpr("CAST(NULL AS LONG)"))
    wanted = rows.join(keys, "doc_id", "left_semi")
    assert sorted(rows_with_keys(rows, keys, "doc_id").collect()) == sorted(wanted.collect())
    assert rows_with_keys(rows, keys.limit(0), "doc_id").count() == 0
    assert rows_with_keys(rows.limit(0), keys, "doc_id").count() == 0


def test_text_unlike_the_trusted_is_dropped(spark, tmp_path):
    pick = random.Random(8)
    docs = [(i, " ".join(f"{('good', 'odd')[i % 2]}{pick.randrange(200)}" for _ in range(3000))) for i in range(40)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1 - i % 2) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id: r.kept for r in queries.quality_rules(spark, str(tmp_path)).collect()}
    assert kept == {i: i % 2 == 0 for i in range(40)}


def test_language_model_scores_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.language_model_scores(spark, str(tmp_path)).count() == 0
