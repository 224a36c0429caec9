"""Record-level operators checked against brute-force versions on small inputs."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart import queries as q
from starmart.operators.graph import connected_components
from starmart.operators.sampling import stratified_sample
from starmart.plans import models


def records(spark, folder):
    return spark.read.parquet(os.path.join(folder, "i94_records.parquet"))


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for cicid, admnum, insnum in rows:
        parent.setdefault(cicid, cicid)
        for token in (("a", admnum) if admnum is not None else None, ("i", insnum) if insnum is not None else None):
            if token is None:
                continue
            if token in owner:
                union(cicid, owner[token])
            else:
                owner[token] = cicid
    roots = {c: find(c) for c in parent}
    sizes = Counter(roots.values())
    return {c: (r, sizes[r]) for c, r in roots.items()}


def test_components_of_a_long_chain(spark):
    # A path 0-1-2-...-199 needs many rounds of plain propagation; all nodes end in component 0.
    edges = spark.range(199).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    nodes = spark.range(200).select(F.col("id").alias("node"))
    labels = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert set(labels.values()) == {0} and len(labels) == 200


def test_stratified_sample_of_one_hot_stratum(spark):
    df = spark.range(20000).select(F.lit("HOT").alias("s"), "id").unionByName(
        spark.range(300).select(F.lit(None).cast("string").alias("s"), "id")
    )
    got = Counter(r.s for r in stratified_sample(df, "s", 0.05, seed=7).collect())
    assert got == {"HOT": 1000, None: 15}
    other = stratified_sample(df, "s", 0.05, seed=8).where(F.col("s") == "HOT").select("id")
    first = stratified_sample(df, "s", 0.05, seed=7).where(F.col("s") == "HOT").select("id")
    assert first.exceptAll(other).count() > 0


MERGE_SCHEMA = "cicid double, i94yr double, i94mon double, v string"


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    from starmart.operators import graph

    rounds = []
    step = graph._round
    monkeypatch.setattr(graph, "_round", lambda edges: rounds.append(1) or step(edges))
    path = [*range(1, 1001), 0]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(n,) for n in [*path, 5000]], "node long")
    labels = {r.node: r.label for r in graph.connected_components(nodes, edges).collect()}
    assert labels == {**dict.fromkeys(path, 0), 5000: 5000}
    assert len(rounds) < 30


def test_forecast_of_a_new_port_uses_the_months_it_has(spark):
    series = spark.createDataFrame([("N", 24029, 90), ("P", 24029, 1)], "PORT_NAME string, month_idx int, arrivals long")
    got = {r.PORT_NAME: r.forecast for r in models.forecast_next_month(series).collect()}
    assert got["N"] == 90.0


def test_forecast_matches_hand_computation(spark):
    rows = [("P", m, 10 + m) for m in range(24000, 24030)] + [("Q", m, 5) for m in range(24025, 24030)]
    series = spark.createDataFrame(rows, "PORT_NAME string, month_idx int, arrivals long")
    got = {r.PORT_NAME: r for r in models.forecast_next_month(series).collect()}
    t = 24029
    y = {m: 10 + m for m in range(24000, 24030)}
    seasonal = y[t - 11] * sum(y[m] for m in range(t - 11, t + 1)) / sum(y[m] for m in range(t - 23, t - 11))
    assert got["P"].method == "seasonal" and abs(got["P"].forecast - seasonal) < 1e-6
    assert got["Q"].method == "recent mean" and got["Q"].forecast == 5.0
    assert (got["P"].forecast_year, got["P"].forecast_month) == (2002, 7)


def test_match_model_is_no_worse_than_the_majority_class(spark, medium):
    scored = q.departure_match_model(spark, medium)
    acc, base = scored.agg(
        F.avg((F.col("label") == F.col("prediction")).cast("double")), F.avg("label")
    ).collect()[0]
    assert acc >= max(base, 1 - base) - 0.01
    assert scored.where((F.col("match_probability") < 0) | (F.col("match_probability") > 1)).count() == 0


def test_match_model_ranks_held_out_records(spark, medium):
    scored = q.departure_match_model(spark, medium)
    ranks = scored.select("label", F.percent_rank().over(Window.partitionBy().orderBy("match_probability")).alias("rank"))
    matched, other = (r["avg(rank)"] for r in ranks.groupBy("label").avg("rank").orderBy(F.desc("label")).collect())
    assert matched - other + 0.5 > 0.65  # the area under the ROC curve


def test_latest_declaration_of_a_record_counts(spark):
    rows = [(1, 5.0, "y", "air", 3, 20), (2, 5.0, "n", "Sea", 40, None), (3, 6.0, None, None, None, 700)]
    schema = "declaration_id long, cicid double, return_ticket string, exit_mode string, prior_visits int, intended_days int"
    got = {r.cicid: tuple(r)[1:] for r in models.declared_answers(spark.createDataFrame(rows, schema)).collect()}
    assert got == {5.0: ("N", "sea", "many", None), 6.0: (None, None, None, "long")}
