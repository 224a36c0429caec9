"""Exact-size stratified sampling without collecting any stratum.

Each stratum of n rows contributes exactly round(n * fraction) rows, every
row equally likely.  Sorting a whole stratum by a random key would put a hot
stratum into one task, so this follows the accept / wait-list / reject scheme
of scalable simple random sampling (Meng, ICML 2013): every row draws a
uniform key u; rows below a lower bound q1 are accepted outright, rows above
an upper bound q2 are rejected outright, and only the thin wait-list between
them - O(sqrt(n)) rows per stratum - is ranked to fill the exact count.  The
bounds come from each stratum's size and fail only with probability about
`delta`; when they do, the wait-list widens for that stratum so the result is
still exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.relational import sized_broadcast

# Probability that a stratum's bounds miss the exact count and its wait-list widens.
DEFAULT_DELTA = 1e-5

# Most strata whose bounds table is shipped to every task.
MAX_BROADCAST_STRATA = 1_000_000


def _bounds(n: Column, p: float, delta: float) -> tuple[Column, Column]:
    log_d = math.log(delta)
    g1 = F.lit(-log_d) / n
    g2 = F.lit(-2.0 * log_d / 3.0) / n
    q1 = F.greatest(F.lit(0.0), F.lit(p) + g1 - F.sqrt(g1 * g1 + g1 * F.lit(2.0 * p)))
    q2 = F.least(F.lit(1.0), F.lit(p) + g2 + F.sqrt(g2 * g2 + g2 * F.lit(3.0 * p)))
    return q1, q2


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float, seed: int, delta: float = DEFAULT_DELTA
) -> DataFrame:
    """Exactly round(n * fraction) uniformly chosen rows of each stratum (NULL is a stratum).

    Each row's draw is a hash of the seed and its values, so the sample depends on the seed and the
    rows alone, not on how they are read; equal rows are interchangeable.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    cols = df.columns
    keyed = df.withColumn("_u", F.xxhash64(F.lit(seed), *cols) / F.lit(2.0**64) + 0.5)
    sizes = keyed.groupBy(F.col(stratum).alias("_s")).agg(F.count(F.lit(1)).alias("_n"))
    q1, q2 = _bounds(F.col("_n"), fraction, delta)
    bounds = sizes.select(
        "_s", "_n", F.round(F.col("_n") * F.lit(fraction)).cast("long").alias("_k"),
        q1.alias("_q1"), q2.alias("_q2"),
    )
    on = F.col(stratum).eqNullSafe(F.col("_s"))
    with_bounds = keyed.join(sized_broadcast(bounds, MAX_BROADCAST_STRATA), on)
    # Grouping by the bounds too keeps them without a join on the (nullable) stratum.
    counts = with_bounds.groupBy("_s", "_k", "_q1", "_q2").agg(
        F.count(F.when(F.col("_u") < F.col("_q1"), 1)).alias("_a"),
        F.count(F.when(F.col("_u") < F.col("_q2"), 1)).alias("_b"),
    )
    plan = counts.select(
        "_s",
        F.when(F.col("_a") <= F.col("_k"), F.col("_q1")).otherwise(F.lit(0.0)).alias("_lo"),
        F.when(F.col("_b") >= F.col("_k"), F.col("_q2")).otherwise(F.lit(2.0)).alias("_hi"),
        (F.col("_k") - F.when(F.col("_a") <= F.col("_k"), F.col("_a")).otherwise(F.lit(0))).alias("_need"),
    )
    rows = keyed.join(sized_broadcast(plan, MAX_BROADCAST_STRATA), on)
    accepted = rows.where(F.col("_u") < F.col("_lo"))
    waiting = rows.where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    w = Window.partitionBy("_s").orderBy("_u")
    filled = waiting.withColumn("_pos", F.row_number().over(w)).where(F.col("_pos") <= F.col("_need"))
    return accepted.select(*cols).unionByName(filled.select(*cols))
