"""Approximate quantile reports checked by rank against a brute-force sort of each group."""

import math
from collections import defaultdict

import pytest

from starmart import queries as q


def rank_ok(values, v, p):
    """True when some occurrence of v sits within 0.01 * n of rank ceil(p * n) (exact when n < 100)."""
    n = len(values)
    target = max(1, math.ceil(p * n))
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    if lo > hi:
        return False
    tol = 0 if n < 100 else 0.01 * n
    return lo - tol <= target <= hi + tol


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_age_quantiles(spark, request, folder):
    path = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in q.fact_immigration(spark, path).select("COUNTRY_OF_ORIGIN", "AGE").collect():
        if r.AGE is not None and r.AGE >= 0:
            groups[r.COUNTRY_OF_ORIGIN].append(float(r.AGE))
    got = {r.COUNTRY_OF_ORIGIN: r for r in q.approx_age_quantiles_by_country(spark, path).collect()}
    assert set(got) == set(groups)
    for country, values in groups.items():
        row = got[country]
        assert row.n == len(values)
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.95, row.p95)):
            assert rank_ok(values, v, p), (country, p, v)


@pytest.mark.parametrize("folder", ["small", "medium", "odd"])
def test_stay_quantiles(spark, request, folder):
    path = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in q.fact_immigration(spark, path).select("VISA_TYPE", "ARRIVAL_DATE", "DEPARTURE_DATE").collect():
        if r.ARRIVAL_DATE and r.DEPARTURE_DATE and r.DEPARTURE_DATE >= r.ARRIVAL_DATE:
            groups[r.VISA_TYPE].append((r.DEPARTURE_DATE - r.ARRIVAL_DATE).days)
    got = {r.VISA_TYPE: r for r in q.approx_stay_quantiles_by_visa(spark, path).collect()}
    assert set(got) == set(groups)
    for visa, values in groups.items():
        row = got[visa]
        assert row.n == len(values)
        assert rank_ok(values, row.p50_stay, 0.5) and rank_ok(values, row.p90_stay, 0.9), visa
