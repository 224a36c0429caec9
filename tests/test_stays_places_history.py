"""Visitor nights, nearest places and record histories on small rows with known answers."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from starmart.operators.nearest import nearest_place, position
from starmart.plans.history import arrival_record_history
from starmart.plans.stays import visitor_nights_by_state


def day(text):
    return dt.date.fromisoformat(text)


def test_nights_cross_months_and_count_the_busiest(spark):
    rows = [
        ("NY", "2016-01-30", "2016-02-02"), ("NY", "2016-01-31", "2016-02-01"), ("NY", "2016-02-01", "2016-02-01"),
        ("NY", "2016-02-05", "2016-02-03"), ("NY", "2015-11-01", "2015-12-01"), ("NY", None, "2016-02-03"),
        (None, "2016-02-28", "2016-03-01"), ("CA", "2016-02-28", None),
        ("FL", "2016-12-31", "2017-03-01"),
    ]
    fact = spark.createDataFrame(
        [(s, a and day(a), d and day(d)) for s, a, d in rows], "DESTINATION_STATE_ID string, ARRIVAL_DATE date, DEPARTURE_DATE date"
    )
    got = {(r[0], str(r[1])): tuple(r)[2:] for r in visitor_nights_by_state(fact).collect()}
    assert got == {
        ("NY", "2015-11-01"): (30, 1, 1), ("NY", "2016-01-01"): (3, 2, 2), ("NY", "2016-02-01"): (1, 1, 1),
        (None, "2016-02-01"): (2, 1, 1),
        ("FL", "2016-12-01"): (1, 1, 1), ("FL", "2017-01-01"): (31, 1, 1), ("FL", "2017-02-01"): (28, 1, 1),
    }
    plan = visitor_nights_by_state(fact)._jdf.queryExecution().toString()
    assert "interval 1 day" not in plan.lower() and "CartesianProduct" not in plan


def kilometres(a, b):
    (la, lo), (lb, mo) = (map(math.radians, p) for p in (a, b))
    h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lo - mo) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_place_all_over_the_globe(spark):
    pick = random.Random(6)
    places = [(pick.uniform(-60, 90), pick.uniform(-180, 180)) for _ in range(150)]
    places += [(40 + pick.uniform(0, 0.5), -75 + pick.uniform(0, 0.5)) for _ in range(150)]
    places += [(0.0, 179.9), (0.0, -179.5), (89.9, 10.0), (-89.9, 100.0), (12.5, 30.0), (12.5, 30.0)]
    points = [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(300)]
    points += [(40.25 + pick.uniform(0, 0.2), -74.8) for _ in range(50)]
    points += [(90.0, -170.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (12.5, 30.0), (91.0, 0.0), (0.0, 181.0), (None, 5.0)]

    def table(rows, key):
        made = spark.createDataFrame([(i, *p) for i, p in enumerate(rows)], f"{key} int, lat double, lon double")
        return made.withColumn("position", position(F.col("lat"), F.col("lon")))

    found = {r.point: (r.place, r.distance_km) for r in nearest_place(table(points, "point"), table(places, "place"), "point", ["place"]).collect()}
    assert found.keys() == set(range(len(points) - 3))
    for i, (place, distance) in found.items():
        wanted = min((round(kilometres(points[i], p), 6), k) for k, p in enumerate(places))
        assert place == wanted[1] and abs(distance - wanted[0]) < 1e-5
    assert nearest_place(table(points, "point"), table(places, "place").limit(0), "point", ["place"]).count() == 0


def test_history_opens_a_period_when_a_set_returns(spark):
    rows = [
        (1.0, 2016, 1, "NY", None, None), (1.0, 2016, 1, "NY", None, None), (1.0, 2016, 2, "NY", None, None),
        (1.0, 2016, 4, "NY", 5.0, "M"), (1.0, 2016, 4, "ny", 5.0, "M"), (1.0, 2016, 5, "ny", 5.0, "M"),
        (1.0, 2016, 7, "NY", None, None), (2.0, 2016, 3, None, 1.0, None),
    ]
    records = spark.createDataFrame(
        [(c, float(y), float(m), a, d, f) for c, y, m, a, d, f in rows],
        "cicid double, i94yr double, i94mon double, i94addr string, depdate double, matflag string",
    )
    got = sorted(arrival_record_history(records).collect(), key=str)
    jan, apr, may, jul = (day(f"2016-0{m}-01") for m in (1, 4, 5, 7))
    assert got == sorted(
        [
            (1.0, "NY", None, None, jan, apr), (1.0, "NY", 5.0, "M", apr, may), (1.0, "ny", 5.0, "M", apr, may),
            (1.0, "ny", 5.0, "M", may, jul), (1.0, "NY", None, None, jul, None), (2.0, None, 1.0, None, day("2016-03-01"), None),
        ],
        key=lambda r: str(spark.createDataFrame([r], "cicid double, i94addr string, depdate double, matflag string, valid_from date, valid_to date").first()),
    )
