"""Edge cases of the star schema builders on small hand-built tables."""

import datetime as dt

from starmart.plans import warehouse as wh
from starmart.sources.raw import SOURCE_SCHEMAS, ARRIVAL_RECORDS


def records(spark, rows):
    cols = [c.strip().split(" ")[0] for c in SOURCE_SCHEMAS[ARRIVAL_RECORDS].split(",")]
    full = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(cicid=1.0, i94yr=2016.0, i94mon=4.0, count=1.0, admnum=1.0, visatype="B2")
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, SOURCE_SCHEMAS[ARRIVAL_RECORDS])


def dims(spark):
    countries = spark.createDataFrame([(107, "NATION_7"), (107, "NATION_7 (FORMER)"), (101, "ONE"), (101, "ONE")], "Code int, I94CTRY string")
    ports = spark.createDataFrame([("NYC", "NEW YORK, NY   "), ("LAX", "LOS ANGELES, CA")], "ID string, Port string")
    states = spark.createDataFrame([("NY", "NEW YORK"), ("CA", "California")], "Code string, State string")
    return wh.dim_country(countries), wh.dim_port(ports), wh.dim_state(states)


def test_country_with_two_names_doubles_rows(spark):
    fact = wh.fact_immigration(records(spark, [{"i94res": 107.0}]), *dims(spark))
    assert sorted(r.COUNTRY_OF_ORIGIN for r in fact.collect()) == ["NATION_7", "NATION_7 (FORMER)"]


def test_numeric_lookup_matches_whole_numbers_only(spark):
    fact = wh.fact_immigration(records(spark, [{"cicid": 1.0, "i94res": 101.0}, {"cicid": 2.0, "i94res": 101.5}]), *dims(spark))
    got = {r.CICID: r.COUNTRY_OF_ORIGIN for r in fact.collect()}
    assert got == {1.0: "ONE", 2.0: None}


def test_unknown_state_gives_null_id_and_name(spark):
    fact = wh.fact_immigration(records(spark, [{"i94addr": "ZZ"}, {"cicid": 2.0, "i94addr": "ny"}]), *dims(spark))
    assert {(r.DESTINATION_STATE_ID, r.DESTINATION_STATE) for r in fact.collect()} == {(None, None)}


def test_mode_nine_and_null_merge(spark):
    fact = wh.fact_immigration(records(spark, [{"i94mode": 9.0}, {"i94mode": None}, {"i94mode": None}]), *dims(spark))
    rows = fact.collect()
    assert len(rows) == 1 and rows[0].ARRIVAL_MODE == "Not reported"


def test_port_names_keep_trailing_blanks(spark):
    fact = wh.fact_immigration(records(spark, [{"i94port": "NYC"}]), *dims(spark))
    assert fact.collect()[0].PORT_NAME == "NEW YORK, NY   "


def test_dim_time_keeps_null_date_and_no_gaps(spark):
    fact = wh.fact_immigration(
        records(spark, [{"cicid": 1.0}, {"cicid": 2.0}, {"cicid": 3.0, "arrdate": 20545.0}, {"cicid": 4.0, "arrdate": 20547.0}]),
        *dims(spark),
    )
    rows = {r.DATE: r for r in wh.dim_time(fact).collect()}
    assert set(rows) == {None, dt.date(2016, 4, 1), dt.date(2016, 4, 3)}
    assert all(v is None for v in rows[None])


def test_weather_keeps_distinct_readings_not_averages(spark):
    t = spark.createDataFrame(
        [("2000-01-01", 5.0, "A", "United States"), ("2000-02-01", 5.0, "A", "United States"),
         ("2000-03-01", 7.5, "A", "United States"), ("2000-04-01", None, "A", "United States"),
         ("2000-05-01", 1.0, "A", "united states"), ("2000-06-01", 1.0, "A", "United States ")],
        "dt string, AverageTemperature double, City string, Country string",
    ).selectExpr("*", "'1N' AS Latitude", "'1W' AS Longitude")
    got = sorted((r.AVG_TEMPERATURE is None, r.AVG_TEMPERATURE) for r in wh.dim_weather(t).collect())
    assert got == [(False, 5.0), (False, 7.5), (True, None)]


def test_city_pivot_averages_and_keeps_unlisted(spark):
    rows = [("X", "Asian", 10), ("X", "Asian", 15), ("X", "White", None), ("X", "Other", 7), ("Y", "Other", 3)]
    d = spark.createDataFrame(rows, "City string, Race string, Count int").selectExpr(
        "City", "'S' AS State", "30.0 AS MedianAge", "1 AS MalePopulation", "1 AS FemalePopulation",
        "2 AS TotalPopulation", "CAST(NULL AS INT) AS NumberOfVeterans", "1 AS ForeignBorn",
        "2.5 AS AverageHouseholdSize", "'SS' AS StateCode", "Race", "Count",
    )
    got = {r.CITY_NAME: r for r in wh.dim_city_demo(d).collect()}
    assert got["X"].ASIAN_POPULATION == 12.5
    assert got["X"].WHITE_POPULATION is None and got["X"].BLACK_POPULATION is None
    assert got["Y"].ASIAN_POPULATION is None


def test_airport_filters_drop_closed_null_type_and_foreign(spark):
    a = spark.createDataFrame(
        [("US", "heliport", "US-CA"), ("US", "closed", "US-CA"), ("US", None, "US-CA"), ("CA", "heliport", "CA-ON")],
        "iso_country string, type string, iso_region string",
    ).selectExpr("*", "'n' AS name", "'i' AS iata_code", "'l' AS local_code", "'1, 2' AS coordinates", "1 AS elevation_ft")
    assert [r.STATE_ID for r in wh.dim_airport(a).collect()] == ["CA"]


def test_two_names_of_a_country_make_no_record_a_copy(spark, monkeypatch):
    found, repeated = [], wh.repeated_filter
    monkeypatch.setattr(wh, "repeated_filter", lambda *a: found.append(repeated(*a)) or found[0])
    countries = spark.createDataFrame([(101, "A"), (101, "B"), (101, "B")], "COUNTRY_ID int, COUNTRY_NAME string")
    fact = wh.fact_immigration(records(spark, [{"i94res": 101.0}]), countries, *dims(spark)[1:])
    assert sorted(r.COUNTRY_OF_ORIGIN for r in fact.collect()) == ["A", "B"]
    assert found[0].count() == 0


def test_facts_gathered_by_month_are_the_same(spark):
    days = [20545.0, 20574.0, 20575.0, None]
    rows = records(spark, [{"cicid": float(i % 5), "arrdate": days[i % 4], "i94res": 107.0} for i in range(40)])
    fact = wh.fact_immigration(rows, *dims(spark), month="M").collect()
    first = [r.ARRIVAL_DATE and r.ARRIVAL_DATE.replace(day=1) for r in fact]
    assert [r.M for r in fact] == first and set(first) == {dt.date(2016, 4, 1), dt.date(2016, 5, 1), None}
    plain = wh.fact_immigration(rows, *dims(spark)).collect()
    assert sorted(str(r[:-1]) for r in fact) == sorted(str(tuple(r)) for r in plain)
