"""Monthly merges into a table stored by filing month, against the same merges on plain rows."""

import os

import pytest

from starmart import queries as q
from starmart.jobs.monthly import MonthlyTable


def month(row):
    return int(row["i94yr"]) * 100 + int(row["i94mon"])


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_changes_equal_merging_plain_rows(spark, folder, request):
    source = request.getfixturevalue(folder)
    columns = ["cicid", "i94yr", "i94mon", "depdate", "i94addr", "i94mode"]  # the others don't matter to the counts

    def rows(name):
        return {tuple(r.asDict().items()) for r in spark.read.parquet(f"{source}/{name}.parquet").collect()}

    records, files = [dict(r) for r in rows("i94_records")], [dict(r) for r in rows("i94_supplements")]
    latest = {}
    for r in records:
        latest[r["cicid"]] = max(latest.get(r["cicid"], 0), month(r))
    table, wanted = [r for r in records if month(r) == latest[r["cicid"]]], []
    for m in sorted({month(r) for r in files}):
        fresh = [r for r in files if month(r) == m]
        ids = {r["cicid"] for r in fresh}
        after = [r for r in table if r["cicid"] not in ids] + fresh
        for s in sorted({m} | {month(r) for r in table if r["cicid"] in ids}):
            then = [r for r in after if month(r) == s]
            wanted.append((m, s, sum(month(r) == s for r in table), len(then), sum(r["depdate"] is not None for r in then)))
        table = after
    got = q.fact_month_upsert_incremental(spark, source).collect()
    assert sorted((int(f"{r[0]:%Y%m}"), int(f"{r[1]:%Y%m}"), *r[2:]) for r in got) == wanted
    assert columns[0] in table[0]


def test_untouched_months_keep_their_files(spark, tmp_path):
    def records(*rows):
        return spark.createDataFrame([(i, float(y), float(m), d) for i, y, m, d in rows], "cicid double, i94yr double, i94mon double, depdate double")

    table = MonthlyTable(spark, str(tmp_path))
    table.create(records((1.0, 2016, 1, None), (2.0, 2016, 2, None), (3.0, 2016, 3, None), (3.0, 2016, 2, 1.0), (4.0, 2016, 2, 5.0)))
    first = table.listing()[1]
    file = records((2.0, 2016, 4, 9.0), (5.0, 2016, 4, None), (5.0, 2016, 4, None))
    assert sorted((str(r[0]), str(r[1]), *r[2:]) for r in table.merge_file(file).collect()) == [
        ("2016-04-01", "2016-02-01", 2, 1, 1), ("2016-04-01", "2016-04-01", 0, 2, 1),
    ]
    second = table.listing()[1]
    assert second[201601] == first[201601] and second[201603] == first[201603] and second[201602] != first[201602]
    stored = sorted(map(str, table.read().collect()))
    assert [tuple(r)[2:] for r in table.merge_file(file).collect()] == [(2, 2, 1)]
    assert sorted(map(str, table.read().collect())) == stored and len(stored) == 5
    # An id that moved is found where it is now; a month can lose all its rows.
    moved = table.merge_file(records((1.0, 2016, 2, None), (2.0, 2016, 2, None))).collect()
    assert [(str(r[1]), r[2], r[3]) for r in moved] == [("2016-01-01", 1, 0), ("2016-02-01", 1, 3), ("2016-04-01", 2, 1)]
    assert 201601 not in table.listing()[1] and os.path.isdir(f"{tmp_path}/index")
    assert table.merge_file(records().limit(0)).count() == 0
    with pytest.raises(ValueError):
        table.merge_file(records((1.0, 2016, 2, None), (1.0, 2016, 3, None)))
