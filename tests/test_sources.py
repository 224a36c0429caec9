"""Delimited files, Parquet folders and safely replaced catalog tables, on hand-built inputs."""

import os
import tempfile
import uuid

import pyarrow.parquet as pq
import pytest
from starmart.session import work_path
from pyspark.sql import functions as F

from starmart import queries as q
from starmart.jobs.staging import load_table
from starmart.operators.relational import rename_all
from starmart.sources.files import cast_by_name, read_csv, read_csv_text, read_parts, write_parquet
from starmart.sources.tables import ensure_namespace, read_table, replace_table


def scratch():
    return tempfile.mkdtemp(prefix="starmart-src-")


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_inference_guesses_types_and_text_read_keeps_them(spark):
    p = write_text(os.path.join(scratch(), "a.csv"),
                   "i,d,big,day,na,zip\n1,1.0,12345678901,1743-11-01,NA,00782\n2,2.5,1,1743-12-01,NA,00011\n")
    inferred = read_csv(spark, p)
    types = dict(inferred.dtypes)
    assert types["i"] == "int" and types["d"] == "double" and types["big"] == "bigint"
    assert types["day"] == "date" and types["na"] == "string"
    assert [r.zip for r in inferred.collect()] == [782, 11]
    text = cast_by_name(read_csv_text(spark, p), {"i": "int", "zip": "string", "day": "string"})
    assert [r.zip for r in text.collect()] == ["00782", "00011"]
    assert [r.day for r in text.collect()] == ["1743-11-01", "1743-12-01"]


def test_doubled_quotes_stay_in_one_field(spark):
    p = write_text(os.path.join(scratch(), "q.csv"), 'a,b\n"x ""y"", z",2\n')
    row = read_csv_text(spark, p).collect()[0]
    assert row.a == 'x "y", z' and row.b == "2"


def test_semicolon_file_read_with_comma_cannot_be_renamed(spark):
    p = write_text(os.path.join(scratch(), "s.csv"), "City;State\nA;B\n")
    wrong = read_csv_text(spark, p, sep=",")
    with pytest.raises(ValueError):
        rename_all(wrong, ["City", "State"])
    right = rename_all(read_csv_text(spark, p, sep=";"), ["CITY", "STATE"])
    assert right.collect()[0].asDict() == {"CITY": "A", "STATE": "B"}


def test_parquet_overwrite_replaces_rows_and_schema(spark):
    path = os.path.join(scratch(), "t.parquet")
    write_parquet(spark.range(3).withColumn("x", F.lit("a")), path)
    write_parquet(spark.range(2).select(F.col("id").cast("double").alias("y")), path)
    back = spark.read.parquet(path)
    assert back.columns == ["y"] and back.count() == 2


def test_read_parts_ignores_markers_and_notes(spark):
    path = os.path.join(scratch(), "d.parquet")
    write_parquet(spark.range(5), path)
    write_text(os.path.join(path, "notes.txt"), "not data")
    assert read_parts(spark, path).count() == 5


def test_replace_table_keeps_old_table_when_the_new_one_fails(spark):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, ns, os.path.join(scratch(), ns))
    replace_table(spark.range(3).withColumn("x", F.lit("a")), f"{ns}.t")
    replace_table(spark.range(2).select(F.col("id").alias("z")), f"{ns}.t")
    t = read_table(spark, ns, "t")
    assert t.columns == ["z"] and t.count() == 2
    failing = spark.range(4).select(F.raise_error(F.lit("made-up failure for the test")).alias("z"))
    with pytest.raises(Exception):
        replace_table(failing, f"{ns}.t")
    assert read_table(spark, ns, "t").count() == 2
    assert [t.name for t in spark.catalog.listTables(ns)] == ["t"]


def test_load_table_twice_gives_the_same_table(spark):
    ns = f"t_{uuid.uuid4().hex[:8]}"
    ensure_namespace(spark, ns, os.path.join(scratch(), ns))
    path = os.path.join(scratch(), "p.parquet")
    write_parquet(spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string"), path)
    load_table(spark, path, f"{ns}.s")
    load_table(spark, path, f"{ns}.s")
    assert sorted(read_table(spark, ns, "s").collect()) == sorted(spark.read.parquet(path).collect())


def test_demographics_with_eleven_columns_fails_extract(spark):
    from starmart.jobs.staging import SOURCES, read_delivered

    demo = [s for s in SOURCES if s.dataset == "demographic"][0]
    folder = scratch()
    header = "City;State;Median Age;Male Population;Female Population;Total Population;Number of Veterans;Foreign-born;Average Household Size;State Code;Race"
    write_text(os.path.join(folder, demo.file_name), header + "\nA;B;30.5;1;2;3;4;5;2.5;SS;Asian\n")
    with pytest.raises(ValueError):
        read_delivered(spark, demo, folder)


def test_delivered_file_with_reordered_columns_keeps_types_by_name(spark):
    from starmart.jobs.staging import SOURCES, read_delivered

    countries = [s for s in SOURCES if s.dataset == "uscountry"][0]
    folder = scratch()
    write_text(os.path.join(folder, countries.file_name), 'I94CTRY,Code\n"NAME, WITH COMMA",582\n')
    row = read_delivered(spark, countries, folder)
    assert dict(row.dtypes) == {"I94CTRY": "string", "Code": "int"}
    assert row.collect()[0].asDict() == {"I94CTRY": "NAME, WITH COMMA", "Code": 582}


def test_quoted_line_breaks_stay_and_surplus_fields_fail(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,y\n"one\ntwo",3\n')
    rows = read_csv_text(spark, str(tmp_path / "a.csv"), multiLine=True).collect()
    assert [tuple(r) for r in rows] == [("one\ntwo", "3")]
    (tmp_path / "b.csv").write_text("x,y\n1,2,3\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        read_csv_text(spark, str(tmp_path / "b.csv")).collect()


def test_failed_swap_gives_the_old_table_its_name_back(spark, monkeypatch):
    from starmart.sources.tables import ensure_namespace, replace_table

    ensure_namespace(spark, "swap_test", work_path(spark, "swap_test"))
    replace_table(spark.range(3), "swap_test.t")
    sql, renames = type(spark).sql, []

    def failing(self, query, *args, **kwargs):
        if " RENAME TO " in query:
            renames.append(query)
            if len(renames) == 2:
                raise RuntimeError("made-up catalog failure for the test")
        return sql(self, query, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(type(spark), "sql", failing)
        with pytest.raises(RuntimeError):
            replace_table(spark.range(5), "swap_test.t")
    assert spark.table("swap_test.t").count() == 3
    replace_table(spark.range(5), "swap_test.t")
    assert spark.table("swap_test.t").count() == 5


def test_many_reloads_keep_few_folders_and_the_last_versions(spark, tmp_path):
    ns = f"reload_{tmp_path.name}"
    ensure_namespace(spark, ns, f"{tmp_path}/{ns}")
    readers = []
    for day in range(10):
        replace_table(spark.range(day + 1), f"{ns}.t")
        readers.append(read_table(spark, ns, "t"))
        assert [r.count() for r in readers[-3:]] == [d + 1 for d in range(max(0, day - 2), day + 1)]
    assert len(os.listdir(f"{tmp_path}/{ns}")) <= 4
    foreign = f"{tmp_path}/{ns}/t-of-another-process"
    spark.range(3).write.parquet(foreign)
    for _ in range(5):
        replace_table(spark.range(2), f"{ns}.t")
    assert spark.read.parquet(foreign).count() == 3


def test_compare_rows_counts_copies_and_nulls(spark):
    from starmart.jobs.daily import compare_rows

    before = spark.createDataFrame([(1, None), (1, None), (2, "b"), (None, None)], "a int, b string")
    after = spark.createDataFrame([("b", 2), ("c", 3), (None, 1), (None, None)], "b string, a int")
    assert tuple(compare_rows(before, after).first()) == (4, 4, 1, 1, 3)
    assert tuple(compare_rows(before.limit(0), after.limit(0)).first()) == (0, 0, 0, 0, 0)


def test_reports_leave_the_warehouse_as_it_is(spark, small, odd):
    stored = q.dim_airport(spark, odd)
    wanted = stored.count()
    for report in (q.airport_elevation_by_state, q.arrivals_vs_airports_by_state, q.star_join, q.weekday_arrival_pattern):
        report(spark, small).count()
    assert read_table(spark, "warehouse", "D_AIRPORT").count() == stored.count() == wanted


def test_staged_files_are_stored_small(spark, tmp_path):
    write_parquet(spark.range(10), str(tmp_path / "staged"))
    assert _codecs(tmp_path / "staged") == {"ZSTD"}


def test_tables_are_stored_small(spark, tmp_path):
    ensure_namespace(spark, "small_tables", str(tmp_path))
    replace_table(spark.range(10), "small_tables.t")
    assert _codecs(tmp_path) == {"ZSTD"}


def _codecs(folder):
    return {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in folder.rglob("*.parquet")}
