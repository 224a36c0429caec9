"""Streams over record files split into many batches, stopped and resumed."""

import datetime as dt
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from oracle import assert_matches_sql
from starmart import queries as q
from starmart.streaming import dedup, port_counts

FILES = 6


def split_records(folder_in, folder_out, first, last):
    """Write rows of the record table into files first..last-1, copies spread across files."""
    table = pq.read_table(os.path.join(folder_in, "i94_records.parquet"))
    for i in range(first, last):
        idx = [j for j in range(table.num_rows) if j % FILES == i]
        pq.write_table(table.take(idx), os.path.join(folder_out, f"part-{i:03d}.parquet"))


@pytest.fixture()
def stream_dir():
    return tempfile.mkdtemp(prefix="starmart-stream-")


def test_dedup_resumes_without_loss_or_repeats(spark, small, stream_dir):
    src, out, ck = os.path.join(stream_dir, "in"), os.path.join(stream_dir, "out"), os.path.join(stream_dir, "ck")
    os.makedirs(src)
    split_records(small, src, 0, 3)
    dedup.stream_dedup_records(spark, src, out, ck, max_files_per_trigger=1)
    split_records(small, src, 3, FILES)
    result = dedup.stream_dedup_records(spark, src, out, ck, max_files_per_trigger=1)
    assert_matches_sql(result, small, dedup.STREAM_DEDUP_RECORDS_SQL)


def monthly_files(folder_in, folder_out, months):
    """One file per filing month, written in filing order (how the records are delivered)."""
    table = pq.read_table(os.path.join(folder_in, "i94_records.parquet"))
    for yr, mon in months:
        part = table.filter((pc.field("i94yr") == yr) & (pc.field("i94mon") == mon))
        name = f"i94_{int(yr)}_{int(mon):02d}.parquet"
        pq.write_table(part, os.path.join(folder_out, name))
        os.utime(os.path.join(folder_out, name), (len(os.listdir(folder_out)),) * 2)


def test_port_counts_over_monthly_files(spark, small, stream_dir):
    src, out, ck = os.path.join(stream_dir, "in"), os.path.join(stream_dir, "out"), os.path.join(stream_dir, "ck")
    os.makedirs(src)
    months = sorted(
        {(r.i94yr, r.i94mon) for r in spark.read.parquet(os.path.join(small, "i94_records.parquet")).select("i94yr", "i94mon").distinct().collect()}
    )
    half = len(months) // 2
    monthly_files(small, src, months[:half])
    port_counts.stream_port_daily_counts(spark, src, out, ck, max_files_per_trigger=4)
    monthly_files(small, src, months[half:])
    result = port_counts.stream_port_daily_counts(spark, src, out, ck, max_files_per_trigger=4)
    assert_matches_sql(result, small, port_counts.STREAM_PORT_DAILY_COUNTS_SQL)


def write_file(spark, path, rows):
    """One record file; each row is (cicid, filing year and month, arrival day, port)."""
    epoch = dt.date(1960, 1, 1)
    made = [(float(c), float(y), float(m), day and float((dt.date.fromisoformat(day) - epoch).days), p) for c, y, m, day, p in rows]
    spark.createDataFrame(made, "cicid double, i94yr double, i94mon double, arrdate double, i94port string").coalesce(1).write.parquet(path)


def test_lateness_is_by_calendar_month_and_ids_count_once(spark, stream_dir, monkeypatch):
    paths = [f"{stream_dir}/{p}" for p in ("in", "out", "ck")]
    write_file(spark, f"{paths[0]}/1", [(1, 2016, 5, "2016-05-31", "NYC"), (9, 2016, 5, "2050-01-01", "NYC"), (7, 2016, 5, None, "NYC")])
    # A January arrival filed in May counts, in June it doesn't; one id filed twice for a day counts once.
    write_file(spark, f"{paths[0]}/2", [(2, 2016, 5, "2016-01-05", "NYC"), (3, 2016, 6, "2016-01-31", "NYC"), (4, 2016, 5, "2016-07-04", "NYC")])
    run = {"glob": "*.parquet", "max_files_per_trigger": 1}
    source = f"{paths[0]}/*"

    def stop(*_):
        raise RuntimeError("made to fail after the ids were written")

    with monkeypatch.context() as broken:
        broken.setattr(port_counts, "write_counts", stop)
        with pytest.raises(Exception):
            port_counts.stream_port_daily_counts(spark, source, *paths[1:], **run)
    port_counts.stream_port_daily_counts(spark, source, *paths[1:], **run)
    write_file(spark, f"{paths[0]}/3", [(3, 2016, 7, "2016-01-31", "NYC"), (4, 2016, 6, "2016-07-04", "NYC"), (3, 2016, 7, "2016-02-01", "NYC")])
    counts = port_counts.stream_port_daily_counts(spark, source, *paths[1:], **run).collect()
    assert sorted((str(r.arrival_day), r.records, r.distinct_records) for r in counts) == [
        ("2016-01-05", 1, 1), ("2016-05-31", 1, 1), ("2016-07-04", 2, 1), ("2050-01-01", 1, 1),
    ]
    late = port_counts.late_records_report(spark, paths[1]).collect()
    assert sorted((r.i94port, str(r.file_month), *r[2:4], str(r.first_arrival), str(r.last_arrival)) for r in late) == [
        ("NYC", "2016-06-01", 1, 1, "2016-01-31", "2016-01-31"), ("NYC", "2016-07-01", 2, 1, "2016-01-31", "2016-02-01"),
    ]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_late_report_of_all_files(spark, folder, request):
    source = request.getfixturevalue(folder)
    assert_matches_sql(q.port_daily_counts_late_report(spark, source), source, port_counts.PORT_DAILY_COUNTS_LATE_REPORT_SQL)
    assert_matches_sql(q.stream_port_daily_counts(spark, source), source, port_counts.STREAM_PORT_DAILY_COUNTS_SQL)
