"""Running daily arrival counts per port code over the record stream, and the records filed too late to count.

A record counts if it was filed no later than a number of calendar months after the month of its arrival.
That is decided by the record alone, so neither the order of the files nor a record dated into the future
makes another one late.  Late records go to a table of their own.

Every micro-batch adds the record ids that it counts, with their numbers of rows, to an id table under the
stream's checkpoint folder, by arrival month.  It then reads the months it touched back and writes new
counts for its ports and days.  So one id counts once a day however far apart its filings are, memory
doesn't grow with the stream, and a hot port is spread over the tasks by its ids.  All three outputs of a
batch lie in folders named by its number and are overwritten when it is replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from starmart.functions import days_to_date
from starmart.functions.casts import month_index
from starmart.sources.raw import ARRIVAL_RECORDS, SOURCE_SCHEMAS
from starmart.streaming.records import record_stream

#: Calendar months after its arrival month up to which a record may be filed and still count.
DEFAULT_LATENESS = 4

KEY = ["i94port", "arrival_day"]
_IDS = "i94port string, arrival_day date, cicid double, n long, batch long, arrival_month int"
_COUNTS = "i94port string, arrival_day date, records long, distinct_records long, batch long"
_LATE = f"{SOURCE_SCHEMAS[ARRIVAL_RECORDS]}, arrival_day date, file_month date, batch long"


def months_after_arrival(arrival_day: str = "arrival_day") -> Column:
    """Calendar months from the month of arrival to the month of filing."""
    return month_index(F.col("i94yr"), F.col("i94mon")) - month_index(F.year(arrival_day), F.month(arrival_day))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # no batch has run yet
        return spark.createDataFrame([], schema)


def write_counts(spark: SparkSession, ids_dir: str, out_dir: str, batch_id: int) -> None:
    """Write the counts, as of batch `batch_id`, of all ports and days that it holds ids of."""
    ids = _read(spark, ids_dir, _IDS).where(F.col("batch") <= batch_id)
    fresh = ids.where(F.col("batch") == batch_id)
    months = [r[0] for r in fresh.select("arrival_month").distinct().collect()]
    counts = (
        ids.where(F.col("arrival_month").isin(months))
        .join(fresh.select(*KEY).distinct(), KEY, "left_semi")
        .groupBy(*KEY, "cicid")
        .agg(F.sum("n").alias("n"))
        .groupBy(*KEY)
        .agg(F.sum("n").alias("records"), F.count("cicid").alias("distinct_records"))
    )
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts/batch={batch_id}")


def start_port_daily_counts(
    records: DataFrame, out_dir: str, checkpoint_dir: str, lateness: int = DEFAULT_LATENESS, available_now: bool = True
) -> StreamingQuery:
    """Start counting the stream `records`; counts and late records land under `out_dir`."""
    ids_dir = f"{checkpoint_dir}/ids"

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where("i94port IS NOT NULL AND arrdate IS NOT NULL").withColumn(
            "arrival_day", days_to_date("arrdate", what="arrdate")
        )
        file_month = F.make_date(F.col("i94yr").cast("int"), F.col("i94mon").cast("int"), F.lit(1))
        late = dated.where(months_after_arrival() > lateness).withColumn("file_month", file_month)
        late.write.mode("overwrite").parquet(f"{out_dir}/late/batch={batch_id}")
        counted = dated.where(F.coalesce(months_after_arrival() <= lateness, F.lit(True)))
        ids = counted.groupBy(*KEY, "cicid").agg(F.count(F.lit(1)).alias("n"))
        month = F.year("arrival_day") * 100 + F.month("arrival_day")
        by_month = ids.withColumn("arrival_month", month).write.partitionBy("arrival_month")
        by_month.mode("overwrite").parquet(f"{ids_dir}/batch={batch_id}")
        write_counts(batch.sparkSession, ids_dir, out_dir, batch_id)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", f"{checkpoint_dir}/stream")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def port_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current counts: the last ones written for each port and day."""
    last = _read(spark, f"{out_dir}/counts", _COUNTS).groupBy(*KEY).agg(
        F.max_by(F.struct("records", "distinct_records"), "batch").alias("last")
    )
    return last.select(*KEY, "last.*")


def late_records_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The records filed too late to count, per port and filing month."""
    late = _read(spark, f"{out_dir}/late", _LATE)
    return late.groupBy("i94port", "file_month").agg(
        F.count(F.lit(1)).alias("dropped_records"),
        F.countDistinct("cicid").alias("distinct_records"),
        F.min("arrival_day").alias("first_arrival"),
        F.max("arrival_day").alias("last_arrival"),
    )


def stream_port_daily_counts(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, glob: str | None = None,
    max_files_per_trigger: int | None = None, lateness: int = DEFAULT_LATENESS,
) -> DataFrame:
    """Count everything available, then return the current counts."""
    records = record_stream(spark, source, glob, max_files_per_trigger)
    start_port_daily_counts(records, out_dir, checkpoint_dir, lateness).awaitTermination()
    return port_daily_counts(spark, out_dir)


def port_daily_counts_late_report(
    spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, glob: str | None = None,
    max_files_per_trigger: int | None = None, lateness: int = DEFAULT_LATENESS,
) -> DataFrame:
    """Count everything available, then report the records that came too late."""
    stream_port_daily_counts(spark, source, out_dir, checkpoint_dir, glob, max_files_per_trigger, lateness)
    return late_records_report(spark, out_dir)


# Reference SQL (DuckDB): rows and distinct record ids per port code and arrival day, late filings left out.
_DATED_SQL = """
SELECT *, DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER) AS day,
       CAST(i94yr * 12 + i94mon AS INT) - (year(day) * 12 + month(day)) AS months
FROM {records} r WHERE i94port IS NOT NULL AND arrdate IS NOT NULL
"""
STREAM_PORT_DAILY_COUNTS_SQL = f"""
SELECT i94port, day AS arrival_day, count(*) AS records, count(DISTINCT cicid) AS distinct_records
FROM ({_DATED_SQL.format(records="i94_records")}) WHERE months <= {DEFAULT_LATENESS} GROUP BY 1, 2
"""
PORT_DAILY_COUNTS_LATE_REPORT_SQL = f"""
SELECT i94port, make_date(CAST(i94yr AS INT), CAST(i94mon AS INT), 1) AS file_month, count(*) AS dropped_records,
       count(DISTINCT cicid) AS distinct_records, min(day) AS first_arrival, max(day) AS last_arrival
FROM ({_DATED_SQL.format(records="(SELECT * FROM i94_records UNION ALL SELECT * FROM i94_supplements)")})
WHERE months > {DEFAULT_LATENESS} GROUP BY 1, 2
"""
