"""Stream deduplication of arrival records: each distinct raw record passed on once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.sources.raw import ARRIVAL_RECORDS, SOURCE_SCHEMAS
from starmart.streaming.records import append_new_rows, file_month, read_appended, record_stream
from pyspark.sql.types import _parse_datatype_string


def start_dedup(records: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start writing the distinct records of the stream `records` to the table at `target`.

    All 28 columns are compared (NULLs equal, NaN equal to NaN); near copies
    that differ in any column are both kept.  Progress lives in `checkpoint`.
    """
    keyed = records.withColumn("file_month", file_month(F.col("i94yr"), F.col("i94mon")))
    writer = (
        keyed.writeStream.foreachBatch(lambda batch, _id: append_new_rows(batch, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def deduplicated_records(spark: SparkSession, target: str) -> DataFrame:
    return read_appended(spark, target, _parse_datatype_string(SOURCE_SCHEMAS[ARRIVAL_RECORDS]))


def stream_dedup_records(
    spark: SparkSession, source: str, target: str, checkpoint: str, glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the dedup stream over everything available, then return the deduplicated table."""
    query = start_dedup(record_stream(spark, source, glob, max_files_per_trigger), target, checkpoint)
    query.awaitTermination()
    return deduplicated_records(spark, target)


# Reference SQL (DuckDB): the distinct records.
STREAM_DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM i94_records"
