"""Delimited text and Parquet files.

Text sources are read with a header row.  Type inference costs a full extra
pass over the file and guesses differently from file to file (`00782`
becomes 782, a date-like text becomes a date), so the production path reads
every field as text and casts each column by its header name to a declared
type; inference stays available for exploration.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _reader(spark: SparkSession, sep: str, options: Mapping[str, object]):
    r = spark.read.option("header", True).option("sep", sep)
    for key, value in options.items():
        r = r.option(key, value)
    return r


def read_csv(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """Header-and-inference read: column names from the header, types guessed from the data."""
    return _reader(spark, sep, {"inferSchema": True, **options}).csv(path)


def read_csv_text(spark: SparkSession, path: str, sep: str = ",", **options) -> DataFrame:
    """Every field as text; a doubled quote inside a quoted field is one quote character.

    A row with too many or too few fields fails the job.  Pass `multiLine=True` for a file whose quoted
    fields may hold line breaks; such a file is read as one split.
    """
    return _reader(spark, sep, {"inferSchema": False, "escape": '"', "mode": "FAILFAST", **options}).csv(path)


def cast_by_name(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast each column named in `types` to its type; other columns stay text.

    Binding by name keeps a file with reordered or extra columns correct.
    Text that does not fit its type fails the job instead of becoming NULL.
    """
    return df.select(
        *[
            (F.col(f"`{c}`").cast(types[c]) if c in types else F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Write an unpartitioned Parquet folder, replacing what was there."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def read_parts(spark: SparkSession, path: str, glob: str = "part-*") -> DataFrame:
    """Read the data files of a Parquet folder whose names match `glob`, ignoring other files."""
    return spark.read.option("pathGlobFilter", glob).parquet(path)
