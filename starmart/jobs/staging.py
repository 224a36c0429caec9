"""Raw files to staged Parquet to staging tables.

`extract_sources` converts the seven delivered text files into one Parquet
dataset each; `load_staging` loads those datasets into staging tables.  Both
replace their outputs whole, so a rerun gives the same result, and both run
their seven independent jobs concurrently.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.concurrent import run_wave
from starmart.operators.relational import rename_all
from starmart.sources.files import cast_by_name, read_csv_text, read_parts, write_parquet
from starmart.sources.raw import (
    AIRPORTS,
    ARRIVAL_RECORDS,
    CITY_DEMOGRAPHICS,
    CITY_TEMPERATURES,
    COUNTRY_CODES,
    PORT_CODES,
    STATE_CODES,
    schema_columns,
)
from starmart.sources.tables import ensure_namespace, qualified, replace_table, row_count_table

# Header of the demographics file as delivered (semicolon separated).
DEMOGRAPHIC_SOURCE_HEADER = (
    "City", "State", "Median Age", "Male Population", "Female Population", "Total Population",
    "Number of Veterans", "Foreign-born", "Average Household Size", "State Code", "Race", "Count",
)

# Column names the demographics dataset is given, by position.
DEMOGRAPHIC_COLUMNS = (
    "City", "State", "MedianAge", "MalePopulation", "FemalePopulation", "TotalPopulation",
    "NumberOfVeterans", "ForeignBorn", "AverageHouseholdSize", "StateCode", "Race", "Count",
)


@dataclass(frozen=True)
class Source:
    """One delivered file: its name, separator, staged dataset, staging table and column types.

    `multi_line` says that quoted fields may hold line breaks.  The two large files hold codes and
    numbers only and are read in splits; a line break in them fails the job instead of breaking a row.
    """

    file_name: str
    dataset: str
    table: str
    kind: str
    sep: str = ","
    rename: tuple[str, ...] | None = None
    multi_line: bool = True

    def types(self) -> dict[str, str]:
        return dict(schema_columns(self.kind))


SOURCES = (
    Source("USCOUNTRY.csv", "uscountry", "countries", COUNTRY_CODES),
    Source("USPORT.csv", "usport", "ports", PORT_CODES),
    Source("USSTATE.csv", "usstate", "states", STATE_CODES),
    Source("airport-codes_csv.csv", "airportcodes", "airport_codes", AIRPORTS),
    Source("immigration_data_sample.csv", "immigration", "immigration_data", ARRIVAL_RECORDS, multi_line=False),
    Source("GlobalLandTemperaturesByCity.csv", "globaltempbycity", "weathers", CITY_TEMPERATURES, multi_line=False),
    Source(
        "us-cities-demographics.csv", "demographic", "demographic", CITY_DEMOGRAPHICS,
        sep=";", rename=DEMOGRAPHIC_COLUMNS,
    ),
)


def staged_path(staged_dir: str, source: Source) -> str:
    return f"{staged_dir.rstrip('/')}/{source.dataset}.parquet"


def read_delivered(spark: SparkSession, source: Source, input_dir: str) -> DataFrame:
    """One delivered file with its columns renamed (when the source says so) and typed by name."""
    df = read_csv_text(spark, f"{input_dir.rstrip('/')}/{source.file_name}", sep=source.sep, multiLine=source.multi_line)
    if source.rename is not None:
        df = rename_all(df, source.rename)
    return cast_by_name(df, source.types())


def extract_sources(
    spark: SparkSession, input_dir: str, staged_dir: str, sources=SOURCES
) -> DataFrame:
    """Convert each delivered file to a staged Parquet dataset; one row per dataset with its rows."""
    run_wave(
        [
            lambda s=source: write_parquet(read_delivered(spark, s, input_dir), staged_path(staged_dir, s))
            for source in sources
        ]
    )
    parts = [
        read_parts(spark, staged_path(staged_dir, s)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(s.dataset).alias("dataset"), "row_count"
        )
        for s in sources
    ]
    return reduce(DataFrame.unionByName, parts)


def load_table(spark: SparkSession, path: str, table: str) -> None:
    """Load the part-* files of a Parquet folder into a table, replacing it whole."""
    replace_table(read_parts(spark, path), table)


def load_staging(
    spark: SparkSession,
    staged_dir: str,
    staging_ns: str,
    location: str | None = None,
    sources=SOURCES,
) -> DataFrame:
    """Load every staged dataset into its staging table; one row per table with its rows."""
    ensure_namespace(spark, staging_ns, location)
    run_wave(
        [
            lambda s=source: load_table(spark, staged_path(staged_dir, s), qualified(staging_ns, s.table))
            for source in sources
        ]
    )
    return row_count_table(spark, staging_ns, [s.table for s in sources])
