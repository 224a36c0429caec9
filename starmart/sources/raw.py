"""The seven raw source tables of the arrivals warehouse, stored as Parquet.

A source folder holds one `<name>.parquet` per table.  Readers declare no
schema: Parquet carries it, and column pruning and filter pushdown reach the
scan because every plan selects by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COUNTRY_CODES = "country_codes"
PORT_CODES = "port_codes"
STATE_CODES = "state_codes"
AIRPORTS = "airports"
ARRIVAL_RECORDS = "i94_records"
ARRIVAL_SUPPLEMENTS = "i94_supplements"
# What travelers declared on arrival; not part of the star schema.
ENTRY_DECLARATIONS = "entry_declarations"
CITY_TEMPERATURES = "city_temperatures"
CITY_DEMOGRAPHICS = "city_demographics"

SOURCE_TABLES = (
    COUNTRY_CODES,
    PORT_CODES,
    STATE_CODES,
    AIRPORTS,
    ARRIVAL_RECORDS,
    CITY_TEMPERATURES,
    CITY_DEMOGRAPHICS,
)

# The 28 columns of an arrival record, in file order.
RECORD_COLUMNS = (
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode",
    "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup",
    "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum",
    "airline", "admnum", "fltno", "visatype",
)


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from a source folder, read with its declared schema (no footer inference)."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(source_path(root, name))


# Column names and types of each raw table, in file order (Spark DDL).  A text
# source read with these binds types by column name, so a reordered or
# widened file keeps its values.
SOURCE_SCHEMAS = {
    COUNTRY_CODES: "Code INT, I94CTRY STRING",
    PORT_CODES: "ID STRING, Port STRING",
    STATE_CODES: "Code STRING, State STRING",
    AIRPORTS: (
        "ident STRING, type STRING, name STRING, elevation_ft INT, continent STRING, "
        "iso_country STRING, iso_region STRING, municipality STRING, gps_code STRING, "
        "iata_code STRING, local_code STRING, coordinates STRING"
    ),
    ARRIVAL_RECORDS: (
        "cicid DOUBLE, i94yr DOUBLE, i94mon DOUBLE, i94cit DOUBLE, i94res DOUBLE, "
        "i94port STRING, arrdate DOUBLE, i94mode DOUBLE, i94addr STRING, depdate DOUBLE, "
        "i94bir DOUBLE, i94visa DOUBLE, count DOUBLE, dtadfile STRING, visapost STRING, "
        "occup STRING, entdepa STRING, entdepd STRING, entdepu STRING, matflag STRING, "
        "biryear DOUBLE, dtaddto STRING, gender STRING, insnum STRING, airline STRING, "
        "admnum DOUBLE, fltno STRING, visatype STRING"
    ),
    CITY_TEMPERATURES: (
        "dt STRING, AverageTemperature DOUBLE, AverageTemperatureUncertainty DOUBLE, "
        "City STRING, Country STRING, Latitude STRING, Longitude STRING"
    ),
    CITY_DEMOGRAPHICS: (
        "City STRING, State STRING, MedianAge DOUBLE, MalePopulation INT, "
        "FemalePopulation INT, TotalPopulation INT, NumberOfVeterans INT, ForeignBorn INT, "
        "AverageHouseholdSize DOUBLE, StateCode STRING, Race STRING, Count INT"
    ),
}

# Supplementary files hold the same columns.
SOURCE_SCHEMAS[ARRIVAL_SUPPLEMENTS] = SOURCE_SCHEMAS[ARRIVAL_RECORDS]
SOURCE_SCHEMAS[ENTRY_DECLARATIONS] = (
    "declaration_id BIGINT, cicid DOUBLE, return_ticket STRING, exit_mode STRING, prior_visits INT, intended_days INT"
)


def schema_columns(name: str) -> list[tuple[str, str]]:
    """[(column, SQL type), ...] of a raw table, in file order."""
    out = []
    for part in SOURCE_SCHEMAS[name].split(","):
        col, typ = part.strip().split(" ", 1)
        out.append((col, typ.strip()))
    return out
