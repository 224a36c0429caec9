"""Data quality reports on the raw arrival records and code lists.

These find what the star schema silently absorbs: codes no list defines,
records filed twice or late, code lists with conflicting labels, and rows that
break basic rules.  Each report pre-aggregates before any join, so a hot
port, country or copied record collapses to one row per task early.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import days_to_date, parse_mmddyyyy
from starmart.functions.dates import as_date
from starmart.operators.copies import distinct_by_key, repeated_filter, split_rows
from starmart.operators.relational import sized_broadcast
from starmart.plans.warehouse import DIM_COUNTRY_SQL, FACT_IMMIGRATION_SQL
from starmart.sources.raw import RECORD_COLUMNS, SOURCE_TABLES, schema_columns


def _n() -> Column:
    return F.count(F.lit(1))


def unmatched_codes_report(
    records: DataFrame, countries: DataFrame, ports: DataFrame, states: DataFrame
) -> DataFrame:
    """Residence, port and destination codes of records that no code list defines."""

    def unmatched(kind: str, col: str, codes: DataFrame, key: str, text: Column) -> DataFrame:
        used = records.where(F.col(col).isNotNull()).groupBy(col).agg(_n().alias("record_count"))
        listed = sized_broadcast(codes.select(F.col(key).alias("_listed")).distinct())
        return used.join(listed, F.col(col) == F.col("_listed"), "left_anti").select(
            F.lit(kind).alias("code_kind"), text.alias("code"), "record_count"
        )

    parts = [
        unmatched("country", "i94res", countries, "Code", F.col("i94res").cast("long").cast("string")),
        unmatched("port", "i94port", ports, "ID", F.col("i94port")),
        unmatched("state", "i94addr", states, "Code", F.col("i94addr")),
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_record_report(records: DataFrame) -> DataFrame:
    """Record ids on two or more rows, with their distinct versions and the columns that differ."""
    cols = list(records.columns)
    repeated, _ = split_rows(records, repeated_filter(records, "cicid"), "cicid")
    versions = repeated.groupBy(*cols).agg(_n().alias("_n"))

    def differs(c: str) -> Column:
        x = F.col(c)
        split_values = F.min(x) != F.max(x)
        some_null = (F.count(x) > 0) & (F.count(x) < _n())
        return F.coalesce(split_values, F.lit(False)) | some_null

    names = sorted(c for c in cols if c != "cicid")
    differing = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in names]))
    return (
        versions.groupBy("cicid")
        .agg(
            F.sum("_n").cast("long").alias("row_count"),
            _n().alias("versions"),
            differing.alias("differing_columns"),
        )
        .where(F.col("row_count") >= 2)
    )


def country_code_conflicts(countries: DataFrame, records: DataFrame) -> DataFrame:
    """Country codes listed with two or more labels, and how many records use each code."""
    labels = (
        countries.groupBy("Code")
        .agg(F.array_sort(F.collect_set("I94CTRY")).alias("labels"))
        .withColumn("label_count", F.size("labels").cast("long"))
        .where(F.col("label_count") >= 2)
    )
    used = records.groupBy("i94res").agg(_n().alias("record_count"))
    return labels.join(used, labels["Code"] == used["i94res"], "left").select(
        "Code",
        "label_count",
        "labels",
        F.coalesce(F.col("record_count"), F.lit(0)).cast("long").alias("record_count"),
    )


def late_file_records(records: DataFrame) -> DataFrame:
    """Per monthly file, distinct records that arrived in an earlier or a later month."""
    arrival = days_to_date("arrdate", what="arrdate")
    arrival_idx = F.year(arrival) * 12 + F.month(arrival)
    file_idx = F.col("i94yr").cast("int") * 12 + F.col("i94mon").cast("int")
    lag = file_idx - arrival_idx
    return (
        distinct_by_key(records, "cicid")
        .groupBy(
            F.col("i94yr").cast("int").alias("file_year"),
            F.col("i94mon").cast("int").alias("file_month"),
        )
        .agg(
            _n().alias("total_records"),
            F.count(F.when(lag > 0, 1)).alias("late_records"),
            F.count(F.when(lag < 0, 1)).alias("early_records"),
            F.max(F.when(lag > 0, lag)).cast("int").alias("max_lag_months"),
        )
    )


def _fraction_or_nan(x: Column) -> Column:
    rem = x % 1
    return x.isNotNull() & (F.isnan(rem) | (rem != 0))


def _not_in(x: Column, codes: tuple) -> Column:
    return F.coalesce(~x.isin(*codes), F.lit(True))


def record_rules() -> list[tuple[str, Column]]:
    """The seven basic record rules; a record may fail several."""
    arr, dep = F.col("arrdate"), F.col("depdate")
    age, yr, birth = F.col("i94bir"), F.col("i94yr"), F.col("biryear")
    return [
        ("missing_arrival", arr.isNull()),
        ("departure_before_arrival", arr.isNotNull() & dep.isNotNull() & (dep < arr)),
        ("bad_age", age.isNull() | (age < 0) | (age > 120)),
        (
            "birth_year_mismatch",
            yr.isNotNull() & age.isNotNull() & birth.isNotNull() & ((yr - age - birth) != 0),
        ),
        ("unknown_mode", _not_in(F.col("i94mode"), (1, 2, 3, 9))),
        ("unknown_visa", _not_in(F.col("i94visa"), (1, 2, 3))),
        ("non_numeric_day", _fraction_or_nan(arr) | _fraction_or_nan(dep)),
    ]


def flag_records(records: DataFrame) -> DataFrame:
    """Every record with `failed_rules`, the names of the rules it breaks (empty if none)."""
    failed = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in record_rules()]))
    return records.withColumn("failed_rules", failed)


def split_records(flagged: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean records and quarantined ones (with their failed rules) as two Parquet tables."""
    flagged.where(F.size("failed_rules") == 0).drop("failed_rules").write.mode("overwrite").parquet(
        clean_path
    )
    flagged.where(F.size("failed_rules") > 0).write.mode("overwrite").parquet(quarantine_path)


def rule_failure_counts(quarantined: DataFrame) -> DataFrame:
    """Rows failing each rule, all seven rules always present."""
    counts = quarantined.select(F.explode("failed_rules").alias("rule")).groupBy("rule").agg(
        _n().alias("failing_rows")
    )
    wide = counts.groupBy().agg(
        *[
            F.coalesce(F.sum(F.when(F.col("rule") == name, F.col("failing_rows"))), F.lit(0))
            .cast("long")
            .alias(name)
            for name, _ in record_rules()
        ]
    )
    return wide.unpivot([], [n for n, _ in record_rules()], "rule", "failing_rows")


def port_label_parse(ports: DataFrame, states: DataFrame) -> DataFrame:
    """Split each port label into place, state code and middle text; flag placeholders.

    Placeholders get no place and no state code; the middle text (between the
    first and last of two or more commas) is kept for every label.
    """

    def strip(c: Column) -> Column:
        return F.regexp_replace(c, r"^\s+|\s+$", "")

    label = strip(F.col("Port"))
    commas = F.size(F.split(label, ",")) - 1
    placeholder = label.startswith("No PORT Code") | label.startswith("Collapsed")
    parsed = ports.select(
        F.col("ID").alias("PORT_ID"),
        placeholder.alias("placeholder"),
        F.when(commas > 0, strip(F.substring_index(label, ",", 1))).otherwise(label).alias("_place"),
        F.when(commas > 0, strip(F.substring_index(label, ",", -1))).alias("_last"),
        F.when(commas >= 2, strip(F.regexp_extract(label, r"^[^,]*,(.*),[^,]*$", 1))).alias("_extra"),
    )
    codes = sized_broadcast(states.select(F.col("Code").alias("_code")).distinct())
    joined = parsed.join(codes, parsed["_last"] == codes["_code"], "left")
    regular = ~F.col("placeholder")
    return joined.select(
        "PORT_ID",
        F.when(regular, F.col("_place")).alias("place"),
        F.when(regular, F.col("_code")).alias("state_code"),
        F.col("_extra").alias("extra"),
        "placeholder",
    )


def _value_text(x: Column, type_name: str) -> Column:
    """Text form of a value that keeps exactly the distinctions of equality (-0.0 equals 0.0)."""
    if type_name in ("double", "float"):
        x = F.when(x == 0, F.lit(0.0)).otherwise(x)
    return x.cast("string")


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, exact distinct values and text length range of every column of every table.

    Each table is unpivoted to (column, value) inside one stage, then counted
    per value with partial aggregation, so one shuffle per table covers all
    its columns.  Values compare as their text form (NaN is one value).
    """
    parts = []
    for table_name, df in tables.items():
        entries = [
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.typeName() == "string").alias("is_text"),
                _value_text(F.col(f"`{f.name}`"), f.dataType.typeName()).alias("value"),
            )
            for f in df.schema.fields
        ]
        cells = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
        per_value = cells.groupBy("column_name", "is_text", "value").agg(_n().alias("n"))
        # One empty entry per column keeps the columns of an empty table.
        columns = [(f.name, f.dataType.typeName() == "string", None, 0) for f in df.schema.fields]
        per_value = per_value.unionByName(df.sparkSession.createDataFrame(columns, "column_name string, is_text boolean, value string, n long"))
        text_len = F.when(F.col("is_text"), F.length("value"))
        prof = per_value.groupBy("column_name").agg(
            F.sum("n").cast("long").alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0))
            .cast("long")
            .alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min(text_len).alias("min_length"),
            F.max(text_len).alias("max_length"),
        )
        parts.append(prof.select(F.lit(table_name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def fact_reconciliation(records: DataFrame, country_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """One row reconciling the records with the fact: removed copies, multiplied and unmatched rows."""
    distinct_records = distinct_by_key(records, "cicid")
    multi = sized_broadcast(
        country_dim.groupBy("COUNTRY_ID").agg(_n().alias("_labels")).where(F.col("_labels") >= 2)
    )
    flagged = distinct_records.join(multi, F.col("i94res") == F.col("COUNTRY_ID"), "left")
    wide = [
        records.agg(_n().alias("input_rows")),
        flagged.agg(
            _n().alias("distinct_input_rows"),
            F.count("COUNTRY_ID").alias("multiplied_records"),
        ),
        fact.agg(
            _n().alias("fact_rows"),
            F.count(F.when(F.col("COUNTRY_OF_ORIGIN").isNull(), 1)).alias("no_country"),
            F.count(F.when(F.col("PORT_NAME").isNull(), 1)).alias("no_port"),
            F.count(F.when(F.col("DESTINATION_STATE_ID").isNull(), 1)).alias("no_state"),
        ),
    ]
    long = reduce(
        DataFrame.unionByName,
        [w.unpivot([], w.columns, "metric", "value") for w in wide],
    )
    order = [
        "input_rows", "distinct_input_rows", "fact_rows", "no_country", "no_port", "no_state",
        "multiplied_records",
    ]
    return long.groupBy().agg(
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).cast("long").alias(m) for m in order]
    )


def admission_number_reuse(records: DataFrame) -> DataFrame:
    """Admission numbers held by two or more record ids, with their arrival span and ports."""
    arrival = days_to_date("arrdate", what="arrdate")
    return (
        records.where(F.col("admnum").isNotNull())
        .groupBy("admnum")
        .agg(
            F.countDistinct("cicid").alias("records"),
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
            F.countDistinct("i94port").alias("ports"),
        )
        .where(F.col("records") >= 2)
    )


# Date by which overstays are judged when none is given.
DEFAULT_AS_OF = dt.date(2018, 1, 1)


def overstay_candidates(records: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Records with no departure whose admitted-until date lies before `as_of`."""
    day = as_date(as_of)
    until = parse_mmddyyyy("dtaddto")
    kept = records.where(F.col("depdate").isNull()).withColumn("admitted_until", until).where(
        F.col("admitted_until").isNotNull() & (F.col("admitted_until") < F.lit(day))
    )
    return (
        kept.groupBy("cicid", "admnum", "i94port", "admitted_until")
        .agg(F.min(days_to_date("arrdate", what="arrdate")).alias("arrival_date"))
        .select(
            "cicid",
            "admnum",
            "i94port",
            "admitted_until",
            F.datediff(F.lit(day), F.col("admitted_until")).alias("days_over"),
            "arrival_date",
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables.

UNMATCHED_CODES_REPORT_SQL = """
SELECT 'country' AS code_kind, CAST(CAST(i94res AS BIGINT) AS VARCHAR) AS code, count(*) AS record_count
FROM i94_records r WHERE i94res IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM country_codes c WHERE c.Code = r.i94res) GROUP BY 1, 2
UNION ALL
SELECT 'port', i94port, count(*) FROM i94_records r WHERE i94port IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM port_codes p WHERE p.ID = r.i94port) GROUP BY 1, 2
UNION ALL
SELECT 'state', i94addr, count(*) FROM i94_records r WHERE i94addr IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.Code = r.i94addr) GROUP BY 1, 2
"""

_DIFFERS = ", ".join(
    f"CASE WHEN coalesce(min(\"{c}\") <> max(\"{c}\"), false) "
    f"OR (count(\"{c}\") > 0 AND count(\"{c}\") < count(*)) THEN '{c}' END"
    for c in sorted(c for c in RECORD_COLUMNS if c != "cicid")
)

DUPLICATE_RECORD_REPORT_SQL = f"""
SELECT cicid, sum(n) AS row_count, count(*) AS versions,
       list_filter([{_DIFFERS}], lambda x: x IS NOT NULL) AS differing_columns
FROM (SELECT *, count(*) AS n FROM i94_records GROUP BY ALL) v
GROUP BY cicid HAVING sum(n) >= 2
"""

COUNTRY_CODE_CONFLICTS_SQL = """
SELECT l.Code, l.label_count, l.labels,
       (SELECT count(*) FROM i94_records r WHERE r.i94res = l.Code) AS record_count
FROM (SELECT Code, count(DISTINCT I94CTRY) AS label_count, list_sort(list(DISTINCT I94CTRY)) AS labels
      FROM country_codes GROUP BY 1 HAVING count(DISTINCT I94CTRY) >= 2) l
"""

LATE_FILE_RECORDS_SQL = """
SELECT CAST(i94yr AS INT) AS file_year, CAST(i94mon AS INT) AS file_month, count(*) AS total_records,
       count(*) FILTER (WHERE lag > 0) AS late_records, count(*) FILTER (WHERE lag < 0) AS early_records,
       CAST(max(lag) FILTER (WHERE lag > 0) AS INT) AS max_lag_months
FROM (SELECT *, CAST(i94yr AS INT) * 12 + CAST(i94mon AS INT)
                - (year(DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER)) * 12
                   + month(DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER))) AS lag
      FROM (SELECT DISTINCT * FROM i94_records) d) t
GROUP BY 1, 2
"""

VALIDATE_ARRIVAL_RECORDS_SQL = """
UNPIVOT (
  SELECT
    count(*) FILTER (WHERE arrdate IS NULL) AS missing_arrival,
    count(*) FILTER (WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND depdate < arrdate) AS departure_before_arrival,
    count(*) FILTER (WHERE i94bir IS NULL OR i94bir < 0 OR i94bir > 120) AS bad_age,
    count(*) FILTER (WHERE i94yr IS NOT NULL AND i94bir IS NOT NULL AND biryear IS NOT NULL
                       AND i94yr - i94bir - biryear <> 0) AS birth_year_mismatch,
    count(*) FILTER (WHERE i94mode IS NULL OR i94mode NOT IN (1, 2, 3, 9)) AS unknown_mode,
    count(*) FILTER (WHERE i94visa IS NULL OR i94visa NOT IN (1, 2, 3)) AS unknown_visa,
    count(*) FILTER (WHERE (arrdate IS NOT NULL AND (isnan(arrdate % 1) OR arrdate % 1 <> 0))
                        OR (depdate IS NOT NULL AND (isnan(depdate % 1) OR depdate % 1 <> 0))) AS non_numeric_day
  FROM i94_records)
ON missing_arrival, departure_before_arrival, bad_age, birth_year_mismatch, unknown_mode, unknown_visa,
   non_numeric_day
INTO NAME "rule" VALUE failing_rows
"""

PORT_LABEL_PARSE_SQL = r"""
WITH p AS (SELECT ID, regexp_replace(Port, '^\s+|\s+$', '', 'g') AS label FROM port_codes),
     q AS (SELECT ID, label, (label LIKE 'No PORT Code%' OR label LIKE 'Collapsed%') AS placeholder,
                  length(label) - length(replace(label, ',', '')) AS commas FROM p),
     r AS (SELECT *, CASE WHEN commas > 0 THEN regexp_replace(split_part(label, ',', 1), '^\s+|\s+$', '', 'g')
                          ELSE label END AS place0,
                     CASE WHEN commas > 0 THEN regexp_replace(split_part(label, ',', commas + 1), '^\s+|\s+$', '', 'g')
                          END AS last0,
                     CASE WHEN commas >= 2 THEN regexp_replace(regexp_extract(label, '^[^,]*,(.*),[^,]*$', 1),
                                                               '^\s+|\s+$', '', 'g') END AS extra0
           FROM q)
SELECT ID AS PORT_ID,
       CASE WHEN NOT placeholder THEN place0 END AS place,
       CASE WHEN NOT placeholder AND last0 IN (SELECT Code FROM state_codes) THEN last0 END AS state_code,
       extra0 AS extra,
       placeholder
FROM r
"""


def _profile_sql(table: str) -> str:
    rows = []
    for col, typ in schema_columns(table):
        text = typ == "STRING"
        rows.append(
            f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) AS row_count, "
            f"count(*) - count(\"{col}\") AS null_count, count(DISTINCT \"{col}\") AS distinct_count, "
            + (
                f"CAST(min(length(\"{col}\")) AS INT) AS min_length, CAST(max(length(\"{col}\")) AS INT) AS max_length"
                if text
                else "CAST(NULL AS INT) AS min_length, CAST(NULL AS INT) AS max_length"
            )
            + f" FROM {table}"
        )
    return "\nUNION ALL\n".join(rows)


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in SOURCE_TABLES)

FACT_RECONCILIATION_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM i94_records),
     multi AS (SELECT COUNTRY_ID FROM ({DIM_COUNTRY_SQL}) c GROUP BY 1 HAVING count(*) >= 2),
     fact AS ({FACT_IMMIGRATION_SQL})
SELECT (SELECT count(*) FROM i94_records) AS input_rows,
       (SELECT count(*) FROM d) AS distinct_input_rows,
       (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM fact WHERE COUNTRY_OF_ORIGIN IS NULL) AS no_country,
       (SELECT count(*) FROM fact WHERE PORT_NAME IS NULL) AS no_port,
       (SELECT count(*) FROM fact WHERE DESTINATION_STATE_ID IS NULL) AS no_state,
       (SELECT count(*) FROM d WHERE i94res IN (SELECT COUNTRY_ID FROM multi)) AS multiplied_records
"""

ADMISSION_NUMBER_REUSE_SQL = """
SELECT admnum, count(DISTINCT cicid) AS records,
       min(DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER)) AS first_arrival,
       max(DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER)) AS last_arrival,
       count(DISTINCT i94port) AS ports
FROM i94_records WHERE admnum IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT cicid) >= 2
"""

OVERSTAY_CANDIDATES_SQL = """
SELECT cicid, admnum, i94port, admitted_until,
       CAST(DATE '2018-01-01' - admitted_until AS INT) AS days_over,
       min(DATE '1960-01-01' + CAST(round(arrdate) AS INTEGER)) AS arrival_date
FROM (SELECT *, CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
                     THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
      FROM i94_records WHERE depdate IS NULL) r
WHERE admitted_until IS NOT NULL AND admitted_until < DATE '2018-01-01'
GROUP BY 1, 2, 3, 4
"""
