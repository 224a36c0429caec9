"""Column expressions: casts, decodes and calendar parts, all built-in Spark functions."""

from starmart.functions.casts import (
    EXACT_DECIMAL,
    RECORD_EPOCH,
    days_to_date,
    is_non_finite,
    month_index,
    to_int64,
    to_numeric,
)
from starmart.functions.dates import calendar_columns, parse_mmddyyyy, year_prefix
from starmart.functions.decode import (
    ARRIVAL_MODE_DEFAULT,
    ARRIVAL_MODES,
    GENDER_DEFAULT,
    GENDERS,
    VISA_CATEGORIES,
    arrival_mode,
    decode,
    gender,
    visa_category,
)

__all__ = [
    "ARRIVAL_MODES",
    "ARRIVAL_MODE_DEFAULT",
    "EXACT_DECIMAL",
    "GENDERS",
    "GENDER_DEFAULT",
    "RECORD_EPOCH",
    "VISA_CATEGORIES",
    "arrival_mode",
    "calendar_columns",
    "days_to_date",
    "decode",
    "gender",
    "is_non_finite",
    "month_index",
    "parse_mmddyyyy",
    "to_int64",
    "to_numeric",
    "visa_category",
    "year_prefix",
]
