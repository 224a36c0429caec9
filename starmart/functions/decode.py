"""Code-to-label decoding as plain CASE WHEN expressions (stays in codegen)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Arrival mode codes of the records (i94mode) and their labels; anything else is "Not reported".
ARRIVAL_MODES = {1: "Air", 2: "Sea", 3: "Land"}
ARRIVAL_MODE_DEFAULT = "Not reported"

# Visa category codes (i94visa) and their labels; anything else has no category.
VISA_CATEGORIES = {1: "Business", 2: "Pleasure", 3: "Student"}

# Gender codes (case-sensitive) and their labels; anything else is "UNKNOWN".
GENDERS = {"F": "FEMALE", "M": "MALE"}
GENDER_DEFAULT = "UNKNOWN"


def decode(x: Column | str, mapping: Mapping, default: str | None = None) -> Column:
    """Label of a code by exact equality; unmatched and NULL codes get `default`.

    With `default=None` unmatched codes give NULL.
    """
    c = F.col(x) if isinstance(x, str) else x
    expr = None
    for code, label in mapping.items():
        cond = c == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default)) if default is not None else expr


def arrival_mode(x: Column | str) -> Column:
    return decode(x, ARRIVAL_MODES, ARRIVAL_MODE_DEFAULT)


def visa_category(x: Column | str) -> Column:
    return decode(x, VISA_CATEGORIES)


def gender(x: Column | str) -> Column:
    return decode(x, GENDERS, GENDER_DEFAULT)
