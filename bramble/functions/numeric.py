"""Parsing of comma-separated numeric text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal in plain or exponent form: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters stripped around each field before it is judged: space, tab, CR.
_FIELD_PAD = r"^[ \t\r]+|[ \t\r]+$"


def split_fields(line: Column) -> Column:
    """Split a line on commas and strip spaces, tabs and carriage returns around each field."""
    return F.transform(F.split(line, ",", -1), lambda f: F.regexp_replace(f, _FIELD_PAD, ""))


def field_value(field: Column) -> Column:
    """The field as a double when it is a finite decimal, else null."""
    value = F.when(field.rlike(DECIMAL_PATTERN), field.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
