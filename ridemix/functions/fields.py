"""Extract, validate and parse the fields of delivered CSV lines.

Every comma is a delimiter; there is no quoting or trimming. A field is valid only if it fully
matches the pattern for its type. Spark's casts are more lenient: they accept ``1e3``, ``NaN``,
padding and date-only timestamps, all of which indicate corruption in these files.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    split,
    substring_index,
    translate,
    when,
)

from ridemix.functions.numbers import ColumnOrName, as_column

# Patterns for valid fields. The subsequent cast rejects invalid calendar dates.
_INTEGER_PATTERN = r"-?[0-9]{1,9}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN + r"(?:\.0)?",
    "bigint": _INTEGER_PATTERN + r"(?:\.0)?",
    "double": r"-?(?:[0-9]{1,15}(?:\.[0-9]+)?|\.[0-9]+)",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} "
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into fields, keeping empty ones."""
    return split(line, ",")


def field_at(line: ColumnOrName, position: ColumnOrName) -> Column:
    """Extract a field by 1-based position without splitting the whole line; empty if missing."""
    comma = lit(",")
    prefix = call_function("substring_index", concat(line, comma), comma, position)
    return substring_index(prefix, ",", -1)


def parse_header(header: ColumnOrName) -> Column:
    """Split a header into column names, lowercasing ASCII letters only."""
    return split_fields(
        translate(header, string.ascii_uppercase, string.ascii_lowercase)
    )


def parse_field(text: ColumnOrName, data_type: str) -> Column:
    """Parse a field as ``data_type``, returning null if it is missing, empty or malformed."""
    text = as_column(text)
    if data_type == "string":
        return when(text != "", text)
    value = substring_index(text, ".", 1) if data_type in ("int", "bigint") else text
    return when(
        _matches_pattern(text, _TYPE_PATTERNS[data_type]), value.try_cast(data_type)
    )


def infer_field_type(text: ColumnOrName) -> Column:
    """Return the first matching type of int, double, timestamp and string; null if empty."""
    text = as_column(text)
    return (
        when(
            text.contains(":") & parse_field(text, "timestamp_ntz").isNotNull(),
            "timestamp",
        )
        .when(~text.contains(".") & _matches_pattern(text, _INTEGER_PATTERN), "int")
        .when(_matches_pattern(text, _TYPE_PATTERNS["double"]), "double")
        .when(text != "", "string")
    )


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
