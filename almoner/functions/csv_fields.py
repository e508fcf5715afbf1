"""Column expressions for parsing uploaded CSV files.

A field is either unquoted or wrapped in double quotes with inner quotes doubled. Whitespace is
preserved, a backslash is not an escape character, and an empty field is null. Spark's CSV reader
is not used because it silently repairs stray quotes and accepts formats such as `1e3`, both of
which must be reported as errors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    TimestampNTZType,
)

from almoner.functions.grades import first_matching_label

_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE = rf"\A(?:(?:{_FIELD}),)*+(?:{_FIELD})\z"

# Accepted formats for ids, decimals and timestamps in an upload.
_TYPE_PATTERNS = {
    LongType: r"-?[0-9]{1,18}",
    DecimalType: r"-?[0-9]+(\.[0-9]+)?",
    TimestampNTZType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if the line is malformed."""

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), F.transform(raw_fields, unquote)
    )


def _matches_type_pattern(text: Column, dtype: DataType) -> Column:
    return text.rlike(rf"\A{_TYPE_PATTERNS[type(dtype)]}\z")


def parse_field(text: Column, dtype: DataType) -> Column:
    """Parse a field as `dtype`, returning null if it is empty, malformed or out of range.

    Decimals are rounded to the scale of `dtype`.
    """
    if dtype == StringType():
        return F.when(text != "", text)
    return F.when(_matches_type_pattern(text, dtype), text.try_cast(dtype))


def type_error_reason(text: Column, dtype: DataType) -> Column:
    """Return the error code for parsing a non-empty field as a non-string type; null if valid."""
    cast_error = "TOO_LARGE" if isinstance(dtype, DecimalType) else "UNPARSABLE"
    return first_matching_label(
        [
            ("UNPARSABLE", ~_matches_type_pattern(text, dtype)),
            (cast_error, text.try_cast(dtype).isNull()),
        ]
    )
