"""Column expressions for strings and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name() -> Column:
    """Concatenate `first_name` and `last_name` with a space, without normalising either."""
    return F.concat("first_name", F.lit(" "), "last_name")


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, since forms and CSV files use them for missing values."""
    return F.nullif(text, F.lit(""))


def normalized_label(name: str) -> Column:
    """Trim and lowercase the named column, returning null if the result is empty."""
    return empty_as_null(F.lower(F.trim(name)))


def contains_text(value: Column, substring: str) -> Column:
    """Return whether `value` contains `substring`, ignoring case but not accents or spaces."""
    return F.lower(value.cast("string")).contains(F.lower(F.lit(substring)))


def month_start(timestamp_col: str) -> Column:
    """Truncate to the first of the month. Grouping by this is cheaper than formatting every row."""
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def make_year_start(year: int) -> Column:
    """Return a timestamp literal for the start of `year`.

    Unlike a filter on `year(...)`, a comparison with this literal supports predicate pushdown.
    """
    return F.lit(f"{year:04d}-01-01").cast("timestamp_ntz")


def year_start(timestamp_col: str) -> Column:
    """Truncate to the first day of the year."""
    return F.trunc(F.col(timestamp_col).cast("date"), "year")
