"""Numeric parsing and fingerprinting for scraped text cells."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, nullif, trim, when, xxhash64

# A plain decimal number, optionally padded with spaces. Spark's cast alone would also accept
# "1d", "1e2" and "NaN", and a single NaN would propagate to the daily mean.
NUMERIC_CELL_PATTERN = r"\A *+[+-]?+[0-9]++(?:[.][0-9]++)?+ *+\z"


def is_numeric(column_name: str) -> Column:
    """Check whether a string column holds a plain decimal number. Return null for null input."""
    return col(column_name).rlike(NUMERIC_CELL_PATTERN)


def number(column_name: str) -> Column:
    """Parse a string column as a double, returning null unless it is a plain decimal number."""
    return when(is_numeric(column_name), col(column_name).cast("double"))


def numeric_text(column_name: str) -> Column:
    """Return the trimmed string if it is a plain decimal number, otherwise null."""
    return when(is_numeric(column_name), trim(column_name))


def fingerprint(*columns: str) -> Column:
    """Compute a 64-bit hash to distinguish rows with the same key without shuffling their text.

    ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well.
    """
    return xxhash64(*columns, *map(isnull, columns))


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))
