"""Parse query parameters from source page URLs."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, try_make_timestamp_ntz

from gaugehouse.functions.cells import empty_as_null


def extract_query_parameter(url: Column, name: str) -> Column:
    """Return the first value of a query parameter, or null if it is missing or empty.

    Unlike ``parse_url``, this accepts scraped URLs that are not strictly valid.
    """
    key = re.escape(name)
    pattern = rf"\A[^?#]*+\?(?:(?!{key}=)[^&#]*+&)*+{key}=([^&#]*+)"
    return empty_as_null(regexp_extract(url, pattern, 1))


def parse_requested_date(url: Column) -> Column:
    """Parse a date from the ``year``, ``month`` and ``day`` parameters; null if it is invalid."""
    year, month, day = (
        _parse_positive_int_parameter(url, name) for name in ("year", "month", "day")
    )
    zero = lit(0)
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def _parse_positive_int_parameter(url: Column, name: str) -> Column:
    digits = regexp_extract(
        extract_query_parameter(url, name), r"\A0*+([0-9]{1,4})\z", 1
    )
    return digits.try_cast("int")
