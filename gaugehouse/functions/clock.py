"""Helpers for ten-minute slots, business dates and dated extract filenames.

All timestamps are timezone-naive wall-clock times, so no result depends on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    date_format,
    date_sub,
    expr,
    lit,
    replace,
    substring,
    try_element_at,
    try_to_date,
    unix_date,
)

SLOT_MINUTES = 10
SLOTS_PER_HOUR = 6
SLOTS_PER_DAY = 144

# End times of a day's ten-minute intervals: 00:10, 00:20 ... 24:00.
SLOT_TIME_PATTERN = r"\A(?!00:00)(?:(?:[01][0-9]|2[0-3]):[0-5]0|24:00)\z"

# Filename prefix of each job's dated CSV extract.
EXTRACT_PREFIXES = {
    "province": "province_table",
    "city": "city_table",
    "weather": "Data_Weather",
}


def is_slot_time(obs_time: Column) -> Column:
    return obs_time.rlike(SLOT_TIME_PATTERN)


def slot_of_day(obs_time: Column) -> Column:
    """Return the slot index, from 1 (00:10) to 144 (24:00). Valid only if ``is_slot_time`` holds."""
    hour = substring(obs_time, 1, 2).try_cast("int")
    return hour * SLOTS_PER_HOUR + substring(obs_time, 4, 1).try_cast("int")


def epoch_slot(day: Column, obs_time: Column) -> Column:
    """Return a reading's time in slots since the Unix epoch; 24:00 is midnight of the next day."""
    return unix_date(day).cast("long") * SLOTS_PER_DAY + slot_of_day(obs_time)


def slot_to_timestamp(slot: Column) -> Column:
    """Convert an ``epoch_slot`` value to a timestamp."""
    return timestamp_ntz_literal(datetime(1970, 1, 1)) + slot * expr(
        f"INTERVAL {SLOT_MINUTES} MINUTES"
    )


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal without a time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def business_date(interval_end: Column) -> Column:
    """Return a run's business date: the day before its interval ends."""
    return date_sub(interval_end.cast("date"), 1)


def day_before(interval_end: date) -> date:
    """Compute ``business_date`` in Python from a job parameter, which may be a date or datetime."""
    return date.fromordinal(interval_end.toordinal()) - timedelta(days=1)


def format_slash_date(day: Column) -> Column:
    """Format a date as YYYY/MM/DD, the format used in fetcher requests."""
    return date_format(day, "yyyy/MM/dd")


def parse_slash_date(text: Column) -> Column:
    return try_to_date(text, "yyyy/MM/dd")


def extract_name(job: Column, day: Column) -> Column:
    """Build the PREFIX-YYYYMMDD.csv filename for a job and date, or null for an unknown job."""
    prefixes = create_map(
        *(lit(text) for pair in EXTRACT_PREFIXES.items() for text in pair)
    )
    compact_date = replace(day.cast("string"), lit("-"))
    return concat(try_element_at(prefixes, job), lit("-"), compact_date, lit(".csv"))


def format_extract_filename(job: str, day: date) -> str:
    """Build the same filename as ``extract_name`` from Python job parameters."""
    return f"{EXTRACT_PREFIXES[job]}-{day.isoformat().replace('-', '')}.csv"
