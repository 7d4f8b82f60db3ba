"""Validation and parsing of delivered CSV files of readings.

Each file is a ``(file_id, file_name, landed_at, content)`` row whose content is a header followed
by one record per line. The task that reads a file validates all of it, so rejecting a file
requires no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    format_string,
    from_csv,
    least,
    lit,
    lower,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from gaugehouse.errors import SchemaMismatchError
from gaugehouse.runtime import broadcast_if_small, materialize
from gaugehouse.schemas import READING_COLUMNS, READING_SCHEMA

_DELIMITER_COUNT = len(READING_COLUMNS) - 1
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{_DELIMITER_COUNT}}}+\z"
_DATE_FIELD_PATTERN = r'\A("?)((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\1\z'

# Line states in increasing order of severity. The most severe one determines a file's verdict.
SKIPPED, GOOD, BAD_DATE, BAD_WIDTH = range(4)
_VERDICTS = ["empty", "sound", "refused", "refused"]


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Keep files that have records, all with the expected field count and a valid or empty date."""
    return files.filter(array_max(_classify_lines()) == GOOD)


def extract_record_lines(files: DataFrame) -> DataFrame:
    """Return each non-empty ``line`` after the header, with ``file_id`` and ``landed_at``."""
    lines = files.select(
        "file_id", "landed_at", posexplode(_lines()).alias("i", "line")
    )
    return lines.filter(_is_record(col("line"), col("i"))).drop("i")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse valid record lines by position into readings with ``loaded_at`` and ``file_id``."""
    parsed = lines.withColumn(
        "record", from_csv("line", READING_SCHEMA, {"escape": '"'})
    )
    return parsed.select("record.*", col("landed_at").alias("loaded_at"), "file_id")


def records(valid_files: DataFrame) -> DataFrame:
    """Parse already validated files into readings."""
    return parse_lines(extract_record_lines(valid_files))


def classify_record(line: Column) -> Column:
    """Classify a record as ``BAD_WIDTH``, ``BAD_DATE`` or ``GOOD``, in order of precedence."""
    # Most lines have no quotes, and for those counting commas is much cheaper than a regex match.
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    has_valid_width = when(line.contains('"'), line.rlike(_RECORD_PATTERN)).otherwise(
        comma_count == _DELIMITER_COUNT
    )
    date_field = substring_index(line, ",", 1)
    has_valid_date = (
        regexp_extract(date_field, _DATE_FIELD_PATTERN, 2).try_cast("date").isNotNull()
    )
    return (
        when(~has_valid_width, BAD_WIDTH)
        .when(has_valid_date | date_field.isin("", '""'), GOOD)
        .otherwise(BAD_DATE)
    )


def rejection_reason() -> Column:
    """Build a file's rejection reason from its record and error counts."""
    template = "%d records of the wrong width and %d with a bad date"
    message = format_string(template, "bad_width", "bad_dates")
    return when(col("records") > 0, message).otherwise("no records")


def inspect_files(files: DataFrame) -> DataFrame:
    """Add each file's record and error counts, first invalid line number and verdict."""
    states = col("states")

    def count_lines(*target_states: int) -> Column:
        return size(F.filter(states, lambda state: state.isin(*target_states))).cast(
            "long"
        )

    def find_first_line(target_state: int) -> Column:
        return nullif(array_position(states, target_state), lit(0))

    stats = {
        "records": count_lines(GOOD, BAD_DATE, BAD_WIDTH),
        "bad_width": count_lines(BAD_WIDTH),
        "bad_dates": count_lines(BAD_DATE),
        "first_bad_line": least(find_first_line(BAD_WIDTH), find_first_line(BAD_DATE)),
        "verdict": lit(_VERDICTS)[array_max(states)],
    }
    return (
        files.withColumn("states", _classify_lines()).withColumns(stats).drop("states")
    )


def find_rejected_files(files: DataFrame) -> DataFrame:
    """Return files with invalid records or no records, each with a rejection ``reason``."""
    reason = concat_ws(", the first on line ", rejection_reason(), "first_bad_line")
    rejected = files.filter(array_max(_classify_lines()) != GOOD)
    return inspect_files(rejected).select(*files.columns, reason.alias("reason"))


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's validation result and whether it duplicates an earlier delivery."""
    dedup_key = ["file_name", "digest"]
    hashed_files = inspect_files(files).withColumn("digest", sha2("content", 256))
    file_stats = materialize(hashed_files.drop("content"))
    arrival_order = struct("landed_at", "file_id")
    first_deliveries = file_stats.groupBy(dedup_key).agg(
        F.min(arrival_order).alias("original"), count("*").alias("deliveries")
    )
    duplicates = broadcast_if_small(first_deliveries.filter(col("deliveries") > 1))
    return file_stats.join(duplicates, dedup_key, "left").select(
        "file_id",
        "file_name",
        "records",
        "bad_width",
        "bad_dates",
        "first_bad_line",
        "verdict",
        coalesce(arrival_order > col("original"), lit(False)).alias("is_repeat"),
    )


def detect_header_changes(
    files: DataFrame, expected: list[str] = READING_COLUMNS
) -> DataFrame:
    """Compare each file's header with the ``expected`` column names, ignoring case and order."""
    text = coalesce("content", lit(""))
    header = regexp_extract(text, r"\A\x{FEFF}?+((?:[^\r\n]++|\r(?!\n))*+)", 1)
    names = array_remove(transform(split(lower(header), ","), lambda n: trim(n)), "")

    def format_difference(left: Column, right: Column) -> Column:
        return array_join(sort_array(array_except(left, right)), ",")

    changes = files.select("file_id", names.alias("names")).select(
        "file_id",
        format_difference(col("names"), lit(expected)).alias("added"),
        format_difference(lit(expected), col("names")).alias("missing"),
    )
    return changes.withColumn("passes", (col("added") == "") & (col("missing") == ""))


def require_expected_headers(files: DataFrame) -> None:
    """Raise ``SchemaMismatchError`` for the first file with added or missing header columns."""
    mismatch = (
        detect_header_changes(files).filter(~col("passes")).orderBy("file_id").first()
    )
    if mismatch:
        raise SchemaMismatchError(
            f"the columns of file {mismatch.file_id} have changed: "
            f"added [{mismatch.added}], missing [{mismatch.missing}]"
        )


def _lines() -> Column:
    return split(replace(coalesce("content", lit("")), lit("\r\n"), lit("\n")), "\n")


def _is_record(line: Column, position: Column) -> Column:
    return (position > 0) & (line != "")


def _classify_lines() -> Column:
    def classify_line(line: Column, position: Column) -> Column:
        return when(_is_record(line, position), classify_record(line)).otherwise(
            SKIPPED
        )

    return transform(_lines(), classify_line)
