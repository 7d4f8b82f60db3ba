"""Delivered CSV files of readings, stored as table rows or as files in a directory.

In both cases each file is validated once, and a single invalid record rejects the entire file.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    substring_index,
    url_decode,
    xxhash64,
)

from gaugehouse.files import Folder
from gaugehouse.runtime import broadcast_if_small, materialize
from gaugehouse.sources import landed_files

# Read whole lines with the CSV reader, since it can split a file and still skip its header.
_WHOLE_LINE_CSV_OPTIONS = {
    "header": True,
    "sep": "\x1e\x1f\x1e",
    "quote": "",
    "escape": "",
}


class Deliveries(ABC):
    """Base class for sources of delivered CSV files.

    ``files`` has one ``(file_id, file_name, landed_at, content)`` row per delivery.
    """

    files: DataFrame

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return each ``file_id`` with ``content`` containing at least the file's first line."""

    @abstractmethod
    def _lines(self) -> DataFrame:
        """Return the ``file_id``, ``landed_at`` and ``line`` of each record."""

    @abstractmethod
    def _check(self) -> DataFrame:
        """Validate ``files`` and return the rejected ones, each with a ``reason``."""

    @cached_property
    def refused(self) -> DataFrame:
        return materialize(self._check())

    def records(self) -> DataFrame:
        """Return the readings from all valid files."""
        rejected_ids = broadcast_if_small(self.refused.select("file_id"))
        return landed_files.parse_lines(
            self._lines().join(rejected_ids, "file_id", "left_anti")
        )

    def corrections(self, dates: Collection[date]) -> DataFrame:
        """Return the readings for ``dates`` from the latest valid delivery of each file name."""
        valid_files = self.files.join(self.refused, "file_id", "left_anti")
        latest_id = F.max(struct("landed_at", "file_id"))["file_id"].alias("file_id")
        latest_files = broadcast_if_small(
            valid_files.groupBy("file_name").agg(latest_id).select("file_id")
        )
        date_field = btrim(substring_index("line", ",", 1), lit('"'))
        lines = self._lines().filter(date_field.isin(*map(date.isoformat, dates)))
        return landed_files.parse_lines(
            lines.join(latest_files, "file_id", "left_semi")
        )


class StoredFiles(Deliveries):
    """Deliveries stored as table rows, with each file's full text in ``content``."""

    def __init__(self, files: DataFrame):
        self.files = files

    def headers(self) -> DataFrame:
        return self.files

    def _lines(self) -> DataFrame:
        return landed_files.extract_record_lines(self.files)

    def _check(self) -> DataFrame:
        return landed_files.find_rejected_files(self.files)


class CsvFolder(Deliveries):
    """Deliveries read from a directory's ``.csv`` entries, with modification time as ``landed_at``.

    Large files are validated and parsed in parallel. A directory of part files, such as an extract
    written by this library, counts as one file. ``content`` is null; the text remains in storage.
    """

    def __init__(self, spark: SparkSession, location: str):
        folder = Folder(spark, location)
        self._spark = spark
        self._paths = [
            folder.path(name) for name in folder.entries() if name.endswith(".csv")
        ]
        part_files = spark.read.format("binaryFile").load(self._paths)
        landed_at = F.max("modificationTime").cast("timestamp_ntz").alias("landed_at")
        entries = part_files.groupBy(_delivery_path()).agg(landed_at)
        entries = entries.withColumn("file_id", xxhash64("entry", "landed_at"))
        self._entries = broadcast_if_small(entries)
        encoded_name = replace(substring_index("entry", "/", -1), lit("+"), lit("%2B"))
        self.files = entries.select(
            "file_id",
            url_decode(encoded_name).alias("file_name"),
            "landed_at",
            lit(None).cast("string").alias("content"),
        )

    def headers(self) -> DataFrame:
        first_splits = self._spark.read.text(self._paths).filter(
            "_metadata.file_block_start = 0"
        )
        numbered = first_splits.select(
            _delivery_path(), "value", monotonically_increasing_id().alias("place")
        )
        first_lines = numbered.groupBy("entry").agg(
            min_by("value", "place").alias("content")
        )
        return first_lines.join(self._entries, "entry")

    def _lines(self) -> DataFrame:
        lines = self._spark.read.options(**_WHOLE_LINE_CSV_OPTIONS).csv(
            self._paths, "line string"
        )
        return (
            lines.select(_delivery_path(), "line")
            .join(self._entries, "entry")
            .drop("entry")
        )

    def _check(self) -> DataFrame:
        state = col("state")
        lines = self._lines().withColumn(
            "state", landed_files.classify_record(col("line"))
        )
        counts = lines.groupBy("file_id").agg(
            count("*").alias("records"),
            count_if(state == landed_files.BAD_WIDTH).alias("bad_width"),
            count_if(state == landed_files.BAD_DATE).alias("bad_dates"),
        )
        file_stats = self.files.join(counts, "file_id", "left")
        rejected = file_stats.filter("records IS NULL OR bad_width + bad_dates > 0")
        return rejected.select(
            *self.files.columns, landed_files.rejection_reason().alias("reason")
        )


def as_deliveries(files: DataFrame | Deliveries) -> Deliveries:
    return files if isinstance(files, Deliveries) else StoredFiles(files)


def _delivery_path() -> Column:
    """Return a row's source file path, or the extract directory if the source is a part file."""
    return regexp_replace("_metadata.file_path", r"(?<=\.csv)/part-[^/]*\z", "").alias(
        "entry"
    )
