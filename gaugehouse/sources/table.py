"""A Parquet table with atomic writes.

Spark writes each change to a new folder. A versioned commit file, renamed into place afterwards,
lists the folders that make up the table. Readers see only committed folders, so a job can read
the table it overwrites, and a failed job leaves the table unchanged. Each table supports a single
writer at a time. Only the latest commit file is ever read, so older ones can be expired.
"""

import json
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.errors import ConcurrentWriteError
from gaugehouse.files import Folder
from gaugehouse.partitions import needs_repartition, unsorted_writes
from gaugehouse.schemas import require_same_columns

Day = date | None
Progress = Mapping[str, int | str]

# Spark's folder name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Layout:
    """Storage configuration for a table.

    ``schema`` is a DDL string; if omitted, it is inferred from the first write. ``day_column`` is
    the partition column: each day is rebalanced into well-sized files regardless of the input
    partitioning, and large days are written by multiple tasks. ``numbered`` adds a unique
    surrogate key, ``id``.
    """

    schema: str | None = None
    day_column: str | None = None
    numbered: bool = False


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    last_id: int = 0
    progress: dict = field(default_factory=dict)


class Table:
    """Read and atomically write a table. Each write returns the partition dates it wrote.

    A write can record ``progress``, such as the ID of the last batch that a stream merged. It is
    stored in the same commit, so a restarted job knows exactly what has been applied.
    """

    def __init__(self, spark: SparkSession, location: str, layout: Layout = Layout()):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, location)

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self._head().version > 0

    def progress(self, key: str) -> int | str | None:
        return self._head().progress.get(key)

    def days(self) -> set[Day]:
        """Return the partition dates without scanning data; ``None`` represents undated rows."""
        return {_parse_partition_date(folder) for folder in self._head().folders}

    def latest_day(self) -> Day:
        return max(self.days() - {None}, default=None)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read committed rows. If ``days`` is given, only those partitions are listed and read."""
        head = self._head()
        schema = self._stored_schema(head) or self._declared_schema()
        if schema is None:
            raise FileNotFoundError(f"there is no table at {self._folder.location}")
        selected_folders = [
            name
            for name in head.folders
            if days is None or _parse_partition_date(name) in days
        ]
        if not selected_folders:
            return self.spark.createDataFrame(
                to_arrow_schema(schema).empty_table(), schema
            )
        reader = self.spark.read.schema(
            StructType(list(schema)).add("write_id", "string")
        )
        paths = (self._folder.path(f"data/{name}") for name in selected_folders)
        df = reader.option("basePath", self._folder.path("data")).parquet(*paths)
        return df.selectExpr(*map(quoted, schema.names))

    def append(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        gather: bool | None = True,
    ) -> set[Day]:
        """Append rows. On a schema mismatch, raise an error that names the differing columns.

        Set ``gather=False`` to skip the shuffle when ``df`` is already partitioned by day. With
        ``None``, an extra pass over the dates detects this, which suits data read from files.
        """
        return self._write(df, progress, lambda day, written_days: True, gather)

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[Day] = (),
        progress: Progress | None = None,
        gather: bool = True,
    ) -> set[Day]:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``days``."""

        def should_retain(day: Day, written_days: set[Day]) -> bool:
            return day not in written_days and day not in days

        return self._write(df, progress, should_retain, gather and len(days) != 1)

    def overwrite(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        gather: bool | None = True,
    ) -> set[Day]:
        """Overwrite all rows."""
        return self._write(df, progress, keeps=None, gather=gather)

    def rebuild(self, df: DataFrame, progress: Progress | None = None) -> set[Day]:
        """Overwrite all rows and replace the table's schema with that of ``df``."""
        schemaless_table = Table(
            self.spark, self._folder.location, replace(self.layout, schema=None)
        )
        return schemaless_table.overwrite(df, progress, gather=None)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted folders, which can be expired while no job is running."""
        active_folders = set(self._head().folders)
        active_write_dirs = {name.partition("/")[0] for name in active_folders}
        unused_paths = []
        for write_dir in self._folder.entries("data"):
            folders = (
                self._parts(write_dir)
                if write_dir in active_write_dirs
                else [write_dir]
            )
            unused_paths += [
                self._folder.path(f"data/{name}")
                for name in folders
                if name not in active_folders
            ]
        return unused_paths

    def _write(
        self,
        df: DataFrame,
        progress: Progress | None,
        keeps: Callable[[Day, set[Day]], bool] | None,
        gather: bool | None,
    ) -> set[Day]:
        head = self._head()
        if self.layout.numbered and "id" not in df.columns:
            df = df.select(lit(None).cast("long").alias("id"), "*")
        stored_schema = self._stored_schema(head) if keeps else None
        schema = stored_schema or self._declared_schema() or df.schema
        require_same_columns(df.schema, schema, self._folder.location)

        write_dir = f"write_id={uuid4().hex}"
        output_df = df.selectExpr(*map(quoted, schema.names)).toDF(*schema.names)
        day_column = self.layout.day_column
        if day_column and (
            needs_repartition(output_df, day_column) if gather is None else gather
        ):
            output_df = output_df.hint("rebalance", day_column)
        last_id = self._save(output_df, write_dir, head.last_id)
        new_folders = self._parts(write_dir)
        written_days = {_parse_partition_date(name) for name in new_folders}
        retained_folders = [
            name
            for name in head.folders
            if keeps and keeps(_parse_partition_date(name), written_days)
        ]
        merged_progress = {**head.progress, **(progress or {})}
        self._commit(
            _Commit(
                head.version + 1,
                schema.jsonValue(),
                retained_folders + new_folders,
                last_id,
                merged_progress,
            )
        )
        return written_days

    def _save(self, df: DataFrame, write_dir: str, last_id: int) -> int:
        """Write the data files and return the highest ID assigned so far."""
        layout = self.layout
        id_observation = Observation()
        if layout.numbered:
            # IDs are generated in the write tasks, so a task retry cannot produce duplicates.
            new_id = monotonically_increasing_id() + (last_id + 1)
            df = df.withColumn("id", coalesce("id", new_id))
            df = df.observe(id_observation, F.max("id").alias("greatest"))
        writer = (
            df.write.partitionBy(layout.day_column) if layout.day_column else df.write
        )
        with unsorted_writes(df.sparkSession):
            writer.parquet(self._folder.path(f"data/{write_dir}"))
        return (
            max(last_id, id_observation.get["greatest"] or 0)
            if layout.numbered
            else last_id
        )

    def _parts(self, write_dir: str) -> list[str]:
        if not self.layout.day_column:
            return [write_dir]
        return [
            f"{write_dir}/{partition_dir}"
            for partition_dir in self._folder.entries(f"data/{write_dir}")
        ]

    def _commit(self, commit: _Commit) -> None:
        temp_path = f"commits/_{uuid4().hex}"
        self._folder.write_text(temp_path, json.dumps(asdict(commit)))
        try:
            self._folder.rename(temp_path, _commit_path(commit.version))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self._folder.location} changed during the write"
            ) from exc

    def _head(self) -> _Commit:
        latest_file = self._folder.last_entry("commits", "*.json")
        if latest_file is None:
            return _Commit()
        return _Commit(**json.loads(self._folder.read_text(f"commits/{latest_file}")))

    def _declared_schema(self) -> StructType | None:
        if self.layout.schema is None:
            return None
        prefix = "id bigint, " if self.layout.numbered else ""
        return StructType.fromDDL(prefix + self.layout.schema)

    @staticmethod
    def _stored_schema(head: _Commit) -> StructType | None:
        return StructType.fromJson(head.schema) if head.schema else None


def quoted(column: str) -> str:
    """Quote a column name with backticks so that dots are not parsed as field access."""
    return "`" + column.replace("`", "``") + "`"


def _commit_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _parse_partition_date(folder: str) -> Day:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else date.fromisoformat(value)
