"""CSV I/O for positional loads, lookup seeds and the landing zone of dated extracts."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, substring_index

from gaugehouse.files import Folder
from gaugehouse.partitions import needs_repartition, unsorted_writes

# UTF-8 with a header line; quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files cannot be split across tasks on read, so cap the records per file.
_WRITE_OPTIONS = {**CSV_DIALECT, "maxRecordsPerFile": 1_000_000}


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    schema: str,
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Read CSV columns by position, skipping the header along with any byte-order mark.

    Empty fields are null, quoted fields may span lines, and a malformed record fails the load.
    """
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "mode": "FAILFAST",
        "dateFormat": date_format,
    }
    return spark.read.schema(schema).options(**options).csv(paths)


class LandingZone:
    """A directory of extracts, each a directory of CSV files such as ``Data_Weather-20240309.csv``.

    An extract is written to a staging path and renamed only when complete. Any previous version is
    archived under ``_replaced``, which loaders ignore.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)

    def names(self) -> list[str]:
        return self._folder.entries()

    def put(self, df: DataFrame, name: str, if_any: Column | None = None) -> bool:
        """Write ``df`` as one extract and return whether it was published.

        If ``if_any`` is given, publish only when at least one row satisfies it.
        """
        staging_dir = f"_drafts/{uuid4().hex}"
        observation = Observation()
        if if_any is not None:
            df = df.observe(observation, count_if(if_any).alias("rows"))
        df.write.options(**_WRITE_OPTIONS).csv(self._folder.path(staging_dir))
        if if_any is not None and not observation.get.get("rows"):
            return False
        self._publish(staging_dir, name)
        return True

    def put_each(self, df: DataFrame, name_column: Column) -> list[str]:
        """Publish one extract per ``name_column`` value in a single write and return their names.

        The rows are shuffled only if the write would otherwise produce many small files.
        """
        staging_dir = f"_drafts/{uuid4().hex}"
        output_df = df.withColumn("extract", name_column)
        if needs_repartition(output_df, "extract"):
            output_df = output_df.hint("rebalance", "extract")
        writer = output_df.write.partitionBy("extract")
        with unsorted_writes(df.sparkSession):
            writer.options(**_WRITE_OPTIONS).csv(self._folder.path(staging_dir))
        names = [
            entry.removeprefix("extract=")
            for entry in self._folder.entries(staging_dir)
        ]
        for extract in names:
            self._publish(f"{staging_dir}/extract={extract}", extract)
        return names

    def read(self, name: str, schema: str) -> DataFrame:
        return read_csv(self.spark, self._folder.path(name), schema)

    def read_each(self, names: list[str], schema: str) -> DataFrame:
        """Read multiple extracts, tagging each row with its ``extract_name``."""
        df = read_csv(self.spark, [self._folder.path(name) for name in names], schema)
        relative_path = substring_index("_metadata.file_path", "/", -2)
        return df.select(
            substring_index(relative_path, "/", 1).alias("extract_name"), "*"
        )

    def _publish(self, staging_dir: str, name: str) -> None:
        if self._folder.exists(name):
            self._folder.rename(name, f"_replaced/{uuid4().hex}/{name}")
        self._folder.rename(staging_dir, name)
