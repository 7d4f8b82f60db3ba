"""Corpus tables, each stored as a ``<name>.parquet`` file or directory under one data directory.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality, toxic; binary (0 or 1) labels for a subset of the documents
- ``benchmark``: item_id, text; test items that must not appear in the training data
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, mod ``folds``, is ``fold``; false for null."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_valid_labels(labels_df: DataFrame) -> DataFrame:
    """Return one row per document labeled 0 or 1, dropping documents with conflicting labels."""
    valid_df = labels_df.filter(
        col("doc_id").isNotNull() & col("label").cast("int").isin(0, 1)
    )
    mean_labels_df = valid_df.groupBy("doc_id").agg(
        avg(col("label").cast("int")).alias("label")
    )
    return mean_labels_df.filter("label IN (0, 1)").withColumn(
        "label", col("label").cast("int")
    )
