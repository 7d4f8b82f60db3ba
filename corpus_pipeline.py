"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from gaugehouse.llm.corpus import read_table
from gaugehouse.llm.decontamination import drop_contaminated
from gaugehouse.llm.host_rules import drop_rejected
from gaugehouse.llm.near_duplicates import drop_near_duplicates
from gaugehouse.llm.pii import fit_span_classifier, mask_pii
from gaugehouse.llm.queries import build_training_pieces
from gaugehouse.runtime import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, very short and repetitive texts, and all rows from hosts that mostly fail."""
    return drop_rejected(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80 percent of their five-word shingles, keeping the lowest id.

    Rows with no words or a null id are kept. Identical rows are kept once.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII with tags and recompute ``n_chars``. Keeps all rows; null texts are unchanged."""
    masked_df = mask_pii(docs, fit_span_classifier(docs))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign token ids and a sequence position to each piece. A null text is just the EOS token."""
    return build_training_pieces(docs)


PIPELINE_STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
