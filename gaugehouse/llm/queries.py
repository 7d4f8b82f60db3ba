"""Queries that run each corpus operator on the full ``documents`` table with production settings.

For large outputs, such as token ids, queries return checksums instead.
Classifiers exclude one fold of the documents from training, so that accuracy can be evaluated on
the rows marked ``held_out``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    map_from_entries,
    octet_length,
    sha2,
    size,
    to_json,
    transform,
)

from gaugehouse.llm.corpus import in_fold, read_table
from gaugehouse.llm.decontamination import flag_contaminated
from gaugehouse.llm.host_rules import evaluate_documents
from gaugehouse.llm.language import fit_language_model, identify_languages
from gaugehouse.llm.near_duplicates import SimilarityConfig, find_duplicate_clusters
from gaugehouse.llm.packing import pack_documents, explode_pieces
from gaugehouse.llm.pii import BASE_PII_TYPES, detect_pii, fit_span_classifier
from gaugehouse.llm.quality_classifier import score_quality
from gaugehouse.llm.sharding import assign_shards, build_uniform_tree, compute_shard_id
from gaugehouse.llm.token_shards import TokenShards
from gaugehouse.llm.tokens import Vocabulary
from gaugehouse.llm.toxicity import fit_toxicity_model, score_toxicity
from gaugehouse.runtime import new_scratch_path


def sharded_documents(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, plus its shard if one more were added."""
    content = coalesce("text", lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded_df = assign_shards(docs, build_uniform_tree(shards))
    return sharded_df.withColumn(
        "grown_shard", compute_shard_id(sharded_df, build_uniform_tree(shards + 1))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, classified at a 0.7 threshold."""
    held_out = in_fold(2, folds=4)
    labels = _load_training_labels(spark, data_dir, "quality", held_out)
    scores_df = score_quality(read_table(spark, data_dir, "documents"), labels)
    return _build_predictions(scores_df, held_out, threshold=0.7)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, classified at a 0.5 threshold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    model = fit_toxicity_model(
        docs, _load_training_labels(spark, data_dir, "toxic", held_out)
    )
    return _build_predictions(score_toxicity(docs, model), held_out, threshold=0.5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, its proportion, and the full mixture as JSON."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    languages_df = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    mixture = to_json(map_from_entries("mixture")).alias("mixture")
    return languages_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", mixture
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the document and host filters."""
    return evaluate_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 80 percent word bigram similarity."""
    return find_duplicate_clusters(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlap size and matching benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a hash for base types."""
    docs = read_table(spark, data_dir, "documents")

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    return detect_pii(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within the packed 2,048-token sequences."""
    return build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` with the production vocabulary into one row per piece, with ids and checksum."""
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)
    return explode_pieces(pack_documents(docs, vocabulary)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "harmonic_class",
        "ids",
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read back and summarise each document."""
    docs = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=2, folder=tokenizer_dir)
    stored_docs = TokenShards.write(
        docs, vocabulary, new_scratch_path(spark)
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _load_training_labels(
    spark: SparkSession, data_dir: str, name: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    return labels.select("doc_id", col(name).alias("label"))


def _build_predictions(
    scores_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)
