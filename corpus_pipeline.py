"""Corpus pipeline: quality filtering, toxicity filtering, near-deduplication, decontamination and tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the last
return a subset of the input rows with the schema unchanged. Models are fitted on the stage's own input, excluding
held-out labels. Empty input produces empty output, and null text is treated as an empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from platewatch.llm import bpe, decontamination, jaccard_join, quality, toxicity
from platewatch.llm.tables import read_corpus_table, read_training_labels
from platewatch.session import new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, empty, repetitive or rejected by a learned quality rule."""
    return quality.drop_low_quality(
        docs, quality.fit_quality_rules(docs, read_training_labels(spark, sf_dir))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest `doc_id` per group. Blank texts are not deduplicated."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into `doc_id`, `token_ids`, `n_tokens` and `round_trips` (whether decoding is lossless)."""
    return bpe.round_trip(docs.select("doc_id", "text")).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == coalesce(col("text"), lit(""))).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
