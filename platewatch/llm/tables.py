"""Corpus table schemas and readers, labelled sampling, and schema-preserving document filters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, broadcast, col, crc32, struct, xxhash64

from platewatch.llm.batches import sanitize_text
from platewatch.operators.skew import distinct_keys
from platewatch.sources.inputs import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% holdout set, whose labels must not be used for training."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding held-out documents."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to `max_rows` labelled documents and return each distinct `text` with its majority `label` (0 or 1).

    Documents are sampled by a hash of `doc_id` before the join, so the corpus is scanned but not shuffled.
    Labels that are null or have no matching document are ignored.
    """
    valid_labels_df = labels.filter(
        col("doc_id").isNotNull() & col(label_col).isNotNull()
    )
    votes_df = valid_labels_df.groupBy("doc_id").agg(
        avg(col(label_col).cast("int")).alias("vote")
    )
    sampled_df = votes_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts_df = documents.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    return texts_df.groupBy("text").agg((avg("vote") >= 0.5).cast("int").alias("label"))


def quoted_column_names(df: DataFrame) -> list[str]:
    """Return the column names quoted with backticks, so names with special characters can be selected."""
    return ["`" + name.replace("`", "``") + "`" for name in df.columns]


def exclude_documents(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose `doc_id` is in `excluded_df`. The documents are not shuffled if `excluded_df` is small."""
    return documents.join(
        distinct_keys(excluded_df, "doc_id"), "doc_id", "left_anti"
    ).select(*quoted_column_names(documents))


def filter_documents(
    documents: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter documents on `text` with `filter_fn`, returning the original rows without any columns it adds."""
    return filter_fn(
        documents.select("text", struct(*quoted_column_names(documents)).alias("_row"))
    ).select("_row.*")
