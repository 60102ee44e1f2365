"""Queries that apply each corpus operator to its full input table, given a Spark session and the data directory.

Queries that write files use a new directory under the cluster's shared directory and return the data they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, greatest, sha2, size

from platewatch.llm import (
    bpe,
    decontamination,
    jaccard_join,
    main_text,
    quality,
    token_counts,
    token_files,
    toxicity,
    url_filter,
    warc,
)
from platewatch.llm.tables import is_held_out, read_corpus_table, read_training_labels
from platewatch.llm.url_filter import ALLOW, BLOCK, UrlRule
from platewatch.session import new_scratch_path

URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
END_OF_DOCUMENT = 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, from a model trained without the `held_out` labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_matches",
        "n_misspelt",
        "n_quoted",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at a Jaccard threshold of 0.8 over five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_rows")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return bpe.round_trip(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and minimum edit distance."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(documents, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, deduplicating large payloads, and return each page's record as read back."""
    output_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_warc(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts, whether it is kept, and the learned rule that rejects it, if any."""
    documents = read_corpus_table(spark, data_dir, "documents")
    evaluated_df = quality.evaluate_quality(
        documents,
        quality.fit_quality_rules(documents, read_training_labels(spark, data_dir)),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, with menus, adverts, comments and markup removed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(
        pages, main_text.fit_block_classifier(pages)
    )
    return extracted_df.select("page_id", "url", "text", "n_chars")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts_df = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents")
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, using `URL_RULES` and falling back to host reputation.

    Outcomes come from joining pages to labels on id: a page is bad if it is labelled low quality or toxic.
    """
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = greatest(1 - col("quality"), col("toxic")) == 1
    labels = read_training_labels(spark, data_dir).select(
        col("doc_id").alias("page_id"), is_bad.alias("is_bad")
    )
    outcomes = pages.join(
        labels.groupBy("page_id").agg(F.max("is_bad").alias("is_bad")), "page_id"
    )
    classified_df = url_filter.classify_urls(pages, outcomes, URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_bound"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Huffman-coded token files and return each document's offset, token count and checksum as read back."""
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_corpus_table(spark, data_dir, "documents"), output_dir, END_OF_DOCUMENT
    )
    stored_df = token_files.read_token_files(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
