"""Quality filtering with two fixed base rules and a decision list learned from labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from platewatch.llm.decision_list import DecisionList, learn_decision_list
from platewatch.llm.tables import filter_documents, sample_labelled_texts
from platewatch.llm.text_statistics import text_statistic_columns, with_text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def fit_quality_rules(
    documents: DataFrame, labels: DataFrame, max_fit_rows: int = 30_000
) -> DecisionList:
    """Fit a decision list on up to `max_fit_rows` documents listed in `labels` (`doc_id`, `quality` 0 or 1).

    Training uses only documents that pass the base rules, since the list is never applied to the others. Texts are
    deduplicated and null labels are ignored. If either class is missing, the list is empty and rejects nothing.
    """
    features = text_statistic_columns()
    sample_df = with_text_counts(
        sample_labelled_texts(documents, labels, "quality", max_fit_rows)
    ).filter(~_fails_base_rules())
    rows = sorted(sample_df.select(*features.values(), "label").collect())
    *feature_values, quality = np.array(rows, float).reshape(-1, len(features) + 1).T
    return learn_decision_list(dict(zip(features, feature_values)), quality == 0)


def evaluate_quality(
    documents: DataFrame, rules: DecisionList = DecisionList()
) -> DataFrame:
    """Add counts over the full `text` (see `with_text_counts`), `base_failed`, the rejecting `rule` and `kept`.

    A text fails the base rules if it has fewer than 50 words (including null and empty texts) or if more than half
    of its words are in repeated n-grams. For all other texts, `rule` is the first learned rule that matches. Returns
    one row per input row, including duplicates, and overwrites existing columns of the same name. Does not shuffle.
    """
    base_failed = _fails_base_rules()
    rule = when(~base_failed, rules.rejecting_rule(text_statistic_columns()))
    return with_text_counts(documents).withColumns(
        {"base_failed": base_failed, "rule": rule, "kept": ~base_failed & rule.isNull()}
    )


def drop_low_quality(
    documents: DataFrame, rules: DecisionList = DecisionList()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, preserving the input schema."""
    return filter_documents(
        documents, lambda df: evaluate_quality(df, rules).filter("kept")
    )
