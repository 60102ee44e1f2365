"""Test that text statistics match the reference SQL and that decision lists recover ground-truth rules."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from platewatch.llm import queries
from platewatch.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from platewatch.llm.quality import drop_low_quality, evaluate_quality
from platewatch.llm.queries_sql import BASE_QUALITY_COUNTS
from platewatch.llm.text_statistics import count_texts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    run_corpus_sql,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_sample_dir, collect_sorted_tuples

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "a", "b\n", "\n", " ", "\r", "é#", "\u00a0"])
).map("".join)


def compute_reference_counts(text: str) -> list[int]:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    basic_counts = (
        len(words),
        len(b"".join(words).decode()),
        sum(char in "#*$%&|<>" for char in text),
    )
    return [
        *basic_counts,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(set(words)),
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_counts_match_reference_implementation(texts):
    counts = np.column_stack(count_texts(pa.array(["cut off", *texts])[1:]))
    assert counts[:, :7].tolist() == [compute_reference_counts(text) for text in texts]


def test_recovers_ground_truth_rules_despite_label_noise(spark):
    rng = np.random.default_rng(4)
    features = pd.DataFrame(rng.random((6000, 4)), columns=["a", "b", "c", "noise"])
    true_labels = (
        (features.a > 0.8) | ((features.b <= 0.3) & (features.c > 0.6))
    ).to_numpy()
    train_features = {
        name: values.to_numpy()[:4000] for name, values in features.items()
    }
    model = learn_decision_list(
        train_features, true_labels[:4000] ^ (rng.random(4000) < 0.03)
    )
    assert [
        {condition.statistic for condition in rule.conditions}
        for rule in model.rules[:2]
    ] == [{"a"}, {"b", "c"}]
    assert len(model.rules) <= 3

    rule = model.rejecting_rule({name: col(name) for name in features})
    rejected = (
        spark.createDataFrame(pa.table(features[4000:]))
        .select(rule.isNotNull())
        .toArrow()[0]
        .to_numpy()
    )
    assert (rejected == true_labels[4000:]).mean() > 0.99


@pytest.mark.parametrize("share", [0, 0.2, 1])
def test_learns_no_rules_from_random_or_single_class_labels(share):
    rng = np.random.default_rng(5)
    assert (
        learn_decision_list(
            {"x": rng.random(900), "tied": np.ones(900)}, rng.random(900) < share
        ).rules
        == ()
    )


def test_applies_first_matching_rule_to_edge_case_and_duplicate_rows(spark):
    uppercase_rule = Rule((Condition("upper_word_share", True, 0.5),))
    length_rule = Rule((Condition("n_words", True, 79),))
    half_repeated, over_half_repeated = (
        f"{generate_text(1, num_words)} {generate_text(2, 30)} {generate_text(1, num_words)}"
        for num_words in (15, 16)
    )
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(1).upper(),
        half_repeated,
        over_half_repeated,
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents(spark, texts)
    docs_df = add_conflicting_columns(
        docs_df.union(docs_df.where("doc_id = 1")).coalesce(1),
        "kept",
        "n_words",
        "rule",
    )
    rules = DecisionList((uppercase_rule, length_rule))
    assert collect_sorted_tuples(
        evaluate_quality(docs_df, rules).where("NOT base_failed"),
        "doc_id",
        "rule",
        "kept",
    ) == [
        (1, None, True),
        (1, None, True),
        (2, "upper_word_share > 0.5", False),
        (3, None, True),
        (len(texts) - 1, "n_words > 79", False),
    ]
    assert drop_low_quality(docs_df, rules).columns == docs_df.columns
    assert collect_sorted_tuples(
        drop_low_quality(docs_df, rules)
    ) == collect_sorted_tuples(docs_df.where("doc_id IN (1, 3)"))


def test_query_matches_reference_sql_and_holdout_labels(spark):
    actual = queries.quality_verdicts(spark, get_sample_dir("sf0.01")).toArrow()
    expected = run_corpus_sql(BASE_QUALITY_COUNTS, get_sample_dir("sf0.01"))
    assert_same_rows(actual.select(expected.column_names), expected)
    labelled = actual.to_pandas().merge(pd.DataFrame(read_sample_rows("labels")))
    assert not (labelled.kept & labelled.base_failed).any()
    holdout = labelled[
        ~labelled.base_failed
        & labelled.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0)
    ]
    assert (holdout.quality == 0).any()
    assert (holdout.kept == (holdout.quality == 1)).mean() > 0.97
