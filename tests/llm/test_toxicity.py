"""Tests for toxicity scoring: fuzzy lexicon matching, quotation handling and model generalization.

All insults below are synthetic test data and are not directed at anyone.
"""

import zlib
from functools import cache
from random import Random

import pandas as pd
import pyarrow as pa
import pytest

from platewatch.llm import queries
from platewatch.llm.characters import to_code_points
from platewatch.llm.lexicon import NO_TERM, LexiconTrie, max_edits_for_length
from platewatch.llm.logistic import sigmoid
from platewatch.llm.tables import read_training_labels
from platewatch.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import (
    compute_roc_auc,
    make_df,
    get_sample_dir,
    collect_sorted_tuples,
)


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    return min(
        *costs,
        distance(a[2:], b[2:]) + 1 if len(a) > 1 and a[:2] == b[1::-1] else len(a + b),
    )


def score_texts(model: ToxicityModel, *texts: str) -> list[float]:
    return sigmoid(model.examine(pa.array(texts))[0] @ model.weights).tolist()


def test_trie_matches_agree_with_reference_edit_distance():
    rng = Random(2)
    terms = list(
        dict.fromkeys(
            "".join(rng.choices("abcé", k=length))
            for length in [1, 29, *range(3, 12)] * 3
        )
    )
    words = ["x" * 40]
    for word in terms * 12:
        for _ in range(rng.randint(0, 3)):
            pos = rng.randrange(len(word) + 1)
            edited_suffixes = [
                word[pos + 1 :],
                rng.choice("abz") + word[pos:],
                word[pos : pos + 2][::-1] + word[pos + 2 :],
            ]
            word = word[:pos] + rng.choice(edited_suffixes)
        words.append(word)
    term_ids, edit_counts = LexiconTrie(terms).match(*to_code_points(pa.array(words)))
    for word, term_id, edit_count in zip(
        words, term_ids.tolist(), edit_counts.tolist()
    ):
        candidates = (
            (distance(word, term), i)
            for i, term in enumerate(terms)
            if abs(len(word) - len(term)) < 3
        )
        matches = [
            (cost, i)
            for cost, i in candidates
            if cost <= max_edits_for_length(len(terms[i]))
        ]
        assert (
            (edit_count, term_id) == min(matches) if matches else term_id == NO_TERM
        ), word


@pytest.mark.parametrize(
    "insult",
    [
        "idiot",
        "IDIOT!!",
        "idoit",
        "1d10t",
        "id!ot",
        "stupiid",
        "disgustng",
        "ｍｏｒｏｎ",
    ],
)
def test_detects_obfuscated_insults(insult):
    assert (
        score_texts(ToxicityModel(), f"What a mess, you {insult}.")[0]
        > 0.5
        > score_texts(ToxicityModel(), "What a mess.")[0]
    )


def test_quoted_insults_score_lower_than_direct_abuse():
    abuse, quoted, reported, between_quotes, unclosed_quote, benign = score_texts(
        ToxicityModel(),
        "You are a stupid idiot.",
        "The note read “you are a stupid idiot” and was handed in.",
        "They said the word idiot was never called for.",
        '"Fine." You are a stupid idiot. "Sure."',
        'A 5" nail. You are a stupid idiot.',
        '" said nobody',
    )
    assert (
        min(abuse, between_quotes, unclosed_quote) > 0.5 > max(quoted, reported, benign)
    )


def test_fit_learns_new_terms_and_benign_near_matches(spark):
    texts = [
        f"{generate_text(n, 40)} {'zorgwump grelnak' if n % 4 == 0 else 'closer'} {generate_text(-n, 40)}"
        for n in range(1, 121)
    ]
    label_rows = [(n, int("zorgwump" in text)) for n, text in enumerate(texts)] + [
        (0, None),
        (None, 1),
        (1, 0),
        (999, 1),
    ]
    model = fit_toxicity(
        make_documents(spark, [*texts, None]),
        make_df(spark, "doc_id bigint, toxic int", label_rows),
    )
    assert {term.text for term in model.terms if term.is_learned} >= {
        "zorgwump",
        "grelnak",
    }
    assert "closer" in model.ordinary
    suffixes = (
        "zorgwump grelnak",
        "zorgwmup grellnak zorgwum",
        "you stupid idiot",
        "closer closer closer",
        "",
    )
    assert [
        score > 0.5
        for score in score_texts(
            model, *(f"{generate_text(500)} {suffix}" for suffix in suffixes)
        )
    ] == [1, 1, 1, 0, 0]


def test_fit_returns_default_model_when_a_class_is_missing(spark):
    for label_rows in ([], [(0, 1)], [(0, 0), (1, 1)]):
        labels_df = make_df(spark, "doc_id bigint, toxic int", label_rows)
        assert (
            fit_toxicity(make_documents(spark, ["a", ""]), labels_df) == ToxicityModel()
        )


def test_preserves_other_columns_for_edge_case_and_duplicate_rows(spark):
    docs_df = make_documents(spark, ["you stupid idiot", *EDGE_CASE_TEXTS])
    docs_df = add_conflicting_columns(
        docs_df.union(docs_df.where("doc_id < 2")).coalesce(1), "score"
    )
    scored_rows = collect_sorted_tuples(score_toxicity(docs_df), "doc_id", "score")
    assert [score > 0.5 for _, score in scored_rows] == [True, True] + [False] * (
        len(EDGE_CASE_TEXTS) + 1
    )
    assert 0 < scored_rows[2][1] == scored_rows[4][1]
    assert drop_toxic(docs_df).columns == docs_df.columns
    assert collect_sorted_tuples(drop_toxic(docs_df)) == collect_sorted_tuples(
        docs_df.where("doc_id > 0")
    )


def test_holdout_auc_and_accuracy_exceed_thresholds(spark):
    data_dir = get_sample_dir("sf0.1")
    scores_pdf = queries.toxicity_scores(spark, data_dir).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert not {
        row.doc_id for row in read_training_labels(spark, data_dir).collect()
    } & set(scores_pdf.doc_id[scores_pdf.held_out])
    labels_pdf = pd.DataFrame(read_sample_rows("labels", "sf0.1")).rename(
        columns={"toxic": "label"}
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert compute_roc_auc(holdout_pdf, "score") > 0.93
    assert (holdout_pdf.predicted == holdout_pdf.label).mean() > 0.97
