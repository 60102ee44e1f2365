"""Test benchmark decontamination, checking the q-gram filter against brute-force alignment."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from platewatch.llm import qgram_filter, queries
from platewatch.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from platewatch.llm.qgram_filter import PassageFinder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import make_df, get_sample_dir, collect_sorted_tuples

# Synthetic benchmark items.
QUESTION = generate_text(11, 20)
ESSAY = generate_text(12, 200)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, ESSAY),
    (None, generate_text(13, 10)),
    (4, None),
    (5, "ba de"),
]


def min_edit_distance(passage: str, text: str) -> int:
    text_chars = np.array(list(text), "U1")
    offsets = np.arange(len(text) + 1)
    dp_row = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_chars != char)),
        )
        dp_row = np.minimum.accumulate(costs - offsets) + offsets
    return dp_row.min()


def add_typos(text: str, num_edits: int, rng: Random, alphabet: str) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(
    ("alphabet", "percent"), [("ab", 10), ("abcd", 10), ("abcdefgh", 25), ("abc", 0)]
)
def test_passage_finder_matches_brute_force_alignment(monkeypatch, alphabet, percent):
    monkeypatch.setattr(qgram_filter, "_SHARED_GRAMS_AT_ONCE", 2000)
    rng = Random(percent)

    def random_string(length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    passages, texts = [
        random_string(length) for length in (6, 12, 20, 33, 50, 90, 140)
    ], [""]
    for passage in passages * 8:
        edited = add_typos(
            passage, rng.randint(0, len(passage) * percent // 60 + 1), rng, alphabet
        )
        texts.append(
            random_string(rng.choice([0, 30]))
            + edited
            + random_string(rng.choice([0, 30]))
        )
    texts += [
        passages[-1][:70],
        passages[-1][70:],
        passages[-1][14:],
        passages[-1][:-14],
    ]
    distances = {
        (t, p): min_edit_distance(passages[p], text)
        for t, text in enumerate(texts)
        for p in range(len(passages))
    }
    expected = {
        pair: edits
        for pair, edits in distances.items()
        if edits <= len(passages[pair[1]]) * percent // 100
    }

    matches = PassageFinder(passages, percent).find(pa.array(texts))
    assert dict(zip(zip(matches.texts, matches.passages), matches.edits)) == expected
    for text, passage, edits, start, stop in zip(*matches):
        assert min_edit_distance(passages[passage], texts[text][start:stop]) == edits


@pytest.mark.parametrize(
    "settings",
    [LeakSettings(), LeakSettings(block_passages=9)],
    ids=["one block", "two blocks"],
)
def test_detects_reformatted_edited_and_partial_leaks_without_false_positives(
    spark, settings
):
    contaminated_texts = [
        f"Größe — {QUESTION}. {generate_text(1)}",
        QUESTION.upper().replace(" ", "!!\n "),
        f"{generate_text(2)} {add_typos(QUESTION, 9, Random(1), 'qz')}",
        f"{generate_text(3)} {ESSAY[500:820]} {generate_text(4)}",
        f"{EDGE_CASE_TEXTS[-1]} {generate_text(13, 10)}",
    ]
    clean_texts = [
        QUESTION[:60],
        QUESTION[60:],
        " ".join(reversed(ESSAY.split())),
        "ba de",
        *EDGE_CASE_TEXTS[:-1],
    ]
    docs_df = make_documents(spark, contaminated_texts + clean_texts)
    docs_df = add_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id IN (0, 5)")).coalesce(2),
        "is_clean",
        "edits",
        "item_id",
    )
    benchmark_df = add_conflicting_columns(
        make_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS),
        "passage",
        "step",
    ).coalesce(1)

    leaks = collect_sorted_tuples(find_leaks(docs_df, benchmark_df, settings))
    assert [leak[:2] for leak in leaks] == [(0, 1), (1, 1), (2, 1), (3, 2), (4, None)]
    assert leaks[0][2:] == (0, 8, 8 + len(QUESTION))
    clean_df = drop_contaminated(docs_df, benchmark_df, settings)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df) == collect_sorted_tuples(
        docs_df.filter("doc_id >= 5")
    )


def test_empty_benchmark_flags_no_documents(spark):
    docs_df = make_documents(spark, [QUESTION, None])
    benchmark_df = make_df(spark, "item_id bigint, text string", [])
    assert collect_sorted_tuples(flag_contaminated(docs_df, benchmark_df)) == [
        (0, False, 0, None),
        (1, False, 0, None),
    ]
    assert drop_contaminated(docs_df, benchmark_df).count() == 2


def test_query_flags_sample_documents_containing_benchmark_items(spark):
    items = [row["text"] for row in read_sample_rows("benchmark")]
    exact_match_ids = {
        row["doc_id"]
        for row in read_sample_rows("documents")
        if any(item in row["text"] for item in items)
    }
    flags = dict(
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, get_sample_dir("sf0.01")),
            "doc_id",
            "contaminated",
        )
    )
    assert len(flags) == len(read_sample_rows("documents"))
    assert exact_match_ids and all(flags[doc_id] for doc_id in exact_match_ids)
    assert sum(flags.values()) <= 1.3 * len(exact_match_ids)
