"""Test the size-aware Jaccard similarity join against a brute-force all-pairs comparison."""

from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from platewatch.llm import jaccard_join, queries
from platewatch.llm.components import connected_components, find_local_components
from platewatch.llm.jaccard_join import (
    JoinSettings,
    choose_size_boundary,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from platewatch.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from platewatch.llm.shingles import compute_shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    run_corpus_sql,
    add_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    get_sample_dir,
    collect_sorted_tuples,
)

SMALL_TASK_LIMITS = {"block_sets": 5, "block_shingles": 400, "bucket_shingles": 1000}


def shingles_of(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def make_near_duplicate_texts() -> list[str | None]:
    """Generate exact duplicates, a chain of overlapping texts, a near-duplicate cluster, a shared passage and pairs at Jaccard 0.8."""
    rng = Random(3)
    chain_words = generate_text(1, 200).split()
    shared_passage = generate_text(2, 40)
    texts = [" ".join(chain_words[start : start + 44]) for start in range(0, 120, 4)]
    for i in range(40):
        words = generate_text(3, 90).split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(90)] = rng.choice(["the", f"own{i}"])
        texts.append(" ".join(words))
    texts += [
        f"{shared_passage} {generate_text(100 + extra_words, extra_words)}"
        for extra_words in range(14)
    ]
    texts += [generate_text(4, num_words) for num_words in range(1, 16)] + [
        generate_text(4, 3).upper(),
        "É a",
        "é a",
    ]
    texts += [generate_text(5)] * 9 + [
        generate_text(5).replace(" ", "\n\t"),
        generate_text(6),
        *EDGE_CASE_TEXTS[:-1],
        None,
        "",
    ]
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(
    sets: list[frozenset], threshold_percent: int
) -> list[tuple[int, int, int, int]]:
    pair_sizes = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b, overlap, union)
        for a, b, overlap, union in pair_sizes
        if overlap and 100 * overlap >= threshold_percent * union
    ]


def test_shingle_set_sizes_for_edge_case_texts():
    texts = [text or "" for text in (*EDGE_CASE_TEXTS, *make_near_duplicate_texts())]
    assert np.diff(compute_shingle_sets(pa.array(texts), 5)[1]).tolist() == [
        len(shingles_of(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "settings",
    [
        JoinSettings(boundary=0, **SMALL_TASK_LIMITS),
        JoinSettings(boundary=1000, block_sets=1),
        JoinSettings(width=2, percent=50, subset_size=3, boundary=12, block_sets=1),
    ],
    ids=["lists only", "subsets only", "both, at one half"],
)
def test_similar_pairs_match_brute_force(spark, settings):
    texts = make_near_duplicate_texts()
    sets = [shingles_of(text, settings.width) for text in texts]
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    expected = [
        pair
        for pair in brute_force_similar_pairs(sets, settings.percent)
        if set(pair[:2]) <= set(set_ids)
    ]
    pairs_df, members_df = find_similar_pairs(make_documents(spark, texts), settings)
    assert any(
        100 * overlap == settings.percent * union for *_, overlap, union in expected
    )
    assert collect_sorted_tuples(pairs_df) == expected
    assert collect_sorted_tuples(members_df) == list(enumerate(set_ids))


def test_groups_and_link_counts_match_brute_force(spark):
    texts = [
        *make_near_duplicate_texts(),
        generate_text(7, 30_000),
        generate_text(7, 29_000),
    ]
    sets = [shingles_of(text) for text in texts]
    components = [{doc_id} for doc_id in range(len(sets))]
    n_links = [0] * len(sets)
    for a, b, *_ in brute_force_similar_pairs(sets, 80):
        n_links[a] += 1
        n_links[b] += 1
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    expected = [
        (doc_id, len(shingles), min(components[doc_id]), n_links[doc_id], 1)
        for doc_id, shingles in enumerate(sets)
    ]
    settings = JoinSettings(**SMALL_TASK_LIMITS)
    assert (
        collect_sorted_tuples(
            find_near_duplicate_groups(
                make_documents(spark, texts).repartition(3), settings
            )
        )
        == expected
    )
    groups_only_df = find_near_duplicate_groups(
        make_documents(spark, texts), replace(settings, block_sets=2), count_links=False
    )
    assert collect_sorted_tuples(groups_only_df) == [(*row[:3], 1) for row in expected]


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of block pairs compared in each step of the join."""
    pair_counts = []
    original_forest = jaccard_join._forest

    def forest_spy(sets, pairs, settings):
        pair_counts.append(pairs.count())
        return original_forest(sets, pairs, settings)

    monkeypatch.setattr(jaccard_join, "_forest", forest_spy)
    return pair_counts


def test_grouping_large_cluster_compares_few_block_pairs(spark, compared):
    cluster_df = make_documents(
        spark, [f"{generate_text(1)} copy{i}" for i in range(600)]
    )
    num_blocks = 60
    groups_df = find_near_duplicate_groups(
        cluster_df, JoinSettings(block_sets=600 // num_blocks), count_links=False
    )
    assert collect_sorted_tuples(groups_df.groupBy("component_id").count()) == [
        (0, 600)
    ]
    assert sum(compared) < 2 * num_blocks


def test_counts_links_in_dense_cluster_without_block_comparisons(spark, compared):
    words = generate_text(1, 150).split()
    cluster_df = make_documents(
        spark,
        [
            " ".join([*words[: i % 150], f"own{i}", *words[i % 150 + 1 :]])
            for i in range(600)
        ],
    )
    groups_df = find_near_duplicate_groups(cluster_df, JoinSettings(block_sets=10))
    assert collect_sorted_tuples(
        groups_df.groupBy("component_id", "n_links").count()
    ) == [(0, 599, 600)]
    assert sum(compared) == 0


def test_link_counts_are_exact_for_cluster_with_duplicates_and_outliers(spark):
    rng, texts = Random(5), []
    for i in range(150):
        words = generate_text(8, 130).split()
        for _ in range(i % 5):
            words[rng.randrange(130)] = rng.choice(["the", f"own{i}"])
        texts += [" ".join(words)] * (1 + (i % 7 == 0))
    endpoints = [
        doc_id
        for pair in brute_force_similar_pairs(list(map(shingles_of, texts)), 80)
        for doc_id in pair[:2]
    ]
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), JoinSettings(block_sets=8)
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "n_links") == list(
        enumerate(np.bincount(endpoints, minlength=len(texts)))
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    a = generate_text(1)
    b = generate_text(2)
    c = generate_text(3)
    rows = [
        (5, a),
        (2, a + " more"),
        (9, a),
        (7, b),
        (7, b),
        (8, "short"),
        (8, c),
        (None, a),
        (3, None),
        (4, None),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows),
        "component_id",
        "n_shingles",
        "row",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, a), (2, a + " more"), (3, None), (4, None), (7, b), (8, c)]
    assert collect_sorted_tuples(deduplicated_df) == [
        (*row, *["mine"] * (len(docs_df.columns) - 2)) for row in expected
    ]


def test_size_boundary_minimizes_estimated_cost(spark):
    def make_sets_df(*set_specs: tuple[int, int]):
        rows = [
            (size, [(frequency_class << 58) + i for i in range(size)], 1)
            for size, frequency_class in set_specs
        ]
        return make_df(
            spark, "n_shingles bigint, ranked array<bigint>, peers bigint", rows
        )

    assert choose_size_boundary(make_sets_df((50, 1), (500, 1)), JoinSettings()) == 0
    assert choose_size_boundary(make_sets_df((50, 12), (500, 1)), JoinSettings()) == 51
    assert choose_size_boundary(make_sets_df((50, 1), (500, 12)), JoinSettings()) == 501


def test_connected_components_of_chain_and_star_graphs(spark):
    chain_df = spark.range(100, 160).select(
        col("id").alias("left"), (col("id") + 1).alias("right")
    )
    star_df = spark.range(5, 50).select(lit(20).cast("bigint"), "id")
    expected = [(node, 5) for node in range(5, 50)] + [
        (node, 100) for node in range(100, 161)
    ]
    assert (
        collect_sorted_tuples(connected_components(chain_df.union(star_df))) == expected
    )
    assert find_local_components(
        np.array([4, 3, 1, 6]), np.array([3, 1, 5, 2]), 7
    ).tolist() == [0, 1, 2, 1, 1, 1, 2]


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.001")
    groups = queries.near_duplicate_groups(spark, data_dir).toArrow()
    assert_same_rows(groups, run_corpus_sql(NEAR_DUPLICATE_GROUPS, data_dir))
