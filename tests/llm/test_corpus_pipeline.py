"""Test that each pipeline stage removes only the expected documents and that every query handles empty tables."""

import inspect
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from platewatch.llm import queries
from platewatch.llm.tables import SCHEMAS, read_corpus_table
from platewatch.session import materialize
from tests.llm.support import library_ids, generate_text, add_conflicting_columns
from tests.support import make_arrow_table, collect_sorted_tuples

QUERIES = [
    member for member in vars(queries).values() if inspect.getmodule(member) is queries
]

# Synthetic documents, grouped by the stage that should remove them. The toxic examples do not target anyone.
BENCHMARK_ITEM = generate_text(900, 25)
CLEAN_TEXTS = [generate_text(i, 60 + i) for i in range(60)]
SYMBOL_HEAVY_TEXTS = [generate_text(100 + i).replace(" ", "### ") for i in range(20)]
REJECTED_TEXTS_BY_STAGE = {
    "quality_rules": [None, "", "too short", "again and " * 60, *SYMBOL_HEAVY_TEXTS],
    "toxicity": [
        f"{generate_text(200 + i)} you stupid idiot {generate_text(300 + i, 9)} moron"
        for i in range(15)
    ],
    "near_duplicates": [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1].replace(" ", "  "),
        f"{CLEAN_TEXTS[2]} and two more",
    ],
    "decontamination": [
        f"{generate_text(400)} {BENCHMARK_ITEM}",
        f"{BENCHMARK_ITEM.replace('a', 'e', 3)} {generate_text(401)}",
    ],
}


def write_tables(output_dir: Path, **tables: list) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    cases = [(text, None) for text in CLEAN_TEXTS] + [
        (text, stage)
        for stage, texts in REJECTED_TEXTS_BY_STAGE.items()
        for text in texts
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, (text, _) in enumerate(cases)]
    labels = [
        (doc_id, int(stage != "quality_rules"), int(stage == "toxicity"))
        for doc_id, (_, stage) in enumerate(cases)
    ]
    data_dir = write_tables(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, BENCHMARK_ITEM)]
    )

    docs_df = add_conflicting_columns(
        read_corpus_table(spark, data_dir, "documents"),
        "score",
        "kept",
        "label",
        "token_ids",
    )
    expected_dtypes, remaining = docs_df.dtypes, dict(enumerate(cases))
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        remaining = {
            doc_id: case for doc_id, case in remaining.items() if case[1] != name
        }
        assert docs_df.dtypes == expected_dtypes
        assert collect_sorted_tuples(docs_df, "doc_id", "text", "score") == [
            (doc_id, text, "mine") for doc_id, (text, _) in remaining.items()
        ], name
    encoded = collect_sorted_tuples(
        encode(spark, docs_df, data_dir), "doc_id", "token_ids", "round_trips"
    )
    assert encoded == [
        (doc_id, library_ids(text), True) for doc_id, text in enumerate(CLEAN_TEXTS)
    ]


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
