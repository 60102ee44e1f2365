"""Synthetic text, edge-case data and reference implementations for the corpus operator tests."""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import cache
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from platewatch.llm.tables import SCHEMAS
from platewatch.llm.vocabulary import TokenizerFile
from tests.support import make_df, get_sample_dir

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu xa".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate deterministic synthetic text. Different seeds produce no significant overlap."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )


# Synthetic null, blank, unusual and adversarial texts. The last one exceeds the slice size.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's  they'll\n\n 12,5%\u00a0x \u2003y\x1c\x00z\x85",
    "ÄÖÜ İß 日本語のテキスト 👩‍👩‍👧 e\u0301",
    "a<|endoftext|> b \n<|endoftext|><|endoftext|> <|endoftext",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "a" * 5000,
    generate_text(0, 330_000),
]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame, using the index of each text as its `doc_id`."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the given columns, plus columns whose names collide with operator internals or require quoting."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*column_names, "_computed", "_row", "count", "a.b")
        }
    )


def read_sample_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read all rows of a sample table as dicts."""
    return pq.read_table(
        f"{get_sample_dir(scale_factor)}/{table_name}.parquet"
    ).to_pylist()


def run_corpus_sql(sql: str, data_dir: str = "", **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the corpus tables in `data_dir` or the given Arrow tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS if data_dir else ():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{os.path.join(data_dir, name)}.parquet'"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


@cache
def library_tokenizer() -> Tokenizer:
    """Load the default tokenizer with the `tokenizers` library, for use as a reference."""
    return Tokenizer.from_str(TokenizerFile().definition)


@cache
def library_ids(text: str | None) -> list[int]:
    """Return the reference tokenizer's token IDs for the full text."""
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids
