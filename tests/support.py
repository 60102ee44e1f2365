"""Helpers for building small test inputs and comparing results against DuckDB."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platewatch import schemas
from platewatch.operators.skew import MIN_SLICE_ROWS


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as "sf0.01"."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@contextmanager
def large_table_settings(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs by splitting hot keys and disabling AQE partition coalescing."""
    settings = {
        MIN_SLICE_ROWS: "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def make_arrow_table(
    schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> pa.Table:
    """Build an Arrow table from tuples or mappings, which may omit columns. `schema` is a DDL string or an input table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any] | tuple]
) -> DataFrame:
    """Build a DataFrame from `schema` and `rows`, in the formats accepted by `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def collect_sorted_tuples(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, selecting only `columns` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
        return pa.table(connection.sql(sql))


def compute_roc_auc(pdf: pd.DataFrame, score_col: str) -> float:
    """Compute the ROC AUC of `score_col` against the `label` column, using the rank sum of the positive rows."""
    is_positive = pdf.label == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (pdf[score_col].rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def _sort_key(value: Any) -> tuple:
    if isinstance(value, (list, tuple)):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (0,) if value is None else (1, value)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in t.schema]
        for t in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"columns differ: {sorted(set(actual_schema) ^ set(expected_schema)) or (actual_schema, expected_schema)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        differences = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, actual_row, expected_row)
            if not _values_equal(a, b)
        }
        assert not differences, f"row {actual_row[0]!r} differs: {differences}"
