"""The violation code lookup table and the nine violation views that analysts query by name."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from platewatch import schemas
from platewatch.functions.numbers import zero_if_null
from platewatch.operators import cooccurrence, violations
from platewatch.operators.rows import union_all
from platewatch.sources.csv_files import read_csv, write_csv
from platewatch.sources.warehouse import Warehouse

CODE_SHEET_TABLE = "violation_code_sheet"


def export_code_sheet(code_sheet: DataFrame, warehouse: Warehouse) -> str:
    """Export the code sheet as CSV for manual editing, and return the output folder."""
    with warehouse.output("code_sheet").publishing() as folder:
        write_csv(code_sheet, folder)
    return folder


def load_code_sheet(csv_path: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the code table from a CSV with a `code` and `description` header, and return the table."""
    return warehouse.table(CODE_SHEET_TABLE).replace(
        read_csv(warehouse.spark, csv_path, schemas.TABLE_SCHEMAS[CODE_SHEET_TABLE])
    )


def create_views(inspections: DataFrame, code_sheet: DataFrame) -> list[str]:
    """Create or replace the temporary views in dependency order. Returns their names."""
    code_counts = violations.code_counts(inspections)
    category_counts = violations.category_counts(inspections)
    pair_counts = cooccurrence.count_code_pairs(inspections)
    top_pairs = cooccurrence.top_code_pairs(
        inspections, code_counts, code_sheet, all_pairs=pair_counts
    )
    views = {
        "violation_code_count": code_counts,
        "violation_code_count_description": violations.with_description(
            code_counts, code_sheet
        ),
        "violation_code_by_facility_category": category_counts,
        "violation_facility_labeled": violations.with_label(
            category_counts, code_sheet
        ),
        "violation_by_zip": violations.code_counts(inspections, "zip"),
        "violation_by_facility": violations.facility_counts(
            inspections, *violations.BUSINESS_KEY
        ),
        "violation_by_facility_map": violations.site_counts(inspections),
        "violation_correlation_view": pair_counts,
        "violation_cooccurrence_labeled_top10": top_pairs,
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return list(views)


def summarize_views(spark: SparkSession, view_names: Iterable[str]) -> DataFrame:
    """Return each view's row count and the sum and maximum of its count column."""

    def summarize_view(name: str) -> DataFrame:
        view = spark.table(name)
        count_col = (
            violations.COUNT_COLUMN
            if violations.COUNT_COLUMN in view.columns
            else cooccurrence.PAIR_COUNT
        )
        return view.agg(
            lit(name).alias("view_name"),
            count(count_col).alias("row_count"),
            zero_if_null(F.sum(count_col)).alias("total"),
            zero_if_null(F.max(count_col)).alias("largest"),
        )

    return union_all(map(summarize_view, view_names))
