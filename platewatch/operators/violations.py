"""Violation counts and rankings over stored inspections.

Each non-null element of `violation_codes` counts as one violation, so a code cited twice in an inspection
counts twice. A *selection* is a dashboard filter value: either a code as a string, or 'all'.

Counts are aggregated before labels are joined, which keeps the joins small. The code lookup table has no
broadcast hint: Spark broadcasts it automatically based on its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    struct,
    trunc,
)

from platewatch import rules
from platewatch.functions.codes import contains_any_code, format_code_label
from platewatch.functions.numbers import zero_if_null, rounded_ratio
from platewatch.operators.ranking import (
    top_n_per_group,
    top_n_ranked,
    with_global_row_number,
)
from platewatch.operators.rows import first_per_key, union_all
from platewatch.operators.skew import split_by_hot_keys

ALL_SELECTION = "all"
COUNT_COLUMN = "violation_count"
BUSINESS_KEY = ("dba_name", "zip", "facility_category")
SITE_KEY = ("dba_name", "address", "latitude", "longitude")


def explode_violation_codes(inspections: DataFrame, *columns: str) -> DataFrame:
    """Explode `violation_codes` into one row per non-null `code`, keeping the given columns."""
    return inspections.select(
        *columns, explode("violation_codes").alias("code")
    ).filter(col("code").isNotNull())


def code_counts(
    inspections: DataFrame, *group_cols: str, with_total: bool = False
) -> DataFrame:
    """Count violations by `group_cols` and code. `with_total` adds a total row with a null code to each group."""
    exploded_df = explode_violation_codes(inspections, *group_cols)
    if with_total:
        # Unlike grouping sets, this preserves the input partitioning.
        exploded_df = exploded_df.withColumn("code", explode(array("code", lit(None))))
    return exploded_df.groupBy(*group_cols, "code").agg(count("*").alias(COUNT_COLUMN))


def facility_counts(
    inspections: DataFrame, *group_cols: str, with_total: bool = False
) -> DataFrame:
    """Compute `code_counts` for high-cardinality grouping keys, such as sites and businesses.

    Most of these keys have few inspections, so map-side aggregation saves little and each key would be shuffled
    once per code. Instead, the inspections are shuffled first and their codes are exploded afterwards.
    """
    return union_all(
        code_counts(split_df, *group_cols, with_total=with_total)
        for split_df in split_by_hot_keys(inspections, group_cols)
    )


def selection_counts(
    inspections: DataFrame, *group_cols: str, per_facility: bool = False
) -> DataFrame:
    """Count violations by `group_cols` and `selection`. `code` is null for 'all'.

    Totals are rolled up from the per-code counts rather than the exploded rows, so both reuse one shuffle.
    With `per_facility`, the counts are too large to read twice, so `facility_counts` computes totals in the same pass.
    """
    if per_facility:
        counts = facility_counts(inspections, *group_cols, with_total=True)
    else:
        counts_by_code = code_counts(inspections, *group_cols)
        counts = union_all(
            [
                counts_by_code,
                counts_by_code.groupBy(*group_cols).agg(
                    F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
                ),
            ]
        )
    return counts.withColumn(
        "selection", coalesce(col("code").cast("string"), lit(ALL_SELECTION))
    )


def category_counts(inspections: DataFrame) -> DataFrame:
    """Count violations by code and facility category."""
    return code_counts(inspections, "facility_category").select(
        "code", "facility_category", COUNT_COLUMN
    )


def site_counts(inspections: DataFrame) -> DataFrame:
    """Count violations by site and code, excluding sites without coordinates."""
    return facility_counts(
        inspections.filter(col("latitude").isNotNull() & col("longitude").isNotNull()),
        *SITE_KEY,
    )


def with_description(counts: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Add each code's `description`, or null if the code is not in the lookup table."""
    return counts.join(code_lookup, "code", "left").select(
        *counts.columns, "description"
    )


def with_label(
    counts: DataFrame, code_lookup: DataFrame, default_description: str | None = None
) -> DataFrame:
    """Add `description` and the display label `code_description`."""
    label = format_code_label(col("code"), col("description"), default_description)
    return with_description(counts, code_lookup).withColumn("code_description", label)


def top_codes(counts: DataFrame, n: int) -> DataFrame:
    """Return the `n` most frequent codes with their `rank`, breaking ties by ascending code."""
    return top_n_ranked(counts, [desc(COUNT_COLUMN), "code"], n)


def top_violations(
    inspections: DataFrame, code_lookup: DataFrame, n: int = 20
) -> DataFrame:
    """Return the `n` most frequent violations with their labels, ordered by rank."""
    ranked_df = top_codes(with_label(code_counts(inspections), code_lookup), n)
    return ranked_df.select(
        "rank", "code", "description", COUNT_COLUMN, "code_description"
    )


def get_top_sites(inspections: DataFrame, n: int = 40) -> DataFrame:
    """Return the `n` sites with the most violations for each selection."""
    counts = selection_counts(inspections, *SITE_KEY, per_facility=True)
    ranked_df = top_n_per_group(
        counts, ["selection"], [desc(COUNT_COLUMN), *SITE_KEY], n
    )
    return ranked_df.select("selection", "rank", *SITE_KEY, COUNT_COLUMN)


def get_top_category(inspections: DataFrame) -> DataFrame:
    """Return each selection's top facility category by violation count, with the total across all categories."""
    counts = selection_counts(inspections, "facility_category").drop("code")
    sort_key = struct(-col(COUNT_COLUMN), "facility_category")
    return first_per_key(
        counts, ["selection"], sort_key, F.sum(COUNT_COLUMN).alias("total_count")
    )


def compute_monthly_trends(inspections: DataFrame, code_lookup: DataFrame) -> DataFrame:
    """Count violations by calendar month and selection, excluding inspections with a null date."""
    dated_df = inspections.filter(col("inspection_date").isNotNull())
    counts = selection_counts(
        dated_df.withColumn("month", trunc("inspection_date", "month")), "month"
    )
    label = coalesce("code_description", lit("All violations")).alias(
        "code_description"
    )
    return with_label(counts, code_lookup, "Unknown").select(
        "month", "selection", label, COUNT_COLUMN
    )


def compute_failure_stats(
    inspections: DataFrame,
    min_violations: int = rules.CRITICAL_MIN_MENTIONS,
    min_fail_share: float = rules.CRITICAL_MIN_FAIL_SHARE,
) -> DataFrame:
    """Count each code's violations at high-risk facilities and in failed inspections, and flag critical codes."""
    flagged_df = inspections.withColumns(
        {
            "is_high_risk": lower("risk").contains("high"),
            "has_failed": lower("results") == "fail",
        }
    )
    total = col("code_count")
    return (
        explode_violation_codes(flagged_df, "is_high_risk", "has_failed")
        .groupBy("code")
        .agg(
            count("*").alias("code_count"),
            count_if("is_high_risk").alias("high_risk_count"),
            count_if("has_failed").alias("fail_count"),
        )
        .withColumns(
            {
                f"pct_{metric}": rounded_ratio(col(f"{metric}_count"), total, 3)
                for metric in ("high_risk", "fail")
            }
        )
        .withColumn(
            "is_critical",
            (total >= min_violations) & (col("pct_fail") >= min_fail_share),
        )
    )


def count_handwashing_by_result(
    inspections: DataFrame, codes: Sequence[int] = rules.HANDWASHING_CODES
) -> DataFrame:
    """Count all inspections and those citing a hand-washing code for each result, ranked by the latter."""
    counts = inspections.groupBy("results").agg(
        count("*").alias("inspections"),
        F.sum(contains_any_code(col("violation_codes"), codes)).alias(
            "handwashing_count"
        ),
    )
    return with_global_row_number(
        counts, [desc("handwashing_count"), "results"], "rank", "int"
    )


def filter_inspections(
    inspections: DataFrame,
    first_date: date | None = None,
    last_date: date | None = None,
    category: str | None = None,
    code: int | None = None,
) -> DataFrame:
    """Apply the given filters and add `mentions`, the number of occurrences of `code` (or of any code if None)."""
    df = inspections
    if first_date is not None:
        df = df.filter(
            col("inspection_date") >= lit(first_date.isoformat()).cast("date")
        )
    if last_date is not None:
        df = df.filter(
            col("inspection_date") <= lit(last_date.isoformat()).cast("date")
        )
    if category is not None:
        df = df.filter(col("facility_category") == category)
    if code is not None:
        df = df.filter(array_contains("violation_codes", code))
    matching_codes = F.filter(
        "violation_codes", lambda x: x.isNotNull() if code is None else x == code
    )
    return df.withColumn("mentions", zero_if_null(array_size(matching_codes)))
