"""Validate stored risk reports against their configuration and compare reports across runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    left,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    split,
    struct,
    when,
)

from platewatch.functions.choices import first_match, evaluate_once
from platewatch.functions.documents import parse_json_object
from platewatch.functions.numbers import plain_decimal
from platewatch.functions.text import split_non_empty_lines, replace_all
from platewatch.operators.rows import union_all, with_column_evaluated_once
from platewatch.sources.csv_files import parse_record, split_record_lines

CONFIG_SCHEMA = "top_n bigint, inspector_id string, month_year_tag string"

_CHECKED_COLUMNS = (
    "dba_name",
    "zip",
    "predicted_failure_probability",
    "inspector_id",
    "inspection_date",
)


def _filter_files_by_suffix(
    text_files: DataFrame, suffix: str, stem_col: str
) -> DataFrame:
    file_name = col("file_name")
    matching_df = text_files.filter(file_name.endswith(suffix))
    return matching_df.select(
        left(file_name, length(file_name) - len(suffix)).alias(stem_col), "content"
    )


def _parse_report_records(reports: DataFrame) -> DataFrame:
    """Return one row per record with its `_CHECKED_COLUMNS` and the `previous` record's score.

    Fields are looked up by header name, and missing fields are empty strings. A report with no records yields
    one row with a null `line`.
    """
    (max_columns,) = reports.agg(F.max(size(split(get("lines", 0), ",")))).first()
    field_names = [f"field_{index}" for index in range(max(max_columns or 1, 1))]

    def parse_fields(line: Column) -> Column:
        return evaluate_once(
            parse_record(line, field_names),
            lambda record: array(*(record[name] for name in field_names)),
        )

    def get_field(fields_col: str, name: str) -> Column:
        return coalesce(get(fields_col, col("places")[name] - 1), lit(""))

    def find_column_positions(header: Column) -> Column:
        return struct(
            *(
                array_position(header, name).cast("int").alias(name)
                for name in _CHECKED_COLUMNS
            )
        )

    records = F.slice("lines", 2, size("lines"))
    previous_records = F.slice(
        array_prepend(records, lit(None).cast("string")), 1, size(records)
    )
    record_pairs = inline_outer(
        arrays_zip(records.alias("line"), previous_records.alias("line_before"))
    )
    indexed_df = with_column_evaluated_once(
        reports,
        "places",
        evaluate_once(parse_fields(get("lines", 0)), find_column_positions),
    )
    lines_df = indexed_df.select(
        "test_id",
        "config",
        (size("lines") > 0).alias("has_header"),
        "places",
        record_pairs,
    )
    parsed_df = with_column_evaluated_once(
        lines_df, "own", parse_fields(col("line"))
    ).withColumn("earlier", parse_fields(col("line_before")))
    previous_score = get_field("earlier", "predicted_failure_probability")
    return parsed_df.withColumns(
        {
            **{name: get_field("own", name) for name in _CHECKED_COLUMNS},
            "previous": previous_score,
        }
    )


def _check_results_array(**checks: Column | bool) -> Column:
    return array(
        *(
            struct(lit(name).alias("check_name"), lit(passed).alias("passed"))
            for name, passed in checks.items()
        )
    )


def validate_reports(reports: DataFrame, configs: DataFrame) -> DataFrame:
    """Return one row per report and check. A report that cannot be validated gets one failed row with the reason.

    'inspector_month_match' compares the `inspector_id` and `inspection_date` columns with the configured inspector
    and month. It passes for a report that lacks either column.
    """
    parsed_configs_df = _filter_files_by_suffix(configs, ".json", "test_id").select(
        "test_id", parse_json_object(col("content"), CONFIG_SCHEMA).alias("config")
    )
    lines_df = with_column_evaluated_once(
        _filter_files_by_suffix(reports, ".csv", "test_id"),
        "lines",
        split_non_empty_lines(col("content")),
    )
    records_df = _parse_report_records(
        lines_df.select("test_id", "lines").join(parsed_configs_df, "test_id", "left")
    )

    config = col("config")
    score = plain_decimal(col("predicted_failure_probability"))
    in_month = col("inspection_date").startswith(
        replace_all(config["month_year_tag"], {"_": "-"})
    )
    has_missing_columns = least("places.inspector_id", "places.inspection_date") == 0
    record_checks = {
        "sort_order": score <= coalesce(plain_decimal(col("previous")), score),
        "field_sanity": (col("dba_name") != "") & (col("zip") != ""),
        "inspector_month_match": has_missing_columns
        | ((col("inspector_id") == config["inspector_id"]) & in_month),
    }
    per_name_df = records_df.groupBy(
        "test_id", config["top_n"].alias("top_n"), "has_header", "dba_name"
    ).agg(
        count("line").alias("records"),
        *(
            bool_and(condition.eqNullSafe(True)).alias(name)
            for name, condition in record_checks.items()
        ),
    )
    record_count = F.sum("records")
    checks = _check_results_array(
        nonempty_csv=True,
        row_count=record_count == col("top_n"),
        uniqueness=F.max("records") == 1,
        **{name: bool_and(name) for name in record_checks},
    )
    precondition_failures = [
        (col("top_n").isNull(), _check_results_array(missing_config=False)),
        (~col("has_header"), _check_results_array(read_error=False)),
        (record_count == 0, _check_results_array(nonempty_csv=False)),
    ]
    results_df = per_name_df.groupBy("test_id", "top_n", "has_header").agg(
        first_match(precondition_failures, checks).alias("results")
    )
    return results_df.select("test_id", inline("results"))


def diff_runs(reports: DataFrame) -> DataFrame:
    """Compare each `<test>_run1.csv` with its `<test>_run2.csv`, counting changed ranks and records in only one run."""

    def get_run_lines(run_name: str) -> DataFrame:
        content = col("content")
        digest_col = f"{run_name}_digest"
        hashed_df = with_column_evaluated_once(
            _filter_files_by_suffix(reports, f"_{run_name}.csv", "test_name"),
            digest_col,
            sha2(content, 256),
        )
        return hashed_df.select(
            "test_name",
            digest_col,
            posexplode_outer(split_record_lines(content)).alias("index", run_name),
        )

    digest_cols = ("run1_digest", "run2_digest")
    lines_df = union_all([get_run_lines("run1"), get_run_lines("run2")])
    ranks_df = lines_df.groupBy("test_name", "index").agg(
        *(F.max(name).alias(name) for name in (*digest_cols, "run1", "run2"))
    )
    is_changed = ~col("run1").eqNullSafe(col("run2"))
    rank_summary_df = ranks_df.groupBy("test_name").agg(
        (F.max("run1_digest") == F.max("run2_digest")).alias("identical"),
        count("run1").alias("rows_run1"),
        count("run2").alias("rows_run2"),
        count_if(is_changed).alias("changed_ranks"),
        F.min(when(is_changed, col("index") + 1))
        .cast("bigint")
        .alias("first_changed_rank"),
    )
    signed_records = create_map(lit(1), col("run1"), lit(-1), col("run2"))
    count_diff = col("surplus")
    unmatched_counts_df = (
        ranks_df.filter(is_changed)
        .select("test_name", explode(signed_records).alias("sign", "record"))
        .filter(col("record").isNotNull())
        .groupBy("test_name", "record")
        .agg(F.sum("sign").alias("surplus"))
        .groupBy("test_name")
        .agg(
            F.sum(greatest(count_diff, lit(0))).alias("only_in_run1"),
            F.sum(greatest(-count_diff, lit(0))).alias("only_in_run2"),
        )
    )
    paired_df = rank_summary_df.filter(col("identical").isNotNull())
    return paired_df.join(unmatched_counts_df, "test_name", "left").fillna(
        0, ["only_in_run1", "only_in_run2"]
    )
