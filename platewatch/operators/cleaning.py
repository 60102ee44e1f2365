"""Transform raw feed records into cleaned inspections.

Cleaning has three stages: validate each record, deduplicate by inspection id, then validate and standardize
the selected record's values. Deduplication is the only stage that shuffles records.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    lit,
    regexp_replace,
    struct,
    trim,
    when,
)

from platewatch import rules, schemas
from platewatch.functions import categories, codes, text
from platewatch.functions.addresses import pad_zip
from platewatch.functions.choices import all_of, first_match, map_values
from platewatch.functions.dates import leading_date
from platewatch.functions.numbers import (
    is_plain_decimal,
    zero_if_null,
    round_decimal_string,
)
from platewatch.operators.rows import last_per_key
from platewatch.operators.skew import join_lookup, join_measured

COORDINATE_PLACES = 5
COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}
CANONICAL_VALUE_MAPS = {
    "risk": rules.RISK_LEVELS,
    "inspection_type": rules.INSPECTION_TYPE_ALIASES,
    "results": rules.RESULT_ALIASES,
}

CLEANED_COLUMNS = (
    *schemas.RETAINED_FIELDS,
    "facility_category",
    "violation_codes",
    "violation_count",
    *codes.FLAG_CODES,
)


def _normalized_text() -> dict[str, Column]:
    return {name: text.normalize(col(name)) for name in schemas.TEXT_FIELDS}


def _standardize_default(records: DataFrame) -> DataFrame:
    text_cols = _normalized_text()
    for name, value_map in CANONICAL_VALUE_MAPS.items():
        text_cols[name] = map_values(
            text.match_key(col(name)), value_map, text_cols[name]
        )
    return records.withColumns(
        {**text_cols, "violation_codes": codes.header_codes(col("violations"))}
    )


def _standardize_literal(records: DataFrame) -> DataFrame:
    normalized = records.withColumns(
        {**_normalized_text(), "header_codes": codes.header_codes(col("violations"))}
    )
    return normalized.withColumns(
        {
            "risk": map_values(col("risk"), rules.RISK_LEVELS, col("risk")),
            "inspection_type": text.replace_all(
                col("inspection_type"), rules.INSPECTION_TYPE_ALIASES
            ),
            "results": text.replace_all(col("results"), rules.RESULT_ALIASES),
            "violation_codes": codes.free_standing_codes(col("violations")),
        }
    )


def _standardize_strict(records: DataFrame) -> DataFrame:
    stripped = records.withColumns(
        {name: text.strict_form(col(name)) for name in schemas.TEXT_FIELDS}
    )
    return stripped.withColumns(
        {
            "risk": map_values(col("risk"), rules.RISK_LEVELS, col("risk")),
            "inspection_type": categories.classify_inspection_type(
                trim("inspection_type")
            ),
            "results": text.replace_all(trim("results"), {" ": "_"}),
            "violation_codes": coalesce(
                codes.free_standing_codes(col("violations")),
                codes.code_array_literal([]),
            ),
        }
    )


@dataclass(frozen=True)
class RuleSet:
    """Settings that vary between cleaning strategies."""

    tidy_text: Callable[[DataFrame], DataFrame]
    facility_keywords: text.KeywordRules = rules.FACILITY_KEYWORDS
    digits_only_zip: bool = False
    bounded_coordinates: bool = False
    tidy_city: Callable[[Column], Column] = categories.canonical_city

    def zip_code(self) -> Column:
        """Return the cleaned ZIP code, or null if it is too long."""
        raw_zip = col("zip")
        return pad_zip(
            regexp_replace(raw_zip, "[^0-9]", "")
            if self.digits_only_zip
            else text.trim(raw_zip)
        )


# Preserves punctuation, matches aliases regardless of punctuation, and parses codes from violation headers.
STANDARD = RuleSet(_standardize_default)

# Compatible with legacy loads: only matches aliases without punctuation and treats any standalone number as a
# code. Also adds `header_codes`, the codes that the standard rules extract.
LITERAL = RuleSet(_standardize_literal)

# Strips punctuation, maps inspection types to families, and applies stricter ZIP and coordinate rules.
STRICT = RuleSet(
    _standardize_strict,
    rules.STRICT_FACILITY_KEYWORDS,
    digits_only_zip=True,
    bounded_coordinates=True,
    tidy_city=lambda city: categories.normalize_city_strict(text.strict_form(city)),
)


def record_checks() -> dict[str, Column]:
    """Return the checks a record must pass before deduplication, keyed by rejection reason."""
    return {
        "missing_field": all_of(
            col(name).isNotNull()
            for name in schemas.RETAINED_FIELDS
            if name != "violations"
        ),
        "missing_violations": col("violations").isNotNull()
        | col("results").isin(*rules.PASSING_RESULTS),
    }


def value_checks(rule_set: RuleSet = STANDARD) -> dict[str, Column]:
    """Return the checks a record must pass after deduplication, keyed by rejection reason."""
    coordinate_checks = [is_plain_decimal(col(name)) for name in COORDINATE_LIMITS]
    if rule_set.bounded_coordinates:
        coordinate_checks += [
            F.abs(col(name).try_cast("double")) <= limit
            for name, limit in COORDINATE_LIMITS.items()
        ]
    return {
        "bad_id": col("inspection_id").rlike(r"\A[0-9]{7}\z"),
        "bad_zip": rule_set.zip_code().isNotNull(),
        "bad_coordinates": all_of(coordinate_checks),
    }


def _first_failed_check(checks: Mapping[str, Column]) -> Column:
    return first_match(
        ((~is_valid, reason) for reason, is_valid in checks.items()), "kept"
    )


def _deduplicate_and_validate(
    records: DataFrame,
    rule_set: RuleSet,
    batch_cols: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return one record per id with its `verdict` and the number of records dropped by each earlier rule."""
    checks = record_checks()
    verdict = col("verdict")
    is_eligible = verdict == "kept"
    deduplicated = last_per_key(
        records.withColumn("verdict", _first_failed_check(checks)),
        [*batch_cols, "inspection_id"],
        when(is_eligible, struct("inspection_date", "record_no")),
        *(count_if(verdict == reason).alias(reason) for reason in checks),
        greatest(count_if(is_eligible) - 1, lit(0)).alias("repeated_id"),
        *extra_aggs,
    )
    return deduplicated.withColumn(
        "verdict", when(is_eligible, _first_failed_check(value_checks(rule_set)))
    )


def _drop_counts() -> dict[str, Column]:
    """Return aggregates over the validated ids that count the rows dropped by each rule, in rule order."""
    record_counts = {
        reason: zero_if_null(F.sum(reason))
        for reason in (*record_checks(), "repeated_id")
    }
    return {
        **record_counts,
        **{reason: count_if(col("verdict") == reason) for reason in value_checks()},
    }


def with_violation_features(df: DataFrame) -> DataFrame:
    """Add `violation_count` and the 13 flags derived from `violation_codes`."""
    codes_col = col("violation_codes")
    return df.withColumns(
        {
            "violation_count": array_size(codes_col).cast("bigint"),
            **codes.violation_flags(codes_col),
        }
    )


def standardize_records(
    records: DataFrame, rule_set: RuleSet = STANDARD, source: DataFrame | None = None
) -> DataFrame:
    """Standardize valid records and add violation features. Extra columns are placed after the cleaned ones.

    Fuzzy matching runs once per distinct city. `source` is a cheaper table to scan that contains all of the records'
    cities; if provided, the city mapping is sized up front so that it can be broadcast.
    """
    cities = (records if source is None else source).select("city")
    city_mapping = cities.distinct().withColumn(
        "_tidy_city", rule_set.tidy_city(col("city"))
    )
    join_fn = join_lookup if source is None else join_measured
    typed = join_fn(records, city_mapping, ["city"], measure=cities).withColumns(
        {
            "zip": rule_set.zip_code(),
            "inspection_date": leading_date(col("inspection_date")),
            **{
                name: round_decimal_string(col(name), COORDINATE_PLACES)
                for name in COORDINATE_LIMITS
            },
        }
    )
    category = categories.facility_category(
        col("facility_type"), rule_set.facility_keywords
    )
    standardized = (
        rule_set.tidy_text(typed).drop("city").withColumnRenamed("_tidy_city", "city")
    )
    cleaned = with_violation_features(standardized).withColumn(
        "facility_category", category
    )
    return cleaned.select(
        *CLEANED_COLUMNS,
        *(name for name in cleaned.columns if name not in CLEANED_COLUMNS),
    )


def filter_valid_records(
    raw: DataFrame, extra_cols: Sequence[str] = (), rule_set: RuleSet = STANDARD
) -> DataFrame:
    """Return records that pass every check, with their `extra_cols`. Does not deduplicate; supports streaming."""
    schemas.require_columns(raw, schemas.SOURCE_FIELDS)
    is_valid = all_of([*record_checks().values(), *value_checks(rule_set).values()])
    return raw.select(*extra_cols, *schemas.RETAINED_FIELDS).filter(is_valid)


def clean_records(
    raw: DataFrame,
    rule_set: RuleSet = STANDARD,
    batch_cols: Sequence[str] = (),
    drops: Observation | None = None,
) -> DataFrame:
    """Return cleaned inspections, deduplicated by `batch_cols` and id, with their source `record_no`.

    Among an id's complete records, keep the one with the greatest date string, breaking ties by highest `record_no`.
    Once the result has been computed, `drops` holds the dropped row count per rule, without an extra scan.
    """
    schemas.require_columns(raw, ("record_no", *schemas.SOURCE_FIELDS))
    records = raw.select(*batch_cols, "record_no", *schemas.RETAINED_FIELDS)
    validated = _deduplicate_and_validate(records, rule_set, batch_cols)
    is_valid = col("verdict") == "kept"
    if drops is not None:
        counts = {**_drop_counts(), "kept": count_if(is_valid)}
        validated = validated.observe(
            drops, *(count.alias(name) for name, count in counts.items())
        )
    return standardize_records(
        validated.filter(is_valid).select(*records.columns), rule_set, records
    )


def cleaning_funnel(raw: DataFrame, rule_set: RuleSet = STANDARD) -> DataFrame:
    """Return the input, dropped and output row counts for each cleaning rule, in order."""
    schemas.require_columns(raw, ("record_no", *schemas.SOURCE_FIELDS))
    distinct = (
        raw.withColumn("violations", text.hash_if_long(col("violations")))
        .groupBy(*schemas.RETAINED_FIELDS)
        .agg(F.max("record_no").alias("record_no"), F.count("*").alias("copies"))
    )
    copies = col("copies")
    validated = _deduplicate_and_validate(
        distinct,
        rule_set,
        (),
        F.sum(copies).alias("received"),
        F.sum(copies - 1).alias("identical"),
    )
    counts = {"identical": zero_if_null(F.sum("identical")), **_drop_counts()}
    totals = validated.agg(
        zero_if_null(F.sum("received")).alias("received"),
        *(c.alias(name) for name, c in counts.items()),
    )

    steps, rows_in = [], col("received")
    for step, rule in enumerate(counts, start=1):
        rows_out = rows_in - col(rule)
        fields = {
            "step": step,
            "rule": rule,
            "rows_in": rows_in,
            "rows_dropped": col(rule),
            "rows_out": rows_out,
        }
        steps.append(
            struct(*(lit(value).alias(name) for name, value in fields.items()))
        )
        rows_in = rows_out
    return totals.select(inline(array(*steps)))


def compare_code_parsers(raw: DataFrame) -> DataFrame:
    """Clean inspections with the literal rules and flag rows where the header parser extracts different codes."""
    codes_differ = coalesce("violation_codes", codes.code_array_literal([])) != col(
        "header_codes"
    )
    output_cols = (
        "risk",
        "inspection_type",
        "results",
        "violation_codes",
        "violation_count",
        "header_codes",
    )
    return clean_records(raw, LITERAL).select(
        "inspection_id", *output_cols, codes_differ.alias("codes_differ")
    )
