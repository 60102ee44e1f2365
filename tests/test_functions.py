"""Test column expressions against known examples and pure Python references. Malformed inputs are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from difflib import SequenceMatcher
from random import Random

import pytest
from pyspark.sql.functions import col, lit, struct

from platewatch.functions import (
    addresses,
    categories,
    codes,
    dates,
    documents,
    numbers,
    scores,
    similarity,
    text,
)
from tests.made_up import NAN, NO_BREAK_SPACE, WIDE_SPACE
from tests.support import make_df

VIOLATIONS_TEXT = "37. food at 41 f 3 3 x | 47. y 9"
FULL_ADDRESS = "11601 W Main St, Town, IL 60666"

TEXT_EXAMPLES = {
    text.normalize: {
        "A-B/C-": "a b c ",
        f"\t{NO_BREAK_SPACE}É, x\ny{WIDE_SPACE}": "é, x y",
        "": "",
        None: None,
    },
    text.strict_form: {
        " Pass w/  Conditions ": "pass w conditions",
        "a_1 ½ !": "a_1 ",
        "CAFÉ 麺屋": "café 麺屋",
    },
    text.match_key: {"( Risk 1 ) High .": "risk 1 high"},
    codes.header_codes: {
        VIOLATIONS_TEXT: [37, 47],
        " 3 |3.|x 4.|5 y|1234567890.": [3, 3],
        "": [],
        None: [],
    },
    codes.free_standing_codes: {
        VIOLATIONS_TEXT: [41, 3, 3],
        "1 22 333 4": [1, 22],
        None: None,
    },
    categories.canonical_city: {
        **dict.fromkeys(
            ["cchicago", "chcago", "CHICAGOO", "chciago", "312chicago", "Chicago-"],
            "chicago",
        ),
        **{
            name: name
            for name in [
                "cicero",
                "east chicago",
                "chicago heights",
                "chicagochicago",
                "",
                None,
            ]
        },
        "berwin": "berwyn",
    },
    categories.facility_category: {
        "bar": "restaurant",
        "tavern": "bar",
        "juice bar": "condiments",
        "steak house": "coffee",
        "children's services facility": "child_services",
        "": "unknown",
    },
    addresses.pad_zip: {
        "606": "00606",
        "": "00000",
        "abcde": "abcde",
        "60614-1234": None,
    },
    addresses.address_street: {
        FULL_ADDRESS: "11601 W Main St",
        "1 Main St, Town": None,
        "a\nb,,": "a\nb",
    },
    addresses.address_zip: {
        FULL_ADDRESS: "60666",
        "1 St, IL 60666": None,
        "1 St, A, x12345 123456": None,
    },
    dates.leading_date: {
        "2024-02-29T00": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "0000-01-01": None,
    },
    numbers.plain_decimal: {
        "-1.50": -1.5,
        "+7": 7.0,
        **dict.fromkeys(["NaN", "1.5d", " 1", "1\n", "1e3", ".5", "٣"]),
    },
    documents.is_json_object: {
        **dict.fromkeys(["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}'], True),
        **dict.fromkeys([None, "", "null", "[{}]", "{} x", "{},{}", "{}]"], False),
        **dict.fromkeys(["{'a': 1}", '{"a": NaN}', '{"a": 1,}', '{"a": "cut'], False),
    },
    documents.count_json_objects: {
        '[{"a": "{"}, {}]': 2,
        " [ ] ": 0,
        **dict.fromkeys(
            [
                "{}",
                "[{}, 1]",
                '[{}, "{}"]',
                "[null]",
                "[[]]",
                "[{}",
                "[{}]]",
                "",
                "null",
                None,
            ]
        ),
    },
    documents.parse_string_list: {
        """[ 'a, b', "it's" ]""": ["a, b", "it's"],
        **{
            value: []
            for value in [
                None,
                "",
                "[]",
                "bar",
                "['a', 1]",
                "['a'",
                "['a'] x",
                "['a' 'b']",
            ]
        },
    },
}


def apply(spark, function, values, data_type="string") -> dict:
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", function(col("value"))).collect())


def random_words(count: int) -> set[str]:
    rng = Random(3)
    return {
        "".join(rng.choices("chicagoberwyn😀 ", k=rng.randrange(14)))
        for _ in range(count)
    } | {"chicago" * 40}


@pytest.mark.parametrize(
    "function", TEXT_EXAMPLES, ids=lambda function: function.__name__
)
def test_text_functions_return_expected_values(spark, function):
    assert apply(spark, function, TEXT_EXAMPLES[function]) == TEXT_EXAMPLES[function]


def test_header_codes_extracts_all_codes_from_long_text(spark):
    violations_text = " | ".join(
        f"{code}. RULE - Comments: {'word ' * 2000}" for code in range(1, 64)
    )
    assert apply(spark, codes.header_codes, [violations_text]) == {
        violations_text: list(range(1, 64))
    }


def test_address_zip_matches_house_number_when_enabled(spark):
    assert apply(
        spark, lambda value: addresses.address_zip(value, True), [FULL_ADDRESS]
    ) == {FULL_ADDRESS: "11601"}


@pytest.mark.parametrize("word", ["chicago", "berwyn", "cocoa coco"])
def test_closest_word_similarity_matches_difflib(spark, word):
    actual = apply(
        spark,
        lambda value: similarity.find_closest_word(value, [word])["similarity"],
        random_words(3000),
    )
    assert actual == {
        value: SequenceMatcher(None, word, value, autojunk=False).ratio()
        for value in actual
    }


def test_lcs_similarity_matches_dynamic_programming_reference(spark):
    def compute_expected(value: str, word: str = "chicago") -> float:
        prev_row = [0] * (len(word) + 1)
        for value_char in value:
            row = [0]
            for i, word_char in enumerate(word):
                row.append(
                    prev_row[i] + 1
                    if value_char == word_char
                    else max(prev_row[i + 1], row[i])
                )
            prev_row = row
        return 2 * prev_row[-1] / (len(word) + len(value))

    actual = apply(
        spark,
        lambda value: similarity.lcs_similarity(value, "chicago"),
        random_words(2000),
    )
    assert actual == {value: compute_expected(value) for value in actual}


def test_rounded_ratio_matches_exact_half_up_rounding(spark):
    actual = apply(
        spark,
        lambda n: numbers.rounded_ratio(n, lit(200), 2),
        [*range(-60, 260), 10**15 + 1],
        "bigint",
    )
    assert actual == {
        n: float((Decimal(n) / 200).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for n in actual
    }


def test_missing_and_infinite_features_become_zero(spark):
    actual = apply(
        spark,
        numbers.finite_or_zero,
        [None, NAN, float("inf"), float("-inf"), -2.5],
        "double",
    )
    assert sorted(actual.values()) == [-2.5, 0, 0, 0, 0]


def test_price_and_popularity_buckets(spark):
    prices = {-1: "low", 1: "low", 2: "medium", 3: "high", None: "unknown"}
    ratings = {
        50: "low_popularity",
        51: "medium_popularity",
        201: "high_popularity",
        None: "unknown",
    }
    assert apply(spark, categories.price_category, prices, "int") == prices
    assert apply(spark, categories.popularity_category, ratings, "int") == ratings


def test_recommend_outcome_at_threshold_boundaries(spark):
    cases = [
        (0.249, 0.9, "pass"),
        (0.25, 0.5, "confident_fail"),
        *((0.25, p, "conditional_pass") for p in (0.49, NAN)),
    ]
    df = make_df(spark, "score double, second double, expected string", cases)
    assert df.filter(
        scores.recommend_outcome(col("score"), col("second")) == col("expected")
    ).count() == len(cases)


def test_risk_zone_is_assigned_before_rounding(spark):
    actual = apply(
        spark,
        lambda value: struct(*scores.risk_columns(value).values()),
        [0.75, 0.749, None],
        "double",
    )
    assert actual == {
        0.75: (0.75, "high", "Scored"),
        0.749: (0.75, "medium", "Scored"),
        None: (None, "Not Enough History to Score", "Not enough history"),
    }
