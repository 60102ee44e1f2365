"""Helpers for building conditional expressions and literals."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, from_json, lit, transform, when
from pyspark.sql.types import DataType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs, falling back to `default`."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def map_values(key: Column, mapping: Mapping[str, str], default: Column) -> Column:
    """Look up `key` in `mapping`, falling back to `default`."""
    return first_match(((key == old, new) for old, new in mapping.items()), default)


def collection_literal(value: list | dict, data_type: str | DataType) -> Column:
    """Encode a list or dict as a single literal, keeping the query plan small regardless of entry count."""
    return from_json(lit(json.dumps(value, default=str)), data_type)


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `expr`, evaluating `expr` only once even if `func` references it repeatedly."""
    return transform(array(expr), func)[0]


def to_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)
