"""Numeric column helpers with explicit null handling."""

import json
import math
import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_finite(columns: Iterable[str]) -> Column:
    return all_of(map(is_finite, columns))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def sum_columns(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms, F.lit(0))


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum a group, returning 0 if it has no non-null values."""
    return zero_if_null(F.sum(value))


def sum_money(value: Column | str) -> Column:
    """Sum monetary amounts exactly, keeping the same decimal type across repeated aggregations."""
    return total(value).cast("decimal(28,4)")


def exact_mean(value: Column | str) -> Column:
    """Compute the mean from an exact sum. ``avg`` would round a decimal mean to eight places."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def array_literal(values: Sequence, element_type: str = "double") -> Column:
    """Build an array literal from one JSON string. ``lit`` would make a JVM call per element."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def lookup_by_index(values: Sequence[float], index: Column) -> Column:
    """Return the value at a zero-based index, or null if the index is null or out of range."""
    return F.get(array_literal(values), index)


def matches_group(group_cols: Sequence[str], group_key: tuple) -> Column:
    """Check whether a row's ``group_cols`` match ``group_key``, using null-safe equality."""
    return all_of(
        F.col(name).eqNullSafe(value)
        for name, value in zip(group_cols, group_key, strict=True)
    )


def lookup_by_group(
    group_cols: Sequence[str], values_by_group: Mapping[tuple, object]
) -> Column:
    """Look up each group's value in a small mapping without a join. Unmapped groups get null."""
    case_expr = F.when(F.lit(False), None)
    for group_key, value in values_by_group.items():
        case_expr = case_expr.when(matches_group(group_cols, group_key), F.lit(value))
    return case_expr
