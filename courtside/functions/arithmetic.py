"""Small numeric helpers for rates, indicators and totals."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding. Return null if either operand is null or the denominator is 0."""
    return F.try_divide(numerator, denominator)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to an inclusive range, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def lookup(
    mapping: dict[int, float] | dict[str, float], key: Column, default: float
) -> Column:
    """Look up a key in a small dict, falling back to ``default``. The optimizer constant-folds the map."""
    map_literal = F.from_json(F.lit(json.dumps(mapping)), "map<string, double>")
    return F.coalesce(F.try_element_at(map_literal, key.cast("string")), F.lit(default))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows that match the condition, or return 0 if none match."""
    return F.sum(F.when(condition, value).otherwise(0))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch (16 KB, standard error under 1%).

    Values are hashed first because the sketch supports few input types and ignores empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)
