"""Memoization for column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Expression = TypeVar("Expression")


def built_once(
    build: Callable[Arguments, Expression],
) -> Callable[Arguments, Expression]:
    """Memoize a column expression builder per Spark application. Arguments must be hashable.

    Each column operation makes several JVM calls. For the cleaning and classification rules this adds up to
    almost a second of overhead, which would otherwise be incurred by every query and streaming micro-batch.
    """

    @lru_cache
    def build_cached(_context: SparkContext, *args, **kwargs) -> Expression:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Expression:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
