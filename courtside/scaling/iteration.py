"""Utilities for iterative algorithms that scan the same table until a result vector converges."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtside.scaling.scratch import Workspace, materialize

# Row limit for broadcasting a vector with one key and one number per row (about 50 MB).
MAX_BROADCAST_ROWS = 1_000_000


class NotConverged(RuntimeError):
    """Raised when an algorithm reaches its iteration limit without converging."""


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Persist the tables for the duration of a ``with`` block and unpersist them on exit."""
    for table in tables:
        table.persist()
    try:
        yield
    finally:
        for table in tables:
            table.unpersist()


def broadcast_if_short(vector: DataFrame, length: int) -> DataFrame:
    """Broadcast the vector if its row count, ``length``, is within the limit, to avoid shuffling the large side."""
    return F.broadcast(vector) if length <= MAX_BROADCAST_ROWS else vector


def checkpoint_with_metrics(
    steps: Workspace, state: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Checkpoint the iteration state to shared storage, computing named SQL aggregates in the same pass."""
    observation = Observation()
    return (
        steps.save(state.observe(observation, *map(F.expr, metric_exprs))),
        observation.get,
    )


def add_terms(
    state: DataFrame, keys: Sequence[str], terms: DataFrame, name: str
) -> DataFrame:
    """Add the per-key sum of ``term`` (0 if none) to a numeric state as column ``name``, using a single shuffle."""
    combined = state.withColumn("term", F.lit(0.0)).unionByName(
        terms, allowMissingColumns=True
    )
    passthrough_aggs = [
        F.expr(f"max({column}) AS {column}")
        for column in state.columns
        if column not in (*keys, name)
    ]
    return combined.groupBy(*keys).agg(*passthrough_aggs, F.sum("term").alias(name))


def solve_linear_system(
    system: DataFrame,
    keys: Sequence[str],
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-9,
    max_steps: int = 10_000,
) -> DataFrame:
    """Solve ``A x = target`` for a symmetric positive definite ``A`` without materializing the matrix.

    ``system`` must be materialized, with one row per unknown: the keys, ``target`` and ``diagonal``, which only needs
    to approximate the diagonal of ``A``. ``matvec`` takes a vector (the keys and ``value``) and returns rows of the
    keys and a ``term`` that sum to the matrix-vector product. Returns ``system`` with a ``solution`` column.

    Uses the Chronopoulos and Gear (1989) variant of the preconditioned conjugate gradient method, which needs
    one pass per iteration. It stops once the relative residual is at most ``tolerance``.
    """
    zero = F.lit(0.0)
    state = system.withColumns(
        {
            "solution": zero,
            "residual": F.col("target"),
            "direction": zero,
            "image": zero,
        }
    )
    errors, step_size = [], 1.0
    with Workspace(system.sparkSession, keep=1) as workspace:
        for _ in range(max_steps):
            state, metrics = checkpoint_with_metrics(
                workspace,
                add_terms(
                    state,
                    keys,
                    matvec(state.selectExpr(*keys, "residual / diagonal AS value")),
                    "product",
                ),
                "sum(residual / diagonal * residual) AS error",
                "sum(residual / diagonal * product) AS curvature",
            )
            errors.append(metrics["error"] or 0.0)
            if errors[-1] <= tolerance**2 * errors[0]:
                return materialize(state.select(*system.columns, "solution"))
            beta = errors[-1] / errors[-2] if len(errors) > 1 else 0.0
            step_size = errors[-1] / (
                metrics["curvature"] - beta * errors[-1] / step_size
            )
            direction_expr = f"(residual / diagonal + {beta}D * direction)"
            direction_product_expr = f"(product + {beta}D * image)"
            state = state.selectExpr(
                *system.columns,
                f"solution + {step_size}D * {direction_expr} AS solution",
                f"residual - {step_size}D * {direction_product_expr} AS residual",
                f"{direction_expr} AS direction",
                f"{direction_product_expr} AS image",
            )
    raise NotConverged(f"no solution within {max_steps} steps")
