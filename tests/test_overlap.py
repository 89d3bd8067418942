"""Tests for running independent Spark jobs concurrently."""

from functools import partial
from threading import Barrier

from courtside.scaling.overlap import run_concurrently


def test_concurrent_steps_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = Barrier(3, timeout=30)

    def run_step(step_id):
        sc.setLocalProperty("step", str(step_id))
        start_barrier.wait()
        return (
            sc.getLocalProperty("caller"),
            sc.getLocalProperty("step"),
            spark.range(step_id).count(),
        )

    sc.setLocalProperty("caller", "nightly")
    try:
        results = run_concurrently(
            spark, [partial(run_step, step_id) for step_id in range(3)]
        )
    finally:
        sc.setLocalProperty("caller", None)
    assert results == [("nightly", str(step_id), step_id) for step_id in range(3)]
    assert sc.getLocalProperty("step") is None
