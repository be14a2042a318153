"""Test concurrent execution of pipeline steps."""

from functools import partial
from threading import Barrier

from playlog.execution import run_concurrently


def test_concurrent_steps_inherit_isolated_local_properties(spark):
    def run_step(name):
        inherited = sc.getLocalProperty("step")
        barrier.wait()
        sc.setLocalProperty("step", name)
        barrier.wait()
        return inherited, sc.getLocalProperty("step")

    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)
    sc.setLocalProperty("step", "caller")
    try:
        results = run_concurrently(
            spark, partial(run_step, "first"), partial(run_step, "second")
        )
        assert results == [("caller", "first"), ("caller", "second")]
        assert sc.getLocalProperty("step") == "caller"
    finally:
        sc.setLocalProperty("step", None)
