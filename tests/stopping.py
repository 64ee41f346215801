"""Fault injection helpers that simulate job crashes and executor loss."""

from itertools import count
from unittest import mock


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def crash_after(target, attribute: str, calls: int):
    """Patch `attribute` on `target` to raise `SimulatedCrash` as soon as `calls` calls complete."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        call_number = next(call_counter)
        result = original(*args, **kwargs) if call_number <= calls else None
        if call_number >= calls:
            raise SimulatedCrash
        return result

    return mock.patch.object(target, attribute, wrapper)


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
