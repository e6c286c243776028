"""Improve cluster utilization by running independent jobs concurrently and repartitioning small inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run ``steps`` concurrently and return their results in input order.

    Fitting a model runs a sequence of short jobs that leave executors idle in between; concurrent fits use
    that idle time. The steps inherit the caller's job group, so cancelling the group also cancels them.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def ensure_parallelism(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before work that costs far more than a shuffle.

    A DataFrame with enough files or partitions to use every core is returned unchanged. Streaming DataFrames
    are also returned unchanged, because each micro-batch is partitioned according to its own size.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        not df.isStreaming
        and len(df.inputFiles()) < num_cores
        and df.rdd.getNumPartitions() <= num_cores
    )
    return df.repartition(num_cores, partition_key) if needs_repartition else df
