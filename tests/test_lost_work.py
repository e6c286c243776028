"""Jobs give the same rows when shuffle output and cached blocks vanish, as they do with a lost executor."""

import threading
from contextlib import contextmanager

import pytest

from rankcast.plans import categories, logged_runs
from tests.support import assert_same_rows

# Spark aborts a stage after four failed attempts.
NUM_INJECTED_FAILURES = 3


@contextmanager
def losing_work(spark, every_seconds):
    sc = spark.sparkContext
    stop_event = threading.Event()
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()

    def inject_failures():
        for _ in range(NUM_INJECTED_FAILURES):
            if stop_event.wait(every_seconds):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(sc._jsc.getPersistentRDDs().keys()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    ("job", "every_seconds"),
    [(logged_runs.rank_scored_cases, 0.2), (categories.encode_text_columns, 1)],
)
def test_output_is_unchanged_after_executor_loss(
    spark, small_data, no_broadcast, job, every_seconds
):
    expected = job(spark, small_data).collect()
    with losing_work(spark, every_seconds):
        assert_same_rows(job(spark, small_data).collect(), expected)
