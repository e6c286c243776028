"""Test on synthetic data that gradient boosting launches few tasks per round and still trains on every row."""

import pytest

from rankcast.operators import models
from tests.support import collect_sorted_rows
from tests.test_forests import started_jobs

FEATURES = ["signal", "noise"]
PARTITIONS = 40


@pytest.fixture(scope="module")
def scattered(spark):
    df = spark.range(3000, numPartitions=PARTITIONS)
    return df.selectExpr(
        "id",
        "id % 90 AS signal",
        "pmod(xxhash64(id), 50) AS noise",
        "int(id % 90 >= 60 OR id % 7 = 0) AS label",
    )


def test_extra_round_launches_fewer_tasks_than_input_partitions(spark, scattered):
    def count_tasks(rounds):
        with started_jobs(spark) as job_ids:
            assert (
                models.fit_boosted_trees(
                    scattered, FEATURES, "label", rounds
                ).model.getNumTrees
                == rounds
            )
        tracker = spark.sparkContext.statusTracker()
        return sum(
            tracker.getStageInfo(stage_id).numTasks
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )

    assert 0 < count_tasks(rounds=3) - count_tasks(rounds=2) < PARTITIONS


def test_repartitioned_fit_matches_mllib_fit_on_original_partitions(scattered):
    boosted = models.fit_boosted_trees(scattered, FEATURES, "label", rounds=3)
    examples_df = models._to_mllib_examples(scattered, FEATURES, "label", 2)
    reference_model = models.GBTClassifier(
        **models._COLUMNS, maxIter=3, maxDepth=3, stepSize=0.1, seed=42
    ).fit(examples_df)
    assert boosted.model.evaluateEachIteration(examples_df) == pytest.approx(
        reference_model.evaluateEachIteration(examples_df)
    )


def test_repartition_preserves_rows_and_order_and_scales_with_row_count(
    scattered, monkeypatch
):
    assert models._repartition_for_boosting(scattered).rdd.getNumPartitions() == 4
    monkeypatch.setattr(models, "_MOST_ROWS_PER_TASK", 400)
    repartitioned_df = models._repartition_for_boosting(scattered)
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(scattered)
    ids_by_partition = [
        [row.id for row in partition]
        for partition in repartitioned_df.rdd.glom().collect()
    ]
    assert [len(ids) for ids in ids_by_partition] == [375] * 8
    assert all(ids == sorted(ids) for ids in ids_by_partition)


def test_skips_repartition_when_input_has_few_partitions(scattered):
    coalesced_df = scattered.coalesce(4)
    assert models._repartition_for_boosting(coalesced_df) is coalesced_df
