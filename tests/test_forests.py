"""Test deep forests on synthetic data: splits against exhaustive search, Spark job counts and memory use."""

import uuid
from contextlib import contextmanager
from functools import partial

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, length

from rankcast.errors import InputError
from rankcast.functions.trees import Growth
from rankcast.operators import forests, models
from rankcast.operators.scoring import Scorer
from rankcast.schema import PRE_SHOW_FEATURES
from rankcast.sources.tables import read_table
from tests.support import collect_sorted_rows

FEATURES = ["age", "energy", "happiness", "bpm"]
SMALL_LEARNERS = {
    "forest": partial(models.fit_forest, trees=5),
    "boosted": partial(models.fit_boosted_trees, rounds=2),
}


@pytest.fixture(scope="module")
def noisy_songs(spark):
    """Return synthetic songs whose final place is independent of their features, so fully grown trees are large."""
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), 100) AS {name}" for name in PRE_SHOW_FEATURES
    )
    songs = spark.range(3000).selectExpr(
        "id AS entry_id",
        "2000 + id % 10 AS year",
        "concat('Land ', id % 7) AS country",
        "1 + pmod(xxhash64(id), 25) AS final_place",
        "id AS final_total_points",
        *feature_exprs,
    )
    return models.repartition_examples(
        songs.selectExpr("*", "int(final_place <= 10) AS label"), "entry_id"
    )


@pytest.fixture(scope="module")
def noisy_data(noisy_songs, tmp_path_factory):
    """Write ``noisy_songs`` as the ``entries`` and ``candidates`` tables and return their directory."""
    folder = tmp_path_factory.mktemp("noisy")
    songs = noisy_songs.drop("label")
    songs.selectExpr("*", "concat('Style ', entry_id % 40) AS style").write.parquet(
        f"{folder}/entries.parquet"
    )
    songs.withColumnRenamed("entry_id", "candidate_id").drop(
        "final_place"
    ).write.parquet(f"{folder}/candidates.parquet")
    return str(folder)


@pytest.fixture
def no_deep_trees_on_the_driver(monkeypatch):
    """Fail if a deep forest is fitted with MLlib, which builds every node on the driver."""
    original_fit = models.RandomForestClassifier.fit

    def fit_with_depth_check(estimator, df):
        assert estimator.getMaxDepth() <= 10
        return original_fit(estimator, df)

    monkeypatch.setattr(models.RandomForestClassifier, "fit", fit_with_depth_check)


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def weighted_gini_impurity(rows):
    weights = np.bincount(rows[:, -2], rows[:, -1])
    return weights.sum() - (weights**2).sum() / weights.sum() if len(rows) else 0


@pytest.mark.parametrize(("classes", "max_depth"), [(2, 30), (7, 30), (3, 4)])
def test_splits_maximize_gain_and_leaves_predict_class_proportions(classes, max_depth):
    builder = Growth([np.arange(5.0)] * 5, classes, max_depth)
    rng = np.random.default_rng(1)
    labelled = np.column_stack(
        [rng.integers(6, size=(700, 5)), rng.integers(classes, size=700)]
    )
    sample = builder.bootstrap(42, np.arange(700), labelled.astype(builder.cell_type))
    tree = builder.assemble(*builder.branch(42, 1, sample))

    def gini_gain(rows, feature, threshold):
        above = rows[:, feature] > threshold
        return (
            weighted_gini_impurity(rows)
            - weighted_gini_impurity(rows[above])
            - weighted_gini_impurity(rows[~above])
        )

    stack = [(1, 0, sample)]
    while stack:
        node_id, index, rows = stack.pop()
        candidate_features = builder._offered(42, np.array([node_id]))[0]
        best_gain = max(
            gini_gain(rows, feature, threshold)
            for feature in candidate_features
            for threshold in range(6)
        )
        if tree.left[index] == index:
            assert best_gain < 1e-9 or node_id.bit_length() - 1 == max_depth
            proportions = (
                np.bincount(rows[:, -2], rows[:, -1], classes) / rows[:, -1].sum()
            )
            assert np.allclose(tree.vote(rows), proportions)
        else:
            assert gini_gain(
                rows, tree.feature[index], tree.cut[index]
            ) == pytest.approx(best_gain)
            above = rows[:, tree.feature[index]] > tree.cut[index]
            stack += [
                (2 * node_id, tree.left[index], rows[~above]),
                (2 * node_id + 1, tree.left[index] + 1, rows[above]),
            ]


@pytest.mark.parametrize("max_depth", [1, 30])
def test_trees_are_identical_when_nodes_exceed_task_row_limit(noisy_songs, max_depth):
    label_expr = (
        "double(if(age < 40, 2, if(entry_id % 9 = 0, label, int(energy < 50))))"
    )
    examples = noisy_songs.selectExpr(
        "array(double(age), double(energy)) AS values", f"{label_expr} AS label"
    )
    single_task, distributed = (
        forests.train_forest(examples, 3, [1, 2], max_depth, 32, limit).trees
        for limit in (5000, 1000)
    )
    for expected, actual in zip(single_task, distributed, strict=True):
        assert all(np.array_equal(*pair) for pair in zip(expected, actual))


def test_job_count_does_not_grow_with_tree_depth(spark, noisy_songs):
    with started_jobs(spark) as job_ids:
        forest = models.fit_forest(noisy_songs, FEATURES, "label", trees=4)
    assert len(job_ids) < 15 < min(tree.depth for tree in forest.model.trees)


def test_trees_with_empty_bootstrap_sample_still_predict(noisy_songs):
    forest = models.fit_forest(
        noisy_songs.filter("label = 1").limit(1), FEATURES, "label", trees=20
    )
    assert collect_sorted_rows(
        models.predict_probability(forest, noisy_songs).select("probability").distinct()
    ) == [(1,)]


@pytest.mark.parametrize(
    ("columns", "message"),
    [
        (["age", "label + 1 AS label"], "labels"),
        (["nullif(age, 5) AS age", "label"], "gaps"),
    ],
)
def test_rejects_invalid_labels_and_null_features(noisy_songs, columns, message):
    with pytest.raises(InputError, match=message):
        models.fit_forest(noisy_songs.selectExpr(*columns), ["age"], "label", trees=2)


def test_deep_subforests_match_full_forest_predictions(noisy_songs):
    songs = noisy_songs.selectExpr("entry_id", *FEATURES, "entry_id % 40 AS label")
    full_forest_df, subforests_df = (
        models.classify_with_large_forest(
            songs, songs, FEATURES, "label", 40, trees=3, model_bytes=model_bytes
        )
        for model_bytes in (2**29, 150_000)
    )
    expected = models.predict_class(
        models.fit_multiclass_forest(songs, FEATURES, "label", 40, trees=3), songs
    )
    for actual in (full_forest_df, subforests_df):
        assert np.allclose(
            *(
                df.orderBy("entry_id").select("probabilities").collect()
                for df in (actual, expected)
            )
        )


def test_balanced_forest_batch_scoring_matches_mllib_exactly(noisy_songs, monkeypatch):
    mllib_models = []
    original_fit = models.RandomForestClassifier.fit

    def spy_fit(estimator, df):
        mllib_models.append(original_fit(estimator, df))
        return mllib_models[0]

    monkeypatch.setattr(models.RandomForestClassifier, "fit", spy_fit)
    forest = models.fit_balanced_forest(noisy_songs, FEATURES, "label", trees=6)
    assert isinstance(forest.model, forests.Forest)
    assert forest.model.importances == pytest.approx(
        mllib_models[0].featureImportances.toArray(), abs=1e-12
    )
    boundary_cases_df = noisy_songs.selectExpr(
        *(f"{name} + entry_id % 2 / 2 AS {name}" for name in FEATURES)
    )
    scored = models.predict_probabilities(forest, boundary_cases_df)
    comparison_df = mllib_models[0].transform(
        scored.withColumn(
            mllib_models[0].getFeaturesCol(), array_to_vector(array(*FEATURES))
        )
    )
    assert all(
        row.probabilities == row.probability.toArray().tolist()
        for row in comparison_df.collect()
    )


def test_coalescing_small_batches_preserves_per_row_predictions(
    spark, noisy_songs, settings
):
    assert [
        len(batch) for batch in forests._coalesce_batches(iter(np.ones((7, 2, 4))), 5)
    ] == [6, 6, 2]
    forest = models.fit_forest(noisy_songs, FEATURES, "label", trees=2)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "700"})
    unseen_df = spark.range(30_000, numPartitions=1).selectExpr(
        *(f"xxhash64(id, '{x}') % 110 AS {x}" for x in FEATURES)
    )
    scored = np.array(models.predict_probability(forest, unseen_df).collect())

    def predict_row(tree, bins):
        index = 0
        while tree.left[index] != index:
            index = tree.left[index] + (bins[tree.feature[index]] > tree.cut[index])
        return tree.shares[tree.outcome[index], 1]

    binned = forest.model.growth.binned(scored[:, :-1])
    expected = [
        sum(predict_row(tree, bins) for tree in forest.model.trees) / 2
        for bins in binned
    ]
    assert np.allclose(scored[:, -1], expected, rtol=0, atol=1e-15)


@pytest.mark.parametrize("bins", [2, 255, 256, 70_000])
def test_trees_separate_last_bin_for_any_bin_count(bins):
    builder = Growth([np.arange(bins - 1.0)], 2, 30)
    rows = np.array([(0, 0, 1), (bins - 2, 0, 1), (bins - 1, 1, 1)], builder.cell_type)
    assert builder.assemble(*builder.branch(42, 1, rows)).vote(rows[:, :1])[
        :, 1
    ].tolist() == [0, 0, 1]


def test_trees_in_same_task_share_one_copy_of_training_data(
    spark, noisy_songs, monkeypatch
):
    mapped_dfs = []
    original_map_in_arrow = type(noisy_songs).mapInArrow

    def spy_map_in_arrow(df, *args):
        mapped_dfs.append(original_map_in_arrow(df, *args))
        return mapped_dfs[-1]

    monkeypatch.setattr(type(noisy_songs), "mapInArrow", spy_map_in_arrow)
    cores = spark.sparkContext.defaultParallelism
    forest = models.fit_forest(noisy_songs, FEATURES, "label", trees=5 * cores)
    assert forest.model.table.select("archive").distinct().count() == 5 * cores
    assert mapped_dfs[0].agg(F.sum(length("rows"))).first()[0] == cores * 3000 * (
        len(FEATURES) + 1
    )
