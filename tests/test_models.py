"""Test model training, scoring and persistence on small synthetic tables."""

from functools import partial

import pytest

from rankcast.errors import InputError, NotFittedError
from rankcast.operators import models
from rankcast.operators.labels import label_top_n
from rankcast.operators.scoring import Scorer, sample_training_rows
from rankcast.sources.tables import read_table
from tests.support import collect_as_dict, collect_sorted_rows

FEATURE_COLUMNS = ["signal", "noise"]
SMALL_FOREST_TRAINERS = {"forest": partial(models.fit_forest, trees=8, max_depth=4)}
SMALL_BOOSTED_TRAINERS = {"boosted": partial(models.fit_boosted_trees, rounds=4)}


@pytest.fixture(scope="module")
def examples(spark):
    df = spark.range(600).selectExpr(
        "id",
        "id % 30 AS signal",
        "pmod(xxhash64(id), 50) AS noise",
        "int(id % 30 >= 24) AS label",
    )
    return models.repartition_examples(df, "id")


@pytest.mark.parametrize(
    "learner",
    [
        *SMALL_FOREST_TRAINERS.values(),
        *SMALL_BOOSTED_TRAINERS.values(),
        partial(models.fit_balanced_forest, trees=8),
    ],
)
def test_models_learn_synthetic_signal(spark, examples, learner):
    classifier = learner(examples, FEATURE_COLUMNS, "label")
    scored = models.predict_class(
        classifier, models.predict_probability(classifier, examples)
    )
    assert scored.columns == [
        *examples.columns,
        "probability",
        "probabilities",
        "class_code",
        "confidence",
    ]
    assert (
        scored.filter(
            "class_code = label AND class_code = int(probability > 0.5)"
        ).count()
        == 600
    )
    importances = models.get_feature_importances(spark, classifier)
    assert collect_as_dict(importances, "rank", "feature") == {1: "signal", 2: "noise"}
    assert sum(row.importance for row in importances.collect()) == pytest.approx(1)


def test_forest_trees_are_fully_grown_by_default(examples):
    noisy_df = examples.selectExpr(
        "id", *FEATURE_COLUMNS, "int(pmod(xxhash64(id, 1), 2)) AS label"
    )
    assert (
        max(
            tree.depth
            for tree in models.fit_forest(
                noisy_df, FEATURE_COLUMNS, "label", trees=2
            ).model.trees
        )
        > 10
    )


@pytest.mark.parametrize("model_bytes", [1, 2**29])
def test_forest_trained_as_subforests_counts_each_tree_once(examples, model_bytes):
    labelled = examples.selectExpr("id", *FEATURE_COLUMNS, "signal DIV 10 AS label")
    predictions = models.classify_with_large_forest(
        labelled.filter("id < 450"),
        labelled,
        FEATURE_COLUMNS,
        "label",
        4,
        trees=11,
        max_depth=5,
        model_bytes=model_bytes,
    )
    assert predictions.columns == [
        *labelled.columns,
        "probabilities",
        "class_code",
        "confidence",
    ]
    rows = predictions.collect()
    assert sorted(row.id for row in rows) == list(range(600))
    assert all(
        row.probabilities[3:] == [0] and sum(row.probabilities) == pytest.approx(1)
        for row in rows
    )
    assert sum(row.class_code == row.label for row in rows if row.id >= 450) >= 145


def test_each_subforest_is_fitted_on_all_partitions(examples, monkeypatch):
    partition_counts = []
    original_fit = models.RandomForestClassifier.fit

    def spy_fit(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(models.RandomForestClassifier, "fit", spy_fit)
    models.classify_with_large_forest(
        examples.repartition(8),
        examples,
        FEATURE_COLUMNS,
        "label",
        2,
        trees=3,
        max_depth=2,
    )
    assert partition_counts == [8, 8, 8]


def test_training_uses_bounded_sample_and_imputation_uses_all_rows(examples):
    assert sample_training_rows(examples, "id", "label", 600) is examples
    training_dfs = []
    scorer = Scorer(
        FEATURE_COLUMNS,
        {"spy": lambda df, *_: training_dfs.append(df)},
        max_training_rows=100,
    )
    assert scorer.fit(examples, key="id").fills.values["signal"] == pytest.approx(14.5)
    assert collect_sorted_rows(training_dfs[0].groupBy("label").count()) == [
        (0, 80),
        (1, 20),
    ]


def test_class_missing_from_training_data_has_zero_probability(examples):
    forest = models.fit_forest(
        examples.filter("label = 0"), FEATURE_COLUMNS, "label", trees=3
    )
    assert collect_sorted_rows(
        models.predict_probability(forest, examples).select("probability").distinct()
    ) == [(0,)]


@pytest.mark.parametrize("classes", [1, 120])
def test_forests_support_any_number_of_classes(examples, classes):
    labelled = examples.selectExpr(*FEATURE_COLUMNS, f"id % {classes} AS label")
    forest = models.fit_multiclass_forest(
        labelled, FEATURE_COLUMNS, "label", classes, trees=3, max_depth=3
    )
    for row in models.predict_probabilities(forest, labelled).collect():
        assert (len(row.probabilities), sum(row.probabilities)) == (
            classes,
            pytest.approx(1),
        )


def test_model_is_independent_of_row_order_and_partitioning(examples):
    reshuffled = models.repartition_examples(
        examples.orderBy("noise").repartition(7), "id"
    )
    original_scorer, reshuffled_scorer = (
        Scorer(FEATURE_COLUMNS, SMALL_FOREST_TRAINERS).fit(
            df.selectExpr(*FEATURE_COLUMNS, "noise % 2 AS label")
        )
        for df in (examples, reshuffled)
    )
    assert collect_sorted_rows(original_scorer.score(examples)) == collect_sorted_rows(
        reshuffled_scorer.score(examples)
    )


def test_last_round_loss_equals_final_model_log_loss(examples):
    noisy_df = examples.selectExpr(
        *FEATURE_COLUMNS, "int(label = 1 OR id % 7 = 0) AS label"
    )
    boosted = models.fit_boosted_trees(noisy_df, FEATURE_COLUMNS, "label", rounds=4)
    scored = models.predict_probability(boosted, noisy_df)
    expected = scored.selectExpr(
        "-avg(ln(if(label = 1, probability, 1 - probability)))"
    ).first()[0]
    assert models.compute_loss_by_round(boosted, noisy_df, "label")[3:] == [
        pytest.approx(expected)
    ]


def test_reloaded_scorer_reproduces_scores_and_imputes_missing_features(
    spark, examples, tmp_path
):
    scorer = Scorer(
        FEATURE_COLUMNS,
        {**SMALL_FOREST_TRAINERS, **SMALL_BOOSTED_TRAINERS},
        scaled=True,
    ).fit(examples)
    scorer.save(spark, str(tmp_path))
    loaded = Scorer.load(spark, str(tmp_path))
    assert collect_sorted_rows(loaded.score(examples)) == collect_sorted_rows(
        scorer.score(examples)
    )
    without_signal = examples.drop("signal")
    with_mean_signal = without_signal.selectExpr("*", "14.5 AS signal")
    assert collect_sorted_rows(loaded.score(without_signal)) == collect_sorted_rows(
        loaded.score(with_mean_signal)
    )
    assert (
        loaded.keep("boosted")
        .score(examples)
        .filter("score = boosted_probability")
        .count()
        == 600
    )


def test_unfitted_scorer_and_empty_training_data_raise_clear_errors(examples):
    with pytest.raises(NotFittedError, match="not been trained"):
        Scorer(FEATURE_COLUMNS).score(examples)
    with pytest.raises(InputError, match="no rows to train on"):
        Scorer(FEATURE_COLUMNS).fit(examples.limit(0))
    with pytest.raises(InputError, match="no rows to train on"):
        models.classify_with_large_forest(
            examples.limit(0), examples, FEATURE_COLUMNS, "label", 2
        )
