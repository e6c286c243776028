"""Test that synthetic tables much larger than the training sample give the same results with less data movement."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter
from rankcast.forecasts.ensemble import EnsembleModel
from rankcast.forecasts.song_features import OUTCOME_FEATURES
from rankcast.operators import joins, models, scoring, selection
from rankcast.schema import PRE_SHOW_FEATURES
from tests.support import get_physical_plan

TRAINING_ROWS = 300
MODEL_TRAINERS = {
    "forest": partial(models.fit_forest, trees=3),
    "boosted": partial(models.fit_boosted_trees, rounds=2),
}


@pytest.fixture(scope="module")
def many_songs(spark):
    feature_exprs = (
        f"pmod(xxhash64(id, '{name}'), 100) AS {name}" for name in PRE_SHOW_FEATURES
    )
    return spark.range(2000, numPartitions=3).selectExpr(
        "id AS entry_id", "int(id % 3 = 0) AS label", *feature_exprs
    )


def test_ensemble_writes_only_selected_features(songs, monkeypatch):
    written_columns = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        written_columns.append(writer._df.columns)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    model = EnsembleModel(
        trees=2, rounds=1, exclude=OUTCOME_FEATURES, earlier_record=True
    ).fit(songs)
    assert written_columns == [["entry_id", "label", *model.scorer.features]]


def test_large_dictionary_join_shuffles_only_encoded_features(many_songs, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    is_shuffled = {}
    original_f_scores = selection.anova_f_scores

    def spy_f_scores(df, features, *args):
        is_shuffled.update(
            dict.fromkeys(features, "SortMergeJoin" in get_physical_plan(df))
        )
        return original_f_scores(df, features, *args)

    monkeypatch.setattr(selection, "anova_f_scores", spy_f_scores)
    songs_df = many_songs.selectExpr(
        "*",
        "concat(label, ' Song ', entry_id) AS song_name",
        "11 - label AS final_place",
    )
    model = EnsembleModel(
        trees=2, rounds=1, feature_count=1, exclude=["final_place"]
    ).fit(songs_df.drop("label"))
    assert (
        [name for name in is_shuffled if is_shuffled[name]]
        == list(model.scorer.features)
        == ["song_name_encoded"]
    )
    assert set(is_shuffled) > set(PRE_SHOW_FEATURES)
    assert model.choice.accuracy > 0.95


def test_wide_table_imputation_is_fitted_in_column_batches(spark, monkeypatch):
    batch_sizes = []
    original_fit_means = scoring.fit_means

    def spy_fit_means(df, columns):
        batch_sizes.append(len(columns))
        return original_fit_means(df, columns)

    monkeypatch.setattr(scoring, "fit_means", spy_fit_means)
    means = {f"measure_{offset}": offset + 2 for offset in range(38)}
    wide_df = spark.range(5).selectExpr(
        "0 AS label", *(f"id + {mean - 2} AS {name}" for name, mean in means.items())
    )
    assert scoring.Scorer(list(means), {}).fit(wide_df).fills.values == means
    assert sorted(batch_sizes) == [18, 20]
