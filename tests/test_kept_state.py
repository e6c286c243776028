"""Test that jobs persist their fitted state so it can be reloaded and applied to new rows."""

import pytest
from rankcast.operators.encoding import Dictionaries, apply_encoding, decode_labels
from rankcast.operators.imputation import Fills
from rankcast.operators.scaling import Scaler
from rankcast.plans import categories, features, preparation, standings
from rankcast.sources.published import read_published_table, require_snapshot
from rankcast.sources.tables import read_table
from tests.support import collect_as_dict, collect_sorted_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "state")


@pytest.mark.parametrize(
    ("job", "fitted", "name"),
    [
        (preparation.impute_numeric_means, Fills, "entries"),
        (preparation.impute_audio_medians, Fills, "entries"),
        (preparation.standardize_candidates, Scaler, "candidates"),
    ],
)
def test_reloaded_state_reproduces_job_output(
    spark, awkward_data, folder, job, fitted, name
):
    expected = job(spark, awkward_data, folder)
    actual = fitted.load(spark, folder).transform(read_table(spark, awkward_data, name))
    assert collect_sorted_rows(actual, *expected.columns) == collect_sorted_rows(
        expected
    )


def test_persists_history_first_year_and_one_hot_names(spark, awkward_data, folder):
    songs = standings.country_history_features(spark, awkward_data, folder).filter(
        "country IS NOT NULL"
    )
    assert collect_sorted_rows(
        read_published_table(spark, folder)
    ) == collect_sorted_rows(songs.drop("entry_id").distinct())

    features.period_features(spark, awkward_data, folder)
    assert require_snapshot(spark, folder).facts == {"first_year": 2009}

    encoded_rows = (
        categories.one_hot_countries(spark, awkward_data, folder)
        .filter("hot_name IS NOT NULL")
        .collect()
    )
    names = collect_as_dict(read_published_table(spark, folder), "position", "name")
    assert names == {row.indicators.index(1): row.hot_name for row in encoded_rows}
