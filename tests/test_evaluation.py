"""Tests for ensemble voting and metrics against hand-computed values."""

import pytest

from rankcast.operators import voting
from tests.support import collect_as_dict, collect_sorted_rows, table


def make_votes_df(spark, labels, forest_probs, boosted_probs):
    schema = "label int, forest_probability double, boosted_probability double"
    return voting.add_ensemble_predictions(
        table(spark, schema, zip(labels, forest_probs, boosted_probs))
    )


@pytest.fixture
def votes(spark):
    return make_votes_df(
        spark,
        [1, 1, 1, 0, 0, 0, 0, 0],
        [1, 1, 0.5, 1, 0, 0, 0, 0],
        [1, 0.6, 0, 0, 1, 0, 0, 0],
    )


def test_three_model_voting_and_top_class_tie_break(spark):
    predictions_df = table(spark, "a int, b int, c int", [(1, 1, 0), (1, 0, 0)])
    votes_df = voting.soft_vote(voting.hard_vote(predictions_df, "abc"), "abc")
    assert collect_as_dict(votes_df, "hard_vote", "soft_vote") == pytest.approx(
        {1: 2 / 3, 0: 1 / 3}
    )
    tied_df = voting.add_top_class(
        table(spark, "probabilities array<double>", [[0.2, 0.4, 0.4]])
    )
    assert collect_sorted_rows(tied_df, "class_code", "confidence") == [(1, 0.4)]
