"""Convert probabilities to predictions for single models and ensembles."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, array_position

from rankcast.functions.numbers import to_flag
from rankcast.functions.sql import column

FOREST = "forest"
BOOSTED = "boosted"
ENSEMBLE = "ensemble"
ENSEMBLE_MEMBERS = (FOREST, BOOSTED)

# Probability and prediction column names for a two-model run, keyed by model.
PROBABILITY_COLUMNS = {model: f"{model}_probability" for model in ENSEMBLE_MEMBERS}
PREDICTION_COLUMNS = {
    model: f"{model}_prediction" for model in (*ENSEMBLE_MEMBERS, ENSEMBLE)
}


def threshold_probabilities(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Add a binary prediction for each probability column: 1 above 0.5, and 0 at or below it."""
    return df.withColumns(
        {
            output_col: to_flag(column(input_col) > 0.5)
            for input_col, output_col in output_cols.items()
        }
    )


def hard_vote(
    df: DataFrame, prediction_cols: Sequence[str], output_col: str = "hard_vote"
) -> DataFrame:
    """Add the strict majority vote of the binary ``prediction_cols``. With two models, both must predict 1."""
    return df.withColumn(output_col, to_flag(_mean(prediction_cols) > 0.5))


def soft_vote(
    df: DataFrame, probability_cols: Sequence[str], output_col: str = "soft_vote"
) -> DataFrame:
    """Add the unweighted mean of ``probability_cols``."""
    return df.withColumn(output_col, _mean(probability_cols))


def add_ensemble_predictions(df: DataFrame) -> DataFrame:
    """Derive ``PREDICTION_COLUMNS`` from ``PROBABILITY_COLUMNS``: each model's prediction and their hard vote."""
    predictions_df = threshold_probabilities(
        df,
        {
            PROBABILITY_COLUMNS[model]: PREDICTION_COLUMNS[model]
            for model in ENSEMBLE_MEMBERS
        },
    )
    return hard_vote(
        predictions_df,
        [PREDICTION_COLUMNS[model] for model in ENSEMBLE_MEMBERS],
        PREDICTION_COLUMNS[ENSEMBLE],
    )


def add_top_class(
    df: DataFrame,
    probabilities_col: str = "probabilities",
    code_col: str = "class_code",
    confidence_col: str = "confidence",
) -> DataFrame:
    """Add the zero-based index and value of each row's maximum probability. Ties resolve to the lowest index."""
    probabilities = column(probabilities_col)
    max_probability = array_max(probabilities)
    return df.withColumns(
        {
            code_col: array_position(probabilities, max_probability) - 1,
            confidence_col: max_probability,
        }
    )


def _mean(columns: Sequence[str]) -> Column:
    return sum(map(column, columns)) / len(columns)
