"""Extract valid cases from prediction logs written by external runs, in batch or streaming mode.

Rows with the same ``log_id`` are exact duplicates, so deduplicating counts each case once. Only the required
columns are shuffled, and duplicates within a task are removed before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, size

from rankcast.operators.voting import (
    PREDICTION_COLUMNS,
    PROBABILITY_COLUMNS,
    add_ensemble_predictions,
    soft_vote,
    add_top_class,
)


def get_scored_cases(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return ``log_id`` and ``columns`` for each case whose two probabilities are both in [0, 1].

    ``columns`` may include log columns, the three ``PREDICTION_COLUMNS``, and ``score`` (the mean probability).
    """
    probability_columns = list(PROBABILITY_COLUMNS.values())
    valid_df = log_df.filter(
        " AND ".join(f"{name} BETWEEN 0 AND 1" for name in probability_columns)
    )
    cases = soft_vote(
        add_ensemble_predictions(valid_df), probability_columns, "score"
    ).select("log_id", *columns)
    # Deduplicate streams by ID only to keep the state small; in batch mode, hashing whole rows is faster.
    return cases.dropDuplicates(["log_id"]) if log_df.isStreaming else cases.distinct()


def get_labelled_cases(log_df: DataFrame, *columns: str) -> DataFrame:
    """Return scored cases labelled 0 or 1, with ``columns``, ``outcome`` and the three ``PREDICTION_COLUMNS``."""
    return get_scored_cases(
        log_df.filter(col("outcome").isin(0, 1)),
        *columns,
        "outcome",
        *PREDICTION_COLUMNS.values(),
    )


def get_predicted_classes(log_df: DataFrame) -> DataFrame:
    """Return ``class_code`` and ``confidence`` for each multiclass case with a valid, non-empty probability array."""
    probabilities = col("probabilities")
    valid_df = log_df.filter(
        (size(probabilities) > 0)
        & forall(probabilities, lambda value: value.between(0, 1))
    )
    return (
        add_top_class(valid_df)
        .select("log_id", "run_id", "class_code", "confidence")
        .distinct()
    )
