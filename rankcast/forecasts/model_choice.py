"""Model selection between a random forest, boosted trees and their voting ensemble."""

from pyspark.sql import DataFrame, Row

from rankcast.operators import evaluation
from rankcast.operators.labels import LABEL
from rankcast.operators.scoring import Scorer
from rankcast.operators.voting import (
    ENSEMBLE,
    PREDICTION_COLUMNS,
    add_ensemble_predictions,
)
from rankcast.reporting import Report
from rankcast.storage import materialize


def select_best_model(
    scorer: Scorer, test_df: DataFrame, report: Report
) -> tuple[Row, DataFrame]:
    """Evaluate both models and their voting ensemble on the test set, and update ``scorer`` to use the best.

    Returns the selected model's row and the full comparison DataFrame.
    """
    predictions = materialize(
        add_ensemble_predictions(scorer.score(test_df)).select(
            LABEL, *PREDICTION_COLUMNS.values()
        )
    )
    comparison_df = evaluation.compare_models(predictions, LABEL)
    rows = comparison_df.collect()
    ensemble_col = PREDICTION_COLUMNS[ENSEMBLE]
    best_row = next(row for row in rows if row.chosen)
    report.note("held-out accuracies", {row.model: row.accuracy for row in rows})
    report.note("chosen model", best_row.model)
    report.table(
        "ensemble confusion matrix",
        evaluation.confusion_matrix(predictions, LABEL, ensemble_col),
    )
    report.table(
        "ensemble class counts",
        evaluation.class_distribution(predictions, {ENSEMBLE: ensemble_col}),
    )
    report.table(
        "ensemble class report",
        evaluation.classification_report(predictions, LABEL, ensemble_col),
    )
    scorer.keep(best_row.model)
    return best_row, comparison_df
