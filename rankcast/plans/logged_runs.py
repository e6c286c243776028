"""Jobs that rank, combine and evaluate predictions logged by external runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, row_number

from rankcast.operators import evaluation
from rankcast.operators.aggregates import sum_confidence
from rankcast.operators.features import format_scores
from rankcast.operators.joins import lookup_join
from rankcast.operators.ranking import rank_candidates, top_k_per_group
from rankcast.operators.voting import ENSEMBLE, PREDICTION_COLUMNS
from rankcast.plans.state import resolve_output_folder
from rankcast.sources.csv import read_written_csv, write_leaderboard
from rankcast.sources.logs import (
    get_labelled_cases,
    get_predicted_classes,
    get_scored_cases,
)
from rankcast.sources.tables import read_table
from rankcast.storage import materialize

_SCORED_CASES = """(
    SELECT DISTINCT
        *,
        (forest_probability + boosted_probability) / 2 AS score,
        (forest_probability > 0.5)::INTEGER AS forest,
        (boosted_probability > 0.5)::INTEGER AS boosted,
        forest * boosted AS ensemble
    FROM prediction_log
    WHERE forest_probability BETWEEN 0 AND 1 AND boosted_probability BETWEEN 0 AND 1
        AND NOT isnan(forest_probability + boosted_probability))"""

JUDGED_CASES = f"(SELECT * FROM {_SCORED_CASES} WHERE outcome IN (0, 1))"

ACCURACIES = """count(*) AS case_count,
    avg((forest = outcome)::INTEGER) AS forest_accuracy,
    avg((boosted = outcome)::INTEGER) AS boosted_accuracy,
    avg((ensemble = outcome)::INTEGER) AS ensemble_accuracy"""


def rank_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cases across all runs by the mean of the two models' probabilities."""
    cases = get_scored_cases(
        _read_prediction_log(spark, data_dir), "run_id", "country", "score"
    )
    return rank_candidates(cases, "score", "log_id")


RANK_SCORED_CASES_SQL = f"""
SELECT log_id, run_id, country, score, row_number() OVER (ORDER BY score DESC, log_id) AS rank
FROM {_SCORED_CASES}
"""


def publish_leaderboard(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Rank roster countries by mean logged score and write a single CSV file to ``<folder>/current``.

    Reruns overwrite the file, so external tools always read the latest version. Returns the file's contents.
    """
    cases = get_scored_cases(_read_prediction_log(spark, data_dir), "country", "score")
    mean_scores = materialize(cases.groupBy("country").agg(avg("score").alias("score")))
    roster = read_table(spark, data_dir, "roster").select("country", "roster_position")
    scored_roster = lookup_join(roster, mean_scores, ["country"]).select(
        "country", "score", "roster_position"
    )
    folder = resolve_output_folder(spark, folder, "leaderboard", data_dir)
    write_leaderboard(
        rank_candidates(scored_roster, "score", "roster_position"), folder
    )
    return read_written_csv(spark, folder)


PUBLISH_LEADERBOARD_SQL = f"""
SELECT nullif(country, '') AS country, score, roster_position,
    row_number() OVER (ORDER BY score DESC NULLS LAST, roster_position) AS rank
FROM roster LEFT JOIN (SELECT country, avg(score) AS score FROM {_SCORED_CASES} GROUP BY country) USING (country)
"""


def run_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cases per run, with scores formatted for reporting."""
    cases = get_scored_cases(
        _read_prediction_log(spark, data_dir), "run_id", "country", "score"
    )
    top_cases = top_k_per_group(cases, ["run_id"], "score", 5, "log_id")
    top_cases = top_cases.select("run_id", "rank", "log_id", "country", "score")
    top_cases = format_scores(top_cases, "score", "percent_text", "percent")
    return format_scores(top_cases, "score", "score_text", "decimal", digits=3)


RUN_LEADERBOARDS_SQL = f"""
SELECT
    run_id,
    row_number() OVER (PARTITION BY run_id ORDER BY score DESC, log_id)::INTEGER AS rank,
    log_id,
    country,
    score,
    printf('%.2f%%', 100 * score) AS percent_text,
    printf('%.3f', score) AS score_text
FROM {_SCORED_CASES}
QUALIFY rank <= 5
"""


def ensemble_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' predictions for each case, with their hard vote and soft vote (mean probability)."""
    cases = get_scored_cases(
        _read_prediction_log(spark, data_dir),
        "run_id",
        *PREDICTION_COLUMNS.values(),
        "score",
    )
    return cases.withColumnsRenamed(
        {PREDICTION_COLUMNS[ENSEMBLE]: "hard_vote", "score": "soft_vote"}
    )


ENSEMBLE_VOTES_SQL = f"""
SELECT log_id, run_id, forest AS forest_prediction, boosted AS boosted_prediction,
    ensemble AS hard_vote, score AS soft_vote
FROM {_SCORED_CASES}
"""


def choose_model_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy of both models and their ensemble per run, and select the best of the three."""
    return evaluation.select_model(
        get_labelled_cases(_read_prediction_log(spark, data_dir), "run_id"),
        "outcome",
        by=["run_id"],
    )


CHOOSE_MODEL_PER_RUN_SQL = f"""
SELECT run_id, {ACCURACIES},
    CASE WHEN ensemble_accuracy >= greatest(forest_accuracy, boosted_accuracy) THEN 'ensemble'
        WHEN forest_accuracy > boosted_accuracy THEN 'forest'
        ELSE 'boosted' END AS chosen_model
FROM {JUDGED_CASES}
GROUP BY run_id
"""


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble's 2x2 confusion matrix per run, including cells with a zero count."""
    cases = get_labelled_cases(_read_prediction_log(spark, data_dir), "run_id")
    return evaluation.confusion_matrix(
        cases, "outcome", PREDICTION_COLUMNS[ENSEMBLE], ["run_id"]
    )


CONFUSION_MATRICES_SQL = f"""
SELECT run_id, cell // 2 AS outcome, cell % 2 AS prediction, count(*) FILTER (own_cell = cell) AS case_count
FROM (SELECT run_id, 2 * outcome + ensemble AS own_cell, unnest([0, 1, 2, 3]) AS cell FROM {JUDGED_CASES})
GROUP BY run_id, cell
"""


def classification_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble's per-class precision, recall, F1 and support for each run, with their averages."""
    cases = get_labelled_cases(_read_prediction_log(spark, data_dir), "run_id")
    return evaluation.classification_report(
        cases, "outcome", PREDICTION_COLUMNS[ENSEMBLE], ["run_id"]
    )


CLASSIFICATION_REPORTS_SQL = f"""
WITH counts AS (
    SELECT run_id, class, count(*) FILTER (outcome = class) AS support,
        count(*) FILTER (ensemble = class) AS predicted,
        count(*) FILTER (outcome = class AND ensemble = class) AS correct
    FROM (SELECT *, unnest([0, 1]) AS class FROM {JUDGED_CASES})
    GROUP BY run_id, class HAVING support + predicted > 0),
classes AS (
    SELECT *, if(predicted = 0, 0, correct / predicted) AS p, if(support = 0, 0, correct / support) AS r,
        if(p + r = 0, 0, 2 * p * r / (p + r)) AS f
    FROM counts)
SELECT run_id, class::VARCHAR AS line, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT run_id, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support), weighted_avg(f, support),
    sum(support)::BIGINT
FROM classes GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', sum(correct) / sum(support) AS hits, hits, hits, sum(support)::BIGINT
FROM classes GROUP BY run_id
"""


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by run, model and class, to detect models that never predict the positive class."""
    cases = get_scored_cases(
        _read_prediction_log(spark, data_dir), "run_id", *PREDICTION_COLUMNS.values()
    )
    return evaluation.class_distribution(cases, PREDICTION_COLUMNS, ["run_id"])


PREDICTED_CLASS_COUNTS_SQL = f"""
SELECT run_id, model, prediction, count(*) AS case_count
FROM (UNPIVOT {_SCORED_CASES} ON forest, boosted, ensemble INTO NAME model VALUE prediction)
GROUP BY run_id, model, prediction
"""


def decode_top_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each multiclass case's most probable class and the country it maps to in that run."""
    predictions = _join_class_names(
        get_predicted_classes(read_table(spark, data_dir, "class_log")), data_dir
    )
    return predictions.select("log_id", "run_id", "class_code", "country", "confidence")


DECODE_TOP_CLASS_SQL = """
WITH picks AS (
    SELECT DISTINCT log_id, run_id, list_max(probabilities) AS confidence,
        list_position(probabilities, confidence)::BIGINT - 1 AS class_code
    FROM class_log
    WHERE len(probabilities) > 0
        AND len([p FOR p IN probabilities IF p BETWEEN 0 AND 1]) = len(probabilities))
SELECT log_id, run_id, class_code, country, confidence
FROM picks LEFT JOIN class_names USING (run_id, class_code)
"""


def summed_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries within each multiclass run by the total confidence of the cases that predict them."""
    confidence_totals = sum_confidence(
        get_predicted_classes(read_table(spark, data_dir, "class_log")),
        ["run_id", "class_code"],
    )
    # Each window partition has one row per class. Round so floating-point summation order cannot break ties.
    run_window = Window.partitionBy("run_id").orderBy(
        F.round("score", 6).desc(), "class_code"
    )
    ranked_df = _join_class_names(confidence_totals, data_dir).withColumn(
        "rank", row_number().over(run_window)
    )
    return ranked_df.select("run_id", "class_code", "country", "picks", "score", "rank")


SUMMED_CONFIDENCE_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round(score, 6) DESC, class_code)::INTEGER AS rank
FROM (
    SELECT run_id, class_code, country, count(*) AS picks, sum(confidence) AS score
    FROM ({DECODE_TOP_CLASS_SQL})
    GROUP BY run_id, class_code, country)
"""


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def _join_class_names(df: DataFrame, data_dir: str) -> DataFrame:
    class_names = read_table(df.sparkSession, data_dir, "class_names")
    return lookup_join(df, class_names, ["run_id", "class_code"])
