"""Preprocessing jobs that clean, impute, scale and select numeric features from raw entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from rankcast.functions.sql import array_literal
from rankcast.operators import cleaning, selection
from rankcast.operators.aggregates import column_means
from rankcast.operators.imputation import fit_means, impute_mean, impute_median
from rankcast.operators.labels import LABEL, label_top_n
from rankcast.operators.scaling import fit_scaler
from rankcast.plans.sql_parts import (
    TOP_TEN_SQL,
    select_list_sql,
    mean_filled,
    parsed,
    union_sql,
    unmarked,
    zero_filled,
)
from rankcast.plans.state import resolve_state_folder
from rankcast.reporting import Report
from rankcast.schema import (
    AUDIO_MEASURES,
    CANDIDATE_KEY,
    DESCRIPTIVE_COLUMNS,
    ENTRY_KEY,
    NUMERIC_COLUMNS,
    NUMERIC_TEXT_COLUMNS,
    OUTCOME_COLUMNS,
    VOTE_COLUMNS,
)
from rankcast.sources.tables import read_table, create_small_table


def clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace sentinel values with null, parse numeric strings and fill nulls in the vote columns with 0."""
    return cleaning.clean_songs(read_table(spark, data_dir, "entries"))


CLEAN_ENTRIES_SQL = f"""
SELECT * REPLACE (
    {select_list_sql(DESCRIPTIVE_COLUMNS, unmarked)},
    {select_list_sql(NUMERIC_TEXT_COLUMNS, parsed)},
    {select_list_sql(VOTE_COLUMNS, "coalesce({}, 0)".format)})
FROM entries
"""


def numeric_column_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each numeric column, including those parsed from strings."""
    entries = cleaning.to_numeric(
        read_table(spark, data_dir, "entries").drop(ENTRY_KEY), NUMERIC_COLUMNS
    )
    numeric_df = cleaning.select_by_type(entries, "numeric")
    means = column_means(numeric_df, numeric_df.columns)
    return create_small_table(
        spark, {"column_name": means.keys(), "mean": means.values()}
    )


NUMERIC_COLUMN_MEANS_SQL = union_sql(
    NUMERIC_COLUMNS,
    lambda name: f"SELECT '{name}' AS column_name, coalesce(avg({parsed(name)}), 0) AS mean FROM entries",
)


def impute_numeric_means(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Impute missing values in each numeric column with its mean, and save the fitted means."""
    entries = read_table(spark, data_dir, "entries").select(ENTRY_KEY, *NUMERIC_COLUMNS)
    imputed_df, means = impute_mean(entries, NUMERIC_COLUMNS)
    means.save(spark, resolve_state_folder(spark, folder, "fitted means"))
    return imputed_df


IMPUTE_NUMERIC_MEANS_SQL = (
    f"SELECT entry_id, {select_list_sql(NUMERIC_COLUMNS, mean_filled)} FROM entries"
)


def impute_audio_medians(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Impute missing values in each audio feature with its exact median, and save the fitted medians."""
    entries = read_table(spark, data_dir, "entries").select(ENTRY_KEY, *AUDIO_MEASURES)
    imputed_df, medians = impute_median(entries, AUDIO_MEASURES)
    medians.save(spark, resolve_state_folder(spark, folder, "fitted medians"))
    return imputed_df


IMPUTE_AUDIO_MEDIANS_SQL = f"""
SELECT entry_id, {select_list_sql(AUDIO_MEASURES, "coalesce({0}, median({0}) OVER (), 0)".format)}
FROM (SELECT entry_id, {select_list_sql(AUDIO_MEASURES, parsed)} FROM entries)
"""


def align_candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align candidates with the training table's numeric columns and their order, filling missing values with 0."""
    training_columns = [
        name
        for name in read_table(spark, data_dir, "entries").columns
        if name in NUMERIC_COLUMNS
    ]
    candidates = read_table(spark, data_dir, "candidates")
    Report("align candidate features").note(
        "added columns", cleaning.missing_columns(candidates, training_columns)
    )
    return cleaning.align_features(candidates, training_columns, keep=[CANDIDATE_KEY])


ALIGN_CANDIDATE_FEATURES_SQL = f"""
SELECT
    candidate_id,
    {select_list_sql(NUMERIC_COLUMNS, lambda name: "0::DOUBLE" if name in OUTCOME_COLUMNS else zero_filled(name))}
FROM candidates
"""


def standardize_candidates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Standardize the candidates' audio features with a scaler fitted on historical entries, and save the scaler."""
    scaler = fit_scaler(read_table(spark, data_dir, "entries"), AUDIO_MEASURES)
    scaler.save(spark, resolve_state_folder(spark, folder, "fitted scaler"))
    return scaler.transform(
        read_table(spark, data_dir, "candidates").select(CANDIDATE_KEY, *AUDIO_MEASURES)
    )


_STANDARD_SCORE = """({0} - (SELECT coalesce(avg({0}), 0) FROM past))
        / (SELECT if(min({0}) < max({0}), stddev_pop({0}), 1) FROM past)"""

STANDARDIZE_CANDIDATES_SQL = f"""
WITH past AS (SELECT {select_list_sql(AUDIO_MEASURES, parsed)} FROM entries)
SELECT candidate_id, {select_list_sql(AUDIO_MEASURES, _STANDARD_SCORE.format)}
FROM (SELECT candidate_id, {select_list_sql(AUDIO_MEASURES, parsed)} FROM candidates)
"""


def anova_f_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ANOVA F-score of each numeric column against the top-ten label."""
    entries = label_top_n(read_table(spark, data_dir, "entries"))
    return selection.anova_f_scores(entries, NUMERIC_COLUMNS, LABEL)


def _feature_cells_sql(name: str) -> str:
    return f"""
    SELECT entry_id, {TOP_TEN_SQL} AS class, '{name}' AS feature, {NUMERIC_COLUMNS.index(name)} AS position,
        {parsed(name)} AS given, {mean_filled(name)} AS value
    FROM entries"""


_F_SCORES = f"""
WITH cells AS ({union_sql(NUMERIC_COLUMNS, _feature_cells_sql)}),
centred AS (
    SELECT *, avg(value) OVER by_class AS class_mean, avg(value) OVER (PARTITION BY feature) AS grand_mean,
        min(value) OVER by_class = max(value) OVER by_class AS flat
    FROM cells WINDOW by_class AS (PARTITION BY feature, class)),
sums AS (
    SELECT feature, position, count(*) AS n, count(DISTINCT class) AS k,
        count(DISTINCT given) AS levels, bool_and(flat) AS flat,
        sum((class_mean - grand_mean) ^ 2) AS ssb, sum((value - class_mean) ^ 2) AS ssw
    FROM centred GROUP BY feature, position),
scores AS (
    SELECT feature, position, CASE
        WHEN levels < 2 OR k < 2 OR n = k THEN NULL
        WHEN flat THEN 'Infinity'::DOUBLE
        ELSE (ssb / (k - 1)) / (ssw / (n - k)) END AS f_score
    FROM sums)"""

ANOVA_F_SCORES_SQL = f"""{_F_SCORES}
SELECT feature, f_score
FROM (SELECT unnest({list(NUMERIC_COLUMNS)}) AS feature) LEFT JOIN scores USING (feature)
"""


def select_best_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's mean-imputed values for the 15 features with the highest F-score for the top-ten label."""
    entries = label_top_n(read_table(spark, data_dir, "entries"))
    numeric_columns = [name for name in entries.columns if name in NUMERIC_COLUMNS]
    means = fit_means(entries, numeric_columns)
    best_features = selection.select_k_best(
        entries, numeric_columns, LABEL, means=means
    )
    return cleaning.align_features(
        entries, best_features, means.values, [ENTRY_KEY]
    ).select(
        ENTRY_KEY,
        array_literal(best_features, "string").alias("feature_names"),
        array(*best_features).alias("features"),
    )


SELECT_BEST_FEATURES_SQL = f"""{_F_SCORES}
SELECT entry_id, list(feature ORDER BY position) AS feature_names, list(value ORDER BY position) AS features
FROM cells
WHERE feature IN (SELECT feature FROM scores ORDER BY f_score::FLOAT DESC NULLS LAST, position DESC LIMIT 15)
GROUP BY entry_id
"""
