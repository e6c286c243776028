"""Jobs that label entries, create train/test splits and compute class weights."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.functions.numbers import number
from rankcast.operators import labels, sampling
from rankcast.operators.cleaning import filter_finalists
from rankcast.operators.labels import LABEL
from rankcast.plans.sql_parts import FINALISTS_SQL, TOP_TEN_SQL, TOP_THREE_SQL, whole
from rankcast.schema import ENTRY_KEY
from rankcast.sources.tables import read_table


def outcome_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive winner, top-three, top-ten and qualified labels directly from contest results."""
    entries = read_table(spark, data_dir, "entries").select(
        ENTRY_KEY, "final_place", "qualified_10"
    )
    entries = labels.label_winner(entries, output="is_winner")
    entries = labels.label_top_n(entries, n=labels.PODIUM, output="is_top_3")
    entries = labels.label_top_n(entries, n=labels.TOP_TEN, output="is_top_10")
    return labels.label_from_flag(entries, "qualified_10", "is_qualified").drop(
        "final_place", "qualified_10"
    )


OUTCOME_LABELS_SQL = f"""
SELECT
    entry_id,
    coalesce(final_place = 1, false)::INTEGER AS is_winner,
    {TOP_THREE_SQL} AS is_top_3,
    {TOP_TEN_SQL} AS is_top_10,
    {whole("qualified_10")} AS is_qualified
FROM entries
"""


def label_points_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the top 30% of entries by final points, for datasets without final placings."""
    return labels.label_quantile(
        _read_final_points(spark, data_dir), "points", threshold_output="threshold"
    )


LABEL_POINTS_QUANTILE_SQL = """
WITH songs AS (SELECT entry_id, coalesce(final_total_points, 0) AS points FROM entries),
ordered AS (SELECT list(points ORDER BY points) AS numbers, 7 * (count(*) - 1) AS tenths FROM songs),
neighbours AS (
    SELECT numbers[tenths // 10 + 1] AS below, numbers[(tenths + 9) // 10 + 1] AS above, tenths FROM ordered)
SELECT entry_id, points, threshold, (points >= threshold)::INTEGER AS label
FROM (SELECT *, (SELECT below + (above - below) * (tenths % 10) / 10 FROM neighbours) AS threshold FROM songs)
"""


def approx_points_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the top 30% of entries by final points, using an approximate quantile to avoid a shuffle."""
    points_df = _read_final_points(spark, data_dir)
    return labels.label_quantile(
        points_df, "points", approximate=True, threshold_output="threshold"
    )


def label_recent_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the most recent 30% of entries, rounded up to whole years, for datasets without outcomes."""
    return labels.label_recent(
        read_table(spark, data_dir, "entries").select(ENTRY_KEY, "year")
    )


LABEL_RECENT_YEARS_SQL = """
SELECT entry_id, year, (year IS NOT NULL AND later_rows < 3 * all_rows // 10)::INTEGER AS label
FROM (
    SELECT entry_id, year, rank() OVER (ORDER BY year DESC NULLS LAST) - 1 AS later_rows,
        count(*) OVER () AS all_rows
    FROM entries)
"""


def label_random_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each entry a reproducible random label, for control runs in which a model should find no signal."""
    return labels.label_random(
        read_table(spark, data_dir, "entries").select(ENTRY_KEY), ENTRY_KEY
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 train/test split with an exact test set size."""
    entries = read_table(spark, data_dir, "entries").select(ENTRY_KEY)
    return sampling.split_random(entries, ENTRY_KEY, quota_output="test_rows")


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 80/20 split stratified by the top-ten label. Fails if a class has only one row."""
    entries = labels.label_top_n(read_table(spark, data_dir, "entries")).select(
        ENTRY_KEY, LABEL
    )
    return sampling.split_stratified(
        entries, ENTRY_KEY, LABEL, quota_output="class_test_rows"
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give top-three finalists the same total weight as all other finalists."""
    finalists = labels.label_top_n(
        filter_finalists(read_table(spark, data_dir, "entries")), n=labels.PODIUM
    )
    return sampling.add_balanced_weights(finalists.select(ENTRY_KEY, LABEL), LABEL)


BALANCED_WEIGHTS_SQL = f"""
SELECT *, count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM (SELECT entry_id, {TOP_THREE_SQL} AS label FROM {FINALISTS_SQL})
"""


def _read_final_points(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = read_table(spark, data_dir, "entries")
    return entries.select(
        ENTRY_KEY, number(entries, "final_total_points", 0).alias("points")
    )
