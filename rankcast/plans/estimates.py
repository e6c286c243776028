"""Jobs that compute approximate statistics with bounded error, in a single pass and without shuffling raw values."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import sketches
from rankcast.schema import AUDIO_MEASURES, DESCRIPTIVE_COLUMNS
from rankcast.sources.tables import read_table

FREQUENT_ARTIST_SHARE = 0.001


def approx_audio_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each audio measure's approximate median for imputation, with counts of present and missing values."""
    summary_df = sketches.summarize_quantiles(
        read_table(spark, data_dir, "entries"), AUDIO_MEASURES, 0.5
    )
    return summary_df.withColumnsRenamed(
        {
            "column_name": "measure",
            "gap_count": "fill_count",
            "quantile": "median_value",
        }
    )


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each descriptive column, to size dictionaries before encoding."""
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "entries"), DESCRIPTIVE_COLUMNS
    )


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists that account for more than 0.1% of entries, with approximate counts."""
    entries = read_table(spark, data_dir, "entries")
    return sketches.find_frequent_values(entries, "artist_name", FREQUENT_ARTIST_SHARE)
