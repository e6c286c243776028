"""Jobs that profile the source tables: shape, null counts, frequent values and unparsable values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rankcast.operators import profiling
from rankcast.operators.cleaning import union_all
from rankcast.plans.sql_parts import parsed, union_sql
from rankcast.schema import (
    DESCRIPTIVE_COLUMNS,
    ENTRY_KEY,
    NUMERIC_TEXT_COLUMNS,
    SOURCE_TYPES,
)
from rankcast.sources.tables import read_table


def source_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, column count and column names of each forecast source table."""
    return union_all(
        profiling.get_table_shape(read_table(spark, data_dir, name)).select(
            lit(name).alias("source"), "*"
        )
        for name in SOURCE_TYPES
    )


SOURCE_SHAPES_SQL = union_sql(
    SOURCE_TYPES,
    """
SELECT '{0}' AS source, (SELECT count(*) FROM {0}) AS row_count,
    count(*)::INTEGER AS column_count, list(name ORDER BY cid) AS column_names
FROM pragma_table_info('{0}')""".format,
)


def preview_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five entries by ``entry_id`` as a preview of the raw data."""
    return profiling.preview(read_table(spark, data_dir, "entries"), [ENTRY_KEY])


PREVIEW_ENTRIES_SQL = "SELECT * FROM entries ORDER BY entry_id LIMIT 5"


def dataset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the entries table: shape, year range, country count and top three countries by entry count."""
    return profiling.summarize_dataset(
        read_table(spark, data_dir, "entries")
    ).withColumnsRenamed(
        {
            "first_period": "first_year",
            "last_period": "last_year",
            "entity_count": "country_count",
            "top_entities": "top_countries",
        }
    )


DATASET_REPORT_SQL = """
WITH commonest AS (
    SELECT country, count(*) AS songs FROM entries WHERE country IS NOT NULL
    GROUP BY country ORDER BY songs DESC, country LIMIT 3)
SELECT
    count(*) AS row_count,
    (SELECT count(*) FROM (DESCRIBE entries))::INTEGER AS column_count,
    min(year) AS first_year,
    max(year) AS last_year,
    count(DISTINCT country) AS country_count,
    (SELECT coalesce(list(country ORDER BY songs DESC, country), []) FROM commonest) AS top_countries,
    (SELECT coalesce(list(songs ORDER BY songs DESC, country), []) FROM commonest) AS top_counts
FROM entries
"""


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's type category, null count and count of missing-value sentinels ('-' and '')."""
    return profiling.count_nulls(read_table(spark, data_dir, "entries"))


NULL_COUNTS_SQL = union_sql(
    SOURCE_TYPES["entries"],
    """
SELECT
    '{0}' AS column_name,
    if(typeof(min({0})) = 'VARCHAR', 'text', 'numeric') AS kind,
    count(*) AS row_count,
    count(*) - count({0}) AS null_count,
    count(*) FILTER ({0}::VARCHAR IN ('-', '')) AS marker_count
FROM entries""".format,
)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent values of each descriptive column, with exact counts."""
    return profiling.get_top_values(
        read_table(spark, data_dir, "entries"), DESCRIPTIVE_COLUMNS
    )


TOP_VALUES_SQL = f"""
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS rank,
    value,
    count(*) AS row_count
FROM (UNPIVOT entries ON {", ".join(DESCRIPTIVE_COLUMNS)} INTO NAME column_name VALUE value)
GROUP BY column_name, value
QUALIFY rank <= 3
"""


def unparsable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that numeric parsing would silently convert to null, such as numbers with units."""
    return profiling.find_unparsable_values(
        read_table(spark, data_dir, "entries"), NUMERIC_TEXT_COLUMNS, ENTRY_KEY
    )


UNPARSABLE_VALUES_SQL = f"""
SELECT column_name, value, count(*) AS row_count, min(entry_id) AS first_entry_id
FROM (UNPIVOT entries ON {", ".join(NUMERIC_TEXT_COLUMNS)} INTO NAME column_name VALUE value)
WHERE value NOT IN ('-', '') AND {parsed("value")} IS NULL
GROUP BY column_name, value
"""
