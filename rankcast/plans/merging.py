"""Jobs that join entries to contests, countries and the roster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from rankcast.forecasts.inputs import Sources, merge_sources
from rankcast.operators import joins
from rankcast.operators.cleaning import conform_to_schema
from rankcast.reporting import Report
from rankcast.schema import CANDIDATE_KEY, ENTRY_KEY, SOURCE_TYPES
from rankcast.sources.tables import read_table


def load_and_merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join entries, contests and regions into one wide table. Columns from a missing source are null."""
    sources = Sources.from_tables(spark, data_dir, optional=True)
    merged_df = merge_sources(sources, Report("load and merge"), attach_unkeyed=False)
    declared_types = {
        name: dtype
        for column_types in SOURCE_TYPES.values()
        for name, dtype in column_types.items()
    }
    return conform_to_schema(merged_df, {**declared_types, **dict(merged_df.dtypes)})


LOAD_AND_MERGE_SOURCES_SQL = """
SELECT e.entry_id, coalesce(e.year, c.year) AS year, e.* EXCLUDE (entry_id, year), c.* EXCLUDE (year), region
FROM entries e
FULL JOIN contests c ON e.year = c.year
LEFT JOIN countries r ON e.country = r.country
WHERE if((SELECT count(*) FROM entries) > (SELECT count(*) FROM contests), e.entry_id, c.year) IS NOT NULL
"""


def attach_latest_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the latest contest's attributes to candidates, which have no matching contest yet."""
    candidates = read_table(spark, data_dir, "candidates").select(
        CANDIDATE_KEY, "year", "country"
    )
    contests = read_table(spark, data_dir, "contests")
    return joins.attach_first_row(candidates, contests, "contest", [desc("year")])


ATTACH_LATEST_CONTEST_SQL = r"""
WITH latest AS (SELECT COLUMNS(* EXCLUDE (year)) AS "\0_contest" FROM contests ORDER BY year DESC LIMIT 1)
SELECT candidate_id, year, country, latest.* FROM candidates LEFT JOIN latest ON true
"""


def lookup_roster_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entry's region in the roster, defaulting to 'Unknown' for unmatched countries."""
    entries = read_table(spark, data_dir, "entries").select(ENTRY_KEY, "country")
    return joins.lookup_with_default(
        entries, "country", read_table(spark, data_dir, "roster"), "region"
    )


LOOKUP_ROSTER_REGION_SQL = """
SELECT entry_id, country, coalesce(region, 'Unknown') AS region FROM entries LEFT JOIN roster USING (country)
"""


def unmatched_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched join keys in the entries: years without a contest and countries without a region."""
    sources = Sources.from_tables(spark, data_dir)
    return joins.find_unmatched_keys(
        sources.entries,
        {"year": sources.contests, "country": sources.countries},
        count("*").alias("row_count"),
        count("final_total_points").alias("finalist_count"),
    )


UNMATCHED_JOIN_KEYS_SQL = """
SELECT 'year' AS key_name, year::VARCHAR AS key_value,
    count(*) AS row_count, count(final_total_points) AS finalist_count
FROM entries ANTI JOIN contests USING (year) GROUP BY year
UNION ALL
SELECT 'country', country, count(*), count(final_total_points)
FROM entries ANTI JOIN countries USING (country) GROUP BY country
"""
