"""Jobs that summarize results by country, year and artist."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import aggregates
from rankcast.operators.cleaning import (
    filter_finalists,
    filter_latest_period,
    sentinels_to_null,
)
from rankcast.operators.encoding import UNKNOWN
from rankcast.operators.history import compute_entity_history
from rankcast.operators.joins import join_regions, lookup_join
from rankcast.operators.ranking import period_winners, top_k
from rankcast.plans.sql_parts import FINALISTS_SQL, unmarked
from rankcast.plans.state import resolve_state_folder
from rankcast.schema import ENTRY_KEY
from rankcast.sources.published import publish_table
from rankcast.sources.tables import read_table


def country_point_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate finalists by country: mean, max and min points, appearance count and distinct year count."""
    return aggregates.entity_stats(
        filter_finalists(read_table(spark, data_dir, "entries"))
    )


COUNTRY_POINT_STATS_SQL = f"""
SELECT
    country,
    avg(final_total_points) AS mean_points,
    max(final_total_points) AS max_points,
    min(final_total_points) AS min_points,
    count(*) AS participations,
    count(DISTINCT year) AS years_participated
FROM {FINALISTS_SQL}
GROUP BY country
"""


def year_point_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's mean and max final points and finalist count, for normalizing points across years."""
    return aggregates.period_stats(
        filter_finalists(read_table(spark, data_dir, "entries"))
    )


YEAR_POINT_STATS_SQL = f"""
SELECT
    year,
    avg(final_total_points) AS year_mean_points,
    max(final_total_points) AS year_max_points,
    count(*) AS finalist_count
FROM {FINALISTS_SQL}
GROUP BY year
"""


def top_countries_by_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 countries by mean final points, with their regions."""
    stats_with_region = join_regions(
        country_point_stats(spark, data_dir), read_table(spark, data_dir, "countries")
    )
    top_countries = top_k(stats_with_region, "mean_points", 20, "country")
    return top_countries.select(
        "rank", "country", "region", "mean_points", "participations"
    )


TOP_COUNTRIES_BY_POINTS_SQL = f"""
SELECT row_number() OVER (ORDER BY mean_points DESC, country)::INTEGER AS rank,
    country, region, mean_points, participations
FROM ({COUNTRY_POINT_STATS_SQL}) LEFT JOIN countries USING (country)
QUALIFY rank <= 20
"""


def yearly_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry with the most final points in each year, breaking ties by lowest ``entry_id``."""
    finalists = filter_finalists(read_table(spark, data_dir, "entries"))
    return period_winners(finalists, "year", "final_total_points", ENTRY_KEY)


YEARLY_WINNERS_SQL = f"""
SELECT * FROM {FINALISTS_SQL}
QUALIFY row_number() OVER (PARTITION BY year ORDER BY final_total_points DESC, entry_id) = 1
"""


def latest_year_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all entries from the latest year, the best proxy for the next contest's participants."""
    return filter_latest_period(read_table(spark, data_dir, "entries"))


LATEST_YEAR_ENTRIES_SQL = (
    "SELECT * FROM entries WHERE year = (SELECT max(year) FROM entries)"
)


def country_history_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join each entry to its country's all-time statistics, and publish them as a table for scoring new entries."""
    entries = sentinels_to_null(read_table(spark, data_dir, "entries"), ["country"])
    history = publish_table(
        compute_entity_history(entries),
        resolve_state_folder(spark, folder, "country history"),
    )
    return lookup_join(
        entries.select(ENTRY_KEY, "country"),
        spark.read.parquet(history.path),
        ["country"],
    )


COUNTRY_HISTORY = """(
    SELECT
        country,
        coalesce(avg(final_place), 0) AS avg_final_place,
        count(final_place) AS participation_count,
        coalesce(stddev_samp(final_place), 0) AS place_std,
        coalesce(avg(final_total_points), 0) AS avg_points,
        count(final_total_points) / count(*) AS final_success_rate
    FROM entries WHERE country NOT IN ('-', '')
    GROUP BY country)"""

COUNTRY_HISTORY_FEATURES_SQL = f"""
SELECT * FROM (SELECT entry_id, {unmarked("country")} AS country FROM entries)
LEFT JOIN {COUNTRY_HISTORY} USING (country)
"""


def artist_main_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's most frequent language, song count in that language and total song count."""
    entries = read_table(spark, data_dir, "entries")
    return aggregates.group_mode(
        entries, ["artist_name"], "language", UNKNOWN
    ).withColumnsRenamed(
        {
            "language": "main_language",
            "mode_count": "language_count",
            "row_count": "song_count",
        }
    )


ARTIST_MAIN_LANGUAGE_SQL = """
SELECT
    artist_name,
    coalesce(language, 'Unknown') AS main_language,
    count(language) AS language_count,
    sum(count(*)) OVER (PARTITION BY artist_name)::BIGINT AS song_count
FROM entries WHERE artist_name IS NOT NULL
GROUP BY artist_name, language
QUALIFY row_number() OVER (PARTITION BY artist_name ORDER BY count(language) DESC, language) = 1
"""
