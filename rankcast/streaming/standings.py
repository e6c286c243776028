"""Streaming aggregations of country statistics and yearly leaders.

There is no watermark, so late results are never dropped. State is one small row per country and
year, and each micro-batch is partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, struct

from rankcast.operators.aggregates import (
    entity_stats_from_totals,
    aggregate_point_totals,
)
from rankcast.operators.cleaning import filter_finalists
from rankcast.schema import ENTRY_KEY
from rankcast.streaming.sinks import StreamingTable, start_snapshot_sink

LEADER_COLUMNS = (
    ENTRY_KEY,
    "country",
    "artist_name",
    "song_name",
    "final_total_points",
)


def track_country_stats(
    entries: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain one row per country with its mean, best and worst final points, final appearances and years."""
    return start_snapshot_sink(
        aggregate_point_totals(filter_finalists(entries)),
        folder,
        entity_stats_from_totals,
        interval,
    )


def track_yearly_winners(
    entries: DataFrame, folder: str, interval: str | None = None
) -> StreamingTable:
    """Maintain each year's top-scoring song, breaking ties by lowest entry key regardless of arrival order."""
    leader = min_by(
        struct(*LEADER_COLUMNS), struct(-col("final_total_points"), ENTRY_KEY)
    )
    leaders = filter_finalists(entries).groupBy("year").agg(leader.alias("leader"))
    return start_snapshot_sink(
        leaders.select("year", "leader.*"), folder, interval=interval
    )
