"""Per-entity historical statistics on places, points and qualification, stored as mergeable summaries."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    struct,
    try_element_at,
    var_pop,
    when,
    zeroifnull,
)

from rankcast.functions.numbers import number, safe_divide
from rankcast.functions.sql import column
from rankcast.operators.cleaning import drop_missing
from rankcast.operators.joins import lookup_join

HISTORY_COLUMNS = (
    "avg_final_place",
    "participation_count",
    "place_std",
    "avg_points",
    "final_success_rate",
)

_RUNNING_STAT_COLUMNS = ("avg_final_place", "avg_points", "final_success_rate")
_ADDITIVE_COLUMNS = (
    "row_count",
    "place_count",
    "place_sum",
    "points_count",
    "points_sum",
)


def compute_history_summaries(
    df: DataFrame,
    entity: str = "country",
    place: str = "final_place",
    points: str = "final_total_points",
) -> DataFrame:
    """Compute per-entity counts, sums, and the sum of squared deviations from the mean place."""
    return (
        drop_missing(df, [entity])
        .groupBy(column(entity))
        .agg(*build_history_aggregates(df, place, points))
    )


def build_history_aggregates(
    df: DataFrame, place: str = "final_place", points: str = "final_total_points"
) -> list[Column]:
    """Return the aggregate expressions of ``compute_history_summaries``, for use with other aggregates in one pass."""
    place_value, points_value = (
        (number(df, name) if name in df.columns else lit(None)).cast("double")
        for name in (place, points)
    )
    return [
        count("*").alias("row_count"),
        count(place_value).alias("place_count"),
        zeroifnull(F.sum(place_value)).alias("place_sum"),
        count(points_value).alias("points_count"),
        zeroifnull(F.sum(points_value)).alias("points_sum"),
        zeroifnull(var_pop(place_value) * count(place_value)).alias("place_spread"),
    ]


def merge_summaries(
    stored_df: DataFrame, incoming_df: DataFrame, entity: str = "country"
) -> DataFrame:
    """Merge stored and incoming summaries, adding the incoming row count as ``new_rows``.

    Sums of squared deviations are combined with the pairwise formula of Chan, Golub and LeVeque, which is
    numerically stable for large means.
    """

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return zeroifnull(f"stored.{name}"), zeroifnull(f"load.{name}")

    (old_count, new_count), (old_sum, new_sum) = get_column_pair(
        "place_count"
    ), get_column_pair("place_sum")
    mean_delta = safe_divide(new_sum, new_count) - safe_divide(old_sum, old_count)
    correction_term = (
        mean_delta
        * mean_delta
        * old_count
        * safe_divide(new_count, old_count + new_count)
    )
    return (
        stored_df.alias("stored")
        .join(incoming_df.alias("load"), entity, "full")
        .select(
            column(entity),
            *(sum(get_column_pair(name)).alias(name) for name in _ADDITIVE_COLUMNS),
            (sum(get_column_pair("place_spread")) + correction_term).alias(
                "place_spread"
            ),
            zeroifnull("load.row_count").alias("new_rows"),
        )
    )


def finalize_history(summaries_df: DataFrame) -> DataFrame:
    """Replace the summary columns with ``HISTORY_COLUMNS``. Undefined statistics default to 0."""
    place_count = col("place_count")
    statistics = (
        safe_divide(col("place_sum"), place_count),
        place_count,
        when(place_count > 1, sqrt(col("place_spread") / (place_count - 1))).otherwise(
            0.0
        ),
        safe_divide(col("points_sum"), col("points_count")),
        safe_divide(col("points_count"), col("row_count")),
    )
    return summaries_df.withColumns(dict(zip(HISTORY_COLUMNS, statistics))).drop(
        *_ADDITIVE_COLUMNS, "place_spread"
    )


def compute_entity_history(
    df: DataFrame,
    entity: str = "country",
    place: str = "final_place",
    points: str = "final_total_points",
) -> DataFrame:
    """Compute each entity's place statistics (mean, count, sample stddev), mean points and qualification rate."""
    return finalize_history(compute_history_summaries(df, entity, place, points))


def compute_running_stats(
    df: DataFrame, entity: str = "country", period: str = "year"
) -> DataFrame:
    """Return a ``records`` array per entity with cumulative mean place, mean points and qualification rate by period."""
    dated_df = drop_missing(
        df.withColumn("period", number(df, period)), [entity, "period"]
    )
    running_sums = {
        name: F.sum(name).over(Window.partitionBy(column(entity)).orderBy("period"))
        for name in _ADDITIVE_COLUMNS
    }
    totals_df = (
        dated_df.groupBy(column(entity), "period")
        .agg(*build_history_aggregates(df))
        .withColumns(running_sums)
    )
    records = sort_array(collect_list(struct("period", *_RUNNING_STAT_COLUMNS)))
    return (
        finalize_history(totals_df)
        .groupBy(column(entity))
        .agg(records.alias("records"))
    )


def attach_prior_stats(
    df: DataFrame,
    running_stats_df: DataFrame,
    entity: str = "country",
    period: str = "year",
) -> DataFrame:
    """Add the entity's latest statistics from before each row's period as ``earlier_<statistic>``, or null if none."""
    prior_records = F.filter(
        "_records", lambda record: record.period < number(df, period)
    )
    joined_df = lookup_join(
        df, running_stats_df.withColumnRenamed("records", "_records"), [entity]
    )
    latest_df = joined_df.withColumn("_records", try_element_at(prior_records, lit(-1)))
    return latest_df.withColumns(
        {f"earlier_{name}": col("_records")[name] for name in _RUNNING_STAT_COLUMNS}
    ).drop("_records")
