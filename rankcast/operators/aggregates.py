"""Grouped aggregations. Every aggregate uses a fixed-size buffer, so skewed groups stay cheap."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    lit,
    min_by,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from rankcast.functions.sql import column
from rankcast.operators.cleaning import drop_missing, unpivot_numeric


class Moments(NamedTuple):
    """Count, mean and population standard deviation of a column's numeric values; all 0 if there are none."""

    count: int = 0
    mean: float = 0.0
    deviation: float = 0.0


def aggregate_point_totals(
    df: DataFrame,
    entity: str = "country",
    measure: str = "final_total_points",
    period: str = "year",
) -> DataFrame:
    """Compute the count, sum, max and min of ``measure`` per entity and period, in batch or streaming mode.

    Entity and period statistics both roll up from these totals, so the input is only scanned once.
    """
    points = column(measure)
    return df.groupBy(column(entity), column(period)).agg(
        F.count(points).alias("results"),
        F.sum(points.cast("double")).alias("total"),
        F.max(points).alias("best"),
        F.min(points).alias("worst"),
    )


def entity_stats_from_totals(
    totals: DataFrame, entity: str = "country", period: str = "year"
) -> DataFrame:
    """Compute ``entity_stats`` from the output of ``aggregate_point_totals``."""
    return (
        drop_missing(totals, [entity])
        .groupBy(column(entity))
        .agg(
            try_divide(F.sum("total"), F.sum("results")).alias("mean_points"),
            F.max("best").alias("max_points"),
            F.min("worst").alias("min_points"),
            F.sum("results").alias("participations"),
            F.count(column(period)).alias("years_participated"),
        )
    )


def period_stats_from_totals(totals: DataFrame, period: str = "year") -> DataFrame:
    """Compute ``period_stats`` from the output of ``aggregate_point_totals``."""
    return (
        drop_missing(totals, [period])
        .groupBy(column(period))
        .agg(
            try_divide(F.sum("total"), F.sum("results")).alias("year_mean_points"),
            F.max("best").alias("year_max_points"),
            F.sum("results").alias("finalist_count"),
        )
    )


def entity_stats(
    df: DataFrame,
    entity: str = "country",
    measure: str = "final_total_points",
    period: str = "year",
) -> DataFrame:
    """Compute the mean, max, min and count of ``measure`` and the distinct period count for each entity."""
    return entity_stats_from_totals(
        aggregate_point_totals(df, entity, measure, period), entity, period
    )


def period_stats(
    df: DataFrame,
    entity: str = "country",
    measure: str = "final_total_points",
    period: str = "year",
) -> DataFrame:
    """Compute the mean, max and count of ``measure`` for each period."""
    return period_stats_from_totals(
        aggregate_point_totals(df, entity, measure, period), period
    )


def group_mode(
    df: DataFrame, keys: Sequence[str], col_name: str, default: Any = 0
) -> DataFrame:
    """Return the most frequent non-null value of ``col_name`` per group, with ``mode_count`` and ``row_count``.

    Ties resolve to the smallest value, and all-null groups get ``default``. Value counts are pre-aggregated
    because Spark's ``mode`` holds all of a group's distinct values in memory.
    """
    counts = (
        drop_missing(df, keys)
        .groupBy(*map(column, keys), column(col_name))
        .agg(F.count("*").alias("_rows"))
    )
    return counts.groupBy(*map(column, keys)).agg(
        _mode_or_default(col_name, default),
        coalesce(F.max(when(column(col_name).isNotNull(), col("_rows"))), lit(0)).alias(
            "mode_count"
        ),
        F.sum("_rows").alias("row_count"),
    )


def entity_snapshot(
    df: DataFrame,
    entity: str,
    constant: Sequence[str],
    averaged: Sequence[str],
    modal: str,
) -> DataFrame:
    """Return one row per entity with its ``constant`` columns, the means of ``averaged`` and the mode of ``modal``."""
    constant_exprs = [F.min(column(name)).alias(name) for name in constant]
    partial_aggs = (
        drop_missing(df, [entity])
        .groupBy(column(entity), column(modal))
        .agg(
            F.count("*").alias("_rows"),
            *constant_exprs,
            *(F.sum(column(name)).alias(f"_sum_{name}") for name in averaged),
            *(F.count(column(name)).alias(f"_count_{name}") for name in averaged),
        )
    )
    mean_exprs = (
        try_divide(
            F.sum(column(f"_sum_{name}")), F.sum(column(f"_count_{name}"))
        ).alias(name)
        for name in averaged
    )
    return partial_aggs.groupBy(column(entity)).agg(
        *constant_exprs, *mean_exprs, _mode_or_default(modal, 0)
    )


def distinct_values(df: DataFrame, col_name: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return drop_missing(df.select(column(col_name)), [col_name]).distinct()


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column's numeric values in one pass. Results are exact for constant columns."""
    moments = dict.fromkeys(columns, Moments())
    if not columns:
        return moments
    values_df = unpivot_numeric(df, columns).filter("value IS NOT NULL")
    stats_df = values_df.groupBy("slot").agg(
        F.count("*"), avg("value"), stddev_pop("value"), F.min("value"), F.max("value")
    )
    for col_index, count, mean, stddev, min_value, max_value in stats_df.collect():
        mean = min(max(mean, min_value), max_value)
        moments[columns[col_index]] = Moments(
            count, mean, stddev if min_value < max_value else 0.0
        )
    return moments


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's numeric values, or 0 if there are none."""
    return {name: moments.mean for name, moments in column_moments(df, columns).items()}


def sum_confidence(
    df: DataFrame, predicted: Sequence[str], confidence: str = "confidence"
) -> DataFrame:
    """Return the row count (``picks``) and total confidence (``score``, which may exceed 1) per predicted class."""
    return df.groupBy(*map(column, predicted)).agg(
        F.count("*").alias("picks"), F.sum(column(confidence)).alias("score")
    )


def _mode_or_default(col_name: str, default: Any) -> Column:
    value = column(col_name)
    mode = min_by(value, when(value.isNotNull(), struct(-col("_rows"), value)))
    return coalesce(mode, lit(default)).alias(col_name)
