"""Approximate statistics computed with fixed-size sketches, in a single pass and without shuffling raw values."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, inline_outer

from rankcast.functions.numbers import to_double_sql
from rankcast.functions.sql import column, quoted, text_literal

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_REGISTER_BITS = 14

# A frequent-items sketch with m counters has a maximum count error of this factor * row count / m.
_FREQUENT_ITEMS_ERROR = 3.5

_SKETCHES_PER_CORE = 4
_MIN_SKETCHES = 2000


def summarize_quantiles(df: DataFrame, columns: Sequence[str], q: float) -> DataFrame:
    """Return each column's exact numeric and missing value counts and its approximate ``q`` quantile."""
    numeric_df = df.selectExpr(
        *(f"{to_double_sql(df, name)} AS {quoted(name)}" for name in columns)
    )
    return _aggregate_per_column(
        numeric_df,
        columns,
        value_count="count({cell})",
        gap_count="count(*) - count({cell})",
        quantile=f"approx_percentile({{cell}}, {q}, {QUANTILE_ACCURACY})",
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], q: float
) -> dict[str, float | None]:
    """Map each column to its approximate ``q`` quantile (an observed value), or None if it has no numeric values."""
    return dict(
        summarize_quantiles(df, columns, q).select("column_name", "quantile").collect()
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``value_count`` and a ``distinct_estimate`` of each column's non-null values."""
    # Hash the values first because the sketch ignores empty strings.
    sketch_sql = f"hll_sketch_agg(nvl2({{cell}}, xxhash64({{cell}}), NULL), {DISTINCT_REGISTER_BITS})"
    return _aggregate_per_column(
        df,
        columns,
        value_count="count({cell})",
        distinct_estimate=f"hll_sketch_estimate({sketch_sql})",
    )


def find_frequent_values(df: DataFrame, name: str, min_support: float) -> DataFrame:
    """Return values whose fraction of a column's non-null rows exceeds ``min_support``, with a ``count_estimate``.

    The estimation error is at most ``min_support / 4`` of the non-null rows, so every value above
    ``min_support`` is returned and no value below ``min_support / 2`` is.
    """
    tolerance = min_support / 4
    num_counters = ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    values_df = _coalesce_for_sketching(
        df.select(column(name).alias("value")).filter("value IS NOT NULL")
    )
    sketch_df = values_df.selectExpr(
        f"approx_top_k(value, {ceil(2 / min_support)}, {num_counters}) AS leaders",
        "count(*) AS cells",
    )
    top_items_df = sketch_df.select("cells", inline("leaders"))
    frequent_df = top_items_df.filter(
        col("count") >= col("cells") * (min_support - tolerance)
    )
    return frequent_df.select(
        col("item").alias(name), col("count").alias("count_estimate")
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row of SQL ``aggregates`` per column, even for empty input. ``{cell}`` is the column placeholder."""

    def build_summary_sql(name: str) -> str:
        fields = (
            f"'{field}', {sql.format(cell=quoted(name))}"
            for field, sql in aggregates.items()
        )
        return f"named_struct('column_name', {text_literal(name)}, {', '.join(fields)})"

    summary_df = _coalesce_for_sketching(df).selectExpr(
        f"array({', '.join(map(build_summary_sql, columns))}) AS summaries"
    )
    return summary_df.select(inline_outer("summaries"))


def _coalesce_for_sketching(df: DataFrame) -> DataFrame:
    """Cap the partition count so the final sketch merge scales with cluster size rather than data size."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(_SKETCHES_PER_CORE * num_cores, _MIN_SKETCHES))
