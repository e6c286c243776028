"""Exact global row numbers and order statistics, without a single-partition window.

Rows are range-partitioned and sorted within each partition. Per-partition row counts then provide the
offsets that convert a position within a partition to a global position.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from itertools import accumulate
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    nvl2,
    spark_partition_id,
)

from rankcast.functions.numbers import exact_fraction
from rankcast.functions.sql import array_literal
from rankcast.operators.cleaning import unpivot_numeric
from rankcast.storage import materialize

_RANGE, _SERIAL = "_range", "_serial"

# The lower 33 bits of monotonically_increasing_id() hold the row index within the partition.
_POSITION_MASK = 2**33 - 1


class OrderStatistics(NamedTuple):
    """A column's row count, numeric value count and values at the requested sorted positions."""

    row_count: int
    value_count: int
    values: dict[int, float]


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add a global row number column ``name``, beginning at ``start``. The ordering must have no ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(sorted_df.groupBy(_RANGE).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=start,
    )
    row_number = get(array_literal(offsets, "bigint"), _RANGE) + col(
        _SERIAL
    ).bitwiseAND(_POSITION_MASK)
    return sorted_df.withColumn(name, row_number).drop(_RANGE, _SERIAL)


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[str],
    get_positions: Callable[[int, int], Iterable[int]],
) -> dict[str, OrderStatistics]:
    """Return each column's values at the zero-based ascending positions ``get_positions(row_count, value_count)``.

    Values are first aggregated to counts in one pass, so even a heavily skewed value is a single row in
    the sort. Only the partitions that contain a requested position are then searched.
    """
    sorted_df = _range_partition_and_sort(
        unpivot_numeric(df, columns).groupBy("slot", "value").count(), ["slot", "value"]
    )
    sizes_df = sorted_df.groupBy("slot", col(_RANGE).alias("part")).agg(
        F.sum("count").alias("rows"),
        F.sum(nvl2("value", "count", lit(0))).alias("numbers"),
    )
    sizes_by_slot = defaultdict(list)
    for size in sorted(sizes_df.collect()):
        sizes_by_slot[size.slot].append(size)

    stats, requests = {}, []
    for slot, name in enumerate(columns):
        sizes = sizes_by_slot[slot]
        stats[name] = OrderStatistics(
            sum(size.rows for size in sizes), sum(size.numbers for size in sizes), {}
        )
        positions = set(get_positions(stats[name].row_count, stats[name].value_count))
        for size, offset in zip(
            sizes, accumulate((size.numbers for size in sizes), initial=0)
        ):
            in_partition = (
                position
                for position in positions
                if offset <= position < offset + size.numbers
            )
            requests += [
                {"slot": slot, "part": size.part, "at": pos - offset, "position": pos}
                for pos in in_partition
            ]

    for slot, position, value in _lookup_range_positions(sorted_df, requests).collect():
        stats[columns[slot]].values[position] = value
    return stats


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], q: float
) -> dict[str, float | None]:
    """Return each column's exact ``q`` quantile using linear interpolation, or None if it has no numeric values."""

    def get_position(value_count: int) -> Fraction:
        return exact_fraction(q) * (value_count - 1)

    def interpolate(column_stats: OrderStatistics) -> float | None:
        if not column_stats.value_count:
            return None
        position = get_position(column_stats.value_count)
        lower = Fraction(column_stats.values[floor(position)])
        upper = Fraction(column_stats.values[ceil(position)])
        return float(lower + (upper - lower) * (position % 1))

    stats = compute_order_statistics(
        df, columns, lambda _, n: (floor(get_position(n)), ceil(get_position(n)))
    )
    return {name: interpolate(column_stats) for name, column_stats in stats.items()}


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort ``df``. Spark samples the range bounds, so checkpoint the result to keep it stable."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumns(
        {_RANGE: spark_partition_id(), _SERIAL: monotonically_increasing_id()}
    )
    return materialize(indexed_df)


def _lookup_range_positions(
    sorted_df: DataFrame, requests: list[dict[str, int]]
) -> DataFrame:
    """For each request, return the value at zero-based index ``at`` within its column and range partition."""
    all_requests = array_literal(
        requests, "struct<slot int, part int, at bigint, position bigint>"
    )
    matching_requests = F.filter(
        all_requests, lambda req: (req.slot == col("slot")) & (req.part == col(_RANGE))
    )
    return (
        sorted_df.withColumn("requests", matching_requests)
        .filter("size(requests) > 0 AND value IS NOT NULL")
        .withColumn(
            "through",
            F.sum("count").over(Window.partitionBy("slot", _RANGE).orderBy("value")),
        )
        .withColumn("request", explode("requests"))
        .filter("request.at BETWEEN through - count AND through - 1")
        .select("slot", "request.position", "value")
    )
