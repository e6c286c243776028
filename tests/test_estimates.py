"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rankcast.operators.sketches import find_frequent_values
from rankcast.plans import estimates
from rankcast.plans.labelling import approx_points_label
from rankcast.schema import AUDIO_MEASURES, DESCRIPTIVE_COLUMNS
from tests.plain_csv import parse_number


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def entries(data_dir):
    return pq.read_table(Path(data_dir) / "entries.parquet").to_pydict()


def assert_estimates_within_bounds(
    estimated_counts: dict, exact_counts: Counter
) -> None:
    n = exact_counts.total()
    assert {name for name, count in exact_counts.items() if count > 0.001 * n} <= set(
        estimated_counts
    )
    for name, estimate in estimated_counts.items():
        assert exact_counts[name] >= 0.0005 * n
        assert abs(estimate - exact_counts[name]) <= 0.00025 * n


def test_approx_medians(spark, data_dir, entries):
    rows = estimates.approx_audio_medians(spark, data_dir).collect()
    assert sorted(row.measure for row in rows) == sorted(AUDIO_MEASURES)
    for measure, value_count, fill_count, median in rows:
        numbers = [
            number
            for number in map(parse_number, entries[measure])
            if number is not None
        ]
        assert (value_count, fill_count) == (
            len(numbers),
            len(entries[measure]) - len(numbers),
        )
        assert median in (numbers or [None])
        assert sum(number < median for number in numbers) <= 0.501 * len(numbers) + 1
        assert sum(number > median for number in numbers) <= 0.501 * len(numbers) + 1


def test_approx_points_label(spark, data_dir, entries):
    rows = approx_points_label(spark, data_dir).collect()
    expected = {
        key: points or 0
        for key, points in zip(entries["entry_id"], entries["final_total_points"])
    }
    assert {row.entry_id: row.points for row in rows} == expected
    assert len({row.threshold for row in rows}) <= 1
    assert all(row.label == (row.points >= row.threshold) for row in rows)
    assert sum(row.points < row.threshold for row in rows) <= 0.701 * len(rows) + 1
    assert sum(row.points > row.threshold for row in rows) <= 0.301 * len(rows) + 1


def test_approx_distinct_counts(spark, data_dir, entries):
    rows = estimates.approx_category_counts(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == sorted(DESCRIPTIVE_COLUMNS)
    for name, value_count, estimate in rows:
        values = [value for value in entries[name] if value is not None]
        assert value_count == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))


def test_approx_frequent_artists(spark, data_dir, entries):
    estimated_counts = dict(
        estimates.approx_frequent_artists(spark, data_dir).collect()
    )
    assert_estimates_within_bounds(
        estimated_counts,
        Counter(name for name in entries["artist_name"] if name is not None),
    )


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 3 = 1 THEN concat('rare ', id)
        ELSE concat('band ', int(sqrt(pmod(xxhash64(id), 250000)))) END"""
    names_df = spark.range(600_000, numPartitions=6).selectExpr(f"{name_expr} AS name")
    exact_counts = Counter(names_df.toArrow()["name"].to_pylist())
    assert_estimates_within_bounds(
        dict(find_frequent_values(names_df, "name", 0.001).collect()), exact_counts
    )
