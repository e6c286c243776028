"""Test exact ranks, quantiles and top-k computed across many partitions."""

import random

import numpy as np
import pytest
from rankcast.operators.cleaning import filter_finalists
from rankcast.operators.ordering import exact_quantiles
from tests.support import table


@pytest.mark.parametrize("q", [0, 0.3, 0.5, 0.7, 1])
def test_quantiles_match_numpy(spark, many_tasks, q):
    rng = random.Random(2)
    rows = [
        (rng.gauss(0, 1), rng.choice([None, 0, 0, rng.randrange(50)]), None)
        for _ in range(1000)
    ]
    quantiles = exact_quantiles(
        table(spark, "a double, b long, c string", rows), ["a", "b", "c"], q
    )
    assert quantiles["a"] == pytest.approx(
        np.quantile([row[0] for row in rows], q), rel=1e-12
    )
    assert quantiles["b"] == pytest.approx(
        np.quantile([row[1] for row in rows if row[1] is not None], q)
    )
    assert quantiles["c"] is None


def test_median_is_interpolated_across_partition_boundary(spark, many_tasks):
    assert exact_quantiles(table(spark, "a long", [10, 1, 3, 2]), ["a"], 0.5) == {
        "a": 2.5
    }
