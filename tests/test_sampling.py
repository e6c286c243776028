"""Test exact-size train/test splits and class weights."""

import math
from collections import Counter, defaultdict

import pytest

from rankcast.errors import InputError
from rankcast.functions.draws import hash_random_int
from rankcast.operators import sampling
from rankcast.plans import labelling
from rankcast.sources.tables import read_table
from tests.support import collect_as_dict, collect_keys_where, get_physical_plan, table


@pytest.mark.parametrize("rows", [0, 1, 5, 6, 15, 1001])
def test_random_split_holds_out_keys_with_lowest_hashes(spark, rows):
    keys_df = spark.range(rows).toDF("entry_id")
    keys_by_hash = [
        row.entry_id
        for row in keys_df.orderBy(hash_random_int(["entry_id"], "hold-out")).collect()
    ]
    test_keys = collect_keys_where(
        sampling.split_random(keys_df, "entry_id"), "is_test"
    )
    assert test_keys == sorted(keys_by_hash[: (rows + 4) // 5])


def test_split_depends_only_on_keys_and_seed(spark, monkeypatch):
    labelled = spark.range(30_000).selectExpr(
        "concat('k', id) AS entry_id", "int(id % 7 % 3) AS label"
    )

    def collect_test_keys(df, **options):
        return collect_keys_where(
            sampling.split_stratified(df, "entry_id", "label", **options), "is_test"
        )

    baseline_keys = collect_test_keys(labelled)
    assert len(baseline_keys) == 6000
    assert collect_test_keys(labelled, seed=1) != baseline_keys
    monkeypatch.setattr(sampling, "SORTABLE_ROWS", 1)
    assert collect_test_keys(labelled.repartition(5)) == baseline_keys


def test_class_quotas_use_largest_remainder_and_break_ties_by_lowest_label():
    assert sampling.compute_class_quotas({0: 6, 1: 5}) == {0: 2, 1: 1}
    assert sampling.compute_class_quotas({0: 2, 1: 3}) == {0: 0, 1: 1}
    assert sampling.compute_class_quotas({1: 7, 0: 7}) == {0: 2, 1: 1}


@pytest.mark.parametrize(
    ("label", "message"),
    [
        ("int(id = 0)", "fewer than 2 rows"),
        ("nullif(id % 2, 0)", "null"),
        ("id", "more than 1000 classes"),
    ],
)
def test_stratified_split_rejects_invalid_labels(spark, label, message):
    with pytest.raises(InputError, match=message):
        sampling.split_stratified(
            spark.range(1500).selectExpr("id", f"{label} AS label"), "id", "label"
        )


@pytest.mark.parametrize("job", [labelling.split_random, labelling.split_stratified])
@pytest.mark.parametrize("data", ["medium_data", "awkward_data"])
def test_split_jobs_hold_out_exactly_20_percent_without_bias_or_shuffle(
    spark, request, job, data
):
    data_dir = request.getfixturevalue(data)
    split_df = job(spark, data_dir)
    assert "Exchange" not in get_physical_plan(split_df)
    rows = (
        split_df.join(read_table(spark, data_dir, "entries"), "entry_id")
        .orderBy("entry_id")
        .collect()
    )
    assert sum(row.is_test for row in rows) == math.ceil(len(rows) / 5)
    flags_by_group = defaultdict(list)
    for position, row in enumerate(rows):
        for group in (
            ("year", row.year),
            ("country", row.country),
            ("tenth", 10 * position // len(rows)),
        ):
            flags_by_group[group].append(row.is_test)
    for flags in flags_by_group.values():
        assert len(flags) < 100 or abs(sum(flags) / len(flags) - 0.2) <= 2 / math.sqrt(
            len(flags)
        )
    if job is labelling.split_stratified:
        quotas = sampling.compute_class_quotas(Counter(row.label for row in rows))
        assert Counter(row.label for row in rows if row.is_test) == quotas
        assert collect_as_dict(split_df, "label", "class_test_rows") == quotas


def test_balanced_weights_give_each_class_equal_total_weight(spark):
    def compute_weights(labels):
        return collect_as_dict(
            sampling.add_balanced_weights(table(spark, "label int", labels), "label"),
            "label",
            "weight",
        )

    assert compute_weights([0] * 5 + [1] * 3) == pytest.approx({0: 0.8, 1: 4 / 3})
    assert compute_weights([1, 1]) == {1: 1}
