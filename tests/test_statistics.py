"""Test group statistics, imputation, scaling and feature scores against hand-computed values."""

import math
import random

import pytest

from rankcast.operators import aggregates, history
from rankcast.operators.cleaning import filter_finalists
from rankcast.operators.features import add_ratio_features
from rankcast.operators.imputation import impute_mean, impute_median
from rankcast.operators.joins import attach_group_stats
from rankcast.operators.scaling import standardize
from rankcast.operators.selection import anova_f_scores, select_k_best
from tests.support import assert_same_rows, collect_as_dict, collect_sorted_rows, table


def test_entity_and_period_statistics_and_ratios(songs):
    finalists = filter_finalists(songs)
    country_stats = aggregates.entity_stats(finalists)
    year_stats = aggregates.period_stats(finalists)
    assert collect_sorted_rows(country_stats) == [
        ("Italy", 300, 400, 200, 2, 2),
        ("Malta", 100, 100, 100, 1, 1),
        ("Norway", 400, 400, 400, 1, 1),
        ("Sweden", 200, 300, 100, 2, 2),
    ]
    assert collect_sorted_rows(year_stats) == [(2019, 200, 300, 3), (2021, 300, 400, 3)]
    ratios = add_ratio_features(
        attach_group_stats(
            attach_group_stats(finalists, country_stats, ["country"]),
            year_stats,
            ["year"],
        )
    )
    row = (
        ratios.filter("entry_id = 4")
        .select("points_ratio", "points_vs_year_mean", "consistency")
        .first()
    )
    assert tuple(row) == pytest.approx((1 / 3, 1 / 3, 1))


def test_undefined_history_statistics_default_to_zero(songs):
    assert_same_rows(
        history.compute_entity_history(songs).collect(),
        [
            ("Atlantis", 0, 0, 0, 0, 0),
            ("Italy", 2, 2, 0, 300, 1),
            ("Malta", 11, 1, 0, 100, 0.5),
            ("Norway", 1, 1, 0, 400, 1),
            ("Sweden", 2.5, 2, math.sqrt(4.5), 200, 1),
        ],
    )


def test_mode_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    rows = [
        ("a", 2, 1.0),
        ("a", 1, 3.0),
        ("a", None, None),
        ("a", None, 8.0),
        ("b", None, None),
        (None, 5, 1.0),
    ]
    df = table(spark, "key string, code long, level double", rows)
    assert collect_sorted_rows(aggregates.group_mode(df, ["key"], "code")) == [
        ("a", 1, 1, 4),
        ("b", 0, 0, 1),
    ]
    snapshots = aggregates.entity_snapshot(df, "key", [], ["level"], "code")
    assert collect_sorted_rows(snapshots) == [("a", 4, 1), ("b", None, 0)]
    assert collect_sorted_rows(aggregates.distinct_values(df, "key")) == [
        ("a",),
        ("b",),
    ]


def test_imputers_are_fitted_once_and_applied_to_new_rows(spark, songs):
    imputed_df, means = impute_mean(songs, ["bpm", "language", "absent"])
    assert means.values == pytest.approx({"bpm": 710 / 6, "language": 0})
    assert collect_as_dict(imputed_df, "entry_id", "bpm")[3] == pytest.approx(710 / 6)
    _, medians = impute_median(songs, ["bpm", "language"])
    assert medians.values == {"bpm": 115, "language": 0}
    assert collect_sorted_rows(
        medians.transform(table(spark, "bpm string", ["-", "1"]))
    ) == [(1,), (115,)]
    assert impute_median(songs, ["bpm"], approximate=True)[1].values["bpm"] in (
        110,
        120,
    )


def test_scaling_uses_population_standard_deviation(spark):
    df = table(
        spark, "x double, flat double", [(1, 0.1), (2, 0.1), (3, 0.1), (10, None)]
    )
    scaled_df, scaler = standardize(df, ["x", "flat"])
    assert scaler.means == {"x": 4, "flat": 0.1}
    assert scaler.deviations == pytest.approx({"x": 3.535534, "flat": 1})
    assert collect_sorted_rows(scaled_df)[2:] == [
        (pytest.approx(-1 / 3.535534), 0),
        (pytest.approx(6 / 3.535534), None),
    ]


def test_anova_f_scores_and_edge_cases(spark):
    rows = [
        (x // 4, x, 0.1 if x != 2 else None, 0.1 + x // 4, x)
        for x in (1, 2, 3, 5, 6, 7)
    ]
    df = table(
        spark, "label int, x double, flat double, perfect double, twin double", rows
    )
    features = df.columns[1:]
    scores = dict(anova_f_scores(df, features, "label").collect())
    assert scores == {
        "x": pytest.approx(24),
        "flat": None,
        "perfect": math.inf,
        "twin": pytest.approx(24),
    }
    assert [select_k_best(df, features, "label", k) for k in (1, 2, 3, 9)] == [
        ["perfect"],
        ["perfect", "twin"],
        ["x", "perfect", "twin"],
        features,
    ]
    assert (
        anova_f_scores(df.filter("label = 0"), ["x"], "label").first().f_score is None
    )
    assert (
        anova_f_scores(df.filter("x IN (1, 7)"), ["x"], "label").first().f_score is None
    )


def test_f_score_is_numerically_stable_with_large_offset(spark):
    rng = random.Random(4)
    rows = [(key % 3, rng.randrange(100) + key % 3) for key in range(20_000)]
    df = table(spark, "label int, x double", rows).selectExpr(
        "*", "x + 1e13 AS shifted"
    )
    scores = dict(anova_f_scores(df, ["x", "shifted"], "label").collect())
    assert scores["shifted"] == pytest.approx(scores["x"], rel=1e-9)


def test_one_pass_f_scores_match_scores_after_mean_imputation(spark):
    column_exprs = {
        "gappy": "if(id % 7 = 0, NULL, id % 3 + id % 11 / 7)",
        "far": "1000000000 + id % 10",
        "class_without_values": "if(id % 3 = 0, NULL, id % 3 + id % 2)",
        "constant": "if(id % 5 = 0, NULL, 0.1D)",
        "separating": "id % 3",
        "empty": "double(NULL)",
    }
    df = spark.range(500).selectExpr(
        "id % 3 AS label", *(f"{sql} AS {name}" for name, sql in column_exprs.items())
    )
    imputed_df, _ = impute_mean(df, list(column_exprs))
    scores = anova_f_scores(df, list(column_exprs), "label", one_pass=True)
    assert_same_rows(
        scores.collect(),
        anova_f_scores(imputed_df, list(column_exprs), "label").collect(),
    )
