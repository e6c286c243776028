"""Tests for row-level features, score formatting and labels, including boundary and missing values."""

import math
import random

import pytest

from rankcast.operators import features, labels
from rankcast.plans import features as feature_jobs
from rankcast.plans.labelling import label_random_control, split_random
from rankcast.sources.tables import read_table
from tests.support import (
    collect_as_dict,
    collect_keys_where,
    collect_sorted_rows,
    table,
)


@pytest.mark.parametrize(
    ("derive", "name", "expected"),
    [
        (features.draw_flags, "early_semi_position", [1, 2, 6]),
        (features.draw_flags, "late_semi_position", [3, 7]),
        (
            lambda df: features.draw_flags(df, missing=None),
            "early_semi_position",
            [1, 6],
        ),
        (features.age_flags, "young_performer", [1, 3, 6]),
        (features.age_flags, "experienced_performer", [2, 7]),
        (features.finalist_flags, "made_to_final", [1, 2, 3, 4, 5, 6]),
        (features.language_flags, "english_song", [1, 3, 4, 7]),
        (features.language_flags, "native_language", [2, 5, 6, 8]),
        (features.performer_flags, "male_performer", [1, 2, 4, 7, 8]),
        (
            lambda df: features.performer_flags(df, whole_word=True),
            "male_performer",
            [2, 4, 8],
        ),
        (
            lambda df: features.add_period_features(df, 2019),
            "recent_contest",
            [4, 5, 6, 7, 8],
        ),
        (labels.label_winner, "label", [1, 6]),
        (labels.label_top_n, "label", [1, 2, 4, 5, 6]),
        (lambda df: labels.label_top_n(df, n=3), "label", [1, 2, 5, 6]),
        (
            lambda df: labels.label_quantile(df, "final_total_points"),
            "label",
            [1, 5, 6],
        ),
        (labels.label_recent, "label", [4, 5, 6, 7]),
        (lambda df: labels.label_recent(df, fraction=0.1), "label", []),
        (
            lambda df: labels.label_recent(df, "final_place", 1),
            "label",
            [1, 2, 3, 4, 5, 6],
        ),
    ],
)
def test_flags_and_labels_match_expected_entries(songs, derive, name, expected):
    assert collect_as_dict(derive(songs), "entry_id", name) == {
        key: int(key in expected) for key in range(1, 9)
    }


def test_skips_features_with_missing_source_columns(spark, tmp_path):
    table(spark, "entry_id long", [1]).write.parquet(str(tmp_path / "entries.parquet"))
    for job in (
        feature_jobs.running_order_flags,
        feature_jobs.performer_features,
        feature_jobs.text_flags,
        feature_jobs.outcome_features,
        feature_jobs.period_features,
    ):
        assert collect_sorted_rows(job(spark, str(tmp_path))) == [(1,)]


def test_binary_flags_handle_int64_boundaries(spark):
    rows = [
        ("-1.9", 2**63 - 1),
        ("9223372036854775808", -(2**63)),
        ("-1e19", None),
        ("4e18", 0),
    ]
    flags_df = features.binary_flags(
        table(spark, "key_change_10 string, instrument_10 long", rows)
    )
    assert collect_sorted_rows(flags_df) == [
        (-1, 2**63 - 1),
        (0, -(2**63)),
        (0, 0),
        (4 * 10**18, 0),
    ]


def test_format_scores_matches_python_rounding(spark):
    rng = random.Random(5)
    near_ties = [step / 20_000 for step in range(20_001)]
    adjacent_floats = [
        math.nextafter(value, direction)
        for value in near_ties[1:400]
        for direction in (0, 1)
    ]
    scores_df = table(
        spark,
        "score double",
        [*near_ties, *adjacent_floats, 5e-324, *(rng.random() for _ in range(999))],
    )
    scores_df = features.format_scores(scores_df, "score", "percent", "percent")
    for score, percent, decimal in features.format_scores(
        scores_df, "score", "decimal", "decimal", 3
    ).collect():
        assert (percent, decimal) == (f"{100 * score:.2f}%", f"{score:.3f}")


def test_label_auto_follows_source_priority_and_warns_on_weak_sources(spark, caplog):
    songs = spark.range(10).selectExpr(
        "id AS entry_id",
        "id + 10 AS final_place",
        "id AS final_total_points",
        "if(id = 1, '1.0', '-') AS qualified_10",
        "id = 2 AS winner",
        "id + 2 AS place",
        "2010 - id AS year",
    )
    for source, expected in zip(
        labels.LABEL_SOURCES, [[0], [7, 8, 9], [1], [2], [0, 1], [0, 1, 2]]
    ):
        assert not caplog.text
        assert (
            collect_keys_where(labels.label_auto(songs, "entry_id"), "label = 1")
            == expected
        )
        songs = songs.drop(source)
    assert "'year'" in caplog.text
    assert collect_sorted_rows(
        labels.label_auto(songs, "entry_id")
    ) == collect_sorted_rows(labels.label_random(songs, "entry_id"))
    assert "'random'" in caplog.text


@pytest.mark.parametrize("group", ["year", "country", "is_test"])
def test_control_labels_are_independent_of_features_and_test_split(
    spark, medium_data, group
):
    songs = read_table(spark, medium_data, "entries").join(
        split_random(spark, medium_data), "entry_id"
    )
    labelled_df = songs.join(label_random_control(spark, medium_data), "entry_id")
    for row in (
        labelled_df.groupBy(group)
        .agg({"label": "avg", "*": "count"})
        .filter("`count(1)` >= 100")
        .collect()
    ):
        assert abs(row["avg(label)"] - 0.3) <= 5 * math.sqrt(0.21 / row["count(1)"])
