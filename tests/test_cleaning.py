"""Tests for numeric parsing, projection, filtering and profiling."""

import hypothesis
import pytest
from hypothesis import strategies as st

from rankcast.errors import InputError
from rankcast.operators import cleaning, profiling
from rankcast.sources.tables import read_table
from tests.plain_csv import parse_number
from tests.support import (
    collect_as_dict,
    collect_keys_where,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


@hypothesis.settings(max_examples=15, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(st.text("0123456789+-.eE dfxN,\n", max_size=7), min_size=100, max_size=200)
)
def test_to_numeric_parses_only_finite_decimals(spark, texts):
    texts = [
        *texts,
        "9" * 400,
        "9" * 300,
        "1e308",
        "1e309",
        "-1e-999",
        "0." + "1" * 400,
    ]
    parsed_df = cleaning.to_numeric(
        table(spark, "key long, text string", enumerate(texts)), ["text"]
    )
    assert collect_as_dict(parsed_df, "key", "text") == dict(
        enumerate(map(parse_number, texts))
    )


def test_to_numeric_nulls_non_finite_values_and_escapes_column_names(spark):
    df = table(spark, "`a.b ``c` double", [float("nan"), float("-inf"), 2.0])
    assert collect_sorted_rows(cleaning.to_numeric(df, ["a.b `c", "absent"])) == [
        (None,),
        (None,),
        (2.0,),
    ]


def test_sentinels_to_null_requires_exact_match(spark):
    cleaned_df = cleaning.sentinels_to_null(
        table(spark, "cell string", ["-", "", "-5", " - "])
    )
    assert collect_sorted_rows(cleaned_df) == [(None,), (None,), (" - ",), ("-5",)]


def test_select_and_rename_columns(songs):
    assert cleaning.select_columns(
        songs, ["year", "age", "bpm"], drop=["age", "absent"]
    ).columns == ["year", "bpm"]
    assert (
        cleaning.rename_columns(songs, {"year": "season", "absent": "x"}).columns[1]
        == "season"
    )
    assert cleaning.select_by_type(songs, "numeric").columns == [
        "entry_id",
        "year",
        "final_place",
        "age",
    ]
    assert "country" in cleaning.select_by_type(songs, "text").columns


def test_align_features_matches_columns_by_name(songs):
    aligned_df = cleaning.align_features(
        songs, ["new", "bpm", "age"], {"new": 1, "bpm": 2, "age": 3}, ["entry_id"]
    )
    assert collect_sorted_rows(aligned_df)[1:3] == [(2, 1, 100, 35), (3, 1, 2, 3)]


def test_fill_constant_replaces_missing_and_non_numeric_values(songs):
    assert collect_keys_where(
        cleaning.fill_constant(songs, {"bpm": 0, "absent": 1}), "bpm = 0"
    ) == [3, 8]


def test_require_columns_reports_missing_columns_and_empty_tables(songs):
    assert cleaning.require_columns(songs, ["year"], non_empty=True) is songs
    with pytest.raises(InputError, match="style, energy"):
        cleaning.require_columns(songs, ["style", "year", "energy"])
    with pytest.raises(InputError, match="songs has no usable rows"):
        cleaning.require_columns(songs.limit(0), [], non_empty=True, table="songs")


def test_select_measure_falls_back_per_table_not_per_row(songs, caplog):
    both_measures_df = songs.selectExpr("*", "entry_id AS semi_total_points")
    assert collect_keys_where(
        cleaning.select_measure(both_measures_df), "total_points >= 100"
    ) == [1, 2, 3, 4, 5, 6]
    assert cleaning.select_measure(both_measures_df).count() == 6
    assert not caplog.text
    assert (
        cleaning.select_measure(both_measures_df.drop("final_total_points")).count()
        == 8
    )
    assert "using semi_total_points" in caplog.text
    with pytest.raises(InputError, match="points column"):
        cleaning.select_measure(songs.drop("final_total_points"))


def test_filter_finalists_and_latest_period(songs):
    assert collect_keys_where(cleaning.filter_finalists(songs), "true") == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert collect_keys_where(cleaning.filter_latest_period(songs), "true") == [
        4,
        5,
        6,
        7,
    ]
    assert cleaning.filter_latest_period(songs.limit(0)).count() == 0


def test_filters_are_pushed_down_to_scan(spark, small_data, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    latest_df = cleaning.filter_latest_period(
        cleaning.filter_finalists(read_table(spark, small_data, "entries"))
    )
    pushed_filters = get_physical_plan(latest_df).partition("PushedFilters")[2]
    assert "EqualTo(year," in pushed_filters
    assert "IsNotNull(final_total_points)" in pushed_filters


def test_profiling_summaries(songs):
    assert collect_sorted_rows(profiling.get_table_shape(songs)) == [
        (8, 10, songs.columns)
    ]
    assert profiling.collect_null_counts(
        songs.select("year", "final_place"), only_missing=True
    ) == {"final_place": 2}
    assert collect_keys_where(
        profiling.preview(songs, ["country", "entry_id"], 3), "true"
    ) == [2, 5, 8]
    assert collect_sorted_rows(profiling.get_top_values(songs, ["year"], 2)) == [
        ("year", 1, "2021", 4),
        ("year", 2, "2019", 3),
    ]
    assert collect_sorted_rows(profiling.summarize_dataset(songs)) == [
        (8, 10, 2019, 2021, 5, ["Italy", "Malta", "Sweden"], [2, 2, 2])
    ]
    assert collect_sorted_rows(profiling.summarize_dataset(songs.select("age"))) == [
        (8, 1, None, None, 0, [], [])
    ]
