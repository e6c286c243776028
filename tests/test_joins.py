"""Test lookup joins of any size, skewed join keys, and merging sources on their common keys."""

import pytest
from pyspark.sql.functions import spark_partition_id

from rankcast.operators import joins
from rankcast.plans import merging
from tests.support import (
    collect_as_dict,
    collect_keys_where,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def test_contest_join_drops_unmatched_years_and_region_join_keeps_all_rows(
    spark, songs
):
    contests = table(
        spark, "year long, country string", [(2019, "Israel"), (2021, "Netherlands")]
    )
    joined = joins.join_contests(songs, contests)
    assert joined.columns == [*songs.columns, "country_contest"]
    assert collect_keys_where(joined, "true") == [1, 2, 3, 4, 5, 6, 7]
    regions = joins.join_regions(
        songs, table(spark, "country string, region string", [("Malta", "South")])
    )
    assert (regions.count(), collect_keys_where(regions, "region = 'South'")) == (
        8,
        [3, 7],
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, songs, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    small_df, large_df = (
        table(spark, "country string, note string", [("Malta", "x" * size)])
        for size in (10, 2000)
    )
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(songs, small_df, ["country"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(songs, large_df, ["country"])
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skewed_and_null_keys_are_spread_across_partitions_without_row_loss(
    spark, no_broadcast, how
):
    facts = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup = spark.range(4000).selectExpr("int(id div 2) AS key", "id AS value")
    joined = joins.lookup_join(facts, lookup, ["key"], how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        facts.join(lookup, "key", how), "id", "key", "value"
    )
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_lookup_with_default_accepts_dict(songs):
    regions = joins.lookup_with_default(songs, "country", {"Malta": "South"}, "region")
    assert collect_sorted_rows(regions.groupBy("region").count()) == [
        ("South", 2),
        ("Unknown", 6),
    ]


def test_attach_first_row_adds_nulls_for_empty_table(spark, songs):
    attached = joins.attach_first_row(
        songs, table(spark, "year long, host string", []), "contest"
    )
    assert attached.columns == [*songs.columns, "host_contest"]
    assert collect_sorted_rows(attached, "host_contest") == [(None,)] * 8


def test_auto_join_uses_contests_as_base_on_tie_and_suffixes_duplicate_columns(spark):
    contests = table(spark, "year long, note string", [(1, "c1"), (2, "c2"), (3, "c3")])
    entries = table(
        spark,
        "year long, country string, note string",
        [(1, "A", "s1"), (1, "B", "s2"), (9, "A", "s3")],
    )
    countries = table(spark, "country string, note string", [("A", "r1")])
    merged = joins.auto_join(contests, countries, entries)
    assert merged.columns == ["year", "note", "country", "note_song", "note_country"]
    assert collect_sorted_rows(merged) == [
        (1, "c1", "A", "s1", "r1"),
        (1, "c1", "B", "s2", None),
        (2, "c2", None, None, None),
        (3, "c3", None, None, None),
    ]


def test_auto_join_picks_join_key_per_source_or_falls_back_to_first_row(spark, songs):
    contests = table(spark, "motto string", ["first", "second"]).coalesce(1)
    countries = table(
        spark, "year long, country string, jurors long", [(2019, "Malta", 5)]
    )
    merged = joins.auto_join(contests, countries, songs)
    assert set(collect_as_dict(merged, "entry_id", "motto_contest").values()) == {
        "first"
    }
    assert collect_keys_where(merged, "jurors = 5") == [3]
    assert (
        joins.auto_join(contests.limit(0), countries.limit(0), songs).columns
        == songs.columns
    )


def test_missing_source_yields_null_columns(spark, songs, tmp_path):
    songs.write.parquet(str(tmp_path / "entries.parquet"))
    merged = merging.load_and_merge_sources(spark, str(tmp_path))
    assert collect_sorted_rows(merged, "host", "region") == [(None, None)] * 8
