"""Jobs that derive per-entry features. Features whose source column is missing are skipped."""

from pyspark.sql import DataFrame, SparkSession

from rankcast.operators import features
from rankcast.operators.cleaning import fill_constant, present_columns
from rankcast.plans.sql_parts import select_list_sql, parsed, whole, zero_filled
from rankcast.plans.state import resolve_state_folder
from rankcast.schema import (
    BACKING_COUNTS,
    ENTRY_KEY,
    RUNNING_ORDER_COLUMNS,
    VOTE_COLUMNS,
)
from rankcast.sources.published import publish_metadata
from rankcast.sources.tables import read_table


def running_order_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each entry's semi-final and its early or late draw position in the semi-final and final."""
    entries = _select_with_key(
        read_table(spark, data_dir, "entries"), *RUNNING_ORDER_COLUMNS
    )
    return features.draw_flags(features.semi_flags(entries))


RUNNING_ORDER_FLAGS_SQL = f"""
SELECT
    *,
    (semi_final = 1)::INTEGER AS in_semi_1,
    (semi_final = 2)::INTEGER AS in_semi_2,
    (semi_draw_position <= 8)::INTEGER AS early_semi_position,
    (semi_draw_position >= 15)::INTEGER AS late_semi_position,
    (final_draw_position <= 13)::INTEGER AS early_final_position,
    (final_draw_position >= 20)::INTEGER AS late_final_position
FROM (SELECT entry_id, {select_list_sql(RUNNING_ORDER_COLUMNS, zero_filled)} FROM entries)
"""


def performer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each entry's age group flags, binary stage attributes and backing performer counts."""
    entries = read_table(spark, data_dir, "entries")
    return _select_with_key(
        features.backing_counts(features.binary_flags(features.age_flags(entries))),
        "age",
        "young_performer",
        "experienced_performer",
        "is_direct_qualifier",
        "is_host_country",
        "key_change_10",
        "instrument_10",
        "favourite_10",
        *(f"{name}_count" for name in BACKING_COUNTS),
    )


PERFORMER_FEATURES_SQL = f"""
SELECT
    entry_id,
    years_old AS age,
    (years_old <= 25)::INTEGER AS young_performer,
    (years_old >= 35)::INTEGER AS experienced_performer,
    {whole("direct_qualifier_10")} AS is_direct_qualifier,
    {whole("host_10")} AS is_host_country,
    {select_list_sql(["key_change_10", "instrument_10", "favourite_10"], whole)},
    {select_list_sql(BACKING_COUNTS, whole, "_count")}
FROM (SELECT *, coalesce({parsed("age")}, 25) AS years_old FROM entries)
"""


def text_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive language, style and performer flags from keywords in each entry's free-text columns."""
    text_cols = ("language", "style", "gender")
    entries = _select_with_key(read_table(spark, data_dir, "entries"), *text_cols)
    flagged_df = features.performer_flags(
        features.style_flags(features.language_flags(entries))
    )
    with_whole_word_df = features.add_keyword_flags(
        flagged_df, "gender", {"male_whole_word": "male"}, whole_word=True
    )
    return with_whole_word_df.drop(*text_cols)


_ASCII_LOWER = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TEXT_FLAGS_SQL = f"""
SELECT
    entry_id,
    contains(language, 'english')::INTEGER AS english_song,
    1 - english_song AS native_language,
    contains(style, 'pop')::INTEGER AS style_pop,
    contains(style, 'dance')::INTEGER AS style_dance,
    contains(style, 'folk')::INTEGER AS style_folk,
    contains(style, 'rock')::INTEGER AS style_rock,
    contains(gender, 'female')::INTEGER AS female_performer,
    contains(gender, 'male')::INTEGER AS male_performer,
    contains(gender, 'group')::INTEGER AS group_performer,
    regexp_matches(gender, '(^|[^a-z])male($|[^a-z])')::INTEGER AS male_whole_word
FROM (SELECT entry_id, {select_list_sql(["language", "style", "gender"], _ASCII_LOWER.format)} FROM entries)
"""


def outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each entry's finalist and qualification flags, and fill missing points and votes with 0."""
    entries = fill_constant(
        read_table(spark, data_dir, "entries"), dict.fromkeys(VOTE_COLUMNS, 0)
    )
    features_df = features.binary_flags(
        features.finalist_flags(entries), {"qualified": "qualified_10"}
    )
    return _select_with_key(
        features_df,
        "made_to_final",
        "final_total_points_filled",
        "qualified",
        *VOTE_COLUMNS,
    )


OUTCOME_FEATURES_SQL = f"""
SELECT
    entry_id,
    (final_total_points IS NOT NULL)::INTEGER AS made_to_final,
    coalesce(final_total_points, 0) AS final_total_points_filled,
    {whole("qualified_10")} AS qualified,
    {select_list_sql(VOTE_COLUMNS, whole)}
FROM entries
"""


def period_features(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Derive each entry's years since the first contest, decade and era flags, and save the first year."""
    entries = _select_with_key(read_table(spark, data_dir, "entries"), "year")
    first_year = features.get_min_period(entries)
    publish_metadata(
        spark,
        resolve_state_folder(spark, folder, "first year"),
        {"first_year": first_year},
    )
    return features.add_period_features(entries, first_year)


PERIOD_FEATURES_SQL = """
SELECT
    entry_id,
    year,
    year - min(year) OVER () AS years_since_first,
    (floor(year / 10) * 10)::BIGINT AS decade,
    coalesce(year >= 2010, false)::INTEGER AS modern_era,
    coalesce(year >= 2020, false)::INTEGER AS recent_contest
FROM entries
"""


def _select_with_key(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(ENTRY_KEY, *present_columns(df, columns))
