"""Jobs that apply ordinal and one-hot encoding to the descriptive columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, isnull, lit

from rankcast.functions.numbers import to_flag
from rankcast.functions.text import MISSING_MARKERS
from rankcast.operators import encoding
from rankcast.plans.sql_parts import category, ordinal_code_sql, select_list_sql
from rankcast.plans.state import resolve_state_folder
from rankcast.schema import CANDIDATE_KEY, DESCRIPTIVE_COLUMNS, ENTRY_KEY
from rankcast.sources.published import publish_table
from rankcast.sources.tables import read_table

_CODE_COLUMNS = [f"{name}_encoded" for name in DESCRIPTIVE_COLUMNS]
_INDICATOR_PREFIX = "Country"


def category_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sorted value-to-code dictionary for each descriptive column, including names and titles."""
    return _fit_dictionaries(read_table(spark, data_dir, "entries")).table


CATEGORY_DICTIONARIES_SQL = f"""
SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code
FROM (UNPIVOT (SELECT {select_list_sql(DESCRIPTIVE_COLUMNS, category)} FROM entries)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
GROUP BY column_name, value
"""


def encode_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each descriptive column of the entries as consecutive integer codes."""
    entries = read_table(spark, data_dir, "entries").select(
        ENTRY_KEY, *DESCRIPTIVE_COLUMNS
    )
    return encoding.apply_encoding(entries, _fit_dictionaries(entries), suffix="").toDF(
        ENTRY_KEY, *_CODE_COLUMNS
    )


ENCODE_TEXT_COLUMNS_SQL = f"""
SELECT entry_id, {select_list_sql(DESCRIPTIVE_COLUMNS, lambda name: ordinal_code_sql(category(name)), "_encoded")} FROM entries
"""


def encode_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode candidates with dictionaries fitted on past entries. Unseen values get 0 and decode to the first value."""
    dictionaries = _fit_dictionaries(read_table(spark, data_dir, "entries"))
    candidates = read_table(spark, data_dir, "candidates").select(
        CANDIDATE_KEY, *DESCRIPTIVE_COLUMNS
    )
    encoded_df = encoding.apply_encoding(
        candidates, dictionaries, suffix="", unseen=None
    )
    encoded_df = encoded_df.toDF(CANDIDATE_KEY, *_CODE_COLUMNS)
    with_unseen_count_df = encoded_df.withColumn(
        "unseen_count", sum(to_flag(isnull(name)) for name in _CODE_COLUMNS)
    )
    filled_df = with_unseen_count_df.fillna(0, _CODE_COLUMNS)
    return encoding.decode_labels(
        filled_df, dictionaries, "country", "country_encoded", "country_decoded"
    )


_CODE_OF_COLUMN = "coalesce(max(code) FILTER (column_name = '{}'), 0)"

ENCODE_CANDIDATES_SQL = f"""
WITH dictionaries AS ({CATEGORY_DICTIONARIES_SQL}),
cells AS (
    UNPIVOT (SELECT candidate_id, {select_list_sql(DESCRIPTIVE_COLUMNS, category)} FROM candidates)
    ON COLUMNS(* EXCLUDE (candidate_id)) INTO NAME column_name VALUE value),
coded AS (
    SELECT
        candidate_id,
        {select_list_sql(DESCRIPTIVE_COLUMNS, _CODE_OF_COLUMN.format, "_encoded")},
        count(*) FILTER (code IS NULL)::INTEGER AS unseen_count
    FROM cells LEFT JOIN dictionaries USING (column_name, value)
    GROUP BY candidate_id)
SELECT coded.*, value AS country_decoded
FROM coded LEFT JOIN dictionaries ON column_name = 'country' AND code = country_encoded
"""


def one_hot_countries(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """One-hot encode each entry's country and save the ordered indicator names."""
    entries = read_table(spark, data_dir, "entries").select(
        ENTRY_KEY, "year", "country"
    )
    dictionaries = encoding.fit_dictionaries(entries, ["country"])
    indicator_names_df = encoding.indicator_names(
        dictionaries, "country", _INDICATOR_PREFIX
    )
    publish_table(
        indicator_names_df, resolve_state_folder(spark, folder, "indicator names")
    )
    encoded_df = encoding.one_hot_encode(entries, dictionaries, "country")
    active_indicator_name = concat(lit(f"{_INDICATOR_PREFIX}_"), "country").alias(
        "hot_name"
    )
    return encoded_df.select(ENTRY_KEY, "year", active_indicator_name, "indicators")


ONE_HOT_COUNTRIES_SQL = """
WITH known AS (SELECT list(DISTINCT country ORDER BY country) AS names FROM entries WHERE country IS NOT NULL)
SELECT entry_id, year, 'Country_' || country AS hot_name,
    [(name IS NOT DISTINCT FROM country)::INTEGER FOR name IN coalesce(names, [])] AS indicators
FROM (SELECT entry_id, year, country, (SELECT names FROM known) AS names FROM entries)
"""


def _fit_dictionaries(entries: DataFrame) -> encoding.Dictionaries:
    return encoding.fit_dictionaries(
        entries, DESCRIPTIVE_COLUMNS, encoding.UNKNOWN, MISSING_MARKERS
    )
