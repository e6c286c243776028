"""Build candidate rows for forecast scoring: one synthetic future song per entity."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, when

from rankcast.functions.numbers import to_flag
from rankcast.functions.sql import column
from rankcast.operators.aggregates import distinct_values
from rankcast.operators.cleaning import missing_columns, align_features
from rankcast.operators.encoding import Dictionaries, apply_encoding, one_hot_encode
from rankcast.operators.imputation import Fills
from rankcast.schema import FORECAST_YEAR

# Roster positions fill the first semi-final, then the second; draw positions wrap around at the slot count.
FIRST_HEAT_SIZE = 10
SEMI_SLOTS = 18
FINAL_SLOTS = 26

# Default feature values for a typical song, applied to every country in the roster.
TEMPLATE_SONG = {
    "age": 25,
    "gender": "Mixed",
    "language": "English",
    "style": "Pop",
    "bpm": 120.0,
    "energy": 0.7,
    "danceability": 0.6,
    "happiness": 0.5,
    "loudness": -5.0,
    "acousticness": 0.3,
    "instrumentalness": 0.1,
    "liveness": 0.2,
    "speechiness": 0.1,
    "backing_dancers": 2,
    "backing_singers": 1,
    "backing_instruments": 3,
    "key_change_10": 0,
    "instrument_10": 1,
    "favourite_10": 0,
}


def build_mean_candidates(
    df: DataFrame, entity: str, dictionaries: Dictionaries, means: Fills
) -> DataFrame:
    """Build one mean-imputed candidate row for each entity in ``df``.

    ``<entity>_code`` holds the encoded entity, and any other feature whose name contains ``entity`` is 0.
    The remaining features, including category codes, are set to their training mean.
    """
    encoded_df = apply_encoding(distinct_values(df, entity), dictionaries, "_code")
    fill_values = {
        name: 0.0 if entity in name.lower() else mean
        for name, mean in means.values.items()
        if name != entity
    }
    return align_features(
        encoded_df,
        missing_columns(encoded_df, fill_values),
        fill_values,
        keep=encoded_df.columns,
    )


def build_indicator_candidates(
    dictionaries: Dictionaries,
    entity: str,
    period: str = "year",
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Build a one-hot encoded candidate row in the forecast year for each entity in the dictionary."""
    entities = dictionaries.of(entity).select(
        lit(year).cast("bigint").alias(period), col("value").alias(entity)
    )
    return one_hot_encode(entities, dictionaries, entity)


def build_template_candidates(
    roster: DataFrame,
    host: str | None,
    defaults: Mapping[str, Any] = TEMPLATE_SONG,
    year: int = FORECAST_YEAR,
) -> DataFrame:
    """Build a template song per roster row, deriving its semi-final and draw positions from its roster position."""
    roster_index = col("roster_position").cast("bigint") - 1
    derived_cols = {
        "year": _typed_literal(year),
        "semi_final": when(roster_index < FIRST_HEAT_SIZE, 1)
        .otherwise(2)
        .cast("bigint"),
        "semi_draw_position": pmod(roster_index, SEMI_SLOTS) + 1,
        "final_draw_position": pmod(roster_index, FINAL_SLOTS) + 1,
        "host_10": to_flag(column("country") == lit(host)).cast("bigint"),
    }
    base_df = roster.select("country", "roster_position", "direct_qualifier_10")
    return base_df.withColumns(
        {
            **derived_cols,
            **{name: _typed_literal(value) for name, value in defaults.items()},
        }
    )


def _typed_literal(value: Any) -> Column:
    return lit(value).cast("bigint") if isinstance(value, int) else lit(value)
