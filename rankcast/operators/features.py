"""Row-level feature engineering.

Numeric strings are parsed first, flags are 0 or 1 and never null, and features with a missing source
column are skipped, so the same operators work on historical songs, new songs and partial deliveries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, try_divide, try_subtract, zeroifnull

from rankcast.functions.numbers import to_flag, number, truncate_to_long
from rankcast.functions.sql import column
from rankcast.functions.text import contains_keyword, fixed_decimals, percentage
from rankcast.operators.cleaning import present_columns
from rankcast.schema import BACKING_COUNTS

ScoreStyle = Literal["percent", "decimal"]

# Inclusive draw position thresholds for each show: (last early position, first late position).
DRAW_BOUNDS = {"semi": (8, 15), "final": (13, 20)}

# Maps each binary feature to its source column.
BINARY_SOURCES = {
    "is_direct_qualifier": "direct_qualifier_10",
    "is_host_country": "host_10",
    "qualified": "qualified_10",
    "key_change_10": "key_change_10",
    "instrument_10": "instrument_10",
    "favourite_10": "favourite_10",
}

# Keywords matched against the style and gender columns.
STYLE_KEYWORDS = ("pop", "dance", "folk", "rock")
PERFORMER_KEYWORDS = ("female", "male", "group")


def add_ratio_features(
    df: DataFrame, points: str = "final_total_points", eps: float = 1e-6
) -> DataFrame:
    """Add ratios of points to the row's entity and period statistics. Division by zero yields null.

    ``consistency`` is the entity's points range divided by its mean, so higher values mean less consistent.
    """

    def safe_divide(numerator: Column, denominator_col: str) -> Column:
        return try_divide(numerator, col(denominator_col) + eps)

    return df.withColumns(
        {
            "points_ratio": safe_divide(column(points), "max_points"),
            "points_vs_year_mean": safe_divide(column(points), "year_mean_points"),
            "consistency": safe_divide(
                col("max_points").cast("double") - col("min_points"), "mean_points"
            ),
        }
    )


def semi_flags(df: DataFrame) -> DataFrame:
    """Add a flag for each semi-final. A null ``semi_final`` is filled with 0."""
    return _derive_from_numeric(
        df,
        "semi_final",
        0,
        lambda semi: {"in_semi_1": to_flag(semi == 1), "in_semi_2": to_flag(semi == 2)},
    )


def draw_flags(
    df: DataFrame,
    bounds: Mapping[str, tuple[int, int]] = DRAW_BOUNDS,
    missing: int | None = 0,
) -> DataFrame:
    """Add early and late draw flags. Null positions count as early by default; ``missing=None`` disables this."""

    def make_flag_builder(
        show: str, early_max: int, late_min: int
    ) -> Callable[[Column], dict[str, Column]]:
        return lambda position: {
            f"early_{show}_position": to_flag(position <= early_max),
            f"late_{show}_position": to_flag(position >= late_min),
        }

    for show, (early_max, late_min) in bounds.items():
        df = _derive_from_numeric(
            df,
            f"{show}_draw_position",
            missing,
            make_flag_builder(show, early_max, late_min),
        )
    return df


def age_flags(
    df: DataFrame, young: int = 25, experienced: int = 35, missing: int | None = 25
) -> DataFrame:
    """Add lead performer age flags. Null ages count as young by default; ``missing=None`` disables this."""
    return _derive_from_numeric(
        df,
        "age",
        missing,
        lambda age: {
            "young_performer": to_flag(age <= young),
            "experienced_performer": to_flag(age >= experienced),
        },
    )


def binary_flags(
    df: DataFrame, sources: Mapping[str, str] = BINARY_SOURCES
) -> DataFrame:
    """Convert binary attributes to integers, truncating toward zero and filling nulls with 0."""
    return df.withColumns(
        {
            name: truncate_to_long(number(df, source))
            for name, source in sources.items()
            if source in df.columns
        }
    )


def backing_counts(df: DataFrame) -> DataFrame:
    """Add ``<column>_count`` for backing dancers, singers and instruments, filling nulls with 0."""
    return df.withColumns(
        {
            f"{name}_count": number(df, name, 0)
            for name in present_columns(df, BACKING_COUNTS)
        }
    )


def finalist_flags(df: DataFrame, points: str = "final_total_points") -> DataFrame:
    """Add ``made_to_final`` (1 for non-null final points, including zero) and ``<points>_filled`` (nulls as 0)."""
    return _derive_from_numeric(
        df,
        points,
        None,
        lambda score: {
            "made_to_final": to_flag(score.isNotNull()),
            f"{points}_filled": zeroifnull(score),
        },
    )


def language_flags(df: DataFrame, keyword: str = "english") -> DataFrame:
    """Add ``english_song`` and its complement ``native_language``. An unknown language counts as native."""
    if "language" not in df.columns:
        return df
    flagged_df = add_keyword_flags(df, "language", {"english_song": keyword})
    return flagged_df.withColumn("native_language", 1 - col("english_song"))


def style_flags(df: DataFrame, keywords: Sequence[str] = STYLE_KEYWORDS) -> DataFrame:
    """Add a ``style_<keyword>`` flag for each keyword. The flags are not mutually exclusive."""
    return add_keyword_flags(
        df, "style", {f"style_{keyword}": keyword for keyword in keywords}
    )


def performer_flags(df: DataFrame, whole_word: bool = False) -> DataFrame:
    """Add female, male and group flags. Unless ``whole_word`` is set, 'Female' also matches the keyword 'male'."""
    keywords = {f"{keyword}_performer": keyword for keyword in PERFORMER_KEYWORDS}
    return add_keyword_flags(df, "gender", keywords, whole_word)


def add_keyword_flags(
    df: DataFrame, source: str, keywords: Mapping[str, str], whole_word: bool = False
) -> DataFrame:
    """Add one flag per entry in ``keywords``, set when the ``source`` column contains that keyword."""
    if source not in df.columns:
        return df
    text = column(source).cast("string")
    return df.withColumns(
        {
            name: to_flag(contains_keyword(text, word, whole_word))
            for name, word in keywords.items()
        }
    )


def get_min_period(df: DataFrame, period: str = "year") -> float | None:
    """Return the earliest period. Reuse it as the ``origin`` of ``add_period_features`` for new data."""
    return (
        df.agg(F.min(number(df, period))).first()[0] if period in df.columns else None
    )


def add_period_features(
    df: DataFrame,
    origin: float | None,
    period: str = "year",
    modern_start: int = 2010,
    recent_start: int = 2020,
) -> DataFrame:
    """Add years since ``origin``, the decade, and flags for the modern and recent eras."""
    return _derive_from_numeric(
        df,
        period,
        None,
        lambda year: {
            "years_since_first": try_subtract(year, lit(origin)),
            "decade": try_subtract(year, pmod(year, 10)),
            "modern_era": to_flag(year >= modern_start),
            "recent_contest": to_flag(year >= recent_start),
        },
    )


def format_scores(
    df: DataFrame, score: str, output: str, style: ScoreStyle, digits: int = 2
) -> DataFrame:
    """Add ``score`` as a formatted string, such as ``7.50%`` or ``0.075``, with a locale-independent decimal point."""
    formatter = {"percent": percentage, "decimal": fixed_decimals}[style]
    return df.withColumn(output, formatter(column(score), digits))


def _derive_from_numeric(
    df: DataFrame,
    source: str,
    missing: int | None,
    derive: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Parse ``source`` in place, fill nulls with ``missing``, then add the columns returned by ``derive``."""
    if source not in df.columns:
        return df
    return df.withColumn(source, number(df, source, missing)).withColumns(
        derive(column(source))
    )
