"""Podium forecast: predict the probability of a top-three finish for each country in the latest final."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from rankcast.forecasts.inputs import Sources
from rankcast.forecasts.result import (
    Forecast,
    features_without,
    leaders,
    rank_countries,
    with_test_result,
)
from rankcast.operators import aggregates
from rankcast.operators.cleaning import (
    missing_columns,
    filter_finalists,
    present_columns,
    rename_columns,
    with_sql_columns,
)
from rankcast.operators.encoding import (
    UNKNOWN,
    Dictionaries,
    apply_encoding,
    fit_dictionaries,
    label_encode,
)
from rankcast.operators.features import add_ratio_features
from rankcast.operators.imputation import fit_means
from rankcast.operators.joins import attach_group_stats, join_regions
from rankcast.operators.labels import LABEL, PODIUM, label_top_n
from rankcast.operators.models import get_feature_importances, fit_balanced_forest
from rankcast.operators.profiling import collect_null_counts
from rankcast.operators.scoring import (
    Scorer,
    get_test_split,
    hold_out,
    compute_count_and_accuracy,
    get_train_split,
)
from rankcast.operators.voting import FOREST
from rankcast.parallel import run_concurrently
from rankcast.reporting import Report
from rankcast.schema import ENTRY_KEY
from rankcast.storage import materialize

COUNTRY_FEATURES = ("mean_points", "max_points", "min_points", "participations")
SONG_RATIOS = ("points_ratio", "points_vs_year_mean")
AUDIO_FEATURES = (
    "bpm",
    "energy",
    "danceability",
    "happiness",
    "loudness",
    "acousticness",
    "instrumentalness",
)
FEATURES = (
    *COUNTRY_FEATURES,
    *SONG_RATIOS,
    "consistency",
    *AUDIO_FEATURES,
    "language_encoded",
)


@dataclass(frozen=True)
class FeatureTable:
    """Finalist ``rows`` with features and a label, plus their row count and latest year."""

    rows: DataFrame
    row_count: int
    latest_year: float | None


def clean_finalists(
    entries: DataFrame, countries: DataFrame, report: Report
) -> DataFrame:
    """Join regions, report null counts, then filter to songs with a year, a country and a final score."""
    songs = join_regions(rename_columns(entries, {"artist_name": "artist"}), countries)
    report.note("nulls per column", collect_null_counts(songs))
    return filter_finalists(songs)


def prepare_finalists(
    entries: DataFrame, countries: DataFrame, report: Report
) -> tuple[DataFrame, Dictionaries]:
    """Return the cleaned finalists with contiguous ``country_encoded`` indices, and the encoding dictionary."""
    return label_encode(clean_finalists(entries, countries, report), "country")


def build_feature_table(songs: DataFrame, report: Report) -> FeatureTable:
    """Add country and year statistics, point ratios, imputed audio features, encoded language and the label.

    Missing audio or language columns default to 0.
    """
    totals, audio_means, language_encoding = run_concurrently(
        songs.sparkSession,
        lambda: materialize(aggregates.aggregate_point_totals(songs)),
        lambda: fit_means(songs, AUDIO_FEATURES),
        lambda: fit_dictionaries(songs, present_columns(songs, ["language"]), UNKNOWN),
    )
    df = attach_group_stats(
        songs, aggregates.entity_stats_from_totals(totals), ["country"]
    )
    df = attach_group_stats(df, aggregates.period_stats_from_totals(totals), ["year"])
    df = apply_encoding(
        audio_means.transform(add_ratio_features(df)), language_encoding
    )
    if missing_cols := missing_columns(df, FEATURES):
        report.warn("absent features that count as 0", missing_cols)
        df = with_sql_columns(
            df,
            {name: "0D" if name in AUDIO_FEATURES else "0L" for name in missing_cols},
        )
    row_count, latest_year = totals.agg(
        zeroifnull(F.sum("results")), F.max("year")
    ).first()
    return FeatureTable(label_top_n(df, n=PODIUM), row_count, latest_year)


def get_latest_snapshots(feature_table: FeatureTable) -> DataFrame:
    """Return one row per country in the latest final, with its statistics, mean features and most frequent language."""
    snapshots = aggregates.entity_snapshot(
        feature_table.rows.filter(col("year") == lit(feature_table.latest_year)),
        "country",
        constant=[*COUNTRY_FEATURES, "consistency"],
        averaged=[*SONG_RATIOS, *AUDIO_FEATURES],
        modal="language_encoded",
    )
    return snapshots.select("country", *FEATURES)


def forecast_podium(
    sources: Sources, trees: int = 200, max_depth: int = 10, exclude: Sequence[str] = ()
) -> Forecast:
    """Rank the latest final's countries by top-three probability, using a class-balanced random forest.

    The ratios and country statistics include a song's own points, so the accuracy is inflated by target
    leakage unless they are listed in ``exclude`` (see ``OUTCOME_FEATURES``).
    """
    spark = sources.entries.sparkSession
    report = Report("podium forecast")
    features = features_without(FEATURES, exclude, report)
    with report.stage("clean"):
        songs = clean_finalists(sources.entries, sources.countries, report)
    with report.stage("derive features"):
        feature_table = build_feature_table(songs, report)
        report.note(
            "cleaned table",
            {"rows": feature_table.row_count, "columns": len(songs.columns)},
        )
        examples = hold_out(
            feature_table.rows.select(ENTRY_KEY, LABEL, *features),
            ENTRY_KEY,
            row_count=feature_table.row_count,
        )
    with report.stage("train"):
        fit_fn = partial(fit_balanced_forest, trees=trees, max_depth=max_depth)
        scorer = Scorer(features, {FOREST: fit_fn}).fit(get_train_split(examples))
        test_row_count, accuracy = compute_count_and_accuracy(
            scorer.score(get_test_split(examples))
        )
        report.note("held-out accuracy", accuracy)
        report.table(
            "feature importances", get_feature_importances(spark, scorer.models[FOREST])
        )
    with report.stage("score"):
        scored_df = scorer.score(get_latest_snapshots(feature_table))
        leaderboard = rank_countries(scored_df.select("country", "score"), report)
        report.table("twenty best countries", leaders(leaderboard, 20, "percent"))
    return Forecast(
        with_test_result(leaderboard, test_row_count, accuracy), report, scorer
    )
