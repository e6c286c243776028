"""End-to-end forecast tests covering the sample tables, edge-case data, CSV sources and missing inputs."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rankcast.errors import InputError, NotFittedError, StageError
from rankcast.forecasts.champion import forecast_champion
from rankcast.forecasts.comparison import compare_forecasts
from rankcast.forecasts.ensemble import (
    EnsembleModel,
    forecast_ensemble,
    get_host_country,
)
from rankcast.forecasts.inputs import DEFAULT_ROSTER, Sources
from rankcast.forecasts.podium import FEATURES, forecast_podium
from rankcast.forecasts.song_features import OUTCOME_FEATURES, SongFeatures
from rankcast.forecasts.winner import forecast_winner
from rankcast.plans import features
from rankcast.reporting import Report
from rankcast.sources.tables import read_table
from tests.support import (
    collect_as_dict,
    collect_keys_where,
    collect_sorted_rows,
    table,
)

SMALL_FOREST_PARAMS = {"trees": 5, "max_depth": 4}


@pytest.fixture(scope="module")
def entries(medium_data):
    return pd.read_parquet(Path(medium_data) / "entries.parquet").sort_values(
        "entry_id"
    )


@pytest.fixture(scope="module")
def finalists(entries):
    return entries.dropna(subset=["year", "country", "final_total_points"])


@pytest.fixture(scope="module")
def output_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("leaderboard"))


@pytest.fixture(scope="module")
def full_size(spark, medium_data, output_folder):
    """Run all four forecasts concurrently with their default models and return a result lookup function."""
    sources = Sources.from_tables(spark, medium_data)
    roster = read_table(spark, medium_data, "roster")
    with ThreadPoolExecutor() as pool:
        futures = {
            fn: pool.submit(fn, sources)
            for fn in (forecast_winner, forecast_podium, forecast_champion)
        }
        futures[forecast_ensemble] = pool.submit(
            forecast_ensemble, sources, roster, output_folder
        )
    return lambda forecast_fn: futures[forecast_fn].result()


def collect_leaderboard(forecast, tie_break="country"):
    leaderboard = forecast.leaderboard.orderBy("rank").collect()
    assert [row.rank for row in leaderboard] == list(range(1, len(leaderboard) + 1))
    assert leaderboard == sorted(
        leaderboard, key=lambda row: (-row.score, row[tie_break])
    )
    return leaderboard


def test_forecast_winner(spark, medium_data, full_size, entries):
    sources = Sources.from_tables(spark, medium_data)
    forecast = full_size(forecast_winner)
    leaderboard = collect_leaderboard(forecast)
    matched_entries = entries[entries.year.isin(sources.contests.toPandas().year)]
    assert sorted(row.country for row in leaderboard) == sorted(
        set(matched_entries.country.dropna())
    )
    assert all(0 <= row.score <= 1 for row in leaderboard)
    assert leaderboard[0].test_rows == math.ceil(len(matched_entries) / 5)
    assert leaderboard[0].accuracy >= 0.93
    assert forecast.report["countries columns"] == ["country", "region"]
    winner = {
        "rank": 1,
        "country": leaderboard[0].country,
        "score": f"{leaderboard[0].score:.2%}",
    }
    assert forecast.report["predicted winner"] == [winner]
    assert [record["country"] for record in forecast.report["five best countries"]] == [
        row.country for row in leaderboard[:5]
    ]


def test_forecast_podium(full_size, finalists):
    forecast = full_size(forecast_podium)
    leaderboard = collect_leaderboard(forecast)
    points = (
        finalists[finalists.year == finalists.year.max()]
        .groupby("country")
        .final_total_points.mean()
    )
    scores = pd.Series({row.country: row.score for row in leaderboard})
    assert sorted(scores.index) == sorted(points.index)
    assert scores.corr(points) > 0
    assert leaderboard[0].test_rows == math.ceil(len(finalists) / 5)
    assert leaderboard[0].accuracy >= 0.9
    assert forecast.report["cleaned table"]["rows"] == len(finalists)
    assert "region" in forecast.report["nulls per column"]
    assert sorted(
        record["feature"] for record in forecast.report["feature importances"]
    ) == sorted(FEATURES)
    assert len(forecast.report["twenty best countries"]) == 20


def test_forecast_champion(full_size, finalists):
    forecast = full_size(forecast_champion)
    leaderboard = collect_leaderboard(forecast)
    winners = finalists.country[finalists.groupby("year").final_total_points.idxmax()]
    assert {
        row.country: row.wins for row in leaderboard
    } == winners.value_counts().to_dict()
    assert sum(row.picks for row in leaderboard) == len(leaderboard)
    assert all(
        row.picks / len(leaderboard) <= row.score <= row.picks for row in leaderboard
    )
    assert (
        forecast.report["predicted winner"][0]["score"] == f"{leaderboard[0].score:.2f}"
    )
    assert (
        len(forecast.report["first rows of entries"])
        == len(forecast.report["first winners"])
        == 5
    )


def test_fitted_song_features_transform_new_data(spark, songs):
    new_df = table(
        spark,
        "year long, country string, bpm string",
        [(2025, "Sweden", "-"), (2026, "New", "1")],
    )
    features_df = SongFeatures.fit(songs).transform(new_df)
    assert collect_sorted_rows(
        features_df, "years_since_first", "bpm", "country_encoded", "avg_final_place"
    ) == [
        (6, 115, 4, 2.5),
        (7, 1, 0, None),
    ]


def test_ensemble_without_outcome_features_scores_edge_cases_and_round_trips(
    spark, awkward_data, tmp_path
):
    candidates = read_table(spark, awkward_data, "candidates")
    model = EnsembleModel(
        **SMALL_FOREST_PARAMS, rounds=3, exclude=OUTCOME_FEATURES, earlier_record=True
    )
    with pytest.raises(NotFittedError, match="not been trained"):
        model.score(candidates)
    model.fit(read_table(spark, awkward_data, "entries")).save(spark, str(tmp_path))
    assert not set(model.scorer.features) & set(OUTCOME_FEATURES)
    scores = collect_as_dict(model.score(candidates), "candidate_id", "score")
    assert len(scores) == candidates.count()
    assert all(0 <= score <= 1 for score in scores.values())
    loaded = EnsembleModel.load(spark, str(tmp_path))
    assert collect_as_dict(loaded.score(candidates), "candidate_id", "score") == scores
    assert loaded.choice == model.choice


def test_get_host_country(spark, songs):
    hosts = table(
        spark,
        "year long, host string",
        [(1, "Old"), (2, "New"), (None, "Undated"), (3, None)],
    )
    assert [get_host_country(year, songs, hosts) for year in (2, 3, 4, None)] == [
        "New",
        None,
        None,
        None,
    ]
    assert get_host_country(2021, songs) == "Switzerland"


class StubHostScorer:
    """Stub model that uses the host country flag as each song's score."""

    choice = SimpleNamespace(model="none", test_rows=0, accuracy=0.0)

    def fit(self, *args):
        return self

    def score(self, songs):
        return songs.withColumn("score", col("host_10").cast("double"))


@pytest.mark.parametrize(
    "years, hosts",
    [([2021, 2022], ["Italy"]), (range(2010, 2025), ["Italy"]), ([], [])],
)
def test_ensemble_uses_host_of_latest_entry_year_regardless_of_table_size(
    spark, songs, years, hosts
):
    contests = table(
        spark,
        "year long, host string",
        [(year, "Italy" if year == 2021 else "Spain") for year in years],
    )
    sources = Sources(
        songs, contests, table(spark, "country string, region string", [])
    )
    assert (
        collect_keys_where(
            forecast_ensemble(sources, model=StubHostScorer()).leaderboard,
            "score = 1",
            "country",
        )
        == hosts
    )


def test_outcomes_do_not_leak_into_pre_show_features(songs):
    masked_df = songs.withColumns(
        {
            name: when(col("entry_id") != 1, col(name))
            for name in ("final_place", "final_total_points")
        }
    )
    before_df, after_df = (
        SongFeatures.fit(df, earlier_record=True).transform(df)
        for df in (songs, masked_df)
    )
    prior_avg_points = collect_as_dict(before_df, "entry_id", "earlier_avg_points")
    assert prior_avg_points == {
        1: None,
        2: None,
        3: None,
        4: 300,
        5: 200,
        6: None,
        7: 100,
        8: None,
    }
    before_df = before_df.where("year = 2019")
    after_df = after_df.where("year = 2019")
    assert collect_sorted_rows(before_df, "avg_final_place") != collect_sorted_rows(
        after_df, "avg_final_place"
    )
    assert collect_sorted_rows(
        before_df.drop(*OUTCOME_FEATURES)
    ) == collect_sorted_rows(after_df.drop(*OUTCOME_FEATURES))


def test_compare_forecasts_trains_only_on_prior_years(spark, awkward_data):
    sources = Sources.from_tables(spark, awkward_data)
    report = Report("test")
    finalists_pdf = (
        sources.entries.toPandas()
        .dropna(subset=["year", "country", "final_total_points"])
        .sort_values("entry_id")
    )
    finalists_pdf = finalists_pdf[finalists_pdf.year == finalists_pdf.year.max()]
    winner = finalists_pdf.loc[finalists_pdf.final_total_points.idxmax()]
    points = finalists_pdf.groupby("country").final_total_points.max()
    comparison_df = compare_forecasts(sources, report, **SMALL_FOREST_PARAMS)
    for row in comparison_df.collect():
        assert (row.year, row.actual_country) == (winner.year, winner.country)
        assert row.actual_points == points.get(row.country)
        assert row.hit == (report[row.forecast]["pick"] == winner.country)
        assert (row.rank == 1) == (report[row.forecast]["pick"] == row.country)
        assert (
            (row.accuracy is None)
            == (row.test_rows is None)
            == (row.forecast == "champion")
        )

    standalone = forecast_podium(
        replace(sources, entries=sources.entries.where(f"year < {winner.year}")),
        **SMALL_FOREST_PARAMS,
    )
    assert collect_sorted_rows(
        comparison_df.where("forecast = 'podium'"), *standalone.leaderboard.columns
    ) == collect_sorted_rows(standalone.leaderboard)
    with pytest.raises(StageError, match="winner forecast.*no rows to train on"):
        compare_forecasts(
            replace(sources, entries=sources.entries.where(f"year = {winner.year}")),
            report,
        )


@pytest.mark.parametrize(
    "forecast", [forecast_winner, forecast_podium, forecast_champion]
)
def test_forecast_handles_edge_case_data(spark, awkward_data, forecast):
    leaderboard = collect_leaderboard(
        forecast(Sources.from_tables(spark, awkward_data), **SMALL_FOREST_PARAMS)
    )
    assert len({row.country for row in leaderboard} - {None}) == len(leaderboard) > 1


@pytest.mark.parametrize(
    "forecast", [forecast_winner, forecast_podium, forecast_champion]
)
def test_forecast_from_latin_1_files(spark, csv_sources, forecast):
    leaderboard = collect_leaderboard(
        forecast(Sources.from_csv(spark, **csv_sources), **SMALL_FOREST_PARAMS)
    )
    assert "Ésk" in [row.country for row in leaderboard]


def test_missing_audio_and_language_features_default_to_zero(spark, csv_sources):
    report = forecast_podium(
        Sources.from_csv(spark, **csv_sources),
        **SMALL_FOREST_PARAMS,
        exclude=["points_ratio"],
    ).report
    assert {"energy", "language_encoded"} <= set(
        report["absent features that count as 0"]
    )
    assert "bpm" not in report["absent features that count as 0"]
    assert "points_ratio" not in [
        record["feature"] for record in report["feature importances"]
    ]


def test_errors_identify_failing_input_or_stage(spark, csv_sources, tmp_path):
    with pytest.raises(InputError, match="nowhere.csv"):
        Sources.from_csv(spark, **{**csv_sources, "contests": tmp_path / "nowhere.csv"})
    sources = Sources.from_csv(spark, **csv_sources)
    with pytest.raises(StageError, match="stage 'clean'.*final_total_points"):
        forecast_podium(
            replace(sources, entries=sources.entries.drop("final_total_points"))
        )
    with pytest.raises(StageError, match="required columns: country"):
        forecast_champion(replace(sources, entries=sources.entries.drop("country")))
    with pytest.raises(StageError, match="no usable rows"):
        forecast_champion(
            replace(sources, entries=sources.entries.where("final_total_points = '-'"))
        )


def test_champion_falls_back_to_semi_final_points(spark, csv_sources, caplog):
    sources = Sources.from_csv(spark, **csv_sources)
    semi_finals_df = sources.entries.withColumnRenamed(
        "final_total_points", "semi_total_points"
    ).where("year = 2016")
    forecast = forecast_champion(
        replace(sources, entries=semi_finals_df), **SMALL_FOREST_PARAMS
    )
    assert collect_sorted_rows(forecast.leaderboard) == [("Ésk", 1, 1, 1, 1)]
    assert "using semi_total_points" in caplog.text


@pytest.mark.parametrize("missing", ["entries", "contests"])
def test_ensemble_tolerates_missing_source(
    spark, csv_sources, tmp_path, caplog, missing
):
    (tmp_path / "songs.csv").write_text(
        Path(csv_sources["entries"]).read_text("latin-1"), "utf-16"
    )
    paths = {
        **csv_sources,
        "entries": tmp_path / "songs.csv",
        missing: tmp_path / "nowhere.csv",
    }
    sources = Sources.from_csv(spark, **paths, encoding=None, optional=True)
    leaderboard = collect_leaderboard(
        forecast_ensemble(
            sources, model=EnsembleModel(**SMALL_FOREST_PARAMS, rounds=2)
        ),
        "roster_position",
    )
    assert len(leaderboard) == len(DEFAULT_ROSTER)
    assert "counts as empty" in caplog.text
    assert ("say nothing about success" in caplog.text) == (missing == "entries")


def test_pre_show_ensemble_trains_full_depth_forest_on_executors(spark, csv_sources):
    model = EnsembleModel(
        trees=4, rounds=2, exclude=OUTCOME_FEATURES, earlier_record=True
    )
    fitted_models = []
    original_fit = model.learners["forest"]

    def spy_fit(*args):
        fitted_models.append(original_fit(*args))
        return fitted_models[0]

    model.learners["forest"] = spy_fit
    leaderboard_df = forecast_ensemble(
        Sources.from_csv(spark, **csv_sources), model=model
    ).leaderboard
    assert leaderboard_df.where("score BETWEEN 0 AND 1").count() == len(DEFAULT_ROSTER)
    assert (
        fitted_models[0].model.table.count(),
        fitted_models[0].model.growth.max_depth,
    ) == (4, 30)
