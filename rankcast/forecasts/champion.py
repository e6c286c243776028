"""Champion forecast: predict which past winner is most likely to win again."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from rankcast.forecasts.inputs import Sources
from rankcast.forecasts.result import (
    Forecast,
    features_without,
    leaders,
    rank_countries,
)
from rankcast.operators import models
from rankcast.operators.aggregates import sum_confidence
from rankcast.operators.candidates import build_indicator_candidates
from rankcast.operators.cleaning import select_measure, require_columns, to_numeric
from rankcast.operators.encoding import Dictionaries, fit_dictionaries, one_hot_encode
from rankcast.operators.profiling import preview
from rankcast.operators.ranking import period_winners
from rankcast.reporting import Report
from rankcast.schema import ENTRY_KEY, FORECAST_YEAR
from rankcast.storage import materialize

FEATURES = ("year", "indicators")


@dataclass(frozen=True)
class TrainingTable:
    """Training rows (one per yearly winner) and candidate rows (one per winning country).

    Both have the columns ``year``, ``country``, ``class_code`` and the one-hot encoded ``indicators``.
    """

    winners: DataFrame
    candidates: DataFrame
    dictionaries: Dictionaries


def get_yearly_champions(entries: DataFrame) -> DataFrame:
    """Return each year's top song by final points, falling back to heat points if that column is missing."""
    songs = select_measure(
        to_numeric(entries, ["year"]), required=["year", "country", ENTRY_KEY]
    )
    points_df = songs.select(ENTRY_KEY, "year", "country", "total_points")
    return materialize(period_winners(points_df, "year", "total_points", ENTRY_KEY))


def build_training_table(
    champions: DataFrame, year: int = FORECAST_YEAR
) -> TrainingTable:
    """One-hot encode the yearly champions and build the matching candidates for ``year``."""
    dictionaries = fit_dictionaries(champions, ["country"])
    select_exprs = ("year", "country", "country_encoded AS class_code", "indicators")
    return TrainingTable(
        one_hot_encode(champions, dictionaries, "country").selectExpr(*select_exprs),
        build_indicator_candidates(dictionaries, "country", year=year).selectExpr(
            *select_exprs
        ),
        dictionaries,
    )


def forecast_champion(
    sources: Sources,
    trees: int = 100,
    max_depth: int = models.MAX_TREE_DEPTH,
    exclude: Sequence[str] = (),
    year: int = FORECAST_YEAR,
) -> Forecast:
    """Rank past winners by a multiclass random forest's confidence, summed per predicted country.

    There is only one training row per year, so trees are grown to full depth by default. Scores are sums
    of probabilities and may exceed 1.
    """
    report = Report("champion forecast")
    for name, source_df in sources.by_name().items():
        report.table(f"first rows of {name}", preview(source_df))
    with report.stage("find winners"):
        champions = require_columns(
            get_yearly_champions(sources.entries), [], non_empty=True, table="entries"
        )
        report.table("first winners", preview(champions, ["year"]))
        training_table = build_training_table(champions, year)
    with report.stage("train"):
        winners = models.repartition_examples(
            training_table.winners, "year", champions.count()
        )
        features = features_without(FEATURES, exclude, report)
        num_classes = training_table.dictionaries.sizes["country"].values
        forest = models.fit_multiclass_forest(
            winners, features, "class_code", num_classes, trees, max_depth
        )
    with report.stage("score"):
        predictions = models.predict_class(forest, training_table.candidates)
        win_counts = winners.groupBy("class_code", "country").agg(
            count("*").alias("wins")
        )
        scores_df = win_counts.join(
            sum_confidence(predictions, ["class_code"]), "class_code", "left"
        ).drop("class_code")
        leaderboard = rank_countries(scores_df.fillna(0, ["picks", "score"]), report)
        report.table("predicted winner", leaders(leaderboard, 1, "decimal"))
    return Forecast(leaderboard, report, forest)
