"""Backtest the winner, podium and champion forecasts with the latest contest held out."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, min_by

from rankcast.forecasts.champion import forecast_champion
from rankcast.forecasts.inputs import Sources
from rankcast.forecasts.podium import forecast_podium
from rankcast.forecasts.result import TIED_FOR_FIRST, Forecast
from rankcast.forecasts.winner import forecast_winner
from rankcast.operators.cleaning import filter_finalists, union_all
from rankcast.operators.joins import lookup_join
from rankcast.parallel import run_concurrently
from rankcast.reporting import Report
from rankcast.schema import ENTRY_KEY
from rankcast.storage import materialize


def compare_forecasts(
    sources: Sources, report: Report, **model_params: int
) -> DataFrame:
    """Run the three forecasts on prior years and join their leaderboards to the latest final's results.

    ``hit`` is true if a forecast's top-ranked country won. A forecast with no training rows raises an error naming it.
    """
    finalists = filter_finalists(sources.entries)
    sorted_finalists = finalists.orderBy(
        desc("year"), desc("final_total_points"), ENTRY_KEY
    )
    year, actual_winner = sorted_finalists.select("year", "country").first() or (
        None,
        None,
    )
    train_sources = replace(
        sources, entries=sources.entries.filter(col("year") < lit(year))
    )

    def run_backtest(
        name: str, forecast_fn: Callable[[Sources], Forecast]
    ) -> DataFrame:
        forecast = forecast_fn(train_sources, **model_params)
        predicted_winner = forecast.leaderboard.agg(min_by("country", "rank")).first()[
            0
        ]
        is_tied = TIED_FOR_FIRST in forecast.report.findings
        report.note(
            name,
            {
                "pick": predicted_winner,
                "real winner": actual_winner,
                "tied for first": is_tied,
            },
        )
        return forecast.leaderboard.withColumns(
            {"forecast": lit(name), "hit": lit(predicted_winner == actual_winner)}
        )

    forecast_fns = {
        "winner": forecast_winner,
        "podium": forecast_podium,
        "champion": partial(forecast_champion, year=year),
    }
    leaderboards = union_all(
        run_concurrently(
            finalists.sparkSession,
            *(partial(run_backtest, *item) for item in forecast_fns.items())
        )
    )
    actual_points = F.max("final_total_points").cast("bigint").alias("actual_points")
    actuals_df = materialize(
        finalists.filter(col("year") == year).groupBy("country").agg(actual_points)
    )
    return lookup_join(leaderboards, actuals_df, ["country"]).select(
        "forecast",
        "country",
        lit(year).cast("bigint").alias("year"),
        "score",
        "rank",
        "test_rows",
        "accuracy",
        "actual_points",
        lit(actual_winner).alias("actual_country"),
        "hit",
    )
