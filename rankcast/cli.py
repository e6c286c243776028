"""Command-line interface: list jobs, run a job on Parquet tables, ingest delivered files, or forecast from CSV."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rankcast.errors import InputError, RankcastError
from rankcast.forecasts.champion import forecast_champion
from rankcast.forecasts.ensemble import EnsembleModel, forecast_ensemble
from rankcast.forecasts.inputs import Sources
from rankcast.forecasts.podium import forecast_podium
from rankcast.forecasts.winner import forecast_winner
from rankcast.functions.csv_text import LATIN_1
from rankcast.plans.catalog import JOBS
from rankcast.reporting import Report, log
from rankcast.session import build_session
from rankcast.sources.csv import read_csv_any_encoding, write_leaderboard
from rankcast.sources.deliveries import read_delivery_folder, read_songs
from rankcast.sources.published import publish_table
from rankcast.streaming.ingest import (
    ingest_folder,
    get_rejected_files,
    get_ingested_songs,
)

_FOREST_FORECASTS = {
    "winner": forecast_winner,
    "podium": forecast_podium,
    "champion": forecast_champion,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.handler(build_session(args.master), args).show(args.show, truncate=40)
    except RankcastError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = JOBS[args.job]
    if args.folder and "folder" not in inspect.signature(job).parameters:
        raise InputError(
            f"{args.job} keeps nothing between runs, so it takes no --folder"
        )
    return _publish_if_requested(
        job(spark, args.data_dir, **_get_provided_args(args, "folder")), args.output
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.folder:
        ingested = ingest_folder(spark, args.inbox, args.folder).finish()
        Report("ingest").listing("unreadable files", get_rejected_files(ingested))
        return get_ingested_songs(ingested)
    return _publish_if_requested(
        read_songs(read_delivery_folder(spark, args.inbox), Report("ingest")),
        args.output,
    )


def _run_forecast(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = (args.entries, args.contests, args.countries)
    model_params = _get_provided_args(args, "trees", "max_depth", "exclude")
    if args.kind == "ensemble":
        sources = Sources.from_csv(spark, *paths, args.encoding, optional=True)
        roster = read_csv_any_encoding(spark, args.roster) if args.roster else None
        model = EnsembleModel(**model_params, **_get_provided_args(args, "rounds"))
        return forecast_ensemble(
            sources, roster, args.output, model
        ).leaderboard.orderBy("rank")
    sources = Sources.from_csv(spark, *paths, args.encoding or LATIN_1)
    leaderboard = _FOREST_FORECASTS[args.kind](sources, **model_params).leaderboard
    if args.output:
        log.info(
            "leaderboard folder: %s", write_leaderboard(leaderboard, args.output).path
        )
    return leaderboard.orderBy("rank")


def _publish_if_requested(df: DataFrame, output_dir: str | None) -> DataFrame:
    return (
        df.sparkSession.read.parquet(publish_table(df, output_dir).path)
        if output_dir
        else df
    )


def _get_provided_args(args: argparse.Namespace, *names: str) -> dict:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rankcast", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made jobs")

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    common_parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a job on a folder of Parquet tables"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="folder in which to publish the result as Parquet"
    )
    run_parser.add_argument(
        "--folder", help="where a job keeps its fitted state, export or stream progress"
    )
    run_parser.set_defaults(handler=_run_job)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[common_parser], help="read a folder of delivered CSV files"
    )
    ingest_parser.add_argument("inbox", help="folder with the files")
    target_group = ingest_parser.add_mutually_exclusive_group()
    target_group.add_argument(
        "--output", help="folder in which to publish all songs as Parquet"
    )
    target_group.add_argument(
        "--folder",
        help="folder of a stored song table, to which only new files are added",
    )
    ingest_parser.set_defaults(handler=_run_ingest)

    forecast_parser = subparsers.add_parser(
        "forecast", parents=[common_parser], help="forecast from three CSV sources"
    )
    forecast_parser.add_argument("kind", choices=[*_FOREST_FORECASTS, "ensemble"])
    for source in ("entries", "contests", "countries"):
        forecast_parser.add_argument(
            f"--{source}", required=True, help="headered CSV file or folder"
        )
    forecast_parser.add_argument(
        "--roster", help="ensemble only: CSV of the countries to rank"
    )
    forecast_parser.add_argument(
        "--encoding", help="by default Latin-1; the ensemble detects each file's own"
    )
    forecast_parser.add_argument("--trees", type=int)
    forecast_parser.add_argument("--max-depth", type=int)
    forecast_parser.add_argument(
        "--rounds", type=int, help="ensemble only: boosting rounds"
    )
    forecast_parser.add_argument(
        "--exclude", nargs="+", metavar="FEATURE", help="features to leave out"
    )
    forecast_parser.add_argument(
        "--output", help="folder in which to publish the leaderboard as CSV"
    )
    forecast_parser.set_defaults(handler=_run_forecast)
    return parser
