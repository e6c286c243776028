"""Winner forecast: each country's probability of first place, with all other features at their mean."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from rankcast.forecasts.inputs import Sources
from rankcast.forecasts.result import (
    Forecast,
    features_without,
    leaders,
    rank_countries,
    with_test_result,
)
from rankcast.operators.candidates import build_mean_candidates
from rankcast.operators.cleaning import select_columns, require_columns
from rankcast.operators.encoding import Dictionaries, encode_strings
from rankcast.operators.joins import join_contests, join_regions
from rankcast.operators.labels import LABEL, label_winner
from rankcast.operators.models import MAX_TREE_DEPTH, DEFAULT_BINS, fit_forest
from rankcast.operators.scoring import (
    Scorer,
    get_test_split,
    hold_out,
    compute_count_and_accuracy,
    get_train_split,
)
from rankcast.operators.voting import FOREST
from rankcast.reporting import Report
from rankcast.schema import ENTRY_KEY, SOURCE_TYPES
from rankcast.storage import materialize

# Excluded from the features: contest-level columns, names, and the placement the label is derived from.
UNUSED_COLUMNS = (
    *SOURCE_TYPES["contests"],
    "song_name",
    "artist_name",
    "winner",
    "final_place",
)


@dataclass(frozen=True)
class TrainingTable:
    """Labelled ``songs``, the same rows with strings encoded (``coded``), and the dictionaries to encode new rows."""

    songs: DataFrame
    coded: DataFrame
    dictionaries: Dictionaries

    @property
    def features(self) -> list[str]:
        """All column names except the key and the label."""
        return [name for name in self.coded.columns if name not in (ENTRY_KEY, LABEL)]


def build_training_table(sources: Sources) -> TrainingTable:
    """Join entries to their contest and region, and label first-place songs with 1.

    Strings are not parsed: every string column is treated as categorical, with null encoded as 'nan'.
    """
    entries = require_columns(
        sources.entries, [ENTRY_KEY, "year", "country", "final_place"], table="entries"
    )
    joined = join_regions(join_contests(entries, sources.contests), sources.countries)
    songs = select_columns(label_winner(joined), drop=UNUSED_COLUMNS)
    return TrainingTable(songs, *encode_strings(songs, null_as="nan", suffix=""))


def forecast_winner(
    sources: Sources,
    trees: int = 200,
    max_depth: int = MAX_TREE_DEPTH,
    exclude: Sequence[str] = (),
) -> Forecast:
    """Rank countries by random forest win probability, holding all other features at their training mean.

    Points are used as features unless listed in ``exclude``, so by default the accuracy reflects
    target leakage rather than predictive performance.
    """
    report = Report("winner forecast")
    for name, source in sources.by_name().items():
        report.note(f"{name} columns", source.columns)
    with report.stage("prepare"):
        table = build_training_table(sources)
        features = features_without(table.features, exclude, report)
        labelled_df = select_columns(table.coded, [ENTRY_KEY, LABEL, *features])
        country_counts = materialize(table.songs.groupBy("country").count())
        row_count = country_counts.agg(zeroifnull(F.sum("count"))).first()[0]
        examples = hold_out(
            labelled_df, ENTRY_KEY, stratified=False, row_count=row_count
        )
    with report.stage("train"):
        # Candidates differ only by country, so each country needs its own bin.
        max_bins = max(DEFAULT_BINS, country_counts.count())
        fit_model = partial(
            fit_forest, trees=trees, max_depth=max_depth, max_bins=max_bins
        )
        scorer = Scorer(features, {FOREST: fit_model}).fit(get_train_split(examples))
        test_count, accuracy = compute_count_and_accuracy(
            scorer.score(get_test_split(examples))
        )
        report.note("held-out accuracy", accuracy)
    with report.stage("score"):
        candidates = build_mean_candidates(
            country_counts, "country", table.dictionaries, scorer.fills
        )
        scored = scorer.score(
            candidates.withColumnsRenamed(
                {"country": "_name", "country_code": "country"}
            )
        )
        leaderboard = rank_countries(
            scored.selectExpr("_name AS country", "score"), report
        )
        report.table("predicted winner", leaders(leaderboard, 1, "percent"))
        report.table("five best countries", leaders(leaderboard, 5, "percent"))
    return Forecast(with_test_result(leaderboard, test_count, accuracy), report, scorer)
