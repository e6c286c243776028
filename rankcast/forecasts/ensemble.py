"""Ensemble forecast: predict the probability of a top-ten finish for each country on a roster."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from rankcast.errors import InputError, NotFittedError
from rankcast.forecasts.inputs import (
    DEFAULT_HOST,
    Sources,
    build_default_roster,
    merge_sources,
)
from rankcast.forecasts.model_choice import select_best_model
from rankcast.forecasts.result import (
    Forecast,
    features_without,
    leaders,
    rank_countries,
    with_test_result,
)
from rankcast.forecasts.song_features import SongFeatures, build_song_overview
from rankcast.functions.sql import column
from rankcast.operators.candidates import build_template_candidates
from rankcast.operators.cleaning import (
    missing_columns,
    batch_columns,
    columns_of_kind,
    get_max_period,
    present_columns,
    select_columns,
)
from rankcast.operators.imputation import fit_means
from rankcast.operators.labels import LABEL, label_auto
from rankcast.operators.models import MAX_TREE_DEPTH, fit_boosted_trees, fit_forest
from rankcast.operators.ordering import add_row_numbers
from rankcast.operators.profiling import summarize_dataset
from rankcast.operators.sampling import split_stratified
from rankcast.operators.scoring import (
    Scorer,
    get_test_split,
    prepare_examples,
    materialize_examples,
    get_train_split,
)
from rankcast.operators.selection import select_k_best
from rankcast.operators.voting import BOOSTED, FOREST
from rankcast.reporting import Report
from rankcast.schema import ENTRY_KEY, FORECAST_YEAR
from rankcast.sources.csv import write_leaderboard
from rankcast.sources.published import Snapshot, publish, require_snapshot
from rankcast.storage import new_shared_path


class EnsembleModel:
    """Derives and selects features, trains a random forest and boosted trees, and selects one or their ensemble.

    Outcome columns are used as features unless listed in ``exclude`` (see ``OUTCOME_FEATURES``), so by
    default the accuracy is inflated by target leakage. ``earlier_record`` adds each country's results
    from prior years, which are available at prediction time.
    """

    def __init__(
        self,
        trees: int = 100,
        max_depth: int = MAX_TREE_DEPTH,
        rounds: int = 100,
        feature_count: int = 15,
        exclude: Sequence[str] = (),
        earlier_record: bool = False,
    ):
        self.learners = {
            FOREST: partial(fit_forest, trees=trees, max_depth=max_depth),
            BOOSTED: partial(fit_boosted_trees, rounds=rounds),
        }
        self.feature_count = feature_count
        self.exclude = exclude
        self.earlier_record = earlier_record
        self.features: SongFeatures | None = None
        self.scorer: Scorer | None = None
        self.choice: Row | None = None

    def fit(
        self,
        songs: DataFrame,
        report: Report | None = None,
        overview: DataFrame | None = None,
    ) -> "EnsembleModel":
        """Fit on past songs, labelled by the best available outcome column. A precomputed ``overview`` saves a scan."""
        report = report or Report("ensemble model")
        overview = build_song_overview(songs) if overview is None else overview
        row_count, key_count = overview.agg(F.sum("rows"), F.sum("keys")).first()
        if not row_count:
            raise InputError("the song table has no usable rows")
        if key_count < row_count:
            # Contests without songs have no entry key, so generate surrogate keys.
            songs = add_row_numbers(
                songs, [column(name) for name in songs.columns], ENTRY_KEY
            )
        features = SongFeatures.fit(
            songs, overview=overview, earlier_record=self.earlier_record
        )
        labelled_df = label_auto(songs, ENTRY_KEY)
        features_df = features.transform(labelled_df)
        numeric_cols = features_without(
            columns_of_kind(features_df.drop(ENTRY_KEY, LABEL), "numeric"),
            self.exclude,
            report,
        )
        if not numeric_cols:
            raise InputError("the song table gives no features to train on")
        batch_dfs = _split_by_feature_group(
            features_df,
            features.needed_for(songs.columns).transform(labelled_df),
            numeric_cols,
        )
        selected_cols = select_k_best(
            batch_dfs, numeric_cols, LABEL, self.feature_count, one_pass=True
        )
        report.note("selected features", selected_cols)

        # Recomputing the selected features is cheaper than materializing the full feature table.
        derived_df = features.needed_for(selected_cols).transform(labelled_df)
        feature_matrix = materialize_examples(
            select_columns(derived_df, [ENTRY_KEY, LABEL, *selected_cols])
        )
        means = fit_means(feature_matrix, selected_cols)
        prepared_df = prepare_examples(
            feature_matrix, ENTRY_KEY, row_count, stored=True
        )
        examples = split_stratified(prepared_df, ENTRY_KEY, LABEL, least_class_rows=1)
        scorer = Scorer(selected_cols, self.learners, scaled=True).fit(
            get_train_split(examples), fills=means
        )
        self.choice, _ = select_best_model(scorer, get_test_split(examples), report)
        self.features, self.scorer = features, scorer
        return self

    def score(self, songs: DataFrame) -> DataFrame:
        """Add a ``score`` column to new songs, using the imputation values, encodings and history from training."""
        self._require_fit()
        features_df = self.features.transform(
            songs.withColumn("_as_given", struct("*"))
        )
        return self.scorer.score(features_df).select("_as_given.*", "score")

    def save(self, spark: SparkSession, folder: str) -> Snapshot:
        """Publish the fitted features and the selected model to ``folder`` as a single snapshot."""
        self._require_fit()

        def write(path: str) -> None:
            self.features.save(spark, f"{path}/features")
            self.scorer.save(spark, f"{path}/scorer")

        return publish(spark, folder, write, self.choice.asDict())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "EnsembleModel":
        """Load the fitted model from the latest snapshot in ``folder``."""
        snapshot = require_snapshot(spark, folder)
        model = cls()
        model.features = SongFeatures.load(spark, f"{snapshot.path}/features")
        model.scorer = Scorer.load(spark, f"{snapshot.path}/scorer")
        model.choice = Row(**snapshot.facts)
        return model

    def _require_fit(self) -> None:
        if self.scorer is None:
            raise NotFittedError(
                "the ensemble has not been trained: call fit() or load() first"
            )


def get_host_country(
    year: float | None, *dfs: DataFrame, default: str = DEFAULT_HOST
) -> str | None:
    """Look up the host in the first table with ``year`` and ``host`` columns.

    Returns None if that table has no host for ``year``, or ``default`` if no table has both columns.
    """
    for df in dfs:
        if not missing_columns(df, ["year", "host"]):
            return df.filter(col("year") == lit(year)).agg(F.min("host")).first()[0]
    return default


def forecast_ensemble(
    sources: Sources,
    roster: DataFrame | None = None,
    output: str | None = None,
    model: EnsembleModel | None = None,
    year: int = FORECAST_YEAR,
) -> Forecast:
    """Train ``model`` on the merged sources, rank one template song per roster country, and write the leaderboard.

    It is written as a single CSV file in ``<output>/current``. ``output`` defaults to a new path in shared storage.
    """
    spark = sources.entries.sparkSession
    report = Report("ensemble forecast")
    model = model or EnsembleModel()
    with report.stage("merge"):
        merged_df = merge_sources(sources, report)
    with report.stage("train"):
        overview = build_song_overview(merged_df)
        model.fit(merged_df, report, overview)
    with report.stage("score"):
        roster = build_default_roster(spark) if roster is None else roster
        candidates = build_template_candidates(
            roster, _get_latest_host(sources, overview), year=year
        )
        scored_df = model.score(candidates).select(
            "country", "roster_position", "score"
        )
        ranked_df = rank_countries(scored_df, report, tie_break="roster_position")
        annotated_df = ranked_df.withColumn("chosen_model", lit(model.choice.model))
        leaderboard = with_test_result(
            annotated_df, model.choice.test_rows, model.choice.accuracy
        )
        report.table(
            "three best countries", leaders(leaderboard, 3, "decimal", digits=3)
        )
    with report.stage("write"):
        snapshot = write_leaderboard(
            leaderboard, output or new_shared_path(spark, "leaderboard")
        )
        report.note("leaderboard folder", snapshot.path)
        report.table("data summary", summarize_dataset(merged_df, overview=overview))
    return Forecast(leaderboard, report, model)


def _split_by_feature_group(
    joined_df: DataFrame, unjoined_df: DataFrame, features: Sequence[str]
) -> list[DataFrame]:
    """Split the features into column batches, each with the label. Prefer ``unjoined_df`` to avoid the joins."""
    return [
        select_columns(source_df, [LABEL, *batch])
        for source_df, names in (
            (unjoined_df, present_columns(unjoined_df, features)),
            (joined_df, missing_columns(unjoined_df, features)),
        )
        for batch in batch_columns(names)
    ]


def _get_latest_host(sources: Sources, overview: DataFrame) -> str | None:
    """Return the host of the latest year with songs. ``overview`` gives that year only if every row is a song."""
    year, all_rows_are_songs = overview.agg(
        F.max("last"), F.sum("keys") == F.sum("rows")
    ).first()
    if not all_rows_are_songs:
        year = (
            None
            if missing_columns(sources.entries, ["year"])
            else get_max_period(sources.entries)
        )
    return get_host_country(year, sources.contests, sources.entries)
