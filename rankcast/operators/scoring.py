"""Fitted preprocessing and models, bundled so that training and inference apply the same transformations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankcast.errors import NotFittedError
from rankcast.functions.draws import SEED
from rankcast.operators.cleaning import align_features, batch_columns, select_columns
from rankcast.operators.evaluation import accuracy
from rankcast.operators.imputation import Fills, fit_means
from rankcast.operators.labels import LABEL
from rankcast.operators.models import (
    Classifier,
    repartition_examples,
    fit_boosted_trees,
    fit_forest,
    predict_probability,
)
from rankcast.operators.sampling import IS_TEST, split_random, split_stratified
from rankcast.operators.scaling import Scaler, standardize
from rankcast.operators.voting import (
    BOOSTED,
    ENSEMBLE,
    FOREST,
    threshold_probabilities,
    soft_vote,
)
from rankcast.parallel import run_concurrently
from rankcast.schema import ENTRY_KEY
from rankcast.sources.published import Snapshot, Metadata, publish, require_snapshot
from rankcast.storage import new_shared_path, store_table

Learner = Callable[[DataFrame, Sequence[str], str], Classifier]
Learners = Mapping[str, Learner]

FOREST_ONLY = {FOREST: fit_forest}
BOOSTED_ONLY = {BOOSTED: fit_boosted_trees}
BOTH_MODELS = {**FOREST_ONLY, **BOOSTED_ONLY}

# Cap the training set: fully grown trees scale with the row count, and every task holds the entire model in memory.
MAX_TRAINING_ROWS = 200_000

# Scoring is far more expensive than the row size suggests, so write small files to let Spark balance it across tasks.
_EXAMPLES_PER_FILE = 2**17


class Scorer:
    """A pipeline of mean imputation, optional scaling and one or more binary classifiers.

    Imputation and scaling are fitted on all training rows; the models use the sample from ``sample_training_rows``.
    """

    def __init__(
        self,
        features: Sequence[str],
        learners: Learners = BOTH_MODELS,
        scaled: bool = False,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ):
        self.features = tuple(features)
        self.learners = learners
        self.scaled = scaled
        self.max_training_rows = max_training_rows
        self.fills: Fills | None = None
        self.scaler: Scaler | None = None
        self.models: dict[str, Classifier] = {}

    def fit(
        self,
        examples: DataFrame,
        label: str = LABEL,
        fills: Fills | None = None,
        key: str = ENTRY_KEY,
    ) -> "Scorer":
        """Train all learners concurrently. Nulls are imputed with ``fills``, by default the means of ``examples``."""
        mean_jobs = (
            partial(fit_means, examples, batch)
            for batch in batch_columns(self.features)
        )
        batch_fills = (
            [fills] if fills else run_concurrently(examples.sparkSession, *mean_jobs)
        )
        fill_values = {
            name: value for batch in batch_fills for name, value in batch.values.items()
        }
        self.fills = Fills({name: fill_values.get(name, 0.0) for name in self.features})
        sample_df = sample_training_rows(examples, key, label, self.max_training_rows)
        train_df = align_features(sample_df, self.features, self.fills.values, [label])
        if self.scaled:
            _, self.scaler = standardize(
                align_features(examples, self.features, self.fills.values),
                self.features,
            )
            train_df = self.scaler.transform(train_df)
        fit_jobs = (
            partial(learner, train_df, self.features, label)
            for learner in self.learners.values()
        )
        self.models = dict(
            zip(self.learners, run_concurrently(examples.sparkSession, *fit_jobs))
        )
        return self

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with each ``<model>_probability``, their mean ``score`` and a ``prediction``.

        Rows are scored independently, and missing features are imputed with their fill values.
        """
        self._require_fit()
        passthrough_columns = [name for name in df.columns if name not in self.features]
        scored_df = align_features(
            df, self.features, self.fills.values, passthrough_columns
        )
        if self.scaler:
            scored_df = self.scaler.transform(scored_df)
        for name, model in self.models.items():
            scored_df = predict_probability(model, scored_df, f"{name}_probability")
        averaged_df = soft_vote(
            scored_df, [f"{name}_probability" for name in self.models], "score"
        )
        return select_columns(
            threshold_probabilities(averaged_df, {"score": "prediction"}),
            drop=self.features,
        )

    def keep(self, model: str) -> "Scorer":
        """Keep only the named model for scoring; 'ensemble' keeps all models."""
        self._require_fit()
        if model != ENSEMBLE:
            self.models = {model: self.models[model]}
        return self

    def save(self, spark: SparkSession, folder: str) -> Snapshot:
        """Publish the fitted state to ``folder``."""
        self._require_fit()

        def write_models(path: str) -> Metadata:
            return {
                "models": {
                    name: model.save(f"{path}/{name}")
                    for name, model in self.models.items()
                }
            }

        metadata = {
            "fills": dict(self.fills.values),
            "scaler": self.scaler and asdict(self.scaler),
        }
        return publish(spark, folder, write_models, metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scorer":
        """Load the latest fitted scorer saved in ``folder``."""
        snapshot = require_snapshot(spark, folder)
        fills, scaler, models = (
            snapshot.facts[field] for field in ("fills", "scaler", "models")
        )
        scorer = cls(list(fills), {}, scaled=scaler is not None)
        scorer.fills, scorer.scaler = Fills(fills), scaler and Scaler(**scaler)
        scorer.models = {
            name: Classifier.load(f"{snapshot.path}/{name}", models[name])
            for name in models
        }
        return scorer

    def _require_fit(self) -> None:
        if not self.models:
            raise NotFittedError(
                "the scorer has not been trained: call fit() or load() first"
            )


def materialize_examples(df: DataFrame) -> DataFrame:
    """Write labelled rows to a columnar table without a shuffle, so later passes read only the columns they need."""
    return store_table(
        df,
        new_shared_path(df.sparkSession, "examples"),
        maxRecordsPerFile=_EXAMPLES_PER_FILE,
    )


def prepare_examples(
    df: DataFrame, key: str, row_count: int | None = None, stored: bool = False
) -> DataFrame:
    """Materialize all labelled rows for a ``Scorer``.

    Only rows used to fit a model need ``repartition_examples``. If the table is large enough that
    ``sample_training_rows`` will sample and repartition it even after the test split is removed, it is
    written with its current partitioning, or returned unchanged if already ``stored``.
    """
    row_count = df.count() if row_count is None else row_count
    if row_count <= 2 * MAX_TRAINING_ROWS:
        return repartition_examples(df, key, row_count)
    return df if stored else materialize_examples(df)


def hold_out(
    df: DataFrame, key: str, stratified: bool = True, row_count: int | None = None
) -> DataFrame:
    """Prepare labelled rows for training and flag a random 20% with ``is_test``."""
    examples = prepare_examples(df, key, row_count)
    if stratified:
        return split_stratified(examples, key, LABEL, least_class_rows=1)
    return split_random(examples, key)


def sample_training_rows(
    examples: DataFrame, key: str, label: str, max_rows: int
) -> DataFrame:
    """Downsample ``examples`` to at most ``max_rows``, stratified by label and using a hash of the unique ``key``."""
    row_count = examples.count()
    if row_count <= max_rows:
        return examples
    split_df = split_stratified(
        examples,
        key,
        label,
        Fraction(max_rows, row_count),
        SEED + 1,
        least_class_rows=1,
    )
    return repartition_examples(split_df.filter(IS_TEST).drop(IS_TEST), key, max_rows)


def get_train_split(examples: DataFrame) -> DataFrame:
    """Return the training rows."""
    return examples.filter(~col(IS_TEST))


def get_test_split(examples: DataFrame) -> DataFrame:
    """Return the held-out test rows."""
    return examples.filter(col(IS_TEST))


def compute_count_and_accuracy(scored_df: DataFrame) -> tuple[int, float | None]:
    """Return the number of scored rows and the fraction whose ``prediction`` matches the label."""
    return tuple(accuracy(scored_df, LABEL, {"model": "prediction"}).first())
