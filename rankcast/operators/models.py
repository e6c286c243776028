"""Tree ensemble training and scoring. MLlib trains boosted trees and shallow forests; ``forests`` trains deep ones.

Features are numeric columns or numeric arrays with no nulls; category codes are treated as ordinal. Labels
are zero-based integers. Scoring is a plain projection, so it also works on streaming DataFrames.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, log2, sqrt
from typing import Any

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    transform,
    zip_with,
)
from pyspark.sql.types import ArrayType

from rankcast.errors import InputError
from rankcast.functions.draws import SEED
from rankcast.functions.sql import column, quoted
from rankcast.functions.trees import Growth
from rankcast.operators.forests import (
    MAX_TREE_DEPTH,
    Forest,
    convert_mllib_forest,
    train_forest,
)
from rankcast.operators.sampling import add_balanced_weights
from rankcast.operators.voting import add_top_class
from rankcast.parallel import run_concurrently
from rankcast.sources.tables import create_small_table
from rankcast.storage import materialize, get_shared_folder

# Up to this depth a tree has at most about 2,000 nodes, which MLlib can train in a few passes.
SHALLOW_TREE = 10

# Number of quantile bins per feature for split candidates. Separating category codes requires one bin per code.
DEFAULT_BINS = 32

# Every task sends fixed-size split statistics on each pass, so the task count scales with the square root of the
# row count, until a task reaches the maximum rows that fit in memory along with their per-tree sample counts.
_ROWS_FOR_ONE_TASK = 1600
_MOST_ROWS_PER_TASK = 500_000

# A boosting pass trains only one tree, so each task needs more rows to amortize its startup overhead.
_BOOSTED_ROWS_FOR_ONE_TASK = 16_000

# This many tasks run concurrently even on a small cluster, so merging partitions further would save little.
_FEW_TASKS = 4

# A large forest is trained as sub-forests. With shallow trees, this many are trained concurrently.
_GROVES = 8

# Estimated size of a deep tree node, with headroom for the class probabilities of impure leaves.
_DEEP_NODE_BYTES = 24

_MODEL_TYPES = {
    cls.__name__: cls
    for cls in (RandomForestClassificationModel, GBTClassificationModel)
}

_VECTOR = "_features"
_LABEL = "_label"
_WEIGHT = "_weight"
_PROBABILITIES = "_probabilities"
_VOTES = "_votes"
_COLUMNS = {"featuresCol": _VECTOR, "labelCol": _LABEL}


@dataclass(frozen=True)
class Classifier:
    """A trained model and its ordered feature columns."""

    model: Forest | RandomForestClassificationModel | GBTClassificationModel
    features: Sequence[str]
    classes: int = 2

    def save(self, path: str) -> dict[str, Any]:
        """Write the model to ``path`` and return the metadata required by ``load``."""
        metadata = {
            "type": type(self.model).__name__,
            "features": list(self.features),
            "classes": self.classes,
        }
        if isinstance(self.model, Forest):
            self.model.table.write.parquet(path)
            return {**metadata, "growth": self.model.growth._asdict()}
        self.model.write().save(path)
        return metadata

    @classmethod
    def load(cls, path: str, metadata: Mapping[str, Any]) -> "Classifier":
        """Load a classifier written by ``save``."""
        if metadata["type"] == Forest.__name__:
            model = Forest(
                SparkSession.active().read.parquet(path), Growth(**metadata["growth"])
            )
        else:
            model = _MODEL_TYPES[metadata["type"]].load(path)
        return cls(model, tuple(metadata["features"]), metadata["classes"])


def repartition_examples(
    df: DataFrame, key: str, row_count: int | None = None
) -> DataFrame:
    """Hash-partition training rows by ``key``, sort within partitions and materialize the result.

    Trees sample rows by partition and position. This layout depends only on the data, so the same table
    produces the same model on any cluster, even after an executor is lost.
    """
    num_partitions = _compute_task_count(
        df.count() if row_count is None else row_count, _ROWS_FOR_ONE_TASK
    )
    return materialize(
        df.repartition(num_partitions, column(key)).sortWithinPartitions(column(key))
    )


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 100,
    max_depth: int = MAX_TREE_DEPTH,
    max_bins: int = DEFAULT_BINS,
) -> Classifier:
    """Fit a binary random forest using Gini impurity, bootstrap samples and sqrt(n) features per split."""
    return fit_multiclass_forest(df, features, label, 2, trees, max_depth, max_bins)


def fit_multiclass_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    trees: int = 100,
    max_depth: int = MAX_TREE_DEPTH,
    max_bins: int = DEFAULT_BINS,
    seed: int = SEED,
) -> Classifier:
    """Fit a random forest for labels 0 to ``classes - 1``."""
    if max_depth > SHALLOW_TREE:
        return _fit_distributed_forest(
            df, features, label, classes, range(seed, seed + trees), max_depth, max_bins
        )
    return _fit(
        _build_forest_estimator(trees, max_depth).setMaxBins(max_bins).setSeed(seed),
        df,
        features,
        label,
        classes,
    )


def fit_balanced_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = 200,
    max_depth: int = 10,
    least_split_rows: int = 5,
) -> Classifier:
    """Fit a class-balanced binary forest that never splits a node with fewer than ``least_split_rows`` rows.

    MLlib only supports a minimum child size, so each child needs at least half that many rows, whatever the parent size.
    """
    estimator = _build_forest_estimator(trees, max_depth).setMinInstancesPerNode(
        ceil(least_split_rows / 2)
    )
    return _fit(
        estimator.setWeightCol(_WEIGHT),
        add_balanced_weights(df, label, _WEIGHT),
        features,
        label,
    )


def fit_boosted_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    rounds: int = 100,
    max_depth: int = 3,
    rate: float = 0.1,
) -> Classifier:
    """Fit a binary gradient-boosted tree classifier with log loss."""
    estimator = GBTClassifier(
        **_COLUMNS, maxIter=rounds, maxDepth=max_depth, stepSize=rate, seed=SEED
    )
    return _fit(estimator, df, features, label)


def predict_probabilities(
    classifier: Classifier, df: DataFrame, output: str = "probabilities"
) -> DataFrame:
    """Add an array column of class probabilities."""
    if isinstance(classifier.model, Forest):
        probabilities = classifier.model.probabilities(
            _feature_values(df, classifier.features)
        )
        return df.withColumn(output, F.slice(probabilities, 1, classifier.classes))
    scored_df = classifier.model.transform(
        df.withColumn(_VECTOR, _feature_vector(df, classifier.features))
    )
    probabilities = F.slice(vector_to_array(col(_PROBABILITIES)), 1, classifier.classes)
    return scored_df.withColumn(output, probabilities).drop(_VECTOR, _PROBABILITIES)


def predict_probability(
    classifier: Classifier,
    df: DataFrame,
    output: str = "probability",
    positive_class: int = 1,
) -> DataFrame:
    """Add the predicted probability of ``positive_class``."""
    return predict_probabilities(classifier, df, output).withColumn(
        output, get(column(output), positive_class)
    )


def predict_class(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Add the class ``probabilities``, the most probable ``class_code`` and its ``confidence``."""
    return add_top_class(predict_probabilities(classifier, df))


def classify_with_large_forest(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    trees: int = 100,
    max_depth: int = MAX_TREE_DEPTH,
    model_bytes: int = 2**29,
) -> DataFrame:
    """Train a forest that may not fit in memory on ``train_df``, and score ``df`` as ``predict_class`` does.

    A fully grown tree has up to about one node per training row. Trees are trained in batches of an estimated
    ``model_bytes`` (at least one tree per sub-forest); their votes are added to a materialized total between batches.
    Each sub-forest is fitted on all partitions of ``train_df``, so every pass is distributed across the executors.
    """
    if trees < 1:
        raise InputError("a forest needs at least one tree")
    # MLlib nodes store one count per class, and it takes several concurrent MLlib fits to keep the executors busy.
    node_bytes, parallelism = (
        (_DEEP_NODE_BYTES, 1) if max_depth > SHALLOW_TREE else (8 * classes, _GROVES)
    )
    tree_bytes = max(node_bytes * train_df.count(), 1)
    subforest_size = min(
        ceil(trees / parallelism), max(model_bytes // (parallelism * tree_bytes), 1)
    )
    fit = partial(
        fit_multiclass_forest, train_df, features, label, classes, max_depth=max_depth
    )
    if subforest_size == trees:
        return predict_class(fit(trees), df)
    subforest_specs = [
        (min(subforest_size, trees - offset), SEED + offset)
        for offset in range(0, trees, subforest_size)
    ]

    votes_df = df.withColumn(_VOTES, array_repeat(lit(0.0), classes))
    for start in range(0, len(subforest_specs), parallelism):
        batch = subforest_specs[start : start + parallelism]
        fit_jobs = (partial(fit, num_trees, seed=seed) for num_trees, seed in batch)
        # Each task holds the trees it scores with in memory, so apply one sub-forest at a time.
        for (num_trees, _), subforest in zip(
            batch, run_concurrently(df.sparkSession, *fit_jobs)
        ):
            votes_df = materialize(_accumulate_votes(votes_df, subforest, num_trees))
    return add_top_class(
        votes_df.withColumn(
            "probabilities", transform(_VOTES, lambda votes: votes / trees)
        ).drop(_VOTES)
    )


def get_feature_importances(spark: SparkSession, classifier: Classifier) -> DataFrame:
    """Return each ``feature`` with its ``importance`` (fraction of the total impurity decrease) and ``rank``."""
    model = classifier.model
    values = (
        model.importances
        if isinstance(model, Forest)
        else model.featureImportances.toArray().tolist()
    )
    feature_importances = zip(classifier.features, values, strict=True)
    features, importances = zip(
        *sorted(feature_importances, key=lambda pair: (-pair[1], pair[0]))
    )
    ranks = range(1, len(features) + 1)
    importances_df = create_small_table(
        spark, {"feature": features, "importance": importances, "rank": ranks}
    )
    return importances_df.withColumn("rank", col("rank").cast("int"))


def compute_loss_by_round(
    classifier: Classifier, df: DataFrame, label: str
) -> list[float]:
    """Return the mean log loss on ``df`` after each boosting round, computed in a single pass."""
    mllib_losses = classifier.model.evaluateEachIteration(
        _to_mllib_examples(df, classifier.features, label, 2)
    )
    # MLlib's log loss is twice the negative log likelihood.
    return [loss / 2 for loss in mllib_losses]


def _build_forest_estimator(trees: int, max_depth: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        **_COLUMNS,
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        # Cache each row's node ID to avoid traversing every tree from the root on each pass.
        cacheNodeIds=True,
        # The node ID cache is larger than the rows themselves, so only checkpoint it in fits with many passes.
        checkpointInterval=25,
    )


def _fit(
    estimator: RandomForestClassifier | GBTClassifier,
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int = 2,
) -> Classifier:
    if df.isEmpty():
        raise InputError("there are no rows to train on")
    # MLlib only truncates lineage with reliable checkpoints once the checkpoint directory is set.
    get_shared_folder(df.sparkSession)
    examples = _to_mllib_examples(df, features, label, classes)
    if isinstance(estimator, RandomForestClassifier):
        return Classifier(
            convert_mllib_forest(df.sparkSession, estimator.fit(examples)),
            tuple(features),
            classes,
        )
    model = estimator.fit(_repartition_for_boosting(examples))
    model.setProbabilityCol(_PROBABILITIES).setRawPredictionCol("").setPredictionCol("")
    return Classifier(model, tuple(features), classes)


def _repartition_for_boosting(examples: DataFrame) -> DataFrame:
    """Reduce the partition count of ``examples``, since boosting takes one pass per level of each tree.

    Partitions are merged by ID and row order is preserved; ``coalesce`` would merge them by data locality.
    """
    num_partitions = max(
        _compute_task_count(examples.count(), _BOOSTED_ROWS_FOR_ONE_TASK), _FEW_TASKS
    )
    if examples.rdd.getNumPartitions() <= num_partitions:
        return examples
    indexed_df = examples.withColumns(
        {"part": spark_partition_id(), "position": monotonically_increasing_id()}
    )
    merged_df = indexed_df.repartitionById(
        num_partitions, col("part") % num_partitions
    ).sortWithinPartitions("position")
    return materialize(merged_df.select(examples.columns))


def _compute_task_count(row_count: int, base_rows_per_task: int) -> int:
    min_tasks = max(
        sqrt(row_count / base_rows_per_task), row_count / _MOST_ROWS_PER_TASK, 2
    )
    # Round up to a power of two, which fills the last wave of tasks on most clusters.
    return 2 ** ceil(log2(min_tasks))


def _fit_distributed_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    classes: int,
    seeds: Sequence[int],
    max_depth: int,
    max_bins: int,
) -> Classifier:
    examples = df.select(
        _feature_values(df, features).alias("values"),
        column(label).cast("double").alias("label"),
    )
    return Classifier(
        train_forest(examples, classes, seeds, max_depth, max_bins),
        tuple(features),
        classes,
    )


def _accumulate_votes(
    votes_df: DataFrame, subforest: Classifier, trees: int
) -> DataFrame:
    total_votes = zip_with(
        _VOTES, "probabilities", lambda votes, probability: votes + probability * trees
    )
    return (
        predict_probabilities(subforest, votes_df)
        .withColumn(_VOTES, total_votes)
        .drop("probabilities")
    )


def _to_mllib_examples(
    df: DataFrame, features: Sequence[str], label: str, classes: int
) -> DataFrame:
    # Declaring the class count saves a pass, and gives an absent class probability 0 instead of omitting it.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": max(classes, 2)}}
    return df.select(
        _feature_vector(df, features).alias(_VECTOR),
        column(label).cast("double").alias(_LABEL, metadata=label_metadata),
        *([_WEIGHT] if _WEIGHT in df.columns else []),
    )


def _feature_vector(df: DataFrame, features: Sequence[str]) -> Column:
    return array_to_vector(_feature_values(df, features))


def _feature_values(df: DataFrame, features: Sequence[str]) -> Column:
    def to_double_array_sql(name: str) -> str:
        array_sql = (
            quoted(name)
            if isinstance(df.schema[name].dataType, ArrayType)
            else f"array({quoted(name)})"
        )
        return f"CAST({array_sql} AS array<double>)"

    return expr(f"concat({', '.join(map(to_double_array_sql, features))})")
