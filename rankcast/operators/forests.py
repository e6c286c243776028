"""Distributed training of deep random forests, parallelized by subtree.

MLlib rescans all rows for every few thousand nodes and keeps each node as an object on the driver.
Fully grown trees have millions of nodes, so here only nodes too large for one task are split using histograms
aggregated across partitions. The rows of each smaller node are shuffled to one task, which builds its entire subtree.
"""

import sys
from bisect import bisect_left
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    get,
    lead,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    when,
)

from rankcast.errors import InputError
from rankcast.functions.trees import (
    LEAF_DTYPE,
    SPLIT_DTYPE,
    Growth,
    Tree,
    serialize_tree,
    deserialize_tree,
)
from rankcast.storage import materialize, new_shared_path

# Pickle this module by value so that it only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Depth limit for fully grown trees.
MAX_TREE_DEPTH = 30

# Approximate maximum number of rows in a subtree built by a single task.
MAX_SUBTREE_ROWS = 2**18

# Maximum number of trees per task when an entire tree fits in one task.
_TREES_PER_TASK = 10

# Scoring batches are coalesced to this many votes (rows x classes) to amortize the cost of fetching each tree.
_MAX_VOTES_PER_BATCH = 50_000

# A tree's seed doubles as its ID.
_NODE_SCHEMA = "tree long, node long"
_SUBTREE_SCHEMA = "tree long, splits binary, leaves binary"
_TREE_SCHEMA = "tree long, archive binary"

NodeKey = tuple[int, int]
TopSplits = Mapping[NodeKey, tuple[int, int]]


@dataclass(frozen=True)
class Forest:
    """A trained forest: a ``table`` with one serialized tree per row (a few bytes per node), plus the feature bins."""

    table: DataFrame
    growth: Growth

    @cached_property
    def trees(self) -> list[Tree]:
        """The deserialized trees, in the order their votes are summed."""
        return [deserialize_tree(serialized) for serialized in self._archives()]

    @property
    def importances(self) -> list[float]:
        """Each feature's normalized impurity decrease, averaged over the trees that have splits."""
        tree_importances = [
            tree.gains / tree.gains.sum() for tree in self.trees if tree.gains.any()
        ]
        return np.mean(tree_importances or [self.trees[0].gains], axis=0).tolist()

    def probabilities(self, features: Column) -> Column:
        """Return the mean class probabilities for a feature array column, scoring each batch one tree at a time."""
        builder = self.growth
        broadcast_trees = self._shared

        def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Workers cache broadcast values between tasks, so each worker deserializes the trees only once.
            if isinstance(broadcast_trees.value[0], bytes):
                broadcast_trees.value[:] = [
                    tuple(deserialize_tree(serialized))
                    for serialized in broadcast_trees.value
                ]
            for bins in _coalesce_batches(
                (builder.binned(_flatten_to_numpy(batch)) for batch in batches),
                _MAX_VOTES_PER_BATCH // builder.classes,
            ):
                votes = np.zeros((len(bins), builder.classes))
                for tree_arrays in broadcast_trees.value:
                    votes += Tree(*tree_arrays).vote(bins)
                votes /= votes.sum(axis=1, keepdims=True)
                yield pa.FixedSizeListArray.from_arrays(
                    votes.ravel(), builder.classes
                ).cast(pa.list_(pa.float64()))

        # Mark the UDF nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
        return arrow_udf(predict_batches, "array<double>").asNondeterministic()(
            features
        )

    @cached_property
    def _shared(self) -> Broadcast:
        return self.table.sparkSession.sparkContext.broadcast(self._archives())

    def _archives(self) -> list[bytes]:
        return [bytes(serialized) for _, serialized in sorted(self.table.collect())]


def train_forest(
    train_df: DataFrame,
    num_classes: int,
    seeds: Sequence[int],
    max_depth: int,
    max_bins: int,
    max_subtree_rows: int = MAX_SUBTREE_ROWS,
) -> Forest:
    """Train one tree per seed on ``train_df``, which has a ``values`` feature array and a ``label`` column.

    Uses Gini impurity, bootstrap samples and sqrt(features) per split. ``max_subtree_rows`` does not affect the trees.
    """
    if not seeds or max_depth > MAX_TREE_DEPTH:
        raise InputError(
            f"a forest needs at least one tree, and a depth of at most {MAX_TREE_DEPTH}"
        )
    train_df = materialize(
        train_df.withColumn("position", monotonically_increasing_id())
    )
    class_counts = dict(train_df.groupBy("label").count().take(num_classes + 1))
    if not class_counts:
        raise InputError("there are no rows to train on")
    if not set(class_counts) <= set(range(num_classes)):
        raise InputError(f"labels must be whole numbers from 0 to {num_classes - 1}")
    builder = Growth(_compute_bin_edges(train_df, max_bins), num_classes, max_depth)

    node_sizes = {(seed, 1): sum(class_counts.values()) for seed in seeds}
    top_splits = {}
    subtrees_df = train_df.sparkSession.createDataFrame(
        [(seed, b"", b"") for seed in seeds], _SUBTREE_SCHEMA
    )
    while large_nodes := {
        node for node, row_count in node_sizes.items() if row_count > max_subtree_rows
    }:
        level_df = materialize(
            _split_large_nodes(train_df, builder, dict(top_splits), large_nodes)
        )
        subtrees_df = subtrees_df.union(level_df.select(subtrees_df.columns))
        node_sizes = {
            node: row_count
            for node, row_count in node_sizes.items()
            if node not in large_nodes
        }
        for row in level_df.filter("size(sides) > 0").collect():
            _, feature, split_bin, _ = np.frombuffer(row.splits, SPLIT_DTYPE).item()
            top_splits[row.tree, row.node] = feature, split_bin
            node_sizes |= {
                (row.tree, 2 * row.node + side): row_count
                for side, row_count in enumerate(row.sides)
            }
    if node_sizes and top_splits:
        subtrees_df = subtrees_df.union(
            _build_subtrees(train_df, builder, top_splits, set(node_sizes))
        )
    elif node_sizes:
        subtrees_df = subtrees_df.union(
            _build_subtrees_from_roots(
                train_df, builder, [seed for seed, _ in node_sizes]
            )
        )
    return Forest(_merge_subtrees(subtrees_df, builder, class_counts), builder)


def convert_mllib_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert an MLlib forest trained on ordered features to a ``Forest`` with identical trees, for batch scoring."""
    path = new_shared_path(spark, "forest")
    model.write().save(path)
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "bigint(treeID) AS tree", "nodeData.*"
    )
    split_columns = {
        "feature": col("split.featureIndex"),
        "edge": get("split.leftCategoriesOrThreshold", 0),
    }
    # Exclude trees with an empty bootstrap sample, which do not vote.
    nodes_df = (
        nodes_df.filter("array_max(impurityStats) > 0")
        .withColumns(split_columns)
        .drop("split")
    )
    edges = dict(
        nodes_df.groupBy("feature").agg(sort_array(collect_set("edge"))).collect()
    )
    if not edges:
        raise InputError("there are too few rows to train on: no tree drew any")
    builder = Growth(
        [edges.get(feature, []) for feature in range(model.numFeatures)],
        model.numClasses,
        model.getMaxDepth(),
    )

    def convert_tree(mllib_nodes: pa.Table) -> pa.Table:
        nodes_by_id = {row["id"]: row for row in mllib_nodes.to_pylist()}
        stack = [(1, 0)]
        splits = []
        leaves = []
        while stack:
            node, mllib_id = stack.pop()
            row = nodes_by_id[mllib_id]
            if row["leftChild"] < 0:
                leaves += [
                    (node, label, weight)
                    for label, weight in enumerate(row["impurityStats"])
                    if weight
                ]
            else:
                split_bin = bisect_left(builder.edges[row["feature"]], row["edge"])
                splits.append(
                    (
                        node,
                        row["feature"],
                        split_bin,
                        row["gain"] * sum(row["impurityStats"]),
                    )
                )
                stack += [
                    (2 * node, row["leftChild"]),
                    (2 * node + 1, row["rightChild"]),
                ]
        tree = builder.assemble(
            np.array(splits, SPLIT_DTYPE), np.array(leaves, LEAF_DTYPE)
        )
        return pa.table(
            {"tree": mllib_nodes["tree"][:1], "archive": [serialize_tree(tree)]}
        )

    return Forest(
        materialize(nodes_df.groupBy("tree").applyInArrow(convert_tree, _TREE_SCHEMA)),
        builder,
    )


def _compute_bin_edges(train_df: DataFrame, max_bins: int) -> list[list[float]]:
    """Return each feature's midpoints between distinct values, only at quantiles if the values outnumber the bins."""
    value_counts = (
        train_df.select(posexplode("values").alias("feature", "value"))
        .groupBy("feature", "value")
        .count()
    )
    feature_window = Window.partitionBy("feature")
    ordered_window = feature_window.orderBy("value")
    midrank = F.sum("count").over(ordered_window) - col("count") / 2
    quantile_bin = floor(midrank * max_bins / F.sum("count").over(feature_window))
    is_low_cardinality = count("*").over(feature_window) <= max_bins
    binned_df = value_counts.withColumn(
        "bin",
        when(is_low_cardinality, row_number().over(ordered_window)).otherwise(
            quantile_bin
        ),
    )
    edge = when(
        lead("bin").over(ordered_window) > col("bin"),
        col("value") / 2 + lead("value").over(ordered_window) / 2,
    )
    feature_rows = (
        binned_df.withColumn("edge", edge)
        .groupBy("feature")
        .agg(
            sort_array(collect_list("edge")),
            expr("bool_and((abs(value) < double('inf')) IS TRUE)"),
        )
        .collect()
    )
    if not feature_rows or not all(is_finite for *_, is_finite in feature_rows):
        raise InputError(
            "a forest needs features that are finite numbers, without gaps"
        )
    return [edges for _, edges, _ in sorted(feature_rows)]


def _route_rows_to_nodes(
    batches: Iterator[pa.RecordBatch],
    builder: Growth,
    top_splits: TopSplits,
    target_nodes: Collection[NodeKey],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield, per batch, the training rows that ``top_splits`` routes to each of ``target_nodes``."""
    seeds = sorted({seed for seed, _ in target_nodes})
    for batch in batches:
        labelled_rows = _bin_labelled_batch(batch, builder)
        for seed in seeds:
            stack = [
                (
                    1,
                    builder.bootstrap(
                        seed, batch["position"].to_numpy(), labelled_rows
                    ),
                )
            ]
            while stack:
                node, rows = stack.pop()
                if (seed, node) in top_splits:
                    feature, split_bin = top_splits[seed, node]
                    right_mask = rows[:, feature] > split_bin
                    stack += [
                        (2 * node, rows[~right_mask]),
                        (2 * node + 1, rows[right_mask]),
                    ]
                elif len(rows) and (seed, node) in target_nodes:
                    yield seed, node, rows


def _split_large_nodes(
    train_df: DataFrame,
    builder: Growth,
    top_splits: TopSplits,
    large_nodes: Collection[NodeKey],
) -> DataFrame:
    """Return each large node's split and child row counts (``sides``), or its leaf. Only histograms are shuffled."""

    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for seed, node, rows in _route_rows_to_nodes(
            batches, builder, top_splits, large_nodes
        ):
            cells, weights = builder.tally(
                seed, np.array([node]), np.zeros(len(rows), np.int64), rows
            )
            key_columns = {
                "tree": np.full(len(cells), seed),
                "node": np.full(len(cells), node),
            }
            yield pa.record_batch({**key_columns, "cell": cells, "weight": weights})

    def find_best_split(histogram: pa.Table) -> pa.Table:
        trees, nodes, cells, weights = (
            values.to_numpy() for values in histogram.sort_by("cell").columns
        )
        seed, node = int(trees[0]), int(nodes[0])
        splits, child_sizes = builder.best_splits(seed, nodes[:1], cells, weights)
        leaves = np.empty(0, LEAF_DTYPE)
        if not len(splits) or node.bit_length() > builder.max_depth:
            first_feature_mask = cells < builder.classes * builder.bins
            leaves = builder.leaves(
                nodes[first_feature_mask],
                cells[first_feature_mask] // builder.bins,
                weights[first_feature_mask],
            )
            splits, child_sizes = splits[:0], child_sizes[:0]
        result = _serialize_subtree(seed, splits, leaves).append_column(
            "node", pa.array([node])
        )
        return result.append_column(
            "sides", pa.array([child_sizes.ravel()], pa.list_(pa.float64()))
        )

    partial_histograms = train_df.mapInArrow(
        compute_histograms, f"{_NODE_SCHEMA}, cell long, weight double"
    )
    histograms = partial_histograms.groupBy("tree", "node", "cell").agg(
        F.sum("weight").alias("weight")
    )
    return histograms.groupBy("tree", "node").applyInArrow(
        find_best_split, f"{_SUBTREE_SCHEMA}, node long, sides array<double>"
    )


def _build_subtrees(
    train_df: DataFrame,
    builder: Growth,
    top_splits: TopSplits,
    roots: Collection[NodeKey],
) -> DataFrame:
    """Build the subtree under each of ``roots`` and return its splits and leaves."""

    def serialize_node_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for seed, node, rows in _route_rows_to_nodes(
            batches, builder, top_splits, roots
        ):
            yield pa.record_batch(
                {"tree": [seed], "node": [node], "rows": [rows.tobytes()]}
            )

    def build_subtree(chunks: pa.Table) -> pa.Table:
        seed = chunks["tree"][0].as_py()
        node = chunks["node"][0].as_py()
        rows = _concat_buffers(chunks["rows"], builder.cell_type).reshape(
            -1, len(builder.edges) + 2
        )
        return _serialize_subtree(seed, *builder.branch(seed, node, rows))

    # Tree building is expensive relative to its input size, so set the partition count to prevent AQE coalescing.
    num_tasks = min(
        len(roots), 4 * train_df.sparkSession.sparkContext.defaultParallelism
    )
    chunks_df = train_df.mapInArrow(
        serialize_node_rows, f"{_NODE_SCHEMA}, rows binary"
    ).repartition(num_tasks, "tree", "node")
    return chunks_df.groupBy("tree", "node").applyInArrow(
        build_subtree, _SUBTREE_SCHEMA
    )


def _build_subtrees_from_roots(
    train_df: DataFrame, builder: Growth, seeds: Sequence[int]
) -> DataFrame:
    """Variant of ``_build_subtrees`` for trees that fit in one task. A task's trees sample from one copy of the rows."""
    num_cores = train_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        len(seeds), num_cores * ceil(len(seeds) / (num_cores * _TREES_PER_TASK))
    )

    def replicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions = batch["position"].to_numpy().tobytes()
            rows = _bin_labelled_batch(batch, builder).tobytes()
            for task_id in range(num_tasks):
                yield pa.record_batch(
                    {
                        "task": pa.array([task_id], pa.int32()),
                        "positions": [positions],
                        "rows": [rows],
                    }
                )

    def build_trees(chunks: pa.Table) -> pa.Table:
        positions = _concat_buffers(chunks["positions"], np.int64)
        labelled_rows = _concat_buffers(chunks["rows"], builder.cell_type).reshape(
            -1, len(builder.edges) + 1
        )
        return pa.concat_tables(
            _serialize_subtree(
                seed,
                *builder.branch(
                    seed, 1, builder.bootstrap(seed, positions, labelled_rows)
                ),
            )
            for seed in seeds[chunks["task"][0].as_py() :: num_tasks]
        )

    chunks_df = train_df.mapInArrow(
        replicate_rows, "task int, positions binary, rows binary"
    ).repartitionById(num_tasks, "task")
    return chunks_df.groupBy("task").applyInArrow(build_trees, _SUBTREE_SCHEMA)


def _merge_subtrees(
    subtrees_df: DataFrame, builder: Growth, class_counts: Mapping[float, int]
) -> DataFrame:
    """Merge subtrees into one materialized row per tree. A tree with an empty sample predicts the class priors."""
    labels, counts = np.array(list(class_counts.items()), np.int64).T
    prior_leaf = builder.leaves(np.ones_like(labels), labels, counts)

    def assemble_tree(subtrees: pa.Table) -> pa.Table:
        leaves = _concat_buffers(subtrees["leaves"], LEAF_DTYPE)
        tree = builder.assemble(
            _concat_buffers(subtrees["splits"], SPLIT_DTYPE),
            leaves if len(leaves) else prior_leaf,
        )
        return pa.table(
            {"tree": subtrees["tree"][:1], "archive": [serialize_tree(tree)]}
        )

    return materialize(
        subtrees_df.groupBy("tree").applyInArrow(assemble_tree, _TREE_SCHEMA)
    )


def _bin_labelled_batch(batch: pa.RecordBatch, builder: Growth) -> np.ndarray:
    labels = batch["label"].to_numpy().astype(builder.cell_type)
    return np.column_stack([builder.binned(_flatten_to_numpy(batch["values"])), labels])


def _coalesce_batches(
    batches: Iterator[np.ndarray], min_rows: int
) -> Iterator[np.ndarray]:
    """Concatenate batches in order so that every batch except the last has at least ``min_rows`` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield np.concatenate(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _serialize_subtree(
    tree_id: int, splits: np.ndarray, leaves: np.ndarray
) -> pa.Table:
    return pa.table(
        {"tree": [tree_id], "splits": [splits.tobytes()], "leaves": [leaves.tobytes()]}
    )


def _concat_buffers(buffers: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _flatten_to_numpy(arrays: pa.Array) -> np.ndarray:
    return arrays.flatten().to_numpy(zero_copy_only=False)
