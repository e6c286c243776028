"""The array arithmetic that a task does on its share of a forest.

A tree's root is node 1, and the children of node ``n`` are ``2n`` and ``2n + 1``. A training row is the bin of each
feature, then its label, then how often the tree drew it. Every draw is a hash, so no result depends on the task.
"""

import io
import sys
from collections.abc import Sequence
from math import ceil, exp, factorial, sqrt
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Tasks carry this code with them, so only the submitting machine needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_DTYPE = np.dtype(
    [("node", "<i4"), ("feature", "<i4"), ("cut", "<i4"), ("gain", "<f8")]
)
LEAF_DTYPE = np.dtype([("node", "<i4"), ("label", "<i4"), ("weight", "<f8")])

_BOOTSTRAP_COUNT_BITS = 4
_POISSON_THRESHOLDS = (
    np.cumsum(
        [exp(-1) / factorial(draws) for draws in range(2**_BOOTSTRAP_COUNT_BITS - 1)]
    )
    * 2.0**64
)


class Tree(NamedTuple):
    """Nodes level by level. A row goes to ``left``, or to the node after it if its bin lies above ``cut``.

    A leaf leads to itself, and its ``outcome`` is a row of class ``shares``. ``gains`` has a value per feature.
    """

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    outcome: np.ndarray
    shares: np.ndarray
    gains: np.ndarray

    def vote(self, bins: np.ndarray) -> np.ndarray:
        """The class shares of the leaf that each row of ``bins`` reaches."""
        # One number per node saves two lookups a level: adding a bin above the cut carries over into ``left``.
        feature_bits = bins.shape[1].bit_length()
        bin_bits = 8 * self.cut.itemsize
        steps = (
            (self.left.astype(np.int64) + 1 << bin_bits) - 1 - self.cut
        ) << feature_bits | self.feature
        reached = np.zeros(len(bins), np.intp)
        rows = np.arange(len(bins))
        at, origins = reached.copy(), rows * bins.shape[1]
        for level in range(1, self.depth + 1):
            # No position is out of range, and "wrap" is the cheapest way for NumPy to find that out.
            at = steps.take(at, mode="wrap")
            cells = at & (2**feature_bits - 1)
            cells += origins
            at >>= feature_bits
            at += bins.take(cells, mode="wrap")
            at >>= bin_bits
            # Setting finished rows aside costs as much as a level, and few finish near the root.
            if level > 12 and level % 4 == 0:
                reached[rows] = at
                going = np.flatnonzero(self.left.take(at, mode="wrap") != at)
                at = at.take(going)
                rows = rows.take(going)
                origins = origins.take(going)
        reached[rows] = at
        return self.shares.take(self.outcome.take(reached), axis=0)


class Growth(NamedTuple):
    """What all trees of a forest share: the bin ``edges`` of each feature, the classes and the greatest depth."""

    edges: Sequence[Sequence[float]]
    classes: int
    max_depth: int

    @property
    def bins(self) -> int:
        """The most bins that a feature has."""
        return max(map(len, self.edges)) + 1

    @property
    def choices(self) -> int:
        """How many features a node chooses from."""
        return ceil(sqrt(len(self.edges)))

    @property
    def cell_type(self) -> np.dtype:
        """The smallest type that holds a training row's numbers."""
        return np.min_scalar_type(max(self.bins, self.classes))

    def binned(self, values: np.ndarray) -> np.ndarray:
        """A row of bins for each run of one value per feature; a value on an edge belongs to the lower bin."""
        columns = values.reshape(-1, len(self.edges)).T
        return np.stack(
            [
                np.searchsorted(*pair).astype(self.cell_type)
                for pair in zip(self.edges, columns)
            ],
            axis=1,
        )

    def bootstrap(
        self, seed: int, positions: np.ndarray, labelled: np.ndarray
    ) -> np.ndarray:
        """The training rows of a tree: each row of bins and label is drawn once on average."""
        draws = np.searchsorted(
            _POISSON_THRESHOLDS, _splitmix64(_splitmix64(positions) + np.uint64(seed))
        ).astype(self.cell_type)
        return np.column_stack([labelled, draws]).compress(draws, axis=0)

    def tally(
        self, seed: int, nodes: np.ndarray, slots: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The cells (slot, choice of feature, label, bin) that ``rows`` fill, as ascending numbers, and their weights.

        A row's slot is the position of its node in ``nodes``.
        """
        block = self.classes * self.bins
        features = self._offered(seed, nodes).T.take(slots, axis=1)
        cells = np.arange(self.choices)[:, None] * block + rows.take(
            features + np.arange(len(rows)) * rows.shape[1]
        )
        cells += (
            slots * (self.choices * block) + rows[:, -2].astype(np.int64) * self.bins
        )
        if len(nodes) * block <= 4 * len(rows):
            weights = np.bincount(
                cells.ravel(), np.tile(rows[:, -1].astype(float), self.choices)
            )
            filled = np.flatnonzero(weights > 0)
            return filled, weights[filled]
        packed = np.sort(cells << _BOOTSTRAP_COUNT_BITS | rows[:, -1], axis=None)
        starts, _ = _find_runs(packed >> _BOOTSTRAP_COUNT_BITS)
        return packed[starts] >> _BOOTSTRAP_COUNT_BITS, np.add.reduceat(
            packed & (2**_BOOTSTRAP_COUNT_BITS - 1), starts
        ).astype(float)

    def best_splits(
        self, seed: int, nodes: np.ndarray, cells: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """From a ``tally``: the splits that lower Gini impurity most, where any does, and the weights of both sides."""
        by_label = cells // self.bins
        so_far, of_label = _segmented_cumsum(weights, *_find_runs(by_label))
        cuts, place = np.unique(
            cells - (by_label - by_label // self.classes) * self.bins,
            return_inverse=True,
        )
        by_feature = _find_runs(cuts // self.bins)
        left, size = _segmented_cumsum(np.bincount(place, weights), *by_feature)
        left_squares, squares = _segmented_cumsum(
            np.bincount(place, weights * (2 * so_far - weights)), *by_feature
        )
        products, _ = _segmented_cumsum(
            np.bincount(place, weights * of_label), *by_feature
        )
        right = size - left
        right_squares = squares - 2 * products + left_squares
        gains = (
            left_squares / left + right_squares / np.maximum(right, 1) - squares / size
        )
        gains[right == 0] = 0

        slots = cuts // (self.bins * self.choices)
        starts, lengths = _find_runs(slots)
        best = np.flatnonzero(
            (gains == np.maximum.reduceat(gains, starts).repeat(lengths))
            & (gains > 1e-12 * size)
        )
        best = best[_find_runs(slots[best])[0]]
        parents = nodes[slots[best]]
        choice = cuts[best] // self.bins % self.choices
        features = self._offered(seed, parents)[np.arange(len(best)), choice]
        splits = _to_structured_array(
            SPLIT_DTYPE, parents, features, cuts[best] % self.bins, gains[best]
        )
        return splits, np.column_stack([left[best], right[best]])

    def leaves(
        self, nodes: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """The total weight per node and label."""
        pairs, place = np.unique(nodes * self.classes + labels, return_inverse=True)
        return _to_structured_array(
            LEAF_DTYPE, *np.divmod(pairs, self.classes), np.bincount(place, weights)
        )

    def branch(
        self, seed: int, root: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The splits and leaves from the node ``root`` down, given all its training rows."""
        nodes = np.array([root])
        slots = np.zeros(len(rows), np.int64)
        splits = [np.empty(0, SPLIT_DTYPE)]
        ends = []
        ended = []
        for _ in range(root.bit_length() - 1, self.max_depth):
            found, _ = self.best_splits(
                seed, nodes, *self.tally(seed, nodes, slots, rows)
            )
            if not len(found):
                break
            splits.append(found)
            rank = np.full(len(nodes), -1)
            rank[np.searchsorted(nodes, found["node"])] = np.arange(len(found))
            ranks = rank.take(slots)
            going = ranks >= 0
            ends.append(nodes[slots[~going]])
            ended.append(rows.compress(~going, axis=0))
            rows = rows.compress(going, axis=0)
            ranks = ranks[going]
            bins = rows.take(
                np.arange(len(rows)) * rows.shape[1] + found["feature"].take(ranks)
            )
            slots = 2 * ranks + (bins > found["cut"].take(ranks))
            nodes = (2 * found["node"][:, None] + np.arange(2)).ravel()
        ends = np.concatenate([*ends, nodes[slots]])
        ended = np.concatenate([*ended, rows])
        return np.concatenate(splits), self.leaves(ends, ended[:, -2], ended[:, -1])

    def assemble(self, splits: np.ndarray, leaves: np.ndarray) -> Tree:
        """The tree of these splits and leaves, which may come in any order."""
        splits = splits[np.argsort(splits["node"])]
        ends, place, labels = np.unique(
            leaves["node"], return_inverse=True, return_counts=True
        )
        nodes = np.sort(np.concatenate([splits["node"], ends]))
        inner = np.searchsorted(nodes, splits["node"])
        feature = np.zeros(len(nodes), np.min_scalar_type(len(self.edges)))
        cut = np.full(len(nodes), self.bins, self.cell_type)
        left = np.arange(len(nodes), dtype=np.int32)
        feature[inner], cut[inner], left[inner] = (
            splits["feature"],
            splits["cut"],
            1 + 2 * np.arange(len(inner)),
        )

        # Most leaves of a full tree hold one class, and all those of a class have one row of shares.
        kinds, kind = np.unique(
            np.where(labels[place] == 1, leaves["label"], -1 - place),
            return_inverse=True,
        )
        shares = np.zeros((len(kinds), self.classes))
        outcome = np.zeros(len(nodes), np.min_scalar_type(len(kinds)))
        shares[kind, leaves["label"]] = (
            leaves["weight"] / np.bincount(place, leaves["weight"])[place]
        )
        outcome[np.searchsorted(nodes, leaves["node"])] = kind
        gains = np.bincount(splits["feature"], splits["gain"], len(self.edges))
        return Tree(
            int(nodes[-1]).bit_length() - 1, feature, cut, left, outcome, shares, gains
        )

    def _offered(self, seed: int, nodes: np.ndarray) -> np.ndarray:
        """The random features that each of ``nodes`` chooses from."""
        lots = _splitmix64(
            _splitmix64(nodes + (seed << 32))[:, None]
            + np.arange(len(self.edges), dtype=np.uint64)
        )
        return np.argsort(lots, axis=1, kind="stable")[:, : self.choices]


def serialize_tree(tree: Tree) -> bytes:
    """The tree as a NumPy archive."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **tree._asdict())
    return archive.getvalue()


def deserialize_tree(archive: bytes) -> Tree:
    """The tree that ``pack`` wrote."""
    arrays = dict(np.load(io.BytesIO(archive)))
    return Tree(int(arrays.pop("depth")), **arrays)


def _splitmix64(numbers: np.ndarray) -> np.ndarray:
    """SplitMix64 of each number."""
    bits = numbers.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ bits >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ bits >> np.uint64(31)


def _find_runs(ascending: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal non-negative numbers."""
    starts = np.flatnonzero(np.diff(ascending, prepend=-1) != 0)
    return starts, np.diff(starts, append=len(ascending))


def _segmented_cumsum(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each value: the sum of its run up to and with it, and the sum of its whole run."""
    sums = np.cumsum(values)
    sums -= (sums[starts] - values[starts]).repeat(lengths)
    return sums, sums[starts + lengths - 1].repeat(lengths)


def _to_structured_array(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, kind)).view(kind)
