"""Sample distinct SentencePiece segmentations of each text without replacement, and decode token IDs.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` is equivalent to sampling
without replacement (Gumbel-top-k; Kool et al., 2019). A* search finds the top ``k`` without enumerating the rest.
Each entry in its agenda (priority queue) is a path prefix whose priority is exactly the maximum perturbed score of
its completions. One child inherits that score, so the search can roll out directly to the end of the text. The
sibling edges along the rollout get Gumbel scores truncated at their parent's score and are pushed onto the agenda.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from rankcast.errors import InputError
from rankcast.llm.arrays import (
    GOLDEN_GAMMA,
    iter_text_batches,
    concat_ranges,
    find_run_starts,
    mix64,
)
from rankcast.llm.corpus import utf8
from rankcast.llm.pieces import Lattice, Vocabulary

_SAMPLE_SCHEMA = "doc_id long, sample int, ids array<int>, log_probability double, inclusion_score double, round_trip boolean"

# An agenda entry shares the path of an earlier rollout (``dive``) up to byte ``position``, then branches on ``edge``.
_BRANCH_DTYPE = np.dtype(
    [
        ("text", "i8"),
        ("value", "f8"),
        ("dive", "i8"),
        ("position", "i8"),
        ("edge", "i8"),
    ]
)

# Upper bound on a Gumbel variate generated from 52 random bits.
_MAX_GUMBEL_NOISE = 37.0

# A lattice built over more text lets more words share nodes.
_LATTICE_BYTES = 2**21
_UNITS_PER_BATCH = 2**15


def sample_segmentations(
    docs: DataFrame, vocabulary: Vocabulary, samples: int = 3, seed: int = 42
) -> DataFrame:
    """Sample ``samples`` distinct segmentations of each full text, or all of them if it has fewer.

    Returns one row per segmentation with ``doc_id``, ``sample`` (zero-based draw order), ``ids``,
    ``log_probability``, ``inclusion_score`` and ``round_trip`` (whether the IDs decode to the original text). The
    inclusion score is the log probability of being sampled, so ``exp(log_probability - inclusion_score)`` is an
    unbiased importance weight.

    Sampling depends only on ``seed``, ``doc_id`` and the text, so reruns and duplicate rows give the same samples.
    A null ID is treated like any other key. Null or empty text has one segmentation with no tokens, and empty
    input returns an empty result. Other input columns are dropped.
    """
    if samples < 1:
        raise InputError("samples must be at least 1")
    doc_id = col("doc_id").cast("long")
    keyed_df = docs.select(doc_id, xxhash64(lit(seed), doc_id), utf8()).toDF(
        "doc_id", "key", "text"
    )
    return keyed_df.mapInArrow(
        partial(_sample_batches, vocabulary=vocabulary, samples=samples), _SAMPLE_SCHEMA
    )


def decode_token_ids(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each array of token IDs to text, preserving nulls. Unknown IDs and malformed bytes become U+FFFD."""

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = [text.decode(errors="replace") for text in vocabulary.decode(id_lists)]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    return arrow_udf(decode_batch, "string")(ids)


def _sample_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, samples: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_batches(batch["text"], _LATTICE_BYTES):
            keys = batch["key"][rows].to_numpy().view(np.uint64)
            for sample, text_indices, ids, log_prob, inclusion_score in _sample_texts(
                vocabulary, texts, keys, samples
            ):
                columns = {
                    "doc_id": batch["doc_id"][rows].take(text_indices),
                    "sample": np.full(len(text_indices), sample, np.int32),
                    "ids": ids,
                    "log_probability": log_prob,
                    "inclusion_score": inclusion_score,
                    "round_trip": [
                        decoded == texts[i]
                        for decoded, i in zip(vocabulary.decode(ids), text_indices)
                    ],
                }
                yield pa.record_batch(columns)


def _sample_texts(
    vocabulary: Vocabulary, texts: list[bytes], keys: np.ndarray, samples: int
) -> Iterator[tuple]:
    """Yield the sample number, text indices, token IDs, log probabilities and inclusion scores for each draw."""
    nonempty = np.fromiter(map(bool, texts), bool)
    empty = np.flatnonzero(~nonempty)
    nonempty = np.flatnonzero(nonempty)
    if len(empty):
        yield 0, empty, pa.array([[]] * len(empty), pa.list_(pa.int32())), np.zeros(
            len(empty)
        ), np.zeros(len(empty))
    if len(nonempty):
        search = _BatchedSearch(
            Lattice(vocabulary, list(filter(None, texts))), keys[nonempty], samples
        )
        rollouts = [search.dive() for _ in range(samples) if len(search.agenda)]

        # The inclusion threshold is the highest perturbed score among the unsampled segmentations.
        best_unsampled = search.pop()
        thresholds = np.full(len(nonempty), -np.inf)
        thresholds[best_unsampled["text"]] = best_unsampled["value"]
        for sample, (text_indices, ids, log_prob) in enumerate(rollouts):
            yield sample, nonempty[
                text_indices
            ], ids, log_prob, _log_inclusion_probability(
                log_prob - thresholds[text_indices]
            )


def _log_inclusion_probability(margins: np.ndarray) -> np.ndarray:
    """Compute ``log(1 - exp(-exp(margin)))``, approximated by the margin itself for very negative margins."""
    return np.where(
        margins < -36, margins, np.log(-np.expm1(-np.exp(np.clip(margins, -36, 36))))
    )


def _uniform_noise(counters: np.ndarray) -> np.ndarray:
    return ((mix64(counters) >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52


def _gumbel_noise(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform_noise(counters)))


class _BatchedSearch:
    """Vectorized A* search over all texts in a lattice. The agenda is sorted by text, then by descending score."""

    def __init__(self, lattice: Lattice, keys: np.ndarray, samples: int):
        self.lattice = lattice
        self.keys = keys
        self.samples = samples
        self.paths = []
        self.agenda = np.zeros(len(keys), _BRANCH_DTYPE)
        self.agenda["text"], self.agenda["value"] = np.arange(len(keys)), _gumbel_noise(
            keys
        )
        self.unit_texts = np.repeat(
            np.arange(len(keys)),
            np.diff(np.searchsorted(lattice.unit_starts, lattice.bounds)),
        )

    def pop(self) -> np.ndarray:
        """Remove and return the highest-scoring agenda entry for each text."""
        best_indices = find_run_starts(self.agenda["text"])
        best, self.agenda = self.agenda[best_indices], np.delete(
            self.agenda, best_indices
        )
        return best

    def dive(self) -> tuple[np.ndarray, pa.ListArray, np.ndarray]:
        """Roll out each text's best entry to a full path. Return text indices, token IDs and log probabilities."""
        lattice, branches = self.lattice, self.pop()
        path, resume_positions = self._complete(branches)
        positions = np.flatnonzero(path >= 0)
        edges = path[positions].astype(np.intp)
        bounds = np.searchsorted(positions, lattice.bounds)
        cum_log_probs = np.append(0.0, np.cumsum(lattice.log_chance[edges]))
        self._push_siblings(
            branches,
            positions,
            edges,
            cum_log_probs,
            bounds,
            np.searchsorted(positions, resume_positions),
        )
        self.paths.append(path)
        ids = pa.ListArray.from_arrays(
            np.append(bounds[branches["text"]], len(edges)), lattice.piece[edges]
        )
        return branches["text"], ids, np.diff(cum_log_probs[bounds])[branches["text"]]

    def _streams(self, stream_id: int) -> np.ndarray:
        """Return each text's base RNG counter for this rollout. Add ``position * GOLDEN_GAMMA`` for a given byte."""
        streams = mix64(self.keys + np.uint64(2 * len(self.paths) + stream_id))
        return streams - self.lattice.bounds[:-1].view(np.uint64) * GOLDEN_GAMMA

    def _complete(self, branches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Complete the branches. Return the edge starting at each byte (or -1) and where sampling resumed per text."""
        lattice = self.lattice
        path = np.full(lattice.bounds[-1], -1, np.int32)
        resume_positions = lattice.bounds[:-1]
        text_indices = self.unit_texts
        positions = lattice.unit_starts
        nodes = lattice.unit_nodes
        if self.paths:
            for text_index, _, rollout_index, position, edge in branches.tolist():
                prefix = slice(lattice.bounds[text_index], position)
                path[prefix], path[position] = self.paths[rollout_index][prefix], edge
            resume_positions = lattice.bounds[1:].copy()
            resume_positions[branches["text"]] = (
                branches["position"] + lattice.size[branches["edge"]]
            )
            is_after_branch = positions >= resume_positions[text_indices]
            text_indices = np.append(text_indices[is_after_branch], branches["text"])
            positions = np.append(
                positions[is_after_branch], resume_positions[branches["text"]]
            )
            nodes = np.append(nodes[is_after_branch], lattice.target[branches["edge"]])

        streams = self._streams(1)[text_indices]
        for start in range(0, len(nodes), _UNITS_PER_BATCH):
            batch = slice(start, start + _UNITS_PER_BATCH)
            self._walk(path, positions[batch], nodes[batch], streams[batch])
        return path, resume_positions

    def _walk(
        self,
        path: np.ndarray,
        positions: np.ndarray,
        nodes: np.ndarray,
        streams: np.ndarray,
    ) -> None:
        """Sample edges into ``path`` until every unit in the batch is complete. Units are sampled independently."""
        lattice = self.lattice
        while len(active := np.flatnonzero(nodes >= lattice.unit_ends)):
            positions = positions[active]
            streams = streams[active]
            edges = lattice.draw_edges(
                nodes[active],
                _uniform_noise(streams + positions.view(np.uint64) * GOLDEN_GAMMA),
            )
            path[positions] = edges
            positions = positions + lattice.size[edges]
            nodes = lattice.target[edges]

    def _push_siblings(
        self, branches, positions, edges, cum_log_probs, bounds, next_steps
    ) -> None:
        """Push the sibling edges along each rollout onto the agenda, stopping once none can beat the cutoff."""
        lattice, streams = self.lattice, self._streams(2)
        cutoffs = np.full(len(self.keys), -np.inf)
        parent_scores = np.zeros(len(self.keys))
        active, parent_scores[branches["text"]], chunk_size = (
            branches["text"],
            branches["value"],
            16,
        )
        while len(active):
            sizes = np.minimum(bounds[active + 1] - next_steps[active], chunk_size)
            steps = concat_ranges(next_steps[active], sizes)
            text_indices = np.repeat(active, sizes)
            nodes = lattice.source[edges[steps]]
            sibling_counts = lattice.degree[nodes] - 1
            siblings = concat_ranges(lattice.first_edge[nodes], sibling_counts)
            steps = np.repeat(steps, sibling_counts)
            text_indices = np.repeat(text_indices, sibling_counts)
            siblings += siblings >= edges[steps]

            counters = (
                streams[text_indices] + positions[steps].view(np.uint64) * GOLDEN_GAMMA
            )
            noise = _gumbel_noise(counters + lattice.piece[siblings].astype(np.uint64))
            scores = (
                cum_log_probs[steps]
                - cum_log_probs[bounds][text_indices]
                + lattice.log_chance[siblings]
                + noise
            )
            candidates = np.flatnonzero(scores > cutoffs[text_indices])
            truncated = -np.logaddexp(
                -parent_scores[text_indices[candidates]], -scores[candidates]
            )
            rollout_indices = np.full(len(candidates), len(self.paths))
            entries = (
                text_indices[candidates],
                truncated,
                rollout_indices,
                positions[steps[candidates]],
                siblings[candidates],
            )
            cutoffs = self._push(np.rec.fromarrays(entries, _BRANCH_DTYPE))

            next_steps[active] += sizes
            upper_bounds = (
                cum_log_probs[next_steps[active]]
                - cum_log_probs[bounds[active]]
                + _MAX_GUMBEL_NOISE
            )
            active = active[
                (next_steps[active] < bounds[active + 1])
                & (upper_bounds > cutoffs[active])
            ]
            chunk_size += chunk_size // 2

    def _push(self, entries: np.ndarray) -> np.ndarray:
        """Add entries to the agenda and prune those that can never be popped. Return each text's cutoff score."""
        agenda = np.concatenate([self.agenda, entries])
        agenda = agenda[np.lexsort((-agenda["value"], agenda["text"]))]
        ranks = np.arange(len(agenda)) - np.searchsorted(agenda["text"], agenda["text"])
        max_rank = self.samples - len(self.paths) - 1
        self.agenda, cutoff_entries = (
            agenda[ranks <= max_rank],
            agenda[ranks == max_rank],
        )
        cutoffs = np.full(len(self.keys), -np.inf)
        cutoffs[cutoff_entries["text"]] = cutoff_entries["value"]
        return cutoffs
