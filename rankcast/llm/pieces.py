"""A serializable, array-backed SentencePiece vocabulary and the segmentation lattice for a batch of texts."""

import os
from collections import defaultdict
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from rankcast.errors import InputError
from rankcast.llm.arrays import sizes_to_offsets

DEFAULT_MODEL = "piece_bpe_32k.model"

# Offset of the Zipf-Mandelbrot law used to convert ranks to probabilities.
_RANK_OFFSET = 10

# Log probabilities are rounded to multiples of this, so sums are exact and independent of a text's position in a batch.
_LOG_PROB_RESOLUTION = 2.0**-26

# A sentinel byte that never occurs in valid UTF-8, and a lookup table of character length by lead byte.
_END_MARKER = b"\xff"
_UTF8_LENGTH_BY_LEAD_BYTE = np.repeat(np.uint8([1, 2, 3, 4]), [0xC0, 0x20, 0x10, 0x10])


def load_vocabulary(model_file: str | None = None, alpha: float = 1.0) -> "Vocabulary":
    """Load a SentencePiece model, by default from ``TOKENIZER_DIR``. An ``alpha`` below 1 smooths its probabilities.

    The model must use byte fallback and no normalization, so that tokenization is lossless. Unigram model scores are
    already log probabilities. BPE models only have ranks, which are converted to probabilities using Zipf's law.
    """
    if not 0 <= alpha <= 1:
        raise InputError("alpha must be from 0 to 1")
    model = sentencepiece.SentencePieceProcessor(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)) or model.normalize("A  ﬁ\n") != "▁A▁▁ﬁ\n":
        raise InputError(
            "the model must fall back to bytes, and change text only by a leading space"
        )

    surfaces, normal_ids = [b""] * len(model), []
    for piece_id in range(len(model)):
        if model.is_byte(piece_id):
            surfaces[piece_id] = bytes([byte_ids.index(piece_id)])
        elif not (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            surfaces[piece_id] = model.id_to_piece(piece_id).replace("▁", " ").encode()
            normal_ids.append(piece_id)

    scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
    if (scores == scores.round()).all():
        # Merged pieces are listed in merge order and single characters by frequency, so rank them separately.
        for is_merged in (True, False):
            ranked_ids = [
                piece_id
                for piece_id in normal_ids
                if (len(model.id_to_piece(piece_id)) > 1) == is_merged
            ]
            scores[ranked_ids] = -np.log(np.arange(len(ranked_ids)) + _RANK_OFFSET)
        scores -= np.logaddexp.reduce(scores[normal_ids])
    scores[byte_ids] = scores[normal_ids].min()
    return Vocabulary(surfaces, normal_ids, byte_ids, alpha * scores)


class Vocabulary:
    """The bytes and score of each piece, plus a double-array trie of the normal (non-byte, non-special) pieces.

    A byte transitions from ``state`` to the slot ``base[state] + byte`` if that slot's ``parent`` is ``state``.
    """

    def __init__(
        self,
        surfaces: list[bytes],
        normal_ids: list[int],
        byte_ids: list[int],
        scores: np.ndarray,
    ):
        self.surfaces = pa.array(
            [*surfaces, "\N{REPLACEMENT CHARACTER}".encode()], pa.large_binary()
        )
        self.sizes = np.fromiter(map(len, surfaces), np.int16)
        self.byte_ids = np.array(byte_ids)
        self.scores = scores

        # Byte pairs that can be adjacent within a piece or character. Every segmentation splits all other pairs.
        self.joinable = np.zeros((256, 256), bool)
        self.joinable[:, 0x80:0xC0] = True
        transitions = defaultdict(set)
        for surface in map(surfaces.__getitem__, normal_ids):
            for i, byte in enumerate(surface):
                transitions[surface[:i]].add(byte)
            for pair in pairwise(surface):
                self.joinable[pair] = True

        num_slots = 512 + sum(
            max(next_bytes) - min(next_bytes) + 1 for next_bytes in transitions.values()
        )
        self.base, self.parent, self.piece = (
            np.full(num_slots, fill, np.int32) for fill in (0, -1, -1)
        )
        states, next_free_slot = {b"": 0}, 256
        for prefix, next_bytes in transitions.items():
            base = self.base[states[prefix]] = next_free_slot - min(next_bytes)
            for byte in next_bytes:
                states[prefix + bytes([byte])], self.parent[base + byte] = (
                    base + byte,
                    states[prefix],
                )
            next_free_slot = base + max(next_bytes) + 1
        self.piece[[states[surfaces[piece_id]] for piece_id in normal_ids]] = normal_ids

    def decode(self, id_lists: pa.ListArray) -> list[bytes]:
        """Decode each list of ids to bytes. Special pieces are omitted, and out-of-vocabulary ids become U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < len(self.sizes)), ids, len(self.sizes))
        _, offsets_buffer, data_buffer = self.surfaces.take(ids).buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            data_buffer[start:end].to_pybytes().removeprefix(b" ")
            for start, end in pairwise(offsets.tolist())
        ]


class Lattice:
    """A graph of all segmentations of a batch of non-empty texts, where each edge is a piece.

    Texts are split into *units* (mostly words) that no piece crosses, and identical units share their nodes. Nodes
    are numbered by distance from the end of their unit, so those below ``unit_ends`` are end nodes. A node's outgoing
    edges start at ``first_edge[node]``, and ``log_chance`` is an edge's log probability given its source node.
    """

    def __init__(self, vocabulary: Vocabulary, texts: list[bytes]):
        content = b" ".join([b"", *texts])
        byte_values = np.frombuffer(content, np.uint8)
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        boundaries = np.ones(len(byte_values) + 1, bool)
        boundaries[1:-1] = ~vocabulary.joinable.ravel()[
            byte_values[:-1].astype(np.uint16) << 8 | byte_values[1:]
        ]
        boundaries[self.bounds] = True
        boundaries = np.flatnonzero(boundaries)
        units = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, *map(pa.py_buffer, (boundaries, content))],
        )
        units = units.dictionary_encode()

        distinct_units = pc.binary_join_element_wise(
            units.dictionary, *pa.array([b"", _END_MARKER], pa.large_binary())
        )
        unit_offsets = sizes_to_offsets(pc.binary_length(distinct_units).to_numpy())
        distance_to_end = np.repeat(
            unit_offsets[1:] - 1, np.diff(unit_offsets)
        ) - np.arange(unit_offsets[-1])
        node_positions = np.argsort(
            distance_to_end.astype(np.min_scalar_type(distance_to_end.max())),
            kind="stable",
        )
        position_to_node = np.empty_like(node_positions)
        position_to_node[node_positions] = np.arange(len(node_positions))

        self.unit_starts = boundaries[:-1]
        self.unit_ends = len(distinct_units)
        self.unit_nodes = position_to_node[unit_offsets[:-1]][units.indices.to_numpy()]
        self._match_pieces(
            vocabulary,
            np.frombuffer(distinct_units.buffers()[2], np.uint8),
            node_positions,
        )
        self.size = vocabulary.sizes[self.piece]
        self.target = position_to_node[node_positions[self.source] + self.size]
        self._weigh_edges(
            vocabulary.scores[self.piece],
            sizes_to_offsets(np.bincount(distance_to_end)),
        )

    def _match_pieces(
        self,
        vocabulary: Vocabulary,
        byte_values: np.ndarray,
        node_positions: np.ndarray,
    ) -> None:
        """Build edges by traversing the trie from all nodes at once. Unknown characters fall back to one edge per byte."""
        nodes = np.arange(self.unit_ends, len(node_positions))
        positions = node_positions[nodes]
        states = np.zeros(len(nodes), np.intp)
        matches = []
        for size in count(1):
            slots = (
                vocabulary.base[states].astype(np.intp)
                + byte_values[size - 1 :][positions]
            )
            active = np.flatnonzero(vocabulary.parent[slots] == states)
            if not len(active):
                break
            nodes = nodes[active]
            positions = positions[active]
            states = slots[active]
            piece_ids = vocabulary.piece[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((nodes[terminal], piece_ids[terminal]))

        char_lengths = _UTF8_LENGTH_BY_LEAD_BYTE[byte_values[node_positions]]
        needs_fallback = np.arange(len(node_positions)) >= self.unit_ends
        for size, (matched, _) in enumerate(matches[:4], 1):
            needs_fallback[matched.compress(char_lengths[matched] == size)] = False
        matches.insert(
            0,
            (
                np.flatnonzero(needs_fallback),
                vocabulary.byte_ids[byte_values[node_positions[needs_fallback]]],
            ),
        )

        self.degree = np.bincount(
            np.concatenate([matched for matched, _ in matches]),
            minlength=len(node_positions),
        )
        self.first_edge, self.source = sizes_to_offsets(self.degree), np.repeat(
            np.arange(len(node_positions)), self.degree
        )
        self.piece, next_free_edge = (
            np.empty(len(self.source), np.int32),
            self.first_edge.copy(),
        )
        for matched, piece_ids in reversed(matches):
            edges = next_free_edge[matched]
            self.piece[edges], next_free_edge[matched] = piece_ids, edges + 1

    def _weigh_edges(self, scores: np.ndarray, layer_offsets: np.ndarray) -> None:
        """Run the backward algorithm to sum path weights from each node to its unit's end, and normalize the edges."""
        log_beta = np.zeros(len(self.degree))
        for start, end in pairwise(layer_offsets[1:].tolist()):
            edges = slice(self.first_edge[start], self.first_edge[end])
            scores[edges] += log_beta[self.target[edges]]
            source_idx = self.source[edges] - start
            log_scale = scores[self.first_edge[start:end]]
            log_beta[start:end] = log_scale + np.log(
                np.bincount(source_idx, np.exp(scores[edges] - log_scale[source_idx]))
            )
            scores[edges] = (
                np.rint(
                    (scores[edges] - log_beta[start:end][source_idx])
                    / _LOG_PROB_RESOLUTION
                )
                * _LOG_PROB_RESOLUTION
            )
        self.log_chance = scores

        self.cumulative_chance = np.exp(self.log_chance)
        nodes = np.arange(self.unit_ends, len(log_beta))
        for rank in range(1, self.degree.max()):
            nodes = nodes.compress(self.degree[nodes] > rank)
            edges = self.first_edge[nodes] + rank
            self.cumulative_chance[edges] += self.cumulative_chance[edges - 1]
        self.cumulative_chance[self.first_edge[self.unit_ends + 1 :] - 1] = np.inf

    def draw_edges(self, nodes: np.ndarray, uniform_samples: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node by inverse transform sampling with the given uniform samples."""
        edges = self.first_edge[nodes]
        pending = np.flatnonzero(self.cumulative_chance[edges] <= uniform_samples)
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            pending = pending.compress(
                self.cumulative_chance[next_edges] <= uniform_samples[pending]
            )
        return edges
