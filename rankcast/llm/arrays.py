"""NumPy idioms for working on many texts at once inside a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in portions of about this size, which bounds a task's memory and suits the CPU cache.
BATCH_BYTES = 2**20

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A well-mixed hash of each unsigned 64-bit value."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each item begins when items of these sizes lie end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)``, one range after another."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first row, and each row that differs from the one before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def iter_text_batches(
    texts: pa.Array, size: int = BATCH_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Consecutive rows of a binary column without nulls, about ``size`` bytes at a time, with their slice."""
    starts = find_run_starts(
        sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // size
    ).tolist()
    for rows in map(slice, starts, [*starts[1:], len(texts)]):
        yield rows, texts[rows].to_pylist()


class TextBlock:
    """Texts laid end to end in one buffer, with a space after each."""

    def __init__(self, texts: Sequence[bytes]):
        self.buffer = b" ".join([*texts, b" " * 8])
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])
        # The eight bytes from every position on, read as one number.
        self.grams = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The starts and ends of the runs between ASCII white space."""
        return find_true_runs(
            (self.bytes != 32) & ((self.bytes < 9) | (self.bytes > 13))
        )

    def heads(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The first eight bytes of each word, filled up with zeros."""
        return self.grams[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]

    def word_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of each word's length and its first and last eight bytes."""
        sizes = ends - starts
        hashes = mix64(self.heads(starts, ends)) + sizes.astype(np.uint64)
        long = np.flatnonzero(sizes > 8)
        hashes[long] = mix64(hashes[long] ^ self.grams[ends[long] - 8])
        return hashes
