"""Deep-shallow sorting of one bucket of suffixes (Manzini and Ferragina, 2004).

Multikey quicksort is fast when suffixes differ early, so it runs only to a shallow depth. Each group that is
still tied is then sorted with a blind trie, which needs just one full string comparison per member.
"""

from dataclasses import dataclass, field

import numpy as np

from rankcast.llm.arrays import concat_ranges, find_true_runs

SHALLOW_BYTES = 64


def deep_shallow_sort(
    suffixes: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and longest common prefix (LCP) array for the rows of a byte matrix.

    Each LCP value compares an entry with its predecessor in sorted order.
    """
    prefixes = suffixes[:, :shallow_bytes]
    order = multikey_quicksort(prefixes)
    mismatches = np.pad(
        prefixes[order[1:]] != prefixes[order[:-1]],
        ((0, 0), (0, 1)),
        constant_values=True,
    )
    lcp = np.concatenate([[0], mismatches.argmax(axis=1)])

    width = suffixes.shape[1]
    sorted_bytes = suffixes[order].tobytes()
    if width > shallow_bytes:
        run_starts, run_ends = find_true_runs(lcp == shallow_bytes)
        for start, end in zip((run_starts - 1).tolist(), run_ends.tolist()):
            group_order, group_lcp = blind_sort(
                [sorted_bytes[i * width : (i + 1) * width] for i in range(start, end)]
            )
            order[start:end] = order[start:end][group_order]
            lcp[start + 1 : end] = group_lcp[1:]
    return order, lcp


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the row sort order of a byte matrix, using 8-byte keys and splitting all unsorted partitions at once."""
    keys = (
        np.pad(strings, ((0, 0), (0, -strings.shape[1] % 8)))
        .view(">u8")
        .astype(np.uint64)
    )
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        positions = concat_ranges(starts, sizes)
        partition_ids = np.repeat(np.arange(len(sizes)), sizes)
        key = keys[order[positions], depths[partition_ids]]
        pivot = keys[order[starts + rng.integers(sizes)], depths][partition_ids]
        subpartition_ids = 3 * partition_ids + (key >= pivot) + (key > pivot)
        order[positions] = order[positions[np.argsort(subpartition_ids, kind="stable")]]

        # After the three-way split (less, equal, greater), only the equal partition advances to the next key.
        sizes = np.bincount(subpartition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = starts[:, None] + sizes.cumsum(axis=1) - sizes
        depths = depths[:, None] + [0, 1, 0]
    return order


@dataclass
class _TrieNode:
    """A branch on the byte at ``depth``, or a leaf of identical strings. Bytes between branches are not stored."""

    depth: int
    members: list[int]
    children: dict = field(default_factory=dict)


def blind_sort(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Return the sort order and LCP array of equal-length strings, using a blind trie."""
    root = _TrieNode(len(strings[0]), [0])
    for index in range(1, len(strings)):
        _trie_insert(root, strings, index)

    order, lcp, stack = [], [], [(root, 0)]
    while stack:
        node, prefix_len = stack.pop()
        if node.children:
            first, *rest = (node.children[byte] for byte in sorted(node.children))
            stack += [
                *((child, node.depth) for child in reversed(rest)),
                (first, prefix_len),
            ]
        else:
            order += node.members
            lcp += [prefix_len] + [node.depth] * (len(node.members) - 1)
    return order, lcp


def _trie_insert(root: _TrieNode, strings: list[bytes], index: int) -> None:
    """Insert ``strings[index]``: descend to a leaf, compare with that leaf only, and branch at the first mismatch."""
    string, leaf = strings[index], root
    while leaf.children:
        leaf = leaf.children.get(string[leaf.depth]) or next(
            iter(leaf.children.values())
        )
    leaf_string = strings[leaf.members[0]]
    if string == leaf_string:
        leaf.members.append(index)
        return

    diff_bits = int.from_bytes(string, "big") ^ int.from_bytes(leaf_string, "big")
    prefix_len = len(string) - (diff_bits.bit_length() + 7) // 8
    node = root
    while node.depth < prefix_len:
        node = node.children[string[node.depth]]
    if node.depth > prefix_len:
        subtree = _TrieNode(node.depth, node.members, node.children)
        node.depth, node.members, node.children = (
            prefix_len,
            [],
            {leaf_string[prefix_len]: subtree},
        )
    node.children[string[prefix_len]] = _TrieNode(len(string), [index])
