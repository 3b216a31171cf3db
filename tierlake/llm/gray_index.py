"""A hierarchical index for Hamming distance search over fingerprints in Gray code order.

Neighbours in Gray code order share many bits. Each internal node stores the bits common to all its
descendants as a mask and a pattern. The bits in which two nodes' patterns differ give a lower bound
on the distance between their leaves, so a node pair is pruned once that bound exceeds the threshold
(Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015).
"""

from collections.abc import Iterator

import numpy as np

from tierlake.llm.arrays import concat_ranges

# Node pairs compared per batch. The search is depth-first, so this bounds its memory use.
_FRONTIER = 1 << 16


class GrayIndex:
    """A forest with one binary tree per contiguous group of fingerprints.

    Nodes are numbered bottom-up, and the leaves are the fingerprints themselves.
    """

    def __init__(self, fingerprints: np.ndarray, group_sizes: np.ndarray) -> None:
        self.size = len(fingerprints)
        self.mask = np.full(2 * self.size, np.iinfo(np.uint64).max, np.uint64)
        self.pattern = np.resize(fingerprints.view(np.uint64), 2 * self.size)
        self.children = np.zeros((2, 2 * self.size), np.int64)
        level = np.arange(self.size)
        sizes = np.asarray(group_sizes)
        n_nodes = self.size
        while len(level) > len(sizes):
            position_in_group = concat_ranges(np.zeros_like(sizes), sizes)
            right_idx = np.flatnonzero(position_in_group % 2)
            left = level[right_idx - 1]
            right = level[right_idx]
            parent = n_nodes + np.arange(len(right_idx))
            common_bits = ~(self.pattern[left] ^ self.pattern[right])
            self.mask[parent] = self.mask[left] & self.mask[right] & common_bits
            self.pattern[parent] = self.pattern[left] & self.mask[parent]
            self.children[:, parent] = left, right
            level[right_idx - 1] = parent
            level = np.delete(level, right_idx)
            sizes = (sizes + 1) // 2
            n_nodes = n_nodes + len(right_idx)
        self.roots = level

    def close_leaves(
        self, left_nodes: np.ndarray, right_nodes: np.ndarray, distance: int
    ) -> Iterator[np.ndarray]:
        """Yield batches of leaf pairs within Hamming `distance` from each node pair's subtrees."""
        stack = [np.stack([left_nodes, right_nodes])]
        while stack:
            pairs = stack.pop()
            low, high = np.minimum(*pairs), np.maximum(*pairs)
            differing_bits = (
                (self.pattern[low] ^ self.pattern[high])
                & self.mask[low]
                & self.mask[high]
            )
            is_self_pair = low == high
            is_internal = high >= self.size
            is_candidate = (
                np.bitwise_count(differing_bits) <= distance
            ) & ~is_self_pair
            yield pairs[:, is_candidate & ~is_internal]
            low_nodes = low[is_candidate & is_internal]
            high_children = self.children[:, high[is_candidate & is_internal]]
            left, right = self.children[:, high[is_internal & is_self_pair]]
            child_pairs = np.block(
                [
                    [low_nodes, low_nodes, left, left, right],
                    [*high_children, left, right, right],
                ]
            )
            stack += [
                child_pairs[:, i : i + _FRONTIER]
                for i in range(0, child_pairs.shape[1], _FRONTIER)
            ]


def build_spanning_edges(
    ids: np.ndarray, pairs: Iterator[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce `pairs` of indices into `ids` to spanning edges `(low, high)`, one per non-root id."""
    root = np.arange(len(ids))
    for edges in pairs:
        while (edges := edges[:, root[edges[0]] != root[edges[1]]]).size:
            np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
    min_ids = ids.copy()
    np.minimum.at(min_ids, root, ids)
    has_edge = min_ids[root] < ids
    return min_ids[root][has_edge], ids[has_edge]
