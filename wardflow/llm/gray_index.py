"""Hierarchical index for Hamming-distance joins, based on Tang et al. (EDBT 2015).

Fingerprints that are adjacent in Gray code order share many bits. The index sorts them in that
order and groups consecutive nodes under a parent that stores their common bits. A search
accumulates the Hamming distance top-down and prunes a subtree once it exceeds the maximum.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from wardflow.llm.batches import expand_ranges, sizes_to_offsets

FAN_OUT = 4

# Maximum number of (fingerprint, node) pairs evaluated per search step.
FRONTIER = 1 << 16


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned 64-bit code in the reflected Gray code sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> np.uint64(shift)
    return ranks


@dataclass
class TreeLevel:
    """Nodes at one level of the tree.

    `mask` selects the bits fixed by a node but not by its ancestors. `pattern` holds their values.
    """

    mask: np.ndarray
    pattern: np.ndarray
    last_leaf: np.ndarray
    child_offsets: np.ndarray | None = None


class GrayIndex:
    """Index with one tree per fingerprint group. Each group must be contiguous in `codes`."""

    def __init__(self, codes: np.ndarray, group_sizes: np.ndarray) -> None:
        self._tree = np.repeat(np.arange(len(group_sizes)), group_sizes)
        self.codes = codes[np.lexsort([gray_rank(codes), self._tree])]
        self._levels = [
            TreeLevel(~np.zeros_like(codes), self.codes, np.arange(len(codes)))
        ]
        while group_sizes.max(initial=1) > 1:
            position_in_group = expand_ranges(np.zeros_like(group_sizes), group_sizes)
            self._add_parents(np.flatnonzero(position_in_group % FAN_OUT == 0))
            group_sizes = -(-group_sizes // FAN_OUT)

    def near_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each same-group pair within `max_distance` once, in blocks of `codes` indices."""
        leaves = np.arange(len(self.codes))
        stack = [
            (len(self._levels) - 1, leaves, self._tree, np.zeros(len(leaves), np.uint8))
        ]
        while stack:
            height, *frontier = stack.pop()
            if len(frontier[0]) > FRONTIER:
                stack.append((height, *(array[FRONTIER:] for array in frontier)))
            leaf, node, distance = (array[:FRONTIER] for array in frontier)
            level = self._levels[height]
            diff_bits = (self.codes[leaf] ^ level.pattern[node]) & level.mask[node]
            distance = distance + np.bitwise_count(diff_bits)
            is_candidate = (distance <= max_distance) & (level.last_leaf[node] > leaf)
            leaf = leaf[is_candidate]
            node = node[is_candidate]
            distance = distance[is_candidate]
            if level.child_offsets is None:
                yield leaf, node
                continue
            first_child = level.child_offsets[node]
            counts = level.child_offsets[node + 1] - first_child
            children = expand_ranges(first_child, counts)
            stack.append(
                (height - 1, leaf.repeat(counts), children, distance.repeat(counts))
            )

    def _add_parents(self, child_starts: np.ndarray) -> None:
        children = self._levels[-1]
        ones = np.bitwise_and.reduceat(children.mask & children.pattern, child_starts)
        zeros = np.bitwise_and.reduceat(children.mask & ~children.pattern, child_starts)
        counts = np.diff(child_starts, append=len(children.mask))
        children.mask = children.mask & ~(ones | zeros).repeat(counts)
        offsets = sizes_to_offsets(counts)
        self._levels.append(
            TreeLevel(ones | zeros, ones, children.last_leaf[offsets[1:] - 1], offsets)
        )
