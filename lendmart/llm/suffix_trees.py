"""Depth-limited suffix trees over integer symbols, built top-down.

All trees in a forest are built together, level by level, as in the write-only top-down construction of
Giegerich, Kurtz and Stoye (2003). An edge is extended while all its suffixes share the next symbol.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SuffixForest:
    """Suffix trees stored as each internal node's string ``depth`` and each leaf's ``parent`` node.

    An internal node represents a repeat that is right-maximal or reaches the depth limit.
    """

    depth: np.ndarray
    parent: np.ndarray

    @classmethod
    def build(
        cls,
        symbols: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        tree_ids: np.ndarray,
        max_depth: int,
    ) -> SuffixForest:
        """Build one tree per distinct value in ``tree_ids`` from the suffixes at ``starts``.

        Each suffix must have at least ``max_depth`` symbols. ``counts`` holds its number of occurrences.
        """
        roots, parent = np.unique(tree_ids, return_inverse=True)
        depth = np.zeros(len(roots), np.int64)
        # Track the suffixes that still share an edge, and the child node each edge leads to.
        active = np.arange(len(starts))
        nodes = parent.copy()
        for level in range(max_depth):
            next_symbols = symbols[starts[active] + level]
            expected_symbols = np.empty(len(depth), symbols.dtype)
            expected_symbols[nodes] = next_symbols
            depth[nodes[next_symbols != expected_symbols[nodes]]] = level

            branching = np.flatnonzero(depth[nodes] == level)
            _, edges = np.unique(
                nodes[branching] << 32 | next_symbols[branching], return_inverse=True
            )
            is_internal = np.bincount(edges, counts[active[branching]]) > 1
            nodes[branching] = np.where(
                is_internal, len(depth) + np.cumsum(is_internal) - 1, -1
            )[edges]
            depth = np.concatenate([depth, np.full(is_internal.sum(), max_depth)])
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            parent[active] = nodes
        return cls(depth, parent)

    def repeat_lengths(self) -> np.ndarray:
        """Return the length of each suffix's longest common prefix with any other suffix in its tree."""
        return self.depth[self.parent]
