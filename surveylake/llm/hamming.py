"""Which 64-bit codes lie within a few bits of each other, found with BK-trees over arrays.

A shard holds many small trees, one for each key. A code hangs under its parent on the edge numbered by
their Hamming distance. By the triangle inequality a search at distance ``d`` from a node needs to follow
only edges from ``d - radius`` to ``d + radius``. Building and searching work on whole levels at a time.
"""

from __future__ import annotations

import numpy as np

EDGES = 65  # distances 0 to 64
#: Codes and tree sizes of one round of searches multiply to at most about this many.
ROUND = 1 << 20


class Forest:
    """BK-trees over distinct codes, one for each distinct key."""

    def __init__(self, keys: np.ndarray, codes: np.ndarray):
        self.codes = codes
        _, self.tree = np.unique(keys, return_inverse=True)
        count = len(codes)
        self.roots = np.zeros(self.tree.max() + 1 if count else 0, np.int64)
        place, nodes = [], []
        waiting = np.arange(count)
        # A place is a parent and an edge; the roots' places are numbered after all others.
        at = count * EDGES + self.tree
        while len(waiting):
            order = np.argsort(at, kind="stable")
            waiting, at = waiting[order], at[order]
            first = np.r_[True, at[1:] != at[:-1]]
            place.append(at[first])
            nodes.append(waiting[first])
            parent = waiting[first][np.cumsum(first) - 1]
            waiting, parent = waiting[~first], parent[~first]
            at = parent * EDGES + np.bitwise_count(codes[waiting] ^ codes[parent])
        if count:
            self.roots[self.tree[nodes[0]]] = nodes[0]
            place, nodes = np.concatenate(place), np.concatenate(nodes)
            order = np.argsort(place)
            self.place, self.nodes = place[order], nodes[order]

    def links(self, radius: int):
        """Arrays of codes and their partners, a bounded number of searches at a time."""
        sizes = np.bincount(self.tree)
        searching = np.flatnonzero(sizes[self.tree] > 1)
        if not len(searching):
            return
        rounds = np.cumsum(sizes[self.tree[searching]]) // ROUND
        for part in np.split(searching, np.flatnonzero(np.diff(rounds)) + 1):
            code, node = part, self.roots[self.tree[part]]
            while len(code):
                apart = np.bitwise_count(self.codes[code] ^ self.codes[node]).astype(np.int64)
                near = (apart <= radius) & (code != node)
                yield code[near], node[near]
                low = np.searchsorted(self.place, node * EDGES + np.maximum(apart - radius, 0))
                high = np.searchsorted(self.place, node * EDGES + np.minimum(apart + radius, EDGES - 1), "right")
                count = high - low
                code = np.repeat(code, count)
                start = np.repeat(low - np.cumsum(count) + count, count)
                node = self.nodes[start + np.arange(len(start))]


def spanning_links(keys: np.ndarray, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of codes that connect all codes of a tree within the radius: at most one pair for each code."""
    root = np.arange(len(codes))
    for a, b in Forest(keys, codes).links(radius):
        while True:
            high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            if (high == low).all():
                break
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    moved = np.flatnonzero(root != np.arange(len(codes)))
    return codes[moved], codes[root[moved]]
