"""Hash-consed segment trees over count vectors, for summing element-wise costs between two vectors.

Identical subtrees share one node, both within and across trees. Most terms are rare, so long runs
of a vector contain the same few small counts and deduplicate to a handful of nodes.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CostFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]

_NODE_BITS = 32


@dataclass(frozen=True)
class CountForest:
    """One segment tree per row of a count matrix.

    Attributes:
        counts: The count stored in each distinct leaf, starting at leaf 1.
        levels: The left and right child of each distinct node, by level from the roots down.
        roots: The root node ID of each row.

    Node 0 of every level is the empty tree, used to pad levels of odd width.
    """

    counts: np.ndarray
    levels: tuple[np.ndarray, ...]
    roots: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> "CountForest":
        """Build the trees bottom-up, creating one node per distinct pair of children."""
        leaves, counts = _dictionary_encode(matrix.ravel())
        nodes = leaves.reshape(matrix.shape) + 1
        levels = []
        if not nodes.shape[1]:
            nodes = np.zeros((len(matrix), 1), np.int64)
        while nodes.shape[1] > 1:
            nodes = np.pad(nodes, ((0, 0), (0, nodes.shape[1] % 2)))
            parents, unique_pairs = _dictionary_encode(
                np.append(0, _pack_pairs(nodes[:, ::2], nodes[:, 1::2]))
            )
            nodes = parents[1:].reshape(len(matrix), -1)
            levels.append(np.stack(_unpack_pairs(unique_pairs), axis=1))
        return cls(counts, tuple(reversed(levels)), nodes[:, 0])

    @property
    def size(self) -> int:
        """The number of distinct nodes."""
        return len(self.counts) + sum(len(level) - 1 for level in self.levels)

    def total(self, row_a: int, row_b: int, cost_fn: CostFunction) -> int:
        """Sum `cost_fn` element-wise over two rows.

        Both trees are traversed together, level by level. Node pairs are memoised per level, so
        each distinct pair is expanded and evaluated only once. `cost_fn` receives the distinct
        leaf pairs as two arrays of indices into `counts`.
        """
        nodes_a = self.roots[[row_a]]
        nodes_b = self.roots[[row_b]]
        indices_by_level = []
        for children in self.levels:
            pair_indices, unique_pairs = _dictionary_encode(
                _pack_pairs(children[nodes_a], children[nodes_b]).ravel()
            )
            nodes_a, nodes_b = _unpack_pairs(unique_pairs)
            indices_by_level.append(pair_indices)

        costs = np.zeros(len(nodes_a), np.int64)
        non_empty = nodes_a > 0
        costs[non_empty] = cost_fn(nodes_a[non_empty] - 1, nodes_b[non_empty] - 1)
        for pair_indices in reversed(indices_by_level):
            costs = costs[pair_indices[::2]] + costs[pair_indices[1::2]]
        return int(costs[0])


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning the indices and the distinct values."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _pack_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left << _NODE_BITS | right


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs >> _NODE_BITS, pairs & (1 << _NODE_BITS) - 1
