"""A forest of random-projection trees over unit vectors.

All nodes on one level of a tree split along the same random direction, each at its own median
(Hyvönen et al., "Fast nearest neighbor search through sparse random projections and voting",
2016). A single matrix product is therefore enough to route a vector through every tree.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Projection ``directions`` indexed by tree and level, and ``splits`` by tree and node.

    The root of each tree is node 1. Leaf ids are unique across the forest.
    """

    directions: np.ndarray
    splits: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, n_trees: int, leaf_size: int, seed: int
    ) -> "Forest":
        """Fit the deepest trees that keep at least ``leaf_size`` distinct sample vectors per leaf."""
        rng = np.random.default_rng(seed)
        sample = rng.permutation(np.unique(sample, axis=0))
        depth = max(len(sample) // leaf_size, 1).bit_length() - 1
        sample = sample[: len(sample) >> depth << depth]
        directions = rng.standard_normal((n_trees, depth, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        splits = np.zeros((n_trees, 2**depth))
        for tree in range(n_trees):
            indices = np.arange(len(sample))
            for level, projections in enumerate(directions[tree] @ sample.T):
                indices = indices.reshape(2**level, -1)
                indices = np.take_along_axis(
                    indices, projections[indices].argsort(axis=1), axis=1
                )
                half = indices.shape[1] // 2
                middle = projections[indices[:, half - 1 : half + 1]]
                splits[tree, 2**level : 2 ** (level + 1)] = middle.mean(axis=1)
        return cls(directions, splits)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        n_trees, leaves_per_tree = self.splits.shape
        trees = np.arange(n_trees)
        nodes = np.ones((len(vectors), n_trees), np.int64)
        for directions in self.directions.swapaxes(0, 1):
            nodes = 2 * nodes + (vectors @ directions.T > self.splits[trees, nodes])
        return (trees - 1) * leaves_per_tree + nodes

    def leaves_near(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order, using one priority queue for all trees.

        A branch's cost is the sum of the squared distances to the splits crossed to reach it.
        """
        n_trees, leaves_per_tree = self.splits.shape
        projections = (self.directions @ vector).tolist()
        queue = [(0.0, 1, tree) for tree in range(n_trees)]
        while queue:
            cost, node, tree = heapq.heappop(queue)
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - self.splits.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, node ^ 1, tree))
            yield (tree - 1) * leaves_per_tree + node
