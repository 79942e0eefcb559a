"""Histogram-based random forest training for large tables.

A split depends only on the class counts in each feature bin, so each tree level takes one
aggregation by key: tasks build partial histograms, Spark merges them per tree, and only the best
splits are collected to the driver. Rows are cached as one byte per feature. Bootstrap counts are
derived from a hash of the row id, so no state is stored per row and tree, and the forest does
not depend on partitioning.
"""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import xxhash64

from offblock.models.ensembles import NODE_SCHEMA
from offblock.runtime import run_concurrently

# Pickle this module by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that a block and its intermediate arrays fit in the CPU cache.
_ROWS_PER_BLOCK = 30_000

# At the tenth level, the histograms for one batch take about 30 MB per task.
_TREES_AT_ONCE = 100

# Sentinel for an unsplit node. No bin index exceeds it, so all of the node's rows go left.
_NO_SPLIT = 255

_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(10)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True)
class ForestConfig:
    """Training settings shared by all trees in a forest.

    Attributes:
        thresholds: Ascending bin boundaries for each feature, at most 255 each.
        class_weights: Row weights for labels 0 and 1.
        depth: Maximum tree depth.
        fewest_rows: Minimum number of sampled rows per leaf.
        seed: Random seed for row and feature sampling.
    """

    thresholds: Sequence[Sequence[float]]
    class_weights: tuple[float, float]
    depth: int
    fewest_rows: int
    seed: int

    @property
    def n_bins(self) -> int:
        """The maximum number of bins across all features."""
        return max(map(len, self.thresholds)) + 1

    def candidates(self, tree_id: int, depth: int) -> np.ndarray:
        """Sample sqrt(n_features) candidate features for each node at a depth, one column per node."""
        rng = np.random.default_rng([self.seed % 2**64, tree_id, depth + 1])
        shuffled = rng.random((len(self.thresholds), 2**depth)).argsort(axis=0)
        return shuffled[: math.ceil(math.sqrt(len(self.thresholds)))]

    def draws(self, tree_id: int, keys: np.ndarray) -> np.ndarray:
        """Return each row's Poisson(1) count in a tree's bootstrap sample."""
        rng = np.random.default_rng([self.seed % 2**64, tree_id, 0])
        uniform = keys * (rng.integers(2**64, dtype=np.uint64) | 1) >> 48
        return _POISSON_QUANTILES.take(uniform.view(np.int64))

    def weighted_impurity(self, sizes: np.ndarray) -> np.ndarray:
        """Compute each node's Gini impurity times its total weight, given its class counts."""
        on_time, delayed = (n * weight for n, weight in zip(sizes, self.class_weights))
        return 2 * on_time * delayed / np.maximum(on_time + delayed, sys.float_info.min)


@dataclass(frozen=True)
class _Level:
    """The splits at one tree level. Node ``n`` has children ``2n`` and ``2n + 1`` in the next.

    Rows whose bin exceeds ``cut`` go right. ``sizes`` holds sampled row counts by class and child.
    """

    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    sizes: np.ndarray


def _pack_binned_blocks(
    rules: ForestConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's keys, labels and binned features into binary blocks."""
    chunks = []
    for batch in batches:
        keys, labels, *features = (column.to_numpy() for column in batch.columns)
        if not all(np.isfinite(values).all() for values in features):
            raise ValueError("The features of a forest must not be NaN or infinite.")
        bins = np.column_stack(list(map(np.searchsorted, rules.thresholds, features)))
        chunks.append((keys.copy(), labels.astype(np.uint8), bins.astype(np.uint8)))
    if n_blocks := math.ceil(sum(len(keys) for keys, *_ in chunks) / _ROWS_PER_BLOCK):
        columns = (
            np.array_split(np.concatenate(column), n_blocks) for column in zip(*chunks)
        )
        for block in zip(*columns):
            yield pa.record_batch(
                [[array.tobytes()] for array in block], ["keys", "labels", "bins"]
            )


def _compute_histograms(
    rules: ForestConfig, tree_id: int, levels: list[_Level], blocks: list[Row]
) -> np.ndarray:
    """Count sampled rows by candidate feature, class, node and bin for a tree's next level."""
    candidates = rules.candidates(tree_id, len(levels))
    n_nodes = candidates.shape[1]
    n_bins = rules.n_bins
    counts = np.zeros((len(candidates), 2 * n_nodes * n_bins))
    for block in blocks:
        keys, labels, bins = map(np.frombuffer, block, (np.uint64, np.uint8, np.uint8))
        bootstrap_counts = rules.draws(tree_id, keys)
        sampled_indices = np.flatnonzero(bootstrap_counts > 0)
        row_offsets = sampled_indices * len(rules.thresholds)
        node_ids = np.zeros_like(sampled_indices)
        for level in levels:
            goes_right = bins.take(
                row_offsets + level.feature.take(node_ids)
            ) > level.cut.take(node_ids)
            node_ids += node_ids
            node_ids += goes_right
        hist_offsets = (
            labels.take(sampled_indices) * np.int32(n_nodes) + node_ids
        ) * n_bins
        sample_weights = bootstrap_counts.take(sampled_indices).astype(float)
        for hist, feature in zip(counts, candidates):
            hist += np.bincount(
                hist_offsets + bins.take(row_offsets + feature.take(node_ids)),
                sample_weights,
                len(hist),
            )
    min_dtype = np.min_scalar_type(int(counts.max()))
    return counts.astype(min_dtype).reshape(-1, 2, n_nodes, n_bins)


def _find_best_splits(
    rules: ForestConfig, tree_id: int, levels: list[_Level], counts: np.ndarray
) -> _Level:
    """Find the best split for each node in a tree's next level from the merged histograms."""
    left = counts.transpose(1, 2, 0, 3).cumsum(axis=3, dtype=np.int64)
    parent = left[..., -1:]
    right = parent - left
    impurity = rules.weighted_impurity
    gains = impurity(parent) - impurity(left) - impurity(right)
    gains[np.minimum(left.sum(axis=0), right.sum(axis=0)) < rules.fewest_rows] = 0
    if levels:
        gains[np.repeat(levels[-1].cut == _NO_SPLIT, 2)] = 0

    node_ids = np.arange(len(gains))
    candidate, split_bin = np.divmod(
        gains.reshape(len(node_ids), -1).argmax(axis=1), rules.n_bins
    )
    gain = gains[node_ids, candidate, split_bin]
    child_counts = [side[:, node_ids, candidate, split_bin] for side in (left, right)]
    return _Level(
        feature=rules.candidates(tree_id, len(levels))[candidate, node_ids],
        cut=np.where(gain > 0, split_bin, _NO_SPLIT).astype(np.uint8),
        gain=gain,
        sizes=np.stack(child_counts, axis=2).reshape(2, -1),
    )


def _grow_next_level(
    blocks: RDD, rules: ForestConfig, trees: dict[int, list]
) -> dict[int, list]:
    """Return the trees extended by one level, using a single pass over the data."""
    # Broadcast plain dicts: classes are pickled by name, which fails on executors without this package.
    broadcast_trees = blocks.context.broadcast(
        {tree_id: list(map(vars, trees[tree_id])) for tree_id in trees}
    )

    def get_levels(tree_id: int) -> list[_Level]:
        return [_Level(**fields) for fields in broadcast_trees.value[tree_id]]

    def aggregate_partition(
        partition: Iterable[Row],
    ) -> Iterator[tuple[int, np.ndarray]]:
        local_blocks = list(partition)
        return (
            (
                tree_id,
                _compute_histograms(rules, tree_id, get_levels(tree_id), local_blocks),
            )
            for tree_id in broadcast_trees.value
        )

    def select_splits(tree_counts: tuple[int, np.ndarray]) -> tuple[int, _Level]:
        tree_id, counts = tree_counts
        return tree_id, _find_best_splits(rules, tree_id, get_levels(tree_id), counts)

    n_tasks = min(
        len(trees), blocks.getNumPartitions(), blocks.context.defaultParallelism
    )
    histograms = blocks.mapPartitions(aggregate_partition).reduceByKey(
        partial(np.add, dtype=np.int64), n_tasks
    )
    next_levels = histograms.map(select_splits).collectAsMap()
    broadcast_trees.destroy()
    return {
        tree_id: [*levels, next_levels[tree_id]] for tree_id, levels in trees.items()
    }


def _to_mllib_nodes(
    rules: ForestConfig, tree_id: int, levels: list[_Level]
) -> list[tuple]:
    """Convert a trained tree to MLlib node records, numbered in preorder."""

    def convert_subtree(
        mllib_id: int, depth: int, node: int, sizes: np.ndarray
    ) -> list[tuple]:
        weights = (sizes * rules.class_weights).tolist()
        total_weight = sum(weights)
        prediction = float(weights[1] > weights[0])
        impurity = float(rules.weighted_impurity(sizes)) / total_weight
        node_fields = mllib_id, prediction, impurity, weights, int(sizes.sum())
        if depth < rules.depth and (level := levels[depth]).cut[node] != _NO_SPLIT:
            left = convert_subtree(
                mllib_id + 1, depth + 1, 2 * node, level.sizes[:, 2 * node]
            )
            right_id = mllib_id + 1 + len(left)
            right = convert_subtree(
                right_id, depth + 1, 2 * node + 1, level.sizes[:, 2 * node + 1]
            )
            # Prune sibling leaves that predict the same class, as MLlib does.
            if len(left) + len(right) > 2 or left[0][1] != right[0][1]:
                feature = int(level.feature[node])
                gain = float(level.gain[node]) / total_weight
                split = feature, [rules.thresholds[feature][level.cut[node]]], -1
                return [
                    (*node_fields, gain, mllib_id + 1, right_id, split),
                    *left,
                    *right,
                ]
        return [(*node_fields, -1.0, -1, -1, (-1, [], -1))]

    return [
        (tree_id, node)
        for node in convert_subtree(0, 0, 0, levels[0].sizes.sum(axis=1))
    ]


def _build_node_table(
    spark: SparkSession, rules: ForestConfig, trees: list[tuple[int, list]]
) -> DataFrame:
    nodes = spark.sparkContext.parallelize(trees).flatMap(
        lambda tree: _to_mllib_nodes(rules, *tree)
    )
    return spark.createDataFrame(nodes, NODE_SCHEMA, verifySchema=False)


def grow_trees(
    df: DataFrame, features: Sequence[str], rules: ForestConfig, n_trees: int
) -> DataFrame:
    """Grow each tree on its own bootstrap sample and return the nodes in MLlib's storage format.

    ``df`` must contain ``row_id``, ``delay_label`` and non-null features.
    """
    spark = df.sparkSession
    keyed_df = df.select(xxhash64("row_id"), "delay_label", *features)
    packed_df = keyed_df.mapInArrow(
        partial(_pack_binned_blocks, rules), "keys binary, labels binary, bins binary"
    )
    blocks = packed_df.rdd.persist(StorageLevel.MEMORY_AND_DISK)

    def grow_batch(first_tree_id: int) -> dict[int, list]:
        trees = {
            tree_id: []
            for tree_id in range(
                first_tree_id, min(first_tree_id + _TREES_AT_ONCE, n_trees)
            )
        }
        for _ in range(rules.depth):
            trees = _grow_next_level(blocks, rules, trees)
        # Spark only cleans up the histogram shuffle files after garbage collection on the driver.
        spark.sparkContext._jvm.System.gc()
        return trees

    try:
        blocks.count()
        # Run two batches concurrently so that cores stay busy while one waits for a straggler.
        tree_batches = run_concurrently(
            spark, grow_batch, range(0, n_trees, _TREES_AT_ONCE), at_once=2
        )
    finally:
        blocks.unpersist()
    return _build_node_table(
        spark, rules, [tree for batch in tree_batches for tree in batch.items()]
    )
