"""Histogram-based gradient boosting for large tables.

A split depends only on the row count and residual sum in each feature bin, so each tree level
takes one aggregation: tasks build partial histograms and Spark merges them. Only the smaller of
two siblings is aggregated; the other is derived by subtraction from the parent. Rows are
subsampled by a hash of their id, so the trees do not depend on partitioning. Loss, gain and leaf
values match MLlib's ``GBTClassifier``.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import xxhash64

from offblock.models.ensembles import NODE_SCHEMA, build_ensemble
from offblock.runtime import get_shared_dir

# Pickle this module by value so that it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this row count, job scheduling overhead dominates the training time.
_MOST_ROWS_UNSUMMED = 250_000

# The bin indices of two features are packed into one code and aggregated in a single step.
_BITS_PER_BIN = 5
_N_BINS = 2**_BITS_PER_BIN

# Sized so that a block and its intermediate arrays fit in the CPU cache.
_ROWS_PER_BLOCK = 60_000

# The minimum amortizes task startup; the maximum caps cached data at about 80 MB per task.
_FEWEST_ROWS_PER_TASK = 500_000
_MAX_ROWS_PER_TASK = 2_000_000

# Residuals are rounded to multiples of this step so that their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-22

_ROUNDS_PER_CHECKPOINT = 10

_SUPPORTED_PARAMS = {
    "labelCol",
    "maxIter",
    "maxDepth",
    "stepSize",
    "subsamplingRate",
    "featureSubsetStrategy",
    "minInstancesPerNode",
    "seed",
}

# Maps node id to (feature index, highest bin of the left child). Parents precede their children.
_Splits = dict[int, tuple[int, int]]


@dataclass
class _Tree:
    """A regression tree rooted at node 1, where node ``n`` has children ``2n`` and ``2n + 1``.

    ``totals`` holds one complex number per node: the real part is the residual sum of its sampled
    rows and the imaginary part is their count. ``squares`` holds the sum of squared residuals
    per leaf.
    """

    weight: float
    totals: dict[int, complex]
    splits: _Splits = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)
    squares: dict[int, float] = field(default_factory=dict)

    def value(self, node: int) -> float:
        """Return the mean residual of a node."""
        return self.totals[node].real / max(self.totals[node].imag, 1)

    def steps(self) -> dict[int, float]:
        """Return the margin update for each leaf."""
        return {
            n: self.weight * self.value(n) for n in self.totals if n not in self.splits
        }


def _feature_fraction(estimator: GBTClassifier) -> float | None:
    strategy = estimator.getFeatureSubsetStrategy()
    return float(strategy) if strategy.startswith("0.") else {"all": 1.0}.get(strategy)


def is_applicable(estimator: object, n_rows: int) -> bool:
    """Return whether :func:`fit` supports the estimator and the data is large enough to benefit."""
    return (
        isinstance(estimator, GBTClassifier)
        and n_rows > _MOST_ROWS_UNSUMMED
        and {param.name for param in estimator.params if estimator.isSet(param)}
        <= _SUPPORTED_PARAMS
        and estimator.getMaxIter() >= 1
        and 1 <= estimator.getMaxDepth() <= 8
        and _feature_fraction(estimator) is not None
    )


def n_tasks(n_rows: int, n_cores: int) -> int:
    """Return the task count per pass, minimizing waves because training runs many short passes."""
    n_waves = math.ceil(n_rows / _MAX_ROWS_PER_TASK / n_cores)
    return max(2, min(math.ceil(n_rows / _FEWEST_ROWS_PER_TASK), n_waves * n_cores))


def _pack_binned_blocks(
    thresholds: list, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin rows and pack them into blocks of keys, -1/+1 labels and one code per feature pair."""

    def to_record_batch(chunks: list[tuple]) -> pa.RecordBatch:
        columns = [
            [np.concatenate(column, axis=-1).tobytes()] for column in zip(*chunks)
        ]
        return pa.record_batch(columns, ["keys", "signs", "codes"])

    chunks = []
    for batch in batches:
        keys, labels, *features = (
            c.to_numpy(zero_copy_only=False) for c in batch.columns
        )
        if not (np.isin(labels, (0, 1)).all() and np.isfinite(features).all()):
            raise ValueError(
                "A boosted model needs labels of 0 or 1, and finite features."
            )
        bins = np.zeros((len(features) + len(features) % 2, len(keys)), np.uint16)
        bins[: len(features)] = list(map(np.searchsorted, thresholds, features))
        codes = bins[0::2] | bins[1::2] << _BITS_PER_BIN
        chunks.append((keys.astype(np.uint32), (2 * labels - 1).astype(np.int8), codes))
        if sum(len(chunk[0]) for chunk in chunks) >= _ROWS_PER_BLOCK:
            yield to_record_batch(chunks)
            chunks = []
    if chunks:
        yield to_record_batch(chunks)


def _unpack_block(packed: Row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, signs, codes = map(np.frombuffer, packed, (np.uint32, np.int8, np.uint16))
    return keys, signs, codes.reshape(-1, len(keys))


def _rows_by_node(
    pair_codes: np.ndarray, splits: _Splits, row_mask: np.ndarray
) -> dict[int, np.ndarray]:
    """Return a boolean mask per node, selecting the rows in ``row_mask`` that reach it."""
    node_masks = {1: row_mask}
    for node, (feature, split_bin) in splits.items():
        shift = _BITS_PER_BIN * (feature % 2)
        goes_right = (pair_codes[feature // 2] & ((_N_BINS - 1) << shift)) > (
            split_bin << shift
        )
        right_mask = node_masks[node] & goes_right
        node_masks[2 * node], node_masks[2 * node + 1] = (
            node_masks[node] ^ right_mask,
            right_mask,
        )
    return node_masks


def _empty_pair_histograms(n_nodes: int, pair_codes: np.ndarray) -> np.ndarray:
    return np.zeros((n_nodes, len(pair_codes), _N_BINS**2), complex)


def _accumulate_histogram(
    pair_hists: np.ndarray,
    pair_codes: np.ndarray,
    residuals: np.ndarray,
    row_mask: np.ndarray,
) -> None:
    """Add the masked rows of a block to a node's feature-pair histograms in place."""
    row_indices = np.flatnonzero(row_mask)
    row_stats = residuals.take(row_indices).astype(float) + 1j
    for hist, codes in zip(pair_hists, pair_codes):
        np.add.at(hist, codes.take(row_indices).astype(np.intp), row_stats)


def _to_feature_histograms(pair_hists: np.ndarray) -> np.ndarray:
    """Marginalize (node, feature pair, code) histograms into (node, feature, bin) histograms."""
    grid = pair_hists.reshape(-1, _N_BINS, _N_BINS)
    return np.stack([grid.sum(axis=1), grid.sum(axis=2)], axis=1).reshape(
        len(pair_hists), -1, _N_BINS
    )


def _root_histogram(
    pair_codes: np.ndarray, residuals: np.ndarray, sample_mask: np.ndarray
) -> np.ndarray:
    pair_hists = _empty_pair_histograms(1, pair_codes)
    _accumulate_histogram(pair_hists[0], pair_codes, residuals, sample_mask)
    return _to_feature_histograms(pair_hists).ravel()


def _node_histograms(
    splits: _Splits, nodes: list[int], blocks: Iterable[tuple]
) -> list[np.ndarray]:
    """Aggregate a partition's sampled rows by node, feature and bin; return ``[]`` if empty."""
    pair_hists = None
    for (_, _, pair_codes), (_, residuals, sample_mask, _) in blocks:
        node_masks = _rows_by_node(pair_codes, splits, sample_mask)
        pair_hists = (
            _empty_pair_histograms(len(nodes), pair_codes)
            if pair_hists is None
            else pair_hists
        )
        for node_hist, node in zip(pair_hists, nodes):
            _accumulate_histogram(node_hist, pair_codes, residuals, node_masks[node])
    return [] if pair_hists is None else [_to_feature_histograms(pair_hists)]


def _subsample_mask(
    seed: int, share: float, round_no: int, keys: np.ndarray
) -> np.ndarray:
    """Return a deterministic mask of the rows sampled for a boosting round."""
    rng = np.random.default_rng([seed % 2**64, round_no, 0])
    salt, multiplier1, multiplier2 = rng.integers(2**32, size=3, dtype=np.uint32) | 1
    hashed = (keys ^ salt) * multiplier1
    return (hashed ^ hashed >> 16) * multiplier2 < math.ceil(share * 2**32)


def _init_block_state(seed: int, share: float, block: tuple) -> tuple:
    """Create a block's state for the first tree, which is fitted directly to the labels.

    The state is ``(margins, residuals, sample_mask, summary)``. The summary holds the previous
    tree's sum of squared residuals per leaf, if any, followed by the root histogram.
    """
    keys, signs, pair_codes = block
    residuals = signs.astype(np.float32)
    sample_mask = _subsample_mask(seed, share, 0, keys)
    return (
        np.zeros_like(residuals),
        residuals,
        sample_mask,
        _root_histogram(pair_codes, residuals, sample_mask),
    )


def _update_block_state(
    seed: int,
    share: float,
    round_no: int,
    splits: _Splits,
    steps: dict,
    block_and_state: tuple,
) -> tuple:
    """Apply the previous round's tree to a block and return its state for ``round_no``."""
    (keys, signs, pair_codes), (margins, residuals, sample_mask, _) = block_and_state
    node_masks = _rows_by_node(pair_codes, splits, np.ones_like(sample_mask))
    leaf_indices = np.zeros(len(sample_mask), np.uint8)
    for i, leaf in enumerate(steps):
        leaf_indices += node_masks[leaf].view(np.uint8) * i
    leaf_indices = leaf_indices.astype(np.intp)
    sum_squares = np.bincount(
        leaf_indices, np.square(residuals * sample_mask, dtype=float), len(steps)
    )

    margins = margins + np.array(list(steps.values()), np.float32).take(leaf_indices)
    residuals = (
        np.rint((signs - np.tanh(margins)) * (2 / _QUANTIZATION_STEP))
        * _QUANTIZATION_STEP
    )
    sample_mask = _subsample_mask(seed, share, round_no, keys)
    return (
        margins,
        residuals,
        sample_mask,
        np.append(sum_squares, _root_histogram(pair_codes, residuals, sample_mask)),
    )


def _extract_summaries(states: Iterable[tuple]) -> Iterator[np.ndarray]:
    return (summary for *_, summary in states)


def _sum_partitions(
    blocks: RDD, partition_func: Callable[[Iterable], Iterable[np.ndarray]]
) -> np.ndarray:
    """Apply ``partition_func`` to each partition and sum the resulting arrays."""
    partial_sums = blocks.mapPartitions(partition_func)
    # The extra treeReduce stage only pays off when the driver would receive many task results.
    return (
        partial_sums.reduce(np.add)
        if partial_sums.getNumPartitions() <= 256
        else partial_sums.treeReduce(np.add)
    )


def _candidate_features(
    estimator: GBTClassifier, round_no: int, node: int, n_features: int
) -> np.ndarray:
    """Sample the feature indices to consider when splitting a node."""
    rng = np.random.default_rng([estimator.getSeed() % 2**64, round_no, node])
    n_candidates = math.ceil(_feature_fraction(estimator) * n_features)
    return np.sort(rng.permutation(n_features)[:n_candidates])


def _find_best_split(
    totals: np.ndarray, fewest_rows: int
) -> tuple[int, int, float, complex]:
    """Return (feature, bin, gain, left total) for the split that reduces variance the most."""
    left = totals.cumsum(axis=1)
    parent = left[0, -1]
    right = parent - left
    n_left = np.maximum(left.imag, 1)
    n_right = np.maximum(right.imag, 1)
    mean_diff = left.real / n_left - right.real / n_right
    gains = n_left * n_right * (mean_diff / max(parent.imag, 1)) ** 2
    gains[np.minimum(left.imag, right.imag) < fewest_rows] = 0
    feature, split_bin = divmod(int(gains.argmax()), _N_BINS)
    return (
        feature,
        split_bin,
        float(gains[feature, split_bin]),
        complex(left[feature, split_bin]),
    )


def _grow_tree(
    estimator: GBTClassifier,
    round_no: int,
    n_features: int,
    blocks_with_state: RDD,
    root_hist: np.ndarray,
) -> _Tree:
    """Grow the tree for one boosting round, with one pass over the data per level below the root."""
    tree = _Tree(
        estimator.getStepSize() if round_no else 1.0, {1: complex(root_hist[0].sum())}
    )
    level_hists = {1: root_hist}
    for depth in range(1, estimator.getMaxDepth() + 1):
        smaller_children = []
        for node, node_hist in level_hists.items():
            candidates = _candidate_features(estimator, round_no, node, n_features)
            best_idx, split_bin, gain, left = _find_best_split(
                node_hist[candidates], estimator.getMinInstancesPerNode()
            )
            if gain > 0:
                right = tree.totals[node] - left
                tree.splits[node], tree.gains[node] = (
                    int(candidates[best_idx]),
                    split_bin,
                ), gain
                tree.totals |= {2 * node: left, 2 * node + 1: right}
                smaller_children.append(2 * node + (right.imag < left.imag))
        if not smaller_children or depth == estimator.getMaxDepth():
            break
        hists = _sum_partitions(
            blocks_with_state, partial(_node_histograms, tree.splits, smaller_children)
        )
        child_hists = dict(zip(smaller_children, hists))
        level_hists = child_hists | {
            node ^ 1: level_hists[node // 2] - hist
            for node, hist in child_hists.items()
        }
    return tree


def _cache_blocks(blocks: RDD) -> RDD:
    # RDD.zip avoids reserialization only if both RDDs have a batch size of 1.
    reserialized = blocks._reserialize(BatchedSerializer(CPickleSerializer(), 1))
    return reserialized.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _delete_checkpoint(spark: SparkSession, states: RDD | None) -> None:
    """Delete the files of an obsolete checkpoint written by this fit."""
    if states is not None and states.isCheckpointed():
        checkpoint_path = spark._jvm.org.apache.hadoop.fs.Path(
            states.getCheckpointFile()
        )
        checkpoint_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            checkpoint_path, True
        )


def _boosted(
    estimator: GBTClassifier, packed: DataFrame, n_features: int
) -> list[_Tree]:
    """Fit all trees. Blocks are cached once; only their much smaller states change per round."""
    spark = packed.sparkSession
    sampling_args = (estimator.getSeed(), estimator.getSubsamplingRate())
    get_shared_dir(spark)
    blocks = _cache_blocks(packed.rdd.map(_unpack_block))
    states = prev_states = _cache_blocks(
        blocks.map(partial(_init_block_state, *sampling_args))
    )
    trees, last_checkpoint = [], None
    try:
        root_hist = _sum_partitions(states, _extract_summaries)
        for round_no in range(estimator.getMaxIter()):
            blocks_with_state, prev_states = blocks.zip(states), states
            tree = _grow_tree(
                estimator,
                round_no,
                n_features,
                blocks_with_state,
                root_hist.reshape(-1, _N_BINS),
            )
            steps = tree.steps()
            update_state = partial(
                _update_block_state, *sampling_args, round_no + 1, tree.splits, steps
            )
            states = _cache_blocks(blocks_with_state.map(update_state))
            if should_checkpoint := (round_no + 1) % _ROUNDS_PER_CHECKPOINT == 0:
                states.checkpoint()
            sum_squares, root_hist = np.split(
                _sum_partitions(states, _extract_summaries), [len(steps)]
            )
            tree.squares = dict(zip(steps, sum_squares.real.tolist()))
            trees.append(tree)
            prev_states.unpersist()
            if should_checkpoint:
                _delete_checkpoint(spark, last_checkpoint)
                last_checkpoint = states
    finally:
        for cached_rdd in (states, prev_states, blocks):
            cached_rdd.unpersist()
        _delete_checkpoint(spark, last_checkpoint)
    return trees


def _to_mllib_nodes(
    tree: _Tree, thresholds: list, node: int = 1, mllib_id: int = 0
) -> list[tuple]:
    """Convert a subtree to MLlib node records, numbered in preorder from ``mllib_id``."""
    if node in tree.splits:
        feature, split_bin = tree.splits[node]
        left = _to_mllib_nodes(tree, thresholds, 2 * node, mllib_id + 1)
        right_id = mllib_id + 1 + len(left)
        right = _to_mllib_nodes(tree, thresholds, 2 * node + 1, right_id)
        sum_squares = sum(stats[-1] for _, _, _, stats, *_ in (left[0], right[0]))
        split_fields = (
            tree.gains[node],
            mllib_id + 1,
            right_id,
            (feature, [thresholds[feature][split_bin]], -1),
        )
    else:
        left, right, sum_squares, split_fields = (
            [],
            [],
            tree.squares[node],
            (-1.0, -1, -1, (-1, [], -1)),
        )
    total, mean = tree.totals[node], tree.value(node)
    variance = max(sum_squares / max(total.imag, 1) - mean**2, 0.0)
    node_fields = (
        mllib_id,
        mean,
        variance,
        [total.imag, total.real, sum_squares],
        int(total.imag),
    )
    return [(*node_fields, *split_fields), *left, *right]


def fit(
    estimator: GBTClassifier,
    df: DataFrame,
    features: Sequence[str],
    thresholds: list[list[float]],
    n_rows: int,
) -> GBTClassificationModel:
    """Fit gradient-boosted trees with the estimator's parameters and return an MLlib model.

    ``df`` must contain ``row_id``, the label and non-null features. ``thresholds`` must divide
    each feature into at most 32 bins.
    """
    spark = df.sparkSession
    # Have the JVM validate the parameter ranges.
    estimator._transfer_params_to_java()
    repartitioned_df = df.repartition(
        n_tasks(n_rows, spark.sparkContext.defaultParallelism), "row_id"
    )
    keyed_df = repartitioned_df.select(
        xxhash64("row_id"), estimator.getLabelCol(), *features
    )
    schema = "keys binary, signs binary, codes binary"
    packed_df = keyed_df.mapInArrow(partial(_pack_binned_blocks, thresholds), schema)
    trees = _boosted(estimator, packed_df, len(features))

    nodes = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _to_mllib_nodes(tree, thresholds)
    ]
    nodes_df = spark.createDataFrame(nodes, NODE_SCHEMA)
    weights = [tree.weight for tree in trees]
    return build_ensemble(
        GBTClassificationModel, estimator, nodes_df, weights, len(features)
    )
