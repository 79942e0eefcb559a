"""Random forest training in groups of trees to limit memory usage.

While fitting a forest, MLlib caches a bootstrap sample count and a node ID for every row and
tree. With hundreds of trees, that cache is many times larger than the input. Trees are
independent, so they are fitted in groups, each on the full dataset.
On large tables, common forest configurations are fitted from histograms, which avoids the cache.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame

from offblock.models.binned_forest import ForestConfig, grow_trees
from offblock.models.ensembles import build_ensemble
from offblock.runtime import run_concurrently

# Up to this row count, MLlib fits 400 trees in a single group.
_MOST_ROWS_UNCOUNTED = 250_000

_MOST_ROWS_TIMES_TREES = 100_000_000

# Each group rereads and rebins the input; with fewer trees, that overhead would dominate training.
_FEWEST_TREES = 20

# Two groups of this size cache about half a gigabyte per core.
_ROWS_TIMES_TREES_PER_CORE = 12_000_000

# MLlib adds the partition index to the seed, so group seeds must be far apart to avoid overlap.
_SEED_STEP = 1_000_003


def group_sizes(n_trees: int, n_rows: int) -> list[int]:
    """Return the number of trees in each group. Small datasets use a single group."""
    n_groups = math.ceil(n_trees / max(_FEWEST_TREES, _MOST_ROWS_TIMES_TREES // n_rows))
    return [len(range(group, n_trees, n_groups)) for group in range(n_groups)]


def max_concurrent_groups(sizes: list[int], n_rows: int, n_cores: int) -> int:
    """Return 2 if two groups fit in memory, otherwise 1.

    A second group keeps the cores busy while the first waits for the driver.
    """
    return 2 if max(sizes) * n_rows <= _ROWS_TIMES_TREES_PER_CORE * n_cores else 1


def fit_in_groups(
    estimator: RandomForestClassifier, df: DataFrame, sizes: list[int], at_once: int = 1
) -> RandomForestClassificationModel:
    """Fit groups of trees, each with its own seed, and merge them into one forest."""
    sc = df.sparkSession.sparkContext

    def fit_group(index: int) -> RandomForestClassificationModel:
        seed = estimator.getSeed() + index * _SEED_STEP
        model = estimator.fit(
            df, {estimator.numTrees: sizes[index], estimator.seed: seed}
        )
        if len(sizes) > 1:
            # Every task shuffles statistics for every node. Spark only deletes those shuffle
            # files after a driver GC, which rarely runs when the driver has a large heap.
            sc._jvm.System.gc()
        return model

    models = run_concurrently(df.sparkSession, fit_group, range(len(sizes)), at_once)
    first_model = models[0]
    if len(models) == 1:
        return first_model

    # Only the JVM class can be constructed from existing trees.
    java_package = sc._jvm.org.apache.spark.ml.classification
    trees = sc._gateway.new_array(
        java_package.DecisionTreeClassificationModel, sum(sizes)
    )
    for position, tree in enumerate(
        tree for model in models for tree in model._java_obj.trees()
    ):
        trees[position] = tree
    java_model = java_package.RandomForestClassificationModel(
        first_model.uid, trees, first_model.numFeatures, first_model.numClasses
    )
    forest = estimator._copyValues(RandomForestClassificationModel(java_model))
    forest._transfer_params_to_java()
    return forest


def should_fit_from_histograms(estimator: object, n_rows: int) -> bool:
    """Check that :func:`fit_from_histograms` supports the estimator and has enough rows to help."""
    return (
        isinstance(estimator, RandomForestClassifier)
        and n_rows > _MOST_ROWS_UNCOUNTED
        and 1 <= estimator.getMaxDepth() <= 10
        and 2 <= estimator.getMaxBins() <= 64
        and estimator.getImpurity() == "gini"
        and estimator.getFeatureSubsetStrategy() == "sqrt"
        and estimator.getBootstrap()
        and estimator.getSubsamplingRate() == 1
        and estimator.getMinInfoGain() == estimator.getMinWeightFractionPerNode() == 0
    )


def fit_from_histograms(
    estimator: RandomForestClassifier,
    df: DataFrame,
    features: Sequence[str],
    thresholds: list[list[float]],
    class_weights: tuple[float, float],
    n_partitions: int,
) -> RandomForestClassificationModel:
    """Fit the estimator's forest from feature histograms and return it as an MLlib model."""
    config = ForestConfig(
        thresholds=thresholds,
        class_weights=class_weights,
        depth=estimator.getMaxDepth(),
        fewest_rows=estimator.getMinInstancesPerNode(),
        seed=estimator.getSeed(),
    )
    partitioned_df = df.repartition(n_partitions, "row_id")
    nodes = grow_trees(partitioned_df, features, config, estimator.getNumTrees())
    weights = [1.0] * estimator.getNumTrees()
    return build_ensemble(
        RandomForestClassificationModel, estimator, nodes, weights, len(features)
    )
