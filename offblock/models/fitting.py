"""Recipes and training logic for the logistic, random forest and gradient-boosted models."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import Any

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from offblock.models import binned_boosting, newton
from offblock.models.delay_model import DelayModel
from offblock.models.forests import (
    fit_from_histograms,
    fit_in_groups,
    group_sizes,
    max_concurrent_groups,
    should_fit_from_histograms,
)
from offblock.models.preprocessing import Preprocessing
from offblock.operators.distributions import (
    bin_thresholds_of_counts,
    scaling_stats_from_counts,
    value_counts,
)
from offblock.operators.keyed import sum_by
from offblock.runtime import (
    ROWS_PER_FILE,
    checkpoint_rows,
    finer_scans,
    run_concurrently,
)

# Any multiple of this partition count fills every task wave on 2, 3, 4, 6 or 12 cores.
_TASKS_PER_WAVE = 12

# Training caches a few hundred bytes per row, so this limit keeps the cache under 1 GB per core.
_CACHED_ROWS_PER_CORE = 2_500_000


@dataclass(frozen=True)
class PartitionLayout:
    """Settings for hash-partitioning the training data by row id.

    Tree models sample within each partition, so partitioning affects the model just as the seed
    does. It depends only on these two settings and the data, never on the cluster, and lets the
    partitions of a lost executor be recomputed exactly. Training makes many passes over the data,
    so ``most_rows`` should be small enough for one task to cache.
    """

    fewest_partitions: int
    most_rows: int = 250_000

    def n_partitions(self, n_rows: int) -> int:
        """Return the partition count, rounded up to full task waves above ``most_rows`` rows."""
        if n_rows <= self.most_rows:
            return self.fewest_partitions
        return max(
            self.fewest_partitions,
            _TASKS_PER_WAVE * math.ceil(n_rows / self.most_rows / _TASKS_PER_WAVE),
        )


@dataclass(frozen=True)
class Recipe:
    """Training configuration for one model type.

    Attributes:
        name: 'logistic', 'forest' or 'boosted'.
        estimator: The MLlib estimator class.
        params: Estimator parameters.
        balanced: Whether to weight rows so that both classes have the same total weight.
        l2_penalty: L2 strength for a linear model, applied to half the sum of squared
            coefficients and relative to the summed loss. Setting it also standardizes features.
        layout: Partitioning for a model that samples rows. If None, data is not repartitioned.
    """

    name: str
    estimator: type
    params: Mapping[str, Any]
    balanced: bool = False
    l2_penalty: float | None = None
    layout: PartitionLayout | None = None

    def with_params(self, **params: Any) -> "Recipe":
        """Return a copy with the given estimator parameters overridden."""
        return replace(self, params={**self.params, **params})


LOGISTIC = Recipe(
    "logistic",
    LogisticRegression,
    {"maxIter": 2000, "tol": 1e-8, "standardization": False},
    balanced=True,
    l2_penalty=1.0,
)
FOREST = Recipe(
    "forest",
    RandomForestClassifier,
    {
        "numTrees": 400,
        "maxDepth": 10,
        "minInstancesPerNode": 20,
        "featureSubsetStrategy": "sqrt",
        "seed": 42,
        "cacheNodeIds": True,
        # The lineage stays short at depth 10, so the node id cache needs no checkpointing.
        "checkpointInterval": -1,
    },
    balanced=True,
    layout=PartitionLayout(fewest_partitions=8),
)
# MLlib has no L1 or L2 regularization on leaves, and measures leaf weight as a row count.
BOOSTED = Recipe(
    "boosted",
    GBTClassifier,
    {
        "maxIter": 500,
        "maxDepth": 5,
        "stepSize": 0.05,
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
        "minInstancesPerNode": 5,
        "seed": 42,
    },
    layout=PartitionLayout(fewest_partitions=4),
)
RECIPES = (LOGISTIC, FOREST, BOOSTED)


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Count the rows for each ``delay_label`` value."""
    return dict(df.groupBy("delay_label").count().collect())


def require_both_classes(sizes: Mapping[int, int], split: str) -> None:
    """Raise ``ValueError`` unless the split contains both delayed and on-time flights."""
    if not (sizes.get(0) and sizes.get(1)):
        raise ValueError(
            f"The {split} split needs both classes, but has {sizes.get(1, 0)} delayed and "
            f"{sizes.get(0, 0)} punctual flights."
        )


def fits_at_once(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits on ``n_rows`` rows can run concurrently without spilling to disk."""
    max_cached_rows = _CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(8, max(1, max_cached_rows // max(1, n_rows)))


def _imputed_bin_thresholds(
    counts: DataFrame,
    features: Sequence[str],
    statistics: dict[str, Row],
    n_rows: int,
    n_bins: int,
) -> dict[str, list[float]]:
    """Compute each feature's bin thresholds after imputing nulls with the median."""
    medians = [
        statistics[name].fill_value if name in statistics else 0.0 for name in features
    ]
    imputed_counts = counts.withColumn(
        "value", coalesce("value", lit(medians)[col("position")])
    )
    merged_counts = sum_by(
        imputed_counts.select("position", "value", "n"), ["position", "value"]
    )
    return dict(
        zip(features, bin_thresholds_of_counts(merged_counts, features, n_rows, n_bins))
    )


@dataclass(frozen=True)
class TrainingSet:
    """Training data and the summary statistics shared by all models.

    ``thresholds`` takes a bin count and returns the candidate split thresholds for each feature.
    """

    rows: DataFrame
    features: list[str]
    class_sizes: dict[int, int]
    statistics: dict[str, Row]
    thresholds: Callable[[int], dict[str, list[float]]]

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "TrainingSet":
        """Build a training set, computing statistics in one scan and dropping all-null features."""
        return cls.of_counts(df, features, value_counts(df, [*features, "delay_label"]))

    @classmethod
    def of_counts(
        cls, df: DataFrame, features: Sequence[str], counts: DataFrame
    ) -> "TrainingSet":
        """Build a training set without a scan, from value counts of the features, then the label."""
        counts, is_label = checkpoint_rows(counts), col("position") == len(features)
        sizes = {int(row.value): row.n for row in counts.filter(is_label).collect()}
        counts = counts.filter(~is_label)
        stats_rows = scaling_stats_from_counts(counts, features).collect()
        statistics = {
            row.feature: row for row in stats_rows if row.fill_value is not None
        }
        valid_features = [name for name in features if name in statistics]
        n_rows = sum(sizes.values())
        thresholds = cache(
            partial(_imputed_bin_thresholds, counts, features, statistics, n_rows)
        )
        return cls(df, valid_features, sizes, statistics, thresholds)

    @property
    def n_rows(self) -> int:
        """The number of training rows."""
        return sum(self.class_sizes.values())

    @property
    def fits_at_once(self) -> int:
        """The maximum number of models to fit concurrently on this data."""
        return fits_at_once(self.rows.sparkSession, self.n_rows)

    def restricted_to(self, features: Sequence[str]) -> "TrainingSet":
        """Return a copy that uses only the given features."""
        return replace(
            self, features=[name for name in features if name in self.statistics]
        )

    def preprocessing(self, standardized: bool) -> Preprocessing:
        """Build preprocessing that imputes training medians and optionally standardizes."""

        def get_statistic(name: str) -> dict[str, float]:
            return {
                feature: self.statistics[feature][name] for feature in self.features
            }

        scaling = (
            (get_statistic("mean"), get_statistic("scale")) if standardized else ()
        )
        return Preprocessing(self.features, get_statistic("fill_value"), *scaling)

    def balancing_weight(self) -> Column:
        """Return a sample weight column that gives each class half of the total weight."""
        weight = lit(None).cast("double")
        for label, size in self.class_sizes.items():
            weight = when(
                col("delay_label") == label, self.n_rows / 2 / size
            ).otherwise(weight)
        return weight

    def fit_all(self, recipes: Sequence[Recipe]) -> list[DelayModel]:
        """Fit one model per recipe, concurrently unless a single fit saturates the cluster.

        Boosting caches its partitions on whichever executors run its first tasks. Any skew then
        makes the most loaded executor a straggler for thousands of passes, and only an idle
        cluster guarantees an even distribution.
        """
        spark = self.rows.sparkSession
        n_rows = self.n_rows
        n_cores = spark.sparkContext.defaultParallelism
        layouts = [
            r.layout for r in recipes if r.layout and n_rows > r.layout.most_rows
        ]
        saturates_cluster = any(
            layout.n_partitions(n_rows) >= n_cores for layout in layouts
        )
        return run_concurrently(
            spark, self.fit, recipes, 1 if saturates_cluster else self.fits_at_once
        )

    def fit(self, recipe: Recipe) -> DelayModel:
        """Fit a model on the full training set."""
        require_both_classes(self.class_sizes, "training")
        preprocessing = self.preprocessing(standardized=recipe.l2_penalty is not None)
        params = {"labelCol": "delay_label", **recipe.params}
        columns = [col("delay_label"), preprocessing.vector().alias("features")]
        if recipe.balanced:
            params["weightCol"] = "weight"
            columns.append(self.balancing_weight().alias("weight"))
        if recipe.l2_penalty is not None:
            # MLlib averages the loss over the total weight, which equals the number of rows.
            params["regParam"] = recipe.l2_penalty / self.n_rows

        estimator = recipe.estimator(**params)
        if recipe.layout is None:
            n_partitions = None
            train_df = self.rows.select(*columns)
        elif should_fit_from_histograms(estimator, self.n_rows):
            return self._fit_from_counts(recipe, estimator, preprocessing)
        elif binned_boosting.is_applicable(estimator, self.n_rows):
            train_df = self._filled_rows(preprocessing)
            thresholds = self._thresholds_for(estimator)
            gbt_model = binned_boosting.fit(
                estimator, train_df, self.features, thresholds, self.n_rows
            )
            return DelayModel(recipe.name, gbt_model, preprocessing)
        else:
            n_partitions = recipe.layout.n_partitions(self.n_rows)
            repartitioned_df = self.rows.repartition(
                n_partitions, "row_id"
            ).sortWithinPartitions("row_id")
            train_df = checkpoint_rows(repartitioned_df.select(*columns))
        n_cores = train_df.sparkSession.sparkContext.defaultParallelism
        if isinstance(estimator, RandomForestClassifier):
            trees_per_group = group_sizes(estimator.getNumTrees(), self.n_rows)
            max_concurrency = max_concurrent_groups(
                trees_per_group, self.n_rows, n_cores
            )
            classifier = fit_in_groups(
                estimator, train_df, trees_per_group, max_concurrency
            )
        else:
            # Tasks cache rows as vectors, which are many times larger than their input file splits.
            # Use full task waves so that no cores sit idle during the last one.
            n_waves = math.ceil(self.n_rows / ROWS_PER_FILE / n_cores)
            with finer_scans(train_df.sparkSession, n_waves * n_cores):
                if newton.suits(estimator, self.n_rows):
                    weights = self._class_weights(recipe)
                    classifier = newton.fit(
                        estimator, self.rows, preprocessing, weights
                    )
                else:
                    classifier = estimator.fit(train_df)
        return DelayModel(
            recipe.name, classifier, preprocessing, n_partitions=n_partitions
        )

    def _class_weights(self, recipe: Recipe) -> tuple[float, float]:
        balanced_weights = tuple(
            self.n_rows / 2 / self.class_sizes[label] for label in (0, 1)
        )
        return balanced_weights if recipe.balanced else (1.0, 1.0)

    def _filled_rows(self, preprocessing: Preprocessing) -> DataFrame:
        imputed_cols = [
            preprocessing.column(name).alias(name) for name in self.features
        ]
        return self.rows.select("row_id", "delay_label", *imputed_cols)

    def _thresholds_for(
        self, estimator: RandomForestClassifier | GBTClassifier
    ) -> list[list]:
        return [self.thresholds(estimator.getMaxBins())[name] for name in self.features]

    def _fit_from_counts(
        self,
        recipe: Recipe,
        estimator: RandomForestClassifier,
        preprocessing: Preprocessing,
    ) -> DelayModel:
        train_df = self._filled_rows(preprocessing)
        thresholds = self._thresholds_for(estimator)
        weights = self._class_weights(recipe)
        n_partitions = recipe.layout.n_partitions(self.n_rows)
        forest = fit_from_histograms(
            estimator, train_df, self.features, thresholds, weights, n_partitions
        )
        return DelayModel(recipe.name, forest, preprocessing, n_partitions=n_partitions)
