"""Forests grown from counts, as on large tables, and explaining them. All rows are made up."""

from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest

from offblock.models import binned_forest, forests
from offblock.models.delay_model import DelayModel
from offblock.models.fitting import BOOSTED, FOREST, PartitionLayout
from offblock.operators.distributions import bin_thresholds
from tests.helpers import reference_roc_auc
from tests.test_model_scale import make_labelled_rows, make_training_set

MODEL_SPEC = FOREST.with_params(numTrees=6, maxDepth=4)


def fit_with_count_aggregation(training, recipe):
    with (
        patch.object(forests, "_MOST_ROWS_UNCOUNTED", 0),
        patch.object(FOREST.estimator, "fit", side_effect=AssertionError),
    ):
        return training.fit(recipe)


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(make_labelled_rows(spark, 2_000, 5))


@pytest.fixture(scope="module")
def forest(spark, training, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('counted')}/forest"
    return DelayModel.load(
        spark, fit_with_count_aggregation(training, MODEL_SPEC).save(spark, path).path
    )


def test_only_large_tables_and_known_settings_are_grown_from_counts(spark):
    standard = FOREST.estimator(**FOREST.params)
    assert forests.should_fit_from_histograms(standard, 1_000_000)
    assert not forests.should_fit_from_histograms(standard, 100_000)
    assert not forests.should_fit_from_histograms(
        standard.setImpurity("entropy"), 1_000_000
    )
    assert not forests.should_fit_from_histograms(BOOSTED.estimator(), 1_000_000)


def test_every_split_is_the_best_that_a_search_over_the_drawn_rows_finds(
    spark, training, forest
):
    rows = training.rows.selectExpr("*", "xxhash64(row_id) AS key").toPandas()
    x = rows[training.features].to_numpy()
    labels = rows.delay_label.to_numpy()
    weights = len(rows) / 2 / np.bincount(labels)
    thresholds = bin_thresholds(training.rows, training.features, len(rows), 32)
    rules = binned_forest.ForestConfig(
        thresholds, tuple(weights), depth=4, fewest_rows=20, seed=42
    )
    saved = spark.read.parquet(f"{forest.classifier_path}/data").collect()
    nodes = {(tree, node.id): node for tree, node in saved}

    def impurity(draws):
        classes = np.bincount(labels, draws) * weights
        return classes.sum() - (classes**2).sum() / classes.sum()

    def gain(draws, feature, threshold):
        sides = draws * (x[:, feature] <= threshold), draws * (
            x[:, feature] > threshold
        )
        return (
            impurity(draws) - sum(map(impurity, sides))
            if min(map(np.sum, sides)) >= 20
            else 0
        )

    def check(tree, node, level, position, draws):
        assert node.rawCount == draws.sum() >= 20
        assert node.impurityStats == pytest.approx(np.bincount(labels, draws) * weights)
        if node.leftChild < 0:
            return level
        feature, [threshold], _ = node.split
        tried = rules.candidates(tree, level)[:, position]
        best = max(
            gain(draws, other, value) for other in tried for value in thresholds[other]
        )
        assert len(set(tried)) == 3 and feature in tried
        assert gain(draws, feature, threshold) == pytest.approx(best)
        assert node.gain == pytest.approx(best / sum(node.impurityStats))
        left = draws * (x[:, feature] <= threshold)
        return max(
            check(tree, nodes[tree, node.leftChild], level + 1, 2 * position, left),
            check(
                tree,
                nodes[tree, node.rightChild],
                level + 1,
                2 * position + 1,
                draws - left,
            ),
        )

    keys = rows.key.to_numpy().view(np.uint64)
    assert max(check(n, nodes[n, 0], 0, 0, rules.draws(n, keys)) for n in range(6)) == 4
    assert (forest.classifier.getNumTrees, forest.classifier.getSeed()) == (6, 42)
    assert sum(forest.importances().values()) == pytest.approx(1)


def test_trees_draw_rows_like_independent_bootstrap_samples():
    keys = np.random.default_rng(0).integers(2**64, size=200_000, dtype=np.uint64)
    rules = binned_forest.ForestConfig(
        [[]], (1.0, 1.0), depth=1, fewest_rows=1, seed=42
    )
    draws = np.array([rules.draws(tree, keys) for tree in range(8)])
    assert draws.mean() == pytest.approx(1, abs=0.005)
    assert (draws == 0).mean() == pytest.approx(np.exp(-1), abs=0.005)
    assert np.cov(draws) == pytest.approx(np.eye(8), abs=0.02)


def test_a_counted_forest_does_not_depend_on_partitions_blocks_or_groups(
    training, forest
):
    with patch.multiple(binned_forest, _ROWS_PER_BLOCK=300, _TREES_AT_ONCE=4):
        other = fit_with_count_aggregation(
            training, replace(MODEL_SPEC, layout=PartitionLayout(3))
        )
    one, another = (
        m.classifier.toDebugString.partition("\n")[2] for m in (forest, other)
    )
    assert one == another


def test_a_counted_forest_ranks_new_rows_as_well_as_that_of_mllib(spark, training):
    recipe = MODEL_SPEC.with_params(numTrees=40)
    unseen = make_labelled_rows(spark, 5_000, 5).where("row_id >= 2000")
    counted, of_mllib = (
        reference_roc_auc(
            *np.array(
                model.predict(unseen).select("delay_label", "prob_delay").collect()
            ).T
        )
        for model in (
            fit_with_count_aggregation(training, recipe),
            training.fit(recipe),
        )
    )
    assert counted == pytest.approx(of_mllib, abs=0.01)


def test_bins_keep_few_values_apart_and_are_not_used_up_by_a_frequent_one(spark):
    columns = {
        "even": "id",
        "rare": "least(id, 2)",
        "dry": "greatest(id, 899)",
        "constant": "7",
    }
    rows = spark.range(1_000).selectExpr(
        *[f"{sql} AS {name}" for name, sql in columns.items()]
    )
    even, rare, dry, constant = bin_thresholds(rows, list(columns), 1_000, 10)
    assert (even, rare, constant) == (
        [n - 0.5 for n in range(100, 1_000, 100)],
        [0.5, 1.5],
        [],
    )
    assert dry[0] == 899.5 and len(dry) == 5
