"""Trees boosted from sums over bins, as on large tables. All rows are made up."""

from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

import numpy as np
import pytest

from offblock.models import binned_boosting
from offblock.models.delay_model import DelayModel
from offblock.models.fitting import BOOSTED, FOREST
from offblock.operators.distributions import bin_thresholds
from tests.test_model_scale import make_labelled_rows, make_training_set

MODEL_SPEC = BOOSTED.with_params(maxIter=3, maxDepth=3)


def fit_with_sum_aggregation(training, recipe):
    with (
        patch.object(binned_boosting, "_MOST_ROWS_UNSUMMED", 0),
        patch.object(BOOSTED.estimator, "fit", side_effect=AssertionError),
    ):
        return training.fit(recipe)


def save_and_read_nodes(spark, model, path):
    saved = spark.read.parquet(
        f"{model.save(spark, str(path)).classifier_path}/data"
    ).collect()
    return {(tree, node.id): node for tree, node in saved}


def get_trees_debug_string(model):
    return model.classifier.toDebugString.partition("\n")[2]


@pytest.fixture(scope="module")
def training(spark):
    return make_training_set(make_labelled_rows(spark, 2_000, 5))


@pytest.fixture(scope="module")
def boosted(training):
    return fit_with_sum_aggregation(training, MODEL_SPEC)


def test_only_large_tables_and_known_settings_are_boosted_from_sums(spark):
    def suits(n_rows, **params):
        return binned_boosting.is_applicable(
            BOOSTED.estimator(**{**BOOSTED.params, **params}), n_rows
        )

    assert suits(1_000_000) and not suits(100_000)
    assert not suits(1_000_000, maxBins=64)
    assert not suits(1_000_000, weightCol="weight")
    assert not suits(1_000_000, featureSubsetStrategy="sqrt")
    assert not binned_boosting.is_applicable(FOREST.estimator(), 1_000_000)


def test_without_sampling_the_trees_are_those_of_mllib(spark, tmp_path):
    coarse = [f"floor(x{n}) AS x{n}" for n in range(3)]
    rows = make_labelled_rows(spark, 2_000).selectExpr("row_id", *coarse, "delay_label")
    training = make_training_set(rows)
    recipe = MODEL_SPEC.with_params(subsamplingRate=1.0, featureSubsetStrategy="all")
    summed = fit_with_sum_aggregation(training, recipe)
    of_mllib = training.fit(recipe)
    nodes = save_and_read_nodes(spark, summed, tmp_path / "summed")
    expected = save_and_read_nodes(spark, of_mllib, tmp_path / "mllib")

    def figures(node):
        return [node.prediction, node.impurity, node.gain, *node.impurityStats]

    assert nodes.keys() == expected.keys()
    for key, node in nodes.items():
        assert (node.split, node.rawCount) == (
            expected[key].split,
            expected[key].rawCount,
        )
        assert figures(node) == pytest.approx(
            figures(expected[key]), rel=1e-4, abs=1e-6
        )
    assert summed.classifier.treeWeights == of_mllib.classifier.treeWeights
    assert summed.importances() == pytest.approx(of_mllib.importances(), abs=1e-6)


def test_every_split_is_the_best_that_a_search_over_the_drawn_rows_finds(
    spark, training, boosted, tmp_path
):
    rows = training.rows.selectExpr("*", "xxhash64(row_id) AS key").toPandas()
    x = rows[training.features].to_numpy()
    signs = 2.0 * rows.delay_label.to_numpy() - 1
    thresholds = bin_thresholds(training.rows, training.features, len(rows), 32)
    nodes = save_and_read_nodes(spark, boosted, tmp_path / "boosted")
    estimator = MODEL_SPEC.estimator(**MODEL_SPEC.params)

    def gain(values, goes_left):
        sides = values[goes_left], values[~goes_left]
        if min(map(len, sides)) < 5:
            return 0
        return values.var() - sum(len(side) * side.var() for side in sides) / len(
            values
        )

    def outputs(tree, node, position, residuals, own):
        assert node.rawCount == own.sum() >= 5
        assert node.prediction == pytest.approx(residuals[own].mean(), abs=1e-6)
        if node.leftChild < 0:
            return node.prediction
        feature, [threshold], _ = node.split
        left = x[:, feature] <= threshold
        tried = binned_boosting._candidate_features(estimator, tree, position, 5)
        best = max(
            gain(residuals[own], x[own, n] <= cut)
            for n in tried
            for cut in thresholds[n]
        )
        assert len(set(tried)) == 4 and feature in tried
        assert [node.gain, gain(residuals[own], left[own])] == pytest.approx(
            [best] * 2, abs=1e-6
        )
        return np.where(
            left,
            outputs(
                tree, nodes[tree, node.leftChild], 2 * position, residuals, own & left
            ),
            outputs(
                tree,
                nodes[tree, node.rightChild],
                2 * position + 1,
                residuals,
                own & ~left,
            ),
        )

    margins, residuals = 0, signs
    for tree, weight in enumerate([1, 0.05, 0.05]):
        drawn = binned_boosting._subsample_mask(
            42, 0.8, tree, rows.key.to_numpy().astype(np.uint32)
        )
        margins = margins + weight * outputs(tree, nodes[tree, 0], 1, residuals, drawn)
        residuals = 4 * signs / (1 + np.exp(2 * signs * margins))
    loaded = DelayModel.load(spark, f"{tmp_path}/boosted")
    predicted = loaded.predict(training.rows).toPandas().prob_delay.to_numpy()
    assert predicted == pytest.approx(1 / (1 + np.exp(-2 * margins)))


def test_rounds_draw_their_share_of_rows_independently():
    keys = np.random.default_rng(0).integers(2**32, size=200_000, dtype=np.uint32)
    draws = np.array(
        [binned_boosting._subsample_mask(42, 0.8, n, keys) for n in range(20)]
    )
    assert draws.mean(axis=1) == pytest.approx(0.8, abs=0.005)
    assert np.corrcoef(draws) == pytest.approx(np.eye(20), abs=0.02)


def test_the_trees_do_not_depend_on_partitions_or_blocks(training, boosted, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    with patch.multiple(
        binned_boosting, _ROWS_PER_BLOCK=200, _FEWEST_ROWS_PER_TASK=700
    ):
        assert get_trees_debug_string(
            fit_with_sum_aggregation(training, MODEL_SPEC)
        ) == get_trees_debug_string(boosted)


def test_checkpoints_change_no_tree_and_are_gone_with_the_cache_afterwards(
    spark, training, boosted
):
    context = spark.sparkContext
    boost = binned_boosting._boosted
    shared = Path(urlparse(context.getCheckpointDir()).path)

    def held():
        return {*shared.glob("rdd-*"), *context._jsc.getPersistentRDDs()}

    def boost_without_leftovers(*arguments):
        before, trees = held(), boost(*arguments)
        assert held() <= before
        return trees

    with patch.multiple(
        binned_boosting, _ROUNDS_PER_CHECKPOINT=1, _boosted=boost_without_leftovers
    ):
        assert get_trees_debug_string(
            fit_with_sum_aggregation(training, MODEL_SPEC)
        ) == get_trees_debug_string(boosted)


def test_constant_features_give_trees_without_splits(spark):
    rows = make_labelled_rows(spark, 100).selectExpr(
        "row_id", "1D AS x0", "delay_label"
    )
    model = fit_with_sum_aggregation(make_training_set(rows), MODEL_SPEC)
    assert (model.classifier.totalNumNodes, model.importances()) == (3, {"x0": 0})


def test_a_pass_takes_one_wave_of_tasks_until_they_would_hold_too_many_rows():
    sizes = 300_000, 1_300_000, 13_000_000, 80_000_000
    assert [binned_boosting.n_tasks(n_rows, 12) for n_rows in sizes] == [2, 3, 12, 48]
