"""Tests for fitting, saving and explaining models. Tree models are kept small for speed."""

import subprocess
import sys
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from offblock.models.delay_model import DelayModel
from offblock.models.fitting import BOOSTED, FOREST, LOGISTIC, TrainingSet
from offblock.plans import training
from offblock.plans.training import VALIDATION_SCORES, model_artifact_name
from offblock.settings import FEATURES, WEATHER_FEATURES
from offblock.sources.outputs import OutputFolder
from offblock.sql_definitions import get_definition
from tests.helpers import SMALL_BOOSTED, best_f1, run_sql


def load(spark, models_dir, name):
    return DelayModel.load(
        spark, OutputFolder(spark, models_dir).locate(model_artifact_name(name))
    )


def collect_labels_and_scores(model, df):
    predictions = (
        model.predict(df).select("row_id", "delay_label", "prob_delay").collect()
    )
    return np.array(sorted(predictions))[:, 1:].T


def test_default_model_specs_use_full_size_ensembles():
    assert (FOREST.params["numTrees"], FOREST.params["maxDepth"]) == (400, 10)
    assert (BOOSTED.params["maxIter"], BOOSTED.params["maxDepth"]) == (500, 5)


@pytest.mark.parametrize("name", ["logistic", "forest", "boosted"])
def test_loaded_model_reproduces_validation_scores(
    spark, feature_tables, models_dir, name
):
    model = load(spark, models_dir, name)
    stored = OutputFolder(spark, models_dir).read(VALIDATION_SCORES)
    stored = sorted(stored.where(col("model_name") == name).collect())
    _, scores = collect_labels_and_scores(model, feature_tables.validation)
    assert scores == pytest.approx([row.score for row in stored], abs=1e-12)
    assert model.features == list(FEATURES) and model.metrics["model_name"] == name


def test_inbound_delay_is_among_top_feature_importances(spark, models_dir):
    rows = OutputFolder(spark, models_dir).read("importance").collect()
    for name in ("forest", "boosted"):
        ranked = sorted(row for row in rows if row.model_name == name)
        assert [row.rank_no for row in ranked] == list(range(1, 16))
        assert ranked == sorted(ranked, key=lambda row: (-row.importance, row.feature))
        assert "origin_daily_arrival_delay_mean" in [row.feature for row in ranked]
        assert sum(
            load(spark, models_dir, name).importances().values()
        ) == pytest.approx(1)


def test_load_accepts_standalone_classifier_and_rejects_incomplete_directory(
    spark, feature_tables, models_dir, tmp_path
):
    saved = load(spark, models_dir, "forest")
    standalone = DelayModel.load(spark, saved.classifier_path)
    df = feature_tables.validation.dropna(subset=list(FEATURES))
    assert (standalone.name, standalone.metrics) == ("forest", {})
    assert np.array_equal(
        collect_labels_and_scores(standalone, df), collect_labels_and_scores(saved, df)
    )
    with pytest.raises(FileNotFoundError, match="no complete model"):
        DelayModel.load(spark, str(tmp_path))


@pytest.mark.parametrize("folder", ["medium_dir", "small_dir", "awkward_dir"])
def test_logistic_fit_converges_to_newton_method_optimum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, rows = run_sql(get_definition("scaled_features"), data_dir)
    labels, weights, *columns = np.array(
        [row[2:] for row in rows if row[1] == "train"], float
    ).T
    terms = {name: x for name, x in zip(FEATURES, columns) if not np.isnan(x).all()}
    x = np.column_stack([*terms.values(), np.ones(len(labels))])
    penalty = np.diag([1.0] * len(terms) + [0.0])

    def objective(beta):
        log_loss = np.logaddexp(0, x @ beta) - labels * (x @ beta)
        return weights @ log_loss + beta @ penalty @ beta / 2

    beta_opt = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta_opt))
        hessian = (x.T * weights * p * (1 - p)) @ x + penalty
        beta_opt -= np.linalg.solve(
            hessian, x.T @ (weights * (p - labels)) + penalty @ beta_opt
        )

    coefficients = dict(training.fit_logistic(spark, data_dir).collect())
    assert list(coefficients) == [*terms, "intercept"]
    assert objective(np.array(list(coefficients.values()))) <= objective(beta_opt) * (
        1 + 1e-5
    )


def test_model_roundtrip_preserves_probabilities(spark, awkward_dir):
    rows = training.model_roundtrip(spark, awkward_dir).collect()
    assert rows and all(row.prob_fitted == row.prob_loaded for row in rows)
    assert all(row.label == (row.prob_loaded >= 0.5) for row in rows)


def test_fit_is_independent_of_input_partitioning(spark, feature_tables, models_dir):
    refitted = TrainingSet.of(feature_tables.train.repartition(5), FEATURES).fit(
        SMALL_BOOSTED
    )
    saved = load(spark, models_dir, "boosted")
    df = feature_tables.validation
    assert collect_labels_and_scores(refitted, df) == pytest.approx(
        collect_labels_and_scores(saved, df)
    )


def test_forest_is_independent_of_core_count(
    spark, feature_tables, models_dir, tmp_path
):
    cores = 3 if spark.sparkContext.defaultParallelism == 2 else 2
    script = f"""
from offblock.plans import preparation, training
from offblock.runtime import start_session
from tests.helpers import SMALL_FOREST

settings = {{"spark.master": "local[{cores}]", "spark.sql.shuffle.partitions": "{cores}"}}
spark = start_session(config=settings)
tables = preparation.FeatureTables.load(spark, {feature_tables.output.path!r})
training.fit_and_save(tables, SMALL_FOREST, "{tmp_path}/forest")
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], check=True
    )
    baseline = load(spark, models_dir, "forest")
    refitted = DelayModel.load(spark, f"{tmp_path}/forest")
    df = feature_tables.validation
    assert collect_labels_and_scores(refitted, df) == pytest.approx(
        collect_labels_and_scores(baseline, df)
    )
    assert baseline.n_partitions == refitted.n_partitions == 8


def test_logistic_fit_does_not_shuffle_input(feature_tables):
    training_set = TrainingSet.of(feature_tables.train, FEATURES)
    estimator = LOGISTIC.estimator
    with patch.object(estimator, "fit") as mock_fit:
        training_set.fit(LOGISTIC)
    plan = mock_fit.call_args.args[0]._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and "hashpartitioning" not in plan


def test_all_null_features_are_dropped(feature_tables):
    null_columns = dict.fromkeys(WEATHER_FEATURES, lit(None).cast("double"))
    training_set = TrainingSet.of(
        feature_tables.train.withColumns(null_columns), FEATURES
    )
    model = training_set.fit(SMALL_BOOSTED.with_params(maxIter=2))
    assert model.features == [name for name in FEATURES if name not in WEATHER_FEATURES]


def test_single_class_split_raises_descriptive_error(feature_tables):
    train_df = feature_tables.train
    validation_df = feature_tables.validation
    with pytest.raises(ValueError, match="training split needs both classes"):
        TrainingSet.of(train_df.where("delay_label = 0"), FEATURES).fit(LOGISTIC)
    with pytest.raises(ValueError, match="validation split needs both classes"):
        training.build_checked_training_set(
            train_df, validation_df.where("delay_label = 1"), FEATURES
        )


@pytest.mark.parametrize("name", ["forest", "boosted"])
def test_feature_contributions_sum_to_prediction(
    spark, feature_tables, models_dir, name
):
    model = load(spark, models_dir, name)
    contributions = training.compute_feature_contributions(
        model, feature_tables.validation
    ).toPandas()
    by_flight = contributions.sort_values(["row_id", "rank_no"]).groupby("row_id")
    score = by_flight.contribution.sum() + by_flight.base_value.first()
    probability = score if name == "forest" else 1 / (1 + np.exp(-score))

    assert len(contributions) == feature_tables.manifest["n_val"] * len(FEATURES)
    assert probability.values == pytest.approx(by_flight.prob_delay.first().values)
    assert by_flight.contribution.agg(
        lambda values: values.abs().is_monotonic_decreasing
    ).all()
    used_features = set(contributions[contributions.contribution != 0].feature)
    assert used_features <= {
        feature for feature, importance in model.importances().items() if importance > 0
    }
    inbound = contributions[contributions.feature == "origin_daily_arrival_delay_mean"]
    assert inbound.feature_value.rank().corr(inbound.contribution.rank()) > 0.5


def test_month_filter_prunes_other_partitions(feature_tables):
    june_df = feature_tables.read(lambda _, month: month == date(2025, 6, 1))
    scanned_files = [path for path in june_df.inputFiles() if "/flights/" in path]
    assert scanned_files and all("train_2025-06" in path for path in scanned_files)
