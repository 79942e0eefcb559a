"""Test training jobs end to end with the histogram-based tree fitting used on large tables."""

import pickle
from dataclasses import replace
from unittest.mock import patch

import pytest

from offblock.models import binned_boosting, fitting, forests
from offblock.models.fitting import BOOSTED, FOREST, PartitionLayout
from offblock.operators import distributions
from offblock.plans import training
from offblock.plans.preparation import prepared_tables
from tests.test_model_scale import make_labelled_rows, make_training_set

TREE_MODEL_SPECS = [
    FOREST.with_params(numTrees=4, maxDepth=3),
    BOOSTED.with_params(maxIter=2, maxDepth=3),
]


@pytest.fixture(autouse=True)
def as_on_large_tables():
    with (
        patch.object(forests, "_MOST_ROWS_UNCOUNTED", 0),
        patch.object(binned_boosting, "_MOST_ROWS_UNSUMMED", 0),
        patch.object(FOREST.estimator, "fit", side_effect=AssertionError),
        patch.object(BOOSTED.estimator, "fit", side_effect=AssertionError),
    ):
        yield


def test_feature_importance_computes_bins_once_without_extra_scan(
    spark, feature_tables
):
    compute_thresholds = distributions.bin_thresholds_of_counts
    n_cores = spark.sparkContext.defaultParallelism
    sequential_specs = [
        replace(spec, layout=PartitionLayout(n_cores, most_rows=5_000))
        for spec in TREE_MODEL_SPECS
    ]
    with (
        patch.object(training, "prepared_tables", return_value=feature_tables),
        patch.object(distributions, "_values", wraps=distributions._values) as scan_spy,
        patch.object(
            fitting, "bin_thresholds_of_counts", wraps=compute_thresholds
        ) as thresholds_spy,
    ):
        ranked_pdf = training.top_feature_importance(
            spark, "unused", sequential_specs
        ).toPandas()
    assert (scan_spy.call_count, thresholds_spy.call_count) == (1, 1)
    for name in ("forest", "boosted"):
        model_pdf = ranked_pdf[ranked_pdf.model_name == name]
        assert model_pdf.rank_no.tolist() == list(range(1, 16))
        assert (
            model_pdf.importance.is_monotonic_decreasing
            and model_pdf.importance.iloc[0] > 0
        )


def test_shared_bin_thresholds_match_imputed_data(spark):
    columns = (
        "if(x1 < 4, NULL, x0) AS gaps",
        "double(NULL) AS absent",
        "x1",
        "7D AS constant",
    )
    training_set = make_training_set(
        make_labelled_rows(spark, 500).selectExpr("row_id", *columns, "delay_label")
    )
    imputed_df = training_set.rows.fillna(
        training_set.preprocessing(standardized=False).fill_values
    )
    expected = distributions.bin_thresholds(
        imputed_df, ["gaps", "x1", "constant"], 500, 32
    )
    assert [
        training_set.thresholds(32)[name] for name in training_set.features
    ] == expected
