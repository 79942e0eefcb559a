"""Tests for the Newton logistic regression solver used on large tables. All data is synthetic."""

from unittest.mock import patch

import pytest
from pyspark import RDD

from offblock.models import newton
from offblock.models.delay_model import DelayModel
from offblock.models.fitting import LOGISTIC
from tests.test_model_scale import make_labelled_rows, make_training_set


def test_newton_fit_matches_mllib_in_few_passes_and_roundtrips(spark, tmp_path):
    edge_case_exprs = (
        "x0 AS copy",
        "3D AS constant",
        "if(row_id = 7, 1e9D, nullif(x2, 0)) AS outlier",
    )
    df = make_labelled_rows(spark, 900).selectExpr(
        "row_id", "x0", "x1", *edge_case_exprs, "delay_label"
    )
    training_set = make_training_set(df)
    with (
        patch.object(newton, "_FEWEST_ROWS", 0),
        patch.object(LOGISTIC.estimator, "fit", side_effect=AssertionError),
        patch.object(
            RDD, "reduce", autospec=True, side_effect=RDD.reduce
        ) as reduce_spy,
    ):
        fitted = training_set.fit(LOGISTIC).save(spark, f"{tmp_path}/model")

    assert reduce_spy.call_count <= 12 and fitted.coefficients()["constant"] == 0
    mllib_model = training_set.fit(LOGISTIC.with_params(tol=1e-13))
    assert fitted.coefficients() == pytest.approx(mllib_model.coefficients(), abs=1e-5)
    loaded = DelayModel.load(spark, fitted.path)
    assert loaded.predict(df).collect() == fitted.predict(df).collect()
    standalone = DelayModel.load(spark, fitted.classifier_path, fitted.features)
    assert standalone.coefficients() == fitted.coefficients()


def test_small_tables_and_non_l2_penalties_fall_back_to_mllib(spark):
    estimator = LOGISTIC.estimator(regParam=1e-6, **LOGISTIC.params)
    assert newton.suits(estimator, 10**7)
    assert not newton.suits(estimator, 10**5)
    assert not newton.suits(estimator.setElasticNetParam(0.5), 10**7)
