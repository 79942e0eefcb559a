"""Test that tree models are fitted sequentially when their training data saturates the cluster."""

import threading
import time
from dataclasses import replace
from unittest.mock import patch

import pytest

from offblock.models.fitting import BOOSTED, FOREST, PartitionLayout, TrainingSet
from offblock.plans import training


def count_fitting_threads(job, max_rows):
    thread_ids = set()

    def fake_fit(*_):
        thread_ids.add(threading.get_ident())
        time.sleep(1)
        raise InterruptedError

    with patch.object(TrainingSet, "fit", fake_fit), pytest.raises(InterruptedError):
        job(
            [
                replace(spec, layout=PartitionLayout(1, max_rows))
                for spec in (FOREST, BOOSTED)
            ]
        )
    return len(thread_ids)


@pytest.mark.parametrize(("most_rows", "expected"), [(1, 1), (10**6, 2)])
def test_models_train_sequentially_only_if_one_saturates_cluster(
    spark, feature_tables, tmp_path, most_rows, expected
):
    def train(model_specs):
        training.train_models(
            spark, feature_tables.output.path, str(tmp_path), model_specs
        )

    assert count_fitting_threads(train, most_rows) == expected


def test_feature_importance_fits_large_models_sequentially(spark, feature_tables):
    def rank_features(model_specs):
        with patch.object(training, "prepared_tables", return_value=feature_tables):
            training.top_feature_importance(spark, "unused", model_specs)

    assert count_fitting_threads(rank_features, 1) == 1
