"""Test exact metrics on a worked example and the error bounds of each approximation."""

import numpy as np
import pytest

from offblock.operators import estimated_evaluation, evaluation
from offblock.plans import preparation, profiles
from offblock.settings import FEATURES
from offblock.sql_definitions import inline_definitions
from tests.helpers import (
    average_precision,
    best_f1,
    f1_at_thresholds,
    make_df,
    reference_roc_auc,
    run_sql,
)

LABELS_AND_SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.8),
    (1, 0.6),
    (0, 0.5),
    (0, 0.3),
    (1, 0.2),
    (0, 0.1),
]
DATA_DIR_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(params=DATA_DIR_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def values_by_group(sql: str, data_dir: str) -> dict[tuple, np.ndarray]:
    """Run a query and return its last column, a list, keyed by the remaining columns."""
    _, rows = run_sql(inline_definitions(sql), data_dir)
    return {tuple(key): np.array(values or []) for *key, values in rows}


def assert_near_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    assert values.min() - 1e-9 <= estimate <= values.max() + 1e-9
    assert (values < estimate - 1e-9).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate + 1e-9).sum() >= (quantile - 0.001) * len(values) - 1


def test_metrics_match_worked_example(spark):
    metrics = evaluation.evaluate(
        make_df(spark, "label int, score double", LABELS_AND_SCORES), []
    ).first()
    score_metrics = (metrics.pr_auc, metrics.roc_auc, metrics.brier)
    assert score_metrics == pytest.approx((0.747024, 0.71875, 0.23))
    assert tuple(metrics.default) == pytest.approx((0.5, 3, 2, 0.6, 0.75, 2 / 3))
    assert (
        tuple(metrics.best_f1)
        == tuple(metrics.precision_70)
        == (0.6, 3, 1, True, *[0.75] * 3)
    )


def test_approx_ranking_metrics_stay_within_bounds_on_adversarial_distributions(spark):
    rng = np.random.default_rng(5)
    uniform = rng.random(40_000)
    distributions = {
        "spread": (uniform, uniform),
        "crowded": (0.5 + uniform * 1e-9, uniform),
        "tied": (uniform.round(1), uniform),
        "rare": (uniform, uniform**40 / 10),
        "inverted": (uniform, 1 - uniform),
        "striped": (uniform, (uniform * 1500).astype(int) % 2),
    }
    groups = {
        name: ((rng.random(len(s)) < p).astype(int), s)
        for name, (s, p) in distributions.items()
    }
    rows = [
        (name, int(y), float(s)) for name, pair in groups.items() for y, s in zip(*pair)
    ]
    scored_df = make_df(
        spark, "name string, label int, score double", rows
    ).repartition(6)

    estimates = estimated_evaluation.approx_ranking_metrics(
        scored_df, ["name"]
    ).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        labels, scores = groups[row.name]
        assert (row.n_rows, row.n_delayed) == (len(labels), labels.sum())
        assert row.pr_auc == pytest.approx(average_precision(labels, scores), abs=0.003)
        assert row.roc_auc == pytest.approx(
            reference_roc_auc(labels, scores), abs=0.003
        )
        assert (
            f1_at_thresholds(labels, scores, row.threshold)
            >= best_f1(labels, scores) - 0.003
        )


def test_approx_delay_quantiles(spark, data_dir):
    sql = """-- uses: flight_records
        SELECT table_name, airport, list(delay) FROM flight_records
        WHERE delay IS NOT NULL GROUP BY ALL"""
    groups = values_by_group(sql, data_dir)
    rows = sorted(profiles.approx_delay_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in rows] == [
        (*k, pct) for k in sorted(groups) for pct in (50, 90, 99)
    ]
    for row in rows:
        assert row.n_values == len(groups[row[:2]])
        assert_near_quantile(row.delay_min, groups[row[:2]], row.level_pct / 100)


def test_approx_training_medians(spark, data_dir):
    sql = """-- uses: feature_values
        SELECT feature, list(x) FROM feature_values
        WHERE split = 'train' AND x IS NOT NULL GROUP BY ALL"""
    groups = values_by_group(sql, data_dir)
    rows = preparation.approx_training_medians(spark, data_dir).collect()
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    for row in rows:
        if (row.feature,) in groups:
            assert row.n_values == len(groups[row.feature,])
            assert_near_quantile(row.fill_value, groups[row.feature,], 0.5)
        else:
            assert (row.n_values, row.fill_value) == (0, None)


def test_approx_distinct_profile(spark, data_dir):
    sql = """-- uses: type_departures
        SELECT if(grouping(month) = 1, 'all', month) AS period, [
            count(*), count(DISTINCT tail_number), count(DISTINCT airport || '|' || dest_airport),
            count(DISTINCT airport || '|' || carrier_code || dest_airport || '|' || flight_number)]
        FROM (SELECT *, strftime(flight_date, '%Y-%m') AS month FROM type_departures)
        GROUP BY ROLLUP (month) HAVING period IS NOT NULL"""
    exact_counts = values_by_group(sql, data_dir)
    rows = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert sorted(row[:1] for row in rows) == sorted(exact_counts)
    for row in rows:
        n_rows, *distinct_counts = exact_counts[row[:1]]
        assert row.n_rows == n_rows
        assert list(row[2:]) == pytest.approx(distinct_counts, rel=0.03)
