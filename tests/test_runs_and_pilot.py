"""Tests for comparing training runs and evaluating predictions against actual outcomes."""

import numpy as np
import pytest
from offblock.plans import pilot
from offblock.plans.training import METRICS
from offblock.sources.outputs import OutputFolder
from offblock.sql_definitions import inline_definitions
from tests.helpers import (
    assert_matches_sql,
    reference_roc_auc,
)

DAY_AHEAD_SQL = """
-- uses: labelled_flights, route_arrival_history, cancellation_days
SELECT row_id, delay_label, coalesce(list_avg(means[:1]), 0) AS last_1_mean,
       coalesce(list_avg(means[:3]), 0) AS last_3_mean,
       coalesce(list_avg(means[:7]), 0) AS last_7_mean,
       coalesce(n_cancelled, 0) AS prior_cancellations
FROM (
    SELECT *, (SELECT list(daily_mean ORDER BY h.flight_date DESC) FROM route_arrival_history h
               WHERE h.airport = f.airport AND h.origin_airport = f.dest_airport
                 AND h.flight_date < f.flight_date) AS means
    FROM labelled_flights f WHERE split = 'validation'
) f
LEFT JOIN cancellation_days c ON c.airport = f.airport AND c.flight_date = f.flight_date - 1
"""


def test_backtest_uses_only_prior_days(spark, medium_dir, tmp_path):
    result_df = pilot.day_ahead_backtest(spark, medium_dir, str(tmp_path))
    features_df = result_df.select(result_df.columns[:6])
    assert_matches_sql(features_df, inline_definitions(DAY_AHEAD_SQL), medium_dir)
    for metrics in OutputFolder(spark, tmp_path).read(METRICS).collect():
        labels_and_scores = np.array(
            result_df.select("delay_label", f"prob_{metrics.knowledge}").collect()
        )
        assert (
            metrics.roc_auc == pytest.approx(reference_roc_auc(*labels_and_scores.T))
            and metrics.roc_auc >= 0.55
        )
