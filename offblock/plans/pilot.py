"""Pilot evaluation and backtesting of predictions made before the day of the flight."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from offblock.models.fitting import LOGISTIC, Recipe
from offblock.operators import evaluation, history, outcomes, requests
from offblock.operators.records import (
    filter_training_rows,
    parse_records,
    filter_validation_rows,
)
from offblock.plans.inputs import read_records
from offblock.plans.preparation import prepared_tables
from offblock.plans.scoring import (
    PREDICTION_ROWS,
    Scorer,
    freshly_trained_scorer,
    score_cells,
)
from offblock.plans.training import (
    METRICS,
    VALIDATION_SCORES,
    build_checked_training_set,
)
from offblock.runtime import new_scratch_path, run_concurrently, materialize_as_table
from offblock.settings import FEATURES, WEATHER_FEATURES
from offblock.sources.outputs import OutputFolder
from offblock.sources.tables import has_table, read_table

JUDGED_FLIGHTS = "judged_flights"
SCORECARD = "scorecard"


def _join_outcomes(planned_flights: DataFrame, data_dir: str) -> DataFrame:
    spark = planned_flights.sparkSession
    if has_table(spark, data_dir, "departures"):
        # Only the raw table has each record's load timestamp.
        departures = parse_records(read_table(spark, data_dir, "departures"))
    else:
        departures = read_records(spark, data_dir, "departures")
    disruptions = (
        read_records(spark, data_dir, name) for name in ("cancellations", "diversions")
    )
    return outcomes.add_outcomes(planned_flights, departures, *disruptions)


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned flight's outcome: on time, late, cancelled or diverted."""
    planned_flights = requests.get_valid_requests(
        read_table(spark, data_dir, "flight_requests")
    )
    return _join_outcomes(planned_flights, data_dir).select(
        "request_id",
        *history.AIRPORT_DAY_KEY,
        "departure_row_id",
        "departure_delay_min",
        "outcome",
    )


def evaluate_predictions(
    spark: SparkSession, predictions_dir: str, data_dir: str
) -> DataFrame:
    """Write flight outcomes and the scorecard alongside stored predictions. Requires no model."""
    output = OutputFolder(spark, predictions_dir)
    prediction_columns = "request_id", "model_name", "prob_delay", "label", "error"
    predictions = output.read(PREDICTION_ROWS).select(
        *outcomes.FLIGHT_KEY, *prediction_columns
    )
    flights = outcomes.get_latest_request_per_flight(predictions).drop("error")
    output.write(JUDGED_FLIGHTS, _join_outcomes(flights, data_dir))
    output.write(SCORECARD, outcomes.build_scorecard(output.read(JUDGED_FLIGHTS)))
    output.publish()
    return output.read(SCORECARD)


def pilot_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Compute alert hit rate, false-alarm rate and cost per prevented delay by airport and month."""
    output_dir = output_dir or new_scratch_path(spark, "pilot")
    scorer = scorer or freshly_trained_scorer(spark, data_dir, LOGISTIC)
    raw_requests = read_table(spark, data_dir, "flight_requests")
    score_cells(raw_requests, replace(scorer, fill_with_medians=True), output_dir)
    return evaluate_predictions(spark, output_dir, data_dir)


def day_ahead_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recipe: Recipe = LOGISTIC,
) -> DataFrame:
    """Score each validation flight with both a day-ahead model and a same-day model.

    The stored metrics show how much model performance depends on same-day information.
    """
    tables = prepared_tables(spark, data_dir)
    proxy_features = history.DAY_AHEAD_FEATURES
    lookups = tables.lookups
    rows = materialize_as_table(
        history.add_day_ahead_features(
            tables.rows, lookups.route_history, lookups.airport_days
        )
    )
    feature_sets = {
        "day_ahead": [
            proxy_features.get(f, f) for f in FEATURES if f not in WEATHER_FEATURES
        ],
        "same_day": FEATURES,
    }
    validation_df = filter_validation_rows(rows)
    all_features = [*FEATURES, *proxy_features.values()]
    training_set = build_checked_training_set(
        filter_training_rows(rows), validation_df, all_features
    )
    training_subsets = map(training_set.restricted_to, feature_sets.values())
    models = run_concurrently(
        spark,
        lambda subset: subset.fit(recipe),
        training_subsets,
        training_set.fits_at_once,
    )
    for name, model in zip(feature_sets, models):
        validation_df = model.predict(validation_df).withColumnRenamed(
            "prob_delay", f"prob_{name}"
        )

    output = OutputFolder.replacing(
        spark, output_dir or new_scratch_path(spark, "backtest")
    )
    output_columns = (
        "row_id",
        "delay_label",
        *proxy_features.values(),
        f"'{recipe.name}' AS model_name",
    )
    output.write(
        VALIDATION_SCORES,
        validation_df.selectExpr(*output_columns, "prob_day_ahead", "prob_same_day"),
    )
    scores = output.read(VALIDATION_SCORES).selectExpr(
        "delay_label AS label",
        "stack(2, 'day_ahead', prob_day_ahead, 'same_day', prob_same_day) AS (knowledge, score)",
    )
    metrics = evaluation.evaluate(scores, ["knowledge"])
    output.write(
        METRICS, metrics.select("knowledge", "pr_auc", "roc_auc", "brier"), "json"
    )
    output.publish()
    return output.read(VALIDATION_SCORES)
