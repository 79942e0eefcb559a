"""Actual outcomes of planned flights, and alert performance measured against them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, trunc, when

from offblock.operators.evaluation import ACTION_COST, FALSE_ALARM_COST
from offblock.operators.history import SCHEDULED_FLIGHT_KEY
from offblock.operators.keyed import attach, last_by, union_all
from offblock.operators.records import is_delayed

FLIGHT_KEY = (*SCHEDULED_FLIGHT_KEY, "flight_date")


def add_outcomes(
    planned_flights: DataFrame,
    departures: DataFrame,
    cancellations: DataFrame,
    diversions: DataFrame,
) -> DataFrame:
    """Add each flight's ``outcome``, and the id and delay of its last ingested departure record.

    The records are deduplicated to one row per flight first, so the join cannot fan out.
    """
    order_cols = [
        name for name in ("loaded_at", "row_id") if name in departures.columns
    ]
    events = union_all(
        [
            departures.select(
                *FLIGHT_KEY, struct(*order_cols, "departure_delay_min").alias("left")
            ),
            cancellations.select(*FLIGHT_KEY, lit("cancelled").alias("disruption")),
            diversions.select(*FLIGHT_KEY, lit("diverted").alias("disruption")),
        ]
    )
    actuals = events.groupBy(*FLIGHT_KEY).agg(
        F.max("left").alias("left"), F.min("disruption").alias("disruption")
    )
    is_late = is_delayed("left.departure_delay_min")
    delay_status = (
        when(is_late, "delayed").when(~is_late, "on_time").otherwise("unknown")
    )
    outcome_exprs = {
        "departure_row_id": col("left.row_id"),
        "departure_delay_min": col("left.departure_delay_min"),
        "outcome": coalesce("disruption", delay_status),
    }
    return (
        attach(planned_flights, actuals, FLIGHT_KEY)
        .withColumns(outcome_exprs)
        .drop("left", "disruption")
    )


def get_latest_request_per_flight(predictions: DataFrame) -> DataFrame:
    """Return the error-free request with the highest ``request_id`` for each flight."""
    return last_by(predictions.filter("error IS NULL"), FLIGHT_KEY, ["request_id"])


def build_scorecard(outcomes: DataFrame) -> DataFrame:
    """Compute outcome counts, TPR, FPR and cost per true positive by airport, month and model."""
    month = trunc("flight_date", "month").alias("month_start")
    counts = outcomes.groupBy("airport", month, "model_name").agg(
        count("*").alias("n_flights"),
        expr("count_if(outcome = 'delayed') AS n_delayed"),
        expr("count_if(outcome = 'on_time') AS n_on_time"),
        expr("count_if(outcome IN ('cancelled', 'diverted')) AS n_disrupted"),
        expr("count_if(outcome = 'unknown') AS n_unknown"),
        expr("count_if(outcome = 'delayed' AND label = 1) AS tp"),
        expr("count_if(outcome = 'on_time' AND label = 1) AS fp"),
    )
    return counts.selectExpr(
        "*",
        "try_divide(tp, n_delayed) AS tpr",
        "try_divide(fp, n_on_time) AS fpr",
        f"try_divide({ACTION_COST} * tp + {FALSE_ALARM_COST} * fp, tp) AS cost_per_prevented",
    )
