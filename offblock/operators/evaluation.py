"""Exact curves and metrics of scored flights, for any number of models at once.

Everything follows from the *threshold table*: one row per group and distinct score, with the
delayed (``pos``) and punctual (``neg``) flights at that score, those at or above it (``tp``,
``fp``), and the group's totals (``n_pos``, ``n_neg``). A flight is flagged if its score is at
least the threshold, so equal scores are never separated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from offblock.functions.numeric import or_zero
from offblock.operators.ordered import add_running_totals, compute_slice_bounds
from offblock.settings import ALERT_THRESHOLD

# Ties between models go to the simpler one.
MODEL_PREFERENCE = ("logistic", "forest", "boosted")

# The precision that each cautious alert strategy has to reach.
PRECISION_FLOORS = {"precision_70": 0.7, "precision_60": 0.6}

# Money per alert: the cost of a delay that acting avoids, of acting, and of a false alarm.
AVOIDED_COST = 2000
ACTION_COST = 500
FALSE_ALARM_COST = 200

# The name in the metric summary of each figure of each strategy.
SUMMARY_NAMES = {
    "default": {
        "threshold": "threshold_05",
        "f1": "f1_05",
        "precision": "p_05",
        "recall": "r_05",
    },
    "best_f1": {
        "threshold": "opt_threshold_f1",
        "precision": "opt_p",
        "recall": "opt_r",
        "f1": "opt_f1",
    },
    "precision_70": {
        "threshold": "p07_threshold",
        "precision": "p07_p",
        "recall": "p07_r",
        "f1": "p07_f1",
    },
    "precision_60": {
        "threshold": "p06_threshold",
        "precision": "p06_p",
        "recall": "p06_r",
        "f1": "p06_f1",
    },
}

_TIE_TOLERANCE = 1e-12


def filter_valid_scores(scored: DataFrame, outcome: str = "was_delayed") -> DataFrame:
    """The rows whose ``score`` is a probability and whose outcome, now ``label``, is 0 or 1."""
    valid = scored.filter(f"{outcome} IN (0, 1) AND score >= 0 AND score <= 1")
    return valid.withColumnRenamed(outcome, "label")


def class_counts() -> list[Column]:
    """Aggregates: the delayed (``pos``) and the punctual (``neg``) flights."""
    return [expr("sum(label) AS pos"), expr("sum(1 - label) AS neg")]


def threshold_table(
    scored: DataFrame, by: Sequence[str], bounds: Sequence[float] | None = None
) -> DataFrame:
    """The threshold table of rows with a ``label`` and a ``score``.

    Known ``bounds`` that cut the scores into slices save the scan that estimates them.
    """
    counts = scored.groupBy(*by, "score").agg(*class_counts())
    bounds = compute_slice_bounds(scored, "score") if bounds is None else bounds
    table = add_running_totals(
        counts, by, "score", ["pos", "neg"], bounds, descending=True
    )
    return table.withColumnsRenamed(
        {
            "pos_running": "tp",
            "neg_running": "fp",
            "pos_total": "n_pos",
            "neg_total": "n_neg",
        }
    )


def _build_curve(
    table: DataFrame, by: Sequence[str], axes: dict[str, tuple[str, float]]
) -> DataFrame:
    """A point per threshold; the highest one also brings the point where nothing is flagged."""
    point = ", ".join(f"{value} AS {name}" for name, (value, _) in axes.items())
    origin = ", ".join(
        f"double({value}) AS {name}" for name, (_, value) in axes.items()
    )
    point = f"struct(tp + fp AS n_flagged, score AS threshold, {point})"
    origin = f"struct(0L AS n_flagged, double(NULL) AS threshold, {origin})"
    points = f"if(tp + fp = pos + neg, array({origin}, {point}), array({point}))"
    return table.selectExpr(*by, f"inline({points})")


def precision_recall_curve(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """Precision and recall at every threshold, and the end point (precision 1, recall 0)."""
    axes = {"precision": ("tp / (tp + fp)", 1), "recall": ("try_divide(tp, n_pos)", 0)}
    return _build_curve(table, by, axes)


def roc_points(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """False and true positive rate at every threshold, starting from (0, 0)."""
    axes = {"fpr": ("try_divide(fp, n_neg)", 0), "tpr": ("try_divide(tp, n_pos)", 0)}
    return _build_curve(table, by, axes)


def _best_point(merit: str, qualifies: str = "true") -> Column:
    """Aggregate: the qualifying threshold of highest merit, and the lowest among equals."""
    point = f"struct(score AS threshold, tp, fp, {qualifies} AS meets_floor)"
    return expr(f"max_by({point}, struct({qualifies}, {merit}, -score))")


def _point_at(threshold: float) -> Column:
    """Aggregate: the flagged flights at a fixed threshold."""
    tp, fp = (f"sum(if(score >= {threshold}D, {name}, 0))" for name in ("pos", "neg"))
    return expr(f"struct({threshold}D AS threshold, {tp} AS tp, {fp} AS fp)")


def _with_rates(strategy: str) -> Column:
    tp = col(f"{strategy}.tp")
    flagged = expr(f"{strategy}.tp + {strategy}.fp")
    return struct(
        f"{strategy}.*",
        or_zero(try_divide(tp, flagged)).alias("precision"),
        or_zero(try_divide(tp, "n_pos")).alias("recall"),
        or_zero(try_divide(2 * tp, flagged + col("n_pos"))).alias("f1"),
    )


def model_metrics(table: DataFrame, by: Sequence[str]) -> DataFrame:
    """One row per group with the ranking metrics and a struct per alert strategy.

    ``pr_auc`` is average precision, a step sum with no interpolation. A strategy with a
    precision floor takes the best F1 among the thresholds that reach it, or among all if
    none does. Figures that a caller does not select are not computed.
    """
    f1 = "2 * tp / (tp + fp + n_pos)"
    metrics = table.groupBy(*by).agg(
        expr("sum(pos + neg) AS n_rows"),
        expr("sum(pos) AS n_pos"),
        expr("sum(pos) / sum(pos + neg) AS base_rate"),
        expr("try_divide(sum(pos * (tp / (tp + fp))), sum(pos)) AS pr_auc"),
        expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
        ),
        expr(
            "sum(pos * pow(1 - score, 2) + neg * pow(score, 2)) / sum(pos + neg) AS brier"
        ),
        _point_at(ALERT_THRESHOLD).alias("default"),
        _best_point(f1).alias("best_f1"),
        *[
            _best_point(f1, qualifies=f"tp / (tp + fp) >= {floor}D").alias(strategy)
            for strategy, floor in PRECISION_FLOORS.items()
        ],
    )
    return metrics.withColumns(
        {"lift": try_divide("pr_auc", "base_rate")}
        | {strategy: _with_rates(strategy) for strategy in SUMMARY_NAMES}
    )


def evaluate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """:func:`model_metrics` straight from rows with a ``label`` and a ``score``."""
    return model_metrics(threshold_table(scored, by), by)


def summary_columns() -> list[str]:
    """The 19 figures by which models are compared, as expressions over :func:`model_metrics`."""
    at_thresholds = [
        f"`{strategy}`.{figure} AS {name}"
        for strategy, names in SUMMARY_NAMES.items()
        for figure, name in names.items()
    ]
    return ["pr_auc", "roc_auc", "brier", *at_thresholds]


def get_alert_strategies(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """A row per group and alert strategy. Only those with a floor have ``meets_floor``."""

    def row(strategy: str) -> Column:
        point = col(strategy)
        meets_floor = (
            point["meets_floor"] if strategy in PRECISION_FLOORS else lit(None)
        )
        return struct(
            lit(strategy).alias("strategy"),
            *[
                point[name].alias(name)
                for name in ("threshold", "precision", "recall", "f1")
            ],
            meets_floor.cast("boolean").alias("meets_floor"),
        )

    return metrics.select(*by, inline(array(*map(row, SUMMARY_NAMES))))


def compute_confusion_counts(metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Hits, false alarms, misses and correct silences at each group's best-F1 threshold."""
    return metrics.selectExpr(
        *by,
        "best_f1.threshold",
        "best_f1.tp",
        "best_f1.fp",
        "n_pos - best_f1.tp AS fn",
        "n_rows - n_pos - best_f1.fp AS tn",
    )


def find_max_value_threshold(
    table: DataFrame,
    by: Sequence[str],
    hit_value: int = AVOIDED_COST - ACTION_COST,
    false_alarm_cost: int = FALSE_ALARM_COST,
) -> DataFrame:
    """The threshold at which alerts are worth the most money, and the default one's worth."""

    def worth(point: str = "") -> str:
        return f"{hit_value} * {point}tp - {false_alarm_cost} * {point}fp"

    points = table.groupBy(*by).agg(
        _best_point(worth()).alias("best"), _point_at(ALERT_THRESHOLD).alias("usual")
    )
    return points.selectExpr(
        *by,
        "best.threshold",
        "best.tp",
        "best.fp",
        f"{worth('best.')} AS net_value",
        f"{worth('usual.')} AS default_net_value",
    )


def calibration(table: DataFrame, by: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Predicted against observed delay rate in quantile bins; empty bins are left out.

    Edge k is interpolated at position k * (n - 1) / n_bins of the sorted scores, and a score
    on an edge belongs to the lower bin. An edge is below a score exactly if its position is
    below the score's first one, so whole numbers decide and no edge has to be computed.
    """
    n_lower = "(n_pos + n_neg - tp - fp)"
    edges_below = (
        f"if({n_lower} = 0, 0, ({n_bins} * {n_lower} - 1) DIV (n_pos + n_neg - 1))"
    )
    return table.groupBy(*by, expr(f"{edges_below} AS bin")).agg(
        expr("sum(pos + neg) AS n_rows"),
        expr("sum(score * (pos + neg)) / sum(pos + neg) AS mean_score"),
        expr("sum(pos) / sum(pos + neg) AS delayed_rate"),
    )


def flag_best_candidate(
    candidates: DataFrame,
    name: str,
    within: Sequence[str],
    preference: Sequence[str] = (),
    tolerance: float = 0.0,
) -> DataFrame:
    """Add ``is_best``, true for the one candidate per group with the highest ``pr_auc``.

    Takes one row per model, configuration or the like. ``within`` names what makes them
    comparable, such as their run or the size of their test set. Values within ``tolerance``
    of the highest tie with it; ties go by ``preference``, then by the ``name`` column.
    """
    group = Window.partitionBy(*within)
    is_top = col("pr_auc") >= F.max("pr_auc").over(group) - tolerance
    order = [desc("is_top"), *[col(name) != choice for choice in preference], col(name)]
    is_first = row_number().over(group.orderBy(*order)) == 1
    return (
        candidates.withColumn("is_top", is_top)
        .withColumn("is_best", is_first)
        .drop("is_top")
    )


def flag_best_model_per_run(metrics: DataFrame) -> DataFrame:
    """Add ``is_best`` to the metrics of each run's models."""
    return flag_best_candidate(
        metrics, "model_name", ["run_name"], MODEL_PREFERENCE, _TIE_TOLERANCE
    )


def get_best_model_per_run(metrics: DataFrame) -> DataFrame:
    """The metrics of each run's best model, with the run's ``n_models``."""
    counted = metrics.withColumn(
        "n_models", count("*").over(Window.partitionBy("run_name"))
    )
    return flag_best_model_per_run(counted).filter("is_best")


def compare_to_first_run(metrics: DataFrame) -> DataFrame:
    """How each later run's best model differs from that of the first run, metric by metric."""
    values = get_best_model_per_run(metrics).selectExpr(
        "run_name",
        "model_name",
        """stack(3, 'pr_auc', pr_auc, 'opt_p', best_f1.precision, 'opt_r', best_f1.recall)
            AS (metric, run_value)""",
    )
    by_run = Window.partitionBy("metric").orderBy("run_name")
    first = F.first(struct("run_name", "model_name", "run_value")).over(by_run)
    return (
        values.withColumn("baseline", first)
        .filter("run_name <> baseline.run_name")
        .selectExpr(
            "run_name",
            "metric",
            "model_name",
            "baseline.run_name AS baseline_run",
            "baseline.model_name AS baseline_model",
            "baseline.run_value AS baseline_value",
            "run_value",
            "run_value - baseline.run_value AS delta",
        )
    )
