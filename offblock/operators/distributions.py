"""Feature distribution statistics: imputation values, scales, and drift between splits.

Exact statistics are computed from value counts per feature. Spark's built-in ``median``
collects all distinct values of a feature in one task, which does not scale to continuous features.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, least, lit, rint, sqrt, when

from offblock.functions.numeric import EPSILON, histogram_median, or_zero
from offblock.operators.keyed import count_by
from offblock.operators.ordered import add_running_totals, compute_slice_bounds
from offblock.operators.sketches import estimate_quantiles
from offblock.runtime import checkpoint_rows
from offblock.settings import TRAIN, VALIDATION


def _values(rows: DataFrame, features: Sequence[str], *kept: str) -> DataFrame:
    """Unpivot features into ``position`` and ``value`` rows, retaining the ``kept`` columns."""
    casts_sql = ", ".join(f"double({name})" for name in features)
    return rows.selectExpr(
        *kept, f"posexplode(array({casts_sql})) AS (position, value)"
    )


def _join_feature_names(stats: DataFrame, features: Sequence[str]) -> DataFrame:
    """Join feature names on ``position``. Features missing from ``stats`` get a row of nulls."""
    values_sql = ", ".join(
        f"({position}, '{name}')" for position, name in enumerate(features)
    )
    names = stats.sparkSession.sql(f"VALUES {values_sql} AS names(position, feature)")
    return names.join(stats, "position", "left")


def _cumulate_by_value(counts: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    non_null = counts.filter("value IS NOT NULL")
    return add_running_totals(
        non_null,
        ["position"],
        "value",
        sum_cols,
        compute_slice_bounds(non_null, "value"),
    )


def value_counts(rows: DataFrame, features: Sequence[str], *by: str) -> DataFrame:
    """Count rows as ``n`` per feature ``position`` and ``value``; additive across tables."""
    return count_by(_values(rows, features, *by), [*by, "position", "value"], "n")


def compute_scaling_stats(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's null count, exact median, and mean and scale after median imputation.

    ``scale`` is the population standard deviation, or 1 for a constant feature. The median,
    mean and scale are null for a feature with no non-null values.
    """
    return scaling_stats_from_counts(
        checkpoint_rows(value_counts(rows, features)), features
    )


def scaling_stats_from_counts(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """Like :func:`compute_scaling_stats`, but from precomputed :func:`value_counts`.

    ``counts`` is scanned several times.
    """
    non_null_stats = (
        _cumulate_by_value(counts.withColumn("sum", expr("value * n")), ["n", "sum"])
        .groupBy("position")
        .agg(
            histogram_median("value", "n", "n_running", "n_total").alias("fill_value"),
            expr("double(sum(n)) AS n_present"),
            expr("max(sum_total / n_total) AS present_mean"),
            expr(
                "sum(n * pow(value - sum_total / n_total, 2)) / sum(n) AS present_variance"
            ),
        )
    )
    null_counts = counts.filter("value IS NULL").selectExpr(
        "position", "n AS n_missing"
    )
    stats = _join_feature_names(non_null_stats, features).join(
        null_counts, "position", "left"
    )

    # The imputed distribution is a mixture of the non-null values and a point mass at the median.
    n_missing = or_zero("n_missing")
    null_fraction = n_missing / (n_missing + col("n_present"))
    offset = col("fill_value") - col("present_mean")
    stddev = sqrt(
        (1 - null_fraction) * (col("present_variance") + null_fraction * offset**2)
    )
    return stats.select(
        "feature",
        n_missing.alias("n_missing"),
        "fill_value",
        (col("present_mean") + null_fraction * offset).alias("mean"),
        when(stddev < EPSILON, 1.0).otherwise(stddev).alias("scale"),
    )


def bin_thresholds(
    rows: DataFrame, features: Sequence[str], n_rows: int, n_bins: int
) -> list[list[float]]:
    """Return ascending thresholds per feature for up to ``n_bins`` roughly equal-frequency bins.

    Each threshold is the midpoint of two observed values. If there are enough bins, each distinct
    value gets its own. Counts are capped so that one frequent value cannot use up several bins.
    """
    return bin_thresholds_of_counts(
        value_counts(rows, features), features, n_rows, n_bins
    )


def bin_thresholds_of_counts(
    counts: DataFrame, features: Sequence[str], n_rows: int, n_bins: int
) -> list[list[float]]:
    """Like :func:`bin_thresholds`, but from precomputed :func:`value_counts`."""
    counts = checkpoint_rows(counts).withColumns(
        {"n": least("n", lit(n_rows // n_bins + 1)), "rank": lit(1)}
    )
    bin_sql = f"""if(rank_total <= {n_bins}, rank_running,
        (2 * n_running - n) * {n_bins} DIV (2 * n_total)) AS bin"""
    bins = (
        _cumulate_by_value(counts, ["n", "rank"])
        .groupBy("position", expr(bin_sql))
        .agg(F.min("value").alias("lowest"), F.max("value").alias("highest"))
    )
    thresholds = [[] for _ in features]
    for lower, upper in pairwise(sorted(bins.collect())):
        if lower.position == upper.position:
            thresholds[lower.position].append((lower.highest + upper.lowest) / 2)
    return thresholds


def approx_medians(
    rows: DataFrame, features: Sequence[str], accuracy: int = 5_000
) -> DataFrame:
    """Estimate each feature's median in one scan, with relative rank error <= ``1 / accuracy``."""
    values = _values(rows, features)
    quantiles = estimate_quantiles(values, ["position"], col("value"), [0.5], accuracy)
    return _join_feature_names(quantiles, features).select(
        "feature",
        or_zero("n_values").alias("n_values"),
        get("quantiles", 0).alias("fill_value"),
    )


def drift_between_splits(
    rows: DataFrame, features: Sequence[str], decimals: int = 6
) -> DataFrame:
    """Compute each feature's mean per split and the Kolmogorov-Smirnov distance between splits.

    Values are rounded for the distance so that floating-point noise does not break ties.
    """
    splits = {"train": TRAIN, "val": VALIDATION}
    agg_exprs: list[Column] = []
    for name, split in splits.items():
        value = f"if(split = '{split}', exact, NULL)"
        agg_exprs += [
            expr(f"count({value}) AS n_{name}"),
            expr(f"sum({value}) AS {name}_sum"),
        ]
    counts = checkpoint_rows(
        _values(rows, features, "split")
        .withColumnRenamed("value", "exact")
        .groupBy(
            "position",
            (rint(col("exact") * 10**decimals) / 10**decimals).alias("value"),
        )
        .agg(*agg_exprs)
    )
    cdf_diff = "try_divide(n_train_running, n_train_total) - try_divide(n_val_running, n_val_total)"
    stats = (
        _cumulate_by_value(counts, ["n_train", "n_val"])
        .groupBy("position")
        .agg(
            *[expr(f"sum(n_{name}) AS n_{name}") for name in splits],
            *[
                expr(f"try_divide(sum({n}_sum), sum(n_{n})) AS {n}_mean")
                for n in splits
            ],
            expr(f"max(abs({cdf_diff})) AS ks_distance"),
        )
    )
    return (
        _join_feature_names(stats, features)
        .drop("position")
        .fillna(0, ["n_train", "n_val"])
    )
