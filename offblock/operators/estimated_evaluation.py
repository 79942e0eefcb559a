"""Approximate metrics from score histograms, for datasets too large to shuffle by distinct score.

Each estimate takes two scans, one to sketch the bin edges and one to count rows per bin, and
shuffles only a bounded number of rows per group and task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
)

from offblock.functions.numeric import or_zero
from offblock.operators.evaluation import class_counts
from offblock.operators.keyed import attach
from offblock.operators.sketches import estimate_quantiles
from offblock.runtime import checkpoint_rows

_SKETCH_ACCURACY = 10_000

# Edge tables with up to this many values (32 MB) are broadcast; larger ones use a shuffle join.
_MAX_BROADCAST_EDGES = 4_000_000


def _bin_edges(
    scored: DataFrame, by: Sequence[str], values: Column, n_bins: int
) -> DataFrame:
    """Estimate the upper ``edges`` of ``n_bins`` quantile bins per group. The last edge is 1."""
    probabilities = [i / n_bins for i in range(1, n_bins)]
    quantiles = estimate_quantiles(scored, by, values, probabilities, _SKETCH_ACCURACY)
    edges = array_append(coalesce("quantiles", array_repeat(lit(1.0), n_bins - 1)), 1.0)
    # Sketch results depend on merge order, so checkpoint to prevent recomputation.
    return checkpoint_rows(quantiles.select(*by, edges.alias("edges")))


def _add_bin(
    scored: DataFrame, by: Sequence[str], edges: DataFrame, n_bins: int
) -> DataFrame:
    """Add ``bin``, the index of the first upper edge >= the score, using binary search."""
    if edges.count() * n_bins <= _MAX_BROADCAST_EDGES:
        edges = broadcast(edges)
    binned = attach(scored, edges, by).withColumn("bin", lit(0))
    for bit in reversed(range((n_bins - 1).bit_length())):
        step = 1 << bit
        exceeds_edge = f"get(edges, bin + {step - 1}) < score"
        binned = binned.withColumn("bin", expr(f"bin + if({exceeds_edge}, {step}, 0)"))
    return binned


def approx_ranking_metrics(
    scored: DataFrame, by: Sequence[str], n_bins: int = 2048
) -> DataFrame:
    """Estimate average precision, ROC AUC and a near-optimal F1 threshold per group.

    Edges are quantiles of the delayed flights' scores. Scores equal to an edge are counted
    separately from those below it, so ties are exact. Ordering is only lost between adjacent
    edges, which enclose a fraction e <= 1 / n_bins + 0.0002 of the delayed flights. This bounds
    the error at e / 2 for ROC AUC, 2e for F1 and about 4e for average precision: under
    0.003 with the default bins, regardless of the score distribution.
    """
    edges = _bin_edges(scored, by, expr("if(label = 1, score, NULL)"), n_bins)
    histogram = (
        _add_bin(scored, by, edges, n_bins)
        .groupBy(*by, "bin", expr("score = get(edges, bin)"))
        .agg(
            *class_counts(),
            F.min("score").alias("lowest"),
            F.max("score").alias("highest"),
        )
    )
    group_window = Window.partitionBy(*by)
    score_desc_window = group_window.orderBy(desc("lowest"))
    cumulative = histogram.withColumns(
        {
            "tp": F.sum("pos").over(score_desc_window),
            "fp": F.sum("neg").over(score_desc_window),
            "n_pos": F.sum("pos").over(group_window),
        }
    )
    # In a bin with mixed scores, assume the average delayed flight ranks above half the other rows.
    mid_tp = "(tp - (pos - 1) / 2)"
    mid_precision = f"{mid_tp} / ({mid_tp} + fp - neg / 2)"
    precision = f"if(lowest = highest, tp / (tp + fp), {mid_precision})"
    return cumulative.groupBy(*by).agg(
        expr("sum(pos + neg) AS n_rows"),
        expr("sum(pos) AS n_delayed"),
        expr(f"try_divide(sum(pos * {precision}), sum(pos)) AS pr_auc"),
        expr(
            "try_divide(sum(neg * (tp - pos / 2)), double(sum(pos)) * sum(neg)) AS roc_auc"
        ),
        expr(
            "max_by(lowest, struct(2 * tp / (tp + fp + n_pos), -lowest)) AS threshold"
        ),
    )


def approx_calibration(
    scored: DataFrame, by: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed delay rates per quantile bin, including empty bins.

    Only the bin edges are approximate; the statistics within each bin are exact.
    """
    edges = _bin_edges(scored, by, col("score"), n_bins)
    bin_stats = (
        _add_bin(scored, by, edges, n_bins)
        .groupBy(*by, "bin")
        .agg(
            count("*").alias("n_rows"),
            avg("score").alias("mean_score"),
            avg("label").alias("delayed_rate"),
        )
    )
    bins = edges.select(*by, posexplode("edges").alias("bin", "upper_edge"))
    return bins.join(bin_stats, [*by, "bin"], "left").select(
        *by,
        col("bin").cast("long"),
        "upper_edge",
        or_zero("n_rows").alias("n_rows"),
        "mean_score",
        "delayed_rate",
    )
