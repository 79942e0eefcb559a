"""Two-stage sketch aggregation, so that no single task merges the sketches of all partitions."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile,
    percentile_approx,
    posexplode_outer,
    spark_partition_id,
    split,
)

_NUM_MERGE_BUCKETS = 64


def group_by_merge_bucket(df: DataFrame, *group_cols: Column | str) -> GroupedData:
    """Group by the given columns and a partition ID bucket, for the first merge stage."""
    return df.withColumn("branch", spark_partition_id() % _NUM_MERGE_BUCKETS).groupBy(
        *group_cols, "branch"
    )


def _double_array_literal(values: Iterable[float]) -> Column:
    # Spark plans a single string literal much faster than thousands of numeric literals.
    return split(lit(",".join(map(repr, values))), ",").cast("array<double>")


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    values: Column,
    levels: Sequence[float],
    accuracy: int,
) -> DataFrame:
    """Return ``n_values`` and ``quantiles`` per group, with rank error within ``1 / accuracy``.

    Each merge bucket is reduced to evenly spaced quantiles, each representing an equal share
    of its values.
    """
    quantile_grid = _double_array_literal(
        (step + 0.5) / accuracy for step in range(accuracy)
    )
    partial_sketches = group_by_merge_bucket(df, *group_cols).agg(
        count(values).alias("n"),
        percentile_approx(values, quantile_grid, 2 * accuracy).alias("points"),
    )
    weighted_points = partial_sketches.select(
        *group_cols, "n", posexplode_outer("points").alias("step", "point")
    )
    return weighted_points.groupBy(*group_cols).agg(
        expr("sum(if(step = 0, n, 0)) AS n_values"),
        percentile("point", _double_array_literal(levels), col("n")).alias("quantiles"),
    )
