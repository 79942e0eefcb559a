"""Running totals and as-of joins over groups that are too large for one task.

A window function sorts each group in a single task. Both operators here instead split the
sort key into ranges (*slices*), aggregate each slice to one row, accumulate those few rows
across slices, and prepend the result to each slice as a *seed* row. Windows over the full
data are then partitioned by slice.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    expr,
    floor,
    lit,
    struct,
)

from offblock.operators.keyed import attach, union_all
from offblock.operators.sketches import estimate_quantiles

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000


def compute_slice_bounds(df: DataFrame, column: str) -> list[float]:
    """Estimate bounds that split a column into slices of similar row count. Runs one scan.

    The bounds only affect load balancing; any bounds give the same results.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(_SLICES_PER_PARTITION * n_partitions, _MAX_SLICES)
    probabilities = [step / n_slices for step in range(1, n_slices)]
    [estimate] = estimate_quantiles(
        df, [], col(column), probabilities, 2 * n_slices
    ).collect()
    return sorted({value for value in estimate.quantiles or [] if math.isfinite(value)})


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value_cols: Sequence[str],
    bounds: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add ``<column>_running`` and ``<column>_total`` per group for each of ``value_cols``.

    ``order`` is a numeric column without nulls that is unique within a group, and ``bounds``
    come from :func:`compute_slice_bounds`. A running total includes the current row.
    """
    splits = [-math.inf, *(bounds or [0.0]), math.inf]
    sliced_df = Bucketizer(splits=splits, inputCol=order, outputCol="slice").transform(
        df
    )
    sliced_df = sliced_df.withColumn("slice", expr("int(slice)"))
    sort_nulls_first = desc_nulls_first if descending else asc_nulls_first

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(sort_nulls_first("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    seeds = (
        sliced_df.groupBy(*by, "slice")
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *by,
            "slice",
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ],
            *[F.sum(name).over(preceding_window).alias(name) for name in value_cols],
        )
    )

    running_window = (
        Window.partitionBy(*by, "slice")
        .orderBy(sort_nulls_first(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = {
        f"{name}_running": F.sum(name).over(running_window) for name in value_cols
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in value_cols
    }
    return (
        union_all([seeds, sliced_df])
        .withColumns(running | totals)
        .filter(f"{order} IS NOT NULL")
    )


def asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    slice_length: int = 65_536,
) -> DataFrame:
    """Join each row to the latest strictly earlier event for its key, as struct ``output_col``.

    ``time_col`` is an integer column on both sides. Ties between simultaneous events go to the
    one whose other columns sort last. Rows and events are deduplicated by key and time before
    any window runs, so no slice exceeds ``slice_length`` rows, however old the match is.
    """
    join_keys = [*keys, time_col]
    payload_cols = [column for column in events.columns if column not in join_keys]
    timeline = (
        union_all(
            [
                events.select(
                    *join_keys, struct(time_col, *payload_cols).alias(output_col)
                ),
                df.select(*join_keys, lit(True).alias("is_asked")),
            ]
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max("is_asked").alias("is_asked"), F.max(output_col).alias(output_col))
        .withColumn("slice", floor(col(time_col) / slice_length))
    )

    def latest_before(partition_cols: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(asc_nulls_first(order))
        return F.max(output_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    seeds = (
        timeline.groupBy(*keys, "slice")
        .agg(F.max("is_asked").alias("is_needed"), F.max(output_col).alias(output_col))
        .withColumn(output_col, latest_before(keys, "slice"))
        .filter("is_needed")
    )
    matches = union_all([timeline, seeds]).withColumn(
        output_col, latest_before([*keys, "slice"], time_col)
    )
    return attach(
        df, matches.filter("is_asked").select(*join_keys, output_col), join_keys
    )
