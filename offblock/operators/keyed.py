"""Joins and aggregations by key that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct


def attach(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup that has one row per key, preserving each input row exactly once.

    There is no broadcast hint: Spark broadcasts the lookup while its size is below the
    session's threshold, and otherwise shuffles and splits skewed partitions.
    """
    # Spark splits skewed partitions only if both sides come directly from a shuffle, but would
    # reuse the partitioning of a lookup that was just grouped by the join keys. Wrapping one
    # key in a no-op expression forces it to shuffle the lookup again.
    first_key = keys[0]
    reshuffled_df = lookup.withColumn(
        first_key, expr(f"coalesce({first_key}, {first_key})")
    )
    return rows.join(reshuffled_df, list(keys), "left")


def left_join_fill_zero(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with :func:`attach`, then fill nulls in the lookup's non-key columns with 0."""
    return attach(rows, lookup, keys).fillna(
        0, [c for c in lookup.columns if c not in keys]
    )


def count_by(rows: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count the rows per key into ``output_col``."""
    return rows.groupBy(*keys).agg(count("*").alias(output_col))


def sum_by(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every other column."""
    sums = [expr(f"sum({name}) AS {name}") for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums)


def last_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by ``order``.

    Partial aggregation removes duplicates before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    last_df = rows.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("last"))
    return last_df.select(
        *[name if name in keys else f"last.{name}" for name in rows.columns]
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
