"""Generalised suffix array and longest common prefix (LCP) construction on DataFrames.

Suffixes are ranked by prefix doubling (Manber and Myers, 1993). Only irreducible LCP values,
which cannot be derived from the previous suffix, are computed directly (Kärkkäinen, Manzini and
Puglisi, 2009). This bounds symbol comparisons by O(n log n), even for highly repetitive input.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    greatest,
    lead,
    lit,
    struct,
)

from offblock.llm.frames import with_row_number, with_sort_index
from offblock.operators.keyed import attach, union_all
from offblock.runtime import materialize_as_table

# Rank prefixes of this length directly to skip the first doubling rounds.
_INITIAL_PREFIX_LENGTH = 8


def _rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Return one row per suffix, with the ``ranks`` of its first 8, 16, 32, ... symbols as sort key.

    A suffix is unresolved (``is_open``) and gets another rank while it ties with another suffix
    and may have more symbols. A sequence leaves the loop once all its suffixes are resolved, so
    one long repeat does not force extra rounds over the whole corpus. Only distinct prefixes are
    sorted, so a frequent prefix contributes a single row to each sort.
    """
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    sequence_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    suffix_sql = f"""struct(
        i AS offset, size(symbols) - i AS length, symbol, get(symbols, i - 1) AS symbol_before,
        slice(symbols, i + 1, {_INITIAL_PREFIX_LENGTH}) AS prefix, cast(array() AS array<long>) AS ranks)"""
    explode_sql = f"inline(transform(symbols, (symbol, i) -> {suffix_sql}))"
    suffixes = sequences.selectExpr("sequence", explode_sql, "true AS is_open")
    output_columns = "sequence", "offset", "length", "symbol", "symbol_before", "ranks"
    updated_ranks = expr("if(is_open, array_append(ranks, rank), ranks)")
    resolved_dfs = []
    prefix_length = _INITIAL_PREFIX_LENGTH
    n_ties = 0
    while True:
        prefixes = suffixes.groupBy("prefix").agg(
            bool_or("is_open").alias("was_tied"),
            expr(f"count_if(length >= {prefix_length}) > 1 AS is_tied"),
        )
        prefix_ranks = with_sort_index(prefixes, ["prefix"], "rank")
        suffixes = attach(suffixes, prefix_ranks, ["prefix"]).withColumn(
            "ranks", updated_ranks
        )
        prev_n_ties = n_ties
        n_subgroups, n_ties = prefix_ranks.agg(
            count_if("was_tied"), count_if("is_tied")
        ).first()
        # If a doubling round breaks no ties, no later round will.
        if n_ties == 0 or n_subgroups == prev_n_ties:
            return union_all(
                df.select(*output_columns) for df in [*resolved_dfs, suffixes]
            )
        rank_pair = struct(
            "rank", lead("rank", prefix_length).over(offset_window)
        ).alias("prefix")
        has_ties = bool_or("is_tied").over(sequence_window).alias("stays")
        doubled = materialize_as_table(
            suffixes.select(
                *output_columns, rank_pair, has_ties, col("is_tied").alias("is_open")
            )
        )
        resolved_dfs.append(doubled.filter("NOT stays"))
        suffixes, prefix_length = doubled.filter("stays"), 2 * prefix_length


def _with_prefix(pairs: DataFrame, sequences: DataFrame, side: str) -> DataFrame:
    """Add ``<side>_prefix``: that side's suffix, truncated to ``bound`` symbols if non-null."""
    joined = pairs.join(sequences, col(f"{side}.sequence") == col("sequence"))
    prefix = expr(
        f"slice(symbols, {side}.offset + 1, int(least(bound, size(symbols))))"
    )
    return joined.select(*pairs.columns, prefix.alias(f"{side}_prefix"))


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Build the suffix array from rows with a unique ``sequence`` id and a ``symbols`` array.

    Returns one row per suffix with ``sequence``, ``offset``, its ``position`` in sorted order, and
    ``lcp``, the length of its longest common prefix with the suffix at the previous position. A
    suffix sorts before longer suffixes that start with it, and ties are broken by sequence.
    Symbols must be non-null and of an orderable type. ``sequences`` is scanned several times.
    """
    sequences = sequences.select("sequence", "symbols")
    # A scalar leading sort key lets most comparisons skip the arrays.
    sort_keys = [col("ranks")[0], "ranks", "sequence", "offset"]
    suffixes = with_row_number(_rank_suffixes(sequences), sort_keys, "position")
    suffix_struct = struct("sequence", "offset", "symbol", "symbol_before", "ranks")
    predecessors = suffixes.select(
        (col("position") + 1).alias("position"), suffix_struct.alias("above")
    )

    # The first doubling round in which two suffixes' ranks differ gives an upper bound on their LCP.
    n_equal_ranks = "size(filter(zip_with(own.ranks, above.ranks, (a, b) -> a = b), equal -> equal))"
    lcp_bound = f"shiftleft({_INITIAL_PREFIX_LENGTH}L, nullif({n_equal_ranks}, size(own.ranks)))"
    pairs = (
        suffixes.select("position", suffix_struct.alias("own"))
        .join(predecessors, "position")
        .filter("own.symbol = above.symbol")
        .filter("(own.symbol_before = above.symbol_before) IS NOT TRUE")
        .withColumn("bound", expr(lcp_bound))
    )
    symbol_matches = "zip_with(own_prefix, above_prefix, (a, b) -> a <=> b)"
    match_length = f"array_position(array_append({symbol_matches}, false), false) - 1"
    irreducible = _with_prefix(
        _with_prefix(pairs, sequences, "above"), sequences, "own"
    )
    irreducible = irreducible.selectExpr(
        "position", f"own.offset + {match_length} AS shared_until"
    )

    # offset + lcp is non-decreasing within a sequence, so a running max fills in the other values.
    offset_window = Window.partitionBy("sequence").orderBy("offset")
    lcp = greatest(F.max("shared_until").over(offset_window) - col("offset"), lit(0))
    joined = suffixes.select("sequence", "offset", "position").join(
        irreducible, "position", "left"
    )
    return joined.select("sequence", "offset", "position", lcp.alias("lcp"))
