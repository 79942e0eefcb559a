"""Deduplicate repeated runs of lines using a suffix array over line ids.

Implemented entirely with DataFrame operations. A unique line cannot be part of a repeat, so the
corpus is split into *sequences* of consecutive lines that each occur more than once. Identical
sequences are indexed only once. The suffixes that start with a given run of lines form an
interval of the suffix array, and all but the earliest occurrence are duplicates of that run.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_remove,
    asc_nulls_first,
    btrim,
    col,
    collect_list,
    collect_set,
    count_if,
    dense_rank,
    expr,
    first,
    flatten,
    get,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from offblock.llm import frames
from offblock.llm.suffix_array import suffix_array
from offblock.operators.keyed import attach
from offblock.runtime import materialize_as_table

_BLANK_CHARS = " \t\r"
_SLICES_PER_PARTITION = 16


def _lines() -> Column:
    return split("text", "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_BLANK_CHARS))


def _line_ids(docs: DataFrame) -> DataFrame:
    """Return each non-blank line's ``doc``, ``number`` (ignoring blank lines), id and length."""
    non_blank_lines = array_remove(transform(_lines(), _trim_line), "")
    keyed = docs.select(frames.doc_key().alias("doc"), "text")
    lines = keyed.select("doc", posexplode(non_blank_lines).alias("number", "line"))
    line_id = frames.hash128("line").alias("line_id")
    return lines.select("doc", "number", line_id, length("line").alias("n_chars"))


def _build_line_sequences(docs: DataFrame) -> DataFrame:
    """Return each sequence's ``place``, hash, line ids (``symbols``) and lengths (``sizes``)."""
    doc_window = Window.partitionBy("doc").orderBy("number")
    lines = sort_array(collect_set(struct("number", "line_id", "n_chars")))
    return (
        frames.filter_duplicate_keys(materialize_as_table(_line_ids(docs)), ["line_id"])
        .withColumn("stretch", col("number") - dense_rank().over(doc_window))
        .groupBy("doc", "stretch")
        .agg(F.min("number").alias("number"), lines.alias("lines"))
        .select(
            struct("doc", "number").alias("place"),
            frames.hash128("lines.line_id").alias("sequence"),
            col("lines.line_id").alias("symbols"),
            col("lines.n_chars").alias("sizes"),
        )
    )


def _find_candidate_runs(
    distinct_sequences: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return ``sequence``, ``offset``, ``n_lines`` and ``place`` of runs that meet both minimums.

    For each starting line, emit the shortest qualifying run and the runs that would not qualify
    without that line. Any larger run is a union of these, and their total is at most twice the
    number of lines.
    """
    lookahead = f"slice(sizes, i + 1, {max(min_chars, 1)})"
    initial = "struct(0 AS n, 0L AS chars)"
    merge = (
        f"if(s.chars < {min_chars}, struct(s.n + 1 AS n, s.chars + size AS chars), s)"
    )
    finish = f"if(s.chars >= {min_chars}, greatest(s.n, {min_lines}), NULL)"
    min_run_length = (
        f"aggregate({lookahead}, {initial}, (s, size) -> {merge}, s -> {finish})"
    )
    length_bounds = "struct(i AS offset, n AS shortest, least(get(fewest, i + 1), n_all - i) AS longest)"
    # Compute the lengths before exploding, to avoid copying the array into every row.
    return (
        distinct_sequences.withColumn(
            "fewest", expr(f"transform(sizes, (own, i) -> {min_run_length})")
        )
        .withColumn("n_all", size("sizes"))
        .selectExpr(
            "sequence",
            "place",
            "n_all",
            f"inline(transform(fewest, (n, i) -> {length_bounds}))",
        )
        .filter("offset + shortest <= n_all")
        .selectExpr(
            "sequence",
            "offset",
            "explode(sequence(shortest, greatest(shortest, longest))) AS n_lines",
            "struct(place.doc AS doc, place.number + offset AS number) AS place",
        )
    )


def _with_lcp_intervals(runs: DataFrame) -> DataFrame:
    """Add ``interval``, the suffix array position of the first suffix starting with the same run.

    An interval starts where the longest common prefix (LCP) with the previous suffix is shorter
    than the run. The array is scanned in slices, and the last interval start is carried forward
    across slices.
    """
    n_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_position = runs.agg(F.max("position")).first()[0] or 0
    slice_size = max_position // (_SLICES_PER_PARTITION * n_partitions) + 1
    sliced = runs.selectExpr(
        "*",
        f"position DIV {slice_size} AS slice",
        "if(lcp < n_lines, position, NULL) AS opening",
    )
    prev_slices_window = (
        Window.partitionBy("n_lines")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_starts = (
        sliced.groupBy("n_lines", "slice")
        .agg(F.max("opening").alias("opening"))
        .withColumn("opening", F.max("opening").over(prev_slices_window))
    )
    slice_window = Window.partitionBy("n_lines", "slice").orderBy(
        asc_nulls_first("position")
    )
    return (
        sliced.unionByName(carried_starts, allowMissingColumns=True)
        .withColumn("interval", F.max("opening").over(slice_window))
        .filter("position IS NOT NULL")
        .select("interval", "n_lines", "place")
    )


def find_duplicate_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Return each ``doc``'s maximal duplicate runs as ``[first, after)`` over non-blank lines."""
    n_chars = "aggregate(sizes, 0L, (total, size) -> total + size)"
    meets_min_size = f"size(sizes) >= {min_lines} AND {n_chars} >= {min_chars}"
    sequences = materialize_as_table(_build_line_sequences(docs).filter(meets_min_size))
    content_aggs = [first(name).alias(name) for name in ("symbols", "sizes")]
    distinct_sequences = materialize_as_table(
        sequences.groupBy("sequence").agg(F.min("place").alias("place"), *content_aggs)
    )
    full_matches = attach(
        sequences.select("sequence", "place", size("sizes").alias("n_lines")),
        distinct_sequences.select("sequence", col("place").alias("earliest")),
        ["sequence"],
    )

    runs = _find_candidate_runs(distinct_sequences, min_lines, min_chars)
    runs = materialize_as_table(
        runs.join(suffix_array(distinct_sequences), ["sequence", "offset"])
    )
    partial_matches = frames.with_first_occurrence(
        materialize_as_table(_with_lcp_intervals(runs)),
        ["interval", "n_lines"],
        "place",
    )

    duplicates = (
        full_matches.drop("sequence")
        .unionByName(partial_matches.drop("interval"))
        .filter("place != earliest")
    )
    doc_window = Window.partitionBy("doc").orderBy("first", "after")
    prev_max_end = F.max("after").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.selectExpr(
            "place.doc", "place.number AS first", "place.number + n_lines AS after"
        )
        .withColumn("is_apart", col("first") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(doc_window))
        .groupBy("doc", "run")
        .agg(F.min("first").alias("first"), F.max("after").alias("after"))
        .drop("run")
    )


def _to_original_line_numbers(runs: Column) -> Column:
    """Map runs over non-blank lines to original line numbers, including trailing blank lines."""

    def convert_runs(line_numbers: Column) -> Column:
        return transform(
            runs,
            lambda run: struct(
                get(line_numbers, run["first"]).alias("first_line"),
                (
                    get(line_numbers, run["after"]) - get(line_numbers, run["first"])
                ).alias("n_lines"),
            ),
        )

    lines_with_sentinel = array_append(_lines(), "end")
    line_numbers = array_compact(
        transform(lines_with_sentinel, lambda line, i: when(_trim_line(line) != "", i))
    )
    # Wrap in a single-element array so the line numbers are evaluated once, not once per run.
    return transform(array(line_numbers), convert_runs)[0]


def _remove_line_runs(runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(
            transform(runs, lambda r: r["first_line"] + r["n_lines"]), 0
        )
        ends = array_append(runs["first_line"], size(lines))
        segments = zip_with(
            starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
        )
        return array_join(flatten(segments), "\n")

    return transform(array(_lines()), join_remaining_lines)[0]


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 20
) -> DataFrame:
    """Remove duplicate runs of lines across the corpus, keeping the first occurrence.

    A run must have at least ``min_lines`` lines and ``min_chars`` characters, so a short line
    such as a closing brace is removed only as part of a larger duplicate. Lines are trimmed before
    comparison. Blank lines neither count toward nor interrupt a run, and are removed with the
    preceding line. Adds ``removed_runs``, each with a zero-based ``first_line`` and ``n_lines``.

    Null and empty texts are unchanged, long texts are never truncated, and a document may end up
    empty. Duplicate rows are treated as one document and are not deduplicated against each other.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    runs = sort_array(collect_list(struct("first", "after"))).alias("runs")
    removals = find_duplicate_runs(docs, min_lines, min_chars).groupBy("doc").agg(runs)

    def build_removed_runs(result: Column) -> dict[str, Column]:
        converted = when(result.isNotNull(), _to_original_line_numbers(result["runs"]))
        return {"removed_runs": converted.otherwise(array())}

    removed_runs = col("removed_runs")
    text = when(size(removed_runs) > 0, _remove_line_runs(removed_runs)).otherwise(
        col("text")
    )
    return frames.join_doc_results(docs, removals, build_removed_runs).withColumn(
        "text", text
    )
