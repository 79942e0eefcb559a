"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from offblock.operators.keyed import attach, count_by
from offblock.runtime import create_small_dataframe, materialize_as_table

_MAX_ID = 2**63 - 1

# monotonically_increasing_id() stores the row number in these low bits and the partition id above.
_ROW_BITS = 33

# Maximum size of a broadcast bitmap, in 64-bit words.
_BITMAP_WORDS = 2**20


def doc_key() -> Column:
    """Return a key that identifies and orders documents, even with null or duplicate ids."""
    sort_id = coalesce(col("doc_id").cast("long"), lit(_MAX_ID))
    return struct(sort_id.alias("id"), xxhash64("text").alias("digest"))


def hash128(value: Column | str) -> Column:
    """Return a 128-bit hash of a value as a struct of two longs."""
    return struct(xxhash64(value).alias("high"), xxhash64(lit(1), value).alias("low"))


def valid_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced, as Arrow requires."""
    return make_valid_utf8("text")


def _temp_column_name() -> str:
    return f"column_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns of the same name."""
    temp_col = _temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_doc_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to the documents and add the columns returned by ``build_columns``.

    ``results`` must have at most one row per ``doc`` key. ``build_columns`` receives that row as a
    struct, which is null for unmatched documents.
    """
    key_col = _temp_column_name()
    result_col = _temp_column_name()
    result_struct = struct(*results.drop("doc").columns)
    lookup = results.select(col("doc").alias(key_col), result_struct.alias(result_col))
    joined = attach(docs.withColumn(key_col, doc_key()), lookup, [key_col])
    return joined.withColumns(build_columns(col(result_col))).drop(key_col, result_col)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    Use this before an inner join to avoid shuffling wide rows that cannot match. Only a bitmap of
    bounded size is broadcast (a single-hash Bloom filter), so more keys mean more false positives.
    """
    word_col = _temp_column_name()
    bits_col = _temp_column_name()
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)).alias(word_col)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        keys_df.groupBy(word_index).agg(bit_or(bit_mask).alias(bits_col))
    )
    joined = df.select("*", word_index).join(bitmap, word_col)
    return joined.filter(col(bits_col).bitwiseAND(bit_mask) != 0).drop(
        word_col, bits_col
    )


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs more than once. Scans ``df`` twice.

    Counts are pre-aggregated before the shuffle, and the join can split a hot key across tasks.
    """
    duplicate_keys = count_by(df, keys, "n_copies").filter("n_copies > 1")
    return (
        attach(df, duplicate_keys, keys).filter("n_copies IS NOT NULL").drop("n_copies")
    )


def with_first_occurrence(
    df: DataFrame, keys: Sequence[str], position_col: str
) -> DataFrame:
    """Add ``earliest``, the minimum ``position_col`` per key, without co-locating a key's rows."""
    return attach(
        df, df.groupBy(*keys).agg(F.min(position_col).alias("earliest")), keys
    )


def with_sort_index(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Sort by ``order``, add an increasing but non-consecutive index column, and materialize.

    Rows that tie on ``order`` must be identical, so that a retried task assigns the same indices.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize_as_table(
        sorted_df.withColumn(name, monotonically_increasing_id())
    )


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Like :func:`with_sort_index`, but consecutive from 0. Collects one count per partition."""
    indexed = with_sort_index(df, order, name).withColumn(
        "range", shiftright(name, _ROW_BITS)
    )
    partition_sizes = sorted(indexed.groupBy("range").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = [
        (partition, start - (partition << _ROW_BITS))
        for (partition, _), start in zip(partition_sizes, starts)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "range long, shift long"
    )
    joined = indexed.join(broadcast(offsets_df), "range")
    return joined.withColumn(name, col(name) + col("shift")).drop("range", "shift")
