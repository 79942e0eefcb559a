"""Pack tokenized documents into fixed-length sequences with bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split, and the packing itself shuffles only ids and
lengths. Each iteration range-sorts the pending pieces together with the open gaps, assigns each
piece the tightest gap not taken by a higher-ranked piece, and shrinks the gaps. A few iterations
place any number of pieces, in nearly as few sequences as sequential best-fit-decreasing.
"""

import math
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from offblock.llm import arrays, tokenization
from offblock.llm.frames import with_row_number, with_sort_index, valid_text
from offblock.llm.tokenization import TextEncoder
from offblock.operators.keyed import union_all
from offblock.runtime import create_small_dataframe, materialize_as_table

# A large gap is offered to several pieces at once; this caps the offers per pending piece.
_OFFERS_PER_PIECE = 8


def split_into_pieces(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    ``keep_ids`` is set, ``ids``. Each document ends with ``end_id``, so a null or empty text is one
    token. Only a document's first piece may be shorter than ``capacity``. The checksum is computed
    over the ids as little-endian 32-bit integers.
    """

    def tokenize_and_split(texts: pa.Array) -> pa.Array:
        encoded = encoder.encode(texts)
        ends = encoded.offsets.to_numpy()[1:]
        ids = np.insert(encoded.values.to_numpy(), ends, end_id).astype(
            "<i4", copy=False
        )
        sizes = np.diff(ends, prepend=0) + 1
        n_pieces = -(-sizes // capacity)
        doc_indices = arrays.parent_indices(n_pieces)
        starts = np.maximum(
            sizes[doc_indices] + capacity * arrays.expand_ranges(-n_pieces, n_pieces), 0
        )
        offsets = np.append(
            arrays.sizes_to_offsets(sizes)[doc_indices] + starts, len(ids)
        )
        checksums = np.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())]
        )
        fields = {"start": starts, "length": np.diff(offsets), "ids_crc32": checksums}
        if keep_ids:
            fields["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        return arrays.to_list_array(
            arrays.to_struct_array(**fields), doc_indices, len(texts)
        )

    piece_schema = (
        "start: long, length: long, ids_crc32: long" + ", ids: array<int>" * keep_ids
    )
    split_udf = arrays.sharded_udf(
        tokenize_and_split, f"array<struct<{piece_schema}>>", tokenization.SHARD_BYTES
    )
    return (
        docs.select("doc_id", split_udf(valid_text()).alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "details"))
        .select("doc_id", "piece", "details.*")
    )


def _min_new_sequences(
    piece_counts: Counter, gap_counts: Counter, capacity: int
) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts by size.

    Pieces of at least a given size fit only into gaps of at least that size, and each gap holds
    only a whole number of the longest pieces.
    """
    sizes = sorted(piece_counts | gap_counts, reverse=True)
    excess_tokens = max(
        accumulate(size * (piece_counts[size] - gap_counts[size]) for size in sizes)
    )
    longest = max(piece_counts)
    n_unplaced = piece_counts[longest] - sum(
        count * (size // longest) for size, count in gap_counts.items()
    )
    return max(
        0,
        math.ceil(excess_tokens / capacity),
        math.ceil(n_unplaced / (capacity // longest)),
    )


def _build_offers(
    gaps: DataFrame, piece_counts: Counter, gap_counts: Counter
) -> tuple[DataFrame, Counter]:
    """Expand each gap into one offer per longest piece it can hold, and count the offers by size."""
    longest = max(piece_counts)
    n_large_gaps = sum(count for size, count in gap_counts.items() if size >= longest)
    max_offers = math.ceil(_OFFERS_PER_PIECE * piece_counts.total() / n_large_gaps)
    offer_counts = Counter()
    for size, count in gap_counts.items():
        n_offers = max(1, min(size // longest, max_offers))
        offer_counts.update({size - i * longest: count for i in range(n_offers)})
    offer_index = expr(
        f"explode(sequence(0, greatest(1, least(size DIV {longest}, {max_offers})) - 1))"
    )
    offers = gaps.withColumn("turn", offer_index).withColumn("gap", col("size"))
    return (
        offers.withColumn("size", expr(f"gap - turn * {longest}")).drop("turn"),
        offer_counts,
    )


def _match_offers(
    df: DataFrame, piece_counts: Counter, offer_counts: Counter
) -> DataFrame:
    """Add a ``partner`` column with the match for each offer and piece, or null if unmatched.

    This is parenthesis matching in descending size order: an offer opens a parenthesis and a piece
    closes the innermost one, which is the smallest remaining offer that fits. Matched rows are
    adjacent at the same depth, and each depth occurs at most twice per size, so window partitions
    stay small.
    """
    base_rows, depth, position = [], 0, 0
    for size in sorted(piece_counts | offer_counts, reverse=True):
        base_rows.append((size, False, depth + 1 - position))
        depth = depth + offer_counts[size]
        position = position + offer_counts[size]
        base_rows.append((size, True, depth + position))
        depth = depth - piece_counts[size]
        position = position + piece_counts[size]
    base_depths = create_small_dataframe(
        df.sparkSession, base_rows, "size long, is_piece boolean, base long"
    )

    depth_window = Window.partitionBy("depth").orderBy("position")
    id_and_size = struct("id", "size")
    partner = when(col("is_piece"), lag(id_and_size).over(depth_window))
    return (
        with_row_number(df, [desc("size"), "is_piece", "id"], "position")
        .join(broadcast(base_depths), ["size", "is_piece"])
        .withColumn("depth", expr("base + if(is_piece, -position, position)"))
        .withColumn("partner", partner.otherwise(lead(id_and_size).over(depth_window)))
    )


def _apply_matches(matches: DataFrame, capacity: int) -> DataFrame:
    """Return the unmatched pieces, and each sequence's remaining gap with new pieces in ``took``."""
    totals = (
        matches.filter("NOT is_piece OR partner IS NULL")
        .groupBy("is_piece", "id", coalesce("gap", "size").alias("size"))
        .agg(
            sort_array(collect_list("partner")).alias("took"),
            coalesce(F.sum("partner.size"), lit(0)).alias("taken"),
        )
    )
    offset_expr = (
        f"aggregate(slice(took, 1, i), {capacity} - size, (used, p) -> used + p.size)"
    )
    placements_expr = f"transform(took, (piece, i) -> struct(piece.id AS piece_id, {offset_expr} AS offset))"
    return totals.selectExpr(
        "is_piece", "id", "size - taken AS size", f"{placements_expr} AS took"
    )


def best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each unique ``piece_id`` based on its ``length``.

    Ties are broken by the smaller id. Only counts by size are collected to the driver, at most two
    per length up to ``capacity``. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    is_invalid = expr(f"(length BETWEEN 1 AND {capacity}) IS NOT TRUE")
    max_id, n_invalid = pieces.agg(F.max("piece_id"), count_if(is_invalid)).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}.")
    next_id = (max_id or 0) + 1

    # Pieces over half the capacity cannot share a sequence, so each starts one under its own id.
    is_long = f"length > {capacity // 2}"
    long_pieces = pieces.filter(is_long)
    placements = [
        long_pieces.selectExpr(
            "piece_id", "bigint(piece_id) AS sequence_id", "0L AS offset"
        )
    ]
    state = pieces.selectExpr(
        f"NOT {is_long} AS is_piece",
        "bigint(piece_id) AS id",
        f"bigint(if({is_long}, {capacity} - length, length)) AS size",
    )
    while True:
        counts = state.groupBy("is_piece", "size").count().collect()
        piece_counts = Counter(
            {size: count for is_piece, size, count in counts if is_piece}
        )
        if not piece_counts:
            return union_all(placements)
        shortest = min(piece_counts)
        gap_counts = Counter(
            {s: n for is_piece, s, n in counts if not is_piece and s >= shortest}
        )
        n_new = _min_new_sequences(piece_counts, gap_counts, capacity)
        new_ids = pieces.sparkSession.range(next_id, next_id + n_new)
        new_sequences = new_ids.selectExpr(
            "false AS is_piece", "id", f"{capacity}L AS size"
        )
        next_id = next_id + n_new
        gap_counts = gap_counts + Counter({capacity: n_new})

        state = state.drop("took")
        usable_gaps = state.filter(f"NOT is_piece AND size >= {shortest}").unionByName(
            new_sequences
        )
        offers, offer_counts = _build_offers(usable_gaps, piece_counts, gap_counts)
        matches = _match_offers(
            union_all([state.filter("is_piece"), offers]), piece_counts, offer_counts
        )
        state = materialize_as_table(_apply_matches(matches, capacity))
        placements.append(state.select(col("id").alias("sequence_id"), inline("took")))


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """Return the rows of :func:`split_into_pieces` with a ``sequence_id`` and contiguous ``offset``.

    Every row is packed, including duplicates and rows with a null id or text. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    pieces = materialize_as_table(
        split_into_pieces(docs, encoder, capacity, end_id, keep_ids)
    )
    sort_keys = ["doc_id", "piece", "start", "length", "ids_crc32"]
    pieces = with_sort_index(pieces, sort_keys, "piece_id")
    return pieces.join(best_fit(pieces, capacity), "piece_id").drop("piece_id")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
