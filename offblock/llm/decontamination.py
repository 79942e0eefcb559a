"""Detect and remove benchmark contamination in training documents.

Each task indexes its documents one shard at a time and searches each index for all benchmark
phrases. Words are matched exactly, and the documents are never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from offblock.llm import arrays
from offblock.llm.fm_index import FMIndex
from offblock.llm.frames import valid_text, with_struct_fields
from offblock.llm.words import Words, remove_spans
from offblock.runtime import materialize_as_table

_SPANS_TYPE = "array<struct<start: int, end: int, first_word: long, n_words: long>>"
_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, hit_spans {_SPANS_TYPE}"
)


class _BenchmarkIndex:
    """An inverted index from distinct word n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = Words(items["text"].combine_chunks())
        starts, lengths = words.windows(window)
        offsets = np.arange(window)
        codes = words.codes.take(starts[:, None] + offsets, mode="clip")
        padded = np.where(offsets < lengths[:, None], codes, -1)
        self._phrases, phrase_ids = np.unique(padded, axis=0, return_inverse=True)
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].combine_chunks()
        order = np.argsort(phrase_ids)
        item_indices = pa.array(words.owners[starts[order]])
        self._items = arrays.to_list_array(
            item_indices, phrase_ids[order], len(self._phrases)
        )

    def search(
        self, texts: pa.Array, item_ids: pa.ListArray, spans: pa.ListArray
    ) -> pa.Array:
        """Search a shard for the phrases and merge the matches with earlier item ids and spans."""
        words, rows = Words(texts), np.arange(len(texts))
        # End each document with a unique sentinel so that no match crosses a document boundary.
        index = FMIndex(np.insert(words.codes + len(texts), words.bounds[1:], rows))
        doc_starts = words.bounds[:-1] + rows
        shard_codes = pc.add(
            pc.index_in(self._vocabulary, words.vocabulary), len(texts)
        )
        symbols = pc.fill_null(shard_codes, -1).to_numpy()
        lengths = (self._phrases >= 0).sum(axis=1)
        phrase_ids, positions = index.find(symbols[self._phrases], lengths)

        prev_spans = spans.flatten()
        prev_rows = pc.list_parent_indices(spans).to_numpy()
        starts = np.append(
            positions, doc_starts[prev_rows] + prev_spans.field("first_word").to_numpy()
        )
        sizes = np.append(lengths[phrase_ids], prev_spans.field("n_words").to_numpy())
        starts, ends = arrays.merge_ranges(starts, starts + sizes)
        doc_indices = arrays.parent_indices_at(doc_starts, starts)
        span_fields = {
            "first_word": starts - doc_starts[doc_indices],
            "n_words": ends - starts,
        }
        return arrays.to_struct_array(
            n_words=words.counts,
            n_hit=np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
            item_ids=self._add_items(
                item_ids, arrays.parent_indices_at(doc_starts, positions), phrase_ids
            ),
            hit_spans=words.spans(
                starts - doc_indices, ends - doc_indices, **span_fields
            ),
        )

    def _add_items(
        self, prev_ids: pa.ListArray, rows: np.ndarray, phrase_ids: np.ndarray
    ) -> pa.Array:
        phrase_ids, rows = np.divmod(
            np.unique(phrase_ids * len(prev_ids) + rows), len(prev_ids)
        )
        items = self._items.take(phrase_ids)
        doc_indices = np.append(
            rows[pc.list_parent_indices(items)], pc.list_parent_indices(prev_ids)
        )
        ids = pa.concat_arrays(
            [self._item_ids.take(items.flatten()), prev_ids.flatten()]
        )
        pairs = pa.table({"row": doc_indices, "id": ids}).drop_null()
        pairs = pairs.group_by(["row", "id"], use_threads=False).aggregate([])
        pairs = pairs.sort_by([("row", "ascending"), ("id", "ascending")])
        doc_indices = pairs["row"].to_numpy()
        return arrays.to_list_array(
            pairs["id"].combine_chunks(), doc_indices, len(prev_ids)
        )


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into blocks of at most ``block_bytes`` plus one item."""
    item_id = col("item_id").cast("string")
    items = benchmark.select(item_id, valid_text().alias("text")).distinct()
    item_bytes = coalesce(octet_length("text"), lit(0)) + 16
    n_blocks = 1
    while True:
        block = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        block_sizes = items.groupBy(block).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = block_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return (
                items.filter(block == block_id).toArrow()
                for block_id in range(n_blocks)
            )
        n_blocks = n_blocks * max_size // block_bytes + 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = arrays.SHARD_BYTES,
    block_bytes: int = 8_000_000,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``hit_spans`` to every document.

    The search phrases are all n-grams of ``window`` words in each benchmark item's ``text``; a
    shorter item is a single phrase. A word is a hit if it is part of any phrase match.
    ``hit_spans`` holds the merged spans of hit words, and ``item_ids`` holds the sorted, distinct
    ids of the matched items as strings.

    Null and empty texts have no words, in either input. An item with a null id produces hits but
    is not listed, and duplicate items count once. A shard holds up to ``shard_bytes`` of whole
    texts, or a single longer text. Only ``block_bytes`` of the benchmark are sent to the tasks at
    a time; a larger benchmark takes one pass over the documents per block, with the same result.
    """
    empty_array = array()
    result = docs.withColumns(
        {
            "item_ids": empty_array.cast("array<string>"),
            "hit_spans": empty_array.cast(_SPANS_TYPE),
        }
    )
    for block_id, items in enumerate(_blocks(benchmark, block_bytes)):
        search_udf = arrays.sharded_udf(
            _BenchmarkIndex(items, window).search, _CONTAMINATION_SCHEMA, shard_bytes
        )
        prev_result = materialize_as_table(result) if block_id else result
        result = with_struct_fields(
            prev_result, search_udf(valid_text(), "item_ids", "hit_spans")
        )
    return result


def remove_contamination(annotated_docs: DataFrame) -> DataFrame:
    """Remove the hit spans from ``text`` in the output of :func:`find_contamination`.

    Adds ``removed_spans``. Use this to keep the rest of a long document; dropping the rows with
    ``n_hit > 0`` is the stricter alternative.
    """
    return with_struct_fields(
        annotated_docs, remove_spans(valid_text(), col("hit_spans"))
    )
