"""Substring deduplication of lines, paragraphs and passages by hashing normalised text units.

Grouping uses only digests and offsets. Texts are shuffled once, to join with the spans to remove.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, struct

from offblock.llm import arrays, frames
from offblock.llm.words import Words, remove_spans
from offblock.runtime import materialize_as_table

LINE_SEPARATOR = rb"\n"
PARAGRAPH_SEPARATOR = rb"\n\s*\n"

# 96 bits in total, so hash collisions are unlikely even among trillions of units.
_DIGEST_COLUMNS = ["digest", "check"]

# Indexing into overlapping windows copies them, so process them in batches to limit memory use.
_WINDOWS_PER_BATCH = 50_000


def _hash_word_ranges(
    words: Words, first_words: np.ndarray, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute two order-dependent hashes for each word range. Ranges must be non-empty."""
    positions = arrays.expand_ranges(np.zeros_like(first_words), sizes)
    terms = (
        words.hashes[np.repeat(first_words, sizes) + positions]
        + positions.astype(np.uint64) * arrays.HASH_INCREMENT
    )
    terms = arrays.hash_uint64(terms)
    starts = arrays.sizes_to_offsets(sizes)[:-1]
    return {
        "digest": np.add.reduceat(terms, starts).view(np.int64),
        "check": np.add.reduceat(arrays.hash_uint64(terms), starts).astype(np.int32),
    }


@dataclass(frozen=True)
class Units:
    """Configuration for splitting texts into the units compared during deduplication.

    Units are normalised to lower-cased words, so whitespace and punctuation are ignored.
    Each segment between ``boundary`` matches is a unit if it has at least ``min_words`` words.

    Line matching misses a passage pasted into the middle of a line, so n-grams of
    ``piece_words`` words are also used as units. They are selected by winnowing (Schleimer,
    Wilkerson and Aiken, 2003), so all copies of a passage of at least ``passage_words`` words
    share the same n-grams. These cover all but at most ``passage_words - piece_words`` words at
    either end. Set ``passage_words`` to None to match only whole lines or paragraphs.
    """

    boundary: bytes = LINE_SEPARATOR
    min_words: int = 25
    passage_words: int | None = 50
    piece_words: int = 32

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.piece_words <= (
            self.passage_words or np.inf
        ):
            raise ValueError(
                "Units need a word at least, and pieces must fit into a passage."
            )

    def _lines(self, words: Words) -> np.ndarray:
        """Return the first word index, word count and byte range of each line or paragraph."""
        breaks = [match.end() for match in re.finditer(self.boundary, words.content)]
        boundaries = np.union1d(np.array(breaks, np.int64), words.byte_bounds)
        first_words = np.searchsorted(words.starts, boundaries)
        ends = boundaries[1:] - np.isin(boundaries[1:], words.byte_bounds)
        sizes = np.diff(first_words)
        return np.stack([first_words[:-1], sizes, boundaries[:-1], ends])[
            :, sizes >= self.min_words
        ]

    def _pieces(self, words: Words) -> np.ndarray:
        """Return the minimum-hash n-gram per ``passage_words`` window, in ``_lines`` format."""
        window_starts, lengths = words.windows(self.passage_words)
        window_starts = window_starts[lengths == self.passage_words]
        ngram_size = self.piece_words
        prefix_sums = np.append(np.uint64(0), np.cumsum(words.hashes))
        hashes = arrays.hash_uint64(
            prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        )
        is_selected = np.zeros(len(hashes), bool)
        for start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            batch_starts = window_starts[start : start + _WINDOWS_PER_BATCH]
            window_hashes = sliding_window_view(
                hashes, self.passage_words - ngram_size + 1
            )[batch_starts]
            is_selected[batch_starts + window_hashes.argmin(axis=1)] = True
        first_words = np.flatnonzero(is_selected)
        byte_ranges = (
            words.starts[first_words],
            words.ends[first_words + ngram_size - 1],
        )
        return np.stack(
            [first_words, np.full_like(first_words, ngram_size), *byte_ranges]
        )

    def find(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches with one row per unit: its digest and ``place`` (doc key, start, end)."""
        for shard in (
            batch[rows]
            for batch in batches
            for rows in arrays.iter_shards(batch["text"])
        ):
            words = Words(shard["text"])
            ngrams = [self._pieces(words)] if self.passage_words else []
            first_words, sizes, starts, ends = np.hstack([self._lines(words), *ngrams])
            doc_indices = arrays.parent_indices_at(words.bounds, first_words)
            location = arrays.to_struct_array(
                doc=shard["doc"].take(doc_indices),
                start=words.offsets(doc_indices, starts),
                end=words.offsets(doc_indices, ends),
            )
            yield pa.record_batch(
                {**_hash_word_ranges(words, first_words, sizes), "place": location}
            )


def _extract_units(docs: DataFrame, units: Units) -> DataFrame:
    texts = docs.select(
        frames.doc_key().alias("doc"), frames.valid_text().alias("text")
    )
    key_type = texts.schema["doc"].dataType.simpleString()
    schema = (
        f"digest long, check int, place struct<doc: {key_type}, start: int, end: int>"
    )
    return texts.mapInArrow(units.find, schema)


def find_duplicate_units(docs: DataFrame, units: Units = Units()) -> DataFrame:
    """Return ``doc``, ``start``, ``end`` and ``earliest`` for each repeat occurrence of a unit.

    Occurrences that overlap the earliest one, as can happen in periodic text, are excluded.
    """
    duplicates = materialize_as_table(
        frames.filter_duplicate_keys(
            materialize_as_table(_extract_units(docs, units)), _DIGEST_COLUMNS
        )
    )
    return (
        frames.with_first_occurrence(duplicates, _DIGEST_COLUMNS, "place")
        .filter("place.doc != earliest.doc OR place.start >= earliest.end")
        .select("place.*", "earliest")
    )


def remove_repeated_units(docs: DataFrame, units: Units = Units()) -> DataFrame:
    """Deduplicate units within and across documents, keeping the earliest occurrence.

    Adds ``removed_spans``, the merged spans as offsets into the original text. Null and empty
    texts are unchanged, long texts are not truncated, and a document may end up empty. Duplicate
    rows are treated as one document and are not deduplicated against each other.
    """
    spans = collect_set(struct("start", "end")).alias("spans")
    removals = find_duplicate_units(docs, units).groupBy("doc").agg(spans)
    docs_with_spans = frames.join_doc_results(
        docs, removals, lambda result: {"removed_spans": result["spans"]}
    )
    return frames.with_struct_fields(
        docs_with_spans, remove_spans(frames.valid_text(), col("removed_spans"))
    )
