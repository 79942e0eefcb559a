"""Vectorised word tokenization and span removal for shards of texts.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lower-cased.
"""

import string
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from offblock.llm import arrays

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_SEPARATORS = bytes(byte for byte in range(0x100) if byte not in _WORD_BYTES)
_WORD_BYTE_MASK = bytes(byte in _WORD_BYTES for byte in range(0x100))
_LOWERCASE_TABLE = bytes(range(0x100)).lower()


class Words:
    """The words in a batch of texts, indexed consecutively across texts. Null texts have no words.

    ``codes`` holds each word's index in ``vocabulary``, and ``bounds`` delimits each text's words.
    ``starts`` and ``ends`` are the words' byte offsets in ``content``, a buffer of concatenated
    NUL-terminated texts. ``byte_bounds`` delimits the texts in that buffer.
    """

    def __init__(self, texts: pa.Array) -> None:
        non_null_texts = pc.fill_null(texts, "").cast(pa.string())
        content, self.byte_bounds = arrays.to_utf8_buffer(
            pc.binary_join_element_wise(non_null_texts, "", "\0")
        )
        self.content = content.tobytes()
        is_word_byte = np.frombuffer(self.content.translate(_WORD_BYTE_MASK), bool)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

        word_bytes = self.content.translate(_LOWERCASE_TABLE, _SEPARATORS)
        encoded = arrays.dictionary_encode_strings(
            word_bytes, arrays.sizes_to_offsets(self.ends - self.starts)
        )
        self.codes = encoded.indices.to_numpy()
        self.vocabulary = encoded.dictionary

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A case-insensitive 64-bit hash of each word, stable across shards."""
        lowercased = pc.utf8_lower(self.vocabulary).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(lowercased, categorize=False)[self.codes]

    @cached_property
    def _continuations(self) -> np.ndarray:
        return np.flatnonzero(np.frombuffer(self.content, np.uint8) & 0xC0 == 0x80)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of every sliding window of ``size`` words in each text.

        A non-empty text with fewer than ``size`` words yields a single, shorter window.
        """
        n_windows = np.maximum(self.counts - size + 1, np.minimum(self.counts, 1))
        lengths = np.repeat(np.minimum(self.counts, size), n_windows)
        return arrays.expand_ranges(self.bounds[:-1], n_windows), lengths

    def offsets(self, text_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``content`` to code point offsets within their texts."""
        text_starts = self.byte_bounds[text_indices]
        n_continuations = np.searchsorted(self._continuations, [text_starts, positions])
        return (
            positions - text_starts - (n_continuations[1] - n_continuations[0])
        ).astype(np.int32)

    def spans(
        self,
        start_indices: np.ndarray,
        end_indices: np.ndarray,
        **extra_fields: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted half-open word ranges to per-text ``start``, ``end`` and extra fields."""
        text_indices = arrays.parent_indices_at(self.bounds, start_indices)
        starts = self.offsets(text_indices, self.starts[start_indices])
        ends = self.offsets(text_indices, self.ends[end_indices - 1])
        span_structs = arrays.to_struct_array(start=starts, end=ends, **extra_fields)
        return arrays.to_list_array(span_structs, text_indices, len(self.counts))


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    # Pack the text index into the high 32 bits so the spans of all texts can be merged in one pass.
    base_offsets = pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
    packed_offsets = [
        base_offsets + spans.flatten().field(name).to_numpy()
        for name in ("start", "end")
    ]
    starts, ends = arrays.merge_ranges(*packed_offsets)
    text_indices = starts >> 32
    starts = starts.astype(np.int32)
    ends = ends.astype(np.int32)
    removed_spans = arrays.to_list_array(
        arrays.to_struct_array(start=starts, end=ends), text_indices, len(texts)
    )

    cleaned_texts = texts.to_numpy(zero_copy_only=False)
    bounds = removed_spans.offsets.to_numpy()
    for row in np.unique(text_indices):
        span_slice = slice(bounds[row], bounds[row + 1])
        retained_ranges = zip([0, *ends[span_slice]], [*starts[span_slice], None])
        cleaned_texts[row] = "".join(
            cleaned_texts[row][start:end] for start, end in retained_ranges
        )
    return arrays.to_struct_array(
        text=pa.array(cleaned_texts, texts.type), removed_spans=removed_spans
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans and return a struct of the remaining ``text`` and merged ``removed_spans``."""
    schema = "text string, removed_spans array<struct<start: int, end: int>>"
    return arrays.sharded_udf(_remove_spans_batch, schema)(text, spans)
