"""NumPy and Arrow helpers for the work inside a task.

Many short lists are held as one flat array with ``bounds``: list ``i`` is the stretch from
``bounds[i]`` to ``bounds[i + 1]``.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SHARD_BYTES = 1_500_000

# The increment and the multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive lists of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For every element of consecutive lists of these sizes, the number of its list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def parent_indices_at(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The number of the list that holds each position."""
    return np.searchsorted(bounds, positions, side="right") - 1


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and sizes, one range after the other."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends, in order, that remain when overlapping or touching ranges unite."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Arrays of equal length as one array of structs."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], fields
    )


def to_list_array(values: pa.Array, owners: np.ndarray, n_lists: int) -> pa.ListArray:
    """One list per owner, from values that are sorted by owner."""
    bounds = sizes_to_offsets(np.bincount(owners, minlength=n_lists))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and each text's bounds in them. Null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def dictionary_encode_strings(
    content: bytes | np.ndarray, bounds: np.ndarray
) -> pa.DictionaryArray:
    """The stretches of UTF-8 between the bounds, as indices into their distinct values."""
    buffers = pa.py_buffer(bounds), pa.py_buffer(content)
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *buffers
    ).dictionary_encode()


def iter_shards(
    texts: pa.Array, most_bytes: int = SHARD_BYTES, most_rows: int | None = None
) -> Iterator[slice]:
    """Cut a batch into runs of whole texts. A text beyond ``most_bytes`` is a run of its own."""
    bounds = sizes_to_offsets(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    start = 0
    while start < len(texts):
        fitting = int(parent_indices_at(bounds, bounds[start] + most_bytes))
        end = min(max(fitting, start + 1), start + (most_rows or len(texts)))
        yield slice(start, end)
        start = end


def sharded_udf(
    function: Callable[..., pa.Array], result_type: str, most_bytes: int = SHARD_BYTES
) -> Callable[..., Column]:
    """A column function that hands texts, and any further columns, over in bounded shards."""

    def apply(*columns: pa.Array) -> pa.Array:
        parts = iter_shards(columns[0], most_bytes)
        result = pa.concat_arrays(
            [function(*[c[part] for c in columns]) for part in parts]
        )
        # The worker lives on through later stages, which need the memory themselves.
        pa.default_memory_pool().release_unused()
        return result

    # Otherwise the optimizer runs the function once for a filter and again for the result.
    return arrow_udf(apply, result_type).asNondeterministic()
