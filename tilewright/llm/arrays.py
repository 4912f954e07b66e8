"""Vectorised helpers shared by the operators' tasks: ragged arrays, tokenisation, hashing and bit counts."""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of roughly this size, regardless of Spark's batch size.
CHUNK_BYTES = 2**20
_BYTES_PER_ROW = 256
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is within ``limit``."""
    return (
        slice(*span)
        for span in pairwise(
            find_run_boundaries(lengths_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into batches of at most ``max_rows`` rows."""
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def chunk_texts(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Group whole texts into slices by byte size, using ``chunk_by_size``."""
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, limit
    )


def map_text_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = CHUNK_BYTES
) -> pa.Array:
    """Apply ``func`` to each chunk and concatenate the results. It must return one value per text."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in chunk_texts(texts, limit)] or [func(texts)]
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets (see ``lengths_to_offsets``), treating null as empty."""
    binary = texts.cast(pa.large_binary())
    binary = binary.fill_null(b"") if binary.null_count else binary
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null as empty."""
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace only, returning a flat word array and the texts' offsets into it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        tokens.flatten().filter(is_word),
        lengths_to_offsets(is_word)[lengths_to_offsets(list_lengths(tokens))],
    )


def rows_to_binary(rows: np.ndarray) -> pa.Array:
    """Encode each array element or matrix row as a fixed-width binary value."""
    binary_type = pa.binary(math.prod(rows.shape[1:]) * rows.itemsize)
    return pa.Array.from_buffers(
        binary_type, len(rows), [None, pa.py_buffer(rows.ravel().view(np.uint8))]
    )


def first_occurrence_indices(rows: np.ndarray) -> np.ndarray:
    """Map each element or row to the index of its first occurrence."""
    codes = rows_to_binary(rows).dictionary_encode().indices.to_numpy()
    # Dictionary codes are assigned in order of first occurrence.
    return find_run_boundaries(np.maximum.accumulate(codes))[codes]


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Check whether each value is in ``sorted_values``, which must be in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def split_ranges(
    starts: np.ndarray, lengths: np.ndarray, limit: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Split ranges into chunks no longer than ``limit``, returning each chunk's range index, start and length."""
    n_chunks = -(-lengths // limit)
    range_ids = np.repeat(np.arange(len(starts)), n_chunks)
    limits = np.broadcast_to(limit, starts.shape)[range_ids]
    offsets = concat_ranges(np.zeros_like(starts), n_chunks) * limits
    return (
        range_ids,
        starts[range_ids] + offsets,
        np.minimum(lengths[range_ids] - offsets, limits),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit values."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_ngrams(symbols: np.ndarray, n: int) -> np.ndarray:
    """Compute a 64-bit hash of every n-gram in about log2(n) passes. The high bits are the best distributed."""
    hashes = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(_ODD_MULTIPLIER)
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        combined = hashes[:-step] >> np.uint64(29)
        combined ^= hashes[:-step]
        combined *= np.uint64(_ODD_MULTIPLIER + 2 * window_size)
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return hashes


def positional_popcount(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    """Count the set bits at each of the 8 bit positions across each group's bytes, least significant bit first."""
    return (
        np.bincount(group_ids * 256 + values, minlength=n_groups * 256).reshape(
            n_groups, 256
        )
        @ _BITS_OF_BYTE
    )


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, returning their starts and stops in sorted order."""
    starts, stops = np.sort(starts), np.sort(stops)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    return starts[is_boundary[:-1]], stops[is_boundary[1:]]
