"""NumPy and Arrow utilities for the ragged arrays that represent a batch of documents.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is
``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def iter_chunks(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``target_size`` plus the size of one row."""
    split_points = np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1
    return starmap(slice, pairwise([0, *split_points.tolist(), len(sizes)]))


def sum_per_row(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each row's values, which may be vectors. Empty rows sum to zero."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], axis=0, dtype=dtype
    )
    return sums


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows, in the given order."""
    lengths = np.diff(offsets)[row_indices]
    return values[concat_ranges(offsets[row_indices], lengths)], lengths_to_offsets(
        lengths
    )


def unpack_rows(rows: Sequence[bytes], dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte-packed rows into values and offsets."""
    lengths = (
        np.fromiter(map(len, rows), np.int64, len(rows)) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(rows), dtype), lengths_to_offsets(lengths)


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values. Runs never span rows."""
    before = np.append(False, mask)
    after = np.append(mask, False)
    continues_run = before & after
    continues_run[offsets] = False
    return np.flatnonzero(after & ~continues_run), np.flatnonzero(
        before & ~continues_run
    )


def to_arrow_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_arrow_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating nulls as empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_arrow_strings(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def from_arrow_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of an Arrow string column, treating nulls as empty."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize(values: pa.Array | np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode ``values``, returning the integer codes and the distinct values."""
    encoded = (
        values if isinstance(values, pa.Array) else pa.array(values)
    ).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def count_values_per_row(
    values: np.ndarray, offsets: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values, their counts, and the new offsets.

    Values must fit in 32 bits. Optional ``weights`` give the number of times to count each value.
    """
    keys = offsets_to_row_indices(offsets) << 32 | values.astype(np.int64)
    if weights is None:
        keys, counts = np.unique(keys, return_counts=True)
    else:
        keys, inverse = np.unique(keys, return_inverse=True)
        counts = np.bincount(inverse, weights).astype(np.int64)
    return (
        keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(keys, np.arange(len(offsets)) << 32),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + ODD_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` values starting at each position, zero-padding past the end."""
    ngram_hashes = hashes.astype(np.uint64)
    for step in range(1, size):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes[:-step] += hashes[step:]
    return mix64(ngram_hashes)


def find_minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in the window starting at each position.

    The choice depends only on the window's content, so identical passages get the same minimisers.
    """
    minima = hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & np.uint64(0xFFFFFFFF)).astype(np.int64)
