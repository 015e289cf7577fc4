"""Shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

from __future__ import annotations

from itertools import count, pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dialrank.llm import arrays
from dialrank.llm.words import Words

EMPTY = np.iinfo(np.uint64).max
_RANK_BITS = 16


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``size``-word shingles, and row offsets.

    Text is ASCII-lowercased. A text with fewer than ``size`` words forms a single shingle.
    """
    words = Words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still produces one full shingle.
    pad_offsets = np.arange(len(texts)) * (size - 1)
    padded = np.zeros(len(words.codes) + len(texts) * (size - 1), np.uint64)
    padded[np.arange(len(words.codes)) + pad_offsets[words.owners]] = words.hashes
    lengths = np.maximum(words.counts - size + 1, words.counts > 0)
    shingles = arrays.hash_ngrams(padded, size)[
        arrays.concat_ranges(words.bounds[:-1] + pad_offsets, lengths)
    ]

    offsets = arrays.lengths_to_offsets(lengths)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = shingles != np.roll(shingles, 1)
    is_first[offsets[:-1][lengths > 0]] = True
    return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, slots: int
) -> np.ndarray:
    """Compute a signature of ``slots`` values per set.

    Two sets match in a slot with probability equal to their Jaccard similarity. Each element has
    its own permutation of the slots. Its candidate value for a slot is the slot's rank in that
    permutation plus a random fraction, and each slot keeps the minimum. An element that supplies
    one minimum is thus less likely to supply another, which reduces variance. A set terminates
    early once all its slots are filled, since higher ranks cannot lower a minimum.

    Each permutation is defined by a random start and stride. For a prime number of slots, any two
    ranks are distributed as in a uniform shuffle, without needing a table per element.
    """
    signatures = np.full((len(offsets) - 1, slots), EMPTY)
    flat_signatures = signatures.reshape(-1)
    row_indices = arrays.offsets_to_row_indices(offsets)
    start, stride = slot_permutations(elements, slots)
    is_active = np.diff(offsets) > 0
    for rank in range(slots):
        slot_indices = row_indices * slots + (start + rank * stride) % slots
        unfilled = np.flatnonzero(flat_signatures[slot_indices] == EMPTY)
        np.minimum.at(
            flat_signatures,
            slot_indices[unfilled],
            candidate_slot_values(elements[unfilled], rank),
        )
        has_empty_slots = signatures[is_active].max(axis=1) == EMPTY
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            is_active[is_active] = has_empty_slots
            remaining = np.flatnonzero(is_active[row_indices])
            elements, row_indices, start, stride = (
                a[remaining] for a in (elements, row_indices, start, stride)
            )
    return signatures


def slot_permutations(
    elements: np.ndarray, slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stride of each element's slot permutation."""
    stride, start = np.divmod(
        (elements % np.uint64(slots * (slots - 1))).astype(np.int64), slots
    )
    return start, stride + 1


def candidate_slot_values(elements: np.ndarray, rank: int) -> np.ndarray:
    """Return the rank plus a fraction hashed from the element and rank, in fixed point."""
    fractions = arrays.mix64(elements + np.uint64(rank)) >> np.uint64(_RANK_BITS)
    return np.uint64(rank << (64 - _RANK_BITS)) | fractions


def band_keys(
    elements: np.ndarray, offsets: np.ndarray, bands: int, rows: int
) -> np.ndarray:
    """Return one LSH key per set and band. Sets share a key if all ``rows`` of the band match."""
    slots = next(
        n for n in count(bands * rows + 1) if all(n % d for d in range(2, isqrt(n) + 1))
    )
    # Assign slots to bands randomly: evenly spaced slots would match the same strides in every band.
    band_slots = np.argsort(arrays.mix64(np.arange(slots)))[: bands * rows]
    values = arrays.mix64(
        compute_signatures(elements, offsets, slots)[:, band_slots]
        + band_slots.astype(np.uint64)
    )
    return values.reshape(-1, bands, rows).sum(axis=2).view(np.int64)
