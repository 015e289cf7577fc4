"""Memory-bounded cache for reusing results across batches on a worker."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class LfuCache:
    """LFU cache that maps exact binary keys to values of a single Arrow type.

    When the cache exceeds ``max_bytes``, the least frequently used half of its entries is evicted.
    """

    def __init__(self, value_type: pa.DataType, max_bytes: int) -> None:
        self._keys = pa.array([], pa.binary())
        self._values = pa.array([], value_type)
        self._hits = np.zeros(0, np.int32)
        self._max_bytes = max_bytes

    def recall(
        self, keys: pa.Array, compute: Callable[[np.ndarray], pa.Array]
    ) -> pa.Array:
        """Return values for distinct ``keys``, calling ``compute`` with the indices of cache misses."""
        if self._keys.nbytes + self._values.nbytes > self._max_bytes:
            self._forget()
        # Probe the few requested keys with the many cached keys to keep the hash table small.
        key_indices = pc.index_in(self._keys, keys).fill_null(-1).to_numpy()
        hit_rows = np.flatnonzero(key_indices >= 0)
        cache_rows = np.full(len(keys), -1)
        cache_rows[key_indices[hit_rows]] = hit_rows
        self._hits[hit_rows] += 1

        if len(miss_indices := np.flatnonzero(cache_rows < 0)):
            cache_rows[miss_indices] = len(self._keys) + np.arange(len(miss_indices))
            self._values = pa.concat_arrays([self._values, compute(miss_indices)])
            self._keys = pa.concat_arrays([self._keys, keys.take(miss_indices)])
            self._hits = np.pad(self._hits, (0, len(miss_indices)))
        return self._values.take(cache_rows)

    def _forget(self) -> None:
        retained_rows = np.sort(
            np.argsort(self._hits, kind="stable")[(len(self._hits) + 1) // 2 :]
        )
        self._keys, self._values = self._keys.take(retained_rows), self._values.take(
            retained_rows
        )
        self._hits = self._hits[retained_rows]
