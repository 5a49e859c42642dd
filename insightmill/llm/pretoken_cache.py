"""Per-worker cache of encoded pre-tokens."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from insightmill.llm.batches import as_bytes, get_offsets


class PretokenCache:
    """Memoizes `compute` over arrays of pre-tokens, calling it only on cache misses.

    Keys and values are Arrow arrays, a tenth of the size of a dictionary of Python objects. When
    the keys exceed `max_key_bytes`, the less frequently used half is evicted.
    """

    def __init__(
        self,
        compute: Callable[[bytes], object],
        value_type: pa.DataType,
        max_key_bytes: int = 10 << 20,
    ):
        self._compute = compute
        self._max_key_bytes = max_key_bytes
        self._keys = pa.array([], pa.large_binary())
        self._values = pa.array([], value_type)
        self._uses = np.zeros(0, np.float32)

    def get_all(self, pretokens: pa.Array) -> pa.Array:
        encoded = pretokens.dictionary_encode()
        # Build the hash table on the smaller side (the query) and probe it with the cached keys.
        query_indices = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._keys) + np.arange(len(misses))
        self._add(encoded.dictionary.take(misses))
        values = self._values.take(cache_indices).take(encoded.indices)
        if self._keys.nbytes > self._max_key_bytes:
            self._forget()
        return values

    def _add(self, keys: pa.Array) -> None:
        values = pa.array(list(map(self._compute, as_bytes(keys))), self._values.type)
        self._keys = pa.concat_arrays([self._keys, keys])
        self._values = pa.concat_arrays([self._values, values])
        self._uses = np.pad(self._uses, (0, len(keys)), constant_values=1)

    def _forget(self) -> None:
        """Evict entries with the fewest uses per byte and decay counts, as the input may drift."""
        sizes = np.diff(get_offsets(self._keys)) + 8
        ranked = np.argsort(-self._uses / sizes)
        retained_indices = ranked[sizes[ranked].cumsum() <= self._max_key_bytes // 2]
        self._keys, self._values = self._keys.take(retained_indices), self._values.take(
            retained_indices
        )
        self._uses = self._uses[retained_indices] * np.float32(0.8)
