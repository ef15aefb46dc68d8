"""Fixed-size cache that maps words to their token ids."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendcast.llm.batches import flatten_bytes

MAX_WORDS = 3 * 2**18

# Average allocation per word. Entries (word plus ids) over _MAX_ENTRY_BYTES are unlikely to recur and are not cached.
_WORD_BYTES = 12
_ID_BYTES = 20
_SLOTS_PER_WORD = 4
_MAX_ENTRY_BYTES = 1024
_BYTE_WEIGHTS = np.random.default_rng(0).integers(
    2**64, size=_MAX_ENTRY_BYTES, dtype=np.uint64
)


class WordCache:
    """Hash table of words with constant-time lookups. Hits are verified by comparing the full word.

    Words must be non-empty. When full, the cache evicts entries that had no hits and retains the rest, up to half of
    its capacity.
    """

    def __init__(self, max_words: int = MAX_WORDS):
        self._words = _ByteStringBuffer(max_words, _WORD_BYTES)
        self._ids = _ByteStringBuffer(max_words, _ID_BYTES)
        self._rows = np.full(max_words * _SLOTS_PER_WORD, -1, np.int32)
        self._reused = np.zeros(max_words, bool)

    def find(self, words: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of cache hits and the token ids for those hits."""
        rows = self._rows[self._slots(words)]
        is_hit = rows >= 0
        matches = pc.equal(
            self._words.take(rows[is_hit]), words.filter(is_hit).cast(pa.large_binary())
        )
        is_hit[is_hit.copy()] = matches.to_numpy(zero_copy_only=False)
        self._reused[rows[is_hit]] = True
        return is_hit, self._ids.take(rows[is_hit])

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache as many of the words as fit, evicting entries first if needed."""
        cacheable = pc.less_equal(
            pc.add(pc.binary_length(words), pc.binary_length(ids)), _MAX_ENTRY_BYTES
        )
        words = words.filter(cacheable)
        ids = ids.filter(cacheable)
        if min(self._words.fitting(words), self._ids.fitting(ids)) < len(words):
            reused_rows = np.flatnonzero(self._reused)
            retained = self._words.take(reused_rows), self._ids.take(reused_rows)
            self._words.count, self._ids.count, self._rows[:], self._reused[:] = (
                0,
                0,
                -1,
                False,
            )
            self._append(*retained, share=0.5)
        self._append(words, ids)

    def _append(self, words: pa.Array, ids: pa.Array, share: float = 1.0) -> None:
        count = min(self._words.fitting(words, share), self._ids.fitting(ids, share))
        self._rows[self._slots(words[:count])] = self._words.count + np.arange(count)
        self._words.extend(words[:count])
        self._ids.extend(ids[:count])

    def _slots(self, words: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(
            pc.binary_slice(words.cast(pa.large_binary()), 0, len(_BYTE_WEIGHTS))
        )
        byte_positions = np.arange(len(data)) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        hashes = np.add.reduceat(data * _BYTE_WEIGHTS[byte_positions], offsets[:-1])
        return (hashes >> 32) % len(self._rows)


class _ByteStringBuffer:
    """Preallocated buffer of byte strings that supports appending without copying existing values."""

    def __init__(self, max_values: int, mean_bytes: int):
        self._data = np.empty(max_values * mean_bytes, np.uint8)
        self._bounds = np.zeros(max_values + 1, np.int32)
        self.count = 0

    def fitting(self, values: pa.Array, share: float = 1.0) -> int:
        """Return how many leading values can be appended without exceeding the fraction `share` of capacity."""
        end_offsets = flatten_bytes(values)[1][1:] + self._bounds[self.count]
        max_by_bytes = int(
            np.searchsorted(end_offsets, int(share * len(self._data)), "right")
        )
        return min(max_by_bytes, int(share * (len(self._bounds) - 1)) - self.count)

    def extend(self, values: pa.Array) -> None:
        """Append values. The caller must ensure that they fit."""
        (data, offsets), used_bytes = flatten_bytes(values), self._bounds[self.count]
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[self.count : self.count + len(offsets)] = used_bytes + offsets
        self.count += len(values)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return copies of the values at the given indices."""
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._data)]
        return (
            pa.Array.from_buffers(pa.binary(), self.count, buffers)
            .take(indices)
            .cast(pa.large_binary())
        )
