"""A mergeable heavy-hitters summary (Misra and Gries, 1982; Agarwal et al., 2012)."""

import numpy as np

# Buffer this many entries per counter before merging, so each entry is sorted only a few times.
_BUFFER_FACTOR = 3
_LOW_32_MASK = np.uint64(2**32 - 1)


class MisraGries:
    """Approximate counts of 32-bit keys, using at most ``capacity`` counters.

    Counts are underestimated by at most ``error``, which also bounds the count of any untracked
    key. Each unit of error consumes ``capacity + 1`` units of the total count. So if the capacity
    exceeds the total count divided by a threshold, every key reaching that threshold is tracked.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.error = 0
        # Each entry packs a key into the high 32 bits and its count into the low 32 bits.
        self._entries = [np.zeros(0, np.uint64)]
        self._waiting = 0

    def add(self, keys: np.ndarray, counts: np.ndarray, error: int = 0) -> None:
        """Merge in another summary's counters and error. Use ``error=0`` for exact counts."""
        self._entries.append(_pack(keys, counts))
        self._waiting += len(keys)
        self.error += error
        if self._waiting > _BUFFER_FACTOR * self.capacity:
            self.counters()

    def counters(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge buffered entries and return the tracked keys (ascending) and their counts."""
        entries = np.concatenate(self._entries)
        entries.sort()
        keys = (entries >> 32).astype(np.uint32)
        run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
        keys = keys[run_starts]
        counts = np.add.reduceat(entries & _LOW_32_MASK, run_starts)
        if (excess := len(keys) - self.capacity) > 0:
            cutoff = np.partition(counts, excess - 1)[excess - 1]
            keys = keys[counts > cutoff]
            counts = counts[counts > cutoff] - cutoff
            self.error += int(cutoff)
        self._entries, self._waiting = [_pack(keys, counts)], 0
        return keys, counts

    def candidates(self, threshold: int) -> np.ndarray:
        """Return the tracked keys whose true count may reach the threshold."""
        keys, counts = self.counters()
        return keys[counts + self.error >= threshold]


def _pack(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint64) << 32 | np.minimum(
        counts.astype(np.uint64), _LOW_32_MASK
    )
