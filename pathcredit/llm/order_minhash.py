"""Order MinHash sketches (Marçais et al., 2019) and the edit similarity they approximate.

Sketches are sampled from a text's k-mers (shingles of k consecutive words). Texts are compared by
word-level edit similarity: the fraction of matching columns in their optimal alignment, where a
substitution takes two columns. A threshold of 0.8 thus allows substituting one word in nine or
deleting one in five. Reordering passages lowers the similarity. Near duplicates must also share
k-mers: their edits may change no more k-mers than substitutions alone could.
"""

import hashlib
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from pathcredit.llm.alignment import banded_distance
from pathcredit.llm.batches import to_list_array, counts_to_offsets, to_struct_array
from pathcredit.llm.words import GOLDEN_RATIO_64, Words, mix, window_hashes

# Allows for floating-point error in products like (1 - 0.8) * 10.
ROUNDING_TOLERANCE = 1e-9
# Small enough for the ranks to stay in the CPU cache while they are scanned.
_MAX_BATCH_ELEMENTS = 1 << 16


@dataclass(frozen=True)
class OrderMinHash:
    """Computes ``sketches`` hashes per text, each over its ``picks`` smallest k-mers in text order.

    With the defaults, a long text almost always shares a sketch with a copy that has 5% of its
    words replaced, and with probability 0.97 at 10%. Reordered texts collide far less often.
    """

    kmer_words: int = 5
    similarity: float = 0.8
    picks: int = 3
    sketches: int = 48

    def __post_init__(self):
        if (
            not 0 < self.similarity <= 1
            or min(self.kmer_words, self.picks, self.sketches) < 1
        ):
            raise ValueError(
                "counts must be positive, and similarity above 0 and up to 1"
            )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's LSH ``buckets`` and a ``digest`` identifying its word sequence."""
        words = Words(texts)
        hashes32 = words.hashes.astype("<u4")
        offsets = words.bounds.tolist()
        windows = window_hashes(hashes32, self.kmer_words)
        digests = []
        kmers = []
        for row, (start, end) in enumerate(pairwise(offsets)):
            content = (
                words.hashes[start:end] if start < end else texts[row].as_py().encode()
            )
            digests.append(hashlib.blake2b(content, digest_size=16).digest())
            last_start = end - self.kmer_words
            text_kmers = (
                windows[start : last_start + 1]
                if start <= last_start
                else self._kmers(hashes32[start:end])
            )
            kmers.append(_add_occurrence_index(text_kmers))
        return to_struct_array(
            digest=pa.array(digests, pa.binary()), buckets=self._buckets(kmers)
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``words`` as packed 32-bit hashes and its ``length`` in k-mers."""
        words = Words(texts)
        sequences = np.split(words.hashes.astype("<u4"), words.bounds[1:-1])
        word_counts = np.diff(words.bounds)
        return to_struct_array(
            words=pa.array([sequence.tobytes() for sequence in sequences], pa.binary()),
            length=np.maximum(word_counts - self.kmer_words + 1, word_counts > 0),
        )

    def labelled_kmers(self, encoded: pa.Array) -> pa.ListArray:
        """Return each encoded text's k-mers, hashed with their occurrence index."""
        return _concat_to_list_array(
            [
                _hash_with_occurrence_index(self._kmers(words))
                for words in _decode(encoded)
            ]
        )

    @property
    def breakable(self) -> float:
        """The maximum number of a text's k-mers, per word, that a near duplicate may lack."""
        substitution_rate = (1 - self.similarity) / (1 + self.similarity)
        return (
            max(self.kmer_words * substitution_rate, 1 - self.similarity)
            + ROUNDING_TOLERANCE
        )

    def verify(self, left: pa.Array, right: pa.Array) -> pa.BooleanArray:
        """Check whether each pair of encoded texts is a near-duplicate match."""
        pairs = zip(_decode(left), _decode(right))
        return pa.array(
            [self._align(a, b, _multiset_overlap(a, b)) for a, b in pairs], pa.bool_()
        )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return links (``a``, ``b``) between classes with near duplicates across a tile's blocks.

        Only texts that share one of their ``buckets`` are aligned. Classes that are already
        connected are skipped, so there are fewer links than classes.
        """
        sequences = _decode(tile["words"])
        lengths = np.array([len(words) for words in sequences])
        index = _WordIndex(sequences)
        buckets = list(map(set, tile["buckets"].to_pylist()))
        classes = tile["class_id"].to_numpy().copy()
        block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))

        links = []
        for probe in np.flatnonzero(block == low):
            is_candidate = (block == high) & (classes != classes[probe])
            if low[0] == high[0]:
                is_candidate[:probe] = False
            if not is_candidate.any():
                continue
            total_words = lengths + lengths[probe]
            diff_sizes = index.unshared(probe)
            for candidate in np.flatnonzero(
                is_candidate & (diff_sizes <= self._edits(total_words))
            ):
                a, b = classes[probe], classes[candidate]
                if a == b or buckets[probe].isdisjoint(buckets[candidate]):
                    continue
                word_overlap = int(total_words[candidate] - diff_sizes[candidate]) // 2
                if self._align(sequences[probe], sequences[candidate], word_overlap):
                    links.append((a, b))
                    classes[classes == b] = a
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    @cached_property
    def _orders(self) -> np.ndarray:
        """Odd multipliers, each permuting the 64-bit integers to give a new k-mer ordering."""
        return mix(np.arange(self.sketches)) | 1

    def _kmers(self, words: np.ndarray) -> np.ndarray:
        return window_hashes(words, min(self.kmer_words, max(len(words), 1)))

    def _buckets(self, indexed_kmers: list[np.ndarray]) -> pa.ListArray:
        """Compute each text's LSH buckets from its occurrence-indexed k-mers, if it has any."""
        hashes = mix(np.concatenate(indexed_kmers))
        counts = np.array(list(map(len, indexed_kmers)))
        offsets = counts_to_offsets(counts[counts > 0])
        positions = np.zeros((len(offsets) - 1, self.picks, self.sketches), np.int64)
        for text_positions, (start, end) in zip(positions, pairwise(offsets.tolist())):
            self._pick(hashes[start:end], text_positions[: end - start])
        # A short text's unused slots are zero, so they sort first.
        positions.sort(axis=1)
        n_unused = (self.picks - np.diff(offsets))[:, None]
        buckets = np.tile(self._orders, (len(positions), 1))
        for slot in range(self.picks):
            updated = (
                buckets * GOLDEN_RATIO_64
                + hashes[offsets[:-1, None] + positions[:, slot]]
            )
            buckets = np.where(slot < n_unused, buckets, updated)
        return to_list_array(
            counts_to_offsets(self.sketches * (counts > 0)),
            buckets.ravel().view(np.int64),
        )

    def _pick(self, hashes: np.ndarray, positions: np.ndarray) -> None:
        """Fill ``positions`` with the smallest k-mers' indices, one column per permutation."""
        batch_size = max(_MAX_BATCH_ELEMENTS // len(hashes), 1)
        for start in range(0, self.sketches, batch_size):
            ranks = self._orders[start : start + batch_size, None] * hashes
            rows = np.arange(len(ranks))
            for slot_positions in positions:
                slot_positions[start : start + batch_size] = min_idx = ranks.argmin(
                    axis=1
                )
                ranks[rows, min_idx] = 2**64 - 1

    def _edits(self, total_words: np.ndarray | int) -> np.ndarray:
        """Return the maximum insertions and deletions for a pair with ``total_words`` combined."""
        return np.floor(
            (1 - self.similarity) / (1 + self.similarity) * total_words
            + ROUNDING_TOLERANCE
        )

    def _align(self, a: np.ndarray, b: np.ndarray, word_overlap: int) -> bool:
        """Check whether two word sequences are near duplicates.

        Each unshared word costs one edit, so a band near that lower bound is tried first.
        """
        total_words = len(a) + len(b)
        min_edits = total_words - 2 * word_overlap
        max_edits = int(self._edits(total_words))
        if min_edits > max_edits:
            return False
        kmers = self._kmers(a), self._kmers(b)
        kmer_overlap = _multiset_overlap(*kmers)
        if any(
            len(text_kmers) - kmer_overlap > self.breakable * len(words)
            for text_kmers, words in zip(kmers, (a, b))
        ):
            return False
        limits = sorted({min(2 * min_edits + 16, max_edits), max_edits})
        return any(banded_distance(a, b, limit) <= limit for limit in limits)


class _WordIndex:
    """An inverted index for exact symmetric differences between texts' word multisets.

    A word's posting list holds the texts that contain it or, if most do, the texts that lack it.
    Boilerplate shared by all texts therefore adds no comparison cost.
    """

    def __init__(self, sequences: list[np.ndarray]):
        n_texts = len(sequences)
        words = np.concatenate(list(map(_hash_with_occurrence_index, sequences)))
        _, words, doc_freq = np.unique(words, return_inverse=True, return_counts=True)
        is_common = 2 * doc_freq > n_texts
        common_words = np.flatnonzero(is_common)
        offsets = counts_to_offsets(list(map(len, sequences)))
        self._listed = [
            np.setxor1d(text_words, common_words, assume_unique=True)
            for text_words in np.split(words, offsets[1:-1])
        ]
        self._sizes, words = np.array(list(map(len, self._listed))), np.concatenate(
            self._listed
        )
        self._texts = np.repeat(np.arange(n_texts, dtype=np.int32), self._sizes)[
            np.argsort(words)
        ]
        self._counts = np.where(is_common, n_texts - doc_freq, doc_freq)
        self._ends = np.cumsum(self._counts)

    def unshared(self, probe: int) -> np.ndarray:
        """Return the size of each text's symmetric difference with the probe text, in words."""
        counts = self._counts[self._listed[probe]]
        ends = self._ends[self._listed[probe]]
        posting_idx = np.repeat(ends - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        overlap = np.bincount(self._texts[posting_idx], minlength=len(self._sizes))
        return self._sizes + self._sizes[probe] - 2 * overlap


def _decode(encoded: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(words, "<u4").astype(np.uint64) for words in encoded.to_pylist()
    ]


def _multiset_overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Count the words or k-mers that two texts share, including repeats."""
    a, b = np.sort(a), np.sort(b)
    occurrence_idx = np.arange(len(a)) - a.searchsorted(a)
    return int(
        np.count_nonzero(
            occurrence_idx < b.searchsorted(a, "right") - b.searchsorted(a)
        )
    )


def _hash_with_occurrence_index(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer or word with its occurrence index so that repeats are distinct."""
    return mix(_add_occurrence_index(kmers))


def _add_occurrence_index(kmers: np.ndarray) -> np.ndarray:
    """Add each k-mer's zero-based occurrence index to its high 32 bits."""
    sorted_kmers = np.sort(kmers)
    if not (sorted_kmers[1:] == sorted_kmers[:-1]).any():
        return kmers
    occurrence_idx = np.empty(len(kmers), np.uint64)
    order = np.argsort(kmers, kind="stable")
    occurrence_idx[order] = np.arange(len(kmers)) - sorted_kmers.searchsorted(
        sorted_kmers
    )
    return kmers + (occurrence_idx << 32)


def _concat_to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        counts_to_offsets([len(array) for array in arrays]),
        np.concatenate(arrays).view(np.int64),
    )
