"""Word tokenization shared by the operators, implemented for Spark columns and Arrow buffers.

A to Z are lower-cased, and a word is a run of ASCII letters, digits and non-ASCII characters.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pathcredit.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    counts_to_offsets,
    concat_ranges,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Maps each byte to its lowercase form, or to zero if it is a word delimiter.
_CASE_FOLD_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0 for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def words_of(text: Column) -> Column:
    """Tokenize a text column into an array of words."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ mixed >> 31


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values, splitting at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each run, reading them in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(end - start, 8)])

    hashes = hash_chunk(starts, ends)
    long_runs = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_runs] - starts[long_runs] - 1) // 8
    run_idx = np.repeat(long_runs, extra_chunks)
    chunk_idx = concat_ranges(1, extra_chunks)
    np.add.at(
        hashes,
        run_idx,
        mix(
            hash_chunk(starts[run_idx] + 8 * chunk_idx, ends[run_idx])
            + chunk_idx.view(np.uint64)
        ),
    )
    return hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].astype(np.uint64)
    for offset in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + num_windows]
    return windows


class Words:
    """Tokenized texts stored as flat arrays. The words of text ``i`` start at ``bounds[i]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_bytes(texts)
        self.folded = np.frombuffer(
            self.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
        )
        self.starts, self.ends = find_runs(self.folded != 0, self.offsets)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.hashes = hash_runs(self.folded, self.starts, self.ends)

    def phrases(self, start_indices: np.ndarray, widths: np.ndarray) -> pa.Array:
        """Build phrases by joining ``widths[i]`` words from ``start_indices[i]`` with single spaces."""
        word_indices = concat_ranges(start_indices, widths)
        needs_space = word_indices > np.repeat(start_indices, widths)
        starts = self.starts[word_indices] - needs_space
        lengths = self.ends[word_indices] - starts
        phrase_bytes = np.maximum(self.folded[concat_ranges(starts, lengths)], ord(" "))
        return unflatten_bytes(
            phrase_bytes, counts_to_offsets(lengths)[counts_to_offsets(widths)]
        )
