"""Build the suffix array of a bounded-size shard by two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than the next suffix) are sorted by comparison. Each L-type
suffix is one byte followed by a smaller suffix, so one scan over the buckets induces their order.
Comparisons are limited to ``depth`` bytes per suffix, which bounds the cost of long repeats.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from pathcredit.llm.batches import counts_to_offsets, concat_ranges

_PAIR_BATCH_SIZE = 1 << 13


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes.

    Suffixes shorter than ``depth`` are treated as zero-padded.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    run_starts = np.flatnonzero(np.append(True, data[1:] != data[:-1]))
    run_lengths = np.diff(run_starts, append=len(data))
    run_bytes = data[run_starts]
    is_s_type_run = np.append(run_bytes[:-1] < run_bytes[1:], False)
    s_type = np.flatnonzero(np.repeat(is_s_type_run, run_lengths))
    s_type = s_type[np.argsort(data[s_type], kind="stable")]
    s_offsets = counts_to_offsets(np.bincount(data[s_type], minlength=256))
    offsets = counts_to_offsets(np.bincount(data, minlength=256))
    position_in_run = concat_ranges(0, run_lengths)
    prefixes = _prefix_view(data, depth)

    suffixes = np.empty(len(data), np.int64)
    bucket_heads = offsets[:-1].copy()
    suffixes[bucket_heads[data[-1]]] = len(data) - 1
    bucket_heads[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(offsets)):
        l_induced = _expand_runs(
            suffixes[offsets[byte] : bucket_heads[byte]], position_in_run
        )
        s_sorted = _sort_by_prefix(
            s_type[s_offsets[byte] : s_offsets[byte + 1]], prefixes
        )
        suffixes[offsets[byte] : offsets[byte + 1]] = bucket = np.concatenate(
            [l_induced, s_sorted]
        )

        l_type = bucket[(data[bucket - 1] > byte) & (bucket > 0)] - 1
        first_bytes = data[l_type]
        counts = np.bincount(first_bytes, minlength=256)
        suffixes[concat_ranges(bucket_heads, counts)] = l_type[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads += counts
    return suffixes


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous sorted suffix.

    Lengths are capped at ``depth``. If two adjacent suffixes stay adjacent after dropping a shared
    first byte, their LCP is derived from the shorter pair's (Kärkkäinen, Manzini and Puglisi,
    2009), so a long repeat is compared only once.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    previous = np.empty_like(suffixes)
    previous[suffixes] = np.append(len(data), suffixes[:-1])
    same_first_byte = (data == data.take(previous, mode="clip")) & (
        previous < len(data)
    )
    is_reducible = same_first_byte & np.append(previous[1:] == previous[:-1] + 1, False)

    irreducible = np.flatnonzero(~is_reducible)
    prefixes = _prefix_view(data, depth + 1)
    lcp = len(data) - np.maximum(irreducible, previous[irreducible])
    for start in range(0, len(irreducible), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        mismatches = (
            prefixes[irreducible[batch]] != prefixes[previous[irreducible[batch]]]
        )
        mismatches[:, depth] = True
        lcp[batch] = np.minimum(lcp[batch], mismatches.argmax(axis=1))
    match_ends = np.repeat(irreducible + lcp, np.diff(irreducible, prepend=-1))
    return np.minimum(match_ends[suffixes] - suffixes, depth)


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view with one row per suffix, holding its first ``depth`` bytes, zero-padded."""
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)


def _sort_by_prefix(starts: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
    if len(starts) < 2:
        return starts
    buffers = [None, pa.py_buffer(np.ascontiguousarray(prefixes[starts]))]
    sort_keys = pa.Array.from_buffers(
        pa.binary(prefixes.shape[1]), len(starts), buffers
    )
    return starts[pc.array_sort_indices(sort_keys).to_numpy().view(np.int64)]


def _expand_runs(run_ends: np.ndarray, position_in_run: np.ndarray) -> np.ndarray:
    """Induce a bucket's L-type suffixes by extending each run end leftwards one byte at a time."""
    counts = position_in_run[run_ends]
    distances = concat_ranges(1, counts)
    extended = np.repeat(run_ends, counts) - distances
    return np.concatenate([run_ends, extended[np.argsort(distances, kind="stable")]])
