"""Bit-parallel banded sequence alignment (Allison and Dix, 1986; Hyyrö, 2004)."""

import numpy as np

# Minimum and maximum rows per strip. Bitmask memory is at worst quadratic in the row count.
STRIP_ROWS = 256, 8192


def banded_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> int:
    """Return the insertion/deletion distance from ``a`` to ``b``, capped at ``max_edits + 1``.

    An alignment with at most ``max_edits`` edits stays within ``max_edits + 1`` diagonals. The DP
    table is therefore split into row strips, each computing only the columns that overlap the band.
    """
    a, b = _strip_common_affixes(*((a, b) if len(a) >= len(b) else (b, a)))
    length_diff = len(a) - len(b)
    if length_diff > max_edits or not len(b):
        return min(length_diff, max_edits + 1)
    margin = (max_edits - length_diff) // 2
    height = min(max(2 * max_edits, STRIP_ROWS[0]), STRIP_ROWS[1])

    rows, columns = a.tolist(), b.tolist()
    # 1 for each column where the longest common subsequence (LCS) with the processed rows grows.
    deltas = [0] * len(columns)
    for start in range(0, len(rows), height):
        band = slice(max(start - length_diff - margin, 0), start + height + margin)
        deltas[band] = _propagate_carries(
            rows[start : start + height], columns[band], deltas[band]
        )
    return min(len(a) + len(b) - 2 * sum(deltas), max_edits + 1)


def _propagate_carries(
    rows: list[int], columns: list[int], prev_deltas: list[int]
) -> list[int]:
    """Propagate per-column LCS deltas through one strip. Each delta is an addition's carry bit."""
    match_masks: dict[int, int] = {}
    for row, symbol in enumerate(rows):
        match_masks[symbol] = match_masks.get(symbol, 0) | 1 << row

    # ``state`` has a 0 bit for each row where the LCS length increases by one.
    state = all_ones = (1 << len(rows)) - 1
    deltas = []
    for symbol, carry in zip(columns, prev_deltas):
        matched = state & match_masks.get(symbol, 0)
        total = state + matched + carry
        deltas.append(total > all_ones)
        state = total & all_ones | state - matched
    return deltas


def _strip_common_affixes(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for _ in range(2):
        mismatches = np.flatnonzero(a[: len(b)] != b)
        prefix_length = mismatches[0] if len(mismatches) else len(b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    return a, b
