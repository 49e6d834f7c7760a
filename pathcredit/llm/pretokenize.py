"""Vectorized pre-tokenization: split texts into the words within which byte-level BPE merges.

The standard byte-level BPE rules apply. A word is an English contraction; a run of letters, digits
or other symbols with an optional leading space; or a run of whitespace, excluding its last
character if a word follows.
"""

import re
from collections.abc import Collection

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from pathcredit.llm.batches import unflatten_bytes, flatten_bytes

_UNKNOWN, _LETTER, _DIGIT, _MARK, _BLANK = range(5)
# Suffixes that may follow the apostrophe in a contraction.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """A pre-tokenizer that always treats each of the ``special_tokens`` as a separate word."""

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.zeros(0, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the flattened words of all texts and the index of each text's first word."""
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        special_spans = self._find_specials(raw, offsets)
        # No rule applies across the boundary of a text or a special token.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[special_spans] = True

        is_lead_byte = data & 0xC0 != 0x80
        byte_classes = self._kinds_of_bytes(raw, is_lead_byte)
        split_mask = is_boundary.copy()
        split_mask[1:-1] |= (byte_classes[1:] != byte_classes[:-1]) & (
            data[:-1] != ord(" ")
        )
        is_whitespace = byte_classes == _BLANK
        last_whitespace = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        )
        while not (at_lead_byte := is_lead_byte[last_whitespace]).all():
            last_whitespace -= ~at_lead_byte
        split_mask[last_whitespace] = True

        _split_contractions(data, is_boundary, split_mask)
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        starts = np.flatnonzero(split_mask)
        return unflatten_bytes(data, starts), np.searchsorted(starts, offsets)

    def _find_specials(self, raw: bytes, offsets: np.ndarray) -> np.ndarray:
        spans = []
        if self._special.search(raw):
            for start, end in zip(offsets, offsets[1:]):
                spans += [
                    match.span() for match in self._special.finditer(raw, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _kinds_of_bytes(self, raw: bytes, is_lead_byte: np.ndarray) -> np.ndarray:
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        n_missing = int(code_points.max(initial=0)) + 1 - len(self._kinds)
        if n_missing > 0:
            self._kinds = np.pad(self._kinds, (0, n_missing))
        for code_point in np.unique(code_points[self._kinds[code_points] == _UNKNOWN]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[code_points][np.cumsum(is_lead_byte, dtype=np.int32) - 1]


def _classify_character(character: str) -> int:
    """Classify a character by probing ``tokenizers``, as Unicode versions differ on new ones."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((_LETTER, "a"), (_DIGIT, "1"), (_MARK, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _BLANK


def _split_contractions(
    data: np.ndarray, is_boundary: np.ndarray, split_mask: np.ndarray
) -> None:
    """Update ``split_mask`` so a leading apostrophe and its contraction suffix form one word."""
    apostrophes = np.flatnonzero((data == ord("'")) & split_mask[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for offset, byte in enumerate(suffix, 1):
            starts = starts[~is_boundary[starts + offset]]
            starts = starts[data[starts + offset] == byte]
        split_mask[starts + 1] = False
        split_mask[starts + 1 + len(suffix)] = True
