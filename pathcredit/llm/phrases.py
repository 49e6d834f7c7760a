"""Vectorized phrase (n-gram) fingerprinting and exact counting for a batch of texts.

ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, and
segments into words at spaces and tabs. A phrase is a sequence of consecutive words within one
segment, keyed by the language of its text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pathcredit.llm.batches import unflatten_bytes, flatten_bytes, counts_to_offsets
from pathcredit.llm.words import GOLDEN_RATIO_64, hash_runs, mix, find_runs

_LETTER, _BLANK, _STOP = range(3)
_BYTE_CLASSES = bytes(
    _STOP if byte in b".,;:!?\n\v\f\r" else _BLANK if byte in b" \t" else _LETTER
    for byte in range(256)
)


class Phrases:
    """The words of a batch of texts, flattened and dictionary-encoded."""

    def __init__(self, texts: pa.Array, languages: pa.Array):
        data, offsets = flatten_bytes(texts)
        lowercased = data.tobytes().lower()
        byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASSES), np.uint8)
        starts, ends = find_runs(byte_classes == _LETTER, offsets)
        letters = np.frombuffer(lowercased, np.uint8)[byte_classes == _LETTER]
        words = unflatten_bytes(
            letters, counts_to_offsets(ends - starts)
        ).dictionary_encode()
        self.spellings = words.dictionary.cast(pa.string())
        self.words = words.indices.to_numpy()

        languages = languages.dictionary_encode()
        word_offsets = np.searchsorted(starts, offsets)
        self.languages = languages.dictionary
        self.language = np.repeat(languages.indices.to_numpy(), np.diff(word_offsets))

        # Whether each word is in the same segment as the previous word.
        self.continues = np.ones(len(starts) + 1, bool)
        self.continues[word_offsets] = False
        self.continues[
            np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP))
        ] = False
        salts = mix(_hash_strings(self.languages))
        self.hashes = _hash_strings(self.spellings)[self.words] ^ salts[self.language]

    def fingerprints(self, max_words: int) -> Iterator[np.ndarray]:
        """Yield the 64-bit hashes of all phrase occurrences, one array per phrase length."""
        hashes = np.zeros_like(self.hashes)
        in_segment = np.ones(len(self.words), bool)
        for offset in range(max_words):
            hashes = _extend_phrase_hashes(hashes, self.hashes[offset:])
            yield hashes[in_segment]
            hashes = hashes[:-1]
            in_segment = in_segment[:-1] & self.continues[offset + 1 : -1]

    def counts(
        self, max_words: int, hash_filter: Callable[[np.ndarray], np.ndarray]
    ) -> Iterator[pa.Table]:
        """Yield ``lang``, ``phrase`` and ``count`` for the phrases that pass ``hash_filter``.

        A phrase is considered only if its subphrases also pass. Phrases are grouped by their
        word ids, so hash collisions never merge two counts.
        """
        starts = np.arange(len(self.words))
        hashes = np.zeros_like(self.hashes)
        phrase_ids = self.language
        for offset in range(max_words):
            hashes = _extend_phrase_hashes(hashes, self.hashes[starts + offset])
            mask = hash_filter(hashes)
            starts, hashes = starts[mask], hashes[mask]
            keys = (
                phrase_ids[mask].astype(np.int64) * len(self.spellings)
                + self.words[starts + offset]
            )
            phrase_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
            counts = np.bincount(phrase_ids)
            representatives = np.empty(len(counts), np.int64)
            representatives[phrase_ids] = np.arange(len(starts))
            yield self._spell(starts[representatives], offset + 1, counts)

            is_valid_suffix = np.zeros(len(self.continues), bool)
            is_valid_suffix[starts] = self.continues[starts]
            can_extend = is_valid_suffix[starts + 1]
            starts = starts[can_extend]
            hashes = hashes[can_extend]
            phrase_ids = phrase_ids[can_extend]

    def _spell(self, starts: np.ndarray, n_words: int, counts: np.ndarray) -> pa.Table:
        words = (
            self.spellings.take(self.words[starts + offset])
            for offset in range(n_words)
        )
        columns = {
            "lang": self.languages.take(self.language[starts]),
            "phrase": pc.binary_join_element_wise(*words, " "),
            "count": counts,
        }
        return pa.table(columns)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(strings)
    return hash_runs(data, offsets[:-1], offsets[1:])


def _extend_phrase_hashes(
    phrase_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    return (phrase_hashes ^ phrase_hashes >> 32) * GOLDEN_RATIO_64 + word_hashes
