"""Cache token ids per task, so each distinct word is encoded once and lookups are vectorized."""

import json
import os
import string
from collections.abc import Callable
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pathcredit.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
)

CACHED_WORDS = 1 << 20
MAX_CACHE_BYTES = 1 << 26

_WORDS_PER_LINE = 512
_PROBE_TEXT = " It's  one\ttest,\n\n12 Words\r\n(Déjà) 'twas . OK!"
_LETTER, _BLANK, _MARK = 1, 2, 3
_BYTE_CLASSES = bytes(
    _LETTER * (c in string.ascii_letters)
    + _BLANK * (c in string.whitespace)
    + _MARK * (c in string.punctuation)
    for c in map(chr, range(256))
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Cache of token ids keyed by word. When it is full, the newer half is evicted."""

    def __init__(self):
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self,
        words: pa.Array,
        offsets: np.ndarray,
        encode_misses: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return the token ids of each text, where ``offsets`` delimits the texts in ``words``."""
        while len(self._words) > CACHED_WORDS or self._words.nbytes > MAX_CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        dict_encoded = words.cast(pa.large_binary()).dictionary_encode()
        # Build the hash table on the batch's few distinct words and probe it with the larger cache.
        matches = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        slots = np.full(len(dict_encoded.dictionary), -1)
        slots[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        if len(misses := dict_encoded.dictionary.filter(slots < 0)):
            slots[slots < 0] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays([self._ids, encode_misses(misses)])
            self._words = pa.concat_arrays([self._words, misses])
        ids = self._ids.take(slots).take(dict_encoded.indices)
        return to_list_array(ids.offsets.to_numpy()[offsets], ids.values)


class LibraryEncoder:
    """Encodes texts with the ``tokenizers`` library, adding no special tokens.

    ``by_word`` enables caching so each distinct word is encoded only once. It requires a tokenizer
    that lowercases, drops whitespace and splits letters from punctuation. A ``ValueError`` is
    raised if per-word and whole-text encoding disagree on a probe text.
    """

    def __init__(self, path: str, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._cache = WordCache() if by_word else None
        added_tokens = json.loads(self._definition)["added_tokens"]
        self._specials = [token["content"].encode().lower() for token in added_tokens]
        if by_word:
            probe = pa.array([_PROBE_TEXT])
            if self(probe) != self._encode_texts(probe):
                raise ValueError(
                    f"{path} does not encode words independently of white space"
                )
            # Drop the cached tokenizer; each task rebuilds it from the JSON definition.
            del self._tokenizer

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return self._encode_texts(texts)
        return self._cache.encode(*self._split(texts), self._encode_words)

    def _encode_texts(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            [encode(text).ids for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts before whitespace, normalizing words where safe to reduce cache misses.

        An ASCII letter followed by another ASCII character has no combining accent, so it can be
        lowercased and split from trailing punctuation. Normalization is skipped if it could create
        or break a special token.
        """
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        byte_classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.append(byte_classes == _BLANK, True)
        is_boundary[offsets] = True
        lowercased = raw.lower()
        if not any(special in lowercased for special in self._specials):
            is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
                byte_classes[1:] == _MARK
            )
            before_non_ascii = np.flatnonzero(data[1:] >= 0x80)
            normalized = np.frombuffer(
                bytearray(lowercased.replace(b"\n", b" ")), np.uint8
            )
            normalized[before_non_ascii] = data[before_non_ascii]
            data = normalized
        word_starts = np.flatnonzero(is_boundary)
        return unflatten_bytes(data, word_starts), np.searchsorted(word_starts, offsets)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each batch of words as one line for speed, then split the ids by word offset."""
        id_batches = []
        for i in range(0, len(words), _WORDS_PER_LINE):
            batch = pc.ascii_trim_whitespace(
                words[i : i + _WORDS_PER_LINE].cast("large_string")
            )
            line = " ".join(batch.to_numpy(zero_copy_only=False))
            encoded = self._tokenizer.encode(line, add_special_tokens=False)
            word_starts = counts_to_offsets(pc.utf8_length(batch).to_numpy() + 1)
            id_offsets = np.searchsorted(
                [end for _, end in encoded.offsets], word_starts, "right"
            )
            id_batches.append(
                to_list_array(id_offsets, np.array(encoded.ids, np.int32))
            )
        return pa.concat_arrays(id_batches)
