"""Encode texts to byte-level BPE token ids, and decode ids back to texts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pathcredit.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    counts_to_offsets,
    sliced_udf,
    iter_slices,
    sanitize_text,
)
from pathcredit.llm.merges import MergeTable
from pathcredit.llm.pretokenize import WordSplitter
from pathcredit.llm.token_cache import WordCache

_SLICE_BYTES = 1 << 21


class BytePairCodec:
    """BPE codec that matches the ``tokenizers`` library's output for the file at ``path``."""

    def __init__(self, path: str):
        self._merges = MergeTable(path)
        self._splitter = WordSplitter(self._merges.specials)
        self._cache = WordCache()
        unknown_token = pa.array([b""], pa.large_binary())
        self._spellings = pa.concat_arrays([self._merges.spellings, unknown_token])

    def encode(self, text_col: str) -> Column:
        """Encode a text column to token ids without truncation. Null or empty text yields no ids.

        Special tokens are not added, but any that appear in the text are encoded to their ids.
        """
        # Mark as nondeterministic so the optimizer does not rerun the UDF for each use of the ids.
        encode_udf = sliced_udf(
            self.encode_texts, "array<int>", _SLICE_BYTES
        ).asNondeterministic()
        return encode_udf(sanitize_text(text_col))

    def decode(self, ids_col: str) -> Column:
        """Decode a column of token ids to text, keeping special tokens. Null yields empty text.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        return sliced_udf(self.decode_lists, "string")(ids_col)

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts. Executor-side kernel for :meth:`encode`."""
        return self._cache.encode(
            *self._splitter.split(texts), self._merges.encode_words
        )

    def decode_lists(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode an Arrow array of token id lists. Executor-side kernel for :meth:`decode`."""
        tokens, row_offsets = _flatten_token_ids(token_ids)
        data, offsets = flatten_bytes(
            self._spellings.take(np.minimum(tokens, self._merges.size))
        )
        text_bytes = unflatten_bytes(data, offsets[row_offsets]).cast(pa.binary())
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            )


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded`` text.

    ``packed_ids`` holds the same ids as little-endian unsigned 32-bit integers. Texts are encoded
    in full and null text is treated as empty. Merges of equal rank are applied leftmost first.
    Rows with null ids and duplicate rows are preserved. Other columns are ignored, and empty input
    produces empty output. Does not shuffle.
    """

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
                ids = codec.encode_texts(batch["text"][row_slice])
                tokens, offsets = _flatten_token_ids(ids)
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "token_ids": ids,
                    "n_tokens": np.diff(offsets),
                    "decoded": codec.decode_lists(ids),
                    "packed_ids": unflatten_bytes(
                        tokens.view(np.uint8), 4 * offsets
                    ).cast(pa.binary()),
                }
                yield pa.record_batch(columns)

    texts_df = docs.select(
        docs["doc_id"].cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts_df.mapInArrow(
        round_trip,
        "doc_id bigint, token_ids array<int>, n_tokens bigint, decoded string, packed_ids binary",
    )


def _flatten_token_ids(token_ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    tokens = token_ids.flatten().fill_null(-1).to_numpy().astype("<u4")
    return tokens, counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
