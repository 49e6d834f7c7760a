"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random sign vector. A trigram binds its three letter vectors, each rotated
by its position, by multiplication. A text's profile bundles its trigrams by addition, and a
language's prototype bundles the profiles of its texts. The predicted language is the one whose
prototype has the highest cosine similarity.
"""

from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.llm.batches import (
    counts_to_offsets,
    offsets_to_parent_indices,
    sliced_udf,
    iter_slices,
    to_struct_array,
    sanitize_text,
)
from pathcredit.llm.words import mix

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 4096

_SLICE_BYTES = 1 << 18
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """Language names in ascending order, and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @property
    def noise(self) -> float:
        """The standard deviation of the cosine similarity between unrelated profiles."""
        return self.prototypes.shape[1] ** -0.5

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            trigrams = _TrigramCounts(texts, self.prototypes.shape[1])
            # Integer weights sum exactly, so a text's score does not depend on its batch.
            weights = np.rint(4 * np.sqrt(trigrams.counts)).astype(np.float32)
            profiles = trigrams.bundle(trigrams.texts, weights, len(texts)).astype(
                np.float64
            )
            nonzero_rows = np.flatnonzero(profiles.any(axis=1))
            cosines = _l2_normalize(profiles[nonzero_rows]) @ self.prototypes.T
            predictions[nonzero_rows] = np.array(self.languages, object)[
                cosines.round(12).argmax(axis=1)
            ]
            scores[nonzero_rows] = cosines.max(axis=1).round(12).clip(0, 1)
        return to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )


def train_languages(
    docs: DataFrame, dimensions: int = DIMENSIONS, max_languages: int = MAX_LANGUAGES
) -> LanguageModel:
    """Train one prototype per ``lang`` from the full ``text`` of its rows.

    Texts are weighted equally, and rows are not deduplicated. Rows with a null ``lang`` or no
    letters are ignored. Each partition is pre-aggregated, so a dominant language does not cause
    skew. The model must fit in each task's memory, so more than ``max_languages`` labels raise
    ``ValueError``.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                labels = batch["lang"][row_slice].dictionary_encode()
                bundles = _sum_profiles_by_label(
                    batch["text"][row_slice], labels, dimensions
                )
                for language, bundle in zip(labels.dictionary.to_pylist(), bundles):
                    sums[language] += bundle
        for language, bundle in sums.items():
            if bundle.any():
                yield pa.record_batch({"lang": [language], "bundle": [bundle]})

    language_totals = (
        docs.where(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), sanitize_text("text").alias("text"))
        .mapInArrow(aggregate_partition, "lang string, bundle array<bigint>")
        .select("lang", F.posexplode("bundle"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "bundle"
            )
        )
        .orderBy("lang")
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(language_totals) > max_languages:
        raise ValueError(f"the column lang has more than {max_languages} values")
    bundles = (
        pc.list_flatten(language_totals["bundle"]).to_numpy().reshape(-1, dimensions)
    )
    return LanguageModel(
        tuple(language_totals["lang"].to_pylist()),
        _l2_normalize(bundles.astype(np.float64)),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` for each row, using only its full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties are broken by ascending language name. Null and duplicate ids pass
    through. Other columns are not read, and empty input returns no rows.
    """
    return docs.select("doc_id", _predict_language(model).alias("found")).select(
        "doc_id", "found.*"
    )


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float | None = None,
) -> DataFrame:
    """Filter to rows predicted to be in one of ``languages`` (default: any), keeping all columns.

    Rows are dropped if they have no letters or score below ``min_score``, which defaults to three
    times the model's noise. A model with no languages drops only the rows without letters.
    """
    if not model.languages:
        return docs.where(sanitize_text("text").rlike(r"\p{L}"))
    prediction = _predict_language(model)
    is_allowed = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    threshold = 3 * model.noise if min_score is None else min_score
    return docs.where(is_allowed & (prediction["score"] >= threshold))


def _predict_language(model: LanguageModel) -> Column:
    predict = sliced_udf(model.predict, "lang_pred string, score double", _SLICE_BYTES)
    return predict(sanitize_text("text"))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _sum_profiles_by_label(
    texts: pa.Array, labels: pa.DictionaryArray, dimensions: int
) -> np.ndarray:
    """Sum normalized profiles per label, using integers so the result is order-independent."""
    trigrams = _TrigramCounts(texts, dimensions)
    totals = np.bincount(trigrams.texts, trigrams.counts)
    weights = np.rint(4096 * np.sqrt(trigrams.counts / totals[trigrams.texts]))
    label_indices = labels.indices.to_numpy()[trigrams.texts]
    return trigrams.bundle(label_indices, weights, len(labels.dictionary)).astype(
        np.int64
    )


class _TrigramCounts:
    """Sparse trigram counts with one entry per (trigram, text) pair, sorted by trigram.

    Letters are lowercased, runs of other characters collapse to one space, and each text is
    padded with a space at both ends.
    """

    def __init__(self, texts: pa.Array, dimensions: int):
        joined_text = "".join(f" {text}" for text in texts.to_pylist()) + " "
        codepoints = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32).astype(
            np.int64
        )
        unique_codepoints = np.flatnonzero(np.bincount(codepoints))
        normalized = [
            ord(c.lower()[0] if c.isalpha() else " ")
            for c in map(chr, unique_codepoints)
        ]
        alphabet, alphabet_indices = np.unique(normalized, return_inverse=True)
        codepoint_to_index = np.zeros(unique_codepoints[-1] + 1, np.int64)
        codepoint_to_index[unique_codepoints] = alphabet_indices

        letters = codepoint_to_index[codepoints]
        keep_indices = np.flatnonzero(np.append(letters[:-1] | letters[1:], 1))
        offsets = counts_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        text_indices = offsets_to_parent_indices(np.searchsorted(keep_indices, offsets))
        letters = letters[keep_indices]
        alphabet_size = len(alphabet)
        trigram_ids = (
            letters[:-2] * alphabet_size + letters[1:-1]
        ) * alphabet_size + letters[2:]
        keys = (trigram_ids * len(texts) + text_indices[1:])[
            text_indices[:-1] == text_indices[1:]
        ]
        keys, self.counts = np.unique(keys, return_counts=True)
        self._trigrams, self.texts = np.divmod(keys, len(texts))

        lanes = np.arange(dimensions // 64)
        self._letter_bits = mix(alphabet[:, None] << 32 | lanes).view(np.uint8)

    def bundle(
        self, row_indices: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Sum the weighted trigram vectors into ``n_rows`` rows, grouped by ``row_indices``."""
        run_starts = np.flatnonzero(np.diff(self._trigrams, prepend=-1))
        offsets = np.append(run_starts, len(self._trigrams))
        negative_sums = np.zeros(
            (n_rows, 8 * self._letter_bits.shape[1]), weights.dtype
        )
        for start in range(0, len(run_starts), _TRIGRAM_BATCH_SIZE):
            batch_offsets = offsets[start : start + _TRIGRAM_BATCH_SIZE + 1]
            entries = slice(batch_offsets[0], batch_offsets[-1])
            n_cols = len(batch_offsets) - 1
            flat_indices = row_indices[entries] * n_cols + offsets_to_parent_indices(
                batch_offsets
            )
            weight_matrix = np.bincount(
                flat_indices, weights[entries], n_rows * n_cols
            ).reshape(n_rows, n_cols)
            bits = self._bind(self._trigrams[batch_offsets[:-1]])
            negative_sums += weight_matrix.astype(weights.dtype) @ bits.astype(
                weights.dtype
            )
        return np.bincount(row_indices, weights, n_rows)[:, None] - 2 * negative_sums

    def _bind(self, trigrams: np.ndarray) -> np.ndarray:
        """Return trigram bit vectors. A set bit encodes -1, so multiplication becomes XOR."""
        packed_bits = 0
        for position in range(3):
            trigrams, letter = np.divmod(trigrams, len(self._letter_bits))
            packed_bits = packed_bits ^ np.roll(
                self._letter_bits[letter], position, axis=1
            )
        return np.unpackbits(packed_bits, axis=1)
