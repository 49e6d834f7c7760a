"""Grade documents by ordinal regression on hashed features, and filter by tail probability.

A single weight vector scores each text. Ordered thresholds convert the score into the probability
of reaching each grade, so any cutoff can be chosen after training.
"""

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.llm.batches import (
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    sliced_udf,
    to_struct_array,
    sanitize_text,
)
from pathcredit.llm.ordinal import OrdinalModel, SparseRows, fit_calibrated
from pathcredit.llm.storage import workspace
from pathcredit.llm.words import Words, hash_runs, mix, find_runs

FEATURE_BITS = 20
# Prefix lengths for stem features, which let the model generalize to unseen word forms.
STEM_BYTES = (4, 5, 6)
SAMPLE_ROWS = 8000
SAMPLE_ENTRIES = 6_000_000
RIDGE = 0.3
FOLDS = 5
# Short texts are noisy, so scores are smoothed toward the median with a prior of this many words.
PRIOR_WORDS = 16

_MODEL_SCHEMA = (
    "columns array<bigint>, weights array<double>, thresholds array<double>, "
    "origin double, slope double, typical double, converged boolean"
)
# Character class of each byte: 1 for uppercase, 2 for a digit, otherwise 0.
_BYTE_CLASSES = np.array(
    [bytes([b]).isupper() + 2 * bytes([b]).isdigit() for b in range(256)]
)


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model over hashed features, with the median score of its training sample."""

    ordinal: OrdinalModel
    typical: float = 0.0

    def tails(self, texts: pa.Array) -> pa.ListArray:
        """Return P(grade >= k) for k = 1, 2, ... per text, or all zeros if it has no words."""
        words = Words(texts)
        word_counts = np.diff(words.bounds)
        raw_scores = hashed_features(words).dot(self.ordinal.weights)
        scores = (word_counts * raw_scores + PRIOR_WORDS * self.typical) / (
            word_counts + PRIOR_WORDS
        )
        tail_probs = self.ordinal.tails(scores)
        tail_probs[word_counts == 0] = 0
        return to_list_array(
            np.arange(len(texts) + 1) * tail_probs.shape[1], tail_probs.ravel()
        )


def hashed_features(words: Words) -> SparseRows:
    """Return the square-root frequencies of hashed words, stems, word shapes and punctuation.

    A shape encodes a word's length, the classes of its first and last characters, and whether it
    repeats the previous word. A text without words has no features.
    """
    text_ids = offsets_to_parent_indices(words.bounds)
    is_repeat = np.zeros(len(text_ids), np.int64)
    is_repeat[1:] = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    classes = (
        3 * _BYTE_CLASSES[words.data[words.starts]]
        + _BYTE_CLASSES[words.data[words.ends - 1]]
    )
    shapes = np.where(
        is_repeat, 0, 9 * np.minimum(words.ends - words.starts, 24) + classes
    )

    starts, ends = find_runs(
        (words.folded == 0) & (words.data != ord(" ")), words.offsets
    )
    punct_text_ids = offsets_to_parent_indices(np.searchsorted(starts, words.offsets))
    has_words = np.diff(words.bounds)[punct_text_ids] > 0
    punct_hashes = hash_runs(words.data, starts[has_words], ends[has_words])

    features = [
        (words.hashes, text_ids),
        (mix(~shapes), text_ids),
        (punct_hashes, punct_text_ids[has_words]),
    ]
    for length in STEM_BYTES:
        has_stem = words.ends - words.starts >= length
        stems = hash_runs(
            words.folded, words.starts[has_stem], words.starts[has_stem] + length
        )
        features.append((mix(stems), text_ids[has_stem]))
    hashes, text_ids = map(np.concatenate, zip(*features))
    keys = text_ids << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64)
    keys, counts = np.unique(keys, return_counts=True)
    rows, columns = np.divmod(keys, 1 << FEATURE_BITS)
    values = np.sqrt(counts / np.bincount(text_ids)[rows])
    return SparseRows(
        np.searchsorted(rows, np.arange(len(words.bounds))), columns, values
    )


def train_quality(
    docs: DataFrame,
    ratings: DataFrame,
    n_grades: int,
    sample_rows: int = SAMPLE_ROWS,
    sample_entries: int = SAMPLE_ENTRIES,
    ridge: float = RIDGE,
    folds: int = FOLDS,
) -> QualityModel:
    """Train on the ``docs`` in ``ratings`` (``doc_id``, ``grade`` from 0 to ``n_grades - 1``).

    Rated texts are sampled whole in hashed-id order, up to ``sample_rows`` texts and
    ``sample_entries`` non-zero features. Thresholds are calibrated across ``folds``. If the fit
    reaches its iteration limit, a warning is issued and the model's ``converged`` flag is false.

    A document with multiple ratings uses the lowest grade. Null ids, null or out-of-range grades,
    and texts without words are ignored. With no training examples, the model assigns the top
    grade to every text that has words.
    """
    if n_grades < 2:
        raise ValueError("an ordinal model needs at least two grades")
    sampled_ratings = (
        ratings.where(F.col("grade").between(0, n_grades - 1))
        .groupBy("doc_id")
        .agg(F.min("grade").cast("int").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(sample_rows)
    )
    featurize = sliced_udf(_feature_lists, "columns array<int>, values array<float>")
    rated_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ratings), "doc_id"
    )
    with workspace(docs.sparkSession, "quality") as store:
        examples = store(
            rated_docs.select(
                "draw", "grade", featurize(sanitize_text("text")).alias("row")
            )
        )
        fits = (
            _bounded_sample(examples, sample_rows, sample_entries)
            .groupBy()
            .applyInArrow(
                lambda sample: _fit(sample, n_grades, ridge, folds), _MODEL_SCHEMA
            )
            .collect()
        )
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    if not fits:
        return QualityModel(OrdinalModel(weights, np.full(n_grades - 1, -np.inf)))
    (fit,) = fits
    weights[fit.columns] = fit.weights
    if not fit.converged:
        warnings.warn(
            "the quality model did not converge", RuntimeWarning, stacklevel=2
        )
    ordinal = OrdinalModel(
        weights, np.array(fit.thresholds), fit.origin, fit.slope, fit.converged
    )
    return QualityModel(ordinal, fit.typical)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_grade``, ``tail_probability`` and ``kept`` for each row.

    The tail probability is P(grade >= ``min_grade``). A row is kept if that is greater than or
    equal to ``min_probability``. Texts are not truncated. Null texts and texts without words get
    grade 0 with probability 1. Null ids and duplicate rows are preserved. Other columns are not
    read, and empty input returns no rows.
    """
    tail_prob = _get_tail_probability(F.col("tails"), model, min_grade)
    return docs.select(
        "doc_id", _predict_tail_probabilities(model).alias("tails")
    ).select(
        "doc_id",
        F.aggregate("tails", F.lit(0.0), lambda acc, p: acc + p).alias(
            "expected_grade"
        ),
        tail_prob.alias("tail_probability"),
        (tail_prob >= min_probability).alias("kept"),
    )


def filter_quality(
    docs: DataFrame, model: QualityModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as ``kept``, with all input columns."""
    return docs.where(
        _get_tail_probability(_predict_tail_probabilities(model), model, min_grade)
        >= min_probability
    )


def _predict_tail_probabilities(model: QualityModel) -> Column:
    return sliced_udf(model.tails, "array<double>")(sanitize_text("text"))


def _get_tail_probability(
    tail_probs: Column, model: QualityModel, grade: int
) -> Column:
    if not 1 <= grade <= (max_grade := len(model.ordinal.thresholds)):
        raise ValueError(f"min_grade must be from 1 to {max_grade}")
    return tail_probs[grade - 1]


def _feature_lists(texts: pa.Array) -> pa.StructArray:
    offsets, columns, values = hashed_features(Words(texts))
    return to_struct_array(
        columns=to_list_array(offsets, columns.astype(np.int32)),
        values=to_list_array(offsets, values.astype(np.float32)),
    )


def _bounded_sample(examples: DataFrame, max_rows: int, max_entries: int) -> DataFrame:
    """Return the first examples by ``draw`` within both limits. Collects sizes to the driver."""
    examples = examples.select("draw", "grade", "row.*").where(F.size("columns") > 0)
    sizes = (
        examples.groupBy("draw").agg(F.count("*"), F.sum(F.size("columns"))).collect()
    )
    sample_keys, n_rows, n_entries = np.array(sorted(sizes), np.int64).reshape(-1, 3).T
    selected = sample_keys[
        (np.cumsum(n_rows) <= max_rows) & (np.cumsum(n_entries) <= max_entries)
    ]
    cutoff = F.lit(int(selected[-1]) if len(selected) else None)
    return examples.where(F.col("draw") <= cutoff)


def _fit(sample: pa.Table, n_grades: int, ridge: float, folds: int) -> pa.Table:
    """Fit the model to the bounded sample on an executor, omitting zero weights from the result."""
    sample = sample.sort_by("draw")
    features = SparseRows(
        counts_to_offsets(pc.list_value_length(sample["columns"]).to_numpy()),
        pc.list_flatten(sample["columns"]).to_numpy(),
        pc.list_flatten(sample["values"]).to_numpy(),
    )
    grades = sample["grade"].to_numpy()
    model = fit_calibrated(features, grades, n_grades, 1 << FEATURE_BITS, ridge, folds)
    nonzero_indices = np.flatnonzero(model.weights)
    model_fields = {
        "columns": nonzero_indices,
        "weights": model.weights[nonzero_indices].astype(np.float64),
        "thresholds": model.thresholds,
        "origin": model.origin,
        "slope": model.slope,
        "typical": np.median(features.dot(model.weights)),
        "converged": model.converged,
    }
    return pa.table({name: [value] for name, value in model_fields.items()})
