"""Test language identification and quality grading on held-out data and edge cases."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pathcredit.llm import jobs, language, ordinal, quality
from pathcredit.llm.ordinal import SparseRows, fit_calibrated, fit_ordinal
from pathcredit.llm.tables import CLEAN, JUNK, read_ratings, read_table
from pathcredit.llm.words import mix
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

ALPHABETS = {"aa": "aeilmnst", "bb": "aeiknort", "cy": "абвгдежз"}


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(
        collect_tuples(
            read_table(spark, medium_dir, "documents").select("doc_id", "lang")
        )
    )
    rows = collect_tuples(jobs.language_id(spark, medium_dir))
    assert sorted(row[0] for row in rows) == sorted(labels)
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, _, _ in rows
    )
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.98
    )


def test_language_id_handles_edge_cases(spark):
    labelled = [
        (n, generate_text(n, 60, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for n in range(20)
    ]
    labelled += [(None, "no label", None), (1, None, "silent"), (2, "123", "silent")]
    train_df = make_df(spark, labelled, f"{DOCS_SCHEMA}, lang string")
    model = language.train_languages(train_df)
    assert model.languages == tuple(ALPHABETS)
    assert (
        language.train_languages(train_df.repartition(5)).prototypes == model.prototypes
    ).all()

    mostly_cyrillic = (
        generate_text(50, 100, ALPHABETS["aa"])
        + generate_text(51, 90_000, ALPHABETS["cy"]).upper()
    )
    rows = [(1, None), (2, ""), (3, "12 + 34 ²"), (4, mostly_cyrillic)]
    rows += [
        (None, generate_text(52, 40, ALPHABETS["aa"])),
        *[(5, generate_text(53, 40, ALPHABETS["bb"]))] * 2,
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, (6, "你好世界和平")], DOCS_SCHEMA)
    )
    predictions_df = language.identify_languages(docs_df, model).where(
        "doc_id IS DISTINCT FROM 6"
    )
    assert_same_rows(
        predictions_df.selectExpr("doc_id", "lang_pred", "sign(score)"),
        [
            *((n, "und", 0) for n in (1, 2, 3)),
            (4, "cy", 1),
            (None, "aa", 1),
            *[(5, "bb", 1)] * 2,
        ],
    )
    filtered_df = language.filter_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(4,), (None,), (5,), (5,)])
    assert collect_tuples(
        language.filter_languages(docs_df, model, ["cy"]).select("doc_id")
    ) == [(4,)]


def test_language_id_uses_letter_order_and_breaks_ties_alphabetically(spark):
    labelled = [("abc abc", "twin"), ("abc abc", "forward"), ("cba cba", "reverse")]
    train_df = make_df(spark, labelled, "text string, lang string")
    predictions = language.train_languages(train_df).predict(
        pa.array(["ABC, abc!", "cba"])
    )
    assert predictions.field("lang_pred").to_pylist() == ["forward", "reverse"]
    assert predictions.field("score")[0].as_py() == pytest.approx(1, abs=0.01)
    with pytest.raises(ValueError, match="more than 2 values"):
        language.train_languages(train_df, max_languages=2)


def test_language_scores_match_hypervector_reference(spark):
    def encode_letter(letter, shift):
        hash_bytes = mix(ord(letter) << 32 | np.arange(4)).view(np.uint8)
        return 1 - 2 * np.roll(np.unpackbits(hash_bytes), 8 * shift).astype(int)

    def encode_text(text, weight_fn):
        padded = f" {' '.join(re.findall('[a-zé]+', text.lower()))} "
        trigram_counts = Counter(zip(padded, padded[1:], padded[2:]))
        return sum(
            weight_fn(count, trigram_counts.total())
            * encode_letter(a, 2)
            * encode_letter(b, 1)
            * encode_letter(c, 0)
            for (a, b, c), count in trigram_counts.items()
        )

    labelled = [
        (generate_text(n, 30, ALPHABETS[lang]), lang)
        for lang in ("aa", "bb")
        for n in range(3)
    ]
    prototypes = dict.fromkeys(("aa", "bb"), 0)
    for text, lang in labelled:
        prototypes[lang] += encode_text(
            text, lambda count, total: round(4096 * (count / total) ** 0.5)
        )
    model = language.train_languages(
        make_df(spark, labelled, "text string, lang string"), 256
    )
    texts = [
        generate_text(9, 50, ALPHABETS["aa"]),
        f"É, 12 {generate_text(8, 20, ALPHABETS['bb']).title()}!",
    ]
    for text, prediction in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        vector = encode_text(text, lambda count, _: round(4 * count**0.5))
        score, lang = max(
            (
                vector @ prototype / np.linalg.norm(vector) / np.linalg.norm(prototype),
                lang,
            )
            for lang, prototype in prototypes.items()
        )
        assert prediction == {"lang_pred": lang, "score": pytest.approx(score)}


def test_ordinal_fit_maximises_likelihood_or_reports_non_convergence(monkeypatch):
    rng = np.random.default_rng(3)
    values = rng.normal(size=400)
    grades = np.searchsorted([-1, 1], 2 * values + rng.logistic(size=400))
    rows = SparseRows(np.arange(401), np.zeros(400, int), values)

    def compute_tail_probs(logit, thresholds):
        return [1 / (1 + math.exp(threshold - logit)) for threshold in thresholds]

    def compute_log_likelihood(weight, *thresholds):
        tail_probs = (
            [1, *compute_tail_probs(weight * value, thresholds), 0] for value in values
        )
        return sum(
            math.log(tail[grade] - tail[grade + 1])
            for tail, grade in zip(tail_probs, grades)
        )

    fitted_params = np.concatenate(fit_ordinal(rows, grades, 3, 1, ridge=1e-6)[:2])
    perturbed_params = fitted_params + 0.03 * np.vstack([np.eye(3), -np.eye(3)])
    assert all(
        compute_log_likelihood(*params) < compute_log_likelihood(*fitted_params)
        for params in perturbed_params
    )
    model = fit_calibrated(rows, grades, 3, 1, 1e-6, 2)
    expected = compute_tail_probs(
        model.slope * math.asinh(0.7 - model.origin), model.thresholds
    )
    assert model.converged and model.tails(np.array([0.7]))[0] == pytest.approx(
        expected
    )
    monkeypatch.setattr(ordinal, "_MAX_STEPS", 2)
    assert not fit_calibrated(rows, grades, 3, 1, 1e-6, 2).converged


def test_ordinal_fit_recovers_known_parameters():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    grades = np.searchsorted(
        [-1, 0.5, 2], features @ [2, -1] + rng.logistic(size=20_000)
    )
    rows = SparseRows(2 * np.arange(20_001), np.tile([0, 1], 20_000), features.ravel())
    weights, thresholds, converged = fit_ordinal(rows, grades, 4, 3, ridge=0.01)
    assert converged
    assert fit_calibrated(rows, grades, 4, 3, 0.01, 2).weights == pytest.approx(weights)
    assert weights == pytest.approx([2, -1, 0], abs=0.1)
    assert thresholds == pytest.approx([-1, 0.5, 2], abs=0.1)


def test_calibration_does_not_overfit_noise():
    rng = np.random.default_rng(2)

    def generate_noise(count):
        columns = rng.integers(2000, size=100 * count)
        return SparseRows(100 * np.arange(count + 1), columns, np.ones(len(columns)))

    model = fit_calibrated(
        generate_noise(600), (rng.random(600) < 0.9).astype(int), 2, 2000, 0.01, 5
    )
    assert model.tails(generate_noise(500).dot(model.weights)) == pytest.approx(
        0.9, abs=0.1
    )


@pytest.mark.parametrize("grades", [[2], [0, 2], [2, 2, 2]])
def test_calibration_handles_fewer_rows_than_folds(grades):
    count = len(grades)
    rows = SparseRows(np.arange(count + 1), np.arange(count), np.ones(count))
    model = fit_calibrated(rows, np.array(grades), 3, count, 0.3, 5)
    assert model.tails(np.zeros(1)).sum() == pytest.approx(np.mean(grades), abs=0.1)


def test_quality_model_generalises_to_unseen_word_forms(spark):
    def make_text(seed):
        # A synthetic offensive word, with suffixes unique to each document.
        offensive_words = [
            f"grawl{suffix}{seed}"
            for suffix in generate_words(seed, 3 * (seed % 7 == 0))
        ]
        filler = [f"{word}{seed}" for word in generate_words(-seed, 60)]
        return " ".join(filler + offensive_words)

    docs_df = make_df(spark, [(n, make_text(n)) for n in range(600)], DOCS_SCHEMA)
    ratings_df = docs_df.where("doc_id < 300").selectExpr(
        "doc_id", "int(doc_id % 7 > 0) AS grade"
    )
    filtered_df = quality.filter_quality(
        docs_df, quality.train_quality(docs_df, ratings_df, 2), 1
    )
    assert_same_rows(filtered_df.select("doc_id"), [(n,) for n in range(600) if n % 7])


def test_quality_model_separates_held_out_junk_and_clean_documents(spark, medium_dir):
    docs_df = read_table(spark, medium_dir, "documents")
    ratings_df = read_ratings(spark, medium_dir)
    model = quality.train_quality(docs_df, ratings_df.where("doc_id % 3 > 0"), 3)
    graded_df = quality.grade_documents(docs_df, model, CLEAN).where("doc_id % 3 = 0")
    eval_df = graded_df.join(ratings_df, "doc_id").selectExpr(
        "grade", "expected_grade", "int(kept) AS k"
    )
    _, mean_grades, keep_rates = zip(
        *sorted(collect_tuples(eval_df.groupBy("grade").avg("expected_grade", "k")))
    )
    assert list(mean_grades) == sorted(mean_grades)
    assert keep_rates[JUNK] < 0.1 and keep_rates[CLEAN] > 0.97


def test_quality_grading_handles_edge_cases(spark):
    def make_text(seed, grade, length=40):
        words = generate_text(seed, length).split() + ["superb"] * (
            grade * length // 10
        )
        return " ".join(random.Random(seed).sample(words, len(words)))

    train_rows = [(n, make_text(n, n % 3)) for n in range(150)]
    grades = [(n, n % 3) for n in range(150)] + [
        (None, 2),
        (0, 2),
        (1, None),
        (2, 9),
        (999, 0),
    ]
    ratings_df = make_df(spark, grades, "doc_id bigint, grade int")
    model = quality.train_quality(
        make_df(spark, train_rows, DOCS_SCHEMA), ratings_df, 3, sample_rows=120
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, make_text(204, 0)),
        (5, make_text(205, 1)),
    ]
    rows += [(None, make_text(206, 2, 200_000)), *[(7, make_text(207, 2))] * 2]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    graded_df = quality.grade_documents(docs_df, model, 2)
    assert_same_rows(
        graded_df.selectExpr("doc_id", "round(expected_grade)", "kept"),
        [
            *((n, n // 5, False) for n in range(1, 6)),
            (None, 2, True),
            *[(7, 2, True)] * 2,
        ],
    )
    assert_same_rows(
        quality.filter_quality(docs_df, model, 1), collect_tuples(docs_df)[4:]
    )

    untrained_model = quality.train_quality(
        make_df(spark, train_rows, DOCS_SCHEMA), ratings_df, 3, sample_entries=0
    )
    assert_same_rows(
        quality.filter_quality(docs_df, untrained_model, 2), collect_tuples(docs_df)[3:]
    )
    single_grade_model = quality.train_quality(
        make_df(spark, train_rows, DOCS_SCHEMA), ratings_df.where("grade = 1"), 3
    )
    assert_same_rows(
        quality.filter_quality(docs_df, single_grade_model, 1),
        collect_tuples(docs_df)[3:],
    )
