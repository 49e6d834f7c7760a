"""Test frequent phrase counts and collocation ranking against brute-force n-gram counts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pathcredit.llm import collocations, jobs
from pathcredit.llm.misra_gries import MisraGries
from pathcredit.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

TEXTS_SCHEMA = "text string, lang string"


def count_ngrams(rows):
    counts = defaultdict(Counter)
    for text, lang in rows:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            lang_counts[()] += len(words)
            for size in range(1, 6):
                lang_counts.update(
                    words[start : start + size]
                    for start in range(len(words) - size + 1)
                )
    return counts


def rank_collocations(rows, min_count, top_k):
    for lang, counts in count_ngrams(rows).items():
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram in candidates
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + 1)
            if end - start < len(ngram) and counts[ngram] >= counts[ngram[start:end]]
        }
        scored = []
        for words in candidates - subsumed:
            splits = [
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            numerator = 1000 * counts[words] * counts[()]
            score, _, *split_counts = min(
                (numerator // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append(
                (" ".join(words), counts[words], *split_counts, counts[()], score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


def make_edge_case_rows():
    rng = random.Random(1)
    fragments = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "a\0",
        "\U0001f642",
        "Ａ",
        "new york",
        "x y z w v u",
    ]
    separators = [
        *"       \t",
        "  ",
        ". ",
        ",",
        "\n",
        "\x0b",
        "\x0c",
        "\r",
        "\xa0",
        "-",
        " ?! ",
    ]

    def make_text():
        return "".join(
            rng.choice(fragments) + rng.choice(separators)
            for _ in range(rng.randint(0, 60))
        )

    rows = [
        (make_text(), rng.choice(["en", "en", "EN", "", "und", None]))
        for _ in range(150)
    ]
    rows += [(text, "odd") for text in EDGE_CASE_TEXTS] * 4 + [
        (None, "en"),
        (None, "silent"),
    ]
    return [
        *rows,
        ("echo " * 300_000 + generate_text(1, 200_000), "long"),
        ("lone", "rare"),
    ]


def test_merged_summaries_keep_every_frequent_key():
    keys = np.random.default_rng(1).zipf(1.1, 60_000).astype(np.uint32)
    exact_counts = Counter(keys.tolist())
    threshold = 50
    merged = MisraGries(len(keys) // threshold + 1)
    for partition in np.split(keys, 6):
        summary = MisraGries(merged.capacity)
        for batch in np.split(partition, 100):
            summary.add(batch, np.ones(len(batch), int))
        merged.add(*summary.counters(), summary.error)
    estimates = dict(zip(*(values.tolist() for values in merged.counters())))
    assert (
        len(estimates) <= merged.capacity < len(exact_counts) / 10
        and 0 < merged.error < threshold
    )
    assert all(
        0 <= count - estimates.get(key, 0) <= merged.error
        for key, count in exact_counts.items()
    )
    frequent_keys = {key for key, count in exact_counts.items() if count >= threshold}
    assert frequent_keys <= set(merged.candidates(threshold).tolist())


def test_summary_retains_key_at_threshold_among_many_singletons():
    summary = MisraGries(100 * 400 // 100 + 1)
    for batch in np.arange(1, 100 * 399 + 1).reshape(100, 399):
        summary.add(np.append(batch, 0), np.ones(400, int))
    assert summary.candidates(100).tolist() == [0]


@pytest.mark.parametrize("filter_bits", [25, 3], ids=["roomy filter", "full filter"])
def test_phrase_counts_are_exact_on_edge_cases(spark, monkeypatch, filter_bits):
    monkeypatch.setattr(collocations, "FILTER_BITS", filter_bits)
    rows = make_edge_case_rows()
    expected = [
        (lang, " ".join(words), count)
        for lang, counts in count_ngrams(rows).items()
        for words, count in counts.items()
        if count >= (4 if words else 1)
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, TEXTS_SCHEMA)).repartition(
        5
    )
    phrases_df = collocations.frequent_phrases(docs_df, min_count=4, counters=100_000)
    assert_same_rows(phrases_df, expected)
    assert_same_rows(
        collocations.rank_collocations(phrases_df, 40),
        list(rank_collocations(rows, 4, 40)),
    )


def test_scores_are_exact_beyond_64_bits(spark):
    total = 10**16 + 1
    left = 3 * 10**14 + 7
    right = 10**15 - 3
    joint = 2 * 10**14 + 11
    counts = [
        ("en", "", total),
        ("en", "x", left),
        ("en", "y", right),
        ("en", "x y", joint),
    ]
    counts += [
        ("de", "", total - 2),
        ("de", "x", 10**15),
        ("de", "y", 10**15),
        ("de", "x y", 10**15),
    ]
    result_df = collocations.rank_collocations(
        make_df(spark, counts, "lang string, phrase string, count bigint")
    )
    expected = [("en", 1000 * joint * total // (left * right)), ("de", 9999)]
    assert_same_rows(result_df.select("lang", "score"), expected)


def test_collocations_job_matches_reference_on_sample_data(spark, medium_dir):
    rows = collect_tuples(
        read_table(spark, medium_dir, "documents").select("text", "lang")
    )
    expected = list(rank_collocations(rows, 100, 2000))
    assert expected
    assert_same_rows(jobs.phrase_collocations(spark, medium_dir), expected)
