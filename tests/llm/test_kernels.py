"""Test executor-side array kernels against brute-force and reference implementations."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pathcredit.llm import alignment, flat_graph
from pathcredit.llm.alignment import banded_distance
from pathcredit.llm.batches import flatten_bytes, iter_slices
from pathcredit.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER
from pathcredit.llm.merges import MergeTable
from pathcredit.llm.mincut import min_cut_source_side
from pathcredit.llm.order_minhash import OrderMinHash
from pathcredit.llm.pretokenize import WordSplitter
from pathcredit.llm.token_cache import LibraryEncoder, WordCache, tokenizer_path
from pathcredit.llm.wavelet import WaveletMatrix
from pathcredit.llm.words import Words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lcs_length,
    apply_random_edits,
    generate_text,
    split_words,
)

SNIPPETS = [*"'stremvld aZ9!.\n\t  é中🙂", "  ", "'ll", "the", "<|endoftext|>"]
# Characters that Unicode normalisation composes, reorders or expands.
SNIPPETS += [*"\u0301\u0323\u0344\u0958\u1100\u1161\u11a8\u212b\u0130\u2000"]
TEXTS = st.lists(
    st.lists(st.sampled_from(SNIPPETS)).map("".join) | st.text(), min_size=1
)
fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def merges():
    return MergeTable(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def byte_library():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def word_encoders():
    path = tokenizer_path(WORD_TOKENIZER)
    return LibraryEncoder(path, by_word=True), LibraryEncoder(path)


def test_slices_cover_all_rows_and_isolate_oversized_row():
    texts = pa.array(["ab", None, "c", "x" * 50, "de", "fgh"])
    assert list(iter_slices(texts, 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
        slice(5, 6),
    ]


@fast_settings
@given(TEXTS)
def test_word_splitting_matches_reference(texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in split_words(text)]
    word_bytes = words.phrases(np.arange(len(expected)), np.ones(len(expected), int))
    assert [word.decode() for word in word_bytes.to_pylist()] == expected
    assert np.diff(words.bounds).tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize("strip_rows", [alignment.STRIP_ROWS, (1, 1), (2, 7)])
def test_banded_distance_is_exact_up_to_its_limit(monkeypatch, strip_rows):
    monkeypatch.setattr(alignment, "STRIP_ROWS", strip_rows)
    rng = random.Random(1)
    for _ in range(3000):
        symbols = range(rng.choice([2, 3, 20]))
        a = rng.choices(symbols, k=rng.randint(0, 40))
        b = [
            s
            for x in a
            for s in rng.choice([[x]] * 5 + [[], rng.choices(symbols, k=2)])
        ]
        limit = rng.randint(0, 25)
        distance = len(a) + len(b) - 2 * lcs_length(a, b)
        assert banded_distance(np.array(a), np.array(b), limit) == min(
            distance, limit + 1
        )


def test_min_cut_finds_minimum_cost_labelling():
    rng = random.Random(2)
    for _ in range(300):
        terminals = [rng.randint(-9, 9) for _ in range(rng.randint(2, 8))]
        edges = [
            (*rng.sample(range(len(terminals)), 2), rng.randint(0, 6))
            for _ in range(10)
        ]

        def compute_cost(labels):
            unary_cost = sum(
                abs(weight)
                for weight, label in zip(terminals, labels)
                if label != (weight > 0)
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        best_labels = min(
            itertools.product([False, True], repeat=len(terminals)), key=compute_cost
        )
        assert min_cut_source_side(terminals, edges) == list(best_labels)


def test_sketch_is_independent_of_other_texts_in_batch():
    # Synthetic texts with no k-mers, fewer k-mers than a sketch samples, and repeated k-mers.
    texts = [
        "",
        "?!",
        *(" ".join("abcdefghij"[:size]) for size in range(1, 11)),
        "a b " * 3000,
        "",
    ]
    minhash = OrderMinHash()
    unbatched = [minhash.sketch(pa.array([text]))[0].as_py() for text in texts]
    assert minhash.sketch(pa.array(texts)).to_pylist() == unbatched
    assert [len(sketch["buckets"]) for sketch in unbatched] == [
        0,
        0,
        *[minhash.sketches] * 11,
        0,
    ]


def test_sketches_are_sensitive_to_kmer_order():
    passages = [generate_text(seed, 200) for seed in range(12)]
    text = " ".join(passages)
    texts = [
        text,
        apply_random_edits(text, 1, 5),
        " ".join(reversed(passages)),
        text.upper(),
    ]
    sketches = OrderMinHash(sketches=200).sketch(pa.array(texts)).to_pylist()
    shared_buckets = [
        len(set(row["buckets"]) & set(sketches[0]["buckets"])) for row in sketches
    ]
    assert (
        shared_buckets[1] > 170 and shared_buckets[2] < 10 and shared_buckets[3] == 200
    )
    assert [row["digest"] == sketches[0]["digest"] for row in sketches[1:]] == [
        False,
        False,
        True,
    ]


@pytest.mark.parametrize("length, symbols", [(0, 2), (1, 1), (512, 5), (3000, 70_000)])
def test_wavelet_matrix_queries_match_source_array(length, symbols):
    ids = np.random.default_rng(3).zipf(1.2, length) % symbols
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in [*ids[:20].tolist(), 0, 3, -1, 1 << 30]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        span = slice(length // 3, length // 2)
        assert matrix.count(token, span.start, span.stop) == np.sum(ids[span] == token)


@fast_settings
@given(TEXTS)
def test_bpe_encoding_matches_tokenizers_library(merges, byte_library, texts):
    words = WordSplitter(merges.specials).split(pa.array(texts))
    ids = WordCache().encode(*words, merges.encode_words)
    assert ids.to_pylist() == [byte_library.encode(text).ids for text in texts]


def test_verification_flags_exactly_the_incorrect_greedy_encodings(
    merges, byte_library
):
    words = [
        *generate_text(4, 4000, "aeinrsth").split(),
        *("a" * n for n in range(1, 90)),
        "the" * 50,
    ]
    expected = [byte_library.encode(word).ids for word in words]
    data, offsets = flatten_bytes(pa.array(words))
    tokens = merges.speculate(data, offsets)
    greedy_ids = [part[part >= 0].tolist() for part in np.split(tokens, offsets[1:-1])]
    mismatches = [a != b for a, b in zip(greedy_ids, expected)]
    assert merges.failing_words(tokens, offsets).tolist() == mismatches
    assert any(mismatches) and not all(mismatches)
    assert (
        merges.encode_words(pa.array(words, pa.large_binary())).to_pylist() == expected
    )


@fast_settings
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(word_encoders, texts):
    word_encoder, text_encoder = word_encoders
    texts = pa.array(["skipped", *texts])[1:]
    assert word_encoder(texts).to_pylist() == text_encoder(texts).to_pylist()


def test_encoding_is_correct_after_cache_eviction(word_encoders, monkeypatch):
    monkeypatch.setattr("pathcredit.llm.token_cache.CACHED_WORDS", 30)
    word_encoder, text_encoder = word_encoders
    for seed in range(6):
        texts = pa.array([generate_text(seed % 3, 40), *EDGE_CASE_TEXTS])
        assert word_encoder(texts).to_pylist() == text_encoder(texts).to_pylist()


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="white space"):
        LibraryEncoder(tokenizer_path(BYTE_TOKENIZER), by_word=True)
    with pytest.raises(ValueError, match="byte-level"):
        MergeTable(tokenizer_path(WORD_TOKENIZER))


def test_robust_prune_drops_occluded_candidate():
    angles = np.radians([0, 20, 25, -30])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    neighbours = flat_graph.robust_prune(
        points, np.array([0]), np.array([[2, 0, 3, 1, 1, -1]]), 3, 1.2
    )
    assert neighbours.tolist() == [[1, 3, flat_graph.NO_NODE]]


def test_range_search_finds_pairs_and_cluster_larger_than_beam_width():
    rng = np.random.default_rng(5)
    base_points = rng.normal(size=(700, 64))
    perturbed = base_points[:200] + 0.4 * rng.normal(size=(200, 64))
    points = np.vstack(
        [base_points, perturbed, base_points[-1] + 0.1 * rng.normal(size=(400, 64))]
    )
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    entry_points = flat_graph.find_medoids(points, 0.9)
    graph = flat_graph.build_graph(points, entry_points, 16, 16, 1.2)
    actual = np.triu(flat_graph.range_search(points, graph, [entry_points], 16, 0.9), 1)
    expected = np.triu(points @ points.T >= 0.9, 1)
    assert not (actual & ~expected).any()
    assert actual[:200].sum() >= 0.97 * expected[:200].sum() > 150
    assert actual.sum() >= 0.999 * expected.sum()
