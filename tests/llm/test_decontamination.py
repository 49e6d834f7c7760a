"""Test benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from pathcredit.llm import decontamination, jobs
from pathcredit.llm.tables import read_table
from tests.llm.support import (
    DOCS_SCHEMA,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def find_overlaps(docs, items, window_size):
    ngram_index = {}
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for start in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index.setdefault(
                tuple(words[start : start + window_size]), set()
            ).add(item_id)
    for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in docs):
        matched_positions, matched_ids = set(), set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 800], ids=["one part", "several parts"]
)
def test_contamination_matches_reference_on_edge_cases(spark, broadcast_bytes):
    rng = random.Random(1)

    def make_text(size):
        return "".join(rng.choice("abBé1") + rng.choice(" ,\n") for _ in range(size))

    items = [(item_id, make_text(rng.randint(3, 12))) for item_id in range(5, 25)]
    items += [
        items[0],
        (99, items[1][1]),
        (None, "nameless"),
        (1, None),
        (2, "?"),
        (3, "X y"),
    ]
    docs = [(doc_id, make_text(rng.randint(0, 80))) for doc_id in range(60)]
    docs += [(60, "x"), (61, "y"), (62, None), (None, "Nameless"), *[(63, "É x-Y")] * 2]
    docs += [(64, generate_text(1, 250_000) + " x y")]
    docs_df = with_conflicting_columns(make_df(spark, docs, DOCS_SCHEMA))
    result_df = decontamination.find_contamination(
        docs_df, make_df(spark, items, ITEMS_SCHEMA), 5, broadcast_bytes
    )
    assert_same_rows(result_df.drop("spans"), list(find_overlaps(docs, items, 5)))


def test_hash_collision_is_not_a_match(monkeypatch):
    def constant_window_hashes(hashes, width):
        return np.zeros(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_window_hashes)
    table = pa.table({"item_id": ["1", "2", "3"], "text": ["a b", "c d", "a dx"]})
    empty_spans = pa.array(
        [[], []], pa.list_(pa.struct({"first_word": "int64", "n_words": "int64"}))
    )
    result = decontamination.WindowIndex(table, 2).scan(
        pa.array(["a d c b", "x C d"]), empty_spans
    )
    assert result.field("items").to_pylist() == [[], ["2"]]


def test_sharded_benchmark_does_not_materialize_text(spark, monkeypatch):
    materialized_columns = []

    def spy_materialize(df):
        materialized_columns.append(df.columns)
        return df

    monkeypatch.setattr(decontamination, "materialize", spy_materialize)
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(6)]
    docs_df = make_df(
        spark, [(1, "clean"), (2, " ".join(text for _, text in items))], DOCS_SCHEMA
    )
    result_df = decontamination.find_contamination(
        docs_df, make_df(spark, items, ITEMS_SCHEMA), 10, 1000
    )
    assert_same_rows(
        result_df.select("n_hit", "item_ids"), [(0, []), (120, list("012345"))]
    )
    assert materialized_columns == [["key", "digest", "spans", "items"]]


def test_removes_contaminated_spans_or_documents(spark):
    rows = [(1, "Déjà vu: TO BE, or not — to be"), (2, "To bee."), (3, None)]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    benchmark_df = make_df(spark, [(1, "to be"), (2, "be or")], ITEMS_SCHEMA)
    cleaned_df = decontamination.remove_contaminated_spans(docs_df, benchmark_df)
    assert cleaned_df.columns == docs_df.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), [(1, "Déjà vu:  not — "), *rows[1:]]
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df),
        collect_tuples(docs_df)[1:],
    )
    assert_same_rows(
        decontamination.drop_contaminated(docs_df, benchmark_df.limit(0)), docs_df
    )


def test_contamination_job_matches_reference_on_sample_data(spark, medium_dir):
    docs = collect_tuples(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    items = collect_tuples(read_table(spark, medium_dir, "benchmark"))
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in find_overlaps(docs, items, 10)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(jobs.benchmark_contamination(spark, medium_dir), expected)
