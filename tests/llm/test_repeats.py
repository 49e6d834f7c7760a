"""Test repeated passage detection against a brute-force sliding-window scan."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pathcredit.llm import jobs
from pathcredit.llm.repeats import RepeatSearch, find_repeats, remove_repeats
from pathcredit.llm.suffix_array import common_prefix_lengths, suffix_array
from pathcredit.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def brute_force_repeats(docs, window_size):
    """Return each row's ID, byte size, repeated spans and remaining bytes; identical rows share a result."""
    seen, results = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                repeat_mask[start : start + window_size] = b"x" * window_size
            seen.add(data[start : start + window_size])
        spans = [list(run.span()) for run in re.finditer(b"x+", repeat_mask)]
        remaining_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        results[doc_id, text] = doc_id, len(data), spans, remaining_bytes
    return [results[row] for row in docs]


def assert_matches_brute_force(spark, docs, search):
    repeats_df = find_repeats(
        with_conflicting_columns(make_df(spark, docs, DOCS_SCHEMA)), search
    )
    spans_expr = "transform(spans, span -> array(span.start, span.end))"
    assert_same_rows(
        repeats_df.selectExpr("doc_id", "n_bytes", spans_expr, "kept"),
        brute_force_repeats(docs, search.window),
    )


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"ab", b"aaaa", b"\xff"])).map(
        b"".join
    )
    | st.binary(max_size=80),
    st.sampled_from([1, 2, 5, 200]),
)
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data, depth)
    assert sorted(order) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in order]
    padded_prefixes = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert padded_prefixes == sorted(padded_prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert common_prefix_lengths(data, order, depth).tolist() == expected_lcp


def test_handles_edge_case_rows(spark):
    passage = generate_text("passage", 40)
    long_text = generate_text("long", 150_000)
    docs = [*enumerate(EDGE_CASE_TEXTS), (20, None), (21, "x" * 100)]
    docs += [(22, "y" * 101), (23, "xy" * 51)]
    docs += [
        (30, passage),
        (-4, f"first {passage}"),
        (None, passage + "!"),
        (31, passage[:99]),
    ]
    docs += [
        (40, passage[:60]),
        (41, passage[60:120]),
        *[(42, generate_text("twice", 50))] * 3,
    ]
    docs += [
        (50, long_text + long_text[5000:9000]),
        (2**62, apply_random_edits(long_text, 1, 30)),
        (51, "z" * 700_000),
    ]
    assert_matches_brute_force(spark, docs, RepeatSearch())


@pytest.mark.parametrize(
    "search",
    [RepeatSearch(12, 3, 1500), RepeatSearch(30, 40, 3000)],
    ids=["short", "whole"],
)
def test_handles_partitions_exceeding_shard_size(spark, search):
    rng = random.Random(1)
    base = generate_text("base", 30)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    texts += [base] * 60 + [apply_random_edits(base, seed, 2) for seed in range(60)]
    texts += [
        f"{generate_text(seed, 5)} a line that is everywhere {generate_text(-seed, 5)}"
        for seed in range(90)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), search)


class BoundedSearch(RepeatSearch):
    def search(self, shard):
        assert sum(map(len, shard["data"].to_pylist())) < 4 * self.shard_bytes
        return super().search(shard)


def test_shard_size_is_bounded_with_many_duplicates(spark):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", f"'{generate_text(1, 50)}' AS text"
    )
    repeats_df = find_repeats(docs_df, BoundedSearch(shard_bytes=1 << 16))
    assert collect_tuples(
        repeats_df.where("length(kept) > 0").select("doc_id", "spans")
    ) == [(0, [])]


def test_remove_repeats_preserves_utf8_character_boundaries(spark):
    rows = [
        (1, "é0123456789à"),
        (2, "<ǩ0123456789á>"),
        (3, None),
        (4, "0123456789"),
        (5, "ok"),
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    deduplicated_df = remove_repeats(docs_df, RepeatSearch(window=10))
    assert deduplicated_df.columns == docs_df.columns
    expected = [rows[0], (2, "<ǩá>"), (3, None), (4, ""), rows[4]]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_job_matches_brute_force_on_sample_data(spark, medium_dir):
    docs = collect_tuples(
        read_table(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, size, spans, remaining_bytes in brute_force_repeats(docs, 100)
    ]
    assert any(row[2] for row in expected)
    assert_same_rows(jobs.repeated_passages(spark, medium_dir), expected)
