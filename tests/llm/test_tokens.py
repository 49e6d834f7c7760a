"""Tests for tokenization and token shards, using the tokenizers library as the reference."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pathcredit.llm import jobs, token_shards
from pathcredit.llm.bpe import BytePairCodec, encode_and_decode
from pathcredit.llm.tables import read_table
from pathcredit.llm.token_cache import LibraryEncoder, tokenizer_path
from pathcredit.llm.wavelet import WaveletMatrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCS_SCHEMA,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_tuples

EDGE_CASE_DOCS = [
    (None, "no id"),
    (-2, None),
    *[(-1, "twice")] * 2,
    *enumerate(EDGE_CASE_TEXTS),
]
EDGE_CASE_DOCS += [
    (50, generate_text(1, 30_000)),
    (51, generate_text(2, 4000).replace(" ", "")),
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(tokenizer_path(jobs.BYTE_TOKENIZER))


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(make_df(spark, EDGE_CASE_DOCS[::-1], DOCS_SCHEMA))


def test_edge_case_texts_match_reference_encoding_and_round_trip(odd_docs, codec):
    encode = load_reference_tokenizer(jobs.BYTE_TOKENIZER).encode
    expected = [
        (doc_id, ids := encode(text or "").ids, len(ids), text or "", packed(ids))
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(encode_and_decode(odd_docs, codec), expected)


def test_decoding_arbitrary_ids_matches_reference(spark, codec):
    id_lists = [
        *np.random.default_rng(1).integers(0, 300, (50, 6)).tolist(),
        [],
        [50256, 60_000, 64],
    ]
    decode = load_reference_tokenizer(jobs.BYTE_TOKENIZER).decode
    expected = [(decode(ids, skip_special_tokens=False),) for ids in id_lists] + [
        ("",),
        ("a",),
    ]
    ids_df = make_df(
        spark, [(ids,) for ids in [*id_lists, None, [None, -1, 64]]], "ids array<int>"
    )
    assert collect_tuples(ids_df.select(codec.decode("ids"))) == expected


def test_job_checksums_match_reference_encoding(spark, small_dir):
    docs = sorted(
        collect_tuples(
            read_table(spark, small_dir, "documents").select("doc_id", "text")
        )
    )
    byte_tokenizer = load_reference_tokenizer(jobs.BYTE_TOKENIZER)
    word_tokenizer = load_reference_tokenizer(jobs.WORD_TOKENIZER)
    expected_digests = []
    expected_shard_rows = []
    start = 0
    for doc_id, text in docs:
        ids = byte_tokenizer.encode(text).ids
        hashes = (
            hashlib.sha256(data).hexdigest() for data in (packed(ids), text.encode())
        )
        expected_digests.append((doc_id, len(ids), *hashes))
        ids = [*word_tokenizer.encode(text).ids, 2]
        expected_shard_rows.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_same_rows(jobs.bpe_round_trip(spark, small_dir), expected_digests)
    assert_same_rows(jobs.token_shard_round_trip(spark, small_dir), expected_shard_rows)


def test_edge_case_shards_support_read_count_and_search(spark, odd_docs, tmp_path):
    shard_dir = str(tmp_path / "shards")
    encode = load_reference_tokenizer(jobs.WORD_TOKENIZER).encode
    encoder = LibraryEncoder(tokenizer_path(jobs.WORD_TOKENIZER), by_word=True)
    token_shards.write_token_shards(
        odd_docs, shard_dir, encoder, 70_000, shard_tokens=20
    )
    expected_docs, token_stream = [], []
    for doc_id, text in EDGE_CASE_DOCS:
        ids = [*encode(text or "").ids, 70_000]
        expected_docs.append((doc_id, len(token_stream), len(ids), packed(ids)))
        token_stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]
    tokens = [token for token, _, _ in token_stream]

    assert_same_rows(token_shards.read_token_shards(spark, shard_dir), expected_docs)
    token_range = token_shards.read_token_range(spark, shard_dir, 3, 900)
    assert_same_rows(token_range, list(enumerate(tokens))[3:900])
    query_tokens = [70_000, tokens[0], tokens[-9], 1 << 20]
    counts = token_shards.count_tokens(spark, shard_dir, query_tokens)
    assert_same_rows(counts, [(token, tokens.count(token)) for token in query_tokens])
    eos_matches = [
        (pos, *location)
        for pos, (token, *location) in enumerate(token_stream)
        if token == 70_000
    ]
    assert_same_rows(token_shards.find_token(spark, shard_dir, 70_000), eos_matches)


def test_rejects_corrupted_shard():
    shard = token_shards.Shard(
        pa.array([1]), np.array([0, 9]), WaveletMatrix.of(np.arange(9))
    )
    for offset, message in [(0, "not a token shard"), (29, "checksum")]:
        # Flip one bit to simulate corruption.
        content = bytearray(shard.to_bytes())
        content[offset] ^= 1
        with pytest.raises(ValueError, match=message):
            token_shards.Shard.from_bytes(bytes(content))
