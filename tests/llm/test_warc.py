"""Tests for lossless WARC round trips and interoperability with other tools."""

import base64
import gzip
import hashlib
from itertools import groupby

import pytest

from pathcredit.llm import warc
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

LONG_TEXT = generate_text(1, 3000, "aé中🙂")
# Synthetic payload that mimics the boundary between two records.
EMBEDDED_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *[
        (1, "http://a.test/", "same"),
        (9, "http://b.test/ x\r\ny", "same"),
        (None, "u", "same"),
    ],
    *[
        (2, None, None),
        (3, "u", ""),
        (4, "u", LONG_TEXT),
        (5, "u", LONG_TEXT),
        (6, "u", EMBEDDED_WARC_HEADER),
    ],
    *[(7, "u", "twice")] * 2,
]


def make_expected_record(page_id, payload, refers_to=None):
    data = payload.encode()
    digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
    return (
        page_id,
        len(data),
        digest,
        "revisit" if refers_to else "response",
        refers_to,
        True,
    )


@pytest.fixture
def pages(spark):
    return with_conflicting_columns(
        make_df(spark, PAGES, "page_id bigint, url string, html string")
    )


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, pages, tmp_path, min_bytes
):
    archive_dir = str(tmp_path / "an archive")
    warc.write_pages(pages, archive_dir, min_bytes, chunk_bytes=1000, archive_bytes=600)
    dedup_small = not min_bytes
    assert_same_rows(
        warc.summarize_records(
            warc.read_chunks(warc.list_archives(spark, archive_dir), 777)
        ),
        [
            *(
                make_expected_record(page_id, "same", 9 if dedup_small else None)
                for page_id in (1, None)
            ),
            *[
                make_expected_record(9, "same"),
                make_expected_record(2, "", 3 if dedup_small else None),
                make_expected_record(3, ""),
            ],
            *[
                make_expected_record(4, LONG_TEXT, 5),
                make_expected_record(5, LONG_TEXT),
                make_expected_record(6, EMBEDDED_WARC_HEADER),
                *[make_expected_record(7, "twice")] * 2,
            ],
        ],
    )


def test_payloads_round_trip_at_and_near_chunk_boundaries(spark, tmp_path):
    texts = ["x" * size for size in (999, 1000, 1001, 2000)] + [
        "é0123456789" * 2_000_000
    ]
    rows = [(page_id, "u", text) for page_id, text in enumerate(texts)]
    pages = make_df(spark, rows, "page_id bigint, url string, html string")
    archive_dir = str(tmp_path)
    warc.write_pages(pages, archive_dir, chunk_bytes=1000)
    assert_same_rows(
        warc.summarize_records(
            warc.read_chunks(warc.list_archives(spark, archive_dir))
        ),
        [make_expected_record(page_id, text) for page_id, text in enumerate(texts)],
    )


def test_chunks_respect_size_limit_and_include_running_digests(spark, pages, tmp_path):
    warc.write_pages(pages, str(tmp_path), chunk_bytes=1000)
    (tmp_path / "part-of-a-lost-attempt.warc.gz").write_bytes(b"unfinished")
    archives = warc.list_archives(spark, str(tmp_path))
    payload = b""
    for chunk in (
        warc.read_chunks(archives, 500).where("page_id = 5").sort("chunk_no").collect()
    ):
        payload += chunk.data
        assert len(chunk.data) <= 500 and chunk.is_last == (
            payload == LONG_TEXT.encode()
        )
        assert base64.b32decode(chunk.digest_so_far) == hashlib.sha1(payload).digest()
    assert payload == LONG_TEXT.encode()

    files = [tmp_path / row.file.rpartition("/")[2] for row in archives.collect()]
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
        and content.count(payload) == 1
    )
    assert b"WARC-Target-URI: http://b.test/%20x%0D%0Ay\r\n" in content
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        warc.write_pages(pages, str(tmp_path))


def test_reads_uncompressed_third_party_archive_and_rejects_truncation(spark, tmp_path):
    archive = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\nContent-Length: 6\r\n\r\nabcdef\r\n\r\n"
    )

    def read_archive(content):
        (tmp_path / "a.warc").write_bytes(content)
        files = make_df(spark, [((tmp_path / "a.warc").as_uri(),)], "file string")
        chunks = collect_tuples(
            warc.read_chunks(files, 3).select("record_type", "data")
        )
        return {
            record_type: [row[1] for row in rows]
            for record_type, rows in groupby(chunks, lambda r: r[0])
        }

    assert read_archive(archive) == {
        "warcinfo": [b"inf", b"o"],
        "resource": [b"abc", b"def"],
    }
    with pytest.raises(Exception, match="ends before its Content-Length"):
        read_archive(archive[:-6])
