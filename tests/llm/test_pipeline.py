"""Test the pipeline end to end on a synthetic corpus, and each job on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from pathcredit.llm import jobs, spread
from pathcredit.llm.token_cache import tokenizer_path
from tests.llm.support import DOCS_SCHEMA, apply_random_edits, generate_text
from tests.support import make_arrow_table, assert_same_rows, make_df

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, row string, score string, spans string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def write_corpus(data_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    def make_text(seed, num_words=80):
        return generate_text(seed, num_words, "aeilmnst")

    clean_docs = [(n, make_text(n)) for n in range(60)] + [
        (60, make_text(60, 50_000)),
        (None, make_text(61)),
    ]
    cyrillic_docs = [(n, generate_text(n, 80, "абвгдежз")) for n in range(103, 108)]
    languages = {5: None, 103: None, **dict.fromkeys(range(104, 108), "cy")}
    removed_by_stage = {
        "language_id": [(100, None), (101, ""), (102, "12345 !!!"), *cyrillic_docs],
        "quality": [
            (n, make_text(n).upper().replace(" ", "$$$ ")) for n in range(200, 230)
        ],
        "near_dedup": [
            (300, make_text(1)),
            (301, apply_random_edits(make_text(2), 1, 1)),
            clean_docs[3],
        ],
        "decontamination": [
            (400, f"{make_text(400)} {make_text('question', 10)} {make_text(401)}")
        ],
    }
    remaining_docs = clean_docs + [
        row for rows in removed_by_stage.values() for row in rows
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, languages.get(n, "aa"), "a", None, "c")
            for n, text in remaining_docs
        ],
        labels=[
            *((n, 1, 0) for n in range(40)),
            *((n, 0, None) for n in range(200, 220)),
        ],
        benchmark=[(1, make_text("question", 30))],
    )
    result_df = corpus_pipeline.run(
        spark, data_dir, str(tmp_path / "stages"), languages=["aa"]
    )
    for stage, rows in removed_by_stage.items():
        for row in rows:
            remaining_docs.remove(row)
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        assert_same_rows(
            stage_df.drop("lang"), [(*row, "a", None, "c") for row in remaining_docs]
        )
    encode = Tokenizer.from_file(tokenizer_path(jobs.BYTE_TOKENIZER)).encode
    expected = [(doc_id, encode(text).ids) for doc_id, text in clean_docs]
    assert_same_rows(result_df.select("doc_id", "token_ids"), expected)


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    all_jobs = [
        corpus_pipeline.run,
        jobs.license_scan,
        jobs.language_id,
        jobs.main_text,
        jobs.near_duplicates,
        jobs.quality_grades,
        jobs.embedding_near_duplicates,
        jobs.warc_round_trip,
        jobs.token_shard_round_trip,
        jobs.bpe_round_trip,
        jobs.benchmark_contamination,
        jobs.phrase_collocations,
        jobs.repeated_passages,
    ]
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda job: job(spark, data_dir).collect(), all_jobs))
    assert results == [[]] * len(all_jobs)


def test_texts_with_a_common_passage_are_not_compared_once_per_sketch(
    spark, tmp_path, monkeypatch
):
    passage = generate_text("passage", 200)
    tile_row_counts = []
    distinct_docs = [(n, f"{passage} {generate_text(n, 50)}") for n in range(60)]
    near_duplicates = [
        (100 + n, apply_random_edits(text, n, 2)) for n, text in distinct_docs[30:]
    ]

    def spy_tiles(blocks_df):
        tile_row_counts.append(spread.tiles(blocks_df).count())
        return spread.tiles(blocks_df)

    monkeypatch.setattr("pathcredit.llm.near_dedup.tiles", spy_tiles)
    docs_df = make_df(spark, distinct_docs + near_duplicates, DOCS_SCHEMA)
    assert_same_rows(
        corpus_pipeline.remove_near_duplicates(spark, docs_df, str(tmp_path)),
        distinct_docs,
    )
    assert 0 < sum(tile_row_counts) <= 2 * docs_df.count()
