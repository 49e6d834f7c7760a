"""Job entry points that run each operator on a full table, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.llm import warc
from pathcredit.llm.bpe import BytePairCodec, encode_and_decode
from pathcredit.llm.collocations import frequent_phrases, rank_collocations
from pathcredit.llm.decontamination import find_contamination
from pathcredit.llm.embedding_dedup import embedding_duplicates
from pathcredit.llm.extraction import extract_main_text
from pathcredit.llm.language import identify_languages, train_languages
from pathcredit.llm.licenses import scan_licenses
from pathcredit.llm.near_dedup import near_duplicate_classes
from pathcredit.llm.quality import grade_documents, train_quality
from pathcredit.llm.repeats import find_repeats
from pathcredit.llm.tables import CLEAN, GRADES, read_ratings, read_table
from pathcredit.llm.token_cache import LibraryEncoder, tokenizer_path
from pathcredit.llm.token_shards import read_token_shards, write_token_shards
from pathcredit.sources.scratch import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences detected in its text."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    predictions = identify_languages(docs, train_languages(docs.where(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "n_rows"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each document's quality, and keep those that are more likely clean than not."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality(docs, read_ratings(spark, data_dir), len(GRADES))
    converged = F.lit(model.ordinal.converged)
    return grade_documents(docs, model, CLEAN).withColumn("fit_converged", converged)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write pages as WARC to ``folder`` (default: scratch) and summarize the records read back."""
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), folder)
    return warc.summarize_records(warc.read_chunks(warc.list_archives(spark, folder)))


def token_shard_round_trip(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token shards to ``folder`` (default: scratch) and checksum each document read back."""
    folder = folder or new_scratch_path(spark, "tokens")
    encoder = LibraryEncoder(tokenizer_path(WORD_TOKENIZER, tokenizers), by_word=True)
    write_token_shards(
        read_table(spark, data_dir, "documents"), folder, encoder, END_OF_DOCUMENT_ID
    )
    return (
        read_token_shards(spark, folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path(BYTE_TOKENIZER, tokenizers))
    encoded = encode_and_decode(read_table(spark, data_dir, "documents"), codec)
    return with_token_digests(encoded).drop("token_ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each language's frequent phrases by collocation strength."""
    return rank_collocations(frequent_phrases(read_table(spark, data_dir, "documents")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and return a digest of the remainder."""
    return find_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Replace ``packed_ids`` and the ``decoded`` text with their SHA-256 digests."""
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("packed_ids", "decoded")
