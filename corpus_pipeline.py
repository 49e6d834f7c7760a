"""Corpus preprocessing: filter by language and quality, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous stage. All stages except the last preserve the
input columns, including any extra columns regardless of name. Texts are never truncated. Empty
input produces empty output.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from pathcredit.llm.bpe import BytePairCodec, encode_and_decode
from pathcredit.llm.decontamination import drop_contaminated
from pathcredit.llm.jobs import BYTE_TOKENIZER, with_token_digests
from pathcredit.llm.language import filter_languages, train_languages
from pathcredit.llm.near_dedup import drop_near_duplicates
from pathcredit.llm.quality import filter_quality, train_quality
from pathcredit.llm.storage import write_and_reread
from pathcredit.llm.tables import CLEAN, GRADES, read_ratings, read_table
from pathcredit.llm.token_cache import tokenizer_path
from pathcredit.sources.scratch import new_scratch_path


def filter_by_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not in one of ``languages``.

    Defaults to all languages in the corpus; a corpus with more than 4,096 raises an error. Rows
    with a null ``lang`` are excluded from training but still classified on their full text. Ties
    are broken by language name, and duplicate rows are all kept or all dropped.
    """
    return filter_languages(docs, train_languages(docs), languages)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no words, or is more likely junk or toxic than clean.

    Texts are scored in full, ties are kept, and duplicate rows are all kept or all dropped.
    """
    model = train_quality(docs, read_ratings(spark, sf_dir), len(GRADES))
    return filter_quality(docs, model, CLEAN)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, plus rows with a null id.

    Texts are aligned in full and null text is treated as empty. If rows share an id, one is kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Texts are scanned in full, and null or empty texts are kept. Duplicate rows are all kept or all
    dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Texts are encoded in full, null text is treated as empty, and duplicate rows are preserved.
    """
    codec = BytePairCodec(tokenizer_path(BYTE_TOKENIZER))
    return with_token_digests(encode_and_decode(docs, codec))


STAGES = [
    ("language_id", filter_by_language),
    ("quality", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, writing each output under ``folder`` or a scratch path.

    ``languages`` lists the languages to keep and is matched against the detected language.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"languages": languages} if stage is filter_by_language else {}
        docs = write_and_reread(
            stage(spark, docs, sf_dir, **options), f"{folder}/{name}"
        )
    return docs
