"""Find collocations: phrases whose words co-occur far more often than expected by chance.

Most phrases in a corpus are rare, so counting them all as strings would shuffle many times the
input size. A two-pass algorithm avoids this:

1. Fingerprint the phrases and hash-partition the fingerprints. Tasks pre-aggregate counts one slice
   at a time, and each partition merges them into a Misra-Gries summary. Its capacity exceeds the
   partition's total count (``mass``) divided by the threshold, so no frequent phrase is lost.
2. Rescan the texts and count the phrases with candidate fingerprints by their exact text. Tasks
   look up candidates in a size-capped Bloom filter. As it saturates, more rare phrases are counted
   unnecessarily, but the counts remain exact.

See :mod:`pathcredit.llm.phrases` for the definitions of a word and a phrase.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    iter_slices,
    sanitize_text,
)
from pathcredit.llm.misra_gries import MisraGries
from pathcredit.llm.phrases import Phrases
from pathcredit.llm.spread import salted_join
from pathcredit.llm.storage import workspace
from pathcredit.llm.words import GOLDEN_RATIO_64
from pathcredit.sources.scratch import materialize

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
# Maximum counters per summary; the partition count is chosen to stay within this limit.
COUNTERS = 1 << 20
# The Bloom filter of candidate keys is capped at 2 ** FILTER_BITS bytes.
FILTER_BITS = 27
# Target input size per second-pass task, unless that would leave cores idle. Tasks are large
# because nearly every task emits a partial count for every frequent phrase.
TASK_BYTES = 256 << 20

_SLICE_BYTES = 1 << 21
_ROWS_HELD = 1 << 19
_RANKING_SALTS = 256
_SUMMARIES = "partition int, mass bigint, keys binary, counts binary"
_COUNTS = "lang string, phrase string, count bigint"

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class PhraseCounter:
    """Executor-side phrase counting.

    A ``key`` packs a partition id into its high 32 bits and a fingerprint's low 32 into the rest.
    """

    min_count: int
    max_words: int
    partitions: int

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        """Build keys by scaling the high 32 bits of each fingerprint to a partition id."""
        return (
            fingerprints >> 32
        ) * self.partitions >> 32 << 32 | fingerprints & 2**32 - 1

    def summarize(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each slice's exact counts by partition, then rows with only each partition's mass.

        Counts are capped at ``min_count``. Frequent phrases still reach the threshold, but a hot
        key, even one making up a third of the corpus, cannot skew its partition.
        """
        masses = np.zeros(self.partitions, np.int64)
        for phrases in _iter_phrases(batches):
            keys = self.keys(np.concatenate(list(phrases.fingerprints(self.max_words))))
            keys, counts = np.unique(keys, return_counts=True)
            counts = np.minimum(counts, self.min_count).astype(self._count_type)
            starts = _run_starts(keys >> 32)
            partition_ids, offsets = (keys[starts] >> 32).astype(np.int32), np.append(
                starts, len(keys)
            )
            masses[partition_ids] += np.add.reduceat(counts, starts, dtype=np.int64)
            packed = (
                _pack_binary(values, offsets)
                for values in (keys.astype(np.uint32), counts)
            )
            yield _build_summary_batch(
                partition_ids, np.zeros(len(starts), np.int64), *packed
            )
        nonempty = np.flatnonzero(masses).astype(np.int32)
        yield _build_summary_batch(
            nonempty, masses[nonempty], *[pa.repeat(b"", len(nonempty))] * 2
        )

    def merge(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield each partition's candidate keys. Its mass rows must precede its count rows."""
        for partition_id, chunks in groupby(
            _split_by_partition(batches), itemgetter(0)
        ):
            summary, mass = MisraGries(0), 0
            for _, batch in chunks:
                mass += pc.sum(batch["mass"]).as_py()
                summary.capacity = mass // self.min_count + 1
                keys, counts = (
                    flatten_bytes(batch[name])[0] for name in ("keys", "counts")
                )
                summary.add(keys.view(np.uint32), counts.view(self._count_type))
            candidates = summary.candidates(self.min_count).astype(np.int64)
            yield pa.record_batch({"key": partition_id << 32 | candidates})

    def count(self, batches: Batches, bloom: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield exact partial counts of total words and of phrases that pass the Bloom filter."""

        def is_candidate(fingerprints: np.ndarray) -> np.ndarray:
            word_indices, masks = _bloom_filter_bits(
                self.keys(fingerprints), len(bloom)
            )
            return bloom[word_indices] & masks == masks

        buffer = []
        for phrases in _iter_phrases(batches):
            buffer += [
                *phrases.counts(self.max_words, is_candidate),
                _word_counts(phrases),
            ]
            if sum(map(len, buffer)) > max(_ROWS_HELD, 2 * len(buffer[0])):
                buffer = [_sum_counts(buffer)]
                if len(buffer[0]) > _ROWS_HELD:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _sum_counts(buffer).to_batches()

    @property
    def _count_type(self) -> np.dtype:
        return np.min_scalar_type(self.min_count)


def frequent_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    counters: int = COUNTERS,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words occurring ``min_count`` or more times by language.

    Returns ``lang``, ``phrase`` and ``count``. Counts are exact and include overlapping
    occurrences. Each language with at least one word also gets an empty-phrase row holding its
    total word count. ``counters`` does not affect the result.

    Only ``text`` and ``lang`` are read. Null text is treated as empty and a null language as
    ``und``. Texts are read in full, duplicate rows are each counted, and empty input produces
    empty output.
    """
    if min(min_count, max_words, counters) < 1 or min_count >= 2**31:
        raise ValueError("sizes must be positive, and the least count must fit 31 bits")
    spark = docs.sparkSession
    language = F.coalesce(F.make_valid_utf8(F.col("lang").cast("string")), F.lit("und"))
    texts_df = docs.select(sanitize_text("text").alias("text"), language.alias("lang"))
    total_bytes = texts_df.agg(F.expr("sum(octet_length(text) + 1)")).first()[0] or 0
    # A word and its separator take at least two bytes, which bounds the total phrase count.
    min_partitions = math.ceil(total_bytes / 2 * max_words / min_count / counters)
    num_partitions = max(
        min_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    counter = PhraseCounter(min_count, max_words, num_partitions)
    with workspace(spark, "phrases") as materializer:
        candidates_df = materializer(
            texts_df.mapInArrow(lambda batches: counter.summarize(batches), _SUMMARIES)
            .repartitionById(num_partitions, "partition")
            .sortWithinPartitions("partition", F.desc("mass"))
            .mapInArrow(lambda batches: counter.merge(batches), "key bigint")
        )
        bloom = spark.sparkContext.broadcast(_build_bloom_filter(candidates_df))
    num_tasks = max(
        math.ceil(total_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    return materialize(
        texts_df.coalesce(num_tasks)
        .mapInArrow(lambda batches: counter.count(batches, bloom.value), _COUNTS)
        .groupBy("lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .where(f"count >= {min_count} OR phrase = ''")
    )


def rank_collocations(
    phrases_df: DataFrame, top_k: int = TOP, cover_percent: int = 100
) -> DataFrame:
    """Return the ``top_k`` multi-word phrases per language from :func:`frequent_phrases` output.

    ``a`` is the phrase count and ``n`` is the total word count. For each two-way split, ``l`` and
    ``r`` are the counts of the left and right parts. ``score`` is the minimum of
    ``floor(1000 * a * n / (l * r))`` over all splits, with ties going to the first split. A phrase
    is excluded if a longer phrase containing it accounts for at least ``cover_percent`` percent of
    its occurrences. ``rank`` orders by descending score, then descending ``a``, then phrase bytes.
    """
    counts_df = phrases_df.selectExpr("struct(lang, phrase) AS part", "count AS f")
    candidates_df = phrases_df.where("contains(phrase, ' ')").selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    subphrases = f"array({_phrase_sql('1', 'size(words) - 1')}, {_phrase_sql('2', 'size(words)')})"
    coverage_df = (
        candidates_df.where("size(words) > 2")
        .selectExpr("lang", f"explode({subphrases}) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("covered"))
    )
    split_parts = (
        f"array({_phrase_sql('1', 'k')}, {_phrase_sql('k + 1', 'size(words)')}, '')"
    )
    lookup_keys_df = (
        candidates_df.join(coverage_df, ["lang", "phrase"], "left")
        .where(f"covered IS NULL OR 100 * covered < {cover_percent} * a")
        .selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
        .selectExpr("*", f"posexplode({split_parts}) AS (side, half)")
        .selectExpr("phrase", "a", "k", "side", "struct(lang, half AS phrase) AS part")
    )
    aggs = (
        F.expr(f"max(IF(side = {side}, f, 0)) AS {name}")
        for side, name in enumerate("lrn")
    )
    splits_df = (
        salted_join(materialize(lookup_keys_df), counts_df, "part", "phrase")
        .groupBy("part.lang", "phrase", "a", "k")
        .agg(*aggs)
        .selectExpr("*", "1000BD * a * n div (1BD * l * r) AS score")
    )
    scored_df = (
        splits_df.groupBy("lang", "phrase", "a")
        .agg(F.expr("min(struct(score, k, l, r, n)) AS weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )
    # Phrases may be skewed toward one language, so take the top k per salt before the final rank.
    for keys in ["lang", F.pmod(F.hash("phrase"), _RANKING_SALTS)], ["lang"]:
        rank_window = Window.partitionBy(*keys).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored_df = scored_df.withColumn(
            "rank", F.row_number().over(rank_window).cast("bigint")
        )
        scored_df = scored_df.where(F.col("rank") <= top_k)
    return scored_df.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _phrase_sql(first: str, count: str) -> str:
    return f"array_join(slice(words, {first}, {count}), ' ')"


def _build_bloom_filter(candidates_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter with at least two bytes per key, up to a fixed size cap.

    Saturation only adds false positives, which let more rows reach the exact count.
    """
    num_words = (
        1 << min(max(candidates_df.count().bit_length() + 1, 3), FILTER_BITS) - 3
    )

    def compute_masks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, masks = _bloom_filter_bits(
                batch["key"].to_numpy().view(np.uint64), num_words
            )
            yield pa.record_batch({"word": indices, "bits": masks.view(np.int64)})

    masks_df = candidates_df.mapInArrow(compute_masks, "word bigint, bits bigint")
    merged_masks = (
        masks_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    bloom = np.zeros(num_words, np.int64)
    bloom[merged_masks["word"].to_numpy()] = merged_masks["bits"].to_numpy()
    return bloom.view(np.uint64)


def _bloom_filter_bits(keys: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter word index and the mask of its two bits in that word."""
    one = np.uint64(1)
    word_indices = (keys * GOLDEN_RATIO_64 >> 32 & words - 1).view(np.int64)
    return word_indices, one << (keys & 63) | one << (keys >> 6 & 63)


def _iter_phrases(batches: Batches) -> Iterator[Phrases]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES, len(batch)):
            yield Phrases(batch["text"][row_slice], batch["lang"][row_slice])


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1]))[: len(values)]


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return unflatten_bytes(values, offsets * values.itemsize).cast(pa.binary())


def _build_summary_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["partition", "mass", "keys", "counts"])


def _split_by_partition(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        partition_ids = batch["partition"].to_numpy()
        starts = _run_starts(partition_ids).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield int(partition_ids[start]), batch[start:end]


def _word_counts(phrases: Phrases) -> pa.Table:
    counts = np.bincount(phrases.language)
    language_ids = np.flatnonzero(counts)
    columns = {
        "lang": phrases.languages.take(language_ids),
        "phrase": pa.repeat("", len(language_ids)),
        "count": counts[language_ids],
    }
    return pa.table(columns)


def _sum_counts(counts: list[pa.Table]) -> pa.Table:
    groups = pa.concat_tables(counts).group_by(["lang", "phrase"], use_threads=False)
    return groups.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
