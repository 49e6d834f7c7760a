"""Find benchmark passages in training texts with a broadcast hash set of word n-grams.

A window is ``n`` consecutive words of a benchmark item, or the entire item if it is shorter. Every
window of a text is hashed and looked up, then compared exactly to rule out hash collisions.

The broadcast stores each item's words once, plus eight bytes per window: a hash and an offset into
those words. A single shuffle-free scan therefore handles about 100 MB of benchmark data. Larger
benchmarks are chunked by item; each extra chunk adds a scan that materializes only narrow hit rows.
"""

import math
from collections import defaultdict
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sliced_udf,
    iter_slices,
    to_struct_array,
    sanitize_text,
)
from pathcredit.llm.spread import salted_join, split_by_bitmap_filter
from pathcredit.llm.words import Words, find_runs, window_hashes, words_of
from pathcredit.sources.scratch import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 256 << 20

_SPANS = (
    "array<struct<first_word: bigint, n_words: bigint, start: bigint, end: bigint>>"
)
_OFFSET = np.uint64(2**32 - 1)
_FILTER_BITS = range(16, 28)


class WindowIndex:
    """Hash-sorted index of the windows in items (``item_id``, ``text``), with a small prefilter."""

    def __init__(self, items: pa.Table, window_words: int):
        texts = items["text"].combine_chunks()
        entries = defaultdict(list)
        word_bytes = [np.zeros(0, np.uint8)]
        item_starts = [np.zeros(0, np.int64)]
        total_bytes = 0
        for words in (Words(texts[chunk]) for chunk in iter_slices(texts)):
            offsets = total_bytes + counts_to_offsets(words.ends - words.starts + 1)
            word_counts = np.diff(words.bounds)
            widths = np.minimum(word_counts, window_words)
            for width in np.unique(widths[widths > 0]).tolist():
                has_width = widths == width
                first = concat_ranges(
                    words.bounds[:-1][has_width], word_counts[has_width] - width + 1
                )
                hashes = window_hashes(words.hashes, width)[first] & ~_OFFSET
                unique_idx = _unique_window_indices(words, first, width)
                entries[width].append(
                    (hashes | offsets[first].view(np.uint64))[unique_idx]
                )
            word_idx = np.arange(len(words.starts))
            word_bytes.append(
                flatten_bytes(_space_terminated_phrases(words, word_idx, 1))[0]
            )
            item_starts.append(offsets[words.bounds[:-1]])
            total_bytes = offsets[-1]
        self.entries = {
            width: np.sort(np.concatenate(chunks)) for width, chunks in entries.items()
        }
        self.spelled = np.concatenate(word_bytes)
        self.item_starts = np.concatenate(item_starts)
        self.item_ids = items["item_id"].combine_chunks()

    @cached_property
    def _filter(self) -> np.ndarray:
        target_bits = (8 * sum(map(len, self.entries.values()))).bit_length()
        prefixes = np.zeros(
            1 << min(max(target_bits, _FILTER_BITS[0]), _FILTER_BITS[-1]), bool
        )
        for entries in self.entries.values():
            prefixes[_hash_prefixes(entries, len(prefixes))] = True
        return prefixes

    def scan(self, texts: pa.Array, known: pa.Array) -> pa.StructArray:
        """Return each text's word count, hit spans merged with ``known``, and matched item ids."""
        words, known_spans = Words(texts), known.flatten()
        word_offsets = words.bounds[
            offsets_to_parent_indices(
                counts_to_offsets(known.value_lengths().to_numpy())
            )
        ]
        span_starts = [word_offsets + known_spans.field("first_word").to_numpy()]
        widths = [known_spans.field("n_words").to_numpy()]
        text_item_pairs = [np.zeros(0, np.int64)]
        for width in self.entries:
            first, pairs = self._hits(words, width)
            span_starts.append(first)
            widths.append(np.full(len(first), width))
            text_item_pairs.append(pairs)
        text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        return to_struct_array(
            n_words=np.diff(words.bounds),
            spans=_covered_spans(
                words, np.concatenate(span_starts), np.concatenate(widths)
            ),
            items=to_list_array(
                np.searchsorted(text_idx, np.arange(len(texts) + 1)),
                self.item_ids.take(item_idx),
            ),
        )

    def _hits(self, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each verified match's first word index, and pairs packed as ``text << 32 | item``."""
        entries = self.entries[width]
        hashes = window_hashes(words.hashes, width)
        first = np.flatnonzero(self._filter[_hash_prefixes(hashes, len(self._filter))])
        low = entries.searchsorted(hashes[first] & ~_OFFSET)
        counts = entries.searchsorted(hashes[first] | _OFFSET, "right") - low
        text_idx = np.searchsorted(words.bounds, first, "right") - 1
        is_candidate = (counts > 0) & (first + width <= words.bounds[text_idx + 1])
        first, text_idx, low, counts = (
            values[is_candidate] for values in (first, text_idx, low, counts)
        )

        # Compare each distinct phrase only once against every window with the same hash.
        phrases = _space_terminated_phrases(words, first, width).dictionary_encode()
        phrase_ids = phrases.indices.to_numpy()
        unique_idx = np.unique(phrase_ids, return_index=True)[1]
        query_ids = np.repeat(phrase_ids[unique_idx], counts[unique_idx])
        offsets = (
            entries[concat_ranges(low[unique_idx], counts[unique_idx])] & _OFFSET
        ).view(np.int64)
        sizes = pc.binary_length(phrases.dictionary).to_numpy()[query_ids]
        indexed_bytes = self.spelled.take(concat_ranges(offsets, sizes), mode="clip")
        is_match = pc.equal(
            unflatten_bytes(indexed_bytes, counts_to_offsets(sizes)),
            phrases.dictionary.take(query_ids),
        )
        is_match = is_match.to_numpy(zero_copy_only=False)

        item_idx = np.searchsorted(self.item_starts, offsets[is_match], "right") - 1
        match_counts = np.bincount(query_ids[is_match], minlength=len(unique_idx))
        text_idx, text_phrase_ids = np.divmod(
            np.unique(text_idx << 32 | phrase_ids), 1 << 32
        )
        item_idx = item_idx[
            concat_ranges(
                counts_to_offsets(match_counts)[text_phrase_ids],
                match_counts[text_phrase_ids],
            )
        ]
        return (
            first[match_counts[phrase_ids] > 0],
            np.repeat(text_idx, match_counts[text_phrase_ids]) << 32 | item_idx,
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and sorted ``item_ids``.

    ``benchmark`` has columns ``item_id`` and ``text``. A span is a maximal run of words covered by
    matching windows, with ``start`` and ``end`` as UTF-8 byte offsets; ``n_hit`` counts those
    words. Item ids are returned as strings.

    Texts are scanned in full. Null or empty texts and items have no words. Duplicate items count
    once, a window shared by several items reports all of them, and an item with a null id matches
    but is omitted from ``item_ids``. Null document ids and duplicate rows pass through. Other
    columns are not read, an empty benchmark matches nothing, and empty ``docs`` returns no rows.
    """
    scanned = _scan_contamination(
        docs.select("doc_id", "text"), benchmark, window_words, broadcast_bytes
    )
    n_hit = "aggregate(spans, 0L, (total, span) -> total + span.n_words) AS n_hit"
    item_ids = "sort_array(items) AS item_ids"
    return scanned.selectExpr("row.doc_id", "n_words", n_hit, "spans", item_ids)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows with no benchmark match, preserving all columns."""
    scanned = _scan_contamination(docs, benchmark, window_words, BROADCAST_BYTES)
    return scanned.where("size(spans) = 0").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched spans from ``text``, keeping all rows and columns. Clean texts are unchanged."""
    scanned = _scan_contamination(docs, benchmark, window_words, BROADCAST_BYTES)
    clean_segments = F.expr(
        "zip_with(concat(array(0L), spans.end), concat(spans.start, array(bigint(length(bytes)))),"
        " (a, b) -> string(substring(bytes, a + 1, b - a)))"
    )
    text = F.when(F.size("spans") > 0, F.array_join(clean_segments, "")).otherwise(
        F.col("row.text")
    )
    with_bytes = scanned.withColumn("bytes", sanitize_text("row.text").cast("binary"))
    return with_bytes.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _scan_contamination(
    docs: DataFrame, benchmark: DataFrame, width: int, broadcast_bytes: int
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its ``n_words``, ``spans`` and ``items``."""
    if width < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    id_bytes = F.zeroifnull(F.octet_length("item_id"))
    item_bytes = (
        F.octet_length("text")
        + 8 * F.size(words_of(F.col("text"))).cast("bigint")
        + id_bytes
        + 12
    )
    n_chunks = max(
        math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / broadcast_bytes), 1
    )
    chunks = [
        items.where(F.pmod(F.xxhash64(*items.columns), n_chunks) == i)
        for i in range(n_chunks)
    ]

    rows = docs.select(F.struct("*").alias("row"))
    empty_cols = {
        "spans": F.array().cast(_SPANS),
        "items": F.array().cast("array<string>"),
    }
    unscanned = rows.withColumns(empty_cols)
    if n_chunks == 1:
        return _scan_benchmark_chunk(unscanned, chunks[0], width)

    join_keys = {
        "key": F.xxhash64("row.text"),
        "digest": F.sha2(sanitize_text("row.text"), 256),
    }
    scans = (
        _scan_benchmark_chunk(unscanned, chunk, width).where("size(spans) > 0")
        for chunk in chunks[1:]
    )
    chunk_hits = (
        scan.withColumns(join_keys).select(*join_keys, *empty_cols).distinct()
        for scan in scans
    )
    hits = reduce(DataFrame.union, map(materialize, chunk_hits))
    merge_aggs = (F.flatten(F.collect_list(name)).alias(name) for name in empty_cols)
    candidates, unmatched = split_by_bitmap_filter(
        rows.withColumn("key", join_keys["key"]), hits, "key"
    )
    candidates = candidates.withColumns(
        {**join_keys, "spread": F.hash(F.to_json("row"))}
    )
    with_hits = salted_join(
        candidates, hits.groupBy("digest").agg(*merge_aggs), "digest", "spread", "left"
    )
    with_hits = with_hits.select(
        "row", *(F.coalesce(name, empty_cols[name]).alias(name) for name in empty_cols)
    )
    return _scan_benchmark_chunk(
        with_hits.union(unmatched.select("row").withColumns(empty_cols)),
        chunks[0],
        width,
    )


def _scan_benchmark_chunk(
    scanned: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Scan rows against one benchmark chunk. Spark broadcasts the index with the UDF closure."""
    index = WindowIndex(items.toArrow(), width)
    return_schema = f"n_words bigint, spans {_SPANS}, items array<string>"
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a downstream filter.
    scan_udf = sliced_udf(index.scan, return_schema).asNondeterministic()
    merged_items = "array_compact(array_union(items, found.items)) AS items"
    with_hits = scanned.withColumn(
        "found", scan_udf(sanitize_text("row.text"), "spans")
    )
    return with_hits.selectExpr("row", "found.n_words", "found.spans", merged_items)


def _space_terminated_phrases(words: Words, first: np.ndarray, width: int) -> pa.Array:
    """Return phrases with a space after every word, so no phrase is a prefix of a different one."""
    space, empty = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))
    phrases = words.phrases(first, np.full(len(first), width))
    return pc.binary_join_element_wise(phrases, empty, space)


def _unique_window_indices(words: Words, first: np.ndarray, width: int) -> np.ndarray:
    phrase_ids = (
        _space_terminated_phrases(words, first, width)
        .dictionary_encode()
        .indices.to_numpy()
    )
    item_idx = np.searchsorted(words.bounds, first, "right")
    return np.unique(item_idx << 32 | phrase_ids, return_index=True)[1]


def _hash_prefixes(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> 65 - n_slots.bit_length()).view(np.int64)


def _covered_spans(words: Words, first: np.ndarray, widths: np.ndarray) -> pa.ListArray:
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(coverage_deltas, first, 1)
    np.add.at(coverage_deltas, first + widths, -1)
    starts, ends = find_runs(np.cumsum(coverage_deltas[:-1]) > 0, words.bounds)
    bounds = np.searchsorted(starts, words.bounds)
    text_idx = offsets_to_parent_indices(bounds)
    spans = to_struct_array(
        first_word=starts - words.bounds[text_idx],
        n_words=ends - starts,
        start=words.starts[starts] - words.offsets[text_idx],
        end=words.ends[ends - 1] - words.offsets[text_idx],
    )
    return to_list_array(bounds, spans)
