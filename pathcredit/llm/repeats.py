"""Exact substring deduplication with suffix arrays (Lee et al., 2022).

A *window* is a substring of ``window`` bytes within one text. A corpus is too large for a single
suffix array, so windows are partitioned into bounded shards that co-locate identical windows:

1. Texts are split into overlapping chunks (``piece``). Each window is keyed by its *anchor*, the
   minimum hash of its fixed-length substrings (Schleimer, Wilkerson and Aiken, 2003).
2. A window with a unique anchor cannot be a duplicate. Every other anchor selects one of its
   chunks as its routing key (``home``), and excerpts with those windows are shuffled by that key.
   Anchors in a duplicated passage select the same key, so it is shuffled once, as one excerpt.
3. Each shard's suffix array and longest common prefix (LCP) array identify the windows that have
   an earlier occurrence.

A hot key that exceeds the shard size, as when a third of all texts share a passage, is split across
shards. The first occurrences from each split go through another pass, with the full window as the
anchor.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.llm.batches import (
    unflatten_bytes,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    sliced_udf,
    to_struct_array,
    sanitize_text,
)
from pathcredit.llm.spread import (
    salted_join,
    split_by_bitmap_filter,
    with_key_aggregates,
)
from pathcredit.llm.storage import Materializer, workspace
from pathcredit.llm.suffix_array import common_prefix_lengths, suffix_array
from pathcredit.llm.words import GOLDEN_RATIO_64, mix, find_runs
from pathcredit.sources.scratch import materialize

_HASH_BATCH_SIZE = 1 << 16
_ANCHORS_TYPE = (
    "array<struct<anchor: bigint, first: int, windows: int, occurrences: int>>"
)
_MATCH_SCHEMA = "doc_id bigint, doc bigint, start bigint, end bigint, data binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


@dataclass(frozen=True)
class RepeatSearch:
    """A search for duplicate substrings of at least ``window`` bytes.

    The other two sizes affect only performance. Shorter anchors are fewer but pass more text to the
    suffix arrays. A shard holds ``shard_bytes`` on average, and its task needs about 100 times as
    much memory.
    """

    window: int = 100
    anchor_bytes: int = 32
    shard_bytes: int = 1 << 19

    def __post_init__(self):
        if (
            min(self.window, self.anchor_bytes) < 1
            or self.shard_bytes < 2 * self.window
        ):
            raise ValueError(
                "sizes must be positive, and a shard must hold two windows"
            )

    @property
    def piece_windows(self) -> int:
        """The maximum number of windows per chunk.

        Even stored individually, they fill at most half a shard, so split hot keys shrink.
        """
        return self.shard_bytes // (2 * self.window)

    def anchors(self, chunks: pa.Array) -> pa.ListArray:
        """Return each chunk's runs of consecutive windows that share an anchor.

        A run starts at ``first`` and has length ``windows``. In periodic text, it can contain
        multiple ``occurrences`` of its anchor, and therefore duplicates of its own windows.
        """
        data, offsets = flatten_bytes(chunks)
        length = min(self.anchor_bytes, self.window)
        hashes = _substring_hashes(data, length)
        min_hashes = _sliding_minimum(hashes, self.window - length + 1)
        is_run_start = np.append(True, min_hashes[1:] != min_hashes[:-1])
        is_run_start[offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        chunk_ids = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(min_hashes)),
            offsets[chunk_ids + 1] - self.window + 1,
        )
        starts, ends, chunk_ids = (
            values[starts < ends] for values in (starts, ends, chunk_ids)
        )
        recurrences = np.flatnonzero(
            (hashes[self.window - length :] == min_hashes) & ~is_run_start
        )
        occurrences = (
            1 + recurrences.searchsorted(ends) - recurrences.searchsorted(starts)
        )
        runs = to_struct_array(
            anchor=mix(min_hashes[starts]).view(np.int64),
            first=(starts - offsets[chunk_ids]).astype(np.int32),
            windows=(ends - starts).astype(np.int32),
            occurrences=occurrences.astype(np.int32),
        )
        return to_list_array(np.searchsorted(starts, offsets), runs)

    def search(self, shard: pa.Table) -> pa.Table:
        """Return a shard's duplicate spans, plus its unresolved spans with their ``data``."""
        shard = shard.sort_by(
            [("doc_id", "ascending"), ("doc", "ascending")]
        ).combine_chunks()
        data, offsets = flatten_bytes(shard["data"].chunk(0))
        doc_hashes = shard["doc"].to_numpy()
        shift = shard["start"].to_numpy() - offsets[:-1]
        excerpt_ids = offsets_to_parent_indices(offsets)
        positions = np.arange(len(data))
        is_window = positions + self.window <= offsets[1:][excerpt_ids]
        doc_order = np.cumsum(np.append(False, doc_hashes[1:] != doc_hashes[:-1])) << 32
        sort_keys = np.where(
            is_window,
            (doc_order + shift)[excerpt_ids] + positions,
            np.iinfo(np.int64).max,
        )

        suffixes = suffix_array(data, self.window)
        group_starts = np.flatnonzero(
            common_prefix_lengths(data, suffixes, self.window) < self.window
        )
        sort_keys = sort_keys[suffixes]
        is_duplicate = np.empty(len(data), bool)
        earliest = np.minimum.reduceat(sort_keys, group_starts)
        is_duplicate[suffixes] = sort_keys > np.repeat(
            earliest, np.diff(group_starts, append=len(data))
        )

        def build_spans(window_mask: np.ndarray, include_data: bool) -> pa.Table:
            starts, ends = find_runs(window_mask & is_window, offsets)
            rows = excerpt_ids[starts]
            sizes = ends - starts + self.window - 1
            spans = shard.select(["doc_id", "doc"]).take(rows)
            spans = spans.append_column("start", [starts + shift[rows]])
            spans = spans.append_column("end", pc.add(spans["start"], sizes))
            if not include_data:
                return spans.append_column("data", pa.nulls(len(rows), pa.binary()))
            span_bytes = unflatten_bytes(
                data[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
            )
            return spans.append_column("data", span_bytes.cast(pa.binary()))

        is_unresolved = shard["split"].to_numpy()[excerpt_ids] & ~is_duplicate
        return pa.concat_tables(
            [build_spans(is_duplicate, False), build_spans(is_unresolved, True)]
        )


def find_repeats(docs: DataFrame, search: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, duplicate ``spans`` and the ``kept`` bytes for each row.

    A UTF-8 byte of ``text`` is a duplicate if it lies in a window that also occurs earlier, either
    in a document with a smaller id or in the same document. Windows may overlap, never cross
    documents and are compared against the original input. Spans are maximal runs of duplicate
    bytes, with ``end`` exclusive.

    Null text is treated as empty, texts shorter than a window are kept, and long texts are searched
    in full. Rows with the same id and text count as one document and get the same result. Null ids
    sort last, and different texts with the same id are ordered by hash. Other columns are not read,
    and empty input returns no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), search).select(
        "row.doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        "spans",
        _bytes_outside_spans("spans").cast("binary").alias("kept"),
    )


def remove_repeats(docs: DataFrame, search: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from ``text``, keeping all rows and columns.

    Characters only partially covered by a span are preserved. Null text stays null.
    """

    def is_continuation_byte(pos: str) -> str:
        return f"substring(bytes, {pos} + 1, 1) BETWEEN X'80' AND X'BF'"

    def align_to_char(pos: str, step: int) -> str:
        return f"filter(sequence({pos}, {pos} + 3 * {step}), at -> NOT {is_continuation_byte('at')})[0]"

    aligned = f"named_struct('start', {align_to_char('span.start', 1)}, 'end', {align_to_char('span.end', -1)})"
    char_spans = F.expr(
        f"filter(transform(spans, span -> {aligned}), span -> span.start < span.end)"
    )
    text = F.when(F.size("spans") > 0, _bytes_outside_spans("spans")).otherwise(
        F.col("row.text")
    )
    annotated = _with_spans(docs, search).withColumn("spans", char_spans)
    return annotated.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _with_spans(docs: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return each ``row`` as a struct, with its ``bytes`` and duplicate ``spans``.

    Rows ruled out by the bitmap filter are not shuffled.
    """
    rows = docs.selectExpr("struct(*) AS row", "xxhash64(doc_id, text) AS doc")
    encoded = sanitize_text("row.text").cast("binary")
    with workspace(docs.sparkSession, "repeats") as store:
        texts = rows.select(
            F.col("row.doc_id").cast("bigint").alias("doc_id"), "doc", encoded
        )
        chunks, results = _cut(texts.toDF("doc_id", "doc", "bytes"), search), []
        while not results or not chunks.isEmpty():
            results.append(store(_search_shards(chunks, search, store)))
            chunks = results[-1].where("data IS NOT NULL").drop("end")
            search = replace(search, anchor_bytes=search.window)
        spans = materialize(
            _collect_merged_spans(
                reduce(DataFrame.union, results).where("data IS NULL")
            )
        )
    candidates, unmatched = split_by_bitmap_filter(rows, spans, "doc")
    spans = spans.withColumnRenamed("doc", "same_doc")
    annotated = candidates.join(
        spans, F.expr("doc = same_doc AND row.doc_id <=> doc_id"), "left"
    )
    empty_spans = F.array().cast(_SPANS_TYPE)
    annotated = annotated.select("row", F.coalesce("spans", empty_spans).alias("spans"))
    return annotated.union(unmatched.select("row", empty_spans)).withColumn(
        "bytes", encoded
    )


def _cut(texts: DataFrame, search: RepeatSearch) -> DataFrame:
    """Split texts into overlapping chunks so that every window lies in exactly one chunk."""
    step, window = search.piece_windows, search.window
    starts = f"explode(sequence(0L, greatest(length(bytes) - {window}, 0L), {step}L)) AS start"
    data = f"substring(bytes, start + 1, {step + window - 1}) AS data"
    chunks = texts.selectExpr("*", starts).selectExpr("doc_id", "doc", "start", data)
    return chunks.where(F.length("data") >= window)


def _search_shards(
    chunks: DataFrame, search: RepeatSearch, store: Materializer
) -> DataFrame:
    """Partition the chunks' candidate excerpts into shards and search each for duplicates."""
    chunks = chunks.withColumn("piece", F.xxhash64("doc", "start", F.length("data")))
    routes = store(_build_shard_routes(chunks, search, store))
    total_bytes = routes.agg(F.sum("size")).first()[0] or 0
    n_shards = max(math.ceil(total_bytes / search.shard_bytes), 1)

    parts = f"ceil(sum(size) / {search.shard_bytes}) AS parts"
    shard = f"(pmod(home, {n_shards}) + pmod(xxhash64(piece, first), parts)) % {n_shards} AS shard"
    routes_by_chunk = (
        with_key_aggregates(routes, "home", "piece", F.expr(parts))
        .groupBy("piece")
        .agg(
            F.expr(
                f"collect_list(struct(first, size, {shard}, parts > 1 AS split)) AS orders"
            )
        )
    )
    candidate_chunks, _ = split_by_bitmap_filter(chunks, routes, "piece")
    return (
        candidate_chunks.groupBy("piece")
        .agg(F.expr("collect_set(struct(doc_id, doc, start, data)) AS different"))
        .join(routes_by_chunk, "piece")
        .selectExpr("orders", "inline(different)")
        .selectExpr("*", "inline(orders)")
        .selectExpr(
            "doc_id",
            "doc",
            "start + first AS start",
            "substring(data, first + 1, size) AS data",
            "shard",
            "split",
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: search.search(shard), _MATCH_SCHEMA)
    )


def _build_shard_routes(
    chunks: DataFrame, search: RepeatSearch, store: Materializer
) -> DataFrame:
    """Map each chunk's candidate byte ranges (``first``, ``size``) to a routing key (``home``)."""
    anchors_udf = sliced_udf(search.anchors, _ANCHORS_TYPE, _HASH_BATCH_SIZE)
    anchors = chunks.select("piece", F.inline_outer(anchors_udf("data")))
    routing_keys = store(
        anchors.groupBy("anchor")
        .agg(F.min("piece").alias("home"), F.sum("occurrences").alias("occurrences"))
        .where("occurrences > 1")
        .drop("occurrences")
    )
    candidates = store(
        split_by_bitmap_filter(anchors.drop("occurrences"), routing_keys, "anchor")[0]
    )
    routed = salted_join(candidates, routing_keys, "anchor", "piece")
    merged_ranges = _merge_ranges(
        routed.selectExpr("piece", "home", "first AS start", "first + windows AS end"),
        ["piece", "home"],
    )
    size = f"end - start + {search.window - 1} AS size"
    return merged_ranges.selectExpr("piece", "home", "start AS first", size)


def _merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) ranges for each key."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("number", F.count_if("opens").over(window_spec))
        .groupBy(*keys, "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("number")
    )


def _collect_merged_spans(matches: DataFrame) -> DataFrame:
    spans = _merge_ranges(matches.drop("data"), ["doc_id", "doc"]).groupBy(
        "doc_id", "doc"
    )
    return spans.agg(F.expr("sort_array(collect_list(struct(start, end))) AS spans"))


def _bytes_outside_spans(spans: str) -> Column:
    """Concatenate the ``bytes`` outside the spans into a string, which may be invalid UTF-8."""
    starts = f"concat(array(0L), {spans}.end)"
    ends = f"array_append({spans}.start, length(bytes))"
    segments = (
        f"zip_with({starts}, {ends}, (a, b) -> string(substring(bytes, a + 1, b - a)))"
    )
    return F.expr(f"array_join({segments}, '')")


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes using prefix doubling."""
    covered = min(length, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) - covered + 1, "<u8", padded, strides=(1,))
    hashes = mix(uint64_view << 64 - 8 * covered)
    while covered < length:
        step = min(covered, length - covered)
        prefix_hashes = hashes[:-step] * GOLDEN_RATIO_64
        prefix_hashes ^= prefix_hashes >> 29
        hashes = prefix_hashes + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
