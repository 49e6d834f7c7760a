"""Store and query a corpus's token ids as one compressed wavelet matrix per shard.

A shard file consists of a header (``_HEADER_FORMAT``: magic, document, token and plane counts,
CRC-32 of the body) and one Zstandard frame. The little-endian body holds each document's id and
token count (64 bits), the bit planes, and one byte per document that is 1 if its id is null. The
folder's manifest records each shard's offset in the global token stream.
"""

import math
import struct
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathcredit.llm.batches import (
    unflatten_bytes,
    to_list_array,
    counts_to_offsets,
    iter_slices,
    sanitize_text,
)
from pathcredit.llm.storage import (
    unique_attempt_filename,
    create_file,
    manifest_path,
    repartition_by_file,
    open_file,
    workspace,
)
from pathcredit.llm.wavelet import BitPlane, WaveletMatrix
from pathcredit.sources.files import StorageFolder

SHARD_TOKENS = 1 << 22
TASK_BYTES = 96 << 20

_MAGIC = b"WAVEMAT1"
_HEADER_FORMAT = "<8sQQII"
_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_docs bigint"
_WRITE_RESULT_SCHEMA = (
    "file string, task bigint, offset bigint, n_tokens bigint, n_docs bigint"
)
_SLICE_BYTES = 1 << 22


class Shard(NamedTuple):
    """A group of complete documents: their ids, token offsets and tokens."""

    doc_ids: pa.Array
    bounds: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize to the shard file format."""
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            np.diff(self.bounds).astype("<i8"),
            *(plane.blocks for plane in self.tokens.planes),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        ]
        body = b"".join(section.tobytes() for section in sections)
        sizes = len(self.doc_ids), self.tokens.length, len(self.tokens.planes)
        return struct.pack(
            _HEADER_FORMAT, _MAGIC, *sizes, zlib.crc32(body)
        ) + zstandard.compress(body, 1)

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a shard file, validating its magic number and checksum."""
        magic, n_docs, n_tokens, n_planes, checksum = struct.unpack_from(
            _HEADER_FORMAT, content
        )
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        body = np.frombuffer(
            zstandard.decompress(content[struct.calcsize(_HEADER_FORMAT) :]), np.uint8
        )
        if zlib.crc32(body) != checksum:
            raise ValueError("a token shard fails its checksum")
        ids, counts, bits, null_mask = np.split(
            body, [8 * n_docs, 16 * n_docs, len(body) - n_docs]
        )
        tokens = WaveletMatrix(
            [BitPlane(packed, n_tokens) for packed in np.split(bits, n_planes)]
        )
        doc_ids = pa.array(ids.view("<i8"), mask=null_mask.view(bool))
        return cls(doc_ids, counts_to_offsets(counts.view("<i8")), tokens)


def write_token_shards(
    docs: DataFrame,
    folder: str,
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    task_bytes: int = TASK_BYTES,
) -> None:
    """Tokenize each full ``text``, append ``end_id``, and write shards ordered by ``doc_id``.

    Rows are range-partitioned by id into about ``task_bytes`` of text per task. A shard is closed
    once it reaches ``shard_tokens``. Documents are never split, so a very long text produces a
    larger shard. A null or empty text is stored as just ``end_id``. No rows are dropped: null ids
    sort first, and duplicate ids are ordered by text. Other columns are not read, and an empty
    table produces a folder without shards.
    """
    spark = docs.sparkSession
    folder = StorageFolder(spark, folder).path
    texts = docs.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    n_tasks = parallelism * max(math.ceil(total_bytes / task_bytes / parallelism), 1)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_slices(batch["text"], _SLICE_BYTES)
        )
        encoded = (
            _append_end_id(chunk["doc_id"], encode(chunk["text"]), end_id)
            for chunk in chunks
        )
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for shard in _build_shards(encoded, shard_tokens):
            name = unique_attempt_filename(".wm")
            with create_file(f"{folder}/{name}") as file:
                file.write(shard.to_bytes())
            sizes = {"n_tokens": [shard.tokens.length], "n_docs": [len(shard.doc_ids)]}
            yield pa.record_batch(
                {"file": [name], "task": [partition_id], "offset": [offset], **sizes}
            )
            offset += shard.tokens.length

    sorted_texts = texts.repartitionByRange(n_tasks, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with workspace(spark, "token-shards") as materializer:
        StorageFolder(spark, folder).create()
        shard_stats = materializer(
            sorted_texts.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )
        # Aggregate first so the global window processes one row per task, not per shard or document.
        task_totals = shard_stats.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        task_offset = F.sum("total").over(Window.orderBy("task")) - F.col("total")
        with_offsets = shard_stats.join(
            task_totals.withColumn("before", task_offset), "task"
        )
        manifest = with_offsets.selectExpr(
            "file", "before + offset AS start", "n_tokens", "n_docs"
        )
        manifest.write.parquet(manifest_path(folder))


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` in the token stream, ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """

    def decode_documents(shard: Shard, shard_start: int) -> dict:
        id_bytes = shard.tokens.decode().astype("<u4").view(np.uint8)
        return {
            "doc_id": shard.doc_ids,
            "start": shard_start + shard.bounds[:-1],
            "n_tokens": np.diff(shard.bounds),
            "ids": unflatten_bytes(id_bytes, 4 * shard.bounds).cast(pa.binary()),
        }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _map_shards(spark, folder, decode_documents, schema)


def read_token_range(
    spark: SparkSession, folder: str, start: int, end: int
) -> DataFrame:
    """Return the ``token`` at each ``position`` in ``[start, end)``, pruning unrelated shards."""

    def read_tokens(shard: Shard, shard_start: int) -> dict:
        positions = np.arange(
            max(start, shard_start), min(end, shard_start + shard.tokens.length)
        )
        return {
            "position": positions,
            "token": shard.tokens.access(positions - shard_start),
        }

    overlaps_range = f"start < {end:d} AND start + n_tokens > {start:d}"
    return _map_shards(
        spark, folder, read_tokens, "position bigint, token bigint", overlaps_range
    )


def count_tokens(spark: SparkSession, folder: str, tokens: Sequence[int]) -> DataFrame:
    """Count the ``occurrences`` of each given ``token`` in the corpus using only rank queries."""
    unique_tokens = sorted(set(tokens))

    def count_in_shard(shard: Shard, shard_start: int) -> dict:
        counts = [shard.tokens.count(token) for token in unique_tokens]
        return {
            "token": np.array(unique_tokens, np.int64),
            "found": np.array(counts, np.int64),
        }

    shard_counts = _map_shards(
        spark, folder, count_in_shard, "token bigint, found bigint"
    )
    return shard_counts.groupBy("token").agg(F.sum("found").alias("occurrences"))


def find_token(spark: SparkSession, folder: str, token: int) -> DataFrame:
    """Return the ``position``, ``doc_id`` and in-document ``offset`` of each token occurrence."""

    def find_in_shard(shard: Shard, shard_start: int) -> dict:
        positions = shard.tokens.occurrences(token)
        doc_indices = np.searchsorted(shard.bounds, positions, "right") - 1
        return {
            "position": shard_start + positions,
            "doc_id": shard.doc_ids.take(doc_indices),
            "offset": positions - shard.bounds[doc_indices],
        }

    return _map_shards(
        spark, folder, find_in_shard, "position bigint, doc_id bigint, offset bigint"
    )


def _append_end_id(doc_ids: pa.Array, ids: pa.ListArray, end_id: int) -> pa.Table:
    offsets = counts_to_offsets(ids.value_lengths().to_numpy())
    terminated = np.insert(ids.flatten().to_numpy(), offsets[1:], end_id)
    return pa.table(
        {
            "doc_id": doc_ids,
            "ids": to_list_array(offsets + np.arange(len(offsets)), terminated),
        }
    )


def _build_shards(encoded: Iterator[pa.Table], shard_tokens: int) -> Iterator[Shard]:
    def get_offsets(table: pa.Table) -> np.ndarray:
        return counts_to_offsets(pc.list_value_length(table["ids"]).to_numpy())

    def build_shard(table: pa.Table) -> Shard:
        tokens = WaveletMatrix.of(pc.list_flatten(table["ids"]).to_numpy())
        return Shard(table["doc_id"].combine_chunks(), get_offsets(table), tokens)

    buffer = None
    for table in encoded:
        buffer = pa.concat_tables([buffer, table]) if buffer else table
        while (
            n_docs := int(np.searchsorted(get_offsets(buffer), shard_tokens))
        ) <= len(buffer):
            yield build_shard(buffer[:n_docs])
            buffer = buffer[n_docs:]
    if buffer:
        yield build_shard(buffer)


def _map_shards(
    spark: SparkSession,
    folder: str,
    query: Callable[[Shard, int], dict],
    schema: str,
    condition: str = "true",
) -> DataFrame:
    """Apply ``query(shard, start)`` to each shard whose manifest row matches ``condition``."""
    folder = StorageFolder(spark, folder).path

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(f"{folder}/{entry['file']}") as file:
                    shard = Shard.from_bytes(file.read())
                yield pa.record_batch(query(shard, entry["start"]))

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest_path(folder))
    return repartition_by_file(manifest.where(condition)).mapInArrow(
        read_partition, schema
    )
