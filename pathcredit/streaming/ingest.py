"""Streaming ingestion of touches from CSV exports and from batches that may contain duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pathcredit.functions.joins import null_safe_join, bloom_prefilter
from pathcredit.operators import gold
from pathcredit.operators.days import filter_to_batch_days
from pathcredit.operators.skew import join_lookup
from pathcredit.schemas import TOUCH_COLUMNS
from pathcredit.sources.audit import WriteProvenance
from pathcredit.sources.csv_exports import read_exports_stream
from pathcredit.sources.files import StorageFolder
from pathcredit.sources.scratch import materialize
from pathcredit.sources.warehouse import Warehouse
from pathcredit.streaming.runner import STREAM, create_stream_writer

BRONZE = gold.BRONZE_TABLE
ADDED_TOUCHES_TABLE = "added_touches"


def ingest_exports(
    source_dir: str, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each CSV export that lands under ``source_dir`` to the ``bronze`` table exactly once.

    Spark's file sink keeps its own log of committed files. Readers see new ones after REFRESH TABLE.
    """
    if gold.bronze(warehouse).latest():
        raise FileExistsError(
            f"{BRONZE} is loaded by a batch job, whose files would count twice"
        )
    stream = read_exports_stream(warehouse.spark, source_dir)
    target_dir = StorageFolder(warehouse.spark, warehouse.folder / BRONZE)
    target_dir.create()
    warehouse.register(BRONZE, target_dir.path, stream.schema)
    return (
        create_stream_writer(stream, warehouse, BRONZE, interval)
        .format("parquet")
        .start(target_dir.path)
    )


def add_new_touches(
    stream: DataFrame,
    warehouse: Warehouse,
    stored: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append touches to ``added_touches``, deduplicating against ``stored`` and earlier appends.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict streaming state.
    Each micro-batch is checked against the log instead, reading only the days it contains.
    Late touches can span every day, so a Bloom filter limits the shuffle to candidate duplicates.
    """
    added_log = warehouse.log(ADDED_TOUCHES_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if added_log.has(provenance := WriteProvenance(batch_id, STREAM)):
            return
        existing_df = stored.select(*TOUCH_COLUMNS)
        if added_log.exists():
            existing_df = existing_df.unionByName(
                added_log.read().select(*TOUCH_COLUMNS)
            )
        incoming_df = batch_df.select(*TOUCH_COLUMNS).distinct()
        candidates_df = materialize(
            bloom_prefilter(
                filter_to_batch_days(existing_df, batch_df), batch_df, TOUCH_COLUMNS
            )
        )
        duplicates_df = join_lookup(
            candidates_df, incoming_df, TOUCH_COLUMNS, "left_semi"
        )
        added_log.append(
            null_safe_join(
                incoming_df, duplicates_df.distinct(), TOUCH_COLUMNS, "left_anti"
            ),
            provenance,
        )

    return (
        create_stream_writer(stream, warehouse, ADDED_TOUCHES_TABLE, interval)
        .foreachBatch(process_batch)
        .start()
    )
