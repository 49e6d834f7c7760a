"""Streaming jobs that update journey counts, the transition matrix and all models' shares.

Each micro-batch recounts only its own users' journeys, looked up in a log bucketed by user.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from pathcredit.operators import gold
from pathcredit.operators.attribution import MODELS, compute_shares_from_stored_counts
from pathcredit.operators.chain import transition_counts, transition_matrix
from pathcredit.operators.running_tally import IncrementalCounts
from pathcredit.operators.touch_log import COLUMNS
from pathcredit.sources.audit import WriteProvenance
from pathcredit.sources.warehouse import Warehouse
from pathcredit.streaming.runner import STREAM, create_stream_writer

TRANSITIONS_TABLE = "gold_transition_matrix"
STREAMED_TOUCHES_TABLE = f"{gold.ATTRIBUTION_TABLE}_touches"


def track_transitions(
    stream: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Keep the stored transition matrix up to date with all touches received so far."""
    incremental_counts = IncrementalCounts(
        warehouse, gold.touch_log(warehouse, f"{TRANSITIONS_TABLE}_touches")
    )

    def write_matrix(counts_df: DataFrame, provenance: WriteProvenance) -> None:
        warehouse.table(TRANSITIONS_TABLE).replace(
            transition_matrix(transition_counts(counts_df)), provenance
        )

    process_batch = _init_batch_handler(incremental_counts, write_matrix)
    return (
        create_stream_writer(stream, warehouse, TRANSITIONS_TABLE, interval)
        .foreachBatch(process_batch)
        .start()
    )


def track_attribution(
    stream: DataFrame,
    warehouse: Warehouse,
    archive: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the stored shares of all three models up to date with ``archive`` plus the stream.

    Every share depends on its model's total, so an update rewrites all keys and drops stale ones.
    The archive is bucketed once, on the first start. Fails if the stored shares were built from a
    different log.
    """
    incremental_counts = IncrementalCounts(
        warehouse, gold.touch_log(warehouse, STREAMED_TOUCHES_TABLE)
    )
    gold.require_source(warehouse, incremental_counts.log.source)
    incremental_counts.follow(incremental_counts.log.start(archive.select(*COLUMNS)))

    def write_shares(counts_df: DataFrame, provenance: WriteProvenance) -> None:
        gold.shares(warehouse).replace(
            compute_shares_from_stored_counts(counts_df),
            replace(provenance, models=[*MODELS]),
        )

    process_batch = _init_batch_handler(incremental_counts, write_shares)
    return (
        create_stream_writer(stream, warehouse, gold.ATTRIBUTION_TABLE, interval)
        .foreachBatch(process_batch)
        .start()
    )


def _init_batch_handler(
    incremental_counts: IncrementalCounts,
    write_result: Callable[[DataFrame, WriteProvenance], None],
) -> Callable[[DataFrame, int], None]:
    """Publish the result for the current counts and return a ``foreachBatch`` handler to update it."""

    def publish_result() -> None:
        if latest := incremental_counts.table.latest():
            write_result(incremental_counts.table.read(), latest.cause)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        incremental_counts.follow(
            incremental_counts.log.append(
                batch_df.select(*COLUMNS), WriteProvenance(batch_no, STREAM)
            )
        )
        publish_result()

    publish_result()
    return process_batch
