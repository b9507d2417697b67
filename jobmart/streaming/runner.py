"""Helpers for starting streaming queries that apply micro-batches to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from jobmart.runtime import session_defaults

# Arbitrarily late data is accepted, so state is never evicted and must be able to outgrow the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    rows: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its batch ID.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
    available data and stops. The last micro-batch may be replayed after a restart, so
    ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = rows.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    with session_defaults(rows.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return writer.foreachBatch(process_batch).trigger(**trigger).start()


def start_polling_stream(
    spark: SparkSession,
    checkpoint_dir: str,
    poll: Callable[[], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``poll`` once per trigger, for a log consumer that tracks its own offset.

    A file source over that log would list and track every commit ever made, on each trigger.
    """
    triggers_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(triggers_df, f"{checkpoint_dir}/triggers", lambda *_: poll(), every)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
