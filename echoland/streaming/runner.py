"""Write a stream to versioned tables with exactly-once semantics."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from echoland.literals import literal_table
from echoland.session import default_settings
from echoland.storage.filesystem import join_path
from echoland.storage.versions import KeyedTable

# State grows with the data, so keep it on disk in RocksDB and checkpoint only the changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def run_micro_batches(
    stream_df: DataFrame,
    output_path: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> None:
    """Pass each micro-batch and its ID to ``write_batch``, which must be idempotent per batch ID.

    Returns once all available data is written. With a ``trigger_interval``, such as '1 minute',
    it keeps polling for new data until the query is stopped.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with _query_start_lock, default_settings(
        stream_df.sparkSession, _ROCKSDB_STATE_CONF
    ):
        query = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", join_path(output_path, "_checkpoint"))
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    output_path: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Upsert the changed groups of a streaming aggregate into a table, and return that table."""
    spark = aggregate_df.sparkSession
    table = KeyedTable(spark, output_path, keys)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # Already committed before a restart, but the batch must run to advance the state store.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch_id)

    run_micro_batches(aggregate_df, output_path, upsert_batch, trigger_interval)
    return (
        table.read()
        if table.versions()
        else literal_table(spark, [], aggregate_df.schema)
    )
