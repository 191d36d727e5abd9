"""Run checkpointed streaming queries, either over the available input or indefinitely."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelftalk.session import SHUFFLE_PARTITIONS, configured, get_fixed_partition_count
from shelftalk.sources.scratch import materialize, scratch_scope
from shelftalk.sources.stored_table import StoredTable

FOLLOW_TRIGGER_INTERVAL = "10 seconds"

# Without a watermark, state is never evicted, so it must be stored on disk rather than the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With fallocate, even a nearly empty state store preallocates megabytes of executor disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, table_path: str, follow: bool
) -> None:
    """Process all new files and, if ``follow`` is set, keep polling for more.

    Progress is checkpointed to ``<table_path>.checkpoint`` so that later runs can resume.
    """
    writer = writer.option("checkpointLocation", f"{table_path}.checkpoint")
    trigger = (
        {"processingTime": FOLLOW_TRIGGER_INTERVAL}
        if follow
        else {"availableNow": True}
    )
    defaults = {
        **STATE_STORE_CONF,
        SHUFFLE_PARTITIONS: str(get_fixed_partition_count(spark)),
    }
    missing_conf = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with configured(spark, missing_conf):
        query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_stream(
    stream: DataFrame,
    merge: Callable[[DataFrame, int], None],
    table: StoredTable,
    follow: bool,
) -> None:
    """Call ``merge`` with each micro-batch's new and updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``merge`` must be idempotent. Once all
    input is processed, ``table`` is compacted so that other tools can read it.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Read back in the caller's session: a stateful stream's session cannot split skewed joins.
        with scratch_scope(spark):
            merge(materialize(batch_df, spark), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    run_stream(spark, writer, table.path, follow)
    table.compact()
