"""Start streaming queries with settings that scale to large state and high file counts."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from queuecast.session import settings
from queuecast.sources.text import LISTING_TASKS_SETTING

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Spark's default state store keeps all state on the executor heap. RocksDB spills to disk, and with
# changelog checkpointing each batch persists only its changes.
_ROCKSDB_STATE_CONF = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, unless the session or checkpoint specifies another provider."""
    with settings(
        spark, {} if spark.conf.get(STATE_STORE_SETTING, None) else _ROCKSDB_STATE_CONF
    ):
        return writer.start()


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data and terminated cleanly.

    File listing for each batch is limited to one task per core; by default Spark starts one per file.
    """
    listing_tasks = min(
        int(spark.conf.get(LISTING_TASKS_SETTING)),
        spark.sparkContext.defaultParallelism,
    )
    with settings(spark, {LISTING_TASKS_SETTING: listing_tasks}):
        start(spark, writer.trigger(availableNow=True)).awaitTermination()
