"""Streaming sink that writes micro-batches to a layer with exactly-once semantics."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.scratch import temporary_tables
from tillhouse.sources.layer import Build, Draft, Layer

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_query_start_lock = threading.Lock()


def create_batch_writer(
    stream: DataFrame,
    target: Layer,
    process_batch: Callable[[Draft, DataFrame], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that runs ``process_batch`` on each micro-batch and commits its output with the batch ID.

    On restart, Spark replays the last unfinished batch. If that batch ID was already committed, the
    write is skipped. The checkpoint is stored inside the layer, so the two are always moved or
    reset together. Set a trigger on the writer and pass it to :func:`start`.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= target.current().notes.get("batch_id", -1):
            # Stateful operators only commit their state when the batch is evaluated, so force a no-op write.
            batch.write.format("noop").mode("append").save()
            return
        # Persist the batch since it is read several times. Drop scratch tables so they don't accumulate across batches.
        try:
            with temporary_tables(target.spark), target.amend() as draft:
                process_batch(draft, batch.persist())
                draft.notes["batch_id"] = batch_id
        finally:
            batch.unpersist()

    writer = stream.writeStream.option(
        "checkpointLocation", target.folder / "checkpoint"
    )
    return writer.outputMode(output_mode).foreachBatch(commit_batch)


def start(
    writer: DataStreamWriter, spark: SparkSession, state_partitions: int | None = None
) -> StreamingQuery:
    """Start a streaming query that keeps any state off-heap in RocksDB, across ``state_partitions`` partitions.

    Spark reads both settings from the session at query start, so they are set temporarily and then restored.
    """
    overrides = _STATE_STORE_CONFIG | (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with _query_start_lock:
        previous_config = {key: spark.conf.get(key, None) for key in overrides}
        try:
            _apply_spark_conf(spark, overrides)
            return writer.start()
        finally:
            _apply_spark_conf(spark, previous_config)


def _apply_spark_conf(spark: SparkSession, config: Mapping[str, str | None]) -> None:
    for key, value in config.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def run_available_now(
    writer: DataStreamWriter, target: Layer, state_partitions: int | None = None
) -> Build:
    """Process all available data, stop the query, and return the target's current build."""
    start(
        writer.trigger(availableNow=True), target.spark, state_partitions
    ).awaitTermination()
    target.sweep()
    return target.current()
