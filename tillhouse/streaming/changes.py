"""Streaming jobs over the order change log, whose events can be duplicated or arrive days late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import hour_of
from tillhouse.incremental.orders import DELETE, INSERT, UPDATE, is_deletion
from tillhouse.incremental.upsert import rewrite_files
from tillhouse.operators.tables import get_latest_by_key, project
from tillhouse.sources.layer import Draft, Layer
from tillhouse.sources.shop import Export, open_export, cast_change_log
from tillhouse.streaming.feeds import replay_as_stream
from tillhouse.streaming.sink import run_available_now, create_batch_writer

MIN_STATE_PARTITIONS = 8


def keep_latest_states(changes: DataFrame, target: Layer) -> DataStreamWriter:
    """Return a writer that upserts each order's latest change, by change ID, into ``latest_order_state``.

    The table itself holds the state. Deleted orders remain as tombstones so that late events cannot restore them.
    """
    table = "latest_order_state"
    order_id_col = "source_order_id"
    order_states = project(
        cast_change_log(changes),
        source_order_id="entity_id",
        last_change_id="change_id",
        changed_at="changed_at",
        source_customer_id="customer_id",
        order_status="status",
        subtotal="subtotal",
        grand_total="grand_total",
        is_deleted=is_deletion(),
    )

    def get_latest_states(df: DataFrame) -> DataFrame:
        return get_latest_by_key(df, order_id_col, "last_change_id")

    def upsert_batch(draft: Draft, batch: DataFrame) -> None:
        if table in draft:
            changed_keys = batch.select(order_id_col).distinct()
            rewrite_files(
                draft,
                table,
                order_id_col,
                changed_keys,
                lambda existing: get_latest_states(existing.unionByName(batch)),
            )
        else:
            draft.write(table, get_latest_states(batch))

    return create_batch_writer(order_states, target, upsert_batch)


def stream_latest_order_state(
    spark: SparkSession, source: Export, location: str | None = None
) -> DataFrame:
    """Replay the change log in micro-batches and return the latest state of each order in it."""
    export = open_export(spark, source)
    target = Layer(spark, location, "order_states")
    writer = keep_latest_states(
        replay_as_stream(export, "sales_order_change", target), target
    )
    return run_available_now(writer, target)["latest_order_state"]


def keep_hourly_counts(changes: DataFrame, target: Layer) -> DataStreamWriter:
    """Return a writer that maintains ``hourly_order_changes``, deduplicating events by change ID.

    A watermark would drop late events, so every change ID stays in state, evenly distributed across partitions.
    """
    operation_counts = [
        count_if(col("operation") == operation).alias(f"{operation}_count")
        for operation in (INSERT, UPDATE, DELETE)
    ]
    hourly_counts = (
        changes.select(
            "change_id", "operation", hour_of("changed_at").alias("hour_start")
        )
        .dropDuplicates(["change_id"])
        .groupBy("hour_start")
        .agg(count("*").alias("change_count"), *operation_counts)
    )
    return create_batch_writer(
        hourly_counts,
        target,
        lambda draft, batch: draft.write("hourly_order_changes", batch),
        "complete",
    )


def stream_hourly_order_changes(
    spark: SparkSession, source: Export, location: str | None = None
) -> DataFrame:
    """Replay the change log in micro-batches and return insert, update and delete counts per clock hour."""
    export = open_export(spark, source)
    target = Layer(spark, location, "hourly_changes")
    writer = keep_hourly_counts(
        replay_as_stream(export, "sales_order_change", target), target
    )
    # State grows with the log, so scale the state partitions with the log's input partition count.
    state_partitions = max(
        export.read("sales_order_change").rdd.getNumPartitions(), MIN_STATE_PARTITIONS
    )
    return run_available_now(writer, target, state_partitions)["hourly_order_changes"]
