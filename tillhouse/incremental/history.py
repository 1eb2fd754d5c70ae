"""Type 2 slowly changing history tables for attributes whose past values the star schema does not retain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct

from tillhouse.incremental.orders import is_deletion
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.operators.tables import project
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import Export, Source, open_export, open_shop


def build_validity_periods(
    states: DataFrame,
    window: SlicedWindow,
    value_column: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Collapse each entity's consecutive states with the same ``value_column`` into one validity period.

    ``states`` must also have a ``valid_from`` timestamp and an ``is_absent`` flag. An absent state closes the
    current period without opening a new one.
    """
    state_columns = [value_column, "is_absent"]
    states = window.previous(window.slice(states, keys_like), state_columns, "before")
    transitions = states.filter(~col("before").eqNullSafe(struct(*state_columns))).drop(
        "before"
    )
    periods = window.following(transitions, ["valid_from"], "after").filter(
        ~col("is_absent")
    )
    return window.running_totals(periods, {"version": lit(1)}).select(
        *window.within,
        col("version").cast("int").alias("version_number"),
        value_column,
        "valid_from",
        col("after.valid_from").alias("valid_to"),
        isnull("after").alias("is_current"),
    )


def build_status_periods(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each order's status validity periods from the exported snapshot and the change log."""
    snapshot_states = project(
        orders,
        source_order_id="entity_id",
        is_change=lit(False),
        change_id=lit(0),
        order_status="status",
        is_absent=lit(False),
        valid_from="updated_at",
    )
    change_states = project(
        changes,
        source_order_id="entity_id",
        is_change=lit(True),
        change_id="change_id",
        order_status="status",
        is_absent=is_deletion(),
        valid_from="changed_at",
    )
    window = SlicedWindow(["source_order_id"], ["is_change", "change_id"])
    # No deduplication needed: a duplicate log row sorts next to the original, so it never opens a new period.
    return build_validity_periods(
        snapshot_states.unionByName(change_states),
        window,
        "order_status",
        keys_like=change_states,
    )


def _write_history(
    spark: SparkSession, target: str | None, table: str, history: DataFrame
) -> DataFrame:
    with Layer(spark, target, "history").amend() as draft:
        return draft.write(table, history)


def order_status_history(
    spark: SparkSession, source: Export, target: str | None = None
) -> DataFrame:
    """Overwrite the order status history table and return the stored result."""
    export = open_export(spark, source)
    history = build_status_periods(export.raw("sales_order"), export.order_changes())
    return _write_history(spark, target, "order_status_history", history)


def customer_group_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Overwrite the customer group history table and return the stored result.

    The dimension holds only the current group, so history is derived from the group recorded on each order.
    """
    states = project(
        open_shop(spark, source)
        .raw("sales_order")
        .dropna(subset=["customer_id", "customer_group_id", "created_at"]),
        source_customer_id="customer_id",
        valid_from="created_at",
        order_id="entity_id",
        customer_group_id="customer_group_id",
        is_absent=lit(False),
    )
    window = SlicedWindow(["source_customer_id"], ["valid_from", "order_id"])
    return _write_history(
        spark,
        target,
        "customer_group_history",
        build_validity_periods(states, window, "customer_group_id"),
    )
