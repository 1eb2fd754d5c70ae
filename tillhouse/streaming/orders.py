"""Streaming jobs over incoming orders and order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.numbers import sum_money
from tillhouse.functions.times import day_of
from tillhouse.incremental.upsert import append_rows, replace_rows
from tillhouse.operators.id_sets import find_orphan_rows
from tillhouse.operators.joins import lookup, filter_by_key_ranges
from tillhouse.operators.tables import project
from tillhouse.plans.staging import filter_addresses_for_orders, get_shipping_addresses
from tillhouse.plans.star import summarize_customer_keys, keyed_buyers, order_facts
from tillhouse.reports.measures import is_valid_order
from tillhouse.schema import RAW_TABLES
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.layer import Draft, Layer
from tillhouse.sources.shop import Export, open_export
from tillhouse.streaming.feeds import replay_as_stream
from tillhouse.streaming.sink import run_available_now, create_batch_writer

# The state is only one row per day, so a few partitions are enough regardless of cluster size.
DAILY_STATE_PARTITIONS = 4


def append_order_facts(
    orders: DataFrame, customers: DataFrame, shipping: DataFrame, target: Layer
) -> DataStreamWriter:
    """Return a writer that appends incoming orders to ``fact_orders``, using static customer keys and addresses."""
    customer_keys = materialize(summarize_customer_keys(customers), "buyers")

    def append_batch(draft: Draft, batch: DataFrame) -> None:
        append_rows(
            draft,
            "fact_orders",
            order_facts(
                batch, customer_keys, filter_addresses_for_orders(batch, shipping)
            ),
        )

    return create_batch_writer(
        RAW_TABLES["sales_order"].conform(orders), target, append_batch
    )


def stream_fact_orders(
    spark: SparkSession, source: Export, location: str | None = None
) -> DataFrame:
    """Build the order fact table in micro-batches. The result matches a full refresh."""
    export = open_export(spark, source)
    target = Layer(spark, location, "order_facts")
    orders, customers = run_concurrently(
        spark,
        lambda: replay_as_stream(export, "sales_order", target),
        lambda: keyed_buyers(spark, export),
    )
    return run_available_now(
        append_order_facts(orders, customers, get_shipping_addresses(export), target),
        target,
    )["fact_orders"]


def keep_daily_totals(orders: DataFrame, target: Layer) -> DataStreamWriter:
    """Return a writer that maintains ``daily_order_totals``.

    Orders can be backdated by months, so no watermark is used. The state is one row per calendar day.
    """
    daily_totals = (
        RAW_TABLES["sales_order"]
        .conform(orders)
        .withColumn("is_valid", is_valid_order())
        .groupBy(day_of("created_at").alias("order_date"))
        .agg(
            count("*").alias("order_count"),
            count_if(isnull("customer_id")).alias("guest_orders"),
            count_if(~col("is_valid")).alias("invalid_orders"),
            sum_money(when(col("is_valid"), col("subtotal"))).alias("revenue"),
        )
    )
    return create_batch_writer(
        daily_totals,
        target,
        lambda draft, batch: draft.write("daily_order_totals", batch),
        "complete",
    )


def stream_daily_order_totals(
    spark: SparkSession, source: Export, location: str | None = None
) -> DataFrame:
    """Replay orders in micro-batches and return daily revenue with total, guest and invalid order counts."""
    export = open_export(spark, source)
    target = Layer(spark, location, "daily_totals")
    writer = keep_daily_totals(replay_as_stream(export, "sales_order", target), target)
    return run_available_now(writer, target, DAILY_STATE_PARTITIONS)[
        "daily_order_totals"
    ]


# Output columns of a matched line, mapped to their source columns in the raw line and the order header.
_LINE_COLUMNS = {
    "source_order_item_id": "item_id",
    "source_order_id": "order_id",
    "source_product_id": "product_id",
    "qty_ordered": "qty_ordered",
    "base_cost": "base_cost",
}
_HEADER_COLUMNS = {
    "source_order_id": "entity_id",
    "source_customer_id": "customer_id",
    "order_status": "status",
    "created_at": "created_at",
}


def match_lines_with_orders(
    lines: DataFrame, orders: DataFrame, target: Layer
) -> DataStreamWriter:
    """Return a writer that appends each line to ``matched_lines`` once both it and its order have arrived.

    The delay between the two is unbounded, so a stream-stream join could never evict state.
    Instead, this job stores all headers in ``order_headers`` and only unmatched lines in ``waiting_lines``.
    """
    lines = project(
        RAW_TABLES["sales_order_item"].conform(lines),
        **_LINE_COLUMNS,
        is_line=lit(True)
    )
    headers = project(orders, **_HEADER_COLUMNS, is_line=lit(False))
    return create_batch_writer(
        lines.unionByName(headers, allowMissingColumns=True), target, _join_micro_batch
    )


def _join_micro_batch(draft: Draft, batch: DataFrame) -> None:
    line_id_col, order_id_col, product_id_col, *measure_cols = _LINE_COLUMNS
    new_headers = batch.filter("not is_line").select(*_HEADER_COLUMNS)
    new_lines = batch.filter("is_line").select(*_LINE_COLUMNS)
    headers, lines = new_headers, new_lines
    if "order_headers" in draft:
        # Existing orders can only match new lines, and previously unmatched lines can only match new orders.
        headers = headers.unionByName(
            filter_by_key_ranges(draft["order_headers"], order_id_col, new_lines)
        )
        lines = lines.unionByName(
            filter_by_key_ranges(draft["waiting_lines"], order_id_col, new_headers)
        )

    def append_matched_lines() -> None:
        matched = lookup(
            lines, headers, order_id_col, "inner", spread_by=line_id_col, unique=True
        )
        columns = [
            line_id_col,
            order_id_col,
            product_id_col,
            *headers.columns[1:],
            *measure_cols,
        ]
        append_rows(draft, "matched_lines", matched.select(*columns))

    def update_unmatched_lines() -> None:
        unmatched = find_orphan_rows(
            new_lines, order_id_col, headers.select(order_id_col), spread_by=line_id_col
        )
        replace_rows(
            draft,
            "waiting_lines",
            order_id_col,
            new_headers.select(order_id_col),
            unmatched,
        )

    run_concurrently(
        draft.layer.spark,
        append_matched_lines,
        update_unmatched_lines,
        lambda: append_rows(draft, "order_headers", new_headers),
    )


def stream_lines_with_orders(
    spark: SparkSession, source: Export, location: str | None = None
) -> DataFrame:
    """Join the line and order streams, enriching each line with its order's customer, status and creation time."""
    export = open_export(spark, source)
    target = Layer(spark, location, "order_lines")
    lines, orders = run_concurrently(
        spark,
        lambda: replay_as_stream(export, "sales_order_item", target),
        lambda: replay_as_stream(export, "sales_order", target),
    )
    return run_available_now(match_lines_with_orders(lines, orders, target), target)[
        "matched_lines"
    ]
