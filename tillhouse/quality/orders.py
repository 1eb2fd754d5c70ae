"""Audits of the order tables, run on live source values before rounding."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    make_dt_interval,
    struct,
    when,
)

from tillhouse.functions.numbers import (
    canonical_amount_text,
    is_number,
    leading_number,
    or_zero,
)
from tillhouse.functions.sketches import distinct_estimate
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.operators.tables import project, union_all
from tillhouse.schema import ORDER_TABLES
from tillhouse.sources.shop import Source, open_shop

_QUANTITY_TYPE = "decimal(38,4)"


def order_total_as_number(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each order's ``grand_total``, returning its numeric value, a well-formed flag and its canonical text."""
    total = col("grand_total")
    return project(
        open_shop(spark, source).live("sales_order"),
        source_order_id="entity_id",
        total_value=leading_number(total),
        is_well_formed=is_number(total),
        total_text=canonical_amount_text(total),
    )


def order_quantity_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """List orders whose header quantity is null or differs from the sum of their line quantities.

    A variant line duplicates its parent line's quantity, so only top-level lines are summed.
    """
    shop = open_shop(spark, source)
    line_totals = (
        shop.live("sales_order_item")
        .filter(isnull("parent_item_id"))
        .groupBy(col("order_id").alias("entity_id"))
        .agg(
            F.sum("qty_ordered").cast(_QUANTITY_TYPE).alias("line_qty"),
            count("*").alias("line_count"),
        )
    )
    quantities = project(
        shop.live("sales_order").join(line_totals, "entity_id", "left"),
        source_order_id="entity_id",
        header_qty=col("total_qty_ordered").cast(_QUANTITY_TYPE),
        line_qty=or_zero("line_qty"),
        line_count=or_zero("line_count"),
    )
    mismatch_reason = (
        when(col("line_count") == 0, "no_lines")
        .when(isnull("header_qty"), "no_header_qty")
        .when(col("header_qty") != col("line_qty"), "differs")
    )
    return quantities.withColumn("problem", mismatch_reason).filter(
        isnotnull("problem")
    )


def double_submitted_orders(
    spark: SparkSession, source: Source, within: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """List orders placed at most ``within`` after the same customer's previous order with the same subtotal."""
    orders = (
        open_shop(spark, source)
        .live("sales_order")
        .select("customer_id", "subtotal", "created_at", "entity_id")
    )
    window = SlicedWindow(["customer_id", "subtotal"], ["created_at", "entity_id"])
    with_previous = window.previous(
        window.slice(orders.dropna()), window.order_by, "earlier"
    )
    gap = col("created_at") - col("earlier.created_at")
    return project(
        with_previous.filter(gap <= make_dt_interval(secs=lit(within.total_seconds()))),
        source_order_id="entity_id",
        source_customer_id="customer_id",
        previous_order_id="earlier.entity_id",
        gap_seconds=gap.cast("bigint"),
    )


def approx_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return row, null and approximate distinct counts for each allowlisted order column, in one pass per table."""
    shop = open_shop(spark, source)

    def profile_table(name: str) -> DataFrame:
        df = shop.live(name)
        column_stats = [
            struct(
                lit(column).alias("name"),
                count(column).alias("filled"),
                distinct_estimate(column).alias("values"),
            )
            for column in df.columns
        ]
        table_stats = df.agg(
            count("*").alias("row_count"), array(*column_stats).alias("columns")
        )
        return table_stats.select(
            lit(name).alias("table_name"), "row_count", inline("columns")
        )

    return project(
        union_all(map(profile_table, ORDER_TABLES)),
        table_name="table_name",
        column_name="name",
        row_count="row_count",
        null_count=col("row_count") - col("filled"),
        distinct_values=least("values", "filled"),
    )
