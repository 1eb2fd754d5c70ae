"""Reports built on mergeable sketches, which trade a small documented error for a much smaller shuffle."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    shiftright,
    when,
)

from tillhouse.functions.numbers import MONEY
from tillhouse.functions.sketches import distinct_sketch, merged_estimate
from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.tables import count_by, project
from tillhouse.reports.measures import (
    join_category_members,
    valid_orders,
    join_order_columns,
)
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Source, open_shop

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000
BUCKET_BITS = 15


def approx_active_customers(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Count daily orders by registered customers and estimate distinct customers over the trailing ``days``.

    Days without such orders are omitted. Orders are scanned once to build one sketch per day, and the
    sliding window merges only those sketches.
    """
    orders = (
        open_shop(spark, source)
        .raw("sales_order")
        .filter("customer_id is not null and created_at is not null")
    )
    daily_sketches = orders.groupBy(day_of("created_at").alias("day")).agg(
        count("*").alias("orders"), distinct_sketch("customer_id").alias("customers")
    )
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(days - 1)))
        )
        .groupBy(date_add("day", "days_later").alias("order_date"))
        .agg(
            F.sum(when(col("days_later") == 0, col("orders"))).alias("order_count"),
            merged_estimate("customers").alias("active_customers"),
        )
        .filter(isnotnull("order_count"))
    )


def approx_buyers_per_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines and estimate distinct buyers per category, for registered customers only.

    Sketches are built per product, so a product's lines are not duplicated for each of its categories.
    """
    shop = open_shop(spark, source)
    lines = shop.raw("sales_order_item").filter(isnotnull("product_id"))
    orders = shop.raw("sales_order").filter(isnotnull("customer_id"))
    product_sketches = (
        join_order_columns(lines, orders, "inner", customer_id="customer_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("lines"), distinct_sketch("customer_id").alias("customers")
        )
    )
    member_sketches = join_category_members(shop, product_sketches, "inner")
    return member_sketches.groupBy(col("category_id").alias("source_category_id")).agg(
        F.sum("lines").alias("line_count"), merged_estimate("customers").alias("buyers")
    )


def approx_order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate monthly p50, p90 and p99 of valid order subtotals, as observed values within 0.01% rank error."""
    # The sketch uses doubles, which represent integer cents exactly.
    cents = (col("subtotal") * 100).cast("bigint")
    quantiles = percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY)
    monthly = (
        valid_orders(open_shop(spark, source))
        .groupBy(month_of("created_at").alias("month"))
        .agg(
            count("*").alias("order_count"),
            quantiles.cast("array<decimal(14,0)>").alias("cents"),
        )
    )
    amounts = [
        (col("cents")[index] / 100).cast(MONEY).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return monthly.select("month", "order_count", *amounts)


def approx_best_sellers(
    spark: SparkSession, source: Source, min_share: float = 0.0003
) -> DataFrame:
    """Find the products that appear on at least ``min_share`` of all order lines with a product id.

    The first pass counts lines per hash bucket, forming a fixed-size sketch. A heavy hitter can only be in
    a bucket that meets the threshold, and at most ``1 / min_share`` buckets do. The second pass counts only
    the products in those buckets, so most of the long tail is never shuffled and the counts are exact.
    """
    lines = (
        open_shop(spark, source).raw("sales_order_item").filter(isnotnull("product_id"))
    )
    lines = project(
        lines,
        source_product_id="product_id",
        bucket=shiftright(F.hash("product_id"), 32 - BUCKET_BITS),
    )
    bucket_counts = materialize(count_by(lines, "bucket"), "buckets")
    total_lines = bucket_counts.agg(F.sum("row_count")).first()[0] or 0
    frequent_buckets = bucket_counts.filter(col("row_count") >= total_lines * min_share)
    candidates = lines.join(broadcast(frequent_buckets), "bucket", "left_semi")
    return (
        count_by(candidates, "source_product_id", name="line_count")
        .filter(col("line_count") >= total_lines * min_share)
        .withColumn("total_lines", lit(total_lines).cast("bigint"))
    )
