"""Grain checks that find duplicate entities in the star schema and measure their effect on fact totals.

Join fan-out is computed from the source tables, so these checks stay cheap even after a row explosion
and can run before a refresh. An order with ``k`` customer links and ``s`` shipping addresses is staged
``k * s`` times, and each staged row joins to ``k`` customer keys when the fact table is built.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.numbers import sum_money
from tillhouse.functions.times import month_of
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import count_by, project, union_all
from tillhouse.plans.staging import get_shipping_addresses
from tillhouse.reports.measures import filter_known_customers, filter_known_products
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop


def _count_duplicate_keys(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return duplicate keys with their row counts. The result is small, so it is cheap to join."""
    return count_by(rows, key, name=name).filter(col(name) > 1)


def _default_to_one(count_col: str) -> Column:
    return coalesce(count_col, lit(1))


def _customer_fanout(shop: Shop) -> DataFrame:
    return filter_known_customers(
        _count_duplicate_keys(
            shop.raw("customer_subaccount"), "customer_id", "customer_rows"
        ),
        shop,
    )


def _product_fanout(shop: Shop) -> DataFrame:
    parent_links = (
        shop.raw("catalog_product_super_link")
        .select("product_id", "parent_id")
        .distinct()
    )
    return filter_known_products(
        _count_duplicate_keys(parent_links, "product_id", "product_rows"), shop
    )


def _order_fanout(shop: Shop) -> DataFrame:
    """Return raw orders keyed by ``order_id``, with their ``staged_rows`` and ``fact_rows`` counts."""
    orders = shop.raw("sales_order").withColumnRenamed("entity_id", "order_id")
    address_counts = _count_duplicate_keys(
        project(get_shipping_addresses(shop), order_id="parent_id"),
        "order_id",
        "addresses",
    )
    staged_rows = _default_to_one("customer_rows") * _default_to_one("addresses")
    return (
        lookup(
            orders,
            _customer_fanout(shop),
            "customer_id",
            spread_by="order_id",
            unique=True,
        )
        .join(address_counts, "order_id", "left")
        .withColumns(
            {
                "staged_rows": staged_rows,
                "fact_rows": staged_rows * _default_to_one("customer_rows"),
            }
        )
    )


def check_star_grain(spark: SparkSession, source: Source) -> DataFrame:
    """List customers, products, orders and lines with more than one row in their dimension or fact table."""
    shop = open_shop(spark, source)
    orders = (
        _order_fanout(shop)
        .filter("staged_rows > 1")
        .select("order_id", "staged_rows", "fact_rows")
    )
    products = materialize(_product_fanout(shop), "products")
    orders = materialize(orders, "orders")

    lines = shop.raw("sales_order_item")
    line_fanout = lookup(
        lines, products, "product_id", spread_by="item_id", unique=True
    )
    line_fanout = lookup(
        line_fanout,
        orders,
        "order_id",
        spread_by="item_id",
        unique=True,
        keys_like=lines,
    )
    fanouts = [
        ("dim_customers", _customer_fanout(shop), "customer_id", "customer_rows"),
        ("dim_products", products, "product_id", "product_rows"),
        ("fact_orders", orders, "order_id", "fact_rows"),
        (
            "fact_order_items",
            line_fanout,
            "item_id",
            _default_to_one("product_rows") * _default_to_one("staged_rows"),
        ),
    ]
    return union_all(
        project(df, table_name=lit(name), source_id=source_id, row_count=row_count)
        for name, df, source_id, row_count in fanouts
    ).filter("row_count > 1")


def fact_source_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile monthly order counts and subtotals between the source and fact table, reporting the overstatement."""
    monthly = (
        _order_fanout(open_shop(spark, source))
        .groupBy(month_of("created_at").alias("month"))
        .agg(
            count("*").alias("order_count"),
            sum_money("subtotal").alias("source_amount"),
            F.sum("fact_rows").alias("fact_rows"),
            sum_money(col("subtotal") * col("fact_rows")).alias("fact_amount"),
        )
    )
    return monthly.withColumn(
        "overstatement", col("fact_amount") - col("source_amount")
    )
