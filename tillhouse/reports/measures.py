"""Definitions shared by all reports: order validity filters and order line measures.

Reports read the raw tables instead of the fact tables, because a fact table repeats an order for every
master and shipping address, which would inflate any sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from tillhouse.functions.flags import has_valid_amounts
from tillhouse.functions.numbers import sum_money
from tillhouse.operators.joins import semi_join_ids, lookup
from tillhouse.operators.tables import project
from tillhouse.sources.shop import Shop


def is_valid_order() -> Column:
    """Return a predicate that is true when a raw order has valid amounts, regardless of its status."""
    return has_valid_amounts(col("subtotal"), col("grand_total"))


def valid_orders(shop: Shop) -> DataFrame:
    return shop.raw("sales_order").filter(is_valid_order())


def order_aggregates() -> list[Column]:
    """Return order count and revenue aggregates. Revenue is the subtotal, before shipping and discounts."""
    return [count("*").alias("order_count"), sum_money("subtotal").alias("revenue")]


def order_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up rows produced by :func:`order_aggregates`."""
    return [
        F.sum("order_count").alias("order_count"),
        sum_money("revenue").alias("revenue"),
    ]


def filter_known_customers(per_customer: DataFrame, shop: Shop) -> DataFrame:
    """Drop guests and deleted customers from a DataFrame that has only a few rows per ``customer_id``."""
    return per_customer.join(
        shop.ids("customer_entity", "customer_id"), "customer_id", "left_semi"
    )


def buyer_totals(shop: Shop) -> DataFrame:
    """Aggregate dated valid orders into ``last_order_at``, ``order_count`` and ``revenue`` per known customer."""
    orders = valid_orders(shop).filter(isnotnull("created_at"))
    totals = orders.groupBy("customer_id").agg(
        F.max("created_at").alias("last_order_at"), *order_aggregates()
    )
    return filter_known_customers(totals, shop).withColumnRenamed(
        "customer_id", "source_customer_id"
    )


def sold_lines(shop: Shop) -> DataFrame:
    """Return raw order lines with ``units`` and ``cost_total``. Lines have a unit cost but no selling price."""
    units = coalesce("qty_ordered", lit(0))
    return shop.raw("sales_order_item").withColumns(
        {"units": units, "cost_total": units * col("base_cost")}
    )


def sales_aggregates() -> list[Column]:
    """Return aggregates that sum ``units`` and ``cost_total``, defaulting to 0 when there are no sales."""
    return [
        coalesce(F.sum("units"), lit(0)).alias("units"),
        sum_money("cost_total").alias("cost_total"),
    ]


def product_sales(shop: Shop) -> DataFrame:
    """Sum ``units`` and ``cost_total`` per ``product_id``. Join this instead of the order lines to avoid skew."""
    return (
        sold_lines(shop)
        .filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(*sales_aggregates())
    )


def filter_known_products(per_product: DataFrame, shop: Shop) -> DataFrame:
    """Drop deleted products from a DataFrame that has only a few rows per ``product_id``."""
    return per_product.join(
        shop.ids("catalog_product_entity", "product_id"), "product_id", "left_semi"
    )


def join_order_columns(
    lines: DataFrame, orders: DataFrame, how: str, **columns: Column | str
) -> DataFrame:
    """Join ``columns`` from the raw ``orders`` onto their raw ``lines``."""
    headers = project(orders, order_id="entity_id", **columns)
    return lookup(lines, headers, "order_id", how, spread_by="item_id", unique=True)


def filter_valid_links(
    links: DataFrame, first_ids: DataFrame, second_ids: DataFrame
) -> DataFrame:
    """Return the distinct two-column ``links`` whose keys exist in ``first_ids`` and ``second_ids`` respectively."""
    first_key, second_key = links.columns
    first_matches = semi_join_ids(links, first_ids, first_key, spread_by=second_key)
    return semi_join_ids(
        first_matches, second_ids, second_key, spread_by=first_key, keys_like=links
    ).distinct()


def category_members(shop: Shop) -> DataFrame:
    """Return the distinct direct (``product_id``, ``category_id``) assignments where both ids exist."""
    links = shop.raw("catalog_category_product").select("product_id", "category_id")
    return filter_valid_links(
        links, shop.ids("catalog_product_entity"), shop.ids("catalog_category_entity")
    )


def join_category_members(shop: Shop, per_product: DataFrame, how: str) -> DataFrame:
    """Join :func:`category_members` with a DataFrame that has one row per ``product_id``."""
    members = category_members(shop)
    links = shop.raw("catalog_category_product")
    return lookup(
        members,
        per_product,
        "product_id",
        how,
        spread_by="category_id",
        unique=True,
        keys_like=links,
    )
