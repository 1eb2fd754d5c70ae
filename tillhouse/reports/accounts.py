"""Reports on business customers that buy through multiple linked accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.hierarchy import find_components, find_tops
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import count_by, project
from tillhouse.reports.measures import (
    filter_valid_links,
    order_aggregates,
    order_rollup_aggregates,
    valid_orders,
)
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop


def get_account_links(shop: Shop) -> DataFrame:
    """Return distinct links from a subaccount (``node``) to another existing customer (``parent``)."""
    links = project(
        shop.raw("customer_subaccount"), node="customer_id", parent="parent_customer_id"
    )
    customers = shop.ids("customer_entity")
    return filter_valid_links(links.filter("node != parent"), customers, customers)


def master_account_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Return each master account's valid order count and revenue, with totals for its direct subaccounts."""
    shop = open_shop(spark, source)
    totals = (
        valid_orders(shop)
        .filter(isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(*order_aggregates())
    )
    totals_by_node = totals.withColumnRenamed("customer_id", "node")
    subaccount_totals = (
        lookup(
            get_account_links(shop),
            totals_by_node,
            "node",
            spread_by="parent",
            unique=True,
        )
        .groupBy(col("parent").alias("customer_id"))
        .agg(count("*").alias("subaccount_count"), *order_rollup_aggregates())
        .withColumnsRenamed(
            {"order_count": "subaccount_orders", "revenue": "subaccount_revenue"}
        )
    )
    return project(
        subaccount_totals.join(totals, "customer_id", "left"),
        master_customer_id="customer_id",
        subaccount_count="subaccount_count",
        own_orders=or_zero("order_count"),
        own_revenue=or_zero("revenue"),
        subaccount_orders=or_zero("subaccount_orders"),
        subaccount_revenue="subaccount_revenue",
    )


def account_families(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each customer to a family: its connected component in the account link graph.

    ``family_id`` is the family's lowest customer id. ``family_orders`` counts all orders, including invalid ones.
    """
    shop = open_shop(spark, source)
    order_counts = count_by(
        shop.raw("sales_order"), col("customer_id").alias("node"), name="orders"
    )
    members = (
        shop.ids("customer_entity", "node")
        .join(find_components(get_account_links(shop)), "node", "left")
        .join(order_counts, "node", "left")
        .select(
            "node", coalesce("component", "node").alias("component"), or_zero("orders")
        )
    )
    members = materialize(members, "members")
    families = members.groupBy("component").agg(
        F.min("node").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("orders").alias("family_orders"),
    )
    return lookup(members, families, "component", spread_by="node", unique=True).select(
        col("node").alias("source_customer_id"),
        "family_id",
        "family_size",
        "family_orders",
    )


def account_top_masters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each subaccount's root masters and minimum hops to each, or nulls if its links lead only to cycles."""
    roots = find_tops(get_account_links(open_shop(spark, source)))
    return project(roots, source_customer_id="node", top_master_id="top", hops="hops")
