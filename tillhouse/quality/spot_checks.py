"""Spot checks on staged data for manually verifying a refresh."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tillhouse.operators.tables import count_by
from tillhouse.plans.staging import stg_customers, stg_orders
from tillhouse.sources.shop import Source


def customer_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged customer rows."""
    return count_by(stg_customers(spark, source))


def customers_without_group(spark: SparkSession, source: Source) -> DataFrame:
    """List staged customers whose group is missing or has been deleted."""
    return stg_customers(spark, source).filter(isnull("customer_group_name"))


def account_type_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count staged customer rows by account type."""
    return count_by(stg_customers(spark, source), "account_type")


def orders_without_shipping(spark: SparkSession, source: Source) -> DataFrame:
    """List staged orders with no shipping address or a null shipping postcode."""
    orders_without_postcode = stg_orders(spark, source).filter(
        isnull("shipping_postcode")
    )
    return orders_without_postcode.select(
        "source_order_id", "order_status", "grand_total", "total_qty_ordered"
    )
