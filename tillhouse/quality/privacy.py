"""Audit of re-identification risk in the star schema after names and street addresses are removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import project
from tillhouse.plans.staging import get_shipping_addresses
from tillhouse.sources.shop import Source, open_shop


def rare_shipping_places(
    spark: SparkSession, source: Source, min_buyers: int = 5
) -> DataFrame:
    """List city and postcode pairs with fewer than ``min_buyers`` buyers, who could be re-identified.

    Guests cannot be distinguished, so all guest orders to a location count as one buyer.
    """
    shop = open_shop(spark, source)
    addresses = get_shipping_addresses(shop).withColumns(
        {name: normalize_text(col(name)) for name in ("city", "postcode")}
    )
    addresses = addresses.filter(isnotnull("postcode"))
    buyers = project(
        shop.raw("sales_order"), parent_id="entity_id", customer_id="customer_id"
    )
    deliveries = lookup(
        addresses, buyers, "parent_id", "inner", spread_by="entity_id", unique=True
    )
    per_buyer = deliveries.groupBy("city", "postcode", "customer_id").agg(
        count("*").alias("deliveries")
    )
    per_location = per_buyer.groupBy("city", "postcode").agg(
        count("*").alias("buyer_count"), F.sum("deliveries").alias("address_count")
    )
    return per_location.filter(col("buyer_count") < min_buyers)
