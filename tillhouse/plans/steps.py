"""Individual refresh steps exposed as standalone views for debugging unexpected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, lower, trim

from tillhouse.functions import flags
from tillhouse.functions.numbers import format_amount, leading_number
from tillhouse.functions.text import equals_ignoring_case, max_ignoring_case
from tillhouse.operators.attributes import pivot_attributes
from tillhouse.operators.joins import (
    left_join_children,
    resolve_foreign_key,
    flag_existing,
    lookup,
)
from tillhouse.operators.keys import with_parent_key
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.tables import count_by, project, count_table_rows
from tillhouse.plans import staging, star
from tillhouse.plans.extraction import extract, raw_layer
from tillhouse.schema import ORDER_TABLES, RAW_TABLES
from tillhouse.sources.shop import Source, open_shop


def ordered_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's unmodified source quantity. Only the selected columns are read."""
    return (
        open_shop(spark, source)
        .live("sales_order_item")
        .select("item_id", "order_id", "product_id", "qty_ordered")
    )


def checkout_address_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the checkout address columns exposed to the warehouse, none more granular than postcode."""
    return open_shop(spark, source).live("sales_order_address")


def product_list(spark: SparkSession, source: Source) -> DataFrame:
    """Return products with the warehouse column names."""
    products = open_shop(spark, source).raw("catalog_product_entity")
    return project(
        products, source_product_id="entity_id", sku="sku", product_type="type_id"
    )


def guest_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders placed without an account, which will have no customer key."""
    return open_shop(spark, source).raw("sales_order").filter(isnull("customer_id"))


def order_line_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count the order lines in the source."""
    return count_by(open_shop(spark, source).live("sales_order_item"))


def orders_per_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders by their unnormalized source status."""
    return count_by(open_shop(spark, source).live("sales_order"), "status")


def rounded_order_numbers(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's quantity and amounts before and after extraction casts them to narrower types."""
    narrowed_fields = [
        field for field in RAW_TABLES["sales_order"].fields if field.narrowed
    ]
    live_cols = [
        col(field.name).alias(f"live_{field.name}") for field in narrowed_fields
    ]
    stored_cols = [field.stored() for field in narrowed_fields]
    return (
        open_shop(spark, source)
        .live("sales_order")
        .select("entity_id", *live_cols, *stored_cols)
    )


def grand_total_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's ``grand_total`` string and the number the validity check parses from it."""
    total_value = leading_number(col("grand_total")).alias("total_value")
    return (
        open_shop(spark, source)
        .live("sales_order")
        .select("entity_id", "grand_total", total_value)
    )


def recomputed_grand_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's ``grand_total`` string and the sum of its components in the same format."""
    recomputed_total = expr(
        "subtotal + shipping_amount + shipping_tax_amount + discount_amount"
    )
    orders = open_shop(spark, source).live("sales_order")
    return orders.select(
        "entity_id",
        "grand_total",
        format_amount(recomputed_total).alias("recomputed_total"),
    )


def trimmed_address_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the trimmed region and city of each checkout address."""
    addresses = open_shop(spark, source).raw("sales_order_address")
    return project(
        addresses, entity_id="entity_id", region=trim("region"), city=trim("city")
    )


def address_type_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count addresses by case-insensitive address type and flag the shipping type."""
    shop = open_shop(spark, source)
    address_type = col("address_type")
    types = shop.raw("sales_order_address").groupBy(lower(address_type).alias("folded"))
    types = types.agg(
        max_ignoring_case(address_type).alias("address_type"),
        count("*").alias("row_count"),
    )
    is_shipping = equals_ignoring_case(
        address_type, shop.settings.shipping_address_type
    )
    return types.drop("folded").withColumn("is_shipping", is_shipping)


def account_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer with the account type."""
    shop = open_shop(spark, source)
    return staging.with_account_type(
        shop.ids("customer_entity"), shop.raw("customer_subaccount")
    )


def managing_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per customer, flagging those that are the master in any subaccount link."""
    shop = open_shop(spark, source)
    masters = shop.raw("customer_subaccount").select("parent_customer_id")
    return flag_existing(
        shop.ids("customer_entity"),
        masters,
        "entity_id",
        "has_subaccounts",
        spread_by="entity_id",
    )


def order_financials_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's ``financials_check`` and the two amounts it is derived from."""
    check_result = flags.financials_check(col("subtotal"), col("grand_total")).alias(
        "financials_check"
    )
    return (
        open_shop(spark, source)
        .raw("sales_order")
        .select("entity_id", "subtotal", "grand_total", check_result)
    )


def line_cost_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order line's ``has_cost_data`` flag and the cost it is derived from."""
    flag = flags.has_cost_data(col("base_cost")).alias("has_cost_data")
    return (
        open_shop(spark, source)
        .raw("sales_order_item")
        .select("item_id", "base_cost", flag)
    )


def groups_at_order_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order's customer group at order time. The star schema uses the current group instead."""
    shop = open_shop(spark, source)
    orders = shop.raw("sales_order").select("entity_id", "customer_group_id")
    joined = lookup(
        orders,
        shop.raw("customer_group"),
        "customer_group_id",
        spread_by="entity_id",
        unique=True,
    )
    return joined.select(*orders.columns, "customer_group_code")


def order_shipping_addresses(spark: SparkSession, source: Source) -> DataFrame:
    """Left join orders to their shipping addresses. An order without any gets one row with nulls."""
    shop = open_shop(spark, source)
    shipping = staging.get_shipping_addresses(shop)
    shipping = project(
        shipping, order_id="parent_id", address_id="entity_id", postcode="postcode"
    )
    return left_join_children(shop.ids("sales_order", "order_id"), shipping, "order_id")


def product_decimal_values(spark: SparkSession, source: Source) -> DataFrame:
    """Left join products to all their candidate decimal attribute values."""
    shop = open_shop(spark, source)
    return left_join_children(
        shop.ids("catalog_product_entity"),
        shop.raw("catalog_product_entity_decimal"),
        "entity_id",
    )


def product_decimal_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot price, cost, weight and shipping cost for each product id that has any, even if deleted."""
    shop = open_shop(spark, source)
    return pivot_attributes(
        shop.raw("catalog_product_entity_decimal"), shop.settings.decimal_attributes
    )


def numbered_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Number orders consecutively from 1 with the operator that generates dimension surrogate keys."""
    return add_row_numbers(
        open_shop(spark, source).ids("sales_order"), ["entity_id"], "order_number"
    )


def product_parent_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return the product dimension's surrogate keys and ids, including each variant's parent key."""
    products = star.PRODUCTS
    keyed = products.numbered(staging.stg_products(spark, source))
    return with_parent_key(keyed, products.natural_id, products.parent_id, products.key)


def order_customer_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per order and customer surrogate key, with a null key for unmatched orders."""
    shop = open_shop(spark, source)
    orders = project(
        shop.raw("sales_order"),
        source_order_id="entity_id",
        source_customer_id="customer_id",
    )
    return star.key_orders(orders, star.keyed_buyers(spark, shop))


def confirmed_line_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line's order id as it will appear in the fact table: null if the order is missing."""
    shop = open_shop(spark, source)
    lines = shop.raw("sales_order_item").select("item_id", "order_id")
    return resolve_foreign_key(
        lines, shop.ids("sales_order", "order_id"), "order_id", spread_by="item_id"
    )


def validated_order_lines(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load only the order lines into their typed raw table, logging constraint violations."""
    return extract(
        open_shop(spark, source), raw_layer(spark, target), "warn", ["sales_order_item"]
    )["sales_order_item"]


def restaged_products(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild ``stg_products``, for example after correcting an attribute id, and read it back."""
    with staging.staging_layer(spark, target).amend() as pending_build:
        return pending_build.write("stg_products", staging.stg_products(spark, source))


def repeated_order_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the order tables into the same target twice and return row counts to verify idempotency."""
    shop = open_shop(spark, source)
    raw = raw_layer(spark, target)
    for _ in range(2):
        extract(shop, raw, "skip", ORDER_TABLES)
    raw.sweep()
    return count_table_rows(raw.current())
