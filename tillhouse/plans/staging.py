"""The staging layer: the shop's entities flattened, classified and flagged, still under their own ids.

Nothing is deduplicated. A customer has a row for each link to a master, an order one for each row of
its customer and each shipping address, and a product one for each distinct parent.
:func:`tillhouse.quality.grain.check_star_grain` shows where that happens.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, bool_or, col, count_distinct, posexplode, trim

from tillhouse.functions import flags
from tillhouse.functions.text import equals_ignoring_case
from tillhouse.operators.attributes import with_attributes
from tillhouse.operators.joins import (
    left_join_children,
    lookup,
    sparse_lookup,
    fetch_rows_by_keys,
)
from tillhouse.operators.skew import fits_broadcast
from tillhouse.operators.tables import project, count_table_rows
from tillhouse.plans.extraction import extract, raw_layer
from tillhouse.schema import RAW_TABLES
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently
from tillhouse.sources.layer import Build, Layer
from tillhouse.sources.shop import Shop, ShopTables, Source, open_shop

# Attribute definitions and options are extracted for analysts; no staging table depends on them.
RAW_INPUTS = tuple(name for name in RAW_TABLES if not name.startswith("eav_"))


def with_account_type(customers: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``account_type`` to ``customer_entity`` rows, using a single pass over the subaccount links."""
    link_endpoints = links.select(
        posexplode(array("customer_id", "parent_customer_id")).alias("end", "entity_id")
    )
    roles = link_endpoints.groupBy("entity_id").agg(
        bool_or(col("end") == 0).alias("has_master"),
        bool_or(col("end") == 1).alias("has_subaccounts"),
    )
    account_type = flags.account_type(col("has_master"), col("has_subaccounts"))
    return customers.join(roles, "entity_id", "left").select(
        *customers.columns, account_type.alias("account_type")
    )


def get_shipping_addresses(shop: Shop) -> DataFrame:
    """Return the order addresses of the shipping type. The address id on the order itself is ignored."""
    is_shipping = equals_ignoring_case(
        col("address_type"), shop.settings.shipping_address_type
    )
    return shop.raw("sales_order_address").filter(is_shipping)


def stg_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Stage customers with their group name, account type and master account id."""
    shop = open_shop(spark, source)
    links = shop.raw("customer_subaccount")
    groups = shop.raw("customer_group").withColumnRenamed(
        "customer_group_id", "group_id"
    )
    customers = lookup(
        shop.raw("customer_entity"),
        groups,
        "group_id",
        spread_by="entity_id",
        unique=True,
    )
    master_accounts = project(
        links, entity_id="customer_id", master_id="parent_customer_id"
    )
    return project(
        left_join_children(
            with_account_type(customers, links), master_accounts, "entity_id"
        ),
        source_customer_id="entity_id",
        customer_group_name=trim("customer_group_code"),
        customer_group_id="group_id",
        account_type="account_type",
        parent_source_customer_id="master_id",
        created_at="created_at",
        updated_at="updated_at",
    )


def stg_customer_address(spark: SparkSession, source: Source) -> DataFrame:
    """Stage all saved customer addresses, with no detail finer than the postcode."""
    addresses = (
        open_shop(spark, source)
        .raw("customer_address_entity")
        .drop("created_at", "updated_at")
    )
    return addresses.withColumnsRenamed(
        {"entity_id": "source_address_id", "parent_id": "source_customer_id"}
    )


def enrich_orders(
    orders: DataFrame,
    customers: DataFrame,
    shipping_addresses: DataFrame,
    links: DataFrame | None = None,
) -> DataFrame:
    """Stage raw orders by joining them to staged or surrogate-keyed customers and to shipping addresses.

    :param links: the subaccount links, for when ``customers`` is not materialized. They are a cheap way to
        identify customers with many rows.
    """
    account_types = project(
        customers, customer_id="source_customer_id", account_type="account_type"
    )
    if links is None:
        enriched_orders = sparse_lookup(
            orders,
            account_types,
            "customer_id",
            flags.STANDALONE,
            spread_by="entity_id",
        )
    else:
        enriched_orders = lookup(
            orders,
            account_types,
            "customer_id",
            spread_by="entity_id",
            matches_like=links,
        )
    return finalize_staged_orders(enriched_orders, shipping_addresses)


def finalize_staged_orders(
    orders: DataFrame, shipping_addresses: DataFrame, *extra_columns: str
) -> DataFrame:
    """Stage raw orders that already have the customer's ``account_type``. ``extra_columns`` are selected last."""
    orders = orders.withColumnsRenamed(
        {
            "entity_id": "source_order_id",
            "customer_id": "source_customer_id",
            "account_type": "placed_by_account_type",
            "status": "order_status",
        }
    )
    shipping_locations = project(
        shipping_addresses,
        source_order_id="parent_id",
        shipping_region="region",
        shipping_city="city",
        shipping_postcode="postcode",
    )
    return left_join_children(orders, shipping_locations, "source_order_id").select(
        "source_order_id",
        "source_customer_id",
        "placed_by_account_type",
        "order_status",
        "created_at",
        "updated_at",
        "total_qty_ordered",
        "subtotal",
        "shipping_amount",
        "shipping_tax_amount",
        "discount_amount",
        "coupon_code",
        "grand_total",
        "shipping_region",
        "shipping_city",
        "shipping_postcode",
        flags.financials_check(col("subtotal"), col("grand_total")).alias(
            "financials_check"
        ),
        *extra_columns,
    )


def filter_addresses_for_orders(
    orders: DataFrame, shipping_addresses: DataFrame
) -> DataFrame:
    """Filter shipping addresses to a batch of raw orders to reduce shuffling, unless they can be broadcast."""
    if fits_broadcast(shipping_addresses):
        return shipping_addresses
    return materialize(
        fetch_rows_by_keys(
            shipping_addresses, "parent_id", orders.select("entity_id").distinct()
        ),
        "addresses",
    )


def stg_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Stage orders with the customer's current account type, the shipping location and an amount validation flag."""
    shop = open_shop(spark, source)
    links = shop.raw("customer_subaccount")
    return enrich_orders(
        shop.raw("sales_order"),
        stg_customers(spark, shop),
        get_shipping_addresses(shop),
        links,
    )


def stg_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Stage order items with their ids, quantity, unit cost and a flag for whether cost data is present."""
    return project(
        open_shop(spark, source).raw("sales_order_item"),
        source_order_item_id="item_id",
        source_order_id="order_id",
        source_product_id="product_id",
        qty_ordered="qty_ordered",
        base_cost="base_cost",
        has_cost_data=flags.has_cost_data(col("base_cost")),
    )


def stg_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the category tree with each category's name, taken from any store."""
    shop = open_shop(spark, source)
    attribute_spec = (
        shop.raw("catalog_category_entity_varchar"),
        {"category_name": shop.settings.category_name_attribute},
    )
    return project(
        with_attributes(shop.raw("catalog_category_entity"), attribute_spec),
        source_category_id="entity_id",
        source_parent_category_id="parent_id",
        level="level",
        path="path",
        category_name="category_name",
    )


def stg_product_category(spark: SparkSession, source: Source) -> DataFrame:
    """Stage the product-category links with each product's position in the category."""
    links = open_shop(spark, source).raw("catalog_category_product")
    return project(
        links,
        source_product_id="product_id",
        source_category_id="category_id",
        position="position",
    )


def products_with_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per product with its default-store name and each numeric attribute's maximum across stores."""
    shop = open_shop(spark, source)
    settings = shop.settings
    default_store_values = shop.raw("catalog_product_entity_varchar").filter(
        col("store_id") == settings.default_store
    )
    return with_attributes(
        shop.raw("catalog_product_entity").select(
            "entity_id", "sku", col("type_id").alias("product_type")
        ),
        (default_store_values, {"product_name": settings.product_name_attribute}),
        (shop.raw("catalog_product_entity_decimal"), settings.decimal_attributes),
        (
            shop.raw("catalog_product_entity_int"),
            {"supplier_id": settings.supplier_attribute},
        ),
    )


def stg_products(spark: SparkSession, source: Source) -> DataFrame:
    """Stage products with their name, price, cost, weight, shipping cost, supplier and configurable parent."""
    shop = open_shop(spark, source)
    links = shop.raw("catalog_product_super_link")
    parents = project(
        links, entity_id="product_id", source_parent_product_id="parent_id"
    ).distinct()
    return left_join_children(
        products_with_attributes(spark, shop), parents, "entity_id"
    ).select(
        col("entity_id").alias("source_product_id"),
        "sku",
        "product_type",
        "source_parent_product_id",
        "product_name",
        *shop.settings.decimal_attributes,
        "supplier_id",
    )


STAGING_TABLES = {
    "stg_customers": stg_customers,
    "stg_customer_address": stg_customer_address,
    "stg_orders": stg_orders,
    "stg_order_items": stg_order_items,
    "stg_categories": stg_categories,
    "stg_product_category": stg_product_category,
    "stg_products": stg_products,
}


def staging_layer(spark: SparkSession, location: str | None, prefix: str = "") -> Layer:
    return Layer(spark, location, "staging", prefix)


def rebuild_staging(raw: Shop, layer: Layer, run_id: str | None = None) -> Build:
    """Atomically replace the seven staging tables."""
    spark = raw.spark
    with layer.rebuild() as build:

        def write_table(name: str) -> None:
            written_df = build.write(name, STAGING_TABLES[name](spark, raw))
            # Orders depend on the persisted customers, so write them next in the same thread.
            if name == "stg_customers":
                build.write(
                    "stg_orders",
                    enrich_orders(
                        raw.raw("sales_order"), written_df, get_shipping_addresses(raw)
                    ),
                )

        map_concurrently(
            spark,
            write_table,
            [name for name in STAGING_TABLES if name != "stg_orders"],
        )
        build.notes.update(run_id=run_id, raw_builds={"stg_orders": raw.raw_build})
    return build


def run_staging(
    spark: SparkSession,
    source: Source | None,
    raw_location: str | None = None,
    target: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Rebuild the staging layer from the stored raw layer, and count each table's rows and entities.

    A raw layer at ``raw_location`` is only ever read. If there is none, the ``source`` is first extracted, in
    warn mode, to scratch space.
    """
    raw_build = raw_layer(spark, raw_location, prefix).current()
    shop = None if source is None else open_shop(spark, source)
    if shop is not None and not raw_build:
        raw_build = extract(shop, raw_layer(spark, None), "warn", RAW_INPUTS)
    staging_build = rebuild_staging(
        ShopTables(spark, raw_build, shop and shop.settings),
        staging_layer(spark, target, prefix),
    )
    return count_table_rows(
        staging_build, lambda df: [count_distinct(df.columns[0]).alias("entity_count")]
    )
