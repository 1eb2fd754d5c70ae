"""The star schema: three dimensions, two fact tables and a product-category bridge table.

Surrogate keys are row numbers, so they shift when an entity is deleted. The six tables are only consistent
within a build and are always replaced together. An id with no matching dimension row, such as that of a guest
or a deleted product, gets a null key.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count_if,
    explode_outer,
    expr,
    sequence,
)

from tillhouse.operators.joins import resolve_foreign_key, lookup
from tillhouse.operators.keys import replace_id_with_surrogate_key, with_parent_key
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.tables import count_table_rows
from tillhouse.plans import staging
from tillhouse.scratch import materialize, temporary_tables
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.layer import Build, Layer
from tillhouse.sources.shop import Shop, Source, open_shop


class Dimension(NamedTuple):
    """Specification for building a dimension from a staging table. ``columns`` follow the surrogate key, in order."""

    staged: str
    key: str
    natural_id: str
    parent_id: str
    columns: tuple[str, ...]

    def numbered(self, staged: DataFrame, *extra_columns: str) -> DataFrame:
        """Assign surrogate keys, selecting only the ids and ``extra_columns`` needed to build a fact table."""
        id_columns = [self.natural_id, self.parent_id]
        return add_row_numbers(
            staged.select(*id_columns, *extra_columns), id_columns, self.key
        )

    def build(self, staged: DataFrame) -> DataFrame:
        """Assign surrogate keys from 1, ordered by natural id then parent id, and add each row's parent key."""
        keyed_df = add_row_numbers(
            staged.select(*self.columns), [self.natural_id, self.parent_id], self.key
        )
        return with_parent_key(keyed_df, self.natural_id, self.parent_id, self.key)


CUSTOMERS = Dimension(
    staged="stg_customers",
    key="customer_key",
    natural_id="source_customer_id",
    parent_id="parent_source_customer_id",
    columns=("*",),
)
PRODUCTS = Dimension(
    staged="stg_products",
    key="product_key",
    natural_id="source_product_id",
    parent_id="source_parent_product_id",
    columns=(
        "source_product_id",
        "sku",
        "product_type",
        "product_name",
        "price",
        "cost",
        "weight",
        "shipping_cost",
        "supplier_id",
        "source_parent_product_id",
    ),
)
CATEGORIES = Dimension(
    staged="stg_categories",
    key="category_key",
    natural_id="source_category_id",
    parent_id="source_parent_category_id",
    columns=(
        "source_category_id",
        "category_name",
        "source_parent_category_id",
        "level",
        "path",
    ),
)
DIMENSIONS = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "dim_categories": CATEGORIES,
}


def key_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Replace the customer id in staged orders with the customer surrogate key."""
    return replace_id_with_surrogate_key(
        orders,
        customers,
        CUSTOMERS.natural_id,
        CUSTOMERS.key,
        spread_by="source_order_id",
    )


def key_order_items(
    lines: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Replace the product id in staged order items with the product surrogate key.

    Each item appears once per staged row of its order. Orphaned items get a null order id.
    """
    item_id_column = "source_order_item_id"
    keyed_items = replace_id_with_surrogate_key(
        lines, products, PRODUCTS.natural_id, PRODUCTS.key, spread_by=item_id_column
    )
    return resolve_foreign_key(
        keyed_items, orders, "source_order_id", spread_by=item_id_column, same_ids=lines
    )


def key_memberships(
    links: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Replace both ids in staged product-category links with surrogate keys."""
    keyed_links = replace_id_with_surrogate_key(
        links,
        products,
        PRODUCTS.natural_id,
        PRODUCTS.key,
        spread_by=CATEGORIES.natural_id,
    )
    return replace_id_with_surrogate_key(
        keyed_links,
        categories,
        CATEGORIES.natural_id,
        CATEGORIES.key,
        spread_by=PRODUCTS.key,
        keys_like=links,
    )


# Maps each fact or bridge table to its transform function and input tables.
_KEYED_TABLES = {
    "fact_orders": (key_orders, "stg_orders", "dim_customers"),
    "fact_order_items": (
        key_order_items,
        "stg_order_items",
        "dim_products",
        "stg_orders",
    ),
    "bridge_product_category": (
        key_memberships,
        "stg_product_category",
        "dim_products",
        "dim_categories",
    ),
}
STAR_TABLES = (*DIMENSIONS, *_KEYED_TABLES)


def summarize_customer_keys(customers: DataFrame) -> DataFrame:
    """Aggregate to one row per customer with its account type and surrogate key range.

    A customer's keys are consecutive, so the minimum and maximum are enough to reconstruct them.
    """
    return customers.groupBy(col(CUSTOMERS.natural_id).alias("customer_id")).agg(
        any_value("account_type").alias("account_type"),
        F.min(CUSTOMERS.key).alias("first_key"),
        F.max(CUSTOMERS.key).alias("last_key"),
    )


def order_facts(orders: DataFrame, buyers: DataFrame, shipping: DataFrame) -> DataFrame:
    """Build fact rows from raw orders, the output of :func:`summarize_customer_keys` and shipping addresses.

    Staging fans out an order once per customer row, and the surrogate key lookup does so again. This function
    joins customers only once and defers the fan-out until after the last shuffle.
    """
    enriched_orders = lookup(
        orders, buyers, "customer_id", spread_by="entity_id", unique=True
    )
    staged = staging.finalize_staged_orders(
        enriched_orders, shipping, "first_key", "last_key"
    )
    exploded_keys = explode_outer(sequence("first_key", "last_key"))
    columns = [
        CUSTOMERS.key if name == CUSTOMERS.natural_id else name
        for name in staged.columns[:-2]
    ]
    return (
        staged.withColumn("staged_as", exploded_keys)
        .withColumn(CUSTOMERS.key, exploded_keys)
        .select(*columns)
    )


def build_order_item_facts(shop: Shop, products: DataFrame) -> DataFrame:
    """Build fact rows for all of a shop's order items, given products with surrogate keys."""
    order_ids = materialize(
        staging.stg_orders(shop.spark, shop).select("source_order_id"), "order-ids"
    )
    return key_order_items(
        staging.stg_order_items(shop.spark, shop), products, order_ids
    )


def keyed_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ``dim_customers`` columns needed to build the order fact table."""
    return CUSTOMERS.numbered(staging.stg_customers(spark, source), "account_type")


def dim_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Build the customer dimension. Each subaccount references its master account's key."""
    return CUSTOMERS.build(staging.stg_customers(spark, source))


def dim_products(spark: SparkSession, source: Source) -> DataFrame:
    """Build the product dimension. Each variant references its configurable product's key."""
    return PRODUCTS.build(staging.stg_products(spark, source))


def dim_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Build the category dimension. Each category references its direct parent's key."""
    return CATEGORIES.build(staging.stg_categories(spark, source))


def fact_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Build the order fact table, including guest orders and orders with invalid amounts."""
    shop = open_shop(spark, source)
    customer_key_ranges = summarize_customer_keys(keyed_buyers(spark, shop))
    return order_facts(
        shop.raw("sales_order"),
        customer_key_ranges,
        staging.get_shipping_addresses(shop),
    )


def fact_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Build the order item fact table, including items for deleted products."""
    return build_order_item_facts(
        open_shop(spark, source), PRODUCTS.numbered(staging.stg_products(spark, source))
    )


def bridge_product_category(spark: SparkSession, source: Source) -> DataFrame:
    """Build the many-to-many bridge table between the product and category dimensions."""
    products, categories = run_concurrently(
        spark,
        lambda: PRODUCTS.numbered(staging.stg_products(spark, source)),
        lambda: CATEGORIES.numbered(staging.stg_categories(spark, source)),
    )
    return key_memberships(
        staging.stg_product_category(spark, source), products, categories
    )


def star_layer(spark: SparkSession, location: str | None, prefix: str = "") -> Layer:
    return Layer(spark, location, "star", prefix)


def rebuild_star(
    staged: Build,
    layer: Layer,
    run_id: str | None = None,
    after_dimensions: Callable[[], None] = lambda: None,
) -> Build:
    """Atomically replace the six reporting tables. Facts look up their keys in the newly written dimensions."""
    with temporary_tables(layer.spark), layer.rebuild() as build:

        def write_dimension(name: str) -> DataFrame:
            return build.write(
                name, DIMENSIONS[name].build(staged[DIMENSIONS[name].staged])
            )

        def write_keyed_table(name: str) -> None:
            transform, *inputs = _KEYED_TABLES[name]
            build.write(
                name,
                transform(
                    *(
                        (dimensions if table in DIMENSIONS else staged)[table]
                        for table in inputs
                    )
                ),
            )

        dimensions = map_concurrently(layer.spark, write_dimension, DIMENSIONS)
        after_dimensions()
        map_concurrently(layer.spark, write_keyed_table, _KEYED_TABLES)
        raw_build = staged.notes.get("raw_builds", {}).get("stg_orders")
        build.notes.update(
            run_id=run_id,
            raw_builds={"fact_orders": raw_build, "fact_order_items": raw_build},
        )
    return build


def star_from_source(
    spark: SparkSession, source: Source, location: str | None = None
) -> Build:
    """Write a source's staging and star layers, bypassing the raw layer. Defaults to scratch space."""
    staging_build = staging.rebuild_staging(
        open_shop(spark, source), staging.staging_layer(spark, location)
    )
    return rebuild_star(staging_build, star_layer(spark, location))


def run_star(
    spark: SparkSession,
    source: Source | None,
    staging_location: str | None = None,
    target: str | None = None,
    prefix: str = "",
) -> DataFrame:
    """Rebuild the star from the stored staging layer, and count each table's rows and unresolved keys.

    With a ``source`` the staging tables are first rebuilt from it; with ``None`` they are only read.
    """
    staging_layer = staging.staging_layer(spark, staging_location, prefix)
    if source is not None:
        staging.rebuild_staging(open_shop(spark, source), staging_layer)
    return count_table_rows(
        rebuild_star(staging_layer.current(), star_layer(spark, target, prefix)),
        _null_key_aggregates,
    )


def _null_key_aggregates(table: DataFrame) -> list[Column]:
    has_null_key = " or ".join(
        f"{column} is null" for column in table.columns if column.endswith("_key")
    )
    return [count_if(expr(has_null_key)).alias("null_key_rows")]
