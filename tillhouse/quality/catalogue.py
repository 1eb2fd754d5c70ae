"""Audits of products and their attribute values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, when

from tillhouse.functions.numbers import or_zero, safe_divide
from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import count_by, project, cross_join_distinct, union_all
from tillhouse.schema import PRODUCT_VALUE_TABLES
from tillhouse.sources.shop import Export, Source, open_export, open_shop


def attribute_value_conflicts(spark: SparkSession, source: Export) -> DataFrame:
    """List prices, costs and weights with conflicting values, where the dimension silently takes the maximum.

    ``chosen_value`` is the value in ``dim_products``; ``default_value`` is the default store's value.
    """
    export = open_export(spark, source)
    is_reported_attribute = col("attribute_id").isin(
        *export.settings.decimal_attributes.values()
    )
    is_default_store = col("store_id") == export.settings.default_store
    return (
        export.store_values("catalog_product_entity_decimal")
        .filter(is_reported_attribute & isnotnull("value"))
        .groupBy("entity_id", "attribute_id")
        .agg(
            count_distinct("value").alias("distinct_values"),
            F.min("value").alias("lowest_value"),
            F.max("value").alias("chosen_value"),
            F.max(when(is_default_store, col("value"))).alias("default_value"),
        )
        .filter("distinct_values > 1")
        .join(export.ids("catalog_product_entity"), "entity_id", "left_semi")
        .withColumnRenamed("entity_id", "source_product_id")
    )


def attribute_fill_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of products with a non-null value in any store, by attribute and product type."""
    shop = open_shop(spark, source)
    products = shop.live("catalog_product_entity").select("entity_id", "type_id")
    values = union_all(
        project(
            shop.live(table).filter("value is not null"),
            entity_id="entity_id",
            filled_attribute="attribute_id",
        )
        for table in PRODUCT_VALUE_TABLES
    )
    # After deduplication, each product has at most one row per attribute.
    filled_counts = count_by(
        values.distinct().join(products, "entity_id"),
        "filled_attribute",
        "type_id",
        name="filled_count",
    )

    attributes = shop.live("eav_attribute").filter(
        col("entity_type_id") == shop.settings.product_entity_type
    )
    type_counts = count_by(
        products, col("type_id").alias("product_type"), name="product_count"
    )
    return (
        cross_join_distinct(
            type_counts, attributes.select("attribute_id", "attribute_code")
        )
        .join(
            filled_counts,
            expr("attribute_id = filled_attribute and product_type <=> type_id"),
            "left",
        )
        .select(
            "attribute_id",
            "attribute_code",
            "product_type",
            "product_count",
            or_zero("filled_count"),
        )
        .withColumn("fill_rate", safe_divide("filled_count", "product_count"))
    )


def duplicate_skus(spark: SparkSession, source: Source) -> DataFrame:
    """List products that share a SKU, ignoring case and padding. A report grouped by SKU would merge them."""
    products = open_shop(spark, source).raw("catalog_product_entity")
    products = products.withColumn("code", normalize_text(col("sku"))).filter(
        isnotnull("code")
    )
    duplicate_codes = (
        products.groupBy("code")
        .agg(
            F.min("entity_id").alias("first_product_id"),
            count("*").alias("product_count"),
        )
        .filter("product_count > 1")
    )
    duplicates = lookup(
        products, duplicate_codes, "code", "inner", spread_by="entity_id", unique=True
    )
    return duplicates.selectExpr(
        "entity_id as source_product_id", "sku", "first_product_id", "product_count"
    )
