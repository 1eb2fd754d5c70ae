"""Units and cost of goods by product, configurable parent and supplier, plus product attributes by store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from tillhouse.functions.numbers import or_zero, safe_divide
from tillhouse.functions.text import max_ignoring_case
from tillhouse.functions.times import month_of
from tillhouse.operators.attributes import pivot_attributes, with_attributes
from tillhouse.operators.baskets import find_frequent_pairs
from tillhouse.operators.joins import flag_existing, lookup
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.operators.tables import literal_table, project, cross_join_distinct
from tillhouse.plans.staging import products_with_attributes
from tillhouse.reports.measures import (
    filter_valid_links,
    filter_known_products,
    product_sales,
    sales_aggregates,
    sold_lines,
    join_order_columns,
)
from tillhouse.sources.shop import Export, Source, open_export, open_shop

# A product qualifies for a class if higher-ranked products account for less than this percentage of total cost.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def product_units_and_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lines, orders, units and cost for every product. Deleted products are grouped under a null id."""
    shop = open_shop(spark, source)
    products = project(
        shop.raw("catalog_product_entity"), source_product_id="entity_id", sku="sku"
    )
    lines = flag_existing(
        sold_lines(shop),
        products.drop("sku"),
        "product_id",
        "is_listed",
        spread_by="item_id",
        unique=True,
    )
    sales = lines.groupBy(
        when(col("is_listed"), col("product_id")).alias("source_product_id")
    ).agg(
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        count_if(isnull("base_cost")).alias("uncosted_lines"),
        *sales_aggregates(),
    )
    joined = products.join(sales, "source_product_id", "full")
    return joined.select(*products.columns, *map(or_zero, sales.columns[1:]))


def configurable_product_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up variant sales to each configurable product and identify its top variant by units sold."""
    shop = open_shop(spark, source)
    product_ids = shop.ids("catalog_product_entity")
    links = shop.raw("catalog_product_super_link").select("product_id", "parent_id")
    variants = filter_valid_links(links, product_ids, product_ids)
    sales = lookup(
        variants,
        product_sales(shop),
        "product_id",
        spread_by="parent_id",
        unique=True,
        keys_like=links,
    )
    sort_key = struct(-coalesce("units", lit(0)), "product_id")
    return sales.groupBy(col("parent_id").alias("source_parent_product_id")).agg(
        count("*").alias("variant_count"),
        *sales_aggregates(),
        min_by("product_id", sort_key).alias("top_variant_id"),
    )


def supplier_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate products, units and cost per supplier, using the default store's option label as its name."""
    shop = open_shop(spark, source)
    supplier_names = (
        shop.option_labels(shop.settings.supplier_attribute)
        .filter(col("store_id") == shop.settings.default_store)
        .groupBy("option_id")
        .agg(max_ignoring_case(col("value")).alias("supplier_name"))
    )
    products = project(
        products_with_attributes(spark, shop),
        product_id="entity_id",
        supplier_id="supplier_id",
    )
    per_supplier = (
        products.join(product_sales(shop), "product_id", "left")
        .groupBy("supplier_id")
        .agg(count("*").alias("product_count"), *sales_aggregates())
    )
    joined = per_supplier.join(
        supplier_names, col("supplier_id") == col("option_id"), "left"
    )
    return joined.select(
        "supplier_id", "supplier_name", "product_count", "units", "cost_total"
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by cost of goods sold and classify them as A, B or C by cumulative share of that cost."""
    shop = open_shop(spark, source)
    costs = filter_known_products(product_sales(shop), shop).filter(
        col("cost_total") > 0
    )
    window = SlicedWindow([], ["negated_cost", "product_id"])
    sliced = window.slice(
        costs.select(
            "product_id", "cost_total", (-col("cost_total")).alias("negated_cost")
        )
    )
    ranked = window.running_totals(
        sliced, {"cost_rank": lit(1), "cost_so_far": col("cost_total")}
    )
    ranked = ranked.withColumn("all_cost", sliced.agg(F.sum("cost_total")).scalar())
    scaled_preceding_cost = (col("cost_so_far") - col("cost_total")) * 100
    return project(
        ranked,
        source_product_id="product_id",
        cost_total="cost_total",
        cost_rank="cost_rank",
        cumulative_share=safe_divide("cost_so_far", "all_cost"),
        abc_class=when(scaled_preceding_cost < col("all_cost") * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_cost < col("all_cost") * CLASS_B_PERCENT, "B")
        .otherwise("C"),
    )


def products_bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift.

    Lines with a parent are excluded, because a variant line duplicates its configurable parent's line.
    """
    lines = (
        open_shop(spark, source)
        .raw("sales_order_item")
        .filter("parent_item_id is null and product_id is not null")
    )
    return project(
        find_frequent_pairs(
            project(lines, basket="order_id", item="product_id"), min_orders
        ),
        product_a="item_a",
        product_b="item_b",
        pair_orders="shared",
        orders_a="baskets_a",
        orders_b="baskets_b",
        confidence_a=safe_divide("shared", "baskets_a"),
        confidence_b=safe_divide("shared", "baskets_b"),
        lift=expr("double(shared) * all_baskets / (double(baskets_a) * baskets_b)"),
    )


def product_attributes_by_store(spark: SparkSession, source: Export) -> DataFrame:
    """Return each product's name and price in every store, falling back to the default store's values."""
    export = open_export(spark, source)
    settings = export.settings
    join_keys = ["entity_id", "store_id"]
    is_default_store = col("store_id") == settings.default_store
    sources = [
        (
            export.store_values("catalog_product_entity_varchar"),
            {"product_name": settings.product_name_attribute},
        ),
        (
            export.store_values("catalog_product_entity_decimal"),
            {"price": settings.price_attribute},
        ),
    ]
    stores = export.read("catalog_entity_value").select("store_id")
    stores = stores.union(
        literal_table(spark, [(settings.default_store,)], "store_id bigint")
    )

    default_sources = [
        (values.filter(is_default_store), attributes) for values, attributes in sources
    ]
    defaults = with_attributes(export.ids("catalog_product_entity"), *default_sources)
    defaults = defaults.withColumnsRenamed(
        {"product_name": "default_name", "price": "default_price"}
    )
    grid = cross_join_distinct(defaults, stores)
    for values, attributes in sources:
        grid = grid.join(
            pivot_attributes(values.filter(~is_default_store), attributes, join_keys),
            join_keys,
            "left",
        )
    return project(
        grid,
        source_product_id="entity_id",
        store_id="store_id",
        product_name=coalesce("product_name", "default_name"),
        price=coalesce("price", "default_price"),
    )


def cost_coverage_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of lines with a non-null cost, by order month and current product type."""
    shop = open_shop(spark, source)
    lines = shop.raw("sales_order_item")
    product_types = project(
        shop.raw("catalog_product_entity"), product_id="entity_id", type_id="type_id"
    )
    dated_lines = join_order_columns(
        lines, shop.raw("sales_order"), "left", month=month_of("created_at")
    )
    return (
        lookup(
            dated_lines,
            product_types,
            "product_id",
            spread_by="item_id",
            unique=True,
            keys_like=lines,
        )
        .groupBy("month", col("type_id").alias("product_type"))
        .agg(
            count("*").alias("line_count"),
            count("base_cost").alias("costed_lines"),
            count_if(col("base_cost") == 0).alias("zero_cost_lines"),
        )
        .withColumn("coverage", safe_divide("costed_lines", "line_count"))
    )
