"""Category sales reports and category hierarchy traversal at any depth.

A product counts in every category it belongs to, so category totals do not add up to the shop total. The
hierarchy is always traversed via ``parent_id``, because the stored path and level can be stale.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.functions.times import month_of
from tillhouse.operators.hierarchy import find_ancestors, find_roots
from tillhouse.operators.id_sets import count_distinct_ids
from tillhouse.operators.joins import semi_join_ids, lookup
from tillhouse.operators.tables import count_by, project
from tillhouse.plans.staging import stg_categories
from tillhouse.reports.measures import (
    category_members,
    join_category_members,
    product_sales,
    sales_aggregates,
    sold_lines,
    join_order_columns,
)
from tillhouse.scratch import materialize
from tillhouse.session import run_concurrently
from tillhouse.sources.shop import Shop, Source, open_shop


def _get_parent_links(shop: Shop) -> DataFrame:
    """Return the edges from each category (``node``) to its ``parent``, where that parent exists."""
    links = project(
        shop.raw("catalog_category_entity"), node="entity_id", parent="parent_id"
    )
    return semi_join_ids(links, links.select("node"), "parent", spread_by="node")


def category_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly orders, products, units and cost of goods for the products directly in each category."""
    shop = open_shop(spark, source)
    lines = sold_lines(shop).filter(isnotnull("product_id"))
    dated_lines = join_order_columns(
        lines, shop.raw("sales_order"), "left", month=month_of("created_at")
    )
    dated_lines, members = run_concurrently(
        spark,
        lambda: materialize(
            dated_lines.select(
                "order_id", "product_id", "month", "units", "cost_total"
            ),
            "lines",
        ),
        lambda: materialize(category_members(shop), "members"),
    )
    # Only orders can repeat across a category's products. Other measures are pre-aggregated before the fan-out.
    per_product = dated_lines.groupBy("product_id", "month").agg(
        lit(1).alias("products_sold"), *sales_aggregates()
    )
    sales = lookup(
        members,
        per_product,
        "product_id",
        "inner",
        spread_by="category_id",
        unique=True,
    )
    member_lines = lookup(
        dated_lines.drop("units", "cost_total"),
        members,
        "product_id",
        "inner",
        spread_by="order_id",
    )
    order_counts = count_distinct_ids(
        member_lines, "order_id", "category_id", "month", name="order_count"
    )
    return (
        sales.unionByName(order_counts, allowMissingColumns=True)
        .groupBy(col("category_id").alias("source_category_id"), "month")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.sum("products_sold").alias("products_sold"),
            *sales_aggregates()
        )
    )


def top_products_per_category(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products in each category by units sold."""
    shop = open_shop(spark, source)
    skus = project(
        shop.raw("catalog_product_entity"), product_id="entity_id", sku="sku"
    )
    sales = product_sales(shop).filter(col("units") > 0).join(skus, "product_id")
    # Spark applies the row_number limit in each task before the shuffle, so very large categories are safe.
    rank_window = Window.partitionBy("category_id").orderBy(desc("units"), "product_id")
    ranked = join_category_members(shop, sales, "inner").withColumn(
        "sales_rank", row_number().over(rank_window)
    )
    return project(
        ranked.filter(col("sales_rank") <= count),
        source_category_id="category_id",
        sales_rank="sales_rank",
        source_product_id="product_id",
        sku="sku",
        units="units",
    )


def category_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Build a closure table pairing each category with itself and its ancestors, for drill-down from any level."""
    shop = open_shop(spark, source)
    self_links = project(
        shop.ids("catalog_category_entity"),
        node="entity_id",
        ancestor="entity_id",
        hops=lit(0),
    )
    ancestors = self_links.unionByName(find_ancestors(_get_parent_links(shop)))
    return project(
        ancestors, source_category_id="node", ancestor_id="ancestor", distance="hops"
    )


def category_subtree_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate products, units and cost of goods over each category's subtree, counting each product once."""
    shop = open_shop(spark, source)
    subtrees = project(
        category_ancestors(spark, shop),
        category_id="source_category_id",
        top="ancestor_id",
    )
    members = join_category_members(shop, product_sales(shop), "left")
    links = shop.raw("catalog_category_product")
    sales = (
        lookup(
            members,
            subtrees,
            "category_id",
            "inner",
            spread_by="product_id",
            keys_like=links,
        )
        .select("top", "product_id", "units", "cost_total")
        .distinct()
        .groupBy("top")
        .agg(F.count("*").alias("product_count"), *sales_aggregates())
    )
    return (
        count_by(subtrees, "top", name="category_count")
        .join(sales, "top", "left")
        .withColumnRenamed("top", "source_category_id")
        .select(
            "source_category_id",
            "category_count",
            *map(or_zero, ["product_count", "units", "cost_total"])
        )
    )


def _build_root_paths(shop: Shop, labels: DataFrame, separator: str) -> DataFrame:
    """Return each category's ``root``, ``hops`` and label ``path`` below the root, unless it reaches a cycle."""
    links = _get_parent_links(shop)
    roots = project(
        labels.join(links, "node", "left_anti"),
        node="node",
        root="node",
        hops=lit(0),
        path=lit(""),
    )
    return find_roots(
        links.join(labels, "node"), concat(lit(separator), "label")
    ).unionByName(roots)


def category_tree_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Recompute each category's root, level, path and child count, and flag cycles and stale stored values."""
    shop = open_shop(spark, source)
    categories = shop.raw("catalog_category_entity").withColumnsRenamed(
        {"entity_id": "node", "path": "stored_path"}
    )
    labels = project(categories, node="node", label=col("node").cast("string"))
    child_counts = count_by(
        categories, col("parent_id").alias("node"), name="true_children"
    )
    return (
        categories.join(_build_root_paths(shop, labels, "/"), "node", "left")
        .join(child_counts, "node", "left")
        .withColumns(
            {
                "true_path": expr("string(root) || path"),
                "true_children": or_zero("true_children"),
            }
        )
        .selectExpr(
            "node as source_category_id",
            "root as root_id",
            "hops as true_level",
            "true_path",
            "root is null as reaches_cycle",
            "true_children",
            "(level = hops) is true as level_ok",
            "(stored_path = true_path) is true as path_ok",
            "(children_count = true_children) is true as children_ok",
        )
    )


def category_breadcrumbs(
    spark: SparkSession, source: Source, separator: str = " > "
) -> DataFrame:
    """Build each category's breadcrumb from the root down, to disambiguate categories with the same name.

    An unnamed category falls back to its id. Categories in or below a cycle have no root and are excluded.
    """
    shop = open_shop(spark, source)
    name = coalesce("category_name", col("source_category_id").cast("string"))
    labels = materialize(
        project(stg_categories(spark, shop), node="source_category_id", label=name),
        "labels",
    )
    root_labels = labels.withColumnRenamed("node", "root")
    paths = lookup(
        _build_root_paths(shop, labels, separator),
        root_labels,
        "root",
        spread_by="node",
        unique=True,
    )
    return project(
        paths,
        source_category_id="node",
        depth="hops",
        breadcrumb=concat("label", "path"),
    )
