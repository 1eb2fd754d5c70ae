"""Impute missing unit costs on order lines."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    isnotnull,
    isnull,
    lit,
    ln,
    percentile_approx,
    when,
)

from tillhouse.functions.times import is_before
from tillhouse.models import TRAINING_END_DATE
from tillhouse.operators.attributes import pivot_attributes
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import project
from tillhouse.reports.measures import join_order_columns
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop

_CATALOGUE_FEATURES = ("cost", "price")


def _median(value: Column | str) -> Column:
    return percentile_approx(value, 0.5, 1000)


def estimate_unit_costs(shop: Shop, costed_lines: DataFrame) -> tuple[DataFrame, float]:
    """Return a ``unit_cost`` per ``product_id`` and a fallback cost for products with no data.

    Products with a cost history use the geometric mean of those costs, which is robust to a few outliers.
    Other products use their catalogue cost, falling back to their price, scaled by the median ratio of
    actual cost to that value among the products that have both.
    """
    cost = col("base_cost").cast("double")
    # Zero-cost lines are ignored unless they are the majority of the product's lines.
    usual_cost = when(avg((cost > 0).cast("int")) >= 0.5, exp(avg(ln(cost)))).otherwise(
        0.0
    )
    history = (
        costed_lines.filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(usual_cost.alias("usual_cost"))
    )
    values = shop.raw("catalog_product_entity_decimal").filter(col("value") > 0)
    catalogue = pivot_attributes(
        values,
        {
            feature: shop.settings.decimal_attributes[feature]
            for feature in _CATALOGUE_FEATURES
        },
    )
    products = history.join(
        catalogue.withColumnRenamed("entity_id", "product_id"), "product_id", "full"
    )
    products = materialize(products, "product-costs")

    ratios = [
        _median(col("usual_cost") / col(feature)) for feature in _CATALOGUE_FEATURES
    ]
    median_cost, *scales = products.agg(_median("usual_cost"), *ratios).first()
    catalogue_estimates = [
        col(feature) * scale
        for feature, scale in zip(_CATALOGUE_FEATURES, scales)
        if scale is not None
    ]
    return (
        project(
            products,
            product_id="product_id",
            unit_cost=coalesce("usual_cost", *catalogue_estimates),
        ),
        median_cost or 0.0,
    )


def estimate_missing_line_cost(
    spark: SparkSession, source: Source, training_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Estimate the unit cost of ``missing`` lines, and of ``holdout`` lines for evaluation.

    Costed lines of orders on or after ``training_ends`` are held out; all other costed lines are used for training.
    """
    shop = open_shop(spark, source)
    lines = shop.raw("sales_order_item")
    holdout_orders = shop.raw("sales_order").filter(
        ~is_before("created_at", training_ends)
    )
    line_role = when(isnull("base_cost"), "missing").when(col("is_late"), "holdout")
    tagged_lines = join_order_columns(lines, holdout_orders, "left", is_late=lit(True))
    tagged_lines = materialize(
        tagged_lines.select(
            "item_id", "product_id", "base_cost", line_role.alias("line_role")
        ),
        "lines",
    )

    unit_costs, fallback_cost = estimate_unit_costs(
        shop, tagged_lines.filter("line_role is null")
    )
    return project(
        lookup(
            tagged_lines.filter("line_role is not null"),
            unit_costs,
            "product_id",
            spread_by="item_id",
            unique=True,
        ),
        source_order_item_id="item_id",
        line_role="line_role",
        actual_cost="base_cost",
        estimated_cost=coalesce("unit_cost", lit(fallback_cost)),
    )
