"""A linear trend forecast of every product's monthly demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, lit, make_date

from tillhouse.functions.numbers import safe_divide
from tillhouse.functions.times import day_of, month_number
from tillhouse.operators.tables import project
from tillhouse.reports.measures import (
    filter_known_products,
    sold_lines,
    join_order_columns,
)
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Source, open_shop


def product_demand_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a least-squares line to each product's units per month and forecast one month ahead.

    All products use the same month range, from the shop's first sale to its last, with 0 for months without sales.
    Those zeros do not contribute to the regression sums, so two sums per product are enough and the
    monthly series is never built.
    """
    shop = open_shop(spark, source)
    orders = shop.raw("sales_order").filter(isnotnull("created_at"))
    lines = join_order_columns(
        sold_lines(shop), orders, "inner", month=month_number(day_of("created_at"))
    )
    product_stats = lines.groupBy("product_id").agg(
        F.sum("units").alias("total_units"),
        F.sum(col("units").cast("bigint") * col("month")).alias("unit_months"),
        F.min("month").alias("first"),
        F.max("month").alias("last"),
    )
    product_stats = materialize(filter_known_products(product_stats, shop), "demand")
    first_month, last_month = (
        month or 0 for month in product_stats.agg(F.min("first"), F.max("last")).first()
    )
    num_months = last_month - first_month + 1

    # Sum of units * (month - mean month), doubled so that it stays an exact integer.
    slope_numerator = 2 * col("unit_months") - (first_month + last_month) * col(
        "total_units"
    )
    slope = coalesce(
        safe_divide(slope_numerator, lit(num_months * (num_months**2 - 1) // 6)),
        lit(0.0),
    )
    intercept = col("total_units") / num_months - slope * ((num_months - 1) / 2)
    return project(
        product_stats,
        source_product_id="product_id",
        total_units="total_units",
        intercept=intercept,
        slope=slope,
        forecast_month=make_date(
            lit(last_month // 12), lit(last_month % 12 + 1), lit(1)
        ),
        forecast_units=greatest(intercept + slope * num_months, lit(0.0)),
    )
