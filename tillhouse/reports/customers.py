"""Customer cohort retention and RFM scoring reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull

from tillhouse.functions.numbers import sum_money, safe_divide
from tillhouse.functions.times import month_number, month_of
from tillhouse.operators.ordering import add_quantile_scores
from tillhouse.reports.measures import (
    buyer_totals,
    filter_known_customers,
    valid_orders,
)
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Source, open_shop


def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    shop = open_shop(spark, source)
    orders = valid_orders(shop).filter(isnotnull("created_at"))
    monthly = orders.groupBy("customer_id", month_of("created_at").alias("month")).agg(
        F.sum("subtotal").alias("spent")
    )
    # Both windows have one row per month in each partition, regardless of a customer's or cohort's order count.
    activity = filter_known_customers(monthly, shop).withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
    )
    months_later = (month_number("month") - month_number("cohort_month")).alias(
        "months_later"
    )
    cohort_activity = activity.groupBy("cohort_month", months_later).agg(
        count("*").alias("active_customers"), sum_money("spent").alias("revenue")
    )
    # Every customer in a cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_later",
        "cohort_size",
        "active_customers",
        safe_divide("active_customers", "cohort_size").alias("retention"),
        "revenue",
    )


def customer_rfm_scores(
    spark: SparkSession, source: Source, bands: int = 5
) -> DataFrame:
    """Score each buyer from 1 to ``bands`` on recency, frequency and monetary value. Ties get the same score."""
    buyers = materialize(buyer_totals(open_shop(spark, source)), "buyers")
    measures = {
        "recency_score": expr("last_order_at - timestamp_ntz'1970-01-01 00:00:00'"),
        "frequency_score": col("order_count"),
        "monetary_score": col("revenue"),
    }
    return add_quantile_scores(buyers, measures, bands)
