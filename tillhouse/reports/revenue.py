"""Revenue reports by period, customer, location and coupon. Each valid order is counted exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    grouping_id,
    isnotnull,
    isnull,
    least,
    lit,
    make_date,
    min_by,
    sequence,
    struct,
    trim,
    when,
)

from tillhouse.functions.numbers import MONEY_TOTAL, sum_money, or_zero, safe_divide
from tillhouse.functions.text import normalize_text
from tillhouse.functions.times import day_of, month_of
from tillhouse.operators.tables import literal_table, project
from tillhouse.plans.staging import get_shipping_addresses, with_account_type
from tillhouse.reports.measures import (
    order_aggregates,
    order_rollup_aggregates,
    valid_orders,
)
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Source, open_shop

TRAILING_DAYS = (7, 28)
_LOCATION_COLUMNS = ("region", "city", "postcode")


def revenue_by_month_and_account_type(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate monthly orders, buyers and revenue by current account type, which is null for guests."""
    shop = open_shop(spark, source)
    accounts = with_account_type(
        shop.ids("customer_entity"), shop.raw("customer_subaccount")
    )
    per_buyer = (
        valid_orders(shop)
        .groupBy("customer_id", month_of("created_at").alias("month"))
        .agg(*order_aggregates())
    )
    order_count, revenue = order_rollup_aggregates()
    return (
        per_buyer.join(
            accounts.withColumnRenamed("entity_id", "customer_id"),
            "customer_id",
            "left",
        )
        .groupBy("month", "account_type")
        .agg(order_count, count("account_type").alias("customer_count"), revenue)
        .withColumn("average_order", safe_divide("revenue", "order_count"))
    )


def revenue_by_customer_group(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate yearly revenue of known customers by current group, with each group's share of the yearly total."""
    shop = open_shop(spark, source)
    customers = project(
        shop.raw("customer_entity"),
        customer_id="entity_id",
        customer_group_id="group_id",
    )
    year = F.year(day_of("created_at")).alias("order_year")
    per_group = (
        valid_orders(shop)
        .groupBy("customer_id", year)
        .agg(*order_aggregates())
        .join(customers, "customer_id")
        .groupBy("order_year", "customer_group_id")
        .agg(*order_rollup_aggregates(), count("*").alias("customer_count"))
    )
    return per_group.join(
        shop.raw("customer_group"), "customer_group_id", "left"
    ).select(
        "order_year",
        "customer_group_id",
        trim("customer_group_code").alias("customer_group_name"),
        "order_count",
        "customer_count",
        "revenue",
        safe_divide(
            "revenue", F.sum("revenue").over(Window.partitionBy("order_year"))
        ).alias("revenue_share"),
    )


def revenue_by_shipping_location(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up orders and revenue from region, city and postcode (``depth`` 3) to the grand total (``depth`` 0).

    An order with multiple shipping addresses is attributed to the one with the lowest id. Location names
    are entered by customers, so case and surrounding spaces are ignored.
    """
    shop = open_shop(spark, source)
    first_address = min_by(struct(*_LOCATION_COLUMNS), "entity_id").alias("place")
    locations = get_shipping_addresses(shop).groupBy("parent_id").agg(first_address)
    orders = valid_orders(shop).join(
        locations, col("entity_id") == col("parent_id"), "left"
    )
    per_location = (
        orders.select("place.*", "subtotal")
        .groupBy(*_LOCATION_COLUMNS)
        .agg(*order_aggregates())
    )
    per_location = per_location.withColumns(
        {column: normalize_text(col(column)) for column in _LOCATION_COLUMNS}
    )
    # Add a zero-valued row so the rollup produces a grand total even when there are no orders.
    zero_row = literal_table(
        spark, [(0, 0)], f"order_count bigint, revenue {MONEY_TOTAL}"
    )
    depth = (len(_LOCATION_COLUMNS) - bit_count(grouping_id())).alias("depth")
    return (
        per_location.unionByName(zero_row, allowMissingColumns=True)
        .rollup(*_LOCATION_COLUMNS)
        .agg(depth, *order_rollup_aggregates())
        .filter("depth = 0 or order_count > 0")
        .select("depth", *_LOCATION_COLUMNS, "order_count", "revenue")
    )


def coupon_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return order and customer counts, revenue, total discount, and first and last use for each coupon."""
    orders = valid_orders(open_shop(spark, source)).filter(isnotnull("coupon_code"))
    coupon_orders = orders.withColumn(
        "coupon", normalize_text(col("coupon_code"))
    ).filter(isnotnull("coupon"))
    order_count, revenue = order_aggregates()
    return coupon_orders.groupBy("coupon").agg(
        order_count,
        count_if(isnull("customer_id")).alias("guest_orders"),
        count_distinct("customer_id").alias("customer_count"),
        revenue,
        sum_money("discount_amount").alias("discount_total"),
        F.min("created_at").alias("first_used"),
        F.max("created_at").alias("last_used"),
    )


def daily_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute revenue for every day from the first order to the last, with trailing and year-to-date totals."""
    orders = valid_orders(open_shop(spark, source)).filter(isnotnull("created_at"))
    daily = materialize(
        orders.groupBy(day_of("created_at").alias("order_date")).agg(
            *order_aggregates()
        ),
        "daily",
    )

    # Each year is a separate window partition, padded with the prior December days its first trailing sums need.
    pad_start = date_sub(make_date("year", lit(1), lit(1)), max(TRAILING_DAYS) - 1)
    year_end = make_date("year", lit(12), lit(31))
    date_spine = (
        daily.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
        .withColumn("year", explode(sequence(F.year("first"), F.year("last"))))
        .withColumn(
            "order_date",
            explode(sequence(greatest("first", pad_start), least("last", year_end))),
        )
    )
    all_days = date_spine.join(daily, "order_date", "left")
    all_days = all_days.select(
        "year", "order_date", or_zero("order_count"), or_zero("revenue")
    )

    window = Window.partitionBy("year").orderBy("order_date")
    is_in_year = F.year("order_date") == col("year")
    totals = {
        f"revenue_{days}_days": F.sum("revenue").over(window.rowsBetween(1 - days, 0))
        for days in TRAILING_DAYS
    }
    totals["revenue_year_to_date"] = F.sum(when(is_in_year, col("revenue"))).over(
        window
    )
    return all_days.withColumns(totals).filter(is_in_year).drop("year")
