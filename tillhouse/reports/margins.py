"""Margin reports. Revenue is recorded per order and cost per line, so they must be brought to the same grain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    expr,
    isnotnull,
    lit,
    when,
)

from tillhouse.functions.numbers import MONEY, MONEY_TOTAL, sum_money, safe_divide
from tillhouse.functions.times import month_of
from tillhouse.operators.attributes import with_attributes
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import SlicedWindow
from tillhouse.operators.tables import project
from tillhouse.reports.measures import sold_lines, valid_orders
from tillhouse.scratch import materialize
from tillhouse.sources.shop import Shop, Source, open_shop


def _get_leaf_order_lines(shop: Shop) -> DataFrame:
    """Return order lines, excluding parents of a variant line in the same order to avoid double counting."""
    children = shop.raw("sales_order_item").filter("parent_item_id != item_id")
    parents = project(
        children, order_id="order_id", item_id="parent_item_id"
    ).distinct()
    return sold_lines(shop).join(parents, ["order_id", "item_id"], "left_anti")


def gross_margin_by_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly revenue, cost of goods and margin for valid orders with a cost on every line."""
    shop = open_shop(spark, source)
    costs = _get_leaf_order_lines(shop).groupBy(col("order_id").alias("entity_id"))
    costs = costs.agg(
        F.sum("cost_total").alias("cost"),
        every(isnotnull("base_cost")).alias("is_costed"),
    )
    orders = valid_orders(shop).join(costs.filter("is_costed"), "entity_id", "left")
    monthly = orders.groupBy(month_of("created_at").alias("month")).agg(
        count("*").alias("order_count"),
        count("is_costed").alias("costed_orders"),
        sum_money(when(col("is_costed"), col("subtotal"))).alias("costed_revenue"),
        sum_money("cost").alias("cost_total"),
        count_if(col("cost") > col("subtotal")).alias("loss_orders"),
    )
    margins = monthly.withColumn(
        "gross_margin", (col("costed_revenue") - col("cost_total")).cast(MONEY_TOTAL)
    )
    return margins.withColumn(
        "margin_rate", safe_divide("gross_margin", "costed_revenue")
    )


def allocate_revenue_to_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each valid order's subtotal to its lines, exact to the cent, using the largest remainder method.

    Lines are weighted by list value if every line in the order has a price, otherwise by units, or equally if
    there are no units. Shares are rounded down, and leftover cents go to the largest remainders, with ties
    broken by lowest line id.
    """
    shop = open_shop(spark, source)
    values = (
        shop.raw("catalog_product_entity_decimal"),
        {"list_price": shop.settings.price_attribute},
    )
    prices = with_attributes(
        shop.ids("catalog_product_entity"), values
    ).withColumnRenamed("entity_id", "product_id")
    lines = lookup(
        _get_leaf_order_lines(shop),
        prices,
        "product_id",
        spread_by="item_id",
        unique=True,
        keys_like=sold_lines(shop),
    ).selectExpr(
        "item_id",
        "order_id",
        "product_id",
        "bigint(greatest(units, 0)) as units",
        "list_price",
    )
    lines = materialize(lines, "priced-lines")

    # Use integer arithmetic throughout: weights have up to 22 digits and amounts in cents up to 12.
    list_value = "cast(units as decimal(10)) * cast(100 * list_price as decimal(12))"
    basis = "case when sum(units) = 0 then 'equal' when every((list_price > 0) is true) then 'price' else 'units' end"
    total_weight = f"case {basis} when 'equal' then count(*) when 'price' then sum({list_value}) else sum(units) end"
    weights = lines.groupBy("order_id").agg(
        expr(basis).alias("basis"), expr(total_weight).alias("whole")
    )
    amounts = valid_orders(shop).selectExpr(
        "entity_id as order_id", "cast(100 * subtotal as decimal(12)) as cents"
    )
    weighted = lookup(
        lines,
        weights.join(amounts, "order_id"),
        "order_id",
        "inner",
        spread_by="item_id",
        unique=True,
    )
    numerator = f"cents * case basis when 'equal' then 1 when 'price' then {list_value} else units end"
    shares = weighted.selectExpr(
        "*",
        f"({numerator}) div whole as share",
        f"whole - ({numerator}) % whole as short_by",
    )
    shares = materialize(shares, "shares")

    leftover_cents = shares.groupBy("order_id").agg(
        (F.max("cents") - F.sum("share")).alias("spare_cents")
    )
    window = SlicedWindow(["order_id"], ["short_by", "item_id"])
    ranked = window.running_totals(window.slice(shares), {"claim_rank": lit(1)})
    allocations = lookup(
        ranked,
        leftover_cents,
        "order_id",
        spread_by="item_id",
        unique=True,
        keys_like=shares,
    )
    return project(
        allocations,
        source_order_item_id="item_id",
        source_order_id="order_id",
        source_product_id="product_id",
        units="units",
        list_price="list_price",
        basis="basis",
        revenue=expr("(share + int(claim_rank <= spare_cents)) * 0.01").cast(MONEY),
    )
