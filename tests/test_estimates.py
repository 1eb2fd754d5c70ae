"""Test the sketch-based reports against exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import connect_duckdb
from tillhouse.functions.sketches import distinct_sketch, merged_estimate
from tillhouse.plain_sql import build_statement
from tillhouse.quality.orders import approx_column_profile
from tillhouse.reports import estimates


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def test_merged_sketches_estimate_distinct_count_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr(
        "id % 7 as part", "string(id % 200000) as value"
    )
    sketches = df.groupBy("part").agg(distinct_sketch("value").alias("sketch"))
    assert sketches.agg(merged_estimate("sketch")).first()[0] == approx_count(200_000)


def test_active_customers(spark, folder):
    customers_by_day = defaultdict(list)
    for day, customer in (
        connect_duckdb(folder)
        .sql("select created_at::date, customer_id from sales_order")
        .fetchall()
    ):
        if day is not None and customer is not None:
            customers_by_day[day].append(customer)
    expected = [
        (
            day,
            len(customers_by_day[day]),
            approx_count(
                len(
                    {
                        c
                        for lag in range(30)
                        for c in customers_by_day.get(day - timedelta(lag), [])
                    }
                )
            ),
        )
        for day in sorted(customers_by_day)
    ]
    assert (
        sorted(estimates.approx_active_customers(spark, folder).collect()) == expected
    )


def test_buyers_per_category(spark, folder):
    exact_counts = connect_duckdb(folder).sql(f"""
        select category_id, count(*), count(distinct customer_id)
        from ({build_statement("category_members")})
        join sales_order_item using (product_id)
        join sales_order on entity_id = order_id and customer_id is not null
        group by all order by all
    """)
    expected = [
        (category, line_count, approx_count(buyer_count))
        for category, line_count, buyer_count in exact_counts.fetchall()
    ]
    assert (
        sorted(estimates.approx_buyers_per_category(spark, folder).collect())
        == expected
    )


def test_order_value_quantiles(spark, folder):
    query = f"select month, list(subtotal order by subtotal) from ({build_statement('valid_orders')}) group by all"
    amounts_by_month = dict(connect_duckdb(folder).sql(query).fetchall())
    actual = estimates.approx_order_value_quantiles(spark, folder).collect()
    assert {row.month: row.order_count for row in actual} == {
        month: len(amounts) for month, amounts in amounts_by_month.items()
    }
    for row in actual:
        for name, quantile in estimates.QUANTILES.items():
            ranked = enumerate(amounts_by_month[row.month], 1)
            assert row[name] in [
                amount
                for rank, amount in ranked
                if abs(rank - quantile * row.order_count) <= 1
            ]


def test_best_sellers(spark, folder):
    products = (
        connect_duckdb(folder)
        .sql("select product_id from sales_order_item where product_id is not null")
        .fetchall()
    )
    exact_counts = Counter(product for (product,) in products)
    total = len(products)
    actual = estimates.approx_best_sellers(spark, folder).collect()
    frequent_products = {
        product for product in exact_counts if exact_counts[product] >= 0.0004 * total
    }
    assert frequent_products <= {row.source_product_id for row in actual}
    for product, line_count, total_lines in actual:
        assert exact_counts[product] >= 0.0002 * total
        assert (line_count, total_lines) == (
            pytest.approx(exact_counts[product], abs=0.0001 * total),
            total,
        )


def test_column_profile(spark, folder):
    actual = approx_column_profile(spark, folder).collect()
    connection = connect_duckdb(folder)
    assert len({row[:2] for row in actual}) == len(actual) == 34
    assert not {"street", "customer_note"} & {row.column_name for row in actual}
    for table, column, *counts in actual:
        query = f"select count(*), count(*) - count({column}), count(distinct {column}) from {table}"
        ((row_count, null_count, distinct_count),) = connection.sql(query).fetchall()
        assert counts == [row_count, null_count, approx_count(distinct_count)]
