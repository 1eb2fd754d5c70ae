"""Tests for the physical plan properties that jobs need in order to scale to very large shops."""

import re
from collections import Counter

import pytest

from tests.support import make_records, collect_row_counts, stored, write_export
from tillhouse.jobs import discover_jobs
from tillhouse.plans import staging, star
from tillhouse.quality import catalogue, orders
from tillhouse.reports import categories, customers, products, revenue
from tillhouse.sources.shop import ParquetExport

PLANNED_JOBS = discover_jobs(
    staging, star, catalogue, orders, customers, products, revenue
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", PLANNED_JOBS.values(), ids=PLANNED_JOBS)
def test_plan_has_no_python_udfs_cross_joins_or_pii_columns(
    spread_spark, small, plan_of, job
):
    plan = plan_of(job(spread_spark, small))
    assert not re.search(
        "Python|Cartesian|NestedLoop|firstname|email|street|customer_note", plan
    )


@pytest.mark.parametrize("table", star.STAR_TABLES)
def test_star_plan_has_no_broadcast_or_single_partition(
    spread_spark, small, plan_of, table
):
    assert not re.search(
        "Broadcast|SinglePartition", plan_of(getattr(star, table)(spread_spark, small))
    )


def test_attribute_and_store_filters_are_pushed_down(spark, small, plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters: .*", plan_of(staging.stg_products(spark, small)))
    )
    for condition in (
        "In(attribute_id, [189,74,78,79])",
        "EqualTo(store_id,0)",
        "catalog_product_entity_int",
    ):
        assert condition in pushed_filters


def test_unused_columns_are_pruned(spark, small, plan_of):
    (schema,) = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(staging.stg_order_items(spark, small))
    )
    assert re.findall(r"(\w+):", schema) == [
        "item_id",
        "order_id",
        "product_id",
        "qty_ordered",
        "base_cost",
    ]


def test_top_products_applies_group_limit_before_shuffle(spread_spark, small, plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(categories.top_products_per_category(spread_spark, small)),
    )


def test_window_without_skew_uses_one_shuffle_and_no_join(spark, small, plan_of):
    plan = plan_of(orders.double_submitted_orders(spark, small))
    assert (len(re.findall(r"\) Exchange", plan)), "Join" in plan) == (1, False)


def test_fact_orders_shuffles_orders_twice(spread_spark, small, plan_of):
    shuffle_inputs = re.findall(
        r"\) Exchange\n(.*)", plan_of(star.fact_orders(spread_spark, small))
    )
    assert sum("grand_total" in columns for columns in shuffle_inputs) == 2


def test_staged_orders_are_not_shuffled_by_customer_when_most_accounts_are_standalone(
    tight_spark, tmp_path, plan_of
):
    order_records = make_records(
        "entity_id customer_id",
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, -1),
        (6, None),
    )
    shop = ParquetExport(tight_spark, write_export(tmp_path, sales_order=order_records))
    customers_df = stored(
        tight_spark, "source_customer_id", zip([*range(20_000), 3])
    ).selectExpr(
        "*",
        "case source_customer_id when 1 then 'Master' when 2 then null else 'Standalone' end as account_type",
    )
    staged_df = staging.enrich_orders(
        shop.raw("sales_order"), customers_df, staging.get_shipping_addresses(shop)
    )
    assert "hashpartitioning(customer_id" not in plan_of(staged_df)
    expected = [
        (1, "Master"),
        (2, None),
        (5, None),
        (6, None),
        *[(3, "Standalone"), (4, "Standalone")] * 2,
    ]
    assert collect_row_counts(
        staged_df, "source_order_id", "placed_by_account_type"
    ) == Counter(expected)


def test_category_sales_counts_distinct_values_without_expand(
    spread_spark, small, plan_of
):
    assert "Expand" not in plan_of(categories.category_sales(spread_spark, small))
