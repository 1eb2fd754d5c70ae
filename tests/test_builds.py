from collections import Counter

import pytest

from tests.support import collect_row_counts, stored
from tillhouse.plans.star import star_layer
from tillhouse.quality import builds
from tillhouse.scratch import materialize

UNCHANGED_ROWS = [(source_id, 1, 1) for source_id in range(10, 2000)]


def write_star_schema(spark, location, rows: list[tuple]) -> str:
    with star_layer(spark, str(location)).rebuild() as staging:
        staging.write(
            "dim_customers", stored(spark, "customer_key source_customer_id", [(1, 50)])
        )
        staging.write(
            "dim_products", stored(spark, "product_key source_product_id", [(1, 60)])
        )
        staging.write(
            "fact_orders",
            stored(
                spark, "source_order_id customer_key subtotal", UNCHANGED_ROWS + rows
            ),
        )
        staging.write(
            "fact_order_items",
            stored(
                spark, "source_order_item_id product_key qty_ordered", UNCHANGED_ROWS
            ),
        )
    return str(location)


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    row_counts = []

    def materialize_and_count(df, label: str):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(builds, "materialize", materialize_and_count)
    return row_counts


def test_comparison_does_not_materialize_unchanged_rows(spark, tmp_path, stored_rows):
    earlier = write_star_schema(
        spark, tmp_path / "earlier", [(1, 1, 5), (2, 1, 5), (2, None, 6), (3, 1, 5)]
    )
    later = write_star_schema(
        spark,
        tmp_path / "later",
        [(2, 1, 5), (2, None, 5), (3, 1, 5), (3, 1, 5), (4, 1, None)],
    )
    changed = [(2, "changed", 2, 2, "subtotal"), (3, "changed", 1, 2, "")]
    expected = [(1, "removed", 1, 0, None), *changed, (4, "added", 0, 1, None)]
    assert collect_row_counts(
        builds.compare_builds(spark, earlier, later).drop("table_name")
    ) == Counter(expected)
    assert max(stored_rows) == 6


def test_skewed_order_key_is_compared_as_one_group(spread_spark, tmp_path):
    rows = [(order_id, 1, subtotal) for order_id in (1, 2) for subtotal in range(500)]
    earlier = write_star_schema(spread_spark, tmp_path / "earlier", rows)
    later = write_star_schema(spread_spark, tmp_path / "later", [*rows, (2, None, 7)])
    changes = builds.compare_builds(spread_spark, earlier, later)
    assert collect_row_counts(changes) == Counter(
        [("fact_orders", 2, "changed", 500, 501, "customer_key")]
    )
