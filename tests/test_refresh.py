from collections import Counter
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.small_shop import PII_PLACEHOLDER, SMALL_SHOP, VARIANT
from tests.support import collect_row_counts, write_export
from tillhouse.plans import star
from tillhouse.plans.extraction import (
    ConstraintError,
    get_validated_tables,
    extract,
    extract_sales_order,
    extract_sales_order_item,
    violations,
)
from tillhouse.plans.refresh import RefreshStopped, Warehouse
from tillhouse.plans.staging import run_staging, stg_products
from tillhouse.quality.constraints import Violation
from tillhouse.settings import ShopSettings
from tillhouse.sources.shop import FlatFiles, ParquetExport


def make_warehouse(spark, folder: Path) -> Warehouse:
    return Warehouse(spark, str(folder / "copy"), str(folder / "warehouse"))


def write_export_with_extra_row(folder: Path, table: str, row: dict) -> str:
    return write_export(
        folder / "export", **SMALL_SHOP | {table: [*SMALL_SHOP[table], row]}
    )


def snapshot_warehouse(warehouse: Warehouse) -> dict[str, Counter]:
    return {
        name: collect_row_counts(df)
        for layer in warehouse.layers
        for name, df in layer.current().items()
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("refreshed")


@pytest.fixture(scope="module")
def refreshed(spark, small, folder) -> Warehouse:
    warehouse = make_warehouse(spark, folder)
    warehouse.refresh(small, "fail")
    return warehouse


def test_dimensions_match_expected_rows(refreshed):
    tables = refreshed.star.current()
    assert sorted(
        tables["dim_customers"].drop("created_at", "updated_at").collect()
    ) == [
        (1, 10, "Retail", 1, "Master", None, None),
        (2, 20, "Wholesale", 2, "Subaccount", 10, 1),
        (3, 30, "Wholesale", 2, "Subaccount", 20, 2),
        (4, 40, None, 9, "Standalone", None, None),
    ]
    assert sorted(tables["dim_products"].drop("sku", "product_type").collect()) == [
        (1, 5, "Mug", None, None, None, None, None, None, None),
        (
            2,
            7,
            "Mug L",
            Decimal("12.00"),
            Decimal("6.01"),
            Decimal("0.13"),
            None,
            3,
            5,
            1,
        ),
        (3, 9, None, None, None, None, Decimal("4.50"), None, None, None),
    ]
    assert sorted(tables["dim_categories"].drop("level", "path").collect()) == [
        (1, 1, "Root", 0, None),
        (2, 4, "Zebra", 1, 1),
        (3, 8, None, 4, 2),
    ]


def test_facts_match_expected_rows(refreshed):
    tables = refreshed.star.current()
    columns = [
        "source_order_id",
        "customer_key",
        "placed_by_account_type",
        "shipping_postcode",
        "financials_check",
    ]
    assert sorted(tables["fact_orders"].select(columns).collect()) == [
        (100, 1, "Master", "2000", "Valid"),
        (101, None, None, "0800", "Valid"),
        (102, 2, "Subaccount", None, "Invalid"),
        (103, 4, "Standalone", None, "Invalid"),
        (104, 3, "Subaccount", "5000", "Valid"),
        (105, 1, "Master", "6000", "Invalid"),
    ]
    assert sorted(tables["fact_order_items"].collect()) == [
        (1, 100, 2, 3, Decimal("6.00"), "Yes"),
        (2, 100, None, 1, None, "No"),
        (3, 101, None, 1, Decimal("0.00"), "Yes"),
    ]
    assert sorted(tables["bridge_product_category"].collect()) == [
        (2, 2, 0),
        (2, 3, 1),
        (3, 3, 2),
    ]


@pytest.mark.parametrize(
    ("table", "row", "row_counts"),
    [
        (
            "customer_subaccount",
            {"entity_id": 3, "customer_id": 30, "parent_customer_id": 10},
            [5, 3, 3, 9, 3, 3],
        ),
        (
            "sales_order_address",
            {"entity_id": 8, "parent_id": 100, "address_type": "shipping"},
            [4, 3, 3, 7, 5, 3],
        ),
        (
            "catalog_product_link",
            {"source_table": VARIANT, "product_id": 7, "parent_id": 9},
            [4, 4, 3, 6, 4, 5],
        ),
        (
            "catalog_product_link",
            {"source_table": VARIANT, "product_id": 7, "parent_id": 5},
            [4, 3, 3, 6, 3, 3],
        ),
    ],
    ids=[
        "second_master",
        "second_shipping_address",
        "second_parent",
        "same_parent_again",
    ],
)
def test_join_fan_out_from_extra_link(spark, tmp_path, table, row, row_counts):
    tables = star.star_from_source(
        spark, write_export_with_extra_row(tmp_path, table, row)
    )
    assert [tables[name].count() for name in star.STAR_TABLES] == row_counts


def test_stored_files_contain_no_pii(refreshed, folder, small):
    def find_pii_files(root: Path) -> list[Path]:
        return [
            file
            for file in root.rglob("*.parquet")
            if PII_PLACEHOLDER in str(pq.read_table(file).to_pylist())
        ]

    assert len(find_pii_files(Path(small))) == 3
    assert refreshed.inventory().count() == 31
    assert find_pii_files(folder) == []


def test_expected_nulls_and_orphans_are_only_warnings(refreshed):
    assert violations(refreshed.raw.current()) == [
        Violation("sales_order", "shipping_address_id", "missing_value", "warning", 6),
        Violation(
            "sales_order_address", "customer_address_id", "missing_value", "warning", 7
        ),
        Violation("sales_order_item", "product_id", "orphan", "warning", 1),
    ]


def test_fail_mode_reports_all_errors_and_keeps_current_build(
    spark, refreshed, tmp_path
):
    invalid_order = {
        "entity_id": 100,
        "customer_id": 77,
        "status": "s" * 33,
        "subtotal": "10000000000",
    }
    invalid_shop = SMALL_SHOP | {
        "sales_order": [*SMALL_SHOP["sales_order"], invalid_order, {"entity_id": None}]
    }
    with pytest.raises(ConstraintError) as exc_info:
        refreshed.refresh(write_export(tmp_path, **invalid_shop), "fail")
    assert [
        (violation.column, violation.rule, violation.rows)
        for violation in exc_info.value.violations
    ] == [
        ("customer_id", "orphan", 1),
        ("entity_id", "missing_value", 1),
        ("entity_id", "repeated_key", 1),
        ("status", "too_long", 1),
        ("subtotal", "out_of_range", 1),
    ]
    assert refreshed.raw.current()["sales_order"].count() == 6
    assert refreshed.raw.superseded() == []


def test_missing_export_column_raises_instead_of_loading_nulls(
    spark, refreshed, tmp_path
):
    export_dir = write_export(tmp_path, **SMALL_SHOP)
    orders_path = tmp_path / "sales_order.parquet"
    pq.write_table(pq.read_table(orders_path).drop_columns("coupon_code"), orders_path)
    with pytest.raises(ValueError, match=r"lacks sales_order\.coupon_code\.$"):
        refreshed.refresh(export_dir)
    for job in (extract_sales_order, star.fact_orders):
        with pytest.raises(ValueError, match=r"lacks sales_order\.coupon_code\.$"):
            job(spark, export_dir)


def test_flat_files_apply_name_mappings_and_require_all_columns(spark, small, tmp_path):
    table = "catalog_category_product"
    raw_layer = make_warehouse(spark, tmp_path).raw
    links_df = ParquetExport(spark, small).live(table)
    links_df.withColumnRenamed("link_id", "entity_id").write.parquet(
        f"{tmp_path}/members.parquet"
    )
    with pytest.raises(AnalysisException, match="link_id"):
        extract(
            FlatFiles(spark, str(tmp_path), {table: "members"}),
            raw_layer,
            "skip",
            [table],
        )
    assert not raw_layer.current()
    shop = FlatFiles(
        spark, str(tmp_path), {table: "members"}, {table: {"link_id": "entity_id"}}
    )
    assert collect_row_counts(
        extract(shop, raw_layer, "fail", [table])[table]
    ) == collect_row_counts(links_df)


def test_single_table_load_is_validated_and_preserves_other_violations(
    spark, small, tmp_path
):
    target = str(tmp_path / "copy")
    raw_layer = make_warehouse(spark, tmp_path).raw
    orphan_export = write_export_with_extra_row(
        tmp_path,
        "sales_order",
        {"entity_id": 9, "customer_id": 77, "shipping_address_id": 1},
    )
    extract_sales_order_item(spark, small, target)
    with pytest.raises(ConstraintError, match="customer_id orphan"):
        extract_sales_order(spark, orphan_export, target, "fail")
    assert list(raw_layer.current()) == ["sales_order_item"]
    extract_sales_order(spark, orphan_export, target)
    assert {violation.column for violation in violations(raw_layer.current())} == {
        "product_id",
        "customer_id",
        "shipping_address_id",
    }
    extract_sales_order(spark, orphan_export, target, "skip")
    assert get_validated_tables(raw_layer.current()) == {"sales_order_item"}


def test_staging_does_not_modify_existing_raw_layer(
    spark, refreshed, folder, small, tmp_path
):
    run_staging(spark, small, str(folder / "copy"), str(tmp_path))
    assert (
        refreshed.raw.current().number,
        len(violations(refreshed.raw.current())),
    ) == (1, 3)


def test_rejects_unknown_violation_mode(spark, refreshed, small):
    with pytest.raises(ValueError, match="on_violation"):
        extract(ParquetExport(spark, small), refreshed.raw, "ignore")


def test_second_refresh_fully_replaces_first(
    spark, refreshed, small, awkward, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path)
    warehouse.refresh(awkward, "skip")
    warehouse.refresh(small, "skip")
    assert snapshot_warehouse(warehouse) == snapshot_warehouse(refreshed)
    assert len(list(tmp_path.rglob("build-*"))) == 3


def test_refresh_with_run_id_resumes_after_each_interruption(
    spark, refreshed, small, tmp_path
):
    steps = []

    def stop_at_each_new_step(step: str) -> None:
        steps.append(step)
        if steps.count(step) == 1 and step != "star":
            raise RefreshStopped(step)

    for _ in range(3):
        with pytest.raises(RefreshStopped):
            make_warehouse(spark, tmp_path).refresh(
                small, "skip", "monday", stop_at_each_new_step
            )
        assert collect_row_counts(
            make_warehouse(spark, tmp_path).check(), "is_populated"
        ) == Counter({(False,): 6})
    make_warehouse(spark, tmp_path).refresh(
        small, "skip", "monday", stop_at_each_new_step
    )
    assert steps == ["raw layer", "staging layer", "dimensions", "dimensions", "star"]
    assert snapshot_warehouse(make_warehouse(spark, tmp_path)) == snapshot_warehouse(
        refreshed
    )


def test_reloading_one_table_preserves_other_tables(spark, small, empty, tmp_path):
    raw_layer = make_warehouse(spark, tmp_path).raw
    extract(ParquetExport(spark, small), raw_layer, "skip")
    assert extract_sales_order(spark, empty, str(tmp_path / "copy")).count() == 0
    assert (
        raw_layer.current()["sales_order"].count(),
        raw_layer.current()["sales_order_item"].count(),
    ) == (0, 3)


def test_attribute_ids_and_default_store_are_configurable(spark, small):
    shop = ParquetExport(
        spark, small, ShopSettings(default_store=1, supplier_attribute=94)
    )
    expected = [(5, None, None), (7, "Zed", 1000), (9, "Pen", None)]
    assert collect_row_counts(
        stg_products(spark, shop), "source_product_id", "product_name", "supplier_id"
    ) == Counter(expected)
