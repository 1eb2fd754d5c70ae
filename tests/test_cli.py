import json

from tests.small_shop import SMALL_SHOP
from tests.support import make_records, write_export, write_table
from tillhouse.cli import main
from tillhouse.plans.star import star_from_source
from tillhouse.sources.layer import Layer


def run(command: str) -> int:
    return main(command.split())


def test_compare_reports_warehouse_changes_after_merge(spark, tmp_path):
    deletion = make_records("change_id operation entity_id", (1, "delete", 101))
    export = write_export(
        tmp_path / "export", **SMALL_SHOP, sales_order_change=deletion
    )
    path_args = f"--raw {tmp_path}/later --warehouse {tmp_path}/later"
    star_from_source(spark, export, f"{tmp_path}/earlier")
    assert run(f"refresh --source {export} {path_args} --on-violation skip") == 0
    assert run(f"compact {path_args}") == 0
    assert run(f"merge --changes {export}/sales_order_change.parquet {path_args}") == 0
    assert (
        run(
            f"compare --earlier {tmp_path}/earlier --warehouse {tmp_path}/later --output {tmp_path}/changes"
        )
        == 0
    )
    assert sorted(spark.read.parquet(f"{tmp_path}/changes").collect()) == [
        ("fact_order_items", 3, "changed", 1, 1, "source_order_id"),
        ("fact_orders", 101, "removed", 1, 0, None),
    ]


def test_refresh_fails_on_source_constraint_violation(spark, awkward, tmp_path, caplog):
    assert (
        run(f"refresh --source {awkward} --raw {tmp_path} --warehouse {tmp_path}") == 1
    )
    assert "sales_order.status too_long" in caplog.text
    assert not list(tmp_path.rglob("*.parquet"))


def test_stream_processes_new_files_since_last_run(spark, tmp_path):
    write_table(
        tmp_path / "sales_order_item/all.parquet",
        "sales_order_item",
        SMALL_SHOP["sales_order_item"],
    )
    for order, expected_count in zip(SMALL_SHOP["sales_order"], [2, 3]):
        write_table(
            tmp_path / f"sales_order/{order['entity_id']}.parquet",
            "sales_order",
            [order],
        )
        assert (
            run(f"stream order_lines --landing {tmp_path} --warehouse {tmp_path}") == 0
        )
        assert (
            Layer(spark, str(tmp_path), "order_lines")
            .current()["matched_lines"]
            .count()
            == expected_count
        )
