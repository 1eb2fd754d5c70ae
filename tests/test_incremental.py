import re
from collections import Counter
from pathlib import Path

import pytest

from tests.small_shop import SMALL_SHOP
from tests.support import (
    assert_matches_sql,
    make_records,
    collect_row_counts,
    stored,
    write_export,
)
from tillhouse.incremental import upsert
from tillhouse.incremental.customers import (
    merge_customers,
    merge_stable_customers,
    stable_layer,
)
from tillhouse.incremental.orders import (
    merge_fact_orders,
    merge_into_warehouse,
    merge_order_changes,
    merge_raw_orders,
    read_order_journal,
)
from tillhouse.incremental.statements import with_order_changes_applied
from tillhouse.operators.joins import (
    MAX_KEY_RANGES,
    compute_key_ranges,
    filter_by_key_ranges,
)
from tillhouse.plain_sql import build_statement
from tillhouse.plans.extraction import extract, extract_sales_order, raw_layer
from tillhouse.plans.refresh import Warehouse
from tillhouse.plans.staging import rebuild_staging
from tillhouse.plans.star import rebuild_star
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import ParquetExport, ShopTables


def test_late_arriving_change_does_not_restore_deleted_order_until_full_reload(
    spark, small, tmp_path
):
    def merge_batch(batch_name: str, *changes: tuple) -> dict:
        records = make_records("change_id operation entity_id status", *changes)
        export = write_export(
            tmp_path / batch_name, **SMALL_SHOP, sales_order_change=records
        )
        return dict(
            merge_order_changes(spark, export, str(tmp_path))
            .select("entity_id", "status")
            .collect()
        )

    initial_statuses = merge_batch(
        "first",
        (5, "delete", 100, None),
        (6, "delete", 555, None),
        (7, "update", 556, "new"),
    )
    assert initial_statuses == dict.fromkeys(range(101, 106), "pending") | {556: "new"}
    assert merge_batch("late", (4, "update", 100, "old")) == initial_statuses
    extract_sales_order(spark, small, str(tmp_path))
    assert merge_batch("after_reload", (4, "update", 100, "old"))[100] == "old"


def test_layers_stay_consistent_after_rebuilds_and_partial_merge(
    spread_spark, tmp_path
):
    newer_changes = [
        (10, "delete", 100, None),
        (11, "update", 101, "complete"),
        (7, "delete", 102, None),
    ]
    change_log = make_records(
        "change_id operation entity_id status",
        *newer_changes,
        (4, "update", 100, "old"),
        (5, "update", 101, "old"),
    )
    export = write_export(
        tmp_path / "export", **SMALL_SHOP, sales_order_change=change_log
    )
    warehouse = Warehouse(spread_spark)
    changes_df = ParquetExport(spread_spark, export).order_changes()
    warehouse.refresh(export, "skip")
    merge_into_warehouse(warehouse, changes_df.filter("change_id >= 10"))
    rebuild_staging(
        ShopTables(spread_spark, warehouse.raw.current()), warehouse.staging
    )
    merge_raw_orders(warehouse.raw, changes_df.filter("change_id = 7"))
    rebuild_star(warehouse.staging.current(), warehouse.star)
    merge_into_warehouse(warehouse, changes_df.filter("change_id < 7"))
    tables = {**warehouse.staging.current(), **warehouse.star.current()}
    for name in ("stg_orders", "fact_orders", "fact_order_items"):
        assert_matches_sql(
            tables[name], with_order_changes_applied(build_statement(name)), export
        )


def test_change_log_applies_to_fact_table_built_from_different_raw_layer(
    spark, tmp_path
):
    deletion = make_records("change_id operation entity_id", (1, "delete", 100))
    export = write_export(
        tmp_path / "export", **SMALL_SHOP, sales_order_change=deletion
    )
    warehouse = Warehouse(spark, None, str(tmp_path))
    extract(ParquetExport(spark, export), warehouse.raw, "skip", ["customer_group"])
    warehouse.refresh(export, "skip")
    assert merge_fact_orders(spark, export, str(tmp_path)).count() == 5


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path), "test")


def replace(layer: Layer, *ids: int) -> int:
    """Upsert the given IDs with a new value and return the number of data files that were not rewritten."""
    files_before = layer.current().files("numbers")
    keys_df = stored(layer.spark, "id", zip(ids))
    with layer.amend() as draft:
        upsert.replace_rows(
            draft, "numbers", "id", keys_df, keys_df.selectExpr("id", "-1L as value")
        )
    return len(set(files_before) & set(layer.current().files("numbers")))


def test_upsert_rewrites_only_affected_files(spark, layer):
    with layer.rebuild() as draft:
        draft.write(
            "numbers", spark.range(400, numPartitions=4).selectExpr("id", "id as value")
        )
    assert replace(layer, 399, 400) == 3
    assert replace(layer, 401) >= 4
    assert collect_row_counts(layer.current()["numbers"]) == Counter(
        (key, key if key < 399 else -1) for key in range(402)
    )


@pytest.mark.parametrize(
    ("keys", "expected"),
    [
        ([None], []),
        ([-(2**63), 5, 2**63 - 1], [(-(2**63),) * 2, (5, 5), (2**63 - 1,) * 2]),
        (
            [
                10**9 * cluster + 100 * offset
                for cluster in range(MAX_KEY_RANGES)
                for offset in range(99)
            ],
            [
                (10**9 * cluster, 10**9 * cluster + 9800)
                for cluster in range(MAX_KEY_RANGES)
            ],
        ),
    ],
    ids=["none", "few", "many"],
)
def test_key_ranges_cover_batch_and_skip_widest_gaps(spark, keys, expected):
    assert compute_key_ranges(stored(spark, "id", zip(keys)), "id") == expected


def test_sparse_batch_produces_few_range_predicates(spread_spark, capsys):
    batch_df = stored(spread_spark, "id", zip([*range(0, 100_000, 200), 10**9]))
    filtered_df = filter_by_key_ranges(
        stored(spread_spark, "id", zip([-1, 0, 99_800, 500_000, 10**9])), "id", batch_df
    )
    filtered_df.explain("formatted")
    (condition,) = re.findall("Condition : .*", capsys.readouterr().out)
    assert condition.count(">=") == 2
    assert collect_row_counts(filtered_df) == Counter(zip([0, 99_800, 10**9]))


def test_upsert_skips_files_between_distant_keys(spread_spark, tmp_path):
    layer = Layer(spread_spark, str(tmp_path), "test")
    with layer.rebuild() as draft:
        draft.write(
            "numbers",
            spread_spark.range(4000, numPartitions=4).selectExpr("id", "id as value"),
        )
    # Corrupt the data pages of the two middle files so that reading them would fail.
    for file in layer.current().files("numbers")[1:3]:
        path = Path(layer.folder / file)
        path.with_name(f".{path.name}.crc").unlink()
        path.write_bytes(b"PAR1" + b"\xff" * 996 + path.read_bytes()[1000:])
    assert replace(layer, 3, 3999) == 2


@pytest.mark.parametrize("appends", [True, False], ids=["appended", "merged"])
def test_small_writes_keep_path_count_within_compaction_threshold(
    spark, layer, appends
):
    for row_id in range(20):
        batch_df = spark.range(row_id, row_id + 1, numPartitions=1)
        with layer.amend() as draft:
            if appends:
                upsert.append_rows(draft, "numbers", batch_df)
            else:
                upsert.replace_rows(draft, "numbers", "id", batch_df, batch_df)
        assert len(draft.paths("numbers")) <= upsert.COMPACTION_THRESHOLD
    assert collect_row_counts(layer.current()["numbers"]) == Counter(zip(range(20)))


def test_journal_keeps_one_row_per_order(spark, awkward):
    export = ParquetExport(spark, awkward)
    raw = raw_layer(spark, None)
    extract(export, raw, "skip", ["sales_order"])
    for upper_bound in (100, 200, 10**18):
        merge_raw_orders(
            raw, export.order_changes().filter(f"change_id < {upper_bound}")
        )
    changed_ids_df = export.order_changes().select("entity_id").distinct()
    assert collect_row_counts(
        read_order_journal(raw.current()), "entity_id"
    ) == collect_row_counts(changed_ids_df)


def test_upsert_rewrites_unclustered_table_by_key_range(spread_spark, tmp_path):
    layer = Layer(spread_spark, str(tmp_path), "test")
    num_files = upsert.MANY_FILES_THRESHOLD + 1
    with layer.rebuild() as draft:
        draft.write(
            "numbers",
            spread_spark.range(10_000)
            .selectExpr("id", "id as value")
            .repartition(num_files, "id"),
        )
    assert replace(layer, *range(9_000, 10_000)) == 0
    assert replace(layer, *range(9_000, 10_000)) == 3


def test_compaction_merges_small_files(spark, layer):
    for start in (0, 10, 20):
        with layer.amend() as draft:
            draft.append("numbers", spark.range(start, start + 10))
    upsert.compact(layer, "numbers", "id")
    assert len(layer.current().files("numbers")) == 1
    assert collect_row_counts(layer.current()["numbers"]) == Counter(zip(range(30)))


def test_customer_surrogate_keys_are_stable_across_merges(spark, tmp_path):
    def merge_batch(customer_ids: list[int], links: list[tuple]) -> list[tuple]:
        links = stored(
            spark,
            "entity_id customer_id parent_customer_id",
            [(0, *link) for link in links],
        )
        merged_df = merge_customers(
            stable_layer(spark, str(tmp_path)),
            stored(spark, "entity_id", zip(customer_ids)),
            links,
        )
        return sorted(merged_df.collect())

    assert merge_batch([30, 20, 40], []) == [
        (key, 10 + 10 * key, "Standalone", None, "inserted") for key in (1, 2, 3)
    ]
    next_batch = ([10, 20, 30], [(30, 20), (30, 10), (30, 5)])
    assert merge_batch(*next_batch) == [
        (1, 20, "Master", None, "updated"),
        (2, 30, "Subaccount", 4, "updated"),
        (3, 40, "Standalone", None, "unchanged"),
        (4, 10, "Master", None, "inserted"),
    ]
    assert [(*row[:2], row[-1]) for row in merge_batch(*next_batch)] == [
        (key, customer_id, "unchanged")
        for key, customer_id in enumerate([20, 30, 40, 10], 1)
    ]


def test_customer_merge_is_idempotent(spread_spark, awkward, tmp_path):
    first_df, second_df = (
        merge_stable_customers(spread_spark, awkward, str(tmp_path)) for _ in range(2)
    )
    assert collect_row_counts(second_df.drop("merge_action")) == collect_row_counts(
        first_df.drop("merge_action")
    )
    assert set(collect_row_counts(second_df, "merge_action")) == {("unchanged",)}
