"""Merge the order change log (CDC) into stored tables.

Each log row holds the full order after a change, and the row with the highest ``change_id`` takes precedence.
This is resolved only in the raw layer, whose journal has one row for every order that has ever changed.
Duplicate rows, overlapping loads and late-arriving changes therefore never overwrite newer data.

Staging and fact tables never read the log. Each records the raw build it was last synced to as a watermark,
and recomputes the orders that the journal shows as changed since. This keeps the layers consistent even
if one is rebuilt between merges or a merge is interrupted between layers.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.incremental.upsert import compact, replace_rows
from tillhouse.operators.joins import fetch_rows_by_keys
from tillhouse.operators.tables import get_latest_by_key, literal_table
from tillhouse.plans import staging, star
from tillhouse.plans.extraction import extract, raw_layer
from tillhouse.plans.refresh import Warehouse
from tillhouse.schema import RAW_TABLES
from tillhouse.scratch import materialize, temporary_tables
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.settings import ShopSettings
from tillhouse.sources.layer import JOURNAL_DIR, Build, Draft, Layer
from tillhouse.sources.shop import Export, ParquetExport, Shop, ShopTables, open_export

# Change log operation types.
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

ORDERS = "sales_order"
# The merge key of each incrementally updated table.
MERGE_KEYS = {
    ORDERS: "entity_id",
    "stg_orders": "source_order_id",
    "fact_orders": "source_order_id",
    "fact_order_items": "source_order_item_id",
}
_JOURNAL_SCHEMA = (
    "entity_id bigint, last_change_id bigint, loads_applied int, raw_build bigint"
)


def is_deletion() -> Column:
    return col("operation") == DELETE


def get_upserted_orders(changes: DataFrame) -> DataFrame:
    """Return the inserted and updated orders in the raw schema, given the latest change per order."""
    return changes.filter(~is_deletion()).select(*RAW_TABLES[ORDERS].columns)


def read_order_journal(raw: Build) -> DataFrame:
    """Return the latest change id, applied load count and last modifying build of each changed or deleted order."""
    table = ORDERS + JOURNAL_DIR
    return (
        raw[table]
        if table in raw
        else literal_table(raw.layer.spark, [], _JOURNAL_SCHEMA)
    )


def merge_raw_orders(raw: Layer, changes: DataFrame) -> Build:
    """Apply one load of inserts, updates and deletes to the raw orders. Skip the write if no change is new."""
    with temporary_tables(raw.spark):
        journal = read_order_journal(raw.current())
        latest = materialize(
            get_latest_by_key(changes, "entity_id", "change_id"), "changes"
        )
        applied = fetch_rows_by_keys(journal, "entity_id", latest.select("entity_id"))
        new_changes = latest.join(applied, "entity_id", "left").filter(
            "last_change_id is null or change_id > last_change_id"
        )
        new_changes = materialize(new_changes, "news")
        if new_changes.isEmpty():
            return raw.current()
        with raw.amend() as draft:
            ids = new_changes.select("entity_id")
            build_number = lit(draft.number).cast("long")
            load_count = coalesce("loads_applied", lit(0)) + 1
            entries = new_changes.select(
                "entity_id", "change_id", load_count, build_number
            ).toDF(*journal.columns)
            run_concurrently(
                raw.spark,
                lambda: replace_rows(
                    draft, ORDERS, "entity_id", ids, get_upserted_orders(new_changes)
                ),
                lambda: replace_rows(
                    draft, ORDERS + JOURNAL_DIR, "entity_id", ids, entries
                ),
            )
    return draft


def orders_with_last_change(raw: Build) -> DataFrame:
    """Return the stored orders with their ``last_change_id`` and the number of loads that changed them."""
    journal = read_order_journal(raw).drop("raw_build")
    return raw[ORDERS].join(journal, "entity_id", "left").fillna({"loads_applied": 0})


class _ChangedOrders(NamedTuple):
    """The ``ids`` of all changed orders, plus the raw ``orders`` and ``shipping`` addresses of those not deleted."""

    ids: DataFrame
    orders: DataFrame
    shipping: DataFrame

    def buyers_in(self, customers: DataFrame) -> DataFrame:
        customer_ids = self.orders.select("customer_id").distinct()
        return materialize(
            fetch_rows_by_keys(customers, "source_customer_id", customer_ids), "buyers"
        )


def _build_staged_order_updates(
    draft: Draft, changed: _ChangedOrders, shop: Shop
) -> tuple[DataFrame, DataFrame]:
    customers = changed.buyers_in(draft["stg_customers"])
    return changed.ids, staging.enrich_orders(
        changed.orders, customers, changed.shipping
    )


def _build_order_fact_updates(
    draft: Draft, changed: _ChangedOrders, shop: Shop
) -> tuple[DataFrame, DataFrame]:
    customer_keys = star.summarize_customer_keys(
        changed.buyers_in(draft["dim_customers"])
    )
    return changed.ids, star.order_facts(
        changed.orders, customer_keys, changed.shipping
    )


def _build_line_fact_updates(
    draft: Draft, changed: _ChangedOrders, shop: Shop
) -> tuple[DataFrame, DataFrame]:
    """Build line fact updates keyed by item id, because fact rows whose order is missing have no order id."""
    lines = fetch_rows_by_keys(
        staging.stg_order_items(shop.spark, shop), "source_order_id", changed.ids
    )
    lines = materialize(lines, "changed-lines")
    staged_orders = staging.enrich_orders(
        changed.orders, changed.buyers_in(draft["dim_customers"]), changed.shipping
    )
    order_ids = materialize(staged_orders.select("source_order_id"), "order-ids")
    return lines.select("source_order_item_id"), star.key_order_items(
        lines, draft["dim_products"], order_ids
    )


# One builder per table downstream of the raw orders. Each returns the keys to delete and the rows to insert.
_UPDATE_BUILDERS = {
    "stg_orders": _build_staged_order_updates,
    "fact_orders": _build_order_fact_updates,
    "fact_order_items": _build_line_fact_updates,
}


def _get_orders_changed_since(raw: Build, shop: Shop, since: int) -> _ChangedOrders:
    ids = materialize(
        read_order_journal(raw).filter(col("raw_build") > since).select("entity_id"),
        "changed-ids",
    )
    orders = materialize(
        fetch_rows_by_keys(raw[ORDERS], "entity_id", ids), "changed-orders"
    )
    return _ChangedOrders(
        ids,
        orders,
        staging.filter_addresses_for_orders(
            orders, staging.get_shipping_addresses(shop)
        ),
    )


def _apply_order_changes(
    draft: Draft, changed: _ChangedOrders, shop: Shop, table: str
) -> None:
    replace_rows(
        draft, table, MERGE_KEYS[table], *_UPDATE_BUILDERS[table](draft, changed, shop)
    )


def _sync_layers(
    tables_by_layer: Mapping[Layer, Sequence[str]], raw: Build, shop: Shop
) -> None:
    """Sync layers to a raw build. Layers with the same watermark share one lookup of changed orders and addresses."""
    changed_since = cache(partial(_get_orders_changed_since, raw, shop))
    with temporary_tables(shop.spark):
        for layer, tables in tables_by_layer.items():
            watermarks = layer.current().notes.get("raw_builds", {})
            # If a table has no watermark for this raw layer, any order in the journal may be stale.
            since = min(
                mark[1] if mark and mark[0] == raw.mark[0] else 0
                for mark in map(watermarks.get, tables)
            )
            if since >= raw.number:
                continue
            with layer.amend() as draft:
                map_concurrently(
                    layer.spark,
                    partial(_apply_order_changes, draft, changed_since(since), shop),
                    tables,
                )
                draft.notes["raw_builds"] = watermarks | dict.fromkeys(tables, raw.mark)


def sync_layer(layer: Layer, tables: Sequence[str], raw: Build, shop: Shop) -> None:
    """Atomically sync a layer's ``tables`` with the orders of a raw build, preserving dimension keys.

    :param shop: the source of addresses and order lines, which the change log does not cover.
    """
    _sync_layers({layer: tables}, raw, shop)


def merge_into_warehouse(
    warehouse: Warehouse, changes: DataFrame, settings: ShopSettings | None = None
) -> None:
    """Merge order changes into all three layers. The result matches a full refresh, but all keys are preserved.

    Each layer commits atomically. If a merge is interrupted between layers, the next merge of any load completes it.
    """
    raw = merge_raw_orders(warehouse.raw, changes)
    tables_by_layer = {
        warehouse.staging: ["stg_orders"],
        warehouse.star: ["fact_orders", "fact_order_items"],
    }
    _sync_layers(tables_by_layer, raw, ShopTables(warehouse.spark, raw, settings))


def prepare_for_merges(*layers: Layer) -> None:
    """Cluster the merge target tables by merge key, so that even the first merge is cheap."""
    for layer in layers:
        for table in MERGE_KEYS.keys() & layer.current().keys():
            compact(layer, table, MERGE_KEYS[table])


def _merge_change_log(export: ParquetExport, raw: Layer) -> Build:
    if ORDERS not in raw.current():
        extract(export, raw, "skip", [ORDERS])
    return merge_raw_orders(raw, export.order_changes())


def merge_order_changes(
    spark: SparkSession, source: Export, target: str | None = None, prefix: str = ""
) -> DataFrame:
    """Merge an export's change log into the raw orders at ``target``, first extracting them if absent."""
    return _merge_change_log(
        open_export(spark, source), raw_layer(spark, target, prefix)
    )[ORDERS]


def _merge_fact(
    export: ParquetExport,
    raw: Layer,
    fact_layer: Layer,
    fact_table: str,
    **builders: Callable[[Draft], DataFrame]
) -> DataFrame:
    """Merge the log into the raw orders and sync the fact table. If it is absent, build the missing tables first."""
    if fact_table not in fact_layer.current():
        with fact_layer.amend() as draft:
            for table, build in builders.items():
                if table not in draft:
                    draft.write(table, build(draft))
        compact(fact_layer, fact_table, MERGE_KEYS[fact_table])
    sync_layer(fact_layer, [fact_table], _merge_change_log(export, raw), export)
    return fact_layer.current()[fact_table]


def merge_fact_orders(
    spark: SparkSession,
    source: Export,
    target: str | None = None,
    prefix: str = "",
    raw_location: str | None = None,
) -> DataFrame:
    """Merge an export's change log into the order fact table at ``target``, first building it if absent.

    The raw orders and their journal are stored at ``raw_location``, which defaults to ``target``.
    """
    export = open_export(spark, source)
    orders = export.raw(ORDERS)
    shipping = staging.get_shipping_addresses(export)
    return _merge_fact(
        export,
        raw_layer(spark, raw_location or target, prefix),
        star.star_layer(spark, target, prefix),
        "fact_orders",
        dim_customers=lambda draft: star.dim_customers(spark, export),
        fact_orders=lambda draft: star.order_facts(
            orders, star.summarize_customer_keys(draft["dim_customers"]), shipping
        ),
    )


def merge_fact_order_items(
    spark: SparkSession,
    source: Export,
    target: str | None = None,
    prefix: str = "",
    raw_location: str | None = None,
) -> DataFrame:
    """Merge an export's change log into the order line fact table, as in :func:`merge_fact_orders`.

    A line can gain or lose its matching order, and is duplicated if that order is duplicated.
    """
    export = open_export(spark, source)
    return _merge_fact(
        export,
        raw_layer(spark, raw_location or target, prefix),
        star.star_layer(spark, target, prefix),
        "fact_order_items",
        dim_customers=lambda draft: star.dim_customers(spark, export),
        dim_products=lambda draft: star.dim_products(spark, export),
        fact_order_items=lambda draft: star.build_order_item_facts(
            export, draft["dim_products"]
        ),
    )
