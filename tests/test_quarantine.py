from tests.support import collect_row_counts
from tillhouse.quality.quarantine import (
    load_and_quarantine_orders,
    quarantine_table_name,
)
from tillhouse.schema import ORDER_TABLES, RAW_TABLES
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import ParquetExport


def test_every_row_is_loaded_or_quarantined_unchanged(spark, small, awkward, tmp_path):
    shop = ParquetExport(spark, awkward)
    target = Layer(spark, str(tmp_path), "screened")
    load_and_quarantine_orders(ParquetExport(spark, small), target)
    tables = load_and_quarantine_orders(shop, target)
    for name in ORDER_TABLES:
        accepted_df = tables[name]
        rejected_df = tables[quarantine_table_name(name)].drop("reason")
        assert not accepted_df.isEmpty() and not rejected_df.isEmpty()
        assert collect_row_counts(rejected_df) <= collect_row_counts(shop.live(name))
        assert collect_row_counts(accepted_df) + collect_row_counts(
            RAW_TABLES[name].conform(rejected_df)
        ) == collect_row_counts(shop.raw(name))

    order_ids = set(collect_row_counts(tables["sales_order"], "entity_id"))
    assert (
        set(collect_row_counts(tables["sales_order_address"], "parent_id")) <= order_ids
    )
    assert set(collect_row_counts(tables["sales_order_item"], "order_id")) <= order_ids
