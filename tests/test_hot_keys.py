"""Test that end-to-end jobs avoid shuffle skew when one hot key accounts for most rows of a table."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

import duckdb
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import ArrayIndexOutOfBoundsException
from pyspark.sql import DataFrame

from tests.support import sample_folder
from tillhouse.incremental.history import customer_group_history, order_status_history
from tillhouse.incremental.orders import merge_order_changes
from tillhouse.models.costs import estimate_missing_line_cost
from tillhouse.plans import star
from tillhouse.quality import grain, orders
from tillhouse.reports import accounts, categories, products
from tillhouse.sources.shop import EXPORT_SCHEMAS, ParquetExport

NUM_PARTITIONS = 8
MAX_PARTITION_SHARE = 0.4
MIN_SHUFFLE_BYTES = 30_000
HOT_VALUES = {
    "sales_order": ("entity_id", {"customer_id": 11, "subtotal": 11}),
    "sales_order_item": ("item_id", {"order_id": 101, "product_id": 17}),
}
# Separate from HOT_VALUES, because an order with most of the lines and addresses would cause a huge join fan-out.
OTHER_HOT_VALUES = {
    "sales_order_address": ("entity_id", {"parent_id": 101}),
    "sales_order_change": ("change_id", {"entity_id": 101}),
    "customer_subaccount": ("entity_id", {"parent_customer_id": 11}),
    "catalog_product_link": ("link_id", {"category_id": 3}),
}
OTHER_JOBS = (
    star.fact_orders,
    star.dim_customers,
    star.bridge_product_category,
    categories.category_sales,
    accounts.account_top_masters,
    order_status_history,
    merge_order_changes,
)
JOBS = (
    star.fact_orders,
    star.fact_order_items,
    grain.check_star_grain,
    orders.double_submitted_orders,
    products.product_units_and_cost,
    products.cost_coverage_by_month,
    categories.category_sales,
    customer_group_history,
    estimate_missing_line_cost,
)


def write_skewed_export(sample: str, output_dir: Path, skew_config: dict) -> str:
    for table in EXPORT_SCHEMAS:
        key, hot_values = skew_config.get(table, (None, {}))
        replacements = ", ".join(
            f"if({key} % 4 > 0, {value}, {column}) as {column}"
            for column, value in hot_values.items()
        )
        columns = f"* replace ({replacements})" if hot_values else "*"
        duckdb.execute(
            f"copy (select {columns} from '{sample}/{table}.parquet') to '{output_dir}/{table}.parquet'"
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def lopsided(sample, tmp_path_factory) -> str:
    return write_skewed_export(sample, tmp_path_factory.mktemp("lopsided"), HOT_VALUES)


@pytest.fixture(scope="module")
def otherwise_lopsided(tmp_path_factory) -> str:
    return write_skewed_export(
        sample_folder("sf0.1"), tmp_path_factory.mktemp("lopsided"), OTHER_HOT_VALUES
    )


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    return session


def get_partition_sizes(shuffle_status) -> list[int]:
    map_statuses = list(shuffle_status.mapStatuses())
    sizes = []
    # The shuffle status does not expose its partition count, so read until the index is out of bounds.
    with suppress(Py4JJavaError, ArrayIndexOutOfBoundsException):
        for partition in range(NUM_PARTITIONS):
            sizes.append(
                sum(status.getSizeForBlock(partition) for status in map_statuses)
            )
    return sizes


def measure_shuffle_skew(session, job: Callable[[], DataFrame]) -> float:
    """Run a job and return the largest single-partition share of bytes in any shuffle above MIN_SHUFFLE_BYTES."""
    sc = session.sparkContext._jsc.sc()
    shuffle_statuses = sc.env().mapOutputTracker().shuffleStatuses()
    start_id = sc.newShuffleId()
    result_df = job()
    result_df.collect()
    job_shuffles = [
        shuffle_statuses.get(shuffle_id)
        for shuffle_id in range(start_id, sc.newShuffleId())
    ]
    sizes_by_shuffle = [
        get_partition_sizes(shuffle.get())
        for shuffle in job_shuffles
        if shuffle.isDefined()
    ]
    return max(
        (
            max(sizes) / sum(sizes)
            for sizes in sizes_by_shuffle
            if sum(sizes) > MIN_SHUFFLE_BYTES
        ),
        default=0,
    )


def test_plain_join_causes_shuffle_skew(session, lopsided):
    export = ParquetExport(session, lopsided)
    lines_df = export.raw("sales_order_item")
    order_ids_df = export.ids("sales_order", "order_id")
    assert (
        measure_shuffle_skew(session, lambda: lines_df.join(order_ids_df, "order_id"))
        > MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_avoids_shuffle_skew_on_hot_key(session, lopsided, job):
    assert (
        measure_shuffle_skew(session, lambda: job(session, lopsided))
        < MAX_PARTITION_SHARE
    )


@pytest.mark.parametrize("job", OTHER_JOBS, ids=lambda job: job.__name__)
def test_job_avoids_shuffle_skew_on_hot_category_master_account_or_order(
    session, otherwise_lopsided, job
):
    assert (
        measure_shuffle_skew(session, lambda: job(session, otherwise_lopsided))
        < MAX_PARTITION_SHARE
    )
