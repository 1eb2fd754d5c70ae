"""Tests that streaming jobs match the batch results after stops, crashes and restarts."""

import random
import shutil
from functools import partial
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_matches_sql
from tillhouse.plain_sql import build_statement
from tillhouse.plans.staging import get_shipping_addresses
from tillhouse.plans.star import keyed_buyers
from tillhouse.session import run_concurrently
from tillhouse.sources.layer import Draft, Layer
from tillhouse.sources.shop import ParquetExport
from tillhouse.streaming import changes, orders
from tillhouse.streaming.feeds import read_file_stream, replay_as_stream
from tillhouse.streaming.sink import run_available_now, create_batch_writer

NUM_DELIVERIES = 3
JOBS = [
    (orders.append_order_facts, ["sales_order"], "fact_orders", "fact_orders"),
    (
        orders.keep_daily_totals,
        ["sales_order"],
        "daily_order_totals",
        "stream_daily_order_totals",
    ),
    (
        orders.match_lines_with_orders,
        ["sales_order_item", "sales_order"],
        "matched_lines",
        "stream_lines_with_orders",
    ),
    (
        changes.keep_latest_states,
        ["sales_order_change"],
        "latest_order_state",
        "stream_latest_order_state",
    ),
    (
        changes.keep_hourly_counts,
        ["sales_order_change"],
        "hourly_order_changes",
        "stream_hourly_order_changes",
    ),
]
REPLAYS = {
    orders.stream_fact_orders: ["sales_order"],
    orders.stream_daily_order_totals: ["sales_order"],
    orders.stream_lines_with_orders: ["sales_order_item", "sales_order"],
    changes.stream_latest_order_state: ["sales_order_change"],
    changes.stream_hourly_order_changes: ["sales_order_change"],
}


def write_landing_batch(
    export_dir: str,
    table: str,
    landing_dir: Path,
    batch_index: int,
    num_batches: int = NUM_DELIVERIES,
) -> None:
    """Write one batch of a seeded random split of a table's rows to the landing directory."""
    rows = pq.read_table(f"{export_dir}/{table}.parquet")
    shuffled_indices = random.Random(0).sample(range(len(rows)), len(rows))
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        rows.take(shuffled_indices[batch_index::num_batches]),
        landing_dir / f"{batch_index}.parquet",
    )


@pytest.mark.parametrize(
    ("job", "inputs", "table", "expected"), JOBS, ids=[job[2] for job in JOBS]
)
def test_output_is_exactly_once_across_crashes(
    spark, awkward, tmp_path, monkeypatch, job, inputs, table, expected
):
    export = ParquetExport(spark, awkward)
    original_commit = Draft._commit
    static_dfs = (
        [keyed_buyers(spark, export), get_shipping_addresses(export)]
        if job is orders.append_order_facts
        else []
    )

    def run_stream(batch_index: int):
        for name in inputs:
            write_landing_batch(awkward, name, tmp_path / name, batch_index)
        target = Layer(spark, str(tmp_path), "stored")
        return run_available_now(
            job(
                *(
                    read_file_stream(spark, name, str(tmp_path / name), 1)
                    for name in inputs
                ),
                *static_dfs,
                target,
            ),
            target,
        )

    def crash_after_commit(pending_build: Draft) -> None:
        original_commit(pending_build)
        raise OSError("crashed")

    def crash_before_commit(pending_build: Draft) -> None:
        raise OSError("crashed")

    for batch_index, failing_commit in enumerate(
        [crash_after_commit, crash_before_commit]
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crashed"
        ):
            patch.setattr(Draft, "_commit", failing_commit)
            run_stream(batch_index)
    assert_matches_sql(run_stream(2)[table], build_statement(expected), awkward)


def get_batch_sizes(export: ParquetExport, table: str, **limits) -> list[int]:
    sizes = []
    target = Layer(export.spark, None, "sizes")
    stream_df = replay_as_stream(export, table, target, **limits)
    run_available_now(
        create_batch_writer(
            stream_df,
            target,
            lambda pending_build, batch_df: sizes.append(batch_df.count()),
        ),
        target,
    )
    return sizes


def test_replay_splits_single_file_into_batches(spark, small):
    assert get_batch_sizes(ParquetExport(spark, small), "sales_order") == [2, 2, 2]


def test_multi_file_replay_respects_batch_byte_limit(spark, small, tmp_path):
    for batch_index in range(7):
        write_landing_batch(
            small,
            "sales_order_address",
            tmp_path / "sales_order_address.parquet",
            batch_index,
            7,
        )
    export = ParquetExport(spark, str(tmp_path))
    sizes = get_batch_sizes(export, "sales_order_address")
    assert sum(sizes) == 7 and max(sizes) <= 3
    assert get_batch_sizes(export, "sales_order_address", batch_bytes=1) == [1] * 7


def test_file_added_between_replays_is_processed_once_regardless_of_file_count(
    spark, awkward, tmp_path
):
    def replay_twice(job, inputs: list[str], num_files: int) -> None:
        export_dir = tmp_path / f"{job.__name__}-{num_files}"
        shutil.copytree(
            awkward,
            export_dir,
            ignore=lambda *_: [f"{name}.parquet" for name in inputs],
        )
        for batch_indices in (range(num_files), [num_files]):
            for name, batch_index in product(inputs, batch_indices):
                write_landing_batch(
                    awkward,
                    name,
                    export_dir / f"{name}.parquet",
                    batch_index,
                    num_files + 1,
                )
            result_df = job(spark, str(export_dir), str(export_dir / "stored"))
        assert_matches_sql(result_df, build_statement(job.__name__), awkward)

    cases = [
        (job, inputs, 1 + index % 2)
        for index, (job, inputs) in enumerate(REPLAYS.items())
    ]
    cases += [
        (orders.stream_daily_order_totals, ["sales_order"], num_files)
        for num_files in (1, 3)
    ]
    run_concurrently(spark, *(partial(replay_twice, *case) for case in cases))


def test_interrupted_replay_resumes_from_failed_batch(
    spark, small, tmp_path, monkeypatch
):
    batches = []
    original_order_facts = orders.order_facts

    def crash_in_second_batch(batch_df, *static_dfs):
        batches.append(sorted(order.entity_id for order in batch_df.collect()))
        if len(batches) == 2:
            raise OSError("crashed")
        return original_order_facts(batch_df, *static_dfs)

    monkeypatch.setattr(orders, "order_facts", crash_in_second_batch)
    with pytest.raises(StreamingQueryException, match="crashed"):
        orders.stream_fact_orders(spark, small, str(tmp_path))
    assert_matches_sql(
        orders.stream_fact_orders(spark, small, str(tmp_path)),
        build_statement("fact_orders"),
        small,
    )
    assert len(batches) == 4 and batches[1] == batches[2]


def test_state_store_config_applies_to_stream_without_leaking_into_session(
    spark, small, tmp_path
):
    original_conf = spark.conf.getAll
    orders.stream_daily_order_totals(spark, small, str(tmp_path))
    assert spark.conf.getAll == original_conf
    assert (
        len({file.parent for file in tmp_path.rglob("*.changelog")})
        == orders.DAILY_STATE_PARTITIONS
    )
