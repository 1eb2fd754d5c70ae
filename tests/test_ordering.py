import random
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit

from tests.support import largest_partition_share, collect_row_counts, stored
from tillhouse.operators.ordering import (
    SlicedWindow,
    repartition_by_range,
    add_row_numbers,
    add_quantile_scores,
)
from tillhouse.operators.tables import get_latest_by_key


@example(ids=[], partitions=1)
@given(
    ids=st.lists(st.integers(-(2**63), 2**63 - 1) | st.just(0), min_size=10),
    partitions=st.integers(1, 7),
)
def test_row_numbers_follow_sort_order_under_any_partitioning(
    spread_spark, ids, partitions
):
    df = stored(spread_spark, "id", zip(ids)).repartition(partitions)
    assert collect_row_counts(add_row_numbers(df, ["id"], "number")) == Counter(
        enumerate(sorted(ids), 1)
    )


def test_row_numbers_support_64_bit_start_and_sort_nulls_first(spread_spark):
    df = stored(spread_spark, "id parent", [(2, 1), (1, 5), (1, None)])
    numbered_df = add_row_numbers(df, ["id", "parent"], "number", first=2**40)
    assert collect_row_counts(numbered_df) == Counter(
        [(2**40, 1, None), (2**40 + 1, 1, 5), (2**40 + 2, 2, 1)]
    )


def test_repartition_by_range_splits_identical_rows_across_partitions(spread_spark):
    duplicates_df = spread_spark.range(4000, numPartitions=8).select(lit(1).alias("id"))
    assert largest_partition_share(repartition_by_range(duplicates_df, ["id"])) <= 0.5


@pytest.fixture(scope="module")
def events(spread_spark):
    """Return skewed events with two hot groups and many small ones."""
    rng = random.Random(1)
    groups = [0] * 1500 + [500] * 700 + [rng.randrange(1000) for _ in range(800)]
    rng.shuffle(groups)
    return stored(
        spread_spark,
        "step team amount",
        [(*row, rng.randrange(-5, 9)) for row in enumerate(groups)],
    )


@pytest.mark.parametrize("within", [["team"], []])
def test_sliced_window_matches_plain_window(events, within):
    sliced_window = SlicedWindow(within, ["step"])
    plain_window = Window.partitionBy(*within).orderBy("step")
    df = sliced_window.slice(events).filter("amount != 0")
    df = sliced_window.following(
        sliced_window.previous(df, ["amount"], "before"), ["amount"], "after"
    )
    df = sliced_window.running_totals(df, {"total": col("amount")})
    expected_df = events.filter("amount != 0").select(
        "step", *(f("amount").over(plain_window) for f in (lag, lead, F.sum))
    )
    assert collect_row_counts(
        df, "step", "before.amount", "after.amount", "total"
    ) == collect_row_counts(expected_df)


def test_only_hot_groups_are_sliced(events):
    slices_df = (
        SlicedWindow(["team"], ["step"]).slice(events).drop("step", "amount").distinct()
    )
    assert {
        team
        for (team,), count in collect_row_counts(slices_df, "team").items()
        if count > 1
    } == {0, 500}


@example(values=[4])
@given(values=st.lists(st.integers(-3, 3) | st.integers(0, 10**15), min_size=7))
def test_quantile_scores_count_strictly_smaller_rows(spread_spark, values):
    scored_df = add_quantile_scores(
        stored(spread_spark, "value", zip(values)), {"score": col("value")}, 5
    )
    expected = [
        (value, 1 + 5 * sum(other < value for other in values) // len(values))
        for value in values
    ]
    assert collect_row_counts(scored_df) == Counter(expected)


def test_get_latest_by_key_keeps_latest_row_including_nulls(spark):
    df = stored(
        spark,
        "version id value",
        [(1, 7, 5), (3, 7, None), (3, 7, None), (2, 7, 6), (1, 8, 1)],
    )
    assert collect_row_counts(get_latest_by_key(df, "id", "version")) == Counter(
        [(3, 7, None), (1, 8, 1)]
    )
