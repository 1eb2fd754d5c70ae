from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import largest_partition_share, collect_row_counts, stored
from tillhouse.operators import skew
from tillhouse.operators.id_sets import (
    count_duplicate_ids,
    find_missing_ids,
    find_orphan_rows,
)
from tillhouse.operators.joins import (
    left_join_children,
    resolve_foreign_key,
    flag_existing,
    lookup,
)
from tillhouse.operators.keys import replace_id_with_surrogate_key, with_parent_key
from tillhouse.operators.tables import cross_join_distinct

ID_STRATEGY = st.none() | st.integers(-70, 70) | st.sampled_from([-(2**63), 2**63 - 1])


def make_skewed_rows(hot_key, num_rows: int = 4000) -> list[tuple]:
    """Return (id, key) rows where 90% of the rows have the hot key."""
    return [
        (row_id, hot_key if row_id % 10 else row_id % 700) for row_id in range(num_rows)
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join_with_hot_keys_on_both_sides(spread_spark, how):
    keys = (
        [1] * 300
        + [None] * 200
        + [-1] * 100
        + [4] * 30
        + [2, 2, 3]
        + list(range(5, 400))
    )
    df = stored(spread_spark, "id key", enumerate(keys))
    lookup_rows = (
        [(1, 7), (1, 8), (None, 0)]
        + [(2, 5)] * 200
        + [(key, n) for key in (3, 4) for n in range(20)]
    )
    lookup_df = stored(
        spread_spark,
        "key value",
        lookup_rows + [(key, None) for key in range(200, 600)],
    )
    assert collect_row_counts(
        lookup(df, lookup_df, "key", how, spread_by="id")
    ) == collect_row_counts(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("hot_key", [5, None])
def test_lookup_avoids_partition_skew_of_plain_join(spread_spark, hot_key):
    df = stored(spread_spark, "id key", make_skewed_rows(hot_key))
    lookup_df = stored(spread_spark, "key value", [(key, key) for key in range(700)])
    assert largest_partition_share(df.join(lookup_df, "key", "left")) > 0.9
    assert (
        largest_partition_share(
            lookup(df, lookup_df, "key", spread_by="id", unique=True)
        )
        < 0.45
    )


def test_left_join_children_avoids_skew_on_hot_parent(spread_spark):
    parents_df = stored(spread_spark, "key", [(key,) for key in range(700)])
    children_df = stored(spread_spark, "id key", make_skewed_rows(5))
    joined_df = left_join_children(parents_df, children_df, "key")
    assert collect_row_counts(joined_df) == collect_row_counts(
        parents_df.join(children_df, "key", "left")
    )
    assert largest_partition_share(joined_df) < 0.45


def test_salted_join_recovers_from_shuffle_output_loss_mid_query(spread_spark):
    df = stored(spread_spark, "id key", make_skewed_rows(5)).repartition("id")
    lookup_df = stored(spread_spark, "key value", [(key, key) for key in range(700)])
    joined_rows = lookup(df, lookup_df, "key", spread_by="id").toLocalIterator()
    first_row = next(joined_rows)
    # Simulate executor loss so that the remaining partitions must recompute their input.
    spark_env = spread_spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(map(tuple, [first_row, *joined_rows])) == collect_row_counts(
        df.join(lookup_df, "key", "left")
    )


def test_find_hot_keys_samples_only_tables_above_broadcast_threshold(
    spark, spread_spark
):
    assert (
        skew.find_hot_keys(
            stored(spark, "id key", make_skewed_rows(5)), col("key")
        ).values
        == ()
    )
    assert skew.find_hot_keys(
        stored(spread_spark, "id key", make_skewed_rows(5)), col("key")
    ).values == (5,)


def test_flag_existing_never_duplicates_or_drops_rows(spread_spark):
    df = stored(spread_spark, "id key", [(1, 7), (2, 8), (3, None)])
    keys_df = stored(spread_spark, "other", [(7,), (7,), (None,)])
    flagged_df = flag_existing(df, keys_df, "key", "found", spread_by="id")
    assert collect_row_counts(flagged_df) == Counter(
        [(1, 7, True), (2, 8, False), (3, None, False)]
    )


def test_resolve_foreign_key_fans_out_on_duplicate_parents_and_nulls_orphans(
    spread_spark,
):
    df = stored(spread_spark, "id parent", [(1, 7), (2, 8)])
    resolved_df = resolve_foreign_key(
        df, stored(spread_spark, "parent", [(7,), (7,)]), "parent", spread_by="id"
    )
    assert collect_row_counts(resolved_df) == Counter([(1, 7), (1, 7), (2, None)])


def test_resolve_foreign_key_avoids_shuffle_when_few_parents_are_missing_or_duplicated(
    tight_spark, capsys
):
    foreign_keys = [*range(-10, 20_000), None, 7, 2**63 - 1]
    parent_counts = Counter([*range(-5, 20_000), 7, 7, 64, None, None])
    df = stored(tight_spark, "id parent", enumerate(foreign_keys))
    resolved_df = resolve_foreign_key(
        df,
        stored(tight_spark, "parent", zip(parent_counts.elements())),
        "parent",
        spread_by="id",
    )
    resolved_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    del parent_counts[None]
    expected = {
        (row_id, key if parent_counts[key] else None): parent_counts[key] or 1
        for row_id, key in enumerate(foreign_keys)
    }
    assert collect_row_counts(resolved_df) == Counter(expected)


def test_heavily_duplicated_parent_is_not_broadcast_despite_small_compressed_size(
    tight_spark, capsys
):
    parents_df = stored(tight_spark, "parent", zip([*range(20_000), *[7] * 20_000]))
    resolved_df = resolve_foreign_key(
        stored(tight_spark, "id parent", [(1, 7), (2, 8)]),
        parents_df,
        "parent",
        spread_by="id",
    )
    resolved_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_row_counts(resolved_df) == Counter({(1, 7): 20_001, (2, 8): 1})


def test_duplicate_natural_key_yields_one_parent_key_but_multiple_surrogate_keys(
    spread_spark,
):
    dim_df = stored(
        spread_spark,
        "key id parent",
        [(1, 10, None), (2, 10, 99), (3, 20, 10), (4, 30, 30)],
    )
    linked_df = with_parent_key(dim_df, "id", "parent", "key")
    assert collect_row_counts(linked_df, "key", "parent_key") == Counter(
        [(1, None), (2, None), (3, 1), (4, 4)]
    )
    fact_df = stored(spread_spark, "fact id", [(1, 10), (2, 55)])
    keyed_df = replace_id_with_surrogate_key(
        fact_df, dim_df, "id", "key", spread_by="fact"
    )
    assert collect_row_counts(keyed_df) == Counter([(1, 1), (1, 2), (2, None)])


@given(ids=st.lists(ID_STRATEGY, min_size=20), known=st.sets(ID_STRATEGY, min_size=20))
def test_bitmaps_find_exactly_the_missing_ids(spread_spark, ids, known):
    df = stored(spread_spark, "row id", enumerate(ids))
    parents_df = stored(spread_spark, "key", zip(known))
    missing_ids = set(ids) - known - {None}
    assert collect_row_counts(find_missing_ids(df, "id", parents_df)) == Counter(
        zip(missing_ids)
    )
    orphans_df = find_orphan_rows(df, "id", parents_df, spread_by="row")
    assert collect_row_counts(orphans_df) == Counter(
        row for row in enumerate(ids) if row[1] in missing_ids
    )


@given(rows=st.lists(st.tuples(st.integers(0, 1), ID_STRATEGY), min_size=30))
def test_bitmaps_count_null_and_duplicate_ids_exactly(spark, rows):
    null_counts = Counter(group for group, key in rows if key is None)
    duplicate_counts = Counter(
        row[0]
        for index, row in enumerate(rows)
        if row[1] is not None and row in rows[:index]
    )
    expected = {
        (group, null_counts[group], duplicate_counts[group]) for group, _ in rows
    }
    assert collect_row_counts(
        count_duplicate_ids(stored(spark, "kind id", rows), "id", "kind")
    ) == Counter(expected)


@pytest.mark.parametrize("short_list", [2, 3])
def test_cross_join_distinct_result_is_independent_of_size_threshold(
    spread_spark, short_list
):
    df = stored(spread_spark, "id", [(1,), (2,)])
    stores_df = stored(spread_spark, "store", zip([None, 5, 5, 2**40]))
    expected = [
        (row_id, store_id) for row_id in (1, 2) for store_id in (None, 5, 2**40)
    ]
    assert collect_row_counts(
        cross_join_distinct(df, stores_df, short_list)
    ) == Counter(expected)
