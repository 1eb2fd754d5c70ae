"""Row numbers, running totals and lag/lead values, without sorting a whole group in one task.

A standard window sends a whole partition, or the whole table if unpartitioned, to a single task. Here
those rows are range-partitioned into consecutive slices. Each slice is processed independently,
and one summary row per slice propagates totals and boundary rows between slices. Range boundaries are
sampled, so the sliced rows are materialized to ensure that a retry sees the same slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators import skew
from tillhouse.scratch import materialize

_SLICE = "_slice"
_UNSLICED = -1


def repartition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Partition rows into consecutive ranges of similar size. Spark chooses ``num_partitions`` if it is omitted."""
    # Use the input partition id as a tiebreaker, so that even identical rows can be split across ranges.
    tagged = df.withColumn("_origin", spark_partition_id())
    return tagged.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order_by, "_origin"
    ).drop("_origin")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Prepend a gap-free ``bigint`` row number column, shuffling the rows only once."""
    ordered = repartition_by_range(df, order_by).sortWithinPartitions(*order_by)
    numbered = materialize(
        ordered.withColumns(
            {_SLICE: spark_partition_id(), name: monotonically_increasing_id()}
        ),
        name,
    )
    # Numbers are consecutive within a slice, so each slice only needs an offset. There is
    # at most one slice per shuffle partition.
    slice_stats = sorted(
        numbered.groupBy(_SLICE).agg(F.min(name), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 1)
    for slice_id, min_id, row_count in slice_stats:
        offsets[slice_id] = first - min_id
        first += row_count
    return numbered.select(
        (col(name) + get(lit(offsets), _SLICE)).alias(name), *df.columns
    )


@dataclass(frozen=True)
class SlicedWindow:
    """A window over groups of any size. Call :meth:`slice` once, then any of the other methods.

    :param within: the non-null columns to partition by; empty for a global ordering.
    :param order_by: ascending sort columns. Rows of a group that tie on all of them must be exact duplicates.
    """

    within: Sequence[str]
    order_by: Sequence[str]

    def slice(self, df: DataFrame, keys_like: DataFrame | None = None) -> DataFrame:
        """Split skewed groups into slices. Without skew, the other methods cost the same as a standard window."""
        if not self.within:
            return self.slice_all(df)
        group_hash = xxhash64(*self.within)
        hot_keys = skew.find_hot_keys(
            df if keys_like is None else keys_like, group_hash
        )
        unsliced = df.withColumn(_SLICE, lit(_UNSLICED))
        if not hot_keys:
            return unsliced
        # Slices are hash-partitioned across tasks, which is only balanced with several slices per task.
        num_slices = min(
            hot_keys.parts, 4 * skew.get_shuffle_partitions(df.sparkSession)
        )
        return unsliced.filter(~hot_keys.include(group_hash)).unionByName(
            self.slice_all(df.filter(hot_keys.include(group_hash)), num_slices)
        )

    def slice_all(self, df: DataFrame, num_slices: int | None = None) -> DataFrame:
        """Split every group into slices. Intended for a small, fixed number of large groups."""
        partitioned = repartition_by_range(
            df, [*self.within, *self.order_by], num_slices
        )
        return materialize(
            partitioned.withColumn(_SLICE, spark_partition_id()), "slices"
        )

    def running_totals(self, df: DataFrame, values: Mapping[str, Column]) -> DataFrame:
        """Add a running total, including the current row, for each named non-null expression in ``values``."""
        with_offsets = self._carry(
            df,
            {f"_{name}": F.sum(value) for name, value in values.items()},
            lambda total, window: F.sum(total).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        running_window = self._inside_slice().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = [
            (F.sum(value).over(running_window) + coalesce(f"_{name}", lit(0))).alias(
                name
            )
            for name, value in values.items()
        ]
        return with_offsets.select(*df.columns, *totals)

    def previous(self, df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
        """Add a struct with ``columns`` of the previous row; null on a group's first row."""
        return self._neighbour(df, struct(*columns), name, lag, max_by)

    def following(self, df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
        """Add a struct with ``columns`` of the next row; null on a group's last row."""
        return self._neighbour(df, struct(*columns), name, lead, min_by)

    def _neighbour(
        self,
        df: DataFrame,
        value: Column,
        name: str,
        offset_fn: Callable,
        boundary_fn: Callable,
    ) -> DataFrame:
        with_boundaries = self._carry(
            df,
            {"_edge": boundary_fn(value, struct(*self.order_by))},
            lambda boundary_row, window: offset_fn(boundary_row).over(window),
        )
        neighbour = coalesce(offset_fn(value).over(self._inside_slice()), "_edge")
        return with_boundaries.select(*df.columns, neighbour.alias(name))

    def _inside_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.within, _SLICE).orderBy(*self.order_by)

    def _carry(
        self,
        df: DataFrame,
        aggregates: Mapping[str, Column],
        combine_fn: Callable[[str, WindowSpec], Column],
    ) -> DataFrame:
        """Aggregate each slice, apply ``combine_fn`` across each group's slices and join the results back."""
        keys = [*self.within, _SLICE]
        group_window = Window.partitionBy(*self.within).orderBy(_SLICE)
        slice_summaries = (
            df.filter(col(_SLICE) != _UNSLICED)
            .groupBy(*keys)
            .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
            .select(
                *keys,
                *(combine_fn(name, group_window).alias(name) for name in aggregates),
            )
        )
        # Safe to broadcast at any table size: at most four rows per shuffle partition plus one per skewed group.
        return df.join(broadcast(slice_summaries), keys, "left")


def add_quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add, for each non-null numeric measure, the exact score ``1 + floor(num_buckets * (rank - 1) / row count)``.

    Only the few thresholds at which a score changes are computed, so the rows themselves are neither
    sorted nor joined. ``df`` is read three times and should be materialized.
    """
    row_count = df.count()
    decimal_measures = [measure.cast("decimal(38,6)") for measure in measures.values()]
    values = df.select(posexplode(array(*decimal_measures)).alias("measure", "value"))
    window = SlicedWindow(["measure"], ["value"])
    value_counts = window.slice_all(
        values.groupBy("measure", "value").agg(count("*").alias("equal"))
    )
    thresholds = (
        window.running_totals(value_counts, {"up_to": col("equal")})
        .withColumn("score_above", expr(f"1 + {num_buckets} * up_to div {row_count}"))
        .filter(f"score_above > 1 + {num_buckets} * (up_to - equal) div {row_count}")
        .collect()
    )
    scores = {}
    for index, (name, decimal_measure) in enumerate(zip(measures, decimal_measures)):
        scores[name] = lit(1)
        for value, score in sorted(
            (row.value, row.score_above) for row in thresholds if row.measure == index
        ):
            scores[name] = when(decimal_measure > value, score).otherwise(scores[name])
    return df.withColumns(scores)
