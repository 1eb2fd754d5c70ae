"""Size checks and hot-key detection, used to decide whether a join or a window needs skew handling."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, desc, grouping, when

# Target size and minimum number of the logical partitions that skew is measured against.
PART_BYTES = 32 << 20
MIN_PARTS = 64
# Sample about a thousand rows per logical partition.
SAMPLE_BYTES_PER_PART = 32 << 10
MIN_SAMPLE_FRACTION = 1e-4


@dataclass(frozen=True)
class HotKeys:
    """The keys, possibly including null, that each account for more than ``1 / parts`` of a table's rows."""

    values: tuple = ()
    parts: int = 1

    def __bool__(self) -> bool:
        return bool(self.values)

    def include(self, key: Column) -> Column:
        is_hot = key.isin([value for value in self.values if value is not None])
        return when(key.isNull(), None in self.values).otherwise(is_hot)

    def without(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(
            tuple(value for value in self.values if value not in other.values),
            self.parts,
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_broadcast_threshold(df.sparkSession)


def ids_fit_broadcast(df: DataFrame) -> bool:
    """Return whether a stored table's ids fit the broadcast threshold at eight bytes each, ignoring compression."""
    return 8 * df.count() <= _get_broadcast_threshold(df.sparkSession)


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``. Unlike Spark's estimate, it is not inflated by joins."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def find_hot_keys(df: DataFrame, key: Column) -> HotKeys:
    """Find the values of ``key`` that would overload a task. There are fewer of them than logical partitions.

    They are estimated from a sample, which is safe because they only affect partitioning and
    never the result. A table small enough to broadcast cannot overload a task and is not sampled.
    """
    input_bytes = get_input_bytes(df)
    if input_bytes <= max(_get_broadcast_threshold(df.sparkSession), 0):
        return HotKeys()
    num_partitions = max(
        MIN_PARTS,
        min(input_bytes // PART_BYTES, get_shuffle_partitions(df.sparkSession)),
    )
    fraction = min(
        max(num_partitions * SAMPLE_BYTES_PER_PART / input_bytes, MIN_SAMPLE_FRACTION),
        1.0,
    )
    counts = (
        df.select(key.alias("key"))
        .sample(fraction, seed=0)
        .rollup("key")
        .agg(grouping("key").alias("is_total"), count("*").alias("rows"))
        .orderBy(desc("is_total"), desc("rows"))
        .take(num_partitions)
    )
    return HotKeys(
        tuple(
            row.key for row in counts[1:] if row.rows * num_partitions > counts[0].rows
        ),
        num_partitions,
    )
