"""Approximate distinct counts using HyperLogLog sketches, which merge across groups without rescanning rows."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    when,
    xxhash64,
)

# 2**14 buckets give a standard error of about 0.8% in at most 16 kB.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a sketch."""
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), SKETCH_BITS)


def distinct_estimate(column: str) -> Column:
    return hll_sketch_estimate(distinct_sketch(column))


def merged_estimate(sketch_col: str) -> Column:
    """Merge sketches and estimate the distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))
