"""Exact checks on sets of integer ids that shuffle bitmaps instead of rows.

Each block of 64 consecutive ids is packed into one word. A shop's ids are mostly consecutive, so
a table's ids compress well before the shuffle, and a hot id takes a single bit. The full rows
are only joined with the resulting ids, which are usually few enough to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, expr, isnotnull, lit

from tillhouse.operators import skew
from tillhouse.operators.bitmaps import build_bitmaps, find_missing_ids
from tillhouse.operators.joins import lookup
from tillhouse.scratch import materialize


def find_orphan_rows(
    df: DataFrame, column: str, parent_ids: DataFrame, *, spread_by: str
) -> DataFrame:
    """Return the rows whose ``column`` is non-null and missing from the single-column DataFrame ``parent_ids``."""
    if skew.fits_broadcast(parent_ids):
        orphans = df.filter(isnotnull(column)).join(
            parent_ids.toDF(column), column, "left_anti"
        )
    else:
        missing_ids = materialize(
            find_missing_ids(df, column, parent_ids), "missing-ids"
        )
        orphans = lookup(
            df, missing_ids, column, "left_semi", spread_by=spread_by, unique=True
        )
    return orphans.select(*df.columns)


def count_distinct_ids(
    df: DataFrame, column: str, *group_by: str, name: str
) -> DataFrame:
    """Return the exact number of distinct non-null ids per group."""
    blocks = build_bitmaps(df, column, *group_by).groupBy(*group_by)
    return blocks.agg(coalesce(F.sum(bit_count("bits")), lit(0)).alias(name))


def count_duplicate_ids(df: DataFrame, column: str, *group_by: str) -> DataFrame:
    """Count ``null_ids`` and ``repeats`` (rows beyond the first for each id) per group."""
    return (
        build_bitmaps(df, column, *group_by)
        .groupBy(*group_by)
        .agg(
            expr("sum(if(block is null, rows, 0)) as null_ids"),
            expr("sum(if(block is null, 0, rows - bit_count(bits))) as repeats"),
        )
    )
