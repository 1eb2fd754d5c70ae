"""Bitmap sets of integer ids: each block of 64 consecutive ids is packed into one 64-bit word."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, isnotnull, shiftright


def build_bitmaps(df: DataFrame, column: str, *group_by: str) -> DataFrame:
    """Return the id bitmap (``bits``) and row count (``rows``) for each group and block of 64 ids."""
    bits = expr(f"bit_or(shiftleft(1L, int({column} & 63)))")
    blocks = df.groupBy(*group_by, shiftright(column, 6).alias("block"))
    return blocks.agg(bits.alias("bits"), count("*").alias("rows"))


def find_missing_ids(df: DataFrame, column: str, known_ids: DataFrame) -> DataFrame:
    """Return the distinct non-null values of ``column`` missing from the single-column DataFrame ``known_ids``."""
    input_bitmaps = build_bitmaps(df.filter(isnotnull(column)), column)
    known_bitmaps = build_bitmaps(known_ids.toDF(column), column).select(
        "block", col("bits").alias("present")
    )
    return (
        input_bitmaps.join(known_bitmaps, "block", "left")
        .selectExpr("block", "bits & ~coalesce(present, 0) as absent")
        .filter("absent != 0")
        .selectExpr("block", "absent", "explode(sequence(0, 63)) as place")
        .filter("bit_get(absent, place) = 1")
        .selectExpr(f"shiftleft(block, 6) + place as {column}")
    )
