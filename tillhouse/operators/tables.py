"""Projection, union and count helpers shared across jobs."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    sequence,
    struct,
)

from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_row_numbers

MAX_LITERAL_ROWS = 500


def project(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Select, reorder and rename columns in one step: ``project(rows, new_name="old_name")``."""
    renamed = (
        value.alias(name) if isinstance(value, Column) else value
        for name, value in columns.items()
    )
    return rows.select(*renamed).toDF(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name, keeping duplicates."""
    dfs = list(dfs)
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def _literal_rows(rows: Iterable[Sequence], row_type: str) -> Column:
    return array(*(struct(*map(lit, row)) for row in rows)).cast(f"array<{row_type}>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from a few summary rows on the driver, without needing a Python worker."""
    return spark.tvf.inline(_literal_rows(rows, f"struct<{schema}>"))


def count_by(
    rows: DataFrame, *columns: Column | str, name: str = "row_count"
) -> DataFrame:
    """Count the rows per group. With no columns, return exactly one row, even for an empty input."""
    return rows.groupBy(*columns).agg(count("*").alias(name))


def count_table_rows(
    tables: Mapping[str, DataFrame],
    measures: Callable[[DataFrame], Sequence[Column]] = lambda table: (),
) -> DataFrame:
    """Return one row per table with ``table_name``, ``row_count`` and any additional aggregates."""
    return union_all(
        table.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            *measures(table),
        )
        for name, table in tables.items()
    )


def id_sum(table: DataFrame) -> list[Column]:
    """Return a :func:`count_table_rows` measure: the exact sum of the first column, for reconciling table copies."""
    total = F.sum(col(table.columns[0]).cast("decimal(28,0)"))
    return [coalesce(total, lit(0)).cast("decimal(38,0)").alias("id_sum")]


def get_latest_by_key(rows: DataFrame, key: str, version_column: str) -> DataFrame:
    """Return the row with the greatest ``version_column`` for each key.

    Unlike a ranking window this aggregates before the shuffle, so a key may have any number of rows.
    """
    value_columns = [column for column in rows.columns if column != key]
    latest = rows.groupBy(key).agg(
        max_by(struct(*value_columns), version_column).alias("_latest")
    )
    return latest.select(key, "_latest.*").select(*rows.columns)


def cross_join_distinct(
    rows: DataFrame, values: DataFrame, max_literal_rows: int = MAX_LITERAL_ROWS
) -> DataFrame:
    """Cross join ``rows`` with the distinct rows of ``values``, for results that need every combination.

    A short list, such as a shop's stores, is inlined as a literal. A longer one is joined by row number.
    """
    collected = values.distinct().take(max_literal_rows + 1)
    if len(collected) <= max_literal_rows:
        return rows.select(
            "*", inline(_literal_rows(collected, values.schema.simpleString()))
        )
    numbered = add_row_numbers(values.distinct(), values.columns, "_choice")
    replicated = rows.withColumn(
        "_choice", explode(sequence(lit(1), lit(numbered.count())))
    )
    joined = lookup(
        replicated, numbered, "_choice", "inner", spread_by=rows.columns[0], unique=True
    )
    return joined.select(*rows.columns, *values.columns)
