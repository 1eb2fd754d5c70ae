"""Unique row keys for joining computed results back to their source rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct
from pyspark.sql.types import IntegralType

from tillhouse.operators.tables import project
from tillhouse.scratch import materialize


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in the name are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


@dataclass(frozen=True)
class KeyedRows:
    """A DataFrame with an added ``key`` column: a unique, non-null ``bigint`` that is stable across retries."""

    rows: DataFrame
    key: str

    @classmethod
    def of(cls, df: DataFrame, id_column: str) -> "KeyedRows":
        """Use the ids as the key if they are unique, non-null integers. Otherwise materialize with a surrogate key."""
        key = unique_column_name(df, "_row")
        if isinstance(df.schema[id_column].dataType, IntegralType):
            id_counts = project(df, id=quoted_col(id_column)).groupBy("id").count()
            if not id_counts.filter("id is null or count > 1").count():
                return cls(df.withColumn(key, quoted_col(id_column).cast("long")), key)
        return cls(
            materialize(df.withColumn(key, monotonically_increasing_id()), "keyed"), key
        )

    def select(self, **columns: str) -> DataFrame:
        """Select the key as ``row``, and the given columns aliased to their keyword names."""
        return project(
            self.rows,
            row=self.key,
            **{alias: quoted_col(source) for alias, source in columns.items()},
        )

    def with_results(self, results: DataFrame) -> tuple[DataFrame, str]:
        """Left join ``results`` as a struct column, and return the joined DataFrame and that column's name."""
        result_col = unique_column_name(self.rows, "_result")
        struct_df = results.select(
            col("row").alias(self.key),
            struct(*results.drop("row").columns).alias(result_col),
        )
        return self.rows.join(struct_df, self.key, "left").drop(self.key), result_col

    def with_columns(self, results: DataFrame) -> DataFrame:
        """Left join the columns of ``results``, replacing any existing columns with the same name."""
        joined, result_col = self.with_results(results)
        return joined.withColumns(
            {column: col(result_col)[column] for column in results.drop("row").columns}
        ).drop(result_col)
