"""Diff the fact tables of two stored star schema builds to show what a refresh changed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    concat_ws,
    expr,
    lit,
    posexplode,
    when,
)

from tillhouse.operators.joins import fetch_rows_by_keys
from tillhouse.operators.keys import replace_id_with_surrogate_key
from tillhouse.operators.skew import find_hot_keys
from tillhouse.operators.tables import project, union_all
from tillhouse.plans.star import DIMENSIONS, star_layer
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently
from tillhouse.sources.layer import Build

_DIMENSION_BY_FACT = {
    "fact_orders": "dim_customers",
    "fact_order_items": "dim_products",
}


def compare_builds(
    spark: SparkSession, earlier_location: str, later_location: str, prefix: str = ""
) -> DataFrame:
    """List the orders and lines added, removed or changed between two builds, with the changed columns.

    Duplicate rows are counted. Surrogate keys are not stable across builds, so natural keys are compared instead.
    """
    earlier, later = (
        star_layer(spark, location, prefix).current()
        for location in (earlier_location, later_location)
    )
    return union_all(
        map_concurrently(
            spark,
            lambda fact: _diff_fact_table(earlier, later, fact),
            _DIMENSION_BY_FACT,
        ).values()
    )


def _with_source_ids(build: Build, fact: str) -> DataFrame:
    df = build[fact]
    dim_name = _DIMENSION_BY_FACT[fact]
    key = DIMENSIONS[dim_name].key
    natural_id = DIMENSIONS[dim_name].natural_id
    return replace_id_with_surrogate_key(
        df, build[dim_name], key, natural_id, spread_by=df.columns[0]
    ).toDF(*df.columns)


def _find_change_candidates(earlier: Build, later: Build, fact: str) -> DataFrame:
    """Return the distinct rows of ids that may have changed, with ``before`` and ``after`` row counts.

    Rows are partitioned by id so one task can drop an unchanged id. Rows with hot keys are salted and always kept.
    """
    source_id, *_ = columns = later[fact].columns
    before = _with_source_ids(earlier, fact).selectExpr("*", "false as is_later")
    combined = before.union(_with_source_ids(later, fact).selectExpr("*", "true"))
    was_hot, is_hot = (
        find_hot_keys(build[fact], col(source_id)).include(col(source_id))
        for build in (earlier, later)
    )
    salted = combined.withColumn(
        "part", when(was_hot | is_hot, F.hash(*columns))
    ).repartition(source_id, "part")
    versions = salted.groupBy(*columns, "part").agg(
        expr("count_if(not is_later) as before"), expr("count_if(is_later) as after")
    )
    differs = bool_or(col("before") != col("after")).over(
        Window.partitionBy(source_id, "part")
    )
    return (
        versions.withColumn("differs", differs)
        .filter("differs or part is not null")
        .drop("differs", "part")
    )


def _diff_fact_table(earlier: Build, later: Build, fact: str) -> DataFrame:
    source_id, *value_cols = columns = later[fact].columns
    totals = [F.sum(side).alias(side) for side in ("before", "after")]
    versions = materialize(_find_change_candidates(earlier, later, fact), "versions")
    changed_ids = materialize(
        versions.filter("before != after").select(source_id).distinct(), "differing"
    )

    # Unpivot each changed row. The id column is included, so its entries provide the row counts.
    values = posexplode(array(*(col(name).cast("string") for name in columns))).alias(
        "place", "value"
    )
    unpivoted = fetch_rows_by_keys(versions, source_id, changed_ids).select(
        source_id, values, "before", "after"
    )
    per_id = (
        unpivoted.groupBy(source_id, "place", "value").agg(*totals).groupBy(source_id)
    )
    per_id = per_id.agg(
        expr("sum(if(place = 0, before, 0)) as rows_before"),
        expr("sum(if(place = 0, after, 0)) as rows_after"),
        expr("collect_set(if(before = 0 or after = 0, place, null)) as places"),
    )
    changed_cols = [
        when(array_contains("places", position), name)
        for position, name in enumerate(value_cols, 1)
    ]
    change_type = expr(
        "case when rows_before = 0 then 'added' when rows_after = 0 then 'removed' else 'changed' end"
    )
    return project(
        per_id,
        table_name=lit(fact),
        source_id=source_id,
        change_type=change_type,
        rows_before="rows_before",
        rows_after="rows_after",
        changed_columns=when(change_type == "changed", concat_ws(",", *changed_cols)),
    )
