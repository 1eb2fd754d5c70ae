"""A customer dimension with stable surrogate keys, for consumers that retain keys across refreshes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, when

from tillhouse.incremental.upsert import replace_rows
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.tables import project
from tillhouse.plans.staging import with_account_type
from tillhouse.scratch import materialize
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import Source, open_shop

TABLE = "dim_customers"
COLUMNS = ("customer_key", "source_customer_id", "account_type", "parent_customer_key")
INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def stable_layer(spark: SparkSession, location: str | None, prefix: str = "") -> Layer:
    return Layer(spark, location, "stable", prefix)


def merge_customers(
    target: Layer, customers_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Upsert raw customers into the stored dimension, and return it with each row's ``merge_action``.

    The grain is one row per customer. If a customer has several masters, the lowest ID is the parent.
    New customers get surrogate keys above the current maximum. Customers deleted from the source are
    retained, so that historical facts still resolve and keys are never reused.
    """
    ids_df = project(customers_df, source_customer_id="entity_id")
    with target.amend() as pending_build:
        if TABLE not in pending_build:
            initial_df = _build_dimension_rows(
                add_row_numbers(ids_df, ids_df.columns, "customer_key"), links_df
            )
            return pending_build.write(TABLE, initial_df).withColumn(
                "merge_action", lit(INSERTED)
            )

        existing_df = pending_build[TABLE]
        max_key = existing_df.agg(F.max("customer_key")).first()[0] or 0
        new_ids_df = ids_df.join(existing_df, "source_customer_id", "left_anti")
        new_keys_df = add_row_numbers(
            new_ids_df, ids_df.columns, "customer_key", first=max_key + 1
        )
        existing_keys_df = existing_df.join(
            ids_df, "source_customer_id", "left_semi"
        ).select(*new_keys_df.columns)
        changed_df = materialize(
            _build_dimension_rows(
                existing_keys_df.unionByName(new_keys_df), links_df
            ).subtract(existing_df),
            "customers",
        )
        merged_df = replace_rows(
            pending_build,
            TABLE,
            "customer_key",
            changed_df.select("customer_key"),
            changed_df,
        )

    merge_action = when(col("customer_key") > max_key, INSERTED).otherwise(UPDATED)
    actions_df = changed_df.select("customer_key", merge_action.alias("merge_action"))
    return merged_df.join(actions_df, "customer_key", "left").fillna(
        {"merge_action": UNCHANGED}
    )


def merge_stable_customers(
    spark: SparkSession, source: Source, target: str, prefix: str = ""
) -> DataFrame:
    """Upsert a shop's current customers into the dimension at ``target``, creating it on the first run."""
    shop = open_shop(spark, source)
    layer = stable_layer(spark, target, prefix)
    return merge_customers(
        layer, shop.raw("customer_entity"), shop.raw("customer_subaccount")
    )


def _build_dimension_rows(keys: DataFrame, links_df: DataFrame) -> DataFrame:
    """Build dimension rows for the customers in ``keys``, which maps customer IDs to surrogate keys."""
    masters_df = project(
        keys, parent_customer_id="source_customer_id", master_key="customer_key"
    )
    parents_df = (
        lookup(
            links_df,
            masters_df,
            "parent_customer_id",
            "inner",
            spread_by="entity_id",
            unique=True,
        )
        .groupBy(col("customer_id").alias("entity_id"))
        .agg(min_by("master_key", "parent_customer_id").alias("parent_customer_key"))
    )
    classified_df = with_account_type(
        keys.withColumnRenamed("source_customer_id", "entity_id"), links_df
    )
    enriched_df = classified_df.join(parents_df, "entity_id", "left")
    return enriched_df.withColumnRenamed("entity_id", "source_customer_id").select(
        *COLUMNS
    )
