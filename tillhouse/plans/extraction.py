"""The raw layer: typed, validated copies of the source tables, with all rows retained and PII excluded."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace
from itertools import chain
from typing import Literal, get_args

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_compact, count_if, explode_outer, lit

from tillhouse.operators.tables import literal_table, union_all, count_table_rows
from tillhouse.quality import constraints
from tillhouse.quality.constraints import Violation
from tillhouse.schema import ERROR, RAW_TABLES, VALUE_TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources.jdbc import Database, DatabaseShop
from tillhouse.sources.layer import Build, Draft, Layer
from tillhouse.sources.shop import (
    Export,
    Shop,
    ShopTables,
    Source,
    open_export,
    open_shop,
    value_column,
)

log = logging.getLogger(__name__)

OnViolation = Literal["fail", "warn", "skip"]


class ConstraintError(Exception):
    """Raised when the source violates constraints. The raw layer is left unchanged."""

    def __init__(self, violations: Sequence[Violation]):
        super().__init__(
            "\n".join(["The source breaks constraints:", *map(str, violations)])
        )
        self.violations = violations


def raw_layer(spark: SparkSession, location: str | None, prefix: str = "") -> Layer:
    return Layer(spark, location, "raw", prefix)


def extract(
    shop: Shop,
    layer: Layer,
    on_violation: OnViolation = "fail",
    tables: Collection[str] | None = None,
    run_id: str | None = None,
) -> Build:
    """Reload all raw tables, or only those in ``tables``, from the source.

    The source is read once. Row-level violations are counted during the copy, and key constraints are checked
    on the copies before they are committed. Foreign keys to a table that is not being copied are checked
    against the source, if it has that table. Violations are logged and persisted; see :func:`violations`. A
    missing table or column fails the load in every mode.

    :param on_violation: ``fail`` raises :class:`ConstraintError` on an error and replaces nothing,
        ``warn`` keeps the invalid rows, and ``skip`` disables validation.
    """
    if on_violation not in get_args(OnViolation):
        raise ValueError(
            f"on_violation must be one of {get_args(OnViolation)}, not {on_violation!r}."
        )
    table_names = list(RAW_TABLES if tables is None else tables)
    with layer.rebuild() if tables is None else layer.amend() as build:
        new_violations = (
            _copy(shop, build, table_names)
            if on_violation == "skip"
            else _copy_and_validate(shop, build, table_names)
        )
        for violation in new_violations:
            log.warning("%s", violation)
        errors = [
            violation for violation in new_violations if violation.severity == ERROR
        ]
        if errors and on_violation == "fail":
            raise ConstraintError(errors)
        retained_violations = [
            violation
            for violation in violations(build)
            if violation.table not in table_names
        ]
        validated_tables = (
            get_validated_tables(build) - set(table_names)
            if on_violation == "skip"
            else get_validated_tables(build) | set(table_names)
        )
        build.notes.update(
            run_id=run_id,
            violations=retained_violations + new_violations,
            checked=sorted(validated_tables),
        )
    return build


def violations(raw_build: Build) -> list[Violation]:
    """Return the constraint violations recorded when a raw build's tables were extracted."""
    return [Violation(*entry) for entry in raw_build.notes.get("violations", [])]


def get_validated_tables(raw_build: Build) -> set[str]:
    """Return the names of the validated tables. Other tables may have violations that were never recorded."""
    return set(raw_build.notes.get("checked", []))


def _copy(shop: Shop, build: Draft, table_names: Sequence[str]) -> list[Violation]:
    map_concurrently(
        shop.spark, lambda name: build.write(name, shop.raw(name)), table_names
    )
    return []


def _copy_and_validate(
    shop: Shop, build: Draft, table_names: Sequence[str]
) -> list[Violation]:
    row_violations = map_concurrently(
        shop.spark,
        lambda name: _copy_and_count_violations(shop, build, name),
        table_names,
    )
    parent_names = {
        field.parent for _, field in constraints.get_foreign_keys(table_names)
    } - set(table_names)
    tables = {name: build[name] for name in table_names} | {
        name: shop.live(name) for name in parent_names if shop.has(name)
    }
    key_violations = constraints.find_key_violations(
        ShopTables(shop.spark, tables), table_names
    )
    return sorted(chain(key_violations, *row_violations.values()))


def _copy_and_count_violations(
    shop: Shop, build: Draft, table_name: str
) -> list[Violation]:
    table = RAW_TABLES[table_name]
    observation = Observation()
    rules = constraints.build_not_null_rules(table) + constraints.build_limit_rules(
        table
    )
    metrics = [
        count_if(rule.is_broken).alias(f"{rule.column} {rule.rule}") for rule in rules
    ]
    build.write(
        table_name, table.conform(shop.live(table_name).observe(observation, *metrics))
    )
    counts = observation.get
    return [
        Violation(table_name, rule.column, rule.rule, rule.severity, row_count)
        for rule in rules
        if (row_count := counts[f"{rule.column} {rule.rule}"])
    ]


def run_extraction(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    prefix: str = "",
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Rebuild and validate the 18 raw tables at ``target``, and return their row counts."""
    return count_table_rows(
        extract(
            open_shop(spark, source), raw_layer(spark, target, prefix), on_violation
        )
    )


def extraction_violations(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Rebuild the raw tables in warn mode, and return the number of rows violating each constraint."""
    recorded_violations = violations(
        extract(open_shop(spark, source), raw_layer(spark, target), "warn")
    )
    schema = "table_name string, column_name string, rule string, severity string, row_count bigint"
    return literal_table(spark, recorded_violations, schema)


def copy_orders_from_database(
    spark: SparkSession,
    database: Database,
    table: str = "sales_order",
    connections: int | None = None,
    target: str | None = None,
) -> DataFrame:
    """Reload the raw orders from a source database table, using ``connections`` parallel JDBC connections."""
    database = replace(database, connections=connections or database.connections)
    return extract_sales_order(
        spark, DatabaseShop(spark, database, {"sales_order": table}), target
    )


def _reload(
    spark: SparkSession,
    source: Source,
    target: str | None,
    on_violation: OnViolation,
    *table_names: str,
) -> Build:
    return extract(
        open_shop(spark, source), raw_layer(spark, target), on_violation, table_names
    )


def reload_table(
    spark: SparkSession,
    source: Source,
    target: str | None,
    table_name: str,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload, validate and return one raw table. Other tables and their recorded violations are unchanged."""
    return _reload(spark, source, target, on_violation, table_name)[table_name]


def load_tables_with_constraints(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load each raw table separately in fail mode, and report whether it passed and its invalid row counts.

    Rejected tables are reloaded in warn mode, so all rows are ultimately written.
    """
    shop = open_shop(spark, source)
    layer = raw_layer(spark, target)
    rejected_tables = []
    for name in RAW_TABLES:
        try:
            extract(shop, layer, "fail", [name])
        except ConstraintError:
            rejected_tables.append(name)
    for name in rejected_tables:
        extract(shop, layer, "warn", [name])
    raw_build = layer.current()

    def summarize_load(name: str) -> tuple:
        violation_counts = constraints.count_violating_rows(
            shop, name, violations(raw_build)
        ).first()
        return (
            name,
            name not in rejected_tables,
            *violation_counts,
            raw_build[name].count(),
        )

    schema = "table_name string, accepted boolean, error_rows bigint, warning_rows bigint, row_count bigint"
    return literal_table(
        spark, map_concurrently(spark, summarize_load, RAW_TABLES).values(), schema
    )


def extract_customer_entity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the customers: id, group and timestamps only."""
    return reload_table(spark, source, target, "customer_entity", on_violation)


def extract_customer_group(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the customer group codes."""
    return reload_table(spark, source, target, "customer_group", on_violation)


def extract_customer_address_entity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the saved customer addresses, excluding the street."""
    return reload_table(spark, source, target, "customer_address_entity", on_violation)


def extract_subaccount(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the links from subaccounts to their master accounts."""
    return reload_table(spark, source, target, "customer_subaccount", on_violation)


def extract_sales_order(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the order headers, with quantities rounded to whole numbers and amounts to cents."""
    return reload_table(spark, source, target, "sales_order", on_violation)


def extract_sales_order_address(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the order billing and shipping addresses, excluding the street."""
    return reload_table(spark, source, target, "sales_order_address", on_violation)


def extract_sales_order_item(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the order items, including those for deleted products."""
    return reload_table(spark, source, target, "sales_order_item", on_violation)


def extract_product_entity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the product SKUs and types."""
    return reload_table(spark, source, target, "catalog_product_entity", on_violation)


def extract_product_varchar(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the product varchar attribute values with their store ids."""
    return reload_table(
        spark, source, target, "catalog_product_entity_varchar", on_violation
    )


def extract_product_decimal(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the product prices, costs and weights, rounded to two decimal places."""
    return reload_table(
        spark, source, target, "catalog_product_entity_decimal", on_violation
    )


def extract_product_int(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the product integer attribute values, which are mostly dropdown option ids."""
    return reload_table(
        spark, source, target, "catalog_product_entity_int", on_violation
    )


def extract_product_super_link(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the links from variants to their configurable products."""
    return reload_table(
        spark, source, target, "catalog_product_super_link", on_violation
    )


def extract_category_entity(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the category tree."""
    return reload_table(spark, source, target, "catalog_category_entity", on_violation)


def extract_category_varchar(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the category varchar attribute values, including category names."""
    return reload_table(
        spark, source, target, "catalog_category_entity_varchar", on_violation
    )


def extract_category_product(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the product-category links."""
    return reload_table(spark, source, target, "catalog_category_product", on_violation)


def extract_eav_attribute(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the attribute definitions."""
    return reload_table(spark, source, target, "eav_attribute", on_violation)


def extract_eav_attribute_option(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the dropdown attribute options."""
    return reload_table(spark, source, target, "eav_attribute_option", on_violation)


def extract_eav_attribute_option_value(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the option labels for all stores."""
    return reload_table(
        spark, source, target, "eav_attribute_option_value", on_violation
    )


def extract_attribute_values(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload the four EAV value tables together and return their union, with one column per value type."""
    raw_build = _reload(spark, source, target, on_violation, *VALUE_TABLES)
    value_types = {
        value_column(name): RAW_TABLES[name].fields[-1].type for name in VALUE_TABLES
    }

    def align_schema(name: str) -> DataFrame:
        df = raw_build[name].withColumnRenamed("value", value_column(name))
        null_columns = {
            column: lit(None).cast(data_type)
            for column, data_type in {"store_id": "bigint", **value_types}.items()
            if column not in df.columns
        }
        return df.withColumns({"table_name": lit(name), **null_columns})

    attribute_values = union_all(map(align_schema, VALUE_TABLES))
    return attribute_values.select(
        "table_name", "value_id", "attribute_id", "store_id", "entity_id", *value_types
    )


def extract_attribute_options(
    spark: SparkSession,
    source: Export,
    target: str | None = None,
    on_violation: OnViolation = "warn",
) -> DataFrame:
    """Reload attributes, options and labels together, and return each label with its option and attribute.

    The result is flattened from the nested export, because option ids may be null or duplicated and so cannot
    be used as join keys across the three raw tables.
    """
    export = open_export(spark, source)
    _reload(
        spark,
        export,
        target,
        on_violation,
        "eav_attribute",
        "eav_attribute_option",
        "eav_attribute_option_value",
    )
    return (
        export.read("eav_attribute")
        .withColumn("option", explode_outer(array_compact("options")))
        .withColumn("label", explode_outer(array_compact("option.labels")))
        .select(
            *RAW_TABLES["eav_attribute"].columns,
            "option.option_id",
            "option.sort_order",
            "label.*",
        )
    )
