"""Constraint validation jobs for the raw tables.

Parquet does not enforce constraints, so required columns, keys and value limits are checked by queries. The
``check_`` jobs list the violations in a source; extraction only counts them (see :class:`Violation`).
"""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.text import is_longer_than
from tillhouse.operators.id_sets import (
    count_duplicate_ids,
    find_missing_ids,
    find_orphan_rows,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import count_by, project, union_all
from tillhouse.schema import ERROR, RAW_TABLES, WARNING, Field, Table
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.shop import Shop, Source, open_shop

MISSING_VALUE = "missing_value"
TOO_LONG = "too_long"
OUT_OF_RANGE = "out_of_range"
REPEATED_KEY = "repeated_key"
ORPHAN = "orphan"


class Violation(NamedTuple):
    """The number of rows violating one rule in one column. A duplicate key's first row is not counted."""

    table: str
    column: str
    rule: str
    severity: str
    rows: int

    def __str__(self) -> str:
        return f"{self.table}.{self.column} {self.rule}: {self.rows} ({self.severity})"


class RowRule(NamedTuple):
    """A row-level constraint evaluated against the live source data."""

    column: str
    rule: str
    severity: str
    is_broken: Column


def build_not_null_rules(table: Table) -> list[RowRule]:
    required = [field for field in table.fields if field.required]
    return [
        RowRule(field.name, MISSING_VALUE, field.required, isnull(field.name))
        for field in required
    ]


def build_limit_rules(table: Table) -> list[RowRule]:
    """Return string length rules followed by numeric range rules. Nulls pass both."""
    length_rules = [
        RowRule(
            field.name, TOO_LONG, ERROR, is_longer_than(field.name, field.max_length)
        )
        for field in table.fields
        if field.max_length
    ]
    range_rules = [
        RowRule(
            field.name,
            OUT_OF_RANGE,
            ERROR,
            isnotnull(field.name) & field.stored().isNull(),
        )
        for field in table.fields
        if field.narrowed
    ]
    return length_rules + range_rules


def _union_primary_keys(shop: Shop, tables: Iterable[str]) -> DataFrame:
    return union_all(
        shop.live(name).selectExpr(
            f"'{name}' as table_name", f"bigint({RAW_TABLES[name].key}) as key_value"
        )
        for name in tables
    )


def find_key_violations(shop: Shop, tables: Collection[str]) -> list[Violation]:
    """Count duplicate primary keys in ``tables``, and orphaned foreign keys where the parent table is available."""
    keys = [
        (table, field)
        for table, field in get_foreign_keys(tables)
        if shop.has(field.parent)
    ]
    severities = {(table.name, field.name): field.orphans for table, field in keys}

    def count_duplicates() -> list[Violation]:
        counts = count_duplicate_ids(
            _union_primary_keys(shop, tables), "key_value", "table_name"
        ).filter("repeats > 0")
        return [
            Violation(name, RAW_TABLES[name].key, REPEATED_KEY, ERROR, count)
            for name, _, count in counts.collect()
        ]

    def count_orphans() -> list[Violation]:
        counts = (
            count_by(orphans(shop, keys), "table_name", "column_name").collect()
            if keys
            else []
        )
        return [
            Violation(name, column, ORPHAN, severities[name, column], count)
            for name, column, count in counts
        ]

    duplicate_violations, orphan_violations = run_concurrently(
        shop.spark, count_duplicates, count_orphans
    )
    return duplicate_violations + orphan_violations


def count_violating_rows(
    shop: Shop, name: str, violations: Collection[Violation]
) -> DataFrame:
    """Count a table's ``error_rows`` and ``warning_rows``. A row with several violations counts once per severity.

    Only the key constraints reported in ``violations`` are rechecked.
    """
    table, df = RAW_TABLES[name], shop.live(name)
    checks = [
        (rule.severity, rule.is_broken)
        for rule in build_not_null_rules(table) + build_limit_rules(table)
    ]
    parents = {field.name: field.parent for field in table.fields}
    for _, column, rule, severity, _ in (
        violation for violation in violations if violation.table == name
    ):
        if rule == REPEATED_KEY:
            invalid_ids = (
                count_by(shop.ids(name), column).filter("row_count > 1").select(column)
            )
        elif rule == ORPHAN:
            invalid_ids = find_missing_ids(
                shop.live(name), column, shop.ids(parents[column])
            )
        else:
            continue
        flagged_ids = materialize(invalid_ids, "bad-ids").withColumn(
            f"bad_{column}", lit(True)
        )
        df = lookup(
            df,
            flagged_ids,
            column,
            spread_by=table.key,
            unique=True,
            keys_like=shop.live(name),
        )
        checks.append((severity, col(f"bad_{column}")))

    def count_for_severity(severity: str) -> Column:
        has_violation = reduce(
            or_,
            (condition for level, condition in checks if level == severity),
            lit(False),
        )
        return count_if(has_violation).alias(f"{severity}_rows")

    return df.agg(count_for_severity(ERROR), count_for_severity(WARNING))


def get_foreign_keys(tables: Iterable[str] = RAW_TABLES) -> list[tuple[Table, Field]]:
    return [
        (RAW_TABLES[name], field)
        for name in tables
        for field in RAW_TABLES[name].fields
        if field.parent
    ]


def orphans(shop: Shop, keys: Sequence[tuple[Table, Field]]) -> DataFrame:
    """List non-null foreign keys missing from their parent table. Each parent is read once for all its children."""

    def select_foreign_key(table: Table, field: Field) -> DataFrame:
        return shop.live(table.name).selectExpr(
            f"'{table.name}' as table_name",
            f"'{field.name}' as column_name",
            f"{table.key} as row_id",
            f"{field.name} as missing_id",
        )

    def find_orphans(parent: str) -> DataFrame:
        children = union_all(
            select_foreign_key(table, field)
            for table, field in keys
            if field.parent == parent
        )
        return find_orphan_rows(
            children, "missing_id", shop.ids(parent), spread_by="row_id"
        )

    return union_all(
        map_concurrently(
            shop.spark, find_orphans, sorted({field.parent for _, field in keys})
        ).values()
    )


def check_not_null(spark: SparkSession, source: Source) -> DataFrame:
    """Return the null count of every required column, including zero counts, in one pass per table."""
    shop = open_shop(spark, source)

    def count_nulls(table: Table) -> DataFrame:
        column_stats = [
            struct(
                lit(table.name).alias("table_name"),
                lit(rule.column).alias("column_name"),
                F.count("*").alias("row_count"),
                count_if(rule.is_broken).alias("null_count"),
                lit(rule.severity).alias("severity"),
            )
            for rule in build_not_null_rules(table)
        ]
        return shop.live(table.name).agg(array(*column_stats).alias("columns"))

    return union_all(map(count_nulls, RAW_TABLES.values())).select(inline("columns"))


def check_primary_key(spark: SparkSession, source: Source) -> DataFrame:
    """List null or duplicate primary keys with their row counts."""
    keys = _union_primary_keys(open_shop(spark, source), RAW_TABLES)
    # A cheap bitmap check finds the tables with violations, so only those need a full shuffle of their keys.
    violations = (
        count_duplicate_ids(keys, "key_value", "table_name")
        .filter("null_ids + repeats > 0")
        .collect()
    )
    keys_to_check = keys.filter(
        col("table_name").isin([violation.table_name for violation in violations])
    )
    return count_by(keys_to_check, "table_name", "key_value").filter(
        "key_value is null or row_count > 1"
    )


def check_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """List rows whose enforced foreign key references a missing row."""
    enforced_keys = [
        (table, field) for table, field in get_foreign_keys() if field.orphans == ERROR
    ]
    return orphans(open_shop(spark, source), enforced_keys)


def check_logical_foreign_key(spark: SparkSession, source: Source) -> DataFrame:
    """List order lines whose product has been deleted. These are valid historical records, not errors."""
    shop = open_shop(spark, source)
    lines = shop.live("sales_order_item").select(
        "item_id", "order_id", "product_id", "sku", "name"
    )
    return find_orphan_rows(
        lines, "product_id", shop.ids("catalog_product_entity"), spread_by="item_id"
    )


def check_column_domain(spark: SparkSession, source: Source) -> DataFrame:
    """List source values that exceed the length or numeric range of their raw column."""
    shop = open_shop(spark, source)

    def find_violations(table: Table, rules: list[RowRule]) -> DataFrame:
        violations = [
            when(rule.is_broken, lit([rule.column, rule.rule])) for rule in rules
        ]
        invalid_rows = shop.live(table.name).filter(coalesce(*violations).isNotNull())
        return project(
            invalid_rows.withColumn("finding", explode(array(*violations))).filter(
                "finding is not null"
            ),
            table_name=lit(table.name),
            column_name=col("finding")[0],
            row_id=table.key,
            violation=col("finding")[1],
        )

    return union_all(
        find_violations(table, rules)
        for table in RAW_TABLES.values()
        if (rules := build_limit_rules(table))
    )
