"""Load the order tables, quarantining invalid rows instead of failing or accepting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, when

from tillhouse.operators.id_sets import find_missing_ids
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import project, union_all
from tillhouse.quality.constraints import ORPHAN, build_limit_rules
from tillhouse.schema import ERROR, ORDER_TABLES, RAW_TABLES, Field
from tillhouse.scratch import materialize
from tillhouse.session import map_concurrently
from tillhouse.sources.layer import Build, Draft, Layer
from tillhouse.sources.shop import Shop, Source, open_shop

PARENT_REJECTED = "parent_rejected"


def quarantine_table_name(table: str) -> str:
    return f"quarantine_{table}"


def load_and_quarantine_orders(shop: Shop, target: Layer) -> Build:
    """Write valid orders, addresses and lines to typed tables and invalid ones, unmodified, to quarantine tables.

    Rejecting an order cascades to its addresses and lines. All six tables are replaced together.
    """
    with target.rebuild() as pending_build:
        _quarantine_rows(
            shop,
            pending_build,
            "sales_order",
            _find_missing_parents(shop, "sales_order"),
        )
        rejected_orders = pending_build[quarantine_table_name("sales_order")].select(
            "entity_id", lit(PARENT_REJECTED)
        )

        def load_table(name: str) -> None:
            if name != "sales_order":
                _quarantine_rows(
                    shop,
                    pending_build,
                    name,
                    _find_missing_parents(shop, name).union(rejected_orders),
                )
            key = RAW_TABLES[name].key
            pending_build.write(
                name,
                shop.raw(name).join(
                    pending_build[quarantine_table_name(name)].select(key),
                    key,
                    "left_anti",
                ),
            )

        map_concurrently(shop.spark, load_table, ORDER_TABLES)
    return pending_build


def _get_foreign_key_field(name: str) -> Field:
    """Return a table's only enforced foreign key: the customer for orders, or the order for addresses and lines."""
    return next(
        field
        for field in RAW_TABLES[name].fields
        if field.parent and field.orphans == ERROR
    )


def _find_missing_parents(shop: Shop, name: str) -> DataFrame:
    field = _get_foreign_key_field(name)
    missing_ids = materialize(
        find_missing_ids(shop.live(name), field.name, shop.ids(field.parent)),
        "missing-ids",
    )
    return missing_ids.withColumn("parent_fault", lit(ORPHAN))


def _quarantine_rows(
    shop: Shop, pending_build: Draft, name: str, invalid_parents: DataFrame
) -> None:
    """Quarantine rows that violate a limit or have a missing or rejected parent, recording the first reason."""
    table = RAW_TABLES[name]
    foreign_key = _get_foreign_key_field(name)
    reasons = [when(rule.is_broken, rule.rule) for rule in build_limit_rules(table)]
    if foreign_key.required:
        reasons.append(when(isnull(foreign_key.name), ORPHAN))
    df = lookup(
        shop.live(name),
        invalid_parents,
        foreign_key.name,
        spread_by=table.key,
        unique=True,
    )
    df = df.select(*table.columns, coalesce(*reasons, "parent_fault").alias("reason"))
    pending_build.write(quarantine_table_name(name), df.filter("reason is not null"))


def load_orders_with_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the order tables to ``target`` with :func:`load_and_quarantine_orders` and list the rejected rows."""
    build = load_and_quarantine_orders(
        open_shop(spark, source), Layer(spark, target, "screened")
    )
    return union_all(
        project(
            build[quarantine_table_name(name)],
            table_name=lit(name),
            row_id=RAW_TABLES[name].key,
            reason="reason",
        )
        for name in ORDER_TABLES
    )
