"""Schemas for the 18 raw tables: columns, types and constraints.

The schemas also serve as the privacy allow-list. A source column that is not declared here, such as a
person's name, e-mail address, birth date, street or order note, is never read.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.numbers import MONEY, round_and_cast

# Errors abort a load in fail mode; warnings are only reported.
ERROR = "error"
WARNING = "warning"


@dataclass(frozen=True)
class Field:
    """A raw column definition. ``required`` and ``orphans`` are its not-null and foreign key severities."""

    name: str
    type: str
    narrowed: bool = False
    max_length: int | None = None
    required: str | None = None
    parent: str | None = None
    orphans: str = ERROR

    def stored(self) -> Column:
        """Cast the source column to its declared type, rounding first if the field is ``narrowed``."""
        column = col(self.name)
        return (
            round_and_cast(column, self.type)
            if self.narrowed
            else column.cast(self.type)
        ).alias(self.name)


@dataclass(frozen=True)
class Table:
    """A raw table schema. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def conform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select ``passthrough_columns`` unchanged, followed by the schema's columns cast to their declared types."""
        source_types = dict(df.dtypes)
        if not passthrough_columns and df.dtypes == [
            (field.name, field.type) for field in self.fields
        ]:
            return df
        columns = [
            field.name if source_types[field.name] == field.type else field.stored()
            for field in self.fields
        ]
        return df.select(*passthrough_columns, *columns)


def _table(name: str, primary_key: str, *fields: Field) -> Table:
    return Table(name, (_id(primary_key, ERROR), *fields))


def _id(
    name: str,
    required: str | None = None,
    parent: str | None = None,
    orphans: str = ERROR,
) -> Field:
    return Field(name, "bigint", required=required, parent=parent, orphans=orphans)


def _text(name: str, max_length: int = 255, required: str | None = None) -> Field:
    return Field(name, "string", max_length=max_length, required=required)


def _money(name: str) -> Field:
    return Field(name, MONEY, narrowed=True)


def _integer(name: str) -> Field:
    return Field(name, "int", narrowed=True)


_TIMESTAMP_FIELDS = (
    Field("created_at", "timestamp_ntz"),
    Field("updated_at", "timestamp_ntz"),
)
_ATTRIBUTE_FK = _id("attribute_id", ERROR, "eav_attribute")
_PRODUCT_FK = _id("entity_id", ERROR, "catalog_product_entity")

# The shop's column names, length limits and keys, grouped by subject area.
_CUSTOMER_TABLES = (
    _table("customer_entity", "entity_id", _id("group_id", ERROR), *_TIMESTAMP_FIELDS),
    _table(
        "customer_group", "customer_group_id", _text("customer_group_code", 32, ERROR)
    ),
    _table(
        "customer_address_entity",
        "entity_id",
        _id("parent_id", ERROR, "customer_entity"),
        _text("region"),
        _text("city"),
        _text("postcode", 10),
        *_TIMESTAMP_FIELDS,
    ),
    _table(
        "customer_subaccount",
        "entity_id",
        _id("customer_id", ERROR, "customer_entity"),
        _id("parent_customer_id", ERROR, "customer_entity"),
    ),
)

# Three violations occur in normal operation and are only warnings: an order with nothing to ship, a
# checkout address that was never saved, and an order line whose product has been deleted.
_ORDER_TABLES = (
    _table(
        "sales_order",
        "entity_id",
        _id("customer_id", parent="customer_entity"),
        _id("customer_group_id"),
        _text("status", 32),
        _integer("total_qty_ordered"),
        _money("subtotal"),
        _money("shipping_amount"),
        _money("shipping_tax_amount"),
        _money("discount_amount"),
        _text("coupon_code"),
        _text("grand_total"),
        _id("shipping_address_id", WARNING),
        *_TIMESTAMP_FIELDS,
    ),
    _table(
        "sales_order_address",
        "entity_id",
        _id("parent_id", ERROR, "sales_order"),
        _id("customer_address_id", WARNING),
        _text("region"),
        _id("region_id"),
        _text("city"),
        _text("postcode", 20),
        _text("country_id", 10),
        _text("address_type", 50),
    ),
    _table(
        "sales_order_item",
        "item_id",
        _id("order_id", ERROR, "sales_order"),
        _id("parent_item_id"),
        _id("quote_item_id"),
        _id("product_id", parent="catalog_product_entity", orphans=WARNING),
        _text("product_type", 50),
        _text("sku"),
        _text("name"),
        _integer("qty_ordered"),
        _money("base_cost"),
        _text("supplier"),
    ),
)

_ATTRIBUTE_TABLES = (
    _table(
        "eav_attribute",
        "attribute_id",
        _id("entity_type_id", ERROR),
        _text("attribute_code"),
        _text("frontend_label"),
    ),
    _table(
        "eav_attribute_option", "option_id", _ATTRIBUTE_FK, Field("sort_order", "int")
    ),
    _table(
        "eav_attribute_option_value",
        "value_id",
        _id("option_id", ERROR, "eav_attribute_option"),
        _id("store_id", ERROR),
        _text("value"),
    ),
)

_PRODUCT_TABLES = (
    _table(
        "catalog_product_entity",
        "entity_id",
        _text("type_id", 50),
        _text("sku", 64),
        Field("has_options", "int"),
        Field("required_options", "int"),
    ),
    _table(
        "catalog_product_entity_varchar",
        "value_id",
        _ATTRIBUTE_FK,
        _id("store_id", ERROR),
        _PRODUCT_FK,
        _text("value"),
    ),
    _table(
        "catalog_product_entity_decimal",
        "value_id",
        _ATTRIBUTE_FK,
        _PRODUCT_FK,
        _money("value"),
    ),
    _table(
        "catalog_product_entity_int",
        "value_id",
        _ATTRIBUTE_FK,
        _PRODUCT_FK,
        _integer("value"),
    ),
    _table(
        "catalog_product_super_link",
        "link_id",
        _id("product_id", ERROR, "catalog_product_entity"),
        _id("parent_id", ERROR, "catalog_product_entity"),
    ),
)

_CATEGORY_TABLES = (
    _table(
        "catalog_category_entity",
        "entity_id",
        _id("parent_id"),
        _text("path"),
        Field("position", "int"),
        Field("level", "int"),
        Field("children_count", "int"),
    ),
    _table(
        "catalog_category_entity_varchar",
        "value_id",
        _id("entity_id", ERROR, "catalog_category_entity"),
        _ATTRIBUTE_FK,
        _text("value"),
    ),
    _table(
        "catalog_category_product",
        "link_id",
        _id("category_id", ERROR, "catalog_category_entity"),
        _id("product_id", ERROR, "catalog_product_entity"),
        Field("position", "int"),
    ),
)

RAW_TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        *_CUSTOMER_TABLES,
        *_ORDER_TABLES,
        *_ATTRIBUTE_TABLES,
        *_PRODUCT_TABLES,
        *_CATEGORY_TABLES,
    )
}

PRODUCT_VALUE_TABLES = (
    "catalog_product_entity_varchar",
    "catalog_product_entity_decimal",
    "catalog_product_entity_int",
)
VALUE_TABLES = (*PRODUCT_VALUE_TABLES, "catalog_category_entity_varchar")
ORDER_TABLES = tuple(table.name for table in _ORDER_TABLES)
