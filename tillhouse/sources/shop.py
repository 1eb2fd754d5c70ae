"""Readers for the shop's 18 source tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType, DataType, StructType

from tillhouse.files import Folder, read_parquet_columns
from tillhouse.schema import RAW_TABLES, VALUE_TABLES
from tillhouse.settings import ShopSettings
from tillhouse.sources.layer import Build

_TIMESTAMP_COLUMNS_DDL = "created_at timestamp_ntz, updated_at timestamp_ntz"
_ORDER_COLUMNS_DDL = f"""
    entity_id bigint, customer_id bigint, customer_group_id bigint, status string,
    total_qty_ordered decimal(12,4), subtotal decimal(20,4), shipping_amount decimal(20,4),
    shipping_tax_amount decimal(20,4), discount_amount decimal(20,4), coupon_code string,
    grand_total string, shipping_address_id bigint, {_TIMESTAMP_COLUMNS_DDL}
"""

# Schemas of the Parquet export's tables. PII columns are omitted so that they are never scanned.
EXPORT_SCHEMAS = {
    "customer_entity": f"""
        entity_id bigint, group_id bigint, {_TIMESTAMP_COLUMNS_DDL},
        addresses array<struct<entity_id bigint, region string, city string, postcode string, {_TIMESTAMP_COLUMNS_DDL}>>
    """,
    "customer_group": "customer_group_id bigint, customer_group_code string",
    "customer_subaccount": "entity_id bigint, customer_id bigint, parent_customer_id bigint",
    "sales_order": _ORDER_COLUMNS_DDL,
    "sales_order_change": f"change_id bigint, operation string, changed_at timestamp_ntz, {_ORDER_COLUMNS_DDL}",
    "sales_order_address": """
        entity_id bigint, parent_id bigint, customer_address_id bigint, region string, region_id bigint,
        city string, postcode string, country_id string, address_type string
    """,
    "sales_order_item": """
        item_id bigint, order_id bigint, parent_item_id bigint, quote_item_id bigint, product_id bigint,
        product_type string, sku string, name string, qty_ordered decimal(12,4), base_cost decimal(12,4),
        supplier string
    """,
    "catalog_product_entity": """
        entity_id bigint, type_id string, sku string, has_options int, required_options int
    """,
    "catalog_category_entity": """
        entity_id bigint, parent_id bigint, path string, position int, level int, children_count int
    """,
    "catalog_entity_value": """
        value_id bigint, source_table string, attribute_id bigint, store_id bigint, entity_id bigint,
        value_varchar string, value_decimal decimal(20,6), value_int bigint
    """,
    "catalog_product_link": """
        link_id bigint, source_table string, product_id bigint, parent_id bigint, category_id bigint,
        position int
    """,
    "eav_attribute": """
        attribute_id bigint, entity_type_id bigint, attribute_code string, frontend_label string,
        options array<struct<
            option_id bigint, sort_order int,
            labels array<struct<value_id bigint, store_id bigint, value string>>
        >>
    """,
}
# Raw tables that have no export table of their own, mapped to the export table that contains them.
_EXPORT_TABLE_BY_RAW_TABLE = {
    "customer_address_entity": "customer_entity",
    "eav_attribute_option": "eav_attribute",
    "eav_attribute_option_value": "eav_attribute",
    "catalog_product_super_link": "catalog_product_link",
    "catalog_category_product": "catalog_product_link",
    **dict.fromkeys(VALUE_TABLES, "catalog_entity_value"),
}


def value_column(value_table: str) -> str:
    """Return the export column name for a value table, such as ``value_decimal``."""
    return f"value_{value_table.rsplit('_', 1)[1]}"


def cast_change_log(change_log: DataFrame) -> DataFrame:
    """Cast the change log's order columns to the raw schema."""
    return RAW_TABLES["sales_order"].conform(
        change_log, "change_id", "operation", "changed_at"
    )


class Shop(ABC):
    """Base class for sources of shop data. Tables are looked up by their raw table name."""

    # Identifier (``Build.mark``) of the raw build that the tables come from, if any.
    raw_build: list | None = None

    def __init__(self, spark: SparkSession, settings: ShopSettings | None = None):
        self.spark = spark
        self.settings = settings or ShopSettings()

    @abstractmethod
    def live(self, table: str) -> DataFrame:
        """Read a table's allowlisted columns without casting them. Fails if a column is missing."""

    @abstractmethod
    def has(self, table: str) -> bool:
        """Return whether the table exists in this source."""

    def raw(self, table: str) -> DataFrame:
        """Read a table's allowlisted columns, cast to their declared types."""
        return RAW_TABLES[table].conform(self.live(table))

    def ids(self, table: str, alias: str | None = None) -> DataFrame:
        """Select a table's primary key column, optionally renamed to ``alias``."""
        primary_key = RAW_TABLES[table].key
        return self.live(table).selectExpr(f"{primary_key} as {alias or primary_key}")

    def option_labels(self, attribute_id: int) -> DataFrame:
        """Return an attribute's option labels from ``eav_attribute_option_value``."""
        options = self.live("eav_attribute_option").filter(
            F.col("attribute_id") == attribute_id
        )
        return self.live("eav_attribute_option_value").join(
            options, "option_id", "left_semi"
        )


class ParquetExport(Shop):
    """A folder of ``<name>.parquet`` tables with the schemas in :data:`EXPORT_SCHEMAS`.

    The export combines the 18 tables into 11: customer addresses, attribute options and option labels are
    nested arrays, and the value and link tables use ``source_table`` as a discriminator column.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: ShopSettings | None = None
    ):
        super().__init__(spark, settings)
        self.folder = str(folder).rstrip("/")
        self._found_complete: set[str] = set()

    def location(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read an export table with its declared schema, checking for missing columns."""
        df = self.spark.read.schema(EXPORT_SCHEMAS[name]).parquet(self.location(name))
        # Spark silently reads missing Parquet columns as nulls, which could be mistaken for real data.
        if name not in self._found_complete and (files := df._jdf.inputFiles()):
            expected = {
                path
                for field in df.schema
                for path in _column_paths(field.dataType, field.name)
            }
            if missing := sorted(expected - read_parquet_columns(self.spark, files[0])):
                raise ValueError(
                    f"The export in {self.folder} lacks {', '.join(f'{name}.{col}' for col in missing)}."
                )
            self._found_complete.add(name)
        return df

    def live(self, table: str) -> DataFrame:
        return flatten_export_table(self.read, table).selectExpr(
            *RAW_TABLES[table].columns
        )

    def has(self, table: str) -> bool:
        return Folder(self.spark, self.folder).exists(
            f"{_EXPORT_TABLE_BY_RAW_TABLE.get(table, table)}.parquet"
        )

    def store_values(self, value_table: str) -> DataFrame:
        """Read a raw value table including ``store_id``, which the raw layer keeps only for names."""
        table_spec = RAW_TABLES[value_table]
        extra_columns = [] if "store_id" in table_spec.columns else ["store_id"]
        return table_spec.conform(
            flatten_export_table(self.read, value_table), *extra_columns
        )

    def order_changes(self) -> DataFrame:
        """Read the log of order changes made after the export."""
        return cast_change_log(self.read("sales_order_change"))

    def option_labels(self, attribute_id: int) -> DataFrame:
        # Exploding the nested labels stays correct even when two attributes share an option ID.
        options = flatten_export_table(self.read, "eav_attribute_option").filter(
            F.col("attribute_id") == attribute_id
        )
        return _explode_array_column(options, "option_id", "labels")


def flatten_export_table(
    read_table: Callable[[str], DataFrame], table: str
) -> DataFrame:
    """Extract one of the 18 source tables from the export, using ``read_table`` to load export tables."""
    export_table = _EXPORT_TABLE_BY_RAW_TABLE.get(table, table)
    if table == "customer_address_entity":
        return _explode_array_column(
            read_table(export_table).withColumnRenamed("entity_id", "parent_id"),
            "parent_id",
            "addresses",
        )
    if table == "eav_attribute_option":
        return _explode_array_column(
            read_table(export_table), "attribute_id", "options"
        )
    if table == "eav_attribute_option_value":
        return _explode_array_column(
            flatten_export_table(read_table, "eav_attribute_option"),
            "option_id",
            "labels",
        )
    if export_table == table:
        return read_table(table)
    df = read_table(export_table).filter(F.col("source_table") == table)
    return (
        df.withColumnRenamed(value_column(table), "value")
        if table in VALUE_TABLES
        else df
    )


def _column_paths(data_type: DataType, path: str) -> Iterator[str]:
    if isinstance(data_type, ArrayType):
        yield from _column_paths(data_type.elementType, path)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _column_paths(field.dataType, f"{path}.{field.name.lower()}")
    else:
        yield path


def _explode_array_column(
    df: DataFrame, parent_key: str, array_column: str
) -> DataFrame:
    exploded = df.select(parent_key, explode(array_column).alias("element"))
    return exploded.filter(F.col("element").isNotNull()).select(parent_key, "element.*")


class ShopTables(Shop):
    """A source backed by flat DataFrames keyed by table name, such as a raw layer build or catalog tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        settings: ShopSettings | None = None,
    ):
        super().__init__(spark, settings)
        self.tables = tables
        self.raw_build = tables.mark if isinstance(tables, Build) else None

    def has(self, table: str) -> bool:
        return table in self.tables

    def live(self, table: str) -> DataFrame:
        return self.tables[table].selectExpr(*RAW_TABLES[table].columns)


class LiveShop(Shop):
    """A source in the live shop's schema: flat tables that contain PII and use the shop's own names.

    :param table_names: mapping of raw table names to source table names, where they differ.
    :param column_names: per raw table, a mapping of raw column names to source column names, where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_names: Mapping[str, str] | None = None,
        column_names: Mapping[str, Mapping[str, str]] | None = None,
        settings: ShopSettings | None = None,
    ):
        super().__init__(spark, settings)
        self.table_names = table_names or {}
        self.column_names = column_names or {}

    def own_name(self, table: str) -> str:
        return self.table_names.get(table, table)

    def live(self, table: str) -> DataFrame:
        columns = RAW_TABLES[table].columns
        source_names = self.column_names.get(table, {})
        return self._read(
            self.own_name(table),
            [source_names.get(column, column) for column in columns],
        ).toDF(*columns)

    @abstractmethod
    def _read(self, name: str, columns: Sequence[str]) -> DataFrame:
        """Read only the given columns of a source table. The first column is its primary key."""


class FlatFiles(LiveShop):
    """A folder with one ``<name>.parquet`` per source table. See :class:`LiveShop` for the other arguments."""

    def __init__(self, spark: SparkSession, folder: str, *args, **options):
        super().__init__(spark, *args, **options)
        self.folder = Folder(spark, folder)

    def has(self, table: str) -> bool:
        return self.folder.exists(f"{self.own_name(table)}.parquet")

    def _read(self, name: str, columns: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(self.folder / f"{name}.parquet").select(*columns)


Source = str | Shop
Export = str | ParquetExport


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Return ``source`` if it is a :class:`Shop`; otherwise open it as a Parquet export folder."""
    return source if isinstance(source, Shop) else ParquetExport(spark, source)


def open_export(spark: SparkSession, source: Export) -> ParquetExport:
    """Like :func:`open_shop`, but require a Parquet export. For jobs that need the change log or per-store values."""
    shop = open_shop(spark, source)
    if not isinstance(shop, ParquetExport):
        raise TypeError(
            "This job reads data that only a Parquet export of the live shop holds."
        )
    return shop
