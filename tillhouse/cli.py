"""Build, check, publish and query a shop's warehouse."""

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental.orders import merge_into_warehouse, prepare_for_merges
from tillhouse.jobs import discover_jobs
from tillhouse.models import cancellations, costs, demand, recommendations, segments
from tillhouse.operators.tables import count_table_rows
from tillhouse.plans import publication, steps
from tillhouse.plans.extraction import ConstraintError, OnViolation, extract
from tillhouse.plans.refresh import Warehouse
from tillhouse.plans.staging import rebuild_staging
from tillhouse.plans.star import rebuild_star
from tillhouse.quality import (
    catalogue,
    constraints,
    grain,
    orders,
    privacy,
    spot_checks,
)
from tillhouse.quality.builds import compare_builds
from tillhouse.reports import (
    accounts,
    categories,
    customers,
    estimates,
    fulfilment,
    margins,
    products,
    revenue,
)
from tillhouse.schema import RAW_TABLES
from tillhouse.session import start_session
from tillhouse.settings import ShopSettings
from tillhouse.sources.jdbc import DEFAULT_CONNECTIONS, Database, DatabaseShop
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import (
    EXPORT_SCHEMAS,
    FlatFiles,
    ParquetExport,
    Shop,
    ShopTables,
    cast_change_log,
)
from tillhouse.streaming.changes import keep_hourly_counts, keep_latest_states
from tillhouse.streaming.feeds import read_file_stream
from tillhouse.streaming.orders import keep_daily_totals, match_lines_with_orders
from tillhouse.streaming.sink import run_available_now

log = logging.getLogger(__name__)

REPORTS = discover_jobs(
    *(
        accounts,
        categories,
        customers,
        estimates,
        fulfilment,
        margins,
        products,
        revenue,
    ),
    *(catalogue, constraints, grain, orders, privacy, spot_checks, steps),
    *(cancellations, costs, demand, recommendations, segments),
)
# Maps each target layer name to its streaming job and input tables.
STREAMS = {
    "daily_totals": (keep_daily_totals, "sales_order"),
    "order_lines": (match_lines_with_orders, "sales_order_item", "sales_order"),
    "order_states": (keep_latest_states, "sales_order_change"),
    "hourly_changes": (keep_hourly_counts, "sales_order_change"),
}
MAX_DISPLAY_ROWS = 60


class Commands:
    """CLI handlers, one method per subcommand. A handler returns True to signal failure."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark, self.options = spark, options
        self.config = (
            json.loads(Path(options.config).read_text()) if options.config else {}
        )
        self.settings = ShopSettings(**self.config.get("shop", {}))
        self.warehouse = Warehouse(
            spark, options.raw, options.warehouse, options.prefix
        )

    def refresh(self) -> bool:
        """Rebuild the raw, staging and star layers, and check the result."""
        return _has_empty_tables(
            self.warehouse.refresh(
                self._source(), self.options.on_violation, self.options.run_id
            )
        )

    def extract(self) -> None:
        """Rebuild and validate the raw layer, or only some of its tables."""
        _show(
            count_table_rows(
                extract(
                    self._source(),
                    self.warehouse.raw,
                    self.options.on_violation,
                    self.options.table,
                )
            )
        )

    def stage(self) -> None:
        """Rebuild the staging layer from the raw layer."""
        _show(
            count_table_rows(
                rebuild_staging(self._stored_shop(), self.warehouse.staging)
            )
        )

    def star(self) -> None:
        """Rebuild the star from the staging layer."""
        _show(
            count_table_rows(
                rebuild_star(self.warehouse.staging.current(), self.warehouse.star)
            )
        )

    def check(self) -> bool:
        """Check that the six reporting tables exist and are not empty."""
        return _has_empty_tables(self.warehouse.check())

    def merge(self) -> None:
        """Merge an order change log into the warehouse."""
        changes_df = self.spark.read.schema(
            EXPORT_SCHEMAS["sales_order_change"]
        ).parquet(self.options.changes)
        merge_into_warehouse(self.warehouse, cast_change_log(changes_df), self.settings)
        _show(self.warehouse.check())

    def compact(self) -> None:
        """Rewrite the order tables sorted by ID to speed up later merges."""
        prepare_for_merges(*self.warehouse.layers)

    def stream(self) -> None:
        """Run a streaming job over the files that have landed since its last run."""
        job, *tables = STREAMS[self.options.name]
        input_streams = [
            read_file_stream(self.spark, table, f"{self.options.landing}/{table}")
            for table in tables
        ]
        target = Layer(
            self.spark, self.options.warehouse, self.options.name, self.options.prefix
        )
        if output_tables := run_available_now(
            job(*input_streams, target), target, self.options.state_partitions
        ):
            _show(count_table_rows(output_tables))

    def publish(self) -> None:
        """Publish the six reporting tables to a folder or a database."""
        star_tables = self.warehouse.star.current()
        target = self.options.target
        prefix = self.options.prefix
        if target.startswith("jdbc:"):
            _show(
                publication.publish_to_database(
                    self.spark, star_tables, self._database(target), prefix
                )
            )
            return
        published = publication.Publication(self.spark, target, prefix).replace(
            star_tables
        )
        if self.options.schema:
            published.register_views(self.options.schema)
        _show(count_table_rows(published.current()))

    def compare(self) -> None:
        """List the orders and order lines that differ between this star schema and an earlier warehouse's."""
        self._deliver(
            compare_builds(
                self.spark,
                self.options.earlier,
                self.options.warehouse,
                self.options.prefix,
            )
        )

    def report(self) -> None:
        """Run a report, audit or model on the live shop or on the raw layer."""
        shop = self._source() if self.options.source else self._stored_shop()
        self._deliver(REPORTS[self.options.name](self.spark, shop))

    def superseded(self) -> None:
        """List the folders of superseded and incomplete builds, which can be deleted."""
        spark, options = self.spark, self.options
        stream_layers = [
            Layer(spark, options.warehouse, name, options.prefix) for name in STREAMS
        ]
        publications = (
            [publication.Publication(spark, options.published, options.prefix)]
            if options.published
            else []
        )
        for layer in (*self.warehouse.layers, *stream_layers, *publications):
            for folder in layer.superseded():
                print(folder)

    def _deliver(self, df: DataFrame) -> None:
        if self.options.output:
            df.write.parquet(self.options.output)
        else:
            _show(df)

    def _database(self, url: str) -> Database:
        return Database(
            url,
            self.config.get("jdbc", {}),
            self.config.get("connections", DEFAULT_CONNECTIONS),
        )

    def _source(self) -> Shop:
        source = self.options.source
        name_mappings = (self.config.get("tables"), self.config.get("columns"))
        if source.startswith("jdbc:"):
            return DatabaseShop(
                self.spark, self._database(source), *name_mappings, self.settings
            )
        if self.config.get("flat_files"):
            return FlatFiles(self.spark, source, *name_mappings, self.settings)
        return ParquetExport(self.spark, source, self.settings)

    def _stored_shop(self) -> Shop:
        return ShopTables(self.spark, self.warehouse.raw.current(), self.settings)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _has_empty_tables(check_df: DataFrame) -> bool:
    _show(check_df)
    return not check_df.filter("not is_populated").isEmpty()


_OPTIONS = {
    "source": {
        "required": True,
        "help": "folder of a Parquet export, or JDBC address of the live shop",
    },
    "raw": {"required": True, "help": "location of the raw layer"},
    "warehouse": {"required": True, "help": "location of the staging and star layers"},
    "target": {"required": True, "help": "folder or JDBC address to publish to"},
    "published": {"help": "folder that the star is published to"},
    "earlier": {"required": True, "help": "location of the warehouse to compare with"},
    "table": {
        "action": "append",
        "choices": RAW_TABLES,
        "metavar": "NAME",
        "help": "only this table; may be repeated",
    },
    "changes": {"required": True, "help": "Parquet file or folder with the change log"},
    "landing": {
        "required": True,
        "help": "folder with a subfolder of arriving Parquet files for each table",
    },
    "state-partitions": {
        "type": int,
        "help": "number of state stores; fixed by a stream's first run",
    },
    "on-violation": {
        "choices": get_args(OnViolation),
        "default": "fail",
        "help": "what a broken constraint does",
    },
    "run-id": {
        "help": "name of this refresh; started again under it, finished layers are kept"
    },
    "schema": {
        "help": "catalog schema in which to point views at the published folder"
    },
    "output": {"help": "new folder to write the result to, instead of showing it"},
    "prefix": {"default": "", "help": "prefix of all table names"},
    "config": {
        "help": "JSON file with any of: shop, jdbc, connections, tables, columns, flat_files"
    },
}
_COMMAND_OPTIONS = {
    Commands.refresh: ["source", "raw", "warehouse", "on-violation", "run-id"],
    Commands.extract: ["source", "raw", "on-violation", "table"],
    Commands.stage: ["raw", "warehouse"],
    Commands.star: ["warehouse"],
    Commands.check: ["warehouse"],
    Commands.merge: ["changes", "raw", "warehouse"],
    Commands.compact: ["raw", "warehouse"],
    Commands.stream: ["landing", "warehouse", "state-partitions"],
    Commands.publish: ["warehouse", "target", "schema"],
    Commands.compare: ["earlier", "warehouse", "output"],
    Commands.report: ["output"],
    Commands.superseded: ["raw", "warehouse", "published"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for method, option_names in _COMMAND_OPTIONS.items():
        subparser = subparsers.add_parser(
            method.__name__, help=method.__doc__, description=method.__doc__
        )
        subparser.set_defaults(method=method, raw=None, warehouse=None)
        for name in [*option_names, "prefix", "config"]:
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
    subparsers.choices["stream"].add_argument("name", choices=STREAMS)
    report_parser = subparsers.choices["report"]
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of: %(choices)s"
    )
    input_group = report_parser.add_mutually_exclusive_group(required=True)
    for name in ("source", "raw"):
        input_group.add_argument(f"--{name}", help=_OPTIONS[name]["help"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return 1 if options.method(Commands(start_session(), options)) else 0
    except ConstraintError as error:
        log.error("%s", error)
        return 1
