"""The full refresh: from the live shop through the raw and staging layers to the star."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.tables import (
    id_sum,
    literal_table,
    union_all,
    count_table_rows,
)
from tillhouse.plans.extraction import OnViolation, extract, raw_layer
from tillhouse.plans.staging import rebuild_staging, staging_layer
from tillhouse.plans.star import STAR_TABLES, rebuild_star, star_layer
from tillhouse.sources.shop import ShopTables, Source, open_shop

log = logging.getLogger(__name__)


class RefreshStopped(Exception):
    """Raised by a progress callback to stop a refresh."""


def _log_progress(step: str) -> None:
    log.info("Stored the %s.", step)


class Warehouse:
    """The raw, staging and star layers for one shop. Staging and star share ``location``."""

    def __init__(
        self,
        spark: SparkSession,
        raw_location: str | None = None,
        location: str | None = None,
        prefix: str = "",
    ):
        self.spark = spark
        self.raw = raw_layer(spark, raw_location, prefix)
        self.staging = staging_layer(spark, location, prefix)
        self.star = star_layer(spark, location, prefix)
        self.layers = (self.raw, self.staging, self.star)

    def refresh(
        self,
        source: Source,
        on_violation: OnViolation = "warn",
        run_id: str | None = None,
        on_progress: Callable[[str], None] = _log_progress,
    ) -> DataFrame:
        """Rebuild each layer from its persisted upstream layer, and return the result of :meth:`check`.

        An interrupted refresh leaves every layer at its last complete build and is safe to retry.

        :param run_id: identifies this refresh, for example by date. A retry with the same id skips the
            layers it already completed. If omitted, all layers are rebuilt.
        :param on_progress: called after the ``raw layer``, ``staging layer``, ``dimensions`` and ``star`` steps.
        """
        shop = open_shop(self.spark, source)
        num_completed = self._finished_layers(run_id)
        if num_completed < 1:
            extract(shop, self.raw, on_violation, run_id=run_id)
            on_progress("raw layer")
        if num_completed < 2:
            rebuild_staging(
                ShopTables(self.spark, self.raw.current(), shop.settings),
                self.staging,
                run_id,
            )
            on_progress("staging layer")
        if num_completed < 3:
            rebuild_star(
                self.staging.current(),
                self.star,
                run_id,
                lambda: on_progress("dimensions"),
            )
            on_progress("star")
        for layer in self.layers:
            layer.sweep()
        return self.check()

    def _finished_layers(self, run_id: str | None) -> int:
        """Count the consecutive layers, starting from raw, already completed under ``run_id``."""
        completed = [
            run_id is not None and layer.current().notes.get("run_id") == run_id
            for layer in self.layers
        ]
        return [*completed, False].index(False)

    def check(self) -> DataFrame:
        """Report whether each of the six reporting tables exists and is non-empty."""
        star_build = self.star.current()
        empty_df = self.spark.range(0)
        counts = count_table_rows(
            {name: star_build.get(name, empty_df) for name in STAR_TABLES}
        )
        return counts.withColumn("is_populated", col("row_count") > 0)

    def inventory(self) -> DataFrame:
        """Return the ``layer``, ``table_name`` and ``row_count`` of every stored table."""
        report = literal_table(
            self.spark, [], "layer string, table_name string, row_count bigint"
        )
        for layer in self.layers:
            if tables := layer.current():
                report = report.unionByName(
                    count_table_rows(tables).withColumn("layer", lit(layer.name))
                )
        return report


def refresh_with_control_totals(warehouse: Warehouse, source: Source) -> DataFrame:
    """Refresh in warn mode, and return each table's row count and id sum for reconciling two sources."""
    warehouse.refresh(source)
    totals = {
        layer.name: count_table_rows(layer.current(), id_sum)
        for layer in warehouse.layers
    }
    return union_all(
        df.select(lit(name).alias("layer"), "*") for name, df in totals.items()
    )


def refresh_warehouse(
    spark: SparkSession,
    source: Source,
    raw_location: str | None = None,
    location: str | None = None,
    prefix: str = "",
    on_violation: OnViolation = "warn",
    run_id: str | None = None,
) -> DataFrame:
    """Refresh all three layers and report whether the six reporting tables are populated."""
    return Warehouse(spark, raw_location, location, prefix).refresh(
        source, on_violation, run_id
    )


def smoke_test_star(spark: SparkSession, source: Source) -> DataFrame:
    """Build a temporary star schema directly from a source and report whether all six tables are populated."""
    warehouse = Warehouse(spark)
    rebuild_star(
        rebuild_staging(open_shop(spark, source), warehouse.staging), warehouse.star
    )
    return warehouse.check()


def verify_refresh_recovery(
    spark: SparkSession,
    source: Source,
    raw_location: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Verify on empty storage that an interrupted refresh can resume, and return the table inventory.

    The first attempt is stopped between the dimensions and the facts, where a partial build would be most
    damaging. It must leave all six reporting tables unpopulated, and a retry must succeed without any cleanup.
    """

    def stop_before_facts(step: str) -> None:
        if step == "dimensions":
            raise RefreshStopped(step)

    warehouse = Warehouse(spark, raw_location, location)
    run_id = f"drill-{uuid.uuid4().hex}"
    if any(layer.current() for layer in warehouse.layers):
        raise ValueError("A restart drill needs locations that hold no warehouse yet.")
    try:
        warehouse.refresh(source, run_id=run_id, on_progress=stop_before_facts)
    except RefreshStopped:
        log.info("Stopped the refresh after the dimensions.")
    if not warehouse.check().filter("is_populated").isEmpty():
        raise RuntimeError("The stopped refresh left reporting tables visible.")
    warehouse.refresh(source, run_id=run_id)
    return warehouse.inventory()
