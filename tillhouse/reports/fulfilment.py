"""Order status duration reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tillhouse.functions.numbers import safe_divide
from tillhouse.incremental.history import build_status_periods
from tillhouse.sources.shop import Export, open_export

SECONDS_PER_HOUR = 3600


def time_in_order_status(spark: SparkSession, source: Export) -> DataFrame:
    """Return the current order count and duration statistics of completed periods for each status."""
    export = open_export(spark, source)
    status_periods = build_status_periods(
        export.raw("sales_order"), export.order_changes()
    )
    duration_seconds = (col("valid_to") - col("valid_from")).cast("bigint")
    return status_periods.groupBy("order_status").agg(
        count_if("is_current").alias("current_orders"),
        count(duration_seconds).alias("timed_stays"),
        safe_divide(
            F.sum(duration_seconds), count(duration_seconds) * SECONDS_PER_HOUR
        ).alias("average_hours"),
        (F.max(duration_seconds) / SECONDS_PER_HOUR).alias("longest_hours"),
    )
