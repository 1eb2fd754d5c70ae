"""Date and time expressions for source timestamps.

Source timestamps have no time zone. These expressions never convert them to a zoned timestamp, so their
results do not depend on the session's time zone or its daylight-saving gaps.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval, month, trunc, year


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(day_of(timestamp_col), "month")


def hour_of(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(timestamp_col).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp_col)
    )


def month_number(date_col: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col)


def is_before(timestamp_col: str, cutoff_date: date) -> Column:
    """Return whether a timestamp is before the start of ``cutoff_date``. Supports predicate pushdown."""
    return col(timestamp_col) < lit(cutoff_date.isoformat()).cast("timestamp_ntz")
