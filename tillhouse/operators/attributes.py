"""Pivot entity-attribute-value (EAV) rows into columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType

from tillhouse.functions.text import max_ignoring_case


def pivot_attributes(
    values: DataFrame,
    attributes: Mapping[str, int],
    group_by: Sequence[str] = ("entity_id",),
) -> DataFrame:
    """Return one row per entity that has any of the attributes, with a column for each name in ``attributes``.

    ``values`` must have ``attribute_id`` and ``value`` columns. Multiple values resolve to the maximum, with
    strings compared case-insensitively. Other attributes are filtered out at the scan.
    """
    max_fn = (
        max_ignoring_case
        if isinstance(values.schema["value"].dataType, StringType)
        else F.max
    )
    attribute_col = col("attribute_id")
    value_col = col("value")
    columns = [
        max_fn(when(attribute_col == attribute_id, value_col)).alias(name)
        for name, attribute_id in attributes.items()
    ]
    return (
        values.filter(attribute_col.isin(*attributes.values()))
        .groupBy(*group_by)
        .agg(*columns)
    )


def with_attributes(
    entities: DataFrame, *sources: tuple[DataFrame, Mapping[str, int]]
) -> DataFrame:
    """Add attributes from several value tables to a table with one row per ``entity_id``.

    Each value table is aggregated to one row per entity before it is joined, which avoids join fan-out
    and lets all joins reuse the partitioning from the aggregations.
    """
    for values, attributes in sources:
        entities = entities.join(
            pivot_attributes(values, attributes), "entity_id", "left"
        )
    return entities
