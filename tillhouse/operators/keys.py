"""Surrogate key lookups for self-referencing dimensions and for fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.operators.joins import lookup


def with_parent_key(
    dimension: DataFrame, natural_id: str, parent_id: str, surrogate_key: str
) -> DataFrame:
    """Append ``parent_<surrogate_key>``, the key of the row's direct parent; null for roots and missing parents.

    If a parent has several rows, its smallest key is used, so no row is duplicated.
    """
    parent_key = f"parent_{surrogate_key}"
    parents = dimension.groupBy(col(natural_id).alias(parent_id)).agg(
        F.min(surrogate_key).alias(parent_key)
    )
    joined = lookup(dimension, parents, parent_id, spread_by=surrogate_key, unique=True)
    return joined.select(*dimension.columns, parent_key)


def replace_id_with_surrogate_key(
    df: DataFrame,
    dimension: DataFrame,
    natural_id: str,
    surrogate_key: str,
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Replace ``natural_id`` with the dimension's surrogate key: one row per match, or a null key if unmatched."""
    key_mapping = dimension.select(natural_id, surrogate_key)
    joined = lookup(
        df, key_mapping, natural_id, spread_by=spread_by, keys_like=keys_like
    )
    return joined.select(
        *(surrogate_key if column == natural_id else column for column in df.columns)
    )
