"""Skew-resistant equi-joins, for when one key, or the null key, holds a large share of either side.

A right side within the session's broadcast threshold is left to Spark to broadcast. Above that threshold the
sides are sampled, and each hot key is salted on the skewed side and replicated on the other.
Adaptive query execution alone is not enough: it cannot split the right side of a left join, nor any join
whose other side comes directly from an aggregation.
"""

from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from tillhouse.operators.bitmaps import find_missing_ids
from tillhouse.operators.skew import (
    HotKeys,
    fits_broadcast,
    find_hot_keys,
    ids_fit_broadcast,
)
from tillhouse.scratch import materialize

MAX_KEY_RANGES = 64

_BLOCK_SHIFTS = (6, 9, 12, 15, 18, 21, 24, 28, 32, 40, 48, 63)
_MAX_COLLECTED_BLOCKS = 4096
_SALT = "_salt"
_MATCHED = "_matched"
_EXCEPTION = "_exception"


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str = "left",
    *,
    spread_by: str | None = None,
    unique: bool = False,
    keys_like: DataFrame | None = None,
    matches_like: DataFrame | None = None,
    broadcast: bool = True,
) -> DataFrame:
    """Return the result of ``rows.join(table, on, how)``, salting skewed join keys where needed.

    :param how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    :param spread_by: a column that varies among the rows of one key, usually their own id, hashed into the salt.
        Without one, a hot key is only split as finely as ``rows`` is partitioned.
    :param unique: whether the join key is known to be unique in ``table``, which avoids sampling it.
    :param keys_like: a cheaper DataFrame with the same key distribution, sampled instead of ``rows``.
    :param matches_like: the same for ``table``.
    :param broadcast: whether Spark may broadcast a side. Its estimate is based on file size, which is unreliable
        for rows that compress very well or are multiplied after the scan.
    """
    if broadcast and fits_broadcast(table):
        return rows.join(table, on, how)
    if how in ("left_semi", "left_anti") and not unique:
        table, unique = table.select(on).distinct(), True
    left_hot_keys = find_hot_keys(rows if keys_like is None else keys_like, col(on))
    right_key_source = table if matches_like is None else matches_like
    right_hot_keys = (
        HotKeys()
        if unique
        else _find_hot_join_keys(right_key_source, on).without(left_hot_keys)
    )
    table = table if broadcast else table.hint("merge")
    return _salted_join(
        rows,
        table,
        on,
        how,
        left_hot_keys,
        right_hot_keys,
        [spread_by] if spread_by else [],
    )


def left_join_children(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Left join ``parents``, whose keys are evenly distributed, to ``children``, whose keys may be skewed."""
    hot_keys = (
        HotKeys() if fits_broadcast(children) else _find_hot_join_keys(children, on)
    )
    return _salted_join(parents, children, on, "left", HotKeys(), hot_keys, [])


def _find_hot_join_keys(table: DataFrame, on: str) -> HotKeys:
    return find_hot_keys(table.filter(isnotnull(on)), col(on))


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    how: str,
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
    spread_by: list[str],
) -> DataFrame:
    if not left_hot_keys and not right_hot_keys:
        return rows.join(table, on, how)
    left = _add_salt(rows, on, left_hot_keys, right_hot_keys, spread_by)
    right = _add_salt(table, on, right_hot_keys, left_hot_keys, table.columns)
    if not right_hot_keys:
        return left.join(right, [on, _SALT], how).drop(_SALT)
    # A key that is hot on the right always has a match, so drop the unmatched replicas of its left rows.
    joined = left.join(right.withColumn(_MATCHED, lit(True)), [on, _SALT], how)
    return joined.filter(col(_MATCHED) | ~right_hot_keys.include(col(on))).drop(
        _SALT, _MATCHED
    )


def _add_salt(
    rows: DataFrame,
    on: str,
    split_keys: HotKeys,
    replicated_keys: HotKeys,
    spread_by: list[str],
) -> DataFrame:
    """Add a salt column: a hashed salt for ``split_keys``, every salt for ``replicated_keys``, and 0 otherwise."""
    salt = lit(0)
    if split_keys:
        # The partition id distinguishes identical rows and, unlike a random number, is stable across retries.
        hashed_salt = pmod(
            F.hash(spark_partition_id(), *spread_by), lit(split_keys.parts)
        )
        salt = when(split_keys.include(col(on)), hashed_salt).otherwise(0)
    rows = rows.withColumn(_SALT, salt)
    if replicated_keys:
        all_salts = sequence(lit(0), lit(replicated_keys.parts - 1))
        rows = rows.withColumn(
            _SALT,
            explode(
                when(replicated_keys.include(col(on)), all_salts).otherwise(
                    array(_SALT)
                )
            ),
        )
    return rows


def compute_key_ranges(batch: DataFrame, on: str) -> list[tuple[int, int]]:
    """Cover a batch's integer keys with at most ``MAX_KEY_RANGES`` sorted inclusive ranges, skipping the widest gaps."""
    bounds = [F.min("low").alias("low"), F.max("high").alias("high")]
    keys = batch.selectExpr(f"bigint({on}) as low", f"bigint({on}) as high").dropna()
    base_blocks = keys.groupBy(shiftright("low", _BLOCK_SHIFTS[0])).agg(*bounds)
    # Build blocks of every width, widest first, and use the narrowest width that is collected in full.
    blocks_by_shift = base_blocks.withColumn(
        "shift", explode(expr(f"array{_BLOCK_SHIFTS}"))
    )
    blocks = (
        blocks_by_shift.groupBy("shift", expr("shiftright(low, shift)"))
        .agg(*bounds)
        .orderBy(desc("shift"))
    )
    collected = blocks.take(_MAX_COLLECTED_BLOCKS)
    collected = [
        block
        for block in collected
        if len(collected) < _MAX_COLLECTED_BLOCKS or block.shift != collected[-1].shift
    ]
    ranges = sorted(
        (block.low, block.high)
        for block in collected
        if block.shift == collected[-1].shift
    )
    splits = sorted(
        nlargest(
            MAX_KEY_RANGES - 1,
            range(1, len(ranges)),
            lambda i: ranges[i][0] - ranges[i - 1][1],
        )
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in pairwise([0, *splits, len(ranges)])
        if ranges
    ]


def _merge_nearby_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ranges across gaps small enough that including them all would at most double the keys scanned.

    Every scanned row is tested against every range, which costs more than skipping such a gap saves.
    """
    total_width = sum(high - low + 1 for low, high in ranges)
    merged = ranges[:1]
    for low, high in ranges[1:]:
        if (low - merged[-1][1]) * MAX_KEY_RANGES <= total_width:
            low = merged.pop()[0]
        merged.append((low, high))
    return merged


def filter_by_key_ranges(table: DataFrame, on: str, batch: DataFrame) -> DataFrame:
    """Filter a large table to a batch's key ranges (see :func:`compute_key_ranges`) before joining the two.

    Tables are stored roughly in id order, so the scan skips the files and pages outside those ranges.
    """
    if fits_broadcast(table):
        return table
    conditions = [
        f"{on} >= {low} and {on} <= {high}"
        for low, high in _merge_nearby_ranges(compute_key_ranges(batch, on))
    ]
    return table.filter(" or ".join(conditions) or "false")


def flag_existing(
    rows: DataFrame,
    keys: DataFrame,
    on: str,
    flag_column: str,
    *,
    spread_by: str,
    unique: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether ``on`` occurs in the single-column DataFrame ``keys``.

    No row is dropped or duplicated, even if ``keys`` contains duplicates.
    """
    distinct_keys = keys.toDF(on) if unique else keys.toDF(on).distinct()
    flagged = lookup(
        rows,
        distinct_keys.withColumn(flag_column, lit(True)),
        on,
        spread_by=spread_by,
        unique=True,
    )
    return flagged.select(
        *rows.columns, col(flag_column).isNotNull().alias(flag_column)
    )


def semi_join_ids(
    rows: DataFrame,
    ids: DataFrame,
    on: str,
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose ``on`` is in ``ids``, a single-column DataFrame of distinct values."""
    matched = lookup(
        rows,
        ids.toDF(on),
        on,
        "left_semi",
        spread_by=spread_by,
        unique=True,
        keys_like=keys_like,
    )
    return matched.select(*rows.columns)


def fetch_rows_by_keys(table: DataFrame, on: str, keys: DataFrame) -> DataFrame:
    """Fetch the rows of a stored table that match a batch of distinct ``keys``, pruning the scan by key range."""
    keys = keys.toDF(on)
    return lookup(
        filter_by_key_ranges(table, on, keys), keys, on, "left_semi", unique=True
    ).select(*table.columns)


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str,
    common_value: str | bool,
    *,
    spread_by: str,
    same_ids: DataFrame | None = None,
) -> DataFrame:
    """Left join to a stored table of integer ids and one value column, where most ids have ``common_value``.

    For a large table only the exceptions are joined: ids that are missing, duplicated or have another value. As
    long as those can be broadcast, ``rows`` is not shuffled.

    :param same_ids: a cheaper DataFrame containing every id of ``rows``, read instead to find the missing ids.
    """
    if fits_broadcast(table):
        return lookup(rows, table, on)
    (value_column,), ids = table.drop(on).columns, (
        rows if same_ids is None else same_ids
    )
    # An id has weight 1 only if it has exactly one row and that row has the common value.
    weights = table.groupBy(on).agg(
        F.sum(when(col(value_column) == common_value, 1).otherwise(2)).alias("_weight")
    )
    exception_ids = materialize(weights.filter("_weight > 1").select(on), "unusual-ids")
    exception_rows = lookup(
        table,
        exception_ids,
        on,
        "left_semi",
        unique=True,
        broadcast=ids_fit_broadcast(exception_ids),
    )
    missing_ids = find_missing_ids(ids, on, table.select(on))
    exceptions = materialize(
        exception_rows.unionByName(missing_ids, allowMissingColumns=True), "exceptions"
    )
    flagged = exceptions.withColumn(_EXCEPTION, lit(True))
    joined = lookup(
        rows,
        flagged,
        on,
        spread_by=spread_by,
        keys_like=ids,
        broadcast=ids_fit_broadcast(exceptions),
    )
    resolved_value = when(col(_EXCEPTION), col(value_column)).when(
        isnotnull(on), common_value
    )
    return joined.withColumn(value_column, resolved_value).drop(_EXCEPTION)


def resolve_foreign_key(
    rows: DataFrame,
    parents: DataFrame,
    on: str,
    *,
    spread_by: str,
    same_ids: DataFrame | None = None,
) -> DataFrame:
    """Repeat each row once per matching parent row, and set the foreign key to null where there is no parent."""
    parent_ids = parents.select(on, lit(True).alias("_confirmed"))
    joined = sparse_lookup(
        rows, parent_ids, on, True, spread_by=spread_by, same_ids=same_ids
    )
    return joined.withColumn(on, when(col("_confirmed"), col(on))).select(*rows.columns)
