"""Copy-on-write upserts that rewrite only the files containing the affected rows."""

from collections.abc import Callable
from itertools import groupby

from pyspark.sql import DataFrame

from tillhouse.operators.joins import lookup, fetch_rows_by_keys
from tillhouse.operators.ordering import repartition_by_range
from tillhouse.operators.skew import get_input_bytes
from tillhouse.sources.layer import Draft, Layer, file_in_layer

MANY_FILES_THRESHOLD = 64
# After this many consecutive writes, each smaller than SMALL_CHANGE_BYTES, the next write compacts their files.
COMPACTION_THRESHOLD = 8
SMALL_CHANGE_BYTES = 64 << 20


def _split_paths_for_compaction(
    draft: Draft, table: str
) -> tuple[list[str], list[str]]:
    """Split a table's paths into those to retain and those to compact."""
    paths = draft.paths(table)
    writes = [
        list(group) for _, group in groupby(paths, lambda path: path.split("/")[0])
    ][-COMPACTION_THRESHOLD:]
    sizes = (
        get_input_bytes(draft.read(table, write_paths))
        for write_paths in reversed(writes)
    )
    if len(writes) < COMPACTION_THRESHOLD or any(
        size >= SMALL_CHANGE_BYTES for size in sizes
    ):
        return paths, []
    num_to_compact = sum(map(len, writes))
    return paths[:-num_to_compact], paths[-num_to_compact:]


def append_rows(draft: Draft, table: str, df: DataFrame) -> DataFrame:
    """Append rows to a table, creating it if needed.

    Small writes are compacted, so the path count grows with table size rather than with the number of appends.
    """
    to_retain, to_compact = _split_paths_for_compaction(draft, table)
    return draft.revise(
        table,
        to_retain,
        (
            draft.read(table, to_compact).unionByName(df).hint("rebalance")
            if to_compact
            else df
        ),
    )


def rewrite_files(
    draft: Draft,
    table: str,
    key: str,
    keys: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rewrite the files that contain any of the distinct ``keys`` by applying ``transform`` to their rows.

    Other files are left untouched unless due for compaction. If the keys span many files, the output is
    range-partitioned by key, so that later changes, which mostly affect recent ids, touch few files.
    """
    matches = fetch_rows_by_keys(
        draft[table].select(key, "_metadata.file_path"), key, keys
    )
    touched_files = {
        file_in_layer(row.file_path)
        for row in matches.select("file_path").distinct().collect()
    }
    touched_paths = touched_files | {file.rpartition("/")[0] for file in touched_files}
    paths, to_compact = _split_paths_for_compaction(draft, table)
    to_retain = []
    for path in paths:
        to_retain += (
            sorted(set(draft.files(table, [path])) - touched_files)
            if path in touched_paths
            else [path]
        )
    df = transform(
        draft.read(table, sorted(touched_files.union(draft.files(table, to_compact))))
    )
    return draft.revise(
        table,
        to_retain,
        (
            range_partition_and_sort(df, key)
            if to_compact or len(touched_files) > MANY_FILES_THRESHOLD
            else df
        ),
    )


def replace_rows(
    draft: Draft, table: str, key: str, keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Delete all rows matching the distinct ``keys`` and insert ``new_rows``, creating the table if needed."""
    if table not in draft:
        return draft.append(table, new_rows)

    def delete_and_insert(existing_rows: DataFrame) -> DataFrame:
        unchanged_rows = lookup(
            existing_rows, keys.toDF(key), key, "left_anti", unique=True
        )
        return unchanged_rows.select(*existing_rows.columns).unionByName(new_rows)

    return rewrite_files(draft, table, key, keys, delete_and_insert)


def range_partition_and_sort(df: DataFrame, key: str) -> DataFrame:
    return repartition_by_range(df, [key]).sortWithinPartitions(key)


def compact(layer: Layer, table: str, key: str) -> None:
    """Rewrite a whole table clustered by ``key``, so that merges find each key in a single file."""
    with layer.amend() as draft:
        draft.revise(table, [], range_partition_and_sort(draft[table], key))
