"""Helpers for running NumPy and Arrow code on size-limited batches inside Spark tasks.

Task functions return a mapping from column names to Arrow arrays, NumPy arrays or lists, which these helpers
cast to the declared schema.
"""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.files import Folder
from tillhouse.llm.arrays import find_runs
from tillhouse.operators.skew import get_input_bytes
from tillhouse.scratch import scratch_location

Columns = Mapping[str, pa.Array | np.ndarray | Sequence]

BATCH_BYTES = 1 << 20
MIN_TASK_BYTES = 256 << 10

_lock = threading.Lock()
_shipped_to = weakref.WeakSet()


def share_file(spark: SparkSession, name: str, content: bytes) -> str:
    """Write a file to shared storage accessible to all executors and return its location."""
    folder = Folder(spark, scratch_location(spark, "file"))
    folder.add_bytes(name, content)
    return folder / name


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_to:
            return
        package_path = Path(__file__).parents[1]
        buffer = io.BytesIO()
        # If the package is not a directory, it was submitted as an archive and executors already have it.
        if package_path.is_dir():
            with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in package_path.rglob("*.py"):
                    archive.write(module, module.relative_to(package_path.parent))
            name = f"{package_path.name}-{uuid.uuid4().hex}.zip"
            spark.sparkContext.addPyFile(share_file(spark, name, buffer.getvalue()))
        _shipped_to.add(spark.sparkContext)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to give every core a file split. Larger inputs are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = get_input_bytes(df)
    if (
        not 2 * MIN_TASK_BYTES <= input_bytes <= 16 * MIN_TASK_BYTES * cores
        or len(df.inputFiles()) != 1
    ):
        return df
    return df.repartition(min(cores, input_bytes // MIN_TASK_BYTES))


def split_by_bytes[Rows: (pa.RecordBatch, pa.Array)](
    rows: Rows, max_bytes: int
) -> Iterator[Rows]:
    """Split rows into non-empty chunks of at most ``max_bytes``. A single-row chunk may exceed the limit."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from split_by_bytes(rows[: len(rows) // 2], max_bytes)
        yield from split_by_bytes(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def _to_arrow_array(values, arrow_type: pa.DataType) -> pa.Array:
    return (
        values.cast(arrow_type)
        if isinstance(values, pa.Array)
        else pa.array(values, arrow_type)
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [_to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def _copy_function_name(func: Callable, wrapper: Callable) -> Callable:
    """Name ``wrapper`` after ``func`` so that its Python node is identifiable in query plans."""
    while isinstance(func, partial):
        func = func.func
    wrapper.__name__ = func.__name__.lstrip("_")
    return wrapper


def _map_chunks(
    df: DataFrame, chunker: Callable, func: Callable, schema: str
) -> DataFrame:
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def wrapper(batches):
        return (
            _to_record_batch(columns, arrow_schema)
            for chunk in chunker(batches)
            for columns in func(chunk)
        )

    return df.mapInArrow(_copy_function_name(func, wrapper), schema)


def _all_bounded(batches: Iterable, max_bytes: int) -> Iterator:
    return (chunk for batch in batches for chunk in split_by_bytes(batch, max_bytes))


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each record batch, limiting batch size with :func:`split_by_bytes`."""
    return _map_chunks(df, partial(_all_bounded, max_bytes=max_bytes), func, schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    max_bytes: int,
) -> DataFrame:
    """Like :func:`map_batches`, but call ``func`` once per partition with all of its batches, in order."""
    return _map_chunks(
        df, lambda batches: [_all_bounded(batches, max_bytes)], func, schema
    )


def _whole_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        last_group_start = find_runs(*(combined[key].to_numpy() for key in keys))[0][-1]
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by their non-null integer ``keys``.

    The caller is responsible for bounding the size of each group.
    """
    grouped = df.repartition(*keys).sortWithinPartitions(*keys)
    return _map_chunks(grouped, partial(_whole_groups, keys=keys), func, schema)


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Sequence],
    return_type: str,
    max_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that takes a column chunk and returns one value per row."""
    ship_package(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def wrapper(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _to_arrow_array(func(chunk), arrow_type)
            for chunk in _all_bounded(columns, max_bytes)
        )

    # Mark as nondeterministic, or Spark inlines the UDF into filters on its result and runs it twice in two workers.
    return arrow_udf(
        _copy_function_name(func, wrapper), return_type
    ).asNondeterministic()


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> Columns:
    """Pack columns of 64-bit values into one row per bucket to reduce per-row shuffle overhead."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    starts, _ = find_runs(bucket[order])
    offsets = pa.py_buffer(8 * np.append(starts, len(order)))
    packed = {
        name: pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, offsets, pa.py_buffer(values[order])]
        )
        for name, values in columns.items()
    }
    return {"bucket": bucket[order[starts]], **packed}


def map_buckets(
    packed_df: DataFrame, func: Callable[..., Columns], schema: str
) -> DataFrame:
    """Group :func:`pack_by_bucket` output by bucket and call ``func(bucket, **arrays)`` with signed int64 arrays."""
    ship_package(packed_df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    names = [name for name in packed_df.columns if name != "bucket"]

    def wrapper(table: pa.Table) -> pa.Table:
        arrays = {
            name: np.frombuffer(b"".join(table[name].drop_null().to_pylist()), np.int64)
            for name in names
        }
        return pa.Table.from_batches(
            [_to_record_batch(func(table["bucket"][0].as_py(), **arrays), arrow_schema)]
        )

    return packed_df.groupBy("bucket").applyInArrow(
        _copy_function_name(func, wrapper), schema
    )
