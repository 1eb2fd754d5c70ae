"""Streaming sources for shop data: files landing in a folder, or an exported table replayed as a backfill."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.skew import get_input_bytes
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import EXPORT_SCHEMAS, ParquetExport
from tillhouse.streaming.sink import start

BATCH_BYTES = 32 << 30
# Split even a small backfill into several micro-batches, so that an interruption does not lose all progress.
MIN_REPLAY_BATCHES = 3
# By default Spark ignores files more than a week older than the newest one, which can skip copied files.
_UNLIMITED_FILE_AGE = "36500d"


def read_file_stream(
    spark: SparkSession, table: str, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the export schema of ``table``.

    Each micro-batch reads as many whole files as fit into ``batch_bytes``, and at least one.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMAS[table])
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    ).parquet(folder)


def replay_as_stream(
    export: ParquetExport, table: str, target: Layer, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay an exported table as a stream, regardless of the number and size of its files.

    The input is first split into smaller files under ``target``. That step is also a streaming query whose
    checkpoint tracks the processed files, so a later replay only picks up new ones.
    """
    spark = export.spark
    replay_dir = target.folder / f"replayed_{table}"
    # A table can be a single file, which Spark can only stream through a glob pattern.
    source_stream = read_file_stream(
        spark, table, export.location(f"{{{table}}}"), batch_bytes
    )
    split_writer = source_stream.writeStream.format("parquet").options(
        path=f"{replay_dir}/pieces",
        checkpointLocation=f"{replay_dir}/checkpoint",
        maxRecordsPerFile=math.ceil(export.read(table).count() / MIN_REPLAY_BATCHES),
    )
    start(split_writer.trigger(availableNow=True), spark).awaitTermination()
    total_bytes = get_input_bytes(
        spark.read.schema(EXPORT_SCHEMAS[table]).parquet(f"{replay_dir}/pieces")
    )
    return read_file_stream(
        spark,
        table,
        f"{replay_dir}/pieces",
        min(batch_bytes, total_bytes // MIN_REPLAY_BATCHES + 1),
    )
