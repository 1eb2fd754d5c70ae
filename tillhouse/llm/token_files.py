"""Token ids stored as Parquet list columns, laid out so that readers fetch only the pages they need.

A dataset is a directory with two tables. ``tokens`` has one file per *shard* (a contiguous range of document
ids), with one row per document in ascending id order. ``shards`` has one row per shard with its offset in the
global token stream. Row groups and pages are kept small and every column has a page index, so filtering by
document id or position decodes only a few pages, and length queries never read the token ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from tillhouse.llm.rows import quoted_col
from tillhouse.llm.tasks import Columns, map_partitions
from tillhouse.llm.tokenizing import TEXT_BATCH_BYTES, LibraryEncoder
from tillhouse.operators.ordering import SlicedWindow, repartition_by_range
from tillhouse.operators.tables import project


@dataclass(frozen=True)
class TokenLayout:
    """Parquet layout options for token ids.

    :param encoding: ``dictionary`` bit-packs ids at a width set by the number of distinct ids in the row group.
        ``delta`` bit-packs differences, so a page can be decoded without the row group's dictionary.
    :param row_group_bytes: row group size, which determines read split granularity and writer memory usage.
    :param page_bytes: page size, the granularity of page index skipping. A document never spans pages.
    :param page_documents: maximum documents per page, which keeps the index selective for narrow columns too.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_documents: int = 128

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding {self.encoding!r}.")
        return {
            "compression": "zstd",
            # Version 2 delta-encodes every integer column that has no dictionary.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a dataset written by :func:`write_token_files`."""

    spark: SparkSession
    location: str

    def shards(self) -> DataFrame:
        """Return shard metadata: ``shard``, ``first_id``, ``last_id``, ``n_documents``, ``n_tokens`` and ``start``."""
        return self.spark.read.parquet(f"{self.location}/shards")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``."""
        return self._placed(self._stored())

    def between(self, start: int, end: int) -> DataFrame:
        """Return the documents overlapping the global token range ``[start, end)``, trimmed to that range."""
        overlapping = self.shards().filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        first, last = overlapping.agg(
            F.min(struct("shard", "start")), F.max(struct("shard", "start"))
        ).first()
        if first is None or end <= start:
            return self.documents().limit(0)
        # Compare stored columns directly so the predicates are pushed down to Parquet statistics and the page index.
        tokens_df = self._stored().filter(
            f"(shard > {first.shard} or shard = {first.shard} and end_in_shard > {start - first.start}) and "
            f"(shard < {last.shard} or shard = {last.shard} and start_in_shard < {end - last.start})"
        )
        low = greatest("start", lit(start))
        high = least(col("start") + col("n_tokens"), lit(end))
        ids = F.slice(
            "ids", (low - col("start") + 1).cast("int"), (high - low).cast("int")
        )
        return project(
            self._placed(tokens_df),
            doc_id="doc_id",
            start=low,
            n_tokens=high - low,
            ids=ids,
        )

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/tokens")

    def _placed(self, tokens_df: DataFrame) -> DataFrame:
        # Small enough to broadcast: two numbers per shuffle partition of the job that wrote the files.
        joined = tokens_df.join(
            broadcast(self.shards().select("shard", "start")), "shard"
        )
        return joined.selectExpr(
            "doc_id",
            "start + start_in_shard as start",
            "end_in_shard - start_in_shard as n_tokens",
            "ids",
        )


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_id: int,
    layout: TokenLayout = TokenLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenFiles:
    """Encode each text in full with the ``tokenizers`` library, append ``eos_id``, and write a new dataset.

    Null or empty text encodes to just ``eos_id``. Every row is written: null document ids sort first, and any
    rows with duplicate ids are ordered deterministically by their text. Other columns are ignored. Empty input
    produces an empty dataset, and an existing dataset is never overwritten. ``shards`` is written last, so a
    dataset without it is incomplete. Texts are shuffled once; token ids are never shuffled.
    """
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(LibraryEncoder(tokenizer_file))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        position = 0
        for batch in batches:
            ids, lengths = from_list_array(encoder.value.encode(batch["text"]))
            offsets = position + lengths_to_offsets(lengths + 1)
            position = offsets[-1]
            yield {
                "shard": batch["shard"],
                "doc_id": batch["doc_id"],
                "start_in_shard": offsets[:-1],
                "end_in_shard": offsets[1:],
                "ids": to_list_array(
                    np.insert(ids, np.cumsum(lengths), eos_id), lengths + 1
                ),
            }

    texts = project(
        documents, doc_id=quoted_col(id_column), text=quoted_col(text_column)
    )
    sort_keys = ["doc_id", expr("left(text, 16)"), xxhash64("text")]
    sorted_texts = repartition_by_range(texts, sort_keys).sortWithinPartitions(
        *sort_keys
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, doc_id {id_type}, start_in_shard long, end_in_shard long, ids array<int>"
    sharded = sorted_texts.withColumn("shard", spark_partition_id())
    encoded = map_partitions(sharded, encode_shard, schema, TEXT_BATCH_BYTES)
    encoded.write.options(**layout.writer_options()).parquet(f"{location}/tokens")

    shards = spark.read.parquet(f"{location}/tokens").groupBy("shard")
    shards = shards.agg(
        F.min("doc_id").alias("first_id"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("n_documents"),
        F.max("end_in_shard").alias("n_tokens"),
    )
    window = SlicedWindow([], ["shard"])
    shard_offsets = window.running_totals(
        window.slice(shards), {"start": col("n_tokens")}
    )
    shard_offsets.withColumn("start", col("start") - col("n_tokens")).write.parquet(
        f"{location}/shards"
    )
    return TokenFiles(spark, location)
