"""Compact word shingle sets for exact similarity joins.

A shingle that occurs in only one document cannot be in any intersection, so each set is represented by its size
and its *shared* shingles. These are encoded as integer tokens that sort rare shingles first.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    sort_lists,
    to_list_array,
)
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_buckets,
    map_partitions,
    pack_by_bucket,
)
from tillhouse.llm.texts import Texts

TEXT_BATCH_BYTES = 4 << 20
ENTRIES_PER_BUCKET = 1 << 20
# Minimum document frequency within a batch to be a candidate for the broadcast list of common shingles.
COMMON_SHINGLE_MIN_COUNT = 4
MAX_COMMON_SHINGLES = 1 << 18

# Token bit layout, from most to least significant: frequency band, bucket, index within the bucket.
BAND_SHIFT = 56
BANDS_PER_DOUBLING = 3
_BUCKET_SHIFT = 26


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the count per text."""
    words = Texts.of(pc.ascii_lower(texts)).words()
    hashes, counts = words.hashes(), words.counts
    # Pad non-empty texts with fewer than `width` words so that they produce a single, shorter shingle.
    padded_counts = np.where(counts > 0, np.maximum(counts, width), 0)
    padded_offsets = lengths_to_offsets(padded_counts)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = hashes
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes ^= rolling_hashes >> np.uint64(29)
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step - width]
    window_counts = np.maximum(padded_counts - width + 1, 0)
    shingles = mix64(
        rolling_hashes[concat_ranges(padded_offsets[:-1], window_counts)]
    ).view(np.int64)
    sort_lists(shingles, lengths_to_offsets(window_counts))
    text_indices = parent_indices(window_counts)
    distinct_mask = run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(counts)
    )


def _describe_sets(batch: pa.RecordBatch, width: int) -> Iterator[Columns]:
    shingles, sizes = shingle_sets(batch["text"], width)
    digests = [
        xxhash.xxh3_128_digest(hashes) if len(hashes) else None
        for hashes in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
    ]
    unique_shingles, doc_freqs = np.unique(shingles, return_counts=True)
    is_common = doc_freqs >= COMMON_SHINGLE_MIN_COUNT
    common_lengths = np.zeros(len(batch), np.int64)
    common_lengths[0] = is_common.sum()
    common_counts = pa.StructArray.from_arrays(
        [unique_shingles[is_common], doc_freqs[is_common]], ["shingle", "holders"]
    )
    yield {
        "row": batch["row"],
        "id": batch["id"],
        "size": sizes,
        "digest": digests,
        "common": to_list_array(common_counts, common_lengths),
    }


def describe_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return ``row``, ``id``, ``size`` and a 128-bit ``digest`` (null if empty) for each text's shingle set.

    The first row of each batch also lists the batch's ``common`` shingles.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"row long, id {id_type}, size long, digest binary, common array<struct<shingle long, holders long>>"
    return map_batches(
        texts, partial(_describe_sets, width=width), schema, TEXT_BATCH_BYTES
    )


def _most_frequent_shingles(counts: DataFrame) -> pd.Series:
    totals = counts.groupBy("shingle").agg(F.sum("holders").alias("holders"))
    top_shingles = (
        totals.orderBy(desc("holders"), "shingle").limit(MAX_COMMON_SHINGLES).toArrow()
    )
    return pd.Series(
        top_shingles["holders"].to_numpy(), index=top_shingles["shingle"].to_numpy()
    )


def hash_to_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys.view(np.uint64)) % np.uint64(buckets)).view(np.int64)


@dataclass(frozen=True)
class ShingleCounter:
    """Computes shingle document frequencies in buckets of about a million entries.

    Entries are normally partitioned by shingle hash. Common shingles would skew their buckets, so their
    entries are partitioned by document instead and get their frequency from a bounded broadcast lookup.
    In both cases the bucket depends only on the entry, so partitioning is deterministic across task retries.
    """

    width: int
    buckets: int
    common: Broadcast

    @classmethod
    def for_sets(
        cls, texts: DataFrame, set_summaries: DataFrame, width: int
    ) -> "ShingleCounter":
        sc = texts.sparkSession.sparkContext
        num_entries = set_summaries.agg(F.sum("size")).first()[0] or 0
        candidates = sc.broadcast(
            _most_frequent_shingles(set_summaries.select(inline("common"))).index
        )

        def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            doc_freqs = np.zeros(len(candidates.value), np.int64)
            for batch in batches:
                indices = candidates.value.get_indexer(
                    shingle_sets(batch["text"], width)[0]
                )
                doc_freqs += np.bincount(
                    indices[indices >= 0], minlength=len(doc_freqs)
                )
            yield {
                "shingle": candidates.value.to_numpy()[doc_freqs > 0],
                "holders": doc_freqs[doc_freqs > 0],
            }

        # Recount over all batches: an undercounted frequent shingle would look rare and end up in many prefixes.
        counts = map_partitions(
            texts.select("text"),
            count_candidates,
            "shingle long, holders long",
            TEXT_BATCH_BYTES,
        )
        buckets = max(sc.defaultParallelism, num_entries // ENTRIES_PER_BUCKET)
        return cls(width, buckets, sc.broadcast(_most_frequent_shingles(counts)))

    def shared_tokens(self, texts: DataFrame) -> DataFrame:
        """Return packed ``row`` and ``token`` arrays for every text's shared shingles, bucketed by row."""
        entries = map_batches(
            texts,
            self._deal_shingles,
            "bucket int, row binary, shingle binary",
            TEXT_BATCH_BYTES,
        )
        partitioned = entries.repartitionById(self.buckets, "bucket")
        return map_buckets(
            partitioned,
            self._number_shared_shingles,
            "bucket int, row binary, token binary",
        )

    def _deal_shingles(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        shingles, sizes = shingle_sets(batch["text"], self.width)
        rows = np.repeat(batch["row"].to_numpy(), sizes)
        is_common = self.common.value.index.get_indexer(shingles) >= 0
        yield pack_by_bucket(
            hash_to_bucket(np.where(is_common, rows, shingles), self.buckets),
            row=rows,
            shingle=shingles,
        )

    def _number_shared_shingles(
        self, bucket: int, row: np.ndarray, shingle: np.ndarray
    ) -> Columns:
        unique_shingles, inverse, doc_freqs = np.unique(
            shingle, return_inverse=True, return_counts=True
        )
        tokens = bucket << _BUCKET_SHIFT | np.cumsum(doc_freqs > 1)
        common_indices = self.common.value.index.get_indexer(unique_shingles)
        is_common = common_indices >= 0
        tokens[is_common] = self.buckets << _BUCKET_SHIFT | common_indices[is_common]
        doc_freqs[is_common] = self.common.value.to_numpy()[common_indices[is_common]]
        tokens |= (BANDS_PER_DOUBLING * np.log2(doc_freqs)).astype(
            np.int64
        ) << BAND_SHIFT
        shared = np.flatnonzero(doc_freqs[inverse] > 1)
        return pack_by_bucket(
            hash_to_bucket(row[shared], self.buckets),
            row=row[shared],
            token=tokens[inverse[shared]],
        )
