"""Exact substring deduplication using a distributed, depth-limited suffix sort.

A *window* is a fixed-length prefix of a suffix, whose length in bytes or words is the minimum match length.
Sorting suffixes to that depth makes equal windows adjacent. To distribute the sort without shuffling one
record per byte of the corpus:

1. Windows are bucketed by *anchor* (minimizer), the n-gram of the window with the smallest hash. Equal windows
   share an anchor, as do long runs of consecutive windows, which are shuffled as a single text segment.
2. An anchor that occurs only once cannot be part of a repeated window, so its text is excluded from the sort.
3. Identical segments are deduplicated and counted first, so each passage is sorted only once.
4. Each bucket is radix-sorted on the actual bytes or words. Hashes are used only for partitioning.
5. A bucket too large for one task is processed recursively with the whole window as the anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, first, lit, struct

from tillhouse.llm.arrays import (
    parent_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
)
from tillhouse.llm.rows import KeyedRows, unique_column_name
from tillhouse.llm.suffix_sort import sort_suffixes
from tillhouse.llm.tasks import (
    Columns,
    make_arrow_udf,
    map_batches,
    map_groups,
    repartition_if_small,
)
from tillhouse.llm.units import ByteUnits, Units, WordUnits
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import union_all
from tillhouse.scratch import Workspace, materialize, workspace

WINDOWS_PER_BATCH = 1 << 16
WINDOWS_PER_RUN = 1024
WINDOWS_PER_BUCKET = 8 << 20
BYTES_PER_BUCKET = 48 << 20

_SPANS = "array<struct<start long, end long>>"
_CUT_SCHEMA = f"struct<kept binary, spans {_SPANS}, text string, window_kept binary, window_spans {_SPANS}>"


def find_repeated_passages(
    documents: DataFrame,
    window: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int | None = None,
    report_window: bool = False,
) -> DataFrame:
    """Find every UTF-8 byte covered by a substring of ``window`` bytes that occurs more than once.

    If ``words`` is set, repeated sequences of that many whole words also match, regardless of their byte length
    or the whitespace separating them. Whitespace inside a matched sequence is removed with it.

    Occurrences may overlap or be in the same document, but never cross document boundaries. Matches are computed
    on the original input and every occurrence is removed. Each row is a separate document, so duplicate rows
    match each other regardless of id. Null text is treated as empty. All rows are returned with the following
    columns, which overwrite existing columns of the same name:

    - ``removed_spans``: the sorted, merged spans removed, as ``start`` and ``end`` (exclusive) byte offsets.
    - ``kept_bytes``: the remaining bytes, concatenated.
    - ``kept_text``: the characters whose bytes were all retained; null if the text is null.
    - ``window_spans`` and ``window_kept_bytes``, only with ``report_window``: the first two columns as they
      would be without ``words``. These require no additional search.
    """
    result_df, result_col = _cut_documents(
        documents, window, words, id_column, text_column, report_window
    )
    fields = {"removed_spans": "spans", "kept_bytes": "kept", "kept_text": "text"}
    if report_window:
        fields |= {"window_spans": "window_spans", "window_kept_bytes": "window_kept"}
    return result_df.withColumns(
        {name: col(result_col)[field] for name, field in fields.items()}
    ).drop(result_col)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 400,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int | None = None,
) -> DataFrame:
    """Replace each text with its ``kept_text`` from :func:`find_repeated_passages`, keeping all rows and columns."""
    result_df, result_col = _cut_documents(
        documents, window, words, id_column, text_column
    )
    return result_df.withColumn(text_column, col(result_col).text).drop(result_col)


def _cut_documents(
    documents: DataFrame,
    window: int,
    words: int | None,
    id_column: str,
    text_column: str,
    report_window: bool = False,
) -> tuple[DataFrame, str]:
    if window < 1 or (words is not None and words < 1):
        raise ValueError("A window needs at least one byte or word.")
    spark = documents.sparkSession
    keyed = KeyedRows.of(documents, id_column)
    texts = keyed.select(text=text_column).selectExpr(
        "row", "0L as base", "1L as copies", "binary(text) as text"
    )
    spans_df = texts.select("row", "text").join(
        _find_repeated_spans(texts, ByteUnits, window), "row", "left"
    )
    if words is None:
        spans_df = spans_df.withColumn("word_edges", lit(None).cast("array<long>"))
    else:
        spans_df = spans_df.join(
            _find_repeated_spans(texts, WordUnits, words).toDF("row", "word_edges"),
            "row",
            "left",
        )

    # Shuffle the text separately from the other columns, exactly as segment extraction does.
    # Spark can then reuse the exchange instead of shuffling the text twice.
    metadata = replace(keyed, rows=keyed.rows.withColumn(text_column, lit(None)))
    joined, spans_col = metadata.with_results(spans_df)
    result_col = unique_column_name(joined, "_cut")
    remove_spans_udf = make_arrow_udf(
        spark, partial(_remove_spans, report_window=report_window), _CUT_SCHEMA
    )
    return (
        joined.withColumns(
            {
                text_column: col(spans_col).text.cast("string"),
                result_col: remove_spans_udf(spans_col),
            }
        ).drop(spans_col),
        result_col,
    )


def _find_repeated_spans(
    texts: DataFrame, units: type[Units], window: int
) -> DataFrame:
    """Return each ``row`` with repeated windows and the boundaries (``edges``) of their spans, in ``units``."""
    search = _WindowSearch(units, window, anchor=max(window // 3, 1))
    with workspace(texts.sparkSession) as scratch:
        votes = search.votes(texts, ["row"], scratch)
    votes = votes.groupBy("row").agg(
        collect_list(struct("start", "windows", "vote")).alias("votes")
    )
    return map_batches(votes, search.covered_spans, "row long, edges array<long>")


def _merge_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans into a flat array of alternating start and end offsets."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.stack(
        [starts[np.append(True, gaps)], ends[np.append(gaps, True)]], axis=1
    ).ravel()


def _leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window, comparing only the upper 32 bits."""
    index_mask = np.uint64(2**32 - 1)
    minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & index_mask).view(np.int64)


@dataclass(frozen=True)
class _WindowSearch:
    """Finds repeated windows in texts, each with a ``row`` key, a ``base`` offset in that row and a ``copies`` count."""

    units: type[Units]
    window: int
    anchor: int

    def votes(self, texts: DataFrame, key: list[str], scratch: Workspace) -> DataFrame:
        """Return runs (``row``, ``start``, ``windows``) whose ``vote`` sums to 1 for repeated windows, else 0.

        Every candidate run gets +1, and windows that the sort finds to be unique get -1. Unique windows occur
        only once, so results never need to be joined back to the duplicates of a segment.
        """
        candidates = materialize(
            self._candidates(repartition_if_small(texts), scratch), "candidates"
        )
        run = struct("anchor", "crowded", "start", "windows")
        runs_by_text = candidates.groupBy("row", "base", "copies").agg(
            collect_list(run).alias("runs")
        )
        raw_segments = map_batches(
            texts.select(*key, "text").join(runs_by_text, key),
            self._cut_segments,
            "anchor long, crowded boolean, text binary, windows long, copies long, row long, base long",
        )
        has_oversized_buckets = not candidates.filter("crowded").isEmpty()
        if self.anchor < self.window and not has_oversized_buckets:
            # Every bucket fits in a task even with duplicates, so the aggregation and the sort share one shuffle.
            raw_segments = raw_segments.repartition("anchor")
        segments = raw_segments.groupBy("anchor", "crowded", "text", "windows").agg(
            F.sum("copies").alias("copies"),
            first("row").alias("row"),
            first("base").alias("base"),
        )
        votes = [candidates.select("row", "start", "windows", lit(1).alias("vote"))]
        if has_oversized_buckets:
            segments = materialize(segments, "segments")
            oversized = segments.filter("crowded")
            full_window_search = replace(self, anchor=self.window)
            votes.append(
                oversized.selectExpr("row", "base as start", "windows", "-1 as vote")
            )
            votes.append(
                full_window_search.votes(
                    oversized.select(*texts.columns), ["row", "base"], scratch
                )
            )
        schema = "row long, start long, windows long, vote int"
        return union_all(
            [
                *votes,
                map_groups(
                    segments.filter("not crowded"),
                    ["anchor"],
                    self._sort_buckets,
                    schema,
                ),
            ]
        )

    def _candidates(self, texts: DataFrame, scratch: Workspace) -> DataFrame:
        """Return runs whose anchor occurs more than once, flagging those in oversized buckets as ``crowded``."""
        schema = "row long, base long, copies long, start long, windows long, bytes long, anchor long, places long"
        runs = scratch.store(map_batches(texts, self._anchor_runs, schema), "runs")
        is_oversized = (F.sum("windows") > WINDOWS_PER_BUCKET) | (
            F.sum("bytes") > BYTES_PER_BUCKET
        )
        needs_split = is_oversized & lit(self.anchor < self.window)
        buckets = runs.groupBy("anchor").agg(
            F.sum("places").alias("places"), needs_split.alias("crowded")
        )
        repeated_anchors = buckets.filter("places > 1").drop("places")
        return lookup(
            runs.drop("places"),
            repeated_anchors,
            "anchor",
            "inner",
            spread_by="row",
            unique=True,
        )

    def _anchor_runs(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        texts = self.units(batch["text"])
        window_counts = np.maximum(texts.counts - self.window + 1, 0)
        total_units = texts.offsets[-1]
        if not window_counts.any():
            return
        anchors, positions = [], []
        for offset in range(0, total_units - self.window + 1, WINDOWS_PER_BATCH):
            hashes = texts.piece_hashes(
                slice(offset, offset + WINDOWS_PER_BATCH + self.window - 1), self.anchor
            )
            min_indices = _leftmost_minima(hashes, self.window - self.anchor + 1)
            change_points, _ = find_runs(min_indices)
            anchors.append(hashes[min_indices[change_points]].view(np.int64))
            positions.append(
                offset + np.stack([change_points, min_indices[change_points]])
            )
        anchors, (change_points, positions) = np.concatenate(anchors), np.concatenate(
            positions, axis=1
        )
        distinct_indices, _ = find_runs(positions)
        anchors, change_points = (
            anchors[distinct_indices],
            change_points[distinct_indices],
        )

        # Keep only window ranges that lie within a single text. In repetitive text, the anchor's position changes
        # while its hash stays the same; merge such ranges into runs of bounded length.
        starts = np.union1d(change_points, texts.offsets[:-1][window_counts > 0])
        row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], total_units),
            (texts.offsets[:-1] + window_counts)[row_indices],
        )
        anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
        row_indices, anchors, windows, starts = (
            array[starts < ends]
            for array in (
                row_indices,
                anchors,
                ends - starts,
                starts - texts.offsets[row_indices],
            )
        )
        run_starts, run_lengths = find_runs(
            row_indices, anchors, starts // WINDOWS_PER_RUN
        )
        row_indices, starts, windows = (
            row_indices[run_starts],
            starts[run_starts],
            np.add.reduceat(windows, run_starts),
        )
        byte_starts, byte_ends = self._segment_bytes(
            texts, texts.offsets[row_indices] + starts, windows
        )
        row, base, copies = (
            batch[name].to_numpy()[row_indices] for name in ("row", "base", "copies")
        )
        yield {
            "row": row,
            "base": base,
            "copies": copies,
            "start": base + starts,
            "windows": windows,
            "bytes": byte_ends - byte_starts,
            "anchor": anchors[run_starts],
            "places": run_lengths * copies,
        }

    def _segment_bytes(
        self, texts: Units, starts: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return texts.in_bytes(starts, starts + windows + self.window - 1)

    def _cut_segments(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        units = self.units(batch["text"])
        runs = batch["runs"].flatten()
        row_indices = parent_indices(batch["runs"].value_lengths().to_numpy())
        starts = (units.offsets[:-1] - batch["base"].to_numpy())[
            row_indices
        ] + runs.field("start").to_numpy()
        starts, ends = self._segment_bytes(
            units, starts, runs.field("windows").to_numpy()
        )
        content = units.texts.data.tobytes()
        for chunk in slice_by_weight(ends - starts, 8 << 20):
            yield {
                "anchor": runs.field("anchor")[chunk],
                "crowded": runs.field("crowded")[chunk],
                "text": [
                    content[start:end]
                    for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
                ],
                "windows": runs.field("windows")[chunk],
                "copies": batch["copies"].take(row_indices[chunk]),
                "row": batch["row"].take(row_indices[chunk]),
                "base": runs.field("start")[chunk],
            }

    def _sort_buckets(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        bucket_starts, segment_counts = find_runs(batch["anchor"].to_numpy())
        window_counts = np.add.reduceat(batch["windows"].to_numpy(), bucket_starts)
        for chunk in slice_by_weight(window_counts, WINDOWS_PER_BATCH):
            rows = batch.slice(bucket_starts[chunk.start], segment_counts[chunk].sum())
            texts = self.units(rows["text"])
            is_unique = self._single_windows(texts, rows["anchor"].to_numpy())
            starts, ends = (
                np.flatnonzero(np.diff(is_unique, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            row_indices = (
                np.searchsorted(
                    texts.offsets + np.arange(len(rows) + 1), starts, "right"
                )
                - 1
            )
            is_single_copy = rows["copies"].to_numpy()[row_indices] == 1
            starts = starts[is_single_copy]
            ends = ends[is_single_copy]
            row_indices = row_indices[is_single_copy]
            yield {
                "row": rows["row"].take(row_indices),
                "start": rows["base"].to_numpy()[row_indices]
                + starts
                - row_indices
                - texts.offsets[row_indices],
                "windows": ends - starts,
                "vote": np.full(len(row_indices), -1),
            }

    def _single_windows(self, segments: Units, anchors: np.ndarray) -> np.ndarray:
        """Return a mask of the units that start a unique window, with a False sentinel after each segment."""
        symbols = segments.symbols()
        data = symbols.view(np.uint8)
        width = symbols.itemsize
        is_unique = np.zeros(len(symbols) + len(anchors), bool)
        for starts in self._by_leading_digit(segments, data[::width]):
            buckets = anchors[np.searchsorted(segments.offsets, starts, "right") - 1]
            sorted_starts, is_group_start = sort_suffixes(
                data, starts * width, buckets, self.window * width
            )
            unique_starts = (
                np.sort(
                    sorted_starts[is_group_start & np.append(is_group_start[1:], True)]
                )
                // width
            )
            is_unique[
                unique_starts
                + np.searchsorted(segments.offsets, unique_starts, "right")
                - 1
            ] = True
        return is_unique

    def _by_leading_digit(
        self, segments: Units, digits: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield all window start offsets, splitting large buckets by leading byte to bound memory usage."""
        window_counts = segments.counts - self.window + 1
        if window_counts.sum() <= 4 * WINDOWS_PER_BATCH:
            yield concat_ranges(segments.offsets[:-1], window_counts)
            return
        run_lengths = np.stack(
            [window_counts, segments.counts - window_counts], axis=1
        ).ravel()
        is_start = np.repeat(np.tile([True, False], len(window_counts)), run_lengths)
        for digit in set(digits[is_start].tobytes()):
            yield np.flatnonzero(is_start & (digits == digit))

    def covered_spans(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Sum each row's votes and yield its repeated spans as ``edges``: alternating start and end offsets."""
        votes = batch["votes"].flatten()
        start, windows, vote = (
            votes.field(name).to_numpy() for name in ("start", "windows", "vote")
        )
        stride = (start + windows).max() + self.window
        start = start + stride * parent_indices(
            batch["votes"].value_lengths().to_numpy()
        )
        positions, inverse = np.unique(
            np.append(start, start + windows), return_inverse=True
        )
        repeated = np.flatnonzero(
            np.cumsum(np.bincount(inverse, np.append(vote, -vote))) > 0
        )
        starts = positions[repeated]
        ends = positions[repeated + 1] + self.window - 1
        if len(starts):
            row_indices, edges = np.divmod(_merge_spans(starts, ends), stride)
            row_starts, _ = find_runs(row_indices)
            yield {
                "row": batch["row"].take(row_indices[row_starts]),
                "edges": np.split(edges, row_starts[1:]),
            }


def _merge_byte_and_word_spans(
    content: bytes, edges: list[int], word_edges: list[int]
) -> list[int]:
    """Return the union of the byte spans and word spans as alternating start and end byte offsets."""
    starts, ends = WordUnits(pa.array([content])).in_bytes(
        *np.reshape(word_edges, (-1, 2)).T
    )
    return _merge_spans(
        np.array([*edges[::2], *starts]), np.array([*edges[1::2], *ends])
    ).tolist()


def _split_at_edges(
    content: bytes, edges: list[int]
) -> tuple[list[bytes], list[tuple[int, int]]]:
    """Return the retained byte chunks and the removed spans."""
    chunks = [
        content[start:end]
        for start, end in zip([0, *edges[1::2]], [*edges[::2], len(content)])
    ]
    return chunks, list(zip(edges[::2], edges[1::2]))


def _remove_spans(rows: pa.StructArray, report_window: bool) -> list[dict]:
    results = []
    for text, edges, word_edges in zip(
        *(rows.field(name).to_pylist() for name in ("text", "edges", "word_edges"))
    ):
        content = text or b""
        edges = edges or []
        window_fields = {}
        if report_window:
            chunks, spans = _split_at_edges(content, edges)
            window_fields = {"window_kept": b"".join(chunks), "window_spans": spans}
        if word_edges:
            edges = _merge_byte_and_word_spans(content, edges, word_edges)
        chunks, spans = _split_at_edges(content, edges)
        results.append(
            {
                "kept": b"".join(chunks),
                "spans": spans,
                "text": (
                    None
                    if text is None
                    else "".join(chunk.decode(errors="ignore") for chunk in chunks)
                ),
                **window_fields,
            }
        )
    return results
