"""Exact Jaccard similarity self-join on word shingles, using relations between sets to skip redundant work.

Distributes the two skipping techniques of Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact
Set Similarity Join" (VLDB 2017):

1. **Prefix filtering.** Identical sets are deduplicated into one equivalence class. With shingles sorted
   rarest first, similar sets must share a shingle in their *prefixes*. Most sets share none and are pruned.
2. **Tiling.** The remaining sets are partitioned into *tiles*: bounded groups of likely similar sets, stored
   as one pivot set and each member's delta from it.
3. **Index-level skipping.** Each prefix shingle's posting list is split into blocks by set size, each sorted
   by the shingle's position. A probe scans a block until the position is too late to reach the required
   overlap, and skips the rest. This produces the candidate tile pairs.
4. **Answer-level skipping.** Only a tile's pivot is compared in full. Each member's exact overlaps are derived
   from the pivot's overlaps and the member's small delta.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    inline,
    lit,
    pmod,
    xxhash64,
)

from tillhouse.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    find_runs,
    to_list_array,
)
from tillhouse.llm.links import REPORT_SCHEMA, LinkCollector, summarize_links
from tillhouse.llm.rows import KeyedRows
from tillhouse.llm.shingles import (
    BAND_SHIFT,
    BANDS_PER_DOUBLING,
    ShingleCounter,
    hash_to_bucket,
    describe_sets,
)
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    map_buckets,
    map_groups,
    pack_by_bucket,
    repartition_if_small,
)
from tillhouse.operators.joins import lookup
from tillhouse.scratch import Workspace, materialize, workspace

# Approximate per-tile limits on sets and tokens. Larger families are split into several tiles.
TILE_SETS = 1024
TILE_TOKENS = 1 << 20
TILE_BATCH_BYTES = 16 << 20
BLOCKS_PER_DOUBLING = 8
PAIRS_PER_BATCH = 1 << 20
COLUMNS_PER_BATCH = 2048

_TILE_FIELDS = ("nodes", "sizes", "copies", "pivot", "change_counts", "changes")
_TILE_SCHEMA = (
    f"tile long, sets struct<{', '.join(f'{name} array<long>' for name in _TILE_FIELDS)}>, "
    "entries array<struct<token long, size long, reach long>>"
)


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's set holds its distinct
    n-grams of ``width`` words, compared by 64-bit hash; a shorter text is a single shingle. Returns every
    input row with these columns, which replace any of the same name:

    - ``n_shingles``: the size of its shingle set. Null, empty or blank text has 0 and is never linked.
    - ``n_links``: the number of other rows it is directly linked to.
    - ``component_id``: the smallest id in its connected component; null only if all of those ids are null.
    - ``kept``: true for exactly one row per component, which has the smallest id.

    Each row is a separate document, so duplicate rows are linked to each other. There are no false negatives.
    The only superlinear step is counting the links within a group of *distinct* near-duplicates.
    """
    keyed = KeyedRows.of(documents, id_column)
    return keyed.with_columns(
        _link_documents(keyed.select(id=id_column, text=text_column), threshold, width)
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`jaccard_join` marks as ``kept``, with their columns unchanged."""
    keyed = KeyedRows.of(documents, id_column)
    duplicates = _link_documents(
        keyed.select(id=id_column, text=text_column), threshold, width
    ).filter("not kept")
    return keyed.rows.join(
        duplicates.select(col("row").alias(keyed.key)), keyed.key, "left_anti"
    ).drop(keyed.key)


def _link_documents(texts: DataFrame, threshold: float, width: int) -> DataFrame:
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and shingles need at least one word."
        )
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = repartition_if_small(texts)
    with workspace(texts.sparkSession) as scratch:
        set_stats = scratch.store(describe_sets(texts, width), "sets")
        classes = set_stats.filter("size > 0").groupBy("digest", "size")
        classes = scratch.store(
            classes.agg(F.min("row").alias("node"), count("*").alias("copies")),
            "classes",
        )
        counter = ShingleCounter.for_sets(texts, set_stats, width)
        tiles = scratch.store(
            _split_into_tiles(
                _build_candidate_sets(
                    texts, classes, counter, exact_threshold, scratch
                ),
                exact_threshold,
            ),
            "tiles",
        )
        candidates = _find_candidate_tile_pairs(tiles, exact_threshold, scratch)
        reports = map_batches(
            candidates,
            partial(_verify_tiles, bar=exact_threshold),
            REPORT_SCHEMA,
            TILE_BATCH_BYTES,
        )
        items = set_stats.select("row", "id", "digest", col("size").alias("n_shingles"))
        return materialize(
            summarize_links(items, classes, reports, scratch), "components"
        )


def _build_candidate_sets(
    texts: DataFrame,
    classes: DataFrame,
    counter: ShingleCounter,
    bar: Fraction,
    scratch: Workspace,
) -> DataFrame:
    """Return the classes that pass the prefix filter for the Jaccard threshold ``bar``.

    Each row includes the class's sorted shared tokens and ``family``, a key that groups likely near-duplicates.
    """
    class_metadata = map_batches(
        classes.select("node", "size", "copies"),
        partial(_partition_classes, buckets=counter.buckets),
        "bucket int, node binary, size binary, copies binary",
    )
    combined = counter.shared_tokens(texts.drop("id")).unionByName(
        class_metadata, allowMissingColumns=True
    )
    schema = "family long, node long, size long, copies long, tokens array<long>"
    return scratch.store(
        map_buckets(combined, partial(_keep_shared_prefixes, bar=bar), schema), "open"
    )


def _partition_classes(classes: pa.RecordBatch, buckets: int) -> Iterator[Columns]:
    columns = {name: classes[name].to_numpy() for name in classes.column_names}
    yield pack_by_bucket(hash_to_bucket(columns["node"], buckets), **columns)


def _count_shared_prefix_tokens(
    sizes: np.ndarray, shared_counts: np.ndarray, bar: Fraction
) -> np.ndarray:
    """Count the shared tokens in each set's prefix, given that unshared shingles sort first."""
    min_overlap = -(-sizes * bar.numerator // bar.denominator)
    return shared_counts - min_overlap + 1


def _keep_shared_prefixes(
    _: int,
    row: np.ndarray,
    token: np.ndarray,
    node: np.ndarray,
    size: np.ndarray,
    copies: np.ndarray,
    bar: Fraction,
) -> Columns:
    order = np.lexsort((token, row))
    row, token = row[order], token[order]
    starts = np.searchsorted(row, node)
    shared_counts = np.searchsorted(row, node, "right") - starts
    is_candidate = _count_shared_prefix_tokens(size, shared_counts, bar) > 0
    node, size, copies, starts, shared_counts = (
        column[is_candidate] for column in (node, size, copies, starts, shared_counts)
    )
    tokens, starts = (
        token[concat_ranges(starts, shared_counts)],
        lengths_to_offsets(shared_counts)[:-1],
    )

    # The prefixes of near-duplicates end in shingles from their common source document. Most therefore agree on
    # the first shingle near that frequency, which also excludes passages shared with unrelated documents.
    bands = tokens >> BAND_SHIFT
    last_band = np.repeat(
        bands[starts + _count_shared_prefix_tokens(size, shared_counts, bar) - 1],
        shared_counts,
    )
    in_band_range = abs(bands - last_band) <= BANDS_PER_DOUBLING
    family = np.minimum.reduceat(
        np.where(in_band_range, tokens - (bands << BAND_SHIFT), 1 << BAND_SHIFT), starts
    )
    return {
        "family": family,
        "node": node,
        "size": size,
        "copies": copies,
        "tokens": to_list_array(tokens, shared_counts),
    }


def _split_into_tiles(sets: DataFrame, bar: Fraction) -> DataFrame:
    """Partition each family into tiles. Tile assignment affects performance only, not results."""
    load = F.sum(greatest(col("size") / TILE_TOKENS, lit(1 / TILE_SETS)))
    large_families = (
        sets.groupBy("family").agg(ceil(load).alias("parts")).filter("parts > 1")
    )
    salt = pmod(xxhash64("node"), coalesce("parts", lit(1)))
    tiled = lookup(
        sets, large_families, "family", spread_by="node", unique=True
    ).withColumn("tile", xxhash64("family", salt))
    return map_groups(
        tiled.drop("family", "parts"),
        ["tile"],
        partial(_build_tiles, bar=bar),
        _TILE_SCHEMA,
    )


@dataclass(frozen=True)
class Tile:
    """Sets delta-encoded against a pivot set. ``changes`` holds each set's symmetric difference with the pivot."""

    nodes: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray
    pivot: np.ndarray
    change_counts: np.ndarray
    changes: np.ndarray

    @classmethod
    def of(
        cls,
        nodes: np.ndarray,
        sizes: np.ndarray,
        copies: np.ndarray,
        counts: np.ndarray,
        tokens: np.ndarray,
    ):
        """Build a tile whose pivot holds the tokens found in a majority of the sets, which minimizes the deltas."""
        distinct, inverse, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        in_pivot = 2 * frequencies > len(nodes)
        set_indices = parent_indices(counts)
        matches_pivot = in_pivot[inverse]
        is_missing = np.ones((len(nodes), in_pivot.sum()), bool)
        is_missing[
            set_indices[matches_pivot],
            (np.cumsum(in_pivot) - 1)[inverse[matches_pivot]],
        ] = False
        missing_rows, missing_cols = np.nonzero(is_missing)
        changed_sets = np.concatenate([set_indices[~matches_pivot], missing_rows])
        changes = np.concatenate(
            [tokens[~matches_pivot], distinct[in_pivot][missing_cols]]
        )[np.argsort(changed_sets, kind="stable")]
        return cls(
            nodes,
            sizes,
            copies,
            distinct[in_pivot],
            np.bincount(changed_sets, minlength=len(nodes)),
            changes,
        )

    def overlaps(self, other: "Tile") -> np.ndarray:
        """Compute pairwise intersection sizes with the sets of ``other``. Entries for self-pairs are not valid."""
        signs, other_signs = self._signs(), other._signs()
        pivot_overlaps = np.isin(self.pivot, other.pivot).sum() + other._gain(
            other_signs, self.pivot
        )
        overlaps = pivot_overlaps + self._gain(signs, other.pivot)[:, None]
        changed_in_both = np.intersect1d(self.changes, other.changes)
        if other is self:
            changed_in_both = changed_in_both[
                np.unique(self.changes, return_counts=True)[1] > 1
            ]
        for start in range(0, len(changed_in_both), COLUMNS_PER_BATCH):
            tokens = changed_in_both[start : start + COLUMNS_PER_BATCH]
            overlaps += (
                self._changes_of(signs, tokens)
                @ other._changes_of(other_signs, tokens).T
            ).astype(np.int64)
        return overlaps

    def _signs(self) -> np.ndarray:
        return np.where(np.isin(self.changes, self.pivot), -1, 1)

    def _gain(self, signs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return each set's overlap with ``tokens`` minus the pivot's overlap."""
        weights = signs * np.isin(self.changes, tokens)
        return np.bincount(
            parent_indices(self.change_counts), weights, len(self.nodes)
        ).astype(np.int64)

    def _changes_of(self, signs: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Build the set-by-token delta matrix for sorted ``tokens``: 1 if added to the pivot, -1 if removed."""
        columns = np.minimum(np.searchsorted(tokens, self.changes), len(tokens) - 1)
        found = tokens[columns] == self.changes
        matrix = np.zeros((len(self.nodes), len(tokens)), np.float32)
        matrix[parent_indices(self.change_counts)[found], columns[found]] = signs[found]
        return matrix


def _size_block(sizes: np.ndarray) -> np.ndarray:
    return (BLOCKS_PER_DOUBLING * np.log2(sizes)).astype(np.int64)


def _build_index_entries(
    tiles: np.ndarray,
    sizes: np.ndarray,
    tokens: np.ndarray,
    counts: np.ndarray,
    bar: Fraction,
):
    """Build each tile's list of inverted index entries, one per prefix token and size block.

    A token's position is encoded as ``reach``: the maximum size of a set that can still meet the threshold if
    this is the first common token. An entry covering several sets uses their minimum size and earliest position.
    """
    prefix_counts = _count_shared_prefix_tokens(sizes, counts, bar)
    set_indices = parent_indices(prefix_counts)
    token = tokens[concat_ranges(lengths_to_offsets(counts)[:-1], prefix_counts)]
    size = sizes[set_indices]
    tile = tiles[set_indices]
    remaining = counts[set_indices] - concat_ranges(0, prefix_counts)
    max_match_size = (
        remaining * (bar.numerator + bar.denominator) // bar.numerator - size
    )
    order = np.lexsort((size, token, tile))
    run_starts, _ = find_runs(tile[order], token[order], _size_block(size[order]))
    fields = [
        token[order[run_starts]],
        size[order[run_starts]],
        np.maximum.reduceat(max_match_size[order], run_starts),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["token", "size", "reach"]),
        find_runs(tile[order[run_starts]])[1],
    )


def _build_tiles(batch: pa.RecordBatch, bar: Fraction) -> Iterator[Columns]:
    starts, set_counts = find_runs(batch["tile"].to_numpy())
    for chunk in slice_by_weight(
        np.add.reduceat(batch["size"].to_numpy(), starts), TILE_TOKENS
    ):
        rows = batch.slice(starts[chunk.start], set_counts[chunk].sum())
        tile, node, size, copies = (
            rows[name].to_numpy() for name in ("tile", "node", "size", "copies")
        )
        tokens, counts = from_list_array(rows["tokens"])
        offsets = lengths_to_offsets(set_counts[chunk])
        split_columns = [
            np.split(column, offsets[1:-1]) for column in (node, size, copies, counts)
        ]
        tiles = list(
            map(
                Tile.of,
                *split_columns,
                np.split(tokens, lengths_to_offsets(counts)[offsets[1:-1]]),
            )
        )
        fields = [
            pa.array([getattr(t, name) for t in tiles], pa.list_(pa.int64()))
            for name in _TILE_FIELDS
        ]
        yield {
            "tile": tile[offsets[:-1]],
            "sets": pa.StructArray.from_arrays(fields, _TILE_FIELDS),
            "entries": _build_index_entries(tile, size, tokens, counts, bar),
        }


def _probe_index_lists(entries: pa.RecordBatch, bar: Fraction) -> Iterator[Columns]:
    """Yield candidate tile pairs by probing each entry's posting list in blocks of equal or slightly smaller sets."""
    token, tile, size, max_match_size = (
        entries[name].to_numpy() for name in ("token", "tile", "size", "reach")
    )
    max_lookback = math.ceil(BLOCKS_PER_DOUBLING * math.log2(1 / bar)) + 1
    block = _size_block(size)
    block += parent_indices(find_runs(token)[1]) * (block.max() + 1 + max_lookback)
    stride = max(max_match_size.max(), size.max()) + 1
    sort_key = block * stride + (stride - 1 - max_match_size)
    order = np.argsort(sort_key)
    tile, size, max_match_size, block, sort_key = (
        column[order] for column in (tile, size, max_match_size, block, sort_key)
    )
    for lookback in range(max_lookback + 1):
        scan_starts = np.searchsorted(block, block - lookback)
        scan_ends = np.searchsorted(
            sort_key, (block - lookback) * stride + (stride - 1 - size), "right"
        )
        # Within its own block, an entry probes only earlier entries, since later ones will probe it.
        scan_lengths = (
            scan_ends if lookback else np.minimum(scan_ends, np.arange(len(tile)))
        ) - scan_starts
        for chunk in slice_by_weight(scan_lengths, PAIRS_PER_BATCH):
            probe_idx = chunk.start + parent_indices(scan_lengths[chunk])
            match_idx = concat_ranges(scan_starts[chunk], scan_lengths[chunk])
            is_candidate = (size[match_idx] <= max_match_size[probe_idx]) & (
                tile[match_idx] != tile[probe_idx]
            )
            pairs = np.unique(
                np.sort(
                    [tile[probe_idx[is_candidate]], tile[match_idx[is_candidate]]],
                    axis=0,
                ),
                axis=1,
            )
            yield {"tile": pairs[0], "other": pairs[1]}


def _find_candidate_tile_pairs(
    tiles: DataFrame, bar: Fraction, scratch: Workspace
) -> DataFrame:
    """Return ``sets`` and ``other_sets`` for each candidate tile pair. ``other_sets`` is null for self-pairs."""
    entries = tiles.select("tile", inline("entries"))
    pairs = map_groups(
        entries,
        ["token"],
        partial(_probe_index_lists, bar=bar),
        "tile long, other long",
    )
    pairs = scratch.store(pairs.distinct(), "pairs")
    tile_sets = tiles.select("tile", "sets")
    joined = lookup(pairs, tile_sets, "tile", "inner", spread_by="other", unique=True)
    joined = lookup(
        joined,
        tile_sets.toDF("other", "other_sets"),
        "other",
        "inner",
        spread_by="tile",
        unique=True,
        keys_like=pairs,
    )
    self_pairs = tiles.filter(F.size("sets.nodes") > 1).select("sets")
    return joined.select("sets", "other_sets").unionByName(
        self_pairs, allowMissingColumns=True
    )


def _verify_tiles(batch: pa.RecordBatch, bar: Fraction) -> Iterator[Columns]:
    def deserialize_tile(sets: pa.StructScalar) -> Tile:
        return Tile(*(sets[name].values.to_numpy() for name in _TILE_FIELDS))

    collector = LinkCollector()
    for sets, other_sets in zip(batch["sets"], batch["other_sets"]):
        tile = deserialize_tile(sets)
        other = deserialize_tile(other_sets) if other_sets.is_valid else tile
        overlaps = tile.overlaps(other)
        linked = bar.denominator * overlaps >= bar.numerator * (
            tile.sizes[:, None] + other.sizes - overlaps
        )
        linked = np.triu(linked, 1) if other is tile else linked
        collector.add(
            linked,
            np.append(tile.nodes, other.nodes),
            np.append(tile.copies, other.copies),
        )
    yield from collector.rows()
