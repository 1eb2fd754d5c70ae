"""Near-duplicate detection for embeddings: cross-polytope LSH candidates, verified by exact cosine similarity.

A vector is *indexed* in its home bucket of each table (the ``host`` column) and is a *query* in every bucket it
probes (the ``guest`` column). Bucket sizes are computed from ids alone, and vectors are shuffled only to buckets
with a candidate pair. Skewed buckets are split into cells with a bounded number of query and indexed vectors.
A pair may collide in several tables but is counted only in the first, which can be determined from the two
vectors' keys. Pairs are therefore never materialized, even for deduplication.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    explode,
    expr,
    min_by,
    posexplode,
    xxhash64,
)

from tillhouse.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    find_runs,
    segment_sums,
    to_list_array,
)
from tillhouse.llm.cross_polytope import HashPlan, probes_home_bucket, normalize_rows
from tillhouse.llm.links import REPORT_SCHEMA, LinkCollector, summarize_links
from tillhouse.llm.rows import KeyedRows
from tillhouse.llm.tasks import Columns, make_arrow_udf, map_groups
from tillhouse.operators.joins import lookup
from tillhouse.scratch import Workspace, materialize, workspace

CELL_SIDE = 1024


def embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    probes: int = 4,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least ``threshold``, with no false positives.

    A pair exactly at the threshold is found with probability close to ``recall`` at any input size. More similar
    pairs have higher recall, and identical vectors are always linked. Returns every input row with these
    columns, which replace any of the same name:

    - ``n_links``: the number of other rows it is directly linked to.
    - ``component_id``: the smallest id in its connected component; null only if all of those ids are null.
    - ``kept``: true for exactly one row per component, which has the smallest id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors
    of different dimensions. Each row is treated separately, so duplicate rows are linked to each other.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError(
            "Needs a threshold in (0, 1], a recall in (0, 1) and at least one probe."
        )
    spark = embeddings.sparkSession
    keyed = KeyedRows.of(embeddings, id_column)
    vectors = keyed.select(id=id_column, vector=vector_column)
    with workspace(spark) as scratch:
        items = vectors.select(
            "row",
            "id",
            make_arrow_udf(spark, _vector_digests, "binary")("vector").alias("digest"),
        )
        items = scratch.store(items, "items")
        classes = items.dropna(subset="digest").groupBy("digest")
        classes = scratch.store(
            classes.agg(F.min("row").alias("node"), F.count("*").alias("copies")),
            "classes",
        )
        plan = HashPlan(classes.count(), threshold, recall, probes, seed)
        bucket_keys_udf = make_arrow_udf(
            spark, partial(_bucket_keys, plan=plan), "array<array<long>>"
        )
        hashed = classes.drop("digest").join(
            vectors.selectExpr("row as node", "vector"), "node"
        )
        hashed = scratch.store(
            hashed.withColumn("keys", bucket_keys_udf("vector")), "hashed"
        )
        cells = _assign_cells(hashed, scratch).join(hashed, "node")
        reports = map_groups(
            cells,
            ["bucket", "cell"],
            partial(_verify_cells, threshold=threshold),
            REPORT_SCHEMA,
        )
        return keyed.with_columns(
            materialize(summarize_links(items, classes, reports, scratch), "components")
        )


def _vector_digests(vectors: pa.Array) -> list[bytes | None]:
    values, lengths = from_list_array(vectors)
    values, offsets = values.astype(np.float64), lengths_to_offsets(lengths)
    valid_mask = (segment_sums(np.isfinite(values), offsets) == lengths) & (
        segment_sums(values != 0, offsets) > 0
    )
    return [
        xxhash.xxh3_128_digest(vec) if is_valid else None
        for vec, is_valid in zip(np.split(values, offsets[1:-1]), valid_mask)
    ]


def _bucket_keys(vectors: pa.Array, plan: HashPlan) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    keys_by_dim = []
    for dim in np.unique(dims).tolist():
        keys = plan.tables_for(dim).keys(
            from_list_array(vectors.filter(dims == dim))[0].reshape(-1, dim)
        )
        count, num_tables, probes = keys.shape
        keys_by_dim.append(
            to_list_array(
                to_list_array(keys.ravel(), np.full(count * num_tables, probes)),
                np.full(count, num_tables),
            )
        )
    return pa.concat_arrays(keys_by_dim).take(
        np.argsort(np.argsort(dims, kind="stable"))
    )


def _assign_cells(hashed: DataFrame, scratch: Workspace) -> DataFrame:
    """Return one row per ``node``, ``table``, ``bucket`` and ``cell``, flagged as ``guest``, ``host`` or both."""
    by_table = hashed.select("node", posexplode("keys").alias("table", "keys"))
    probes = by_table.select(
        "node", "table", posexplode("keys").alias("probe", "bucket")
    )
    probes = probes.withColumn("is_home", col("probe") == 0).drop("probe")
    bucket_stats = probes.groupBy("bucket", "table").agg(
        F.count("*").alias("guests"),
        count_if("is_home").alias("hosts"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node", "is_home")).alias("company"),
    )
    # Deduplicate buckets with identical membership: only the earliest table can hold a pair's first collision.
    candidates = bucket_stats.filter("hosts > 0 and guests > 1").groupBy(
        "first", "company", "guests", "hosts"
    )
    candidates = candidates.agg(min_by("bucket", "table").alias("bucket"))
    candidates = candidates.selectExpr(
        "bucket",
        f"ceil(guests / {CELL_SIDE}) as height",
        f"ceil(hosts / {CELL_SIDE}) as width",
    )
    assigned = lookup(
        probes,
        scratch.store(candidates, "buckets"),
        "bucket",
        "inner",
        spread_by="node",
        unique=True,
    )
    assigned = assigned.selectExpr(
        "*", "pmod(xxhash64(node), height) as y", "pmod(xxhash64(node), width) as x"
    )
    query_cells = "transform(sequence(0, width - 1), any_x -> y * width + any_x)"
    indexed_cells = "if(is_home, transform(sequence(0, height - 1), any_y -> any_y * width + x), array())"
    return assigned.withColumn(
        "cell", explode(expr(f"array_union({query_cells}, {indexed_cells})"))
    ).selectExpr(
        "node",
        "bucket",
        "table",
        "cell",
        "cell div width = y as guest",
        "is_home and cell % width = x as host",
    )


def _verify_cells(batch: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
    bucket, cell, table, node, copies, is_query, is_indexed = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("bucket", "cell", "table", "node", "copies", "guest", "host")
    )
    values, lengths = from_list_array(batch["vector"])
    offsets = lengths_to_offsets(lengths)
    collector = LinkCollector()
    for start, size in zip(*find_runs(bucket, cell)):
        rows = slice(start, start + size)
        vectors = normalize_rows(
            values[offsets[start] : offsets[start + size]].reshape(size, -1)
        )
        queries = np.flatnonzero(is_query[rows])
        indexed = np.flatnonzero(is_indexed[rows])
        nodes = node[rows]
        linked = (vectors[queries] @ vectors[indexed].T >= threshold) & (
            nodes[queries, None] != nodes[indexed]
        )
        if linked.any():
            keys = batch["keys"][rows].flatten()
            keys = (
                keys.flatten()
                .to_numpy()
                .reshape(size, len(keys) // size, -1)[:, : table[start] + 1]
            )
            _deduplicate_pairs(
                linked, keys[queries], keys[indexed], nodes[queries], nodes[indexed]
            )
            batch_rows = start + np.append(queries, indexed)
            collector.add(linked, node[batch_rows], copies[batch_rows])
    yield from collector.rows()


def _deduplicate_pairs(
    linked: np.ndarray,
    query_keys: np.ndarray,
    indexed_keys: np.ndarray,
    query_nodes: np.ndarray,
    indexed_nodes: np.ndarray,
) -> None:
    """Clear pairs counted in another bucket from ``linked``, in place. The keys must end at the current table."""
    queries, indexed = np.nonzero(linked)
    for table in range(query_keys.shape[1]):
        query_probes = query_keys[queries, table]
        indexed_probes = indexed_keys[indexed, table]
        if table < query_keys.shape[1] - 1:
            is_duplicate = probes_home_bucket(
                query_probes, indexed_probes
            ) | probes_home_bucket(indexed_probes, query_probes)
        else:
            # If both vectors probe each other's home bucket, count the pair where the smaller node is indexed.
            is_duplicate = probes_home_bucket(indexed_probes, query_probes) & (
                query_nodes[queries] < indexed_nodes[indexed]
            )
        queries = queries[~is_duplicate]
        indexed = indexed[~is_duplicate]
        if not len(queries):
            break
    linked[:] = False
    linked[queries, indexed] = True
