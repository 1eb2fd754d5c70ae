"""Compute link counts and connected components from verified links without materializing the edge list.

Identical items form one equivalence class, and only classes are compared. After verifying a block of pairs, a
task emits one row per linked class: the number of items linked to it and the smallest class in its local
component. A thousand near-duplicates therefore produce a thousand rows instead of half a million.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.operators.hierarchy import find_components
from tillhouse.operators.joins import lookup
from tillhouse.operators.tables import project
from tillhouse.scratch import Workspace

REPORT_SCHEMA = "node long, links long, root long"
# Maximum number of bridges (edges between task-local components) to merge in a single task, at 16 bytes each.
BRIDGES_IN_ONE_TASK = 500_000


def find_component_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in the connected component of each of the ``size`` nodes."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


class LinkCollector:
    """Collects the links verified by a task. Each pair of classes must be added exactly once across the job."""

    def __init__(self):
        self._blocks: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, linked: np.ndarray, nodes: np.ndarray, copies: np.ndarray) -> None:
        """Add a boolean adjacency matrix. ``nodes`` and ``copies`` describe its rows followed by its columns."""
        left, right = np.nonzero(linked)
        if not len(left):
            return
        right = right + len(linked)
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        distinct, inverse = np.unique(nodes, return_inverse=True)
        roots = distinct[
            find_component_roots(len(distinct), inverse[left], inverse[right])
        ]
        link_counts = np.bincount(inverse, link_counts).astype(np.int64)
        self._blocks.append(
            (
                distinct[link_counts > 0],
                link_counts[link_counts > 0],
                roots[link_counts > 0],
            )
        )

    def rows(self) -> Iterator[Columns]:
        """Yield a ``REPORT_SCHEMA`` batch with one row per linked class."""
        if self._blocks:
            nodes, link_counts, roots = map(np.concatenate, zip(*self._blocks))
            distinct, inverse = np.unique(nodes, return_inverse=True)
            merged = find_component_roots(
                len(distinct), inverse, np.searchsorted(distinct, roots)
            )
            yield {
                "node": distinct,
                "links": np.bincount(inverse, link_counts).astype(np.int64),
                "root": distinct[merged],
            }


def _merge_bridges(bridges: pa.RecordBatch) -> Iterator[Columns]:
    endpoints = np.stack([bridges["node"].to_numpy(), bridges["parent"].to_numpy()])
    distinct, inverse = np.unique(endpoints, return_inverse=True)
    yield {
        "node": distinct,
        "component": distinct[
            find_component_roots(len(distinct), *inverse.reshape(2, -1))
        ],
    }


def _class_components(reports: DataFrame, scratch: Workspace) -> DataFrame:
    """Return ``node``, ``links`` and ``component`` for each linked class. A component's id is one of its nodes."""
    reports = scratch.store(reports, "reports")
    totals = reports.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("root").alias("parent")
    )
    totals = scratch.store(totals, "links")
    # A class assigned different roots by two tasks connects those roots. These are the only edges left to merge.
    node_roots = lookup(
        reports.drop("links"),
        totals.drop("links"),
        "node",
        spread_by="root",
        unique=True,
    )
    bridges = scratch.store(
        project(
            node_roots.filter("root != parent"), node="root", parent="parent"
        ).distinct(),
        "bridges",
    )
    num_bridges = bridges.count()
    if not num_bridges:
        return totals.withColumnRenamed("parent", "component")
    if num_bridges <= BRIDGES_IN_ONE_TASK:
        merged = map_groups(
            bridges.withColumn("all", lit(0)),
            ["all"],
            _merge_bridges,
            "node long, component long",
        )
    else:
        merged = find_components(bridges)
    merged = scratch.store(
        project(merged, parent="node", component="component"), "merged"
    )
    joined = lookup(totals, merged, "parent", spread_by="node", unique=True)
    return project(
        joined, node="node", links="links", component=coalesce("component", "parent")
    )


def summarize_links(
    items: DataFrame, classes: DataFrame, reports: DataFrame, scratch: Workspace
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for every item, and mark one item per component as ``kept``.

    :param items: ``row``, ``id``, ``digest`` and any passthrough columns; items with a null digest are never linked.
    :param classes: one row per digest, with its representative row (``node``) and row count (``copies``).
    :param reports: the rows emitted by each task's :class:`LinkCollector`.
    """
    class_links = classes.select("digest", "node", "copies").join(
        _class_components(reports, scratch), "node", "left"
    )
    duplicate_classes = project(
        class_links.filter("copies > 1 or links is not null"),
        digest="digest",
        n_links=col("copies") - 1 + coalesce("links", lit(0)),
        component=coalesce("component", "node"),
    )
    members = lookup(
        items,
        scratch.store(duplicate_classes, "grouped"),
        "digest",
        spread_by="row",
        unique=True,
    )
    members = scratch.store(members.drop("digest"), "members")
    linked_items = members.filter("component is not null")
    singletons = members.filter("component is null")
    representatives = linked_items.groupBy("component").agg(
        F.min(struct(isnull("id"), "id", "row")).alias("first")
    )
    joined = lookup(
        linked_items, representatives, "component", spread_by="row", unique=True
    )
    passthrough_columns = items.drop("id", "digest").columns
    return joined.selectExpr(
        *passthrough_columns,
        "n_links",
        "first.id as component_id",
        "row = first.row as kept",
    ).union(singletons.select(*passthrough_columns, lit(0), "id", lit(True)))
