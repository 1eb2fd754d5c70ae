"""Graph traversals over parent links of any depth, with cycles allowed.

Every public function takes ``links`` with the columns ``node`` and ``parent``. Each pass doubles the distance
covered or shrinks the graph by a constant factor, so a chain of a million links takes about twenty
passes. Each pass is materialized to shared storage, so losing an executor recomputes at most one pass.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillhouse.operators import skew
from tillhouse.operators.joins import (
    left_join_children,
    flag_existing,
    semi_join_ids,
    lookup,
)
from tillhouse.operators.tables import project, union_all
from tillhouse.scratch import materialize

BROADCAST_JUMPS = 3
# Keep collapsing chains while a pass leaves less than this fraction of the multi-parent nodes.
COLLAPSE_THRESHOLD = 0.9
PASSES_PER_TABLE = 8


def find_roots(links: DataFrame, step: Column | None = None) -> DataFrame:
    """Follow single-parent links to the first id with no link, returning ``node``, ``root``, ``hops``, ``path``.

    Nodes in or leading into a cycle are omitted. ``path`` concatenates the non-null string ``step`` of each
    link from the root down, and is null without ``step``. A link counts as one hop unless it has its own ``hops``.
    """
    path = lit(None).cast("string") if step is None else step
    hops = "hops" if "hops" in links.columns else lit(1)
    paths = project(
        links,
        node="node",
        above="parent",
        links=lit(1),
        hops=hops,
        path=path,
        arrived=lit(False),
    )
    paths, max_depth = materialize(paths, "walks"), 1
    while True:
        # Broadcast joins need no shuffle, so a pass can afford several pointer jumps.
        jumps = BROADCAST_JUMPS if skew.fits_broadcast(paths) else 1
        unresolved = paths.filter("not arrived")
        for _ in range(jumps):
            unresolved = _jump_pointers(unresolved, paths)
        paths = materialize(paths.filter("arrived").unionByName(unresolved), "walks")
        max_depth = max_depth * (1 + jumps)

        # All paths shorter than max_depth are resolved. A longer one would pass through a node at every smaller
        # depth, so if there is no node at max_depth - 1, every unresolved path ends in a cycle.
        resolved = paths.filter("arrived")
        if resolved.filter(col("links") == max_depth - 1).isEmpty():
            return project(
                resolved, node="node", root="above", hops="hops", path="path"
            )


def _jump_pointers(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    """Extend each path by the path of its current endpoint. ``hops`` can only overflow on a cyclic path."""
    next_paths = paths.toDF(
        "above", "next_above", "next_links", "next_hops", "next_path", "next_arrived"
    )
    return lookup(
        unresolved, next_paths, "above", spread_by="node", unique=True
    ).selectExpr(
        "node",
        "coalesce(next_above, above) as above",
        "links + coalesce(next_links, 0) as links",
        "coalesce(try_add(hops, next_hops), hops) as hops",
        "coalesce(next_path, '') || path as path",
        "coalesce(next_arrived, true) as arrived",
    )


def find_ancestors(links: DataFrame) -> DataFrame:
    """Return each ``node``, ``ancestor`` and minimum ``hops`` over single-parent links, excluding self-pairs."""
    is_not_self = col("node") != col("ancestor")
    parents = project(links, node="node", ancestor="parent", hops=lit(1)).filter(
        is_not_self
    )
    ancestors = frontier = materialize(parents, "ancestors")
    max_depth = 1
    while not frontier.isEmpty():
        midpoints = project(frontier, node="node", via="ancestor")
        extended = lookup(
            midpoints,
            ancestors.withColumnRenamed("node", "via"),
            "via",
            "inner",
            spread_by="node",
        )
        extended = project(
            extended, node="node", ancestor="ancestor", hops=col("hops") + max_depth
        ).filter(is_not_self)
        new_ancestors = materialize(
            extended.join(ancestors, ["node", "ancestor"], "left_anti"), "ancestors"
        )
        ancestors = ancestors.unionByName(new_ancestors)
        max_depth = 2 * max_depth
        frontier = new_ancestors.filter(col("hops") == max_depth)
    return ancestors


def find_tops(links: DataFrame) -> DataFrame:
    """Return every root reachable over distinct links, as ``node``, ``top`` and the minimum ``hops``.

    Nodes may have several parents, and one that reaches no root gets a single row of nulls. Chains of
    single-parent nodes are collapsed into one edge. A fork (multi-parent node) whose paths all converge then has
    a single parent, so collapsing is repeated. Only the remaining forks are searched, with one pass per fork
    along a path: pointer doubling there could produce all node pairs in a densely connected graph.
    """
    edges = materialize(
        project(links, node="node", parent="parent", hops=lit(1)), "links"
    )
    nodes = all_nodes = _summarize_nodes(edges)
    fork_count = nodes.filter("forks").count()
    while True:
        edges = _collapse_chains(edges, nodes)
        nodes = _summarize_nodes(edges)
        previous_fork_count = fork_count
        fork_count = nodes.filter("forks").count()
        if fork_count >= COLLAPSE_THRESHOLD * previous_fork_count:
            break

    edges = flag_existing(
        edges,
        all_nodes.select("node"),
        "parent",
        "goes_on",
        spread_by="node",
        unique=True,
    )
    edges = materialize(edges, "steps")
    # Only internal nodes need to be searched. The rest inherit their roots from those.
    internal_nodes = edges.filter("goes_on").select("parent").distinct()
    internal_paths = _propagate_roots(
        materialize(
            semi_join_ids(edges, internal_nodes, "node", spread_by="parent"), "stops"
        )
    )
    root_paths = _keep_shortest_paths(
        _get_terminal_paths(edges).unionByName(_extend_paths(edges, internal_paths))
    )
    return left_join_children(
        all_nodes.select("node"), materialize(root_paths, "tops"), "node"
    )


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return one row per node: whether it has multiple parents (``forks``) and, if not, its only edge."""
    aggregates = (
        F.min("parent").alias("parent"),
        F.min("hops").alias("hops"),
        (count("*") > 1).alias("forks"),
    )
    return materialize(edges.groupBy("node").agg(*aggregates), "nodes")


def _collapse_chains(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Link every node directly to the next fork or root on each upward path, keeping the minimum hops."""
    chains = find_roots(nodes.filter("not forks"))
    fork_edges = semi_join_ids(
        edges, nodes.filter("forks").select("node"), "node", spread_by="parent"
    )
    parent_chains = project(chains, parent="node", root="root", more_hops="hops")
    collapsed_fork_edges = (
        lookup(
            fork_edges,
            parent_chains,
            "parent",
            spread_by="node",
            unique=True,
            keys_like=edges,
        )
        .groupBy("node", coalesce("root", "parent").alias("parent"))
        .agg(F.min(col("hops") + coalesce("more_hops", lit(0))).alias("hops"))
    )
    chain_edges = project(chains, node="node", parent="root", hops="hops")
    return materialize(
        collapsed_fork_edges.filter("node != parent").unionByName(chain_edges), "steps"
    )


def _get_terminal_paths(edges: DataFrame) -> DataFrame:
    return project(edges.filter("not goes_on"), node="node", top="parent", hops="hops")


def _extend_paths(edges: DataFrame, root_paths: DataFrame) -> DataFrame:
    parent_paths = project(root_paths, parent="node", top="top", more_hops="hops")
    joined = lookup(
        edges.filter("goes_on"), parent_paths, "parent", "inner", spread_by="node"
    )
    return project(joined, node="node", top="top", hops=col("hops") + col("more_hops"))


def _keep_shortest_paths(root_paths: DataFrame) -> DataFrame:
    return root_paths.groupBy("node", "top").agg(F.min("hops").alias("hops"))


def _propagate_roots(edges: DataFrame) -> DataFrame:
    """Propagate roots to descendants until no new or shorter path is found. Each pass writes only its delta."""
    frontier = _get_terminal_paths(edges)
    deltas = [frontier]
    while not frontier.isEmpty():
        if len(deltas) > PASSES_PER_TABLE:
            deltas = [materialize(_keep_shortest_paths(union_all(deltas)), "tops")]
        known_paths = union_all(deltas).toDF("known_node", "known_top", "known_hops")
        is_redundant = expr(
            "node = known_node and top = known_top and hops >= known_hops"
        )
        frontier = materialize(
            _keep_shortest_paths(_extend_paths(edges, frontier)).join(
                known_paths, is_redundant, "left_anti"
            ),
            "tops",
        )
        deltas.append(frontier)
    return union_all(deltas)


def find_components(links: DataFrame) -> DataFrame:
    """Find connected components, ignoring link direction. ``component`` is the id of one member node.

    Each pass contracts nearby nodes into one and drops the edges between them. Neighbours are chosen by
    hash, so that the graph shrinks steadily even where ids increase along a chain.
    """
    edges = _build_undirected_edges(links, "node", "parent")
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = _merge_neighbours(edges, seed=len(mappings))
        mappings.append(mapping)
        unique_edges = edges.filter(col("node") < col("other"))
        relabelled = lookup(
            unique_edges,
            mapping.toDF("node", "first"),
            "node",
            spread_by="other",
            unique=True,
        )
        relabelled = lookup(
            relabelled,
            mapping.toDF("other", "second"),
            "other",
            spread_by="node",
            unique=True,
            keys_like=unique_edges,
        )
        edges = _build_undirected_edges(relabelled, "first", "second")

    components = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = components.toDF("component", "later")
        joined = lookup(
            mapping, final_labels, "component", spread_by="node", unique=True
        )
        components = project(
            joined, node="node", component=coalesce("later", "component")
        )
    return components


def _build_undirected_edges(pairs: DataFrame, first: str, second: str) -> DataFrame:
    unique_edges = pairs.select(
        least(first, second).alias("low"), greatest(first, second).alias("high")
    )
    unique_edges = unique_edges.filter(col("low") != col("high")).distinct()
    endpoints = unique_edges.withColumn("node", explode(array("low", "high")))
    neighbour = when(col("node") == col("low"), col("high")).otherwise(col("low"))
    return materialize(project(endpoints, node="node", other=neighbour), "edges")


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with its min-hash neighbour or that neighbour's own, contracting a star in one pass."""
    min_neighbour = min_by("other", xxhash64(lit(seed), "other"))
    pointers = edges.groupBy("node").agg(min_neighbour.alias("choice"))
    joined = lookup(
        pointers,
        pointers.toDF("choice", "next_choice"),
        "choice",
        spread_by="node",
        unique=True,
    )
    return materialize(
        project(joined, node="node", component=least("choice", "next_choice")), "merges"
    )
