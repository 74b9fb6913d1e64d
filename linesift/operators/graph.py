"""Connected components and shortest paths in a bipartite membership graph.

Each membership row links an integer `member` to a `hub`, such as a client or a session. Members
of the same hub are neighbours, but pairwise edges are never generated, so a hub with a million
members takes only a million rows.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count_if,
    explode,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from linesift.operators.joins import lookup_join, skew_join
from linesift.operators.kernels import label_components, search_breadth_first
from linesift.storage.workspace import materialize, materialize_and_count

# Maximum size, in rows, of a subgraph that a single task processes in memory.
ROWS_PER_TASK = 500_000

# BFS is considered slow once this many hops have each reached at most this fraction of the rows.
_SLOW_CONTRACTION_HOPS = 3
_SLOW_CONTRACTION_RATIO = 0.01


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label, leaving unlabelled nodes unchanged."""
    labelled = skew_join(df, labels.withColumnRenamed("node", column), column, "left")
    return labelled.withColumn(column, coalesce("label", column)).drop("label")


def _label_connected_components(edges: DataFrame, rows_per_task: int) -> DataFrame:
    """Label each node in the (src, dst) edge list with a representative node of its component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. Each round removes a constant fraction
    of the nodes in expectation, even on a chain. Once the graph is small enough, a single task
    labels the remainder.
    """
    contractions = []
    for seed in count():
        edges, edge_count = materialize_and_count(
            edges.where("src != dst").distinct(), "edges"
        )
        if edge_count <= rows_per_task:
            break
        min_hash_node = least(
            *[
                expr(f"struct(xxhash64({seed}, {col}), {col} AS id)")
                for col in ("src", "dst")
            ]
        )
        endpoints = edges.select(
            explode(array("src", "dst")).alias("node"), min_hash_node.alias("lowest")
        )
        labels = endpoints.groupBy("node").agg(F.min("lowest")["id"].alias("label"))
        contractions.append(materialize(labels, "contraction"))
        edges = _relabel(
            _relabel(edges, "src", contractions[-1]), "dst", contractions[-1]
        )

    labels = edges.groupBy().applyInPandas(
        label_components, "node bigint, label bigint"
    )
    for contraction in reversed(contractions):
        merged = _relabel(
            contraction.withColumnRenamed("label", "merged"), "merged", labels
        )
        labels = materialize(merged.withColumnRenamed("merged", "label"), "labels")
    return labels


def components(memberships: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each member with its connected `component`, identified by a representative member.

    Each hub is first labelled with its smallest member. Only members of multiple hubs then produce
    edges between those hubs, which greatly shrinks the graph. The input is read multiple times.
    """
    hub_ids = memberships.groupBy("hub").agg(F.min("member").alias("src"))
    member_hubs = materialize(
        skew_join(memberships, hub_ids, "hub").select("member", "src"), "hubs"
    )
    min_hubs = member_hubs.groupBy("member").agg(F.min("src").alias("dst"))
    labels = _label_connected_components(
        skew_join(member_hubs, min_hubs, "member").select("src", "dst"), rows_per_task
    )
    return _relabel(min_hubs.withColumnRenamed("dst", "component"), "component", labels)


def _connected_components(
    memberships: DataFrame, frontier: DataFrame, rows_per_task: int
) -> DataFrame:
    """Return memberships reachable from the frontier, with component and its `size` in rows."""
    members = components(memberships, rows_per_task).join(
        frontier.withColumn("reached", lit(True)), "member", "left"
    )
    members = members.fillna({"reached": False, "hops": 0, "origin": 0})
    labelled = materialize(skew_join(memberships, members, "member"), "components")
    sizes = labelled.groupBy("component").agg(
        F.count("*").alias("size"), bool_or("reached").alias("reachable")
    )
    return skew_join(labelled, sizes.where("reachable").drop("reachable"), "component")


def _bfs_frontiers(
    memberships: DataFrame, frontier: DataFrame
) -> Iterator[tuple[DataFrame, int]]:
    """Yield each subsequent BFS frontier and its size, ending with an empty frontier.

    A frontier's neighbours can only be at the previous, current or next depth, so the visited set
    only needs to hold the last two frontiers.
    """
    min_aggs = [F.min("hops").alias("hops"), F.min("origin").alias("origin")]
    visited, size = frontier, frontier.count()
    while size:
        hubs = (
            lookup_join(memberships, frontier, "member", size)
            .groupBy("hub")
            .agg(*min_aggs)
        )
        hubs, hub_count = materialize_and_count(hubs, "hubs")
        next_frontier = (
            lookup_join(memberships, hubs, "hub", hub_count)
            .groupBy("member")
            .agg(*min_aggs)
        )
        next_frontier = next_frontier.join(visited, "member", "left_anti").withColumn(
            "hops", F.col("hops") + 1
        )
        next_frontier, size = materialize_and_count(next_frontier, "frontier")
        visited = frontier.unionByName(next_frontier)
        frontier = next_frontier
        yield frontier, size


def shortest_hops(
    memberships: DataFrame, sources: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Run a multi-source BFS from the distinct members in `sources`.

    Return the sources and all reachable members with their distance (`hops`) and nearest source
    (`origin`). Ties are broken by the smallest source ID.

    Components that fit in one task are searched in parallel, to full depth in a single pass.
    Larger ones are traversed with joins, one hop at a time, materializing only the frontier. If
    the frontier stays small but non-empty, the remaining graph is split into components again, so
    that long chains attached to a large core do not require one job per hop.
    """
    memberships = materialize(memberships.select("member", "hub"), "memberships")
    frontier = sources.selectExpr("member", "0 AS hops", "member AS origin")
    results = [frontier]
    for split_count in count():
        reachable = _connected_components(memberships, frontier, rows_per_task)
        is_small = F.col("size") <= rows_per_task
        small_rows, large_rows = reachable.agg(
            count_if(is_small), count_if(~is_small)
        ).first()
        parallelism = memberships.sparkSession.sparkContext.defaultParallelism
        batch_id = pmod(
            xxhash64("component"), lit(max(parallelism, small_rows // rows_per_task))
        )
        batches = (
            reachable.where(is_small).withColumn("batch", batch_id).groupBy("batch")
        )
        results.append(
            batches.applyInPandas(
                search_breadth_first, "member bigint, hops int, origin bigint"
            )
        )
        if not large_rows:
            return reduce(DataFrame.unionByName, results)

        memberships = reachable.where(~is_small).select("member", "hub")
        expanded = []
        last_size = large_rows
        slow_hops_left = _SLOW_CONTRACTION_HOPS << split_count
        for next_frontier, size in _bfs_frontiers(memberships, frontier):
            expanded.append(frontier)
            results.append(frontier := next_frontier)
            slow_hops_left -= (
                size <= max(_SLOW_CONTRACTION_RATIO * large_rows, 1)
                and size < 2 * last_size
            )
            last_size = size
            if not slow_hops_left:
                break
        if not last_size:
            return reduce(DataFrame.unionByName, results)
        # Each hub needs only one traversal. Dropping visited hubs also drops all expanded members.
        visited = skew_join(
            memberships, reduce(DataFrame.unionByName, expanded), "member", "left_semi"
        )
        memberships = skew_join(
            memberships, visited.select("hub").distinct(), "hub", "left_anti"
        )
        memberships = materialize(memberships, "memberships")
